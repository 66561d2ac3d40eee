"""Main text of web pages: the run of words and tags with the highest total score."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.labelled_frames import framed_pages
from feedforge.llm.labelled_pages import PAGES

#: The pages from which weights are learnt unless others are given.
LABELLED = (*PAGES, *framed_pages())

#: Comments, drawings without content, elements whose text is never shown as prose, tags, and stretches
#: of text. A slash that ends an unquoted attribute belongs to its value and doesn't close the tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++(?!>)))*+(?<=/)>"
    r"|<(script|style|title|textarea|template|noscript|select|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|([^<]++|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements without an end tag, and those that leave the line of text unbroken.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open one of the same name.
SIBLINGS = {"p", "li"}
#: Score of a word that is surely not content. It is small, so that an advert amid an article doesn't
#: cut it in two; the advert's own words are dropped afterwards.
BOILERPLATE = -0.2


def traits(tag: str, attributes: str) -> tuple[str, ...]:
    """What is known of an element: its name, and the words of its class, id and role."""
    words = re.findall(r"[a-z]+", " ".join(NAMES.findall(attributes)).lower()) if attributes else []
    return (tag, *{f".{w.removesuffix('s')}" for w in words})


def parts(page: str) -> Iterator[tuple[str, object]]:
    """The page in order: ("text", decoded text), ("open", traits) and ("close", tag name)."""
    for hidden, closing, tag, attributes, text in MARKUP.findall(page):
        if text:
            yield "text", html.unescape(text)
        elif tag:
            yield ("close", tag.lower()) if closing else ("open", traits(tag.lower(), attributes))


class Weights:
    """Scores of words by the elements around them, and of the tags themselves."""

    def __init__(self, elements: dict[str, float], tags: dict[str, float], bias: float):
        self.elements, self.tags, self.bias = elements, tags, bias

    def element(self, own: tuple[str, ...]) -> float:
        return sum(self.elements.get(t, 0.0) for t in own)

    def scored(self, page: str) -> list[tuple[float, str | None]]:
        """Per part of the page its score, and its text, or None for a tag that breaks the line."""
        found, open_tags, sums, held = [], [], [self.bias], Counter()

        def close(tag: str) -> None:
            ended = None
            while ended != tag:
                ended = open_tags.pop()
                held[ended] -= 1
                sums.pop()

        for kind, value in parts(page):
            if kind == "text":
                words = len(value.split())
                found.append((words * max(math.tanh(sums[-1]), BOILERPLATE * math.tanh(-sums[-1])), value))
                continue
            tag = value if kind == "close" else value[0]
            if kind == "open" and tag in SIBLINGS and held[tag]:
                if next(t for t in reversed(open_tags) if t == tag or t not in INLINE) == tag:
                    close(tag)
            found.append((self.tags.get(tag, -0.05), "" if tag in INLINE else None))
            if kind == "open" and tag not in VOID:
                open_tags.append(tag)
                sums.append(sums[-1] + self.element(value))
                held[tag] += 1
            elif kind == "close" and held[tag]:
                close(tag)
        return found


@lru_cache
def learnt_weights(pages: tuple[str, ...] = LABELLED, passes: int = 400, rate: float = 0.1) -> Weights:
    """Fit the weights on pages whose content words stand between ``[[`` and ``]]``.

    An element's traits are weighted by a logistic regression of "this text is content" on all
    elements around the text. A tag costs the more, the more often it is met outside the content.
    """
    rows, met = [], {True: Counter(), False: Counter()}
    for page in pages:
        stack, content = [], False
        for kind, value in parts(page):
            if kind == "open":
                met[content or "article" in value].update(value[:1])
                if value[0] not in VOID:
                    stack.append(value)
            elif kind == "close":
                while stack and stack.pop()[0] != value:
                    pass
            else:
                for text in re.split(r"(\[\[|\]\])", value):
                    content = text == "[[" or content and text != "]]"
                    if text.strip() and text not in ("[[", "]]"):
                        rows.append(({t for own in stack for t in own}, content))
    weights, bias = Counter(), 0.0
    for _ in range(passes):
        for own, content in rows:
            step = rate * (content - 1 / (1 + math.exp(-bias - sum(weights[t] for t in own))))
            bias += step
            for t in own:
                weights[t] += step - 0.001 * weights[t]
    outside = {t: met[False][t] / (met[False][t] + met[True][t] + 4) for t in met[False]}
    return Weights(dict(weights), {t: -0.01 - 0.2 * share for t, share in outside.items()}, bias)


def main_text(page: str | None, weights: Weights) -> str:
    """The text of the best run of parts, without the words in it that score below zero."""
    scored = weights.scored(page or "")
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, (score, _) in enumerate(scored):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    chosen = [" " if text is None else text if score >= 0 or not text else " " for score, text in scored[slice(*region)]]
    return " ".join("".join(chosen).split())


def extract_main_text(pages: DataFrame, labelled: Iterable[str] = LABELLED) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Words score by the elements around them, positive in what looks like content, and tags score
    below zero; one scan finds the contiguous run with the highest sum. Text is decoded, and every
    run of white space or break between blocks becomes one space. Pages that are null, empty or
    without content give an empty text; repeated rows give equal results.
    """
    weights = learnt_weights(tuple(labelled))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [main_text(page.as_py(), weights) for page in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    own = pages.select(F.col("page_id").cast("long"), "url", "html")
    return own.mapInArrow(batches, "page_id long, url string, text string, n_chars long")
