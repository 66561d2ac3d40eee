"""Main text of made-up web pages."""

from __future__ import annotations

import re

import pytest

from feedforge.llm import pages
from feedforge.llm.labelled_frames import framed_pages

#: Made-up pages and their content.
CASES = {
    None: "",
    "": "",
    "<p>": "",
    "<nav><a>Home</a></nav><footer>Imprint</footer>": "",
    "<article><h1>Tea &amp; toast</h1><p>Boil\n the  water&nbsp;first.<p>Then<b>!</b></article><footer>Kitchen</footer>": "Tea & toast Boil the water first. Then!",
    "<div class='ad'>Buy two</div><article><p>One<br>two</p><script>if (a < b) {}</script><style>p{}</style></article>": "One two",
    "<main><p>An open door</p></main><div class=\"comments\"><p>First!<p>Second, and a longer comment<p>Third</div>": "An open door",
    "<article><p>3 < 4 and 5 > 4</p><!-- hidden > words --><p title='a > b'>end</p></article>": "3 < 4 and 5 > 4 end",
    "<nav><svg viewBox='0 0 9 9' title=\"a > b\" /></nav><article><p>After an icon<svg/> comes text</p></article>": "After an icon comes text",
    "<article><p>Before<svg width=9/><text>drawn words</text></svg> and after</p></article>": "Before and after",
    "<article><h1>Hills</h1><p>They are green in May.</p></article><div id='disqus_thread'><p>Nice pictures, thank you very much indeed.</p></div>": "Hills They are green in May.",
    "<div class='post'><p>Der Zug fährt um neun.</p><div class='kommentare'><p>Das stimmt leider nicht mehr so ganz.</p></div></div>": "Der Zug fährt um neun.",
    "<main><p>The mill turned all night.</p><div class='recirculation'><p>Ten more mills to see this year</p></div><p>Then it stopped.</p></main>": "The mill turned all night. Then it stopped.",
    "<table><tr><td><a>Home</a><br><a>Products</a><br><a>About us</a></td><td><p>Our shop has sold lamps since 1950.</p></td></tr></table>": "Our shop has sold lamps since 1950.",
    "<article><p>" + "word " * 50_000 + "</p></article>": ("word " * 50_000).strip(),
}


def marked_content(page: str) -> str:
    content = re.findall(r"\[\[(.*?)\]\]", page, re.S)
    return " ".join(re.sub(r"</?[bi]>", "", " ".join(content)).split())


def test_labelled_pages_are_read_back():
    weights = pages.learnt_weights()
    for page in pages.LABELLED:
        assert pages.main_text(page.replace("[[", "").replace("]]", ""), weights) == marked_content(page)


def test_layouts_kept_out_of_training():
    framed = framed_pages()
    weights = pages.learnt_weights((*pages.PAGES, *framed[:36]))
    found = [pages.main_text(page.replace("[[", "").replace("]]", ""), weights) == marked_content(page) for page in framed[36:]]
    assert sum(found) >= 0.9 * len(found)


def test_main_text_of_every_row(spark):
    rows = [(i, None if i % 2 else "u", page, "x") for i, page in enumerate(CASES)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r for r in pages.extract_main_text(table).collect()}
    for (i, _, page, _), expected in zip(rows, CASES.values()):
        assert found[i]["text"] == expected and found[i]["n_chars"] == len(expected), page


@pytest.mark.parametrize("piece", ["<", "<a '", "<p ", "<!--", "<b>", "</b>", "<script>", "&", "<svg '", "<svg a=", "<svg/>"])
def test_broken_markup_is_read_in_linear_time(piece):
    pages.main_text(piece * 20_000, pages.learnt_weights())


def test_no_pages(spark):
    assert pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
