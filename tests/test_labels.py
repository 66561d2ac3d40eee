"""Labels against a plain Python edit distance, over made-up spellings."""

from __future__ import annotations

import random
from collections import Counter

from feedforge.operators.labels import unify_labels


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(values: list[str | None]) -> dict[str, tuple[int, str | None]]:
    raw = Counter(v for v in values if v is not None)
    spellings: Counter = Counter()
    for text, n in raw.items():
        spellings[text.strip()] += n
    forms: Counter = Counter()
    for text, n in spellings.items():
        forms[text.lower()] += n
    known = [f for f, n in forms.items() if f and n * 100 >= sum(raw.values())]
    found = {}
    for text, n in raw.items():
        form = text.strip().lower()
        near = [(distance(form, k), -forms[k], k) for k in known if distance(form, k) <= 2]
        own = [(-c, s) for s, c in spellings.items() if near and s.lower() == min(near)[2]]
        found[text] = (n, min(own)[1] if near else None)
    return found


def test_every_spelling_finds_its_label(spark):
    rng = random.Random(3)
    proper = ["North", "South", "Überland", "Sooth", "EU"]
    values: list[str | None] = [None, "", " ", "Nowhere at all", "x" * 5000]
    for _ in range(3000):
        text = rng.choice(proper)
        if rng.random() < 0.05:
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "ö", "zz"]) + text[at + 1 :]
        values.append(rng.choice(["", "", "", " ", " ", "\t"]) + rng.choice([text, text, text.upper()]))
    table = spark.createDataFrame([(v, "Tea", 1) for v in values], "region string, category string, label int")
    found = unify_labels(table).collect()
    assert {r["raw_text"]: (r["row_count"], r["label"]) for r in found if r["column_name"] == "region"} == expected(values)
    assert [tuple(r) for r in found if r["column_name"] == "category"] == [("category", "Tea", len(values), "Tea")]


def test_no_labels(spark):
    assert unify_labels(spark.createDataFrame([(None, None)], "region string, category string")).collect() == []
