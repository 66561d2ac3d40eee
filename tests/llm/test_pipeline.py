"""Every stage of the corpus pipeline, and all of them together, on a small made-up corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from feedforge.llm.staging import staged

WORDS = {
    "en": "the house and the river with many old stones near which people often walk home".split(),
    "de": "das Haus und der Fluss mit vielen alten Steinen an dem die Leute oft heimgehen".split(),
}


@pytest.fixture(scope="module")
def documents(spark):
    rng, rows = random.Random(5), []
    for i in range(200):
        lang = "de" if i % 3 else "en"
        rows.append((i, f"s{i % 4}", lang, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randrange(20, 60))), i))
    rows += [(200 + i, "s1", rows[i][2], rows[i][3].replace(" ", "\n"), i) for i in range(10)]  # equal but for white space
    rows += [(i, *rows[i][1:]) for i in range(5)]  # repeated rows
    rows += [(300, "s1", "en", None, 0), (301, None, None, "12 34", 0), (302, "s2", "en", "", 0)]
    return staged(spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, source_size int"), "corpus")


def test_stages_keep_what_they_promise(spark, documents):
    stages, docs = dict(corpus_pipeline.STAGES), documents

    def after(name):
        found = staged(stages[name](spark, docs, ""), "stage")
        assert name == "pack" or found.columns == documents.columns
        return found

    docs = after("language")
    assert {r.doc_id for r in docs.collect()} == set(range(210))
    docs = after("exact copies")
    assert sorted(r.doc_id for r in docs.collect()) == list(range(200))
    docs = after("near copies")
    assert docs.count() == docs.select("doc_id").distinct().count() >= 190
    kept = {r.doc_id: r.text for r in docs.collect()}
    docs = after("mix")
    mixed = docs.collect()
    assert mixed and all(kept[r.doc_id] == r.text for r in mixed)
    assert {r.doc_id for r in after("pack").collect()} == {r.doc_id for r in mixed}


def test_run_over_an_empty_table(spark, documents, tmp_path):
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
