"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir), works on all rows that the stage before kept, and
returns documents with unchanged columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.llm import exact, language, mixing, packing, queries, simhash
from feedforge.llm.staging import staged, without_ids


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which a language was found."""
    model = language.fit(docs.filter(queries.fold() != 0))
    return without_ids(docs, language.without_language(docs, model))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_ids(docs, simhash.near_duplicates(docs, shingle=3, bits=2).filter("doc_id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of every source repeated or thinned to its target share."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, similar documents side by side, with their token ids."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder, each written before the next reads it."""
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
