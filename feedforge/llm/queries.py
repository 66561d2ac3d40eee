"""The corpus jobs bound to a folder of Parquet tables: documents, pages and embeddings."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import (
    codes,
    exact,
    language,
    licenses,
    mixing,
    packing,
    pages,
    piecewise,
    repeats,
    scoring,
    simhash,
    vectors,
    whitening,
)
from feedforge.llm.staging import staged


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A document's fold, from the CRC-32 of its id as text; one fold is held out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays among those of equal text."""
    return exact.deduplicate(load(spark, tables_dir, "documents"))


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(load(spark, tables_dir, "documents"), shingle=3, bits=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the mix of sources takes from it."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.with_copies(docs, mixing.source_rates(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return packing.pack(load(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its predicted language; one fold of the documents is never learnt from."""
    docs = load(spark, tables_dir, "documents")
    model = language.fit(docs.filter(fold() != 0))
    return language.identify(docs, model).select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left of it without strings that occur earlier."""
    return repeats.remove_repeats(load(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of close ones and its group."""
    return vectors.near_duplicate_vectors(load(spark, tables_dir, "embeddings"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return licenses.scan_licenses(load(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page with its main text."""
    return pages.extract_main_text(load(spark, tables_dir, "pages"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model that never saw the held-out fold."""
    docs = load(spark, tables_dir, "documents")
    scores = scoring.score_texts(docs, docs.filter(fold() != 1))
    return scores.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector's short code, with its error, that of all vectors of its label, and the codebooks' hash."""
    coded, books = codes.compress_vectors(load(spark, tables_dir, "embeddings"))
    coded = staged(coded, "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    together = coded.join(staged(errors, "label-errors"), F.col("label").eqNullSafe(F.col("of")))
    return together.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piecewise fingerprint, and how alike it is to an edited copy's and to the next document's."""
    return piecewise.edited_likeness(load(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector along the 16 main directions, each scaled to variance one."""
    return whitening.whiten(load(spark, tables_dir, "embeddings"))
