"""Mixing the sources of a corpus to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.llm.staging import staged
from feedforge.operators.summaries import with_position
from feedforge.workspace import shared_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_rates(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size, target and rate = target / source_size.

    The sources, ordered by code point with null last, take ``weights`` in turn, repeating. They
    share ``share`` times all sizes by weight, but no target exceeds ``most`` times its source's
    size; what is over goes to the others by weight until none is above. Sources without any
    words get rate 0. The table has one row per source and is never collected.
    """
    shared_root(sizes.sparkSession)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.pmod(F.col("place") - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    ranked = staged(
        with_position(totals, [F.col("source").asc_nulls_last()], "place").withColumn("weight", weight), "source-sizes"
    )
    limit = F.col("source_size") * most
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each pass fills at least one more source to its limit, or is the last
        over = limit <= F.col("weight") * level
        state = ranked.agg(
            F.count_if(over).alias("full"),
            F.sum(F.when(over, limit).otherwise(0.0)).alias("used"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if state["full"] == full or not state["open"]:
            break
        full, level = state["full"], (share * words - state["used"]) / state["open"]
    target = F.least(limit, F.col("weight") * level)
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return staged(ranked.select("source", "source_size", target.alias("target"), rate.alias("rate")), "source-rates")


def copies(rate: Column, doc_id: Column, seed: int) -> Column:
    """floor(rate) copies, and one more with the fraction's probability, drawn from the id's hash."""
    draw = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` with source_size, target and copies, how often the mix takes the row.

    ``docs`` needs doc_id and source. Columns of those names that it has already are replaced.
    """
    known = rates.select(F.col("source").alias("_source"), "source_size", "target", F.col("rate").alias("_rate"))
    joined = docs.drop("source_size", "target", "copies").join(known, F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("copies", copies(F.col("_rate"), F.col("doc_id"), seed)).drop("_source", "_rate")


def mix(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as its source's rate says, columns unchanged.

    ``targets`` are the arguments of :func:`source_rates`. Reruns take the same documents. Null
    texts have no words; a source of only such texts is left out, as no copy of it adds words.
    """
    rates = source_rates(docs.select("source", word_count(F.col("text")).alias("size")), **targets)
    known = rates.select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    return (
        docs.join(known, docs["source"].eqNullSafe(known["_source"]))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies(known["_rate"], docs["doc_id"], seed))))
        .select(*[docs[c] for c in docs.columns])
    )
