"""Misspelled labels assigned to the proper ones, so that summaries don't split a label over many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unify_labels(rows: DataFrame, columns: Sequence[str] = ("region", "category"), percent: int = 1, edits: int = 2) -> DataFrame:
    """Per column and distinct text in it: column_name, raw_text, row_count and label.

    Texts are compared without white space at their ends and in lower case. A form is known when at
    least ``percent`` of the column's values have it. Any other form belongs to the known one that
    the fewest insertions, deletions and replacements of characters lead to, ``edits`` at most;
    among equals to the more frequent, then to the lesser by code point. The label is the known
    form's most frequent spelling, or NULL where no known form is near. NULLs are left out.

    A column has at most 100 / ``percent`` known forms, so they are broadcast whatever the size of the
    table, and only distinct texts are compared with them.
    """
    texts = (
        rows.unpivot([], list(columns), "column_name", "raw_text")
        .filter("raw_text IS NOT NULL")
        .groupBy("column_name", "raw_text")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("spelling", F.regexp_replace("raw_text", r"(?U)\A\s+|\s+\z", ""))
        .withColumn("form", F.lower("spelling"))
    )
    spellings = texts.groupBy("column_name", "form", "spelling").agg(F.sum("row_count").alias("n"))
    forms = spellings.groupBy("column_name", "form").agg(
        F.sum("n").alias("n"), F.min(F.struct((-F.col("n")).alias("rank"), "spelling"))["spelling"].alias("label")
    )
    totals = texts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    known = forms.join(F.broadcast(totals), "column_name").filter((F.col("form") != "") & (F.col("n") * 100 >= F.col("total") * percent))
    known = known.select("column_name", F.col("form").alias("known"), (-F.col("n")).alias("rank"), "label")
    near = forms.select("column_name", "form").join(F.broadcast(known), "column_name")
    near = near.withColumn("distance", F.levenshtein("form", "known", edits)).filter("distance >= 0")
    best = near.groupBy("column_name", "form").agg(F.min(F.struct("distance", "rank", "known", "label"))["label"].alias("label"))
    return texts.join(best, ["column_name", "form"], "left").select("column_name", "raw_text", "row_count", "label")
