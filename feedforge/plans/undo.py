"""Taking back a bad load: all five tables return to their rows before it.

Every run starts by replacing Bronze, so whatever any table was loaded with since then belongs to
the latest run and is dropped. The loads before can be taken back one after another, as far as the
tables keep them, and the batch can be loaded again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedforge.tables import Layers, stored, take_back_loads


def undo_last_load(spark: SparkSession, layers: Layers) -> None:
    """Return all five tables to their state before the latest run.

    A table that the run created is left empty. A run that failed half-way and was started again
    counts as two. Raises ``ValueError`` when there is no load to take back.
    """
    bronze = stored(spark, layers.name(layers.bronze))
    if bronze is None or not bronze.load:
        raise ValueError(f"{layers.schema} holds no load to take back")
    # Bronze goes last: until then it tells where the run began, so an interrupted undo can be repeated.
    for table in reversed(layers.all_tables()):
        if stored(spark, layers.name(table)) is not None:
            take_back_loads(spark, layers, table, bronze.load)
