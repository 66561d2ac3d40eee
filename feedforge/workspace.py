"""Where jobs keep their tables and lineage cuts: a shared folder named by the session.

On a cluster the folder is the one set as ``spark.checkpoint.dir``, which every executor
can reach. Only when the session names none, as in a local test, is a fresh temporary
folder taken and set as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from feedforge.tables import Layers


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new temporary folder when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="feedforge-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_layers(spark: SparkSession, label: str) -> Layers:
    """A new, uniquely named schema and data folder for one run of a job.

    Silver is stored bucketed by transaction id into as many buckets as the session's
    shuffle partitions, so upserts shuffle only their batch.
    """
    tag = uuid.uuid4().hex[:10]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return Layers(
        root=f"{shared_root(spark)}/feedforge/{label}-{tag}",
        schema=f"{label}_{tag}",
        silver_buckets=buckets,
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new folder path under the shared root for one run's files."""
    return f"{shared_root(spark)}/feedforge/{label}-{uuid.uuid4().hex[:10]}"
