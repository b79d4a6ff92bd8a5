"""A keyed table maintained by upserts from streaming micro-batches.

Each micro-batch writes its changed rows into its own folder
``batch_id=<n>``; a replayed batch (after a restart) overwrites the same
folder with the same rows, so replays change nothing. The current table is
the row with the highest batch id per key: merge on read, as a grouped
aggregate.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    The checkpoint folder is the shared location named by ``spark.checkpoint.dir``;
    it must be set by whoever configures the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    return f"{base.rstrip('/')}/basketlens/{job}/{uuid.uuid4().hex}"


def upsert_writer(path: str):
    """``foreachBatch`` function writing each micro-batch as its own batch folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    return write


def read_current(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The current rows: per key, the row from the latest batch."""
    try:
        raw = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    others = [c for c in raw.columns if c not in (*keys, BATCH_COLUMN)]
    latest = raw.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *others)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}") for c in others]).select(*schema.fieldNames())
