"""Table reads and intermediate results on storage that every executor reaches."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor reaches.

    It comes from ``spark.checkpoint.dir``. Only a session that names none (a
    local one, as in tests) gets a temporary folder of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoint-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """The rows of df written to the shared folder, with their lineage cut."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """The rows of df written as a new Parquet table in the shared folder, and read again."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int, most_bytes: int = 1 << 25) -> DataFrame:
    """df (cheap to count, so best stored) marked for broadcasting if its rows fit in most_bytes; else a shuffle joins it."""
    return F.broadcast(df) if df.count() * row_bytes <= most_bytes else df
