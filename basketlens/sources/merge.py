"""Incremental maintenance of the order table from weekly export batches.

Every export is one batch: its rows, one per ``order_id``, are upserted as a
delta folder of their own. A run takes all exports after the recorded
watermark (the last merged ``exported_at``) in one pass and then records the
new watermark. The current table is merged on read: per ``order_id`` the row
with the latest ``(exported_at, source_file, sheet_row)`` over all deltas.
Because "latest wins" is associative and idempotent, the result equals a single
pass over all rows whatever the batch split, and a replayed batch changes
nothing: a restart after a crash replaces the same delta folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.sources.exports import ROWS_PER_TASK, latest_export_rows

MERGED_COLUMNS = ("order_id", "user_id", "created_at", "basket", "discount_type", "discount_cost",
                  "source_file", "exported_at")
BATCH_COLUMN = "batch"


def _read_or_none(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def merged_watermark(spark: SparkSession, log_path: str) -> int | None:
    """The last merged ``exported_at`` in UTC microseconds (None before the first run)."""
    log = _read_or_none(spark, log_path)
    return None if log is None else log.agg(F.max("merged_through")).first()[0]


def export_upserts(export: DataFrame, tasks: int) -> DataFrame:
    """One row per export and ``order_id``, with the export's ``batch``.

    Rows are dealt by range, which keeps an export in one task or, if it is
    large, in a few. So the tasks that look for the latest rows can also write
    them, in few files per export.
    """
    latest = Window.partitionBy(BATCH_COLUMN, "order_id").orderBy(F.desc("source_file"), F.desc("sheet_row"))
    return (export.select(*MERGED_COLUMNS, "sheet_row", F.unix_micros("exported_at").alias(BATCH_COLUMN))
            .repartitionByRange(tasks, BATCH_COLUMN, "order_id")
            .withColumn("_latest", F.row_number().over(latest)).where(F.col("_latest") == 1).drop("_latest"))


def merge_pending_batches(spark: SparkSession, export: DataFrame, table_path: str, log_path: str) -> int | None:
    """Upsert every export after the watermark; returns the new watermark, or None when nothing was pending."""
    mark = merged_watermark(spark, log_path)
    pending = export if mark is None else export.where(F.col("exported_at") > F.timestamp_micros(F.lit(mark)))
    through, rows = pending.agg(F.max(F.unix_micros("exported_at")), F.count("exported_at")).first()
    if through is None:
        return None
    known = pending.where(F.col("exported_at") <= F.timestamp_micros(F.lit(through)))
    tasks = 2 * rows // ROWS_PER_TASK + 1  # ranges come from a sample, so some hold far more rows than others
    (export_upserts(known, tasks).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(table_path))
    spark.createDataFrame([(through,)], "merged_through bigint").write.mode("overwrite").parquet(f"{log_path}/through={through}")
    return through


def current_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged order table: one row per ``order_id``, latest export wins."""
    return latest_export_rows(spark.read.parquet(table_path).drop(BATCH_COLUMN)).select(*MERGED_COLUMNS)


MERGE_EXPORT_BATCHES_SQL = """
SELECT order_id, user_id, created_at, basket, discount_type, discount_cost, source_file, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, source_file DESC, sheet_row DESC) AS rn
      FROM order_export) WHERE rn = 1
"""
