"""The workbook inbox as a stream: one current order table from workbooks as they arrive.

The stream's checkpoint remembers which files were read, so each is decoded
once, also after a restart. A micro-batch writes its newest row per order, and
the files that gave no rows with a reason, into folders of its own. Which row
is current depends on the workbooks' times only, so an old workbook that
arrives late replaces nothing newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.tables import WORKBOOK_FILES, check_schema
from basketlens.sources.workbooks import ORDER_FIELDS, RECORD_SCHEMA, workbook_records
from basketlens.streaming.feed import stream_location
from basketlens.streaming.state_table import BATCH_COLUMN

#: What tells the newer of two rows of an order.
NEWER = ("modification_time", "path", "sheet_row")
_ROWS = T.StructType([RECORD_SCHEMA[c] for c in (*ORDER_FIELDS, *NEWER)])
_REJECTED = T.StructType([RECORD_SCHEMA[c] for c in ("path", "modification_time", "status", "reason")])


def watch_folder(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Workbooks dropped into ``folder`` or below it, as a stream of ``path, modification_time, length, content``."""
    raw = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").option("recursiveFileLookup", "true")
           .option("maxFilesPerTrigger", max_files_per_trigger).load(folder))
    return raw.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def watch_table(spark: SparkSession, path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """The same from a growing table of files at ``path``."""
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(WORKBOOK_FILES).option("maxFilesPerTrigger", max_files_per_trigger)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return check_schema(reader.parquet(folder), WORKBOOK_FILES, "workbook_files")


def _newest(rows: DataFrame) -> DataFrame:
    others = [c for c in _ROWS.fieldNames() if c not in ("order_id", *NEWER)]
    newest = rows.groupBy("order_id").agg(F.max(F.struct(*NEWER, *others)).alias("_row"))
    return newest.select("order_id", "_row.*").select(*_ROWS.fieldNames())


def order_writer(path: str):
    """``foreachBatch`` function that stores the orders and the rejected files of new workbooks."""
    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{BATCH_COLUMN}={batch_id}"
        workbook_records(batch).write.mode("overwrite").parquet(f"{path}/records/{own}")
        records = batch.sparkSession.read.schema(RECORD_SCHEMA).parquet(f"{path}/records/{own}")
        _newest(records.where((F.col("record") == "row") & F.col("order_id").isNotNull())).write.mode("overwrite").parquet(f"{path}/orders/{own}")
        empty = (F.col("record") == "file") & ((F.col("status") != "ok") | (F.col("rows") == 0))
        records.where(empty).select(*_REJECTED.fieldNames()).write.mode("overwrite").parquet(f"{path}/rejected/{own}")
    return write


def start_workbook_orders(files: DataFrame, path: str, checkpoint_path: str, available_now: bool = True):
    """Start the stream that keeps the order table at ``path`` current."""
    writer = files.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(order_writer(path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):  # nothing has arrived yet
            raise
        return spark.createDataFrame([], schema)


def read_workbook_orders(spark: SparkSession, path: str) -> DataFrame:
    """One row per order, from the newest workbook that holds it, with that workbook's path."""
    return _newest(_stored(spark, f"{path}/orders", _ROWS)).select(*ORDER_FIELDS, "path")


def read_rejected_files(spark: SparkSession, path: str) -> DataFrame:
    """Files that gave no rows: ``path, modification_time, status, reason``."""
    return _stored(spark, f"{path}/rejected", _REJECTED)
