"""The order cleaning job: raw weekly exports to one typed row per order.

An order can appear in several exports (next week's copy, a later
correction, a late row, a file loaded twice). The row that counts is the one
from the latest export; ties go to the larger ``source_file``, then the larger
``sheet_row``. Only then is the order's date parsed and the cutoff applied, so
an order whose latest row has a bad or early date is dropped even if an older
copy was fine.

Scale: the only shuffle is one hash exchange on ``order_id``, which is
near-unique, so it does not skew, however hot a customer is. Rows are dealt
before they are sorted: few orders repeat within one part of an export, so
looking for the latest row there would sort the whole part for little. Columns a query does not
use are pruned through the window down to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import as_date, month_start, parse_mdy_date

DEFAULT_CUTOFF = _dt.date(2022, 1, 1)

ORDER_COLUMNS = ("order_id", "user_id", "created_at", "basket", "discount_type", "discount_cost")

REASON_BAD_DATE = "bad_date"
REASON_BEFORE_CUTOFF = "before_cutoff"


# Export columns that order the copies of an order, latest first.
LATEST_FIRST = ("exported_at", "source_file", "sheet_row")


#: Rows that a task sorts or groups at a time, whatever the size of the table.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks that take about ``ROWS_PER_TASK`` of a stored table each, and at least as many as run at once.

    Left to itself, Spark sizes tasks by stored bytes, and orders take many
    times more memory than that. Counting a Parquet table reads only its footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` of a stored table with all of a key in one task and about ``ROWS_PER_TASK`` in each."""
    return rows.repartition(tasks_for(rows), key)


def latest_export_rows(export: DataFrame) -> DataFrame:
    """One row per ``order_id``: the row of its latest export, all columns.

    Rows that tie on ``exported_at, source_file, sheet_row`` are copies of
    one sheet row, so whichever is kept, the output depends neither on row
    order nor on repeats.
    """
    latest = Window.partitionBy("order_id").orderBy(*[F.desc(c) for c in LATEST_FIRST])
    return (dealt(export, "order_id").withColumn("_latest", F.row_number().over(latest))
            .where(F.col("_latest") == 1).drop("_latest"))


def _after_cutoff(date_col, cutoff) -> F.Column:
    return date_col > F.lit(as_date(cutoff))


def clean_orders(export: DataFrame, cutoff: str | _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The clean order table every analysis reads.

    Columns: ``order_id, user_id, created_at (date), basket, discount_type,
    discount_cost``; one row per kept order. A null ``discount_type`` means no
    discount and stays null.
    """
    latest = latest_export_rows(export)
    orders = latest.select(
        "order_id", "user_id", parse_mdy_date("created_at").alias("created_at"),
        "basket", "discount_type", "discount_cost",
    )
    return orders.where(_after_cutoff(F.col("created_at"), cutoff))


def rejected_export_rows(export: DataFrame, cutoff: str | _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Raw export rows whose own date fails, each once, with the reason.

    ``bad_date``: ``created_at`` is null or does not begin with a real
    ``M/D/YYYY`` date. ``before_cutoff``: the date is on or before the cutoff.
    Being superseded by a later export is not a rejection. Repeated identical
    rows (same ``source_file`` and ``sheet_row``) give one row.
    """
    parsed = parse_mdy_date("created_at")
    reason = (F.when(parsed.isNull(), F.lit(REASON_BAD_DATE))
              .when(~_after_cutoff(parsed, cutoff), F.lit(REASON_BEFORE_CUTOFF)))
    rows = export.select(
        "source_file", "sheet_row", "order_id",
        F.col("created_at").alias("raw_created_at"), reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
    return rows.dropDuplicates(["source_file", "sheet_row"])


def write_clean_orders(orders: DataFrame, path: str) -> None:
    """Store the clean table partitioned by order month; a rerun replaces it."""
    (orders.withColumn("order_month", F.date_format(month_start("created_at"), "yyyy-MM"))
     .hint("rebalance", F.col("order_month"))  # few files for each month, however many tasks clean the orders
     .write.mode("overwrite").partitionBy("order_month").parquet(path))


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Store the rejected rows with their reasons; a rerun replaces them."""
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)


def read_clean_orders(spark, path: str) -> DataFrame:
    """Read a stored clean table back; the month partitions prune date filters."""
    return spark.read.parquet(path).select(*ORDER_COLUMNS)


# Reference SQL (DuckDB dialect) for the clean order table, over a view named
# order_export. Other reference queries start from this common table
# expression and read the view ``orders`` it defines.
CLEAN_ORDERS_SQL = """
WITH ranked_export AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY exported_at DESC, source_file DESC, sheet_row DESC) AS rn
  FROM order_export
), parsed_export AS (
  SELECT order_id, user_id,
         CAST(try_strptime(regexp_extract(trim(created_at), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}', 0),
                           '%m/%d/%Y') AS DATE) AS created_at,
         basket, discount_type, discount_cost
  FROM ranked_export WHERE rn = 1
), orders AS (
  SELECT * FROM parsed_export WHERE created_at > DATE '2022-01-01'
)
"""

LOAD_ORDERS_SQL = CLEAN_ORDERS_SQL + "SELECT * FROM orders"

QUARANTINE_ORDER_ROWS_SQL = """
WITH parsed AS (
  SELECT DISTINCT source_file, sheet_row, order_id, created_at AS raw_created_at,
         CAST(try_strptime(regexp_extract(trim(created_at), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}', 0),
                           '%m/%d/%Y') AS DATE) AS d
  FROM order_export
)
SELECT source_file, sheet_row, order_id, raw_created_at,
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'before_cutoff' END AS reason
FROM parsed WHERE d IS NULL OR d <= DATE '2022-01-01'
"""
