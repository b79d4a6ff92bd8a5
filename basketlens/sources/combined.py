"""One order history from the live feed, the weekly exports and the inbox workbooks.

An order is taken from the first source that knows it, in that order, and only
that source decides its values and whether it counts: an order cancelled in
the feed does not come back from an old export.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import as_date, parse_mdy_date, utc_date
from basketlens.sources.exports import DEFAULT_CUTOFF, ORDER_COLUMNS, latest_export_rows
from basketlens.sources.workbooks import workbook_records
from basketlens.streaming.feed import distinct_events, order_state

SOURCES = ("feed", "export", "workbook")


def _latest_workbook_rows(files: DataFrame) -> DataFrame:
    rows = workbook_records(files).where((F.col("record") == "row") & F.col("order_id").isNotNull())
    latest = Window.partitionBy("order_id").orderBy(*map(F.desc, ("modification_time", "path", "sheet_row")))
    return rows.withColumn("_latest", F.row_number().over(latest)).where(F.col("_latest") == 1)


def combined_orders(events: DataFrame, export: DataFrame, files: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """``order_id, user_id, created_at, basket, discount_type, discount_cost, source`` of every order after the cutoff."""
    state = order_state(distinct_events(events))
    known = (
        state.withColumn("created_at", F.when(F.col("status") != "cancelled", utc_date("placed_at"))),
        latest_export_rows(export).withColumn("created_at", parse_mdy_date("created_at")),
        _latest_workbook_rows(files),
    )
    rows = reduce(DataFrame.union, [df.select(*ORDER_COLUMNS, F.lit(place).alias("_place")) for place, df in enumerate(known)])
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("_place"))
    return (rows.withColumn("_first", first).where((F.col("_first") == 1) & (F.col("created_at") > F.lit(as_date(cutoff))))
            .select(*ORDER_COLUMNS, F.element_at(F.array(*map(F.lit, SOURCES)), F.col("_place") + 1).alias("source")))
