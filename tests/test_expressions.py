"""Edge values of dates, bands and histogram bins."""

import datetime as dt
import re

from pyspark.sql import functions as F
from basketlens.functions.dates import parse_mdy_date, utc_date, utc_hour
from basketlens.operators import frequency
from basketlens.operators.cohorts import cohort_revenue_cube
from basketlens.operators.outlook import customers_at
from basketlens.operators.quality import order_data_quality_report
from basketlens.sources import exports
from basketlens.sources.exports import clean_orders, latest_export_rows
from golden import export_frame


def test_dates(spark):
    df = spark.createDataFrame([("7/4/2022",), ("07/04/2022",), ("7/4/2022 10:00",), (" 7/4/2022 ",),
                                ("2/30/2022",), ("",), ("13/1/2023",), ("2022-07-04",), (None,),
                                ("۱۴۰۱/۰۲/۱۰",)], "s string")
    got = [r.d for r in df.select(parse_mdy_date("s").alias("d")).collect()]
    assert got[:4] == [dt.date(2022, 7, 4)] * 4
    assert got[4:] == [None] * 6


def test_utc_helpers_ignore_session_zone(spark):
    ts = dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(utc_date("t").alias("d"), F.unix_micros(utc_hour("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == dt.date(2024, 3, 31)
    assert r.h == int(dt.datetime(2024, 3, 31, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_interval_histogram_lowest_edge(spark):
    # Three customers with mean intervals 5, 15 and 16 days.
    rows = [(1, 1, "3/1/2022", 1, None, 0), (2, 1, "3/6/2022", 1, None, 0),
            (3, 2, "3/1/2022", 1, None, 0), (4, 2, "3/16/2022", 1, None, 0),
            (5, 3, "3/1/2022", 1, None, 0), (6, 3, "3/17/2022", 1, None, 0)]
    o = clean_orders(export_frame(spark, rows))
    got = {r.centre: r.customers for r in frequency.interval_histogram(o).collect()}
    assert got == {10.0: 2, 20.0: 1}


def test_latest_export_wins(spark):
    old = export_frame(spark, [(1, 1, "3/1/2022", 100, None, 0)],
                       exported_at=dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))
    new = export_frame(spark, [(1, 1, "bad", 200, None, 0)], source_file="exports/b.xlsx",
                       exported_at=dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc))
    both = old.unionByName(new).unionByName(new)
    assert float(latest_export_rows(both).first().basket) == 200
    assert clean_orders(both).count() == 0


def test_export_rows_are_dealt_by_order_before_they_are_sorted(spark, capsys):
    export = spark.createDataFrame([], "order_id long, exported_at timestamp, source_file string, sheet_row int")
    latest_export_rows(export.unionAll(export).repartition(3)).explain()
    plan = capsys.readouterr().out
    assert "Sort" in plan and "Sort" not in plan[plan.index("hashpartitioning(order_id"):]


def test_more_rows_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_TASK", 100)
    rows = spark.range(5000).select((F.col("id") % 2500).alias("order_id"), F.lit(1).alias("sheet_row"), F.lit("f").alias("source_file"),
                                    F.lit(dt.datetime(2023, 1, 1)).alias("exported_at"))
    tasks = [r.n for r in latest_export_rows(rows).groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(tasks) == 2500 and max(tasks) < 120


def test_more_rows_take_more_tasks_in_every_grouping(spark, monkeypatch, capsys):
    monkeypatch.setattr(exports, "ROWS_PER_TASK", 10)
    orders = spark.createDataFrame([(i, i % 50, dt.date(2023, 1, 1 + i % 28), None, None, None) for i in range(300)],
                                   "order_id long, user_id long, created_at date, basket decimal(18,2), discount_type int, discount_cost decimal(18,2)")
    accounts = spark.createDataFrame([], "user_id long, city string, channel string")
    by_customer, by_day, by_order = (rf"hashpartitioning\({k}, 31\)" for k in (r"user_id#\w+", r"user_id#\w+, created_at#\w+", r"order_id#\w+"))
    export = orders.withColumn("created_at", F.col("created_at").cast("string"))
    types = spark.createDataFrame([], "discount_type int, active boolean")
    results = [
        (customers_at(orders, [dt.date(2023, 1, 9)], 30), (by_customer, by_day)),
        (cohort_revenue_cube(orders, accounts), (by_customer, by_day)),
        (order_data_quality_report(export, types, accounts), (by_customer, by_day, by_order)),
    ]
    for result, wanted in results:
        result.explain()
        plan = capsys.readouterr().out
        assert all(re.search(keys, plan) for keys in wanted), plan
