"""Restart and replay laws of the feed stream and of the batch merge."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.sources import merge
from basketlens.sources.tables import ORDER_FEED
from golden import export_frame

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ev(eid, oid, uid, kind, hours, late_hours=0.0, basket=100, cost=0, dtype=None):
    t = T0 + dt.timedelta(hours=hours)
    amt = None if kind == "cancelled" else Decimal(basket)
    c = None if kind == "cancelled" else Decimal(cost)
    return (eid, oid, uid, kind, t, t + dt.timedelta(hours=late_hours), amt, dtype, c)


# Invented feed events: order 1 is placed, amended and cancelled (the
# cancellation arrives weeks late); order 2 is delivered twice; order 3 is a guest.
BATCH_1 = [ev(1, 1, 7, "placed", 0), ev(2, 1, 7, "amended", 2, basket=150), ev(3, 2, 8, "placed", 5),
           ev(3, 2, 8, "placed", 5)]
BATCH_2 = [ev(3, 2, 8, "placed", 5), ev(4, 3, None, "placed", 30, late_hours=30), ev(5, 1, 7, "cancelled", 3, late_hours=500)]


def write_feed_file(spark, rows, folder, name):
    spark.createDataFrame(rows, ORDER_FEED).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


STORES = {"heap": "HDFSBackedStateStoreProvider", "disk": "RocksDBStateStoreProvider"}


EXPORTS = [  # invented weekly exports: order 1 is corrected later, order 2 arrives late
    ((1, 1, "3/1/2022", 100, None, 0), "a.xlsx", dt.datetime(2022, 3, 7, tzinfo=dt.timezone.utc)),
    ((1, 1, "3/1/2022", 100, None, 0), "b.xlsx", dt.datetime(2022, 3, 14, tzinfo=dt.timezone.utc)),
    ((1, 1, "3/1/2022", 90, 1, 10), "c.xlsx", dt.datetime(2022, 4, 4, tzinfo=dt.timezone.utc)),
    ((2, 5, "3/2/2022", 40, None, 0), "c.xlsx", dt.datetime(2022, 4, 4, tzinfo=dt.timezone.utc)),
    ((3, 6, "bad", 70, None, 0), "d.xlsx", dt.datetime(2022, 5, 2, tzinfo=dt.timezone.utc)),
]


def export_table(spark):
    frames = [export_frame(spark, [o], source_file=f, exported_at=t) for o, f, t in EXPORTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.unionByName(frames[2])


@pytest.mark.parametrize("arrivals", [["2022-06-01"], ["2022-03-08", "2022-06-01"], ["2022-03-08", "2022-03-15", "2022-04-05", "2022-06-01"]])
def test_merge_equals_single_pass(spark, scratch, arrivals):
    export, table, log = export_table(spark), f"{scratch}/t", f"{scratch}/log"
    for known_until in arrivals:  # the same exports, arriving in one, two or four runs
        assert merge.merge_pending_batches(spark, export.where(F.col("exported_at") < known_until), table, log) is not None
    got = merge.current_orders(spark, table)
    rows = {r.order_id: (r.basket, r.discount_type, r.source_file, r.created_at) for r in got.collect()}
    assert rows == {1: (Decimal("90.00"), 1, "c.xlsx", "3/1/2022"), 2: (Decimal("40.00"), None, "c.xlsx", "3/2/2022"),
                    3: (Decimal("70.00"), None, "d.xlsx", "bad")}
    assert merge.merge_pending_batches(spark, export, table, log) is None
    # The log of the last run is lost: its exports are merged again and change nothing.
    assert merge.merge_pending_batches(spark, export, table, f"{scratch}/new-log") is not None
    assert sorted(merge.current_orders(spark, table).collect()) == sorted(tuple(r) for r in got.collect())


@pytest.mark.parametrize("tasks", [1, 4])
def test_upserts_move_rows_once(spark, tasks):
    # Invented exports that repeat orders 1 and 2 and one without an id.
    weeks = [export_frame(spark, [(i, i, "3/1/2022", 10 * week + place, None, 0) for place, i in enumerate([1, 2, 3, None, 2, 1, None])],
                          source_file=f"{week}.xlsx", exported_at=dt.datetime(2022, 3, week, tzinfo=dt.timezone.utc)) for week in (1, 2, 3)]
    upserts = merge.export_upserts(weeks[0].union(weeks[1]).union(weeks[2]).union(weeks[2]), tasks)
    assert upserts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = sorted((r.source_file, str(r.order_id), int(r.basket)) for r in upserts.collect())
    assert got == [(f"{week}.xlsx", i, 10 * week + place) for week in (1, 2, 3) for i, place in (("1", 5), ("2", 4), ("3", 2), ("None", 6))]
