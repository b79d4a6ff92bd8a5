"""The combined order history: which source decides, and what it leaves out."""

import datetime as dt

from basketlens.plans import runs
from basketlens.sources.combined import combined_orders
from basketlens.sources.tables import ORDER_FEED
from golden import export_frame
from test_stream_and_merge import ev
from test_workbooks import files, make_xlsx


def test_first_source_decides(spark):
    # Invented orders: 1 is live, 2 cancelled in the feed but exported, 3 only exported,
    # 4 exported with an unreadable date, 5 only in workbooks, 6 too old.
    events = spark.createDataFrame([ev(1, 1, 7, "placed", 0, basket=150), ev(2, 2, 8, "placed", 1), ev(3, 2, 8, "cancelled", 2),
                                    ev(1, 1, 7, "placed", 0, basket=150)], ORDER_FEED)
    export = export_frame(spark, [(1, 7, "3/1/2022", 100, None, 0), (2, 8, "3/1/2022", 100, None, 0),
                                  (3, None, "3/2/2022", None, 1, 10), (4, 9, "soon", 70, None, 0)])
    header = ["order_id", "user_id", "created_at", "basket"]
    sheets = files(spark, [("in/a.xlsx", make_xlsx(header, [[4, 9, "3/3/2022", 70], [5, 9, "3/3/2022", 60], [None, 9, "3/3/2022", 1]])),
                           ("in/b.xlsx", make_xlsx(header, [[5, 9, "3/4/2022", 65], [6, 9, "1/1/2022", 5]]))])
    got = {r.order_id: (r.source, r.created_at, r.basket and int(r.basket)) for r in combined_orders(events, export, sheets).collect()}
    assert got == {1: ("feed", dt.date(2024, 1, 1), 150), 3: ("export", dt.date(2022, 3, 2), None),
                   5: ("workbook", dt.date(2022, 3, 4), 65)}


def test_rerun_replaces(spark, data_dir, scratch):
    once = runs.combine_orders_job(spark, f"{data_dir}/odd", scratch).count()
    assert runs.combine_orders_job(spark, f"{data_dir}/odd", scratch).count() == once > 0
