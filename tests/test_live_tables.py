"""Tables that follow a stream: restarts, late and corrected orders. All orders and workbooks are invented for the tests."""

import datetime as dt
import io
import random
import zipfile
from decimal import Decimal

import pytest

from basketlens.operators.frequency import customer_profile
from basketlens.sources.tables import WORKBOOK_FILES
from basketlens.streaming import inbox

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ORDERS = "order_id long, user_id long, created_at date, basket decimal(18,2), discount_type int, discount_cost decimal(18,2)"


def history_rows(source):
    day = dt.date(2023, 1, 1)
    return [(i, source.choice([1, 2, 3, 4, None]), day + dt.timedelta(days=source.randrange(300)), source.choice([None, Decimal(i)]), None, None) for i in range(60)]


def feed_rows(source):
    """Placements, changes of amount, cancellations and a change of customer, some for exported orders, some delivered twice."""
    rows = []
    for i in range(200):
        kind = source.choice(["placed", "placed", "amended", "cancelled"])
        at = T0 + dt.timedelta(hours=source.randrange(5000))
        basket = None if kind == "cancelled" else Decimal(source.randrange(100))
        rows.append((i, source.randrange(40, 110), source.choice([1, 2, 5, None]), kind, at, at, basket, None, None))
    return rows + rows[::9]


def workbook(rows):
    cells = "".join(f"<row r='{i}'>" + "".join(f"<c r='{c}{i}' t='inlineStr'><is><t>{v}</t></is></c>" for c, v in zip("AB", row)) + "</row>" for i, row in enumerate([("order_id", "basket"), *rows], 1))
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    relations = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook xmlns='{main}' xmlns:r='{relations}'><sheets><sheet name='orders' sheetId='1' r:id='rId1'/></sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships xmlns='http://schemas.openxmlformats.org/package/2006/relationships'><Relationship Id='rId1' Type='worksheet' Target='worksheets/sheet1.xml'/></Relationships>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet xmlns='{main}'><sheetData>{cells}</sheetData></worksheet>")
    return bytearray(out.getvalue())


def test_inbox_reads_each_workbook_once_and_keeps_the_newest(spark, scratch):
    arrivals = [
        [("new.xlsx", 5, workbook([(1, 50), (2, 20)])), ("~$new.xlsx", 5, bytearray(b"x"))],
        [("old.xlsx", 1, workbook([(1, 10), (3, 30)])), ("broken.xlsx", 6, bytearray(b"PK"))],
        [("later.xlsx", 9, workbook([(2, "")]))],
    ]
    for i, files in enumerate(arrivals):
        rows = [(name, T0 + dt.timedelta(days=day), len(content), content) for name, day, content in files]
        spark.createDataFrame(rows, WORKBOOK_FILES).coalesce(1).write.mode("append").parquet(f"{scratch}/files")
        stream = inbox.watch_table(spark, f"{scratch}/files")
        inbox.start_workbook_orders(stream, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    found = {r.order_id: (r.basket, r.path) for r in inbox.read_workbook_orders(spark, f"{scratch}/table").collect()}
    assert found == {1: (Decimal(50), "new.xlsx"), 2: (None, "later.xlsx"), 3: (Decimal(30), "old.xlsx")}
    assert {r.path: r.status for r in inbox.read_rejected_files(spark, f"{scratch}/table").collect()} == {"~$new.xlsx": "lock", "broken.xlsx": "unreadable"}
    assert spark.read.parquet(f"{scratch}/table/records").where("record = 'file'").count() == 5


def test_inbox_folder_of_workbooks(spark, scratch):
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/inbox/other")  # files that are no workbooks
    with open(f"{scratch}/inbox/a.xlsx", "wb") as file:
        file.write(workbook([(7, 70)]))
    inbox.start_workbook_orders(inbox.watch_folder(spark, f"{scratch}/inbox"), f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    assert [r.order_id for r in inbox.read_workbook_orders(spark, f"{scratch}/table").collect()] == [7]
