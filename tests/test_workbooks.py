"""Workbook decoding: header matching, blanks, shared and inline strings, both date systems."""

import datetime as dt
import io
import tracemalloc
import zipfile
from decimal import Decimal

import pyarrow as pa

from basketlens.sources import workbooks
from basketlens.sources.workbooks import _decoder, parse_workbook, workbook_audit, workbook_records, workbook_rows
from basketlens.sources.tables import WORKBOOK_FILES

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def cell(ref, value, shared):
    if value is None:
        return ""
    if isinstance(value, tuple) and value[0] == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{value[1]}</t></is></c>'
    if isinstance(value, str):
        shared.append(value)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def make_xlsx(header, rows, date1904=False, notes=True) -> bytes:
    shared = []
    cols = "ABCDEFGH"
    xml_rows = ["<row r=\"1\">" + "".join(cell(f"{cols[i]}1", h, shared) for i, h in enumerate(header)) + "</row>"]
    for n, r in enumerate(rows, start=2):
        xml_rows.append(f'<row r="{n}">' + "".join(cell(f"{cols[i]}{n}", v, shared) for i, v in enumerate(r)) + "</row>")
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    notes_sheet = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2"><v>999</v></c></row></sheetData></worksheet>'
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    wb = (f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}">{pr}<sheets><sheet name="orders" sheetId="1" r:id="rId1"/>'
          + ('<sheet name="notes" sheetId="2" r:id="rId2"/>' if notes else "") + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
            "</Relationships>")
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", notes_sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def files(spark, items):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, t, len(c), c) for p, c in items], WORKBOOK_FILES)


def test_rows_and_audit(spark):
    a = make_xlsx(["order_id", "user_id", "created_at", "basket", "discount_type", "discount_cost"],
                  [[1, 1, "1/31/2022", 100000, 1, 10000], [2, 1, ("inline", "2/28/2022 10:00"), 50000, None, 0],
                   [None, None, None, None, None, None], [3, None, 44620.75, "70000.5", 2, 5000]])
    # Header names differ in case and space, columns are reordered, and the 1904 system is declared.
    b = make_xlsx([" Basket ", "ORDER_ID", "Created_At", "user_id"], [[60000, 6, 42430, 2], [1, 7, "2/30/2022", 2]],
                  date1904=True)
    lock = b"locked"
    broken = a[: len(a) // 2]
    df = files(spark, [("in/a.xlsx", a), ("in/b.xlsx", b), ("in/~$a.xlsx", lock), ("in/c.xlsx", broken)])
    rows = {(r.path, r.sheet_row): r for r in workbook_rows(df).collect()}
    assert set(rows) == {("in/a.xlsx", 2), ("in/a.xlsx", 3), ("in/a.xlsx", 5), ("in/b.xlsx", 2), ("in/b.xlsx", 3)}
    r = rows[("in/a.xlsx", 2)]
    assert (r.order_id, r.user_id, r.created_at, r.basket, r.discount_type, r.discount_cost) == (
        1, 1, dt.date(2022, 1, 31), Decimal("100000.00"), 1, Decimal("10000.00"))
    assert rows[("in/a.xlsx", 3)].created_at == dt.date(2022, 2, 28)
    assert rows[("in/a.xlsx", 3)].discount_type is None
    r = rows[("in/a.xlsx", 5)]
    assert r.created_at == dt.date(2022, 2, 28) and r.basket == Decimal("70000.50") and r.user_id is None
    r = rows[("in/b.xlsx", 2)]
    assert (r.order_id, r.user_id, r.basket, r.created_at) == (6, 2, Decimal("60000.00"), dt.date(2020, 3, 2))
    assert rows[("in/b.xlsx", 3)].created_at is None
    audit = {r.path: (r.status, r.rows, r.bad_dates, r.date_system) for r in workbook_audit(df).collect()}
    assert audit == {"in/a.xlsx": ("ok", 3, 0, 1900), "in/b.xlsx": ("ok", 2, 1, 1904),
                     "in/~$a.xlsx": ("lock", 0, 0, None), "in/c.xlsx": ("unreadable", 0, 0, None)}


def test_ingest_skips_done_files(spark, scratch):
    from basketlens.sources.workbooks import ingest_workbooks
    a = make_xlsx(["order_id", "created_at"], [[1, "3/3/2022"], [2, "3/4/2022"]])
    df = files(spark, [("in/a.xlsx", a), ("in/~$a.xlsx", b"x")])
    table, rejected, log = f"{scratch}/t", f"{scratch}/r", f"{scratch}/l"
    assert ingest_workbooks(spark, df, table, rejected, log) is not None
    assert ingest_workbooks(spark, df, table, rejected, log) is None
    assert spark.read.parquet(table).count() == 2
    assert [r.path for r in spark.read.parquet(rejected).collect()] == ["in/~$a.xlsx"]


def test_rows_of_a_stopped_run_count_once(spark, scratch):
    from basketlens.sources.workbooks import ingest_workbooks, ingested_rows
    first = ("in/a.xlsx", make_xlsx(["order_id", "created_at"], [[1, "3/3/2022"], [2, "3/4/2022"]]))
    second = ("in/b.xlsx", make_xlsx(["order_id", "created_at"], [[3, "3/5/2022"]]))
    table, rejected, log = f"{scratch}/t", f"{scratch}/r", f"{scratch}/l"
    # The first run's log went to a place that is lost; then another file arrives.
    ingest_workbooks(spark, files(spark, [first]), table, rejected, f"{scratch}/lost")
    ingest_workbooks(spark, files(spark, [first, second]), table, rejected, log)
    assert sorted(r.order_id for r in ingested_rows(spark, table, log).collect()) == [1, 2, 3]


def test_a_task_holds_the_rows_of_one_file_at_a_time():
    content = make_xlsx(["order_id", "basket"], [[n, 5] for n in range(20)])
    files = pa.RecordBatch.from_pylist([{"path": f"inbox/{i}.xlsx", "modification_time": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                                         "content": content} for i in range(3)])
    assert [b.num_rows for b in _decoder(True)([files])] == [21, 21, 21]
    assert [b.num_rows for b in _decoder(False)([files])] == [1, 1, 1]


def test_more_workbooks_take_more_tasks(spark, monkeypatch):
    content = make_xlsx(["order_id"], [[1]])
    monkeypatch.setattr(workbooks, "BYTES_PER_TASK", 2 * len(content))
    records = workbook_records(files(spark, [(f"inbox/{i}.xlsx", content) for i in range(60)]))
    assert records.rdd.getNumPartitions() == 31 and records.where("record = 'row'").count() == 60


def test_a_sheet_is_read_row_by_row():
    content = make_xlsx(["order_id", "basket", "user_id"], [[n, 5, 7] for n in range(5000)])
    tracemalloc.start()
    try:
        assert len(parse_workbook(content)[1]) == 5000
        assert tracemalloc.get_traced_memory()[1] < 6e6
    finally:
        tracemalloc.stop()
