"""Bulk ingestion of order workbooks (``.xlsx``) from a folder.

Spark has no spreadsheet source, so each file is decoded inside a task with
``zipfile`` and ``xml.etree`` by a ``mapInArrow`` function: a workbook
cannot be split, so parallelism is per file, and files are dealt over the
tasks however few parts they are stored in, a few megabytes to each. One pass
over a file yields its order rows and one audit record; a task holds one
file's rows at a time, and of its sheet one row. Only the first sheet is read; headers
are matched by name (case and surrounding space ignored, any order).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_FIELDS = ("order_id", "user_id", "created_at", "basket", "discount_type", "discount_cost")

RECORD_SCHEMA = T.StructType([
    T.StructField("record", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("bad_dates", T.LongType()),
    T.StructField("date_system", T.IntegerType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("basket", T.DecimalType(18, 2)),
    T.StructField("discount_type", T.IntegerType()),
    T.StructField("discount_cost", T.DecimalType(18, 2)),
])

_ARROW_TYPES = {
    T.StringType(): pa.string(), T.TimestampType(): pa.timestamp("us", "UTC"), T.LongType(): pa.int64(), T.IntegerType(): pa.int32(),
    T.DateType(): pa.date32(), T.DecimalType(18, 2): pa.decimal128(18, 2),
}
_ARROW_SCHEMA = pa.schema([(f.name, _ARROW_TYPES[f.dataType]) for f in RECORD_SCHEMA])
# Records that a task sends on at once.
_BATCH = 10_000
#: Bytes of workbooks that a task is given; Spark hands them to Python all at once.
BYTES_PER_TASK = 4 << 20

ROW_COLUMNS = ("path", "sheet_row", *ORDER_FIELDS)
AUDIT_COLUMNS = ("path", "status", "rows", "bad_dates", "date_system")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_MDY = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
_AMOUNT_LIMIT = Decimal(10) ** 16 - 1  # what decimal(18,2) holds
_CELL = re.compile(r"^([A-Z]+)([0-9]+)$")
# Day 0 of the two spreadsheet date systems.
_EPOCH = {1900: dt.date(1899, 12, 30), 1904: dt.date(1904, 1, 1)}
_CENT = Decimal("0.01")


class UnreadableWorkbook(ValueError):
    pass


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, int]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    system = 1904 if pr is not None and pr.get("date1904", "0").lower() in ("1", "true") else 1900
    sheets = wb.find("m:sheets", _NS)
    first = sheets.find("m:sheet", _NS) if sheets is not None else None
    if first is None:
        raise UnreadableWorkbook("no sheet")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next((r.get("Target") for r in rels if r.get("Id") == first.get(_REL)), None)
    if target is None:
        raise UnreadableWorkbook("first sheet has no part")
    part = target.lstrip("/") if target.startswith("/") else "xl/" + target
    return part, system


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _cell_value(c, shared):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return _text(c)
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return v.text == "1"
    return float(v.text) if kind == "n" else v.text


def _whole(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v).strip()) if not isinstance(v, float) else Decimal(repr(v))
        return int(d) if d == d.to_integral_value() and abs(d) < 2**63 else None
    except (InvalidOperation, OverflowError, ValueError):  # text, infinite or not a number
        return None


def _amount(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(repr(v)) if isinstance(v, float) else Decimal(str(v).strip())
        return d.quantize(_CENT, rounding=ROUND_HALF_UP) if d.is_finite() and abs(d) < _AMOUNT_LIMIT else None
    except InvalidOperation:
        return None


def parse_text_date(s: str):
    """Trimmed text beginning with a real ``M/D/YYYY`` date, else None."""
    m = _MDY.match(s.strip(" "))
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def _date(v, system: int):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, float):
        try:
            return _EPOCH[system] + dt.timedelta(days=int(v // 1))
        except (OverflowError, ValueError):
            return None
    return parse_text_date(str(v))


def _position(given: str | None, following: int) -> int:
    """A row's number; the attribute is optional and then counts on from the row before."""
    return int(given) if given and given.isdigit() else following


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _sheet_rows(z: zipfile.ZipFile, part: str):
    """The sheet's row elements, each forgotten once the next is asked for."""
    main, above, data = f"{{{_NS['m']}}}", [], None
    with z.open(part) as sheet:  # a damaged file is told as such, not by what its damage does to the markup
        while sheet.read(1 << 16):
            pass
    with z.open(part) as sheet:
        for event, element in ET.iterparse(sheet, ("start", "end")):
            if event == "start":
                if data is None and len(above) == 1 and element.tag == main + "sheetData":
                    data = element
                above.append(element)
                continue
            above.pop()
            if above and above[-1] is data:
                if element.tag == main + "row":
                    yield element
                data.clear()


def parse_workbook(content: bytes) -> tuple[int, list[dict]]:
    """Date system and order rows (with ``sheet_row``) of a workbook's first sheet."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        part, system = _first_sheet(z)
        shared = _shared_strings(z)
        return system, _order_rows(_sheet_rows(z, part), shared, system)
    except (zipfile.BadZipFile, zlib.error, KeyError, ET.ParseError, UnreadableWorkbook, EOFError, OSError, ValueError,
            IndexError, NotImplementedError, RuntimeError) as err:
        raise UnreadableWorkbook(str(err)) from err


def _order_rows(sheet_rows, shared: list[str], system: int) -> list[dict]:
    header, rows = {}, []
    r = 0
    for row in sheet_rows:
        r = _position(row.get("r"), r + 1)
        cells, column = {}, 0
        for c in row.findall("m:c", _NS):
            m = _CELL.match(c.get("r") or "")
            column = _column_number(m.group(1)) if m else column + 1
            try:
                val = _cell_value(c, shared)
            except (ValueError, IndexError, TypeError):  # a cell that cannot be read is empty
                val = None
            if isinstance(val, str) and val.strip() == "":
                val = None
            cells[column] = val
        if r == 1:
            header = {str(v).strip().lower(): col for col, v in cells.items() if v is not None}
            continue
        if all(v is None for v in cells.values()):
            continue
        get = {f: cells.get(header[f]) if f in header else None for f in ORDER_FIELDS}
        rows.append({
            "sheet_row": r, "order_id": _whole(get["order_id"]), "user_id": _whole(get["user_id"]),
            "created_at": _date(get["created_at"], system), "basket": _amount(get["basket"]),
            "discount_type": _whole(get["discount_type"]), "discount_cost": _amount(get["discount_cost"]),
        })
    return rows


def _records(path: str, mtime, content: bytes) -> list[dict]:
    name = path.rsplit("/", 1)[-1]
    base = {"path": path, "modification_time": mtime}
    if name.startswith("~$"):
        return [{**base, "record": "file", "status": "lock", "reason": "editor lock file", "rows": 0, "bad_dates": 0}]
    if not name.lower().endswith(".xlsx"):
        return [{**base, "record": "file", "status": "unreadable", "reason": "not an .xlsx file", "rows": 0, "bad_dates": 0}]
    try:
        system, rows = parse_workbook(content)
    except UnreadableWorkbook as err:
        return [{**base, "record": "file", "status": "unreadable", "reason": f"unreadable workbook: {err}",
                 "rows": 0, "bad_dates": 0}]
    bad = sum(1 for r in rows if r["created_at"] is None)
    out = [{**base, "record": "file", "status": "ok", "reason": None if rows else "no order rows in the first sheet",
            "rows": len(rows), "bad_dates": bad, "date_system": system}]
    out += [{**base, "record": "row", **r} for r in rows]
    return out


def _decoder(with_rows: bool):
    def decode(batches):
        for batch in batches:
            for path, mtime, content in zip(*(batch.column(c) for c in ("path", "modification_time", "content"))):
                records = _records(path.as_py(), mtime.as_py(), content.as_py() or b"")
                for start in range(0, len(records) if with_rows else 1, _BATCH):
                    yield pa.RecordBatch.from_pylist(records[start:start + _BATCH if with_rows else 1], _ARROW_SCHEMA)
    return decode


def workbook_records(files: DataFrame, with_rows: bool = True) -> DataFrame:
    """File audit records and (unless ``with_rows`` is false) order rows of every file, in one decoding pass."""
    size = files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, size // BYTES_PER_TASK + 1)
    return (files.select("path", "modification_time", "content").repartition(tasks, "path")
            .mapInArrow(_decoder(with_rows), RECORD_SCHEMA))


def workbook_rows(files: DataFrame) -> DataFrame:
    """Typed order rows: ``path, sheet_row, order_id, user_id, created_at, basket,
    discount_type, discount_cost``; no date cutoff and no deduplication."""
    return workbook_records(files).where(F.col("record") == "row").select(*ROW_COLUMNS)


def workbook_audit(files: DataFrame) -> DataFrame:
    """Per file: ``status`` (ok, lock, unreadable), ``rows``, ``bad_dates``, ``date_system``."""
    return workbook_records(files, with_rows=False).select(*AUDIT_COLUMNS)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a folder (recursively) as ``path, modification_time, length, content``."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return raw.select("path", "modificationTime", "length", "content").withColumnRenamed(
        "modificationTime", "modification_time")


def ingest_workbooks(spark: SparkSession, files: DataFrame, table_path: str, rejected_path: str, log_path: str) -> str | None:
    """Append the order rows of files not ingested before to ``table_path``.

    Files already in the ingest log (same path and modification time) are
    skipped. Files that gave no rows go to ``rejected_path`` with a reason.
    Each run writes into a folder named by the size and an order-free hash of
    its file set (computed in the cluster, no file list reaches the driver),
    so a restarted run rewrites the same folder instead of appending twice.
    The log is written last, and ``ingested_rows`` reads only logged runs, so
    rows of a run that stopped half-way never count, whatever comes next.
    Files are decoded once; the decoded records are persisted for the three
    writes.
    Returns the run name, or None when nothing was new.
    """
    try:
        done = spark.read.parquet(log_path).select("path", "modification_time")
        pending = files.join(done, ["path", "modification_time"], "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        pending = files
    stamp = pending.agg(F.count(F.lit(1)).alias("n"), F.sum(
        F.xxhash64("path", F.col("modification_time").cast("string")).cast("decimal(38,0)")).alias("h")).first()
    if not stamp["n"]:
        return None
    run = f"run-{stamp['n']:x}-{int(stamp['h']) % (1 << 64):016x}"
    records = workbook_records(pending).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records.where(F.col("record") == "row").select(*ROW_COLUMNS).write.mode("overwrite").parquet(
            f"{table_path}/run={run}")
        files_out = records.where(F.col("record") == "file")
        (files_out.where((F.col("status") != "ok") | (F.col("rows") == 0))
         .select("path", "modification_time", "status", "reason")
         .write.mode("overwrite").parquet(f"{rejected_path}/run={run}"))
        files_out.select("path", "modification_time").write.mode("overwrite").parquet(f"{log_path}/run={run}")
    finally:
        records.unpersist()
    return run


def ingested_rows(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """The stored order rows of every completed ingestion run."""
    completed = spark.read.parquet(log_path).select("run").distinct()
    return spark.read.parquet(table_path).join(completed, "run", "left_semi").select(*ROW_COLUMNS)
