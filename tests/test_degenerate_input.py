"""Constant groups, groups of nulls and damaged workbooks, all invented for the tests."""

import pytest
from test_workbooks import files, make_xlsx
from basketlens.sources.workbooks import workbook_audit, workbook_rows

HEADER = ["order_id", "user_id", "created_at", "basket", "discount_type", "discount_cost"]


def test_damaged_workbooks_do_not_stop_the_others(spark):
    good = make_xlsx(HEADER, [[1, 1, "1/31/2022", 100, 1, 10]])
    odd_cells = make_xlsx(HEADER, [["Infinity", 1, "1/31/2022", "1e40", "x", 10], [2, 1, "1/31/2022", 50, None, 0]])
    flipped = bytearray(good)
    flipped[len(good) // 3 : len(good) // 3 + 40] = b"\x00" * 40
    table = files(spark, [("a/good.xlsx", good), ("a/cells.xlsx", odd_cells), ("a/broken.xlsx", bytes(flipped)), ("a/short.xlsx", good[:50])])
    audit = {r.path: r for r in workbook_audit(table).collect()}
    assert len(audit) == 4 and audit["a/good.xlsx"].status == "ok" and audit["a/short.xlsx"].status == "unreadable"
    rows = {(r.sheet_row, r.order_id): r for r in workbook_rows(table).collect() if "cells" in str(r)}
    assert {k[1] for k in rows} <= {None, 2}
    assert all(r.basket is None for k, r in rows.items() if k[1] is None)


def test_cells_without_references_count_by_position(spark):
    import io
    import re
    import zipfile

    source, out = zipfile.ZipFile(io.BytesIO(make_xlsx(HEADER, [[7, 8, "1/31/2022", 100, 1, 10]]))), io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in source.namelist():
            content = source.read(name)
            z.writestr(name, re.sub(rb' r="[A-Z]*[0-9]+"', b"", content) if name.endswith("sheet1.xml") else content)
    row = workbook_rows(files(spark, [("a/plain.xlsx", out.getvalue())])).first()
    assert (row.order_id, row.user_id, int(row.basket), row.discount_type) == (7, 8, 100, 1)
