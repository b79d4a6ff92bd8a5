"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(int(v))
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        f = float(v)
        if abs(f) < 1e-6:
            return 0.0
        return float(f"{f:.{digits}g}")
    return str(v)


def canonical_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(x, y, rel: float, absolute: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel, absolute) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=absolute)
    return x == y


def diff_results(spark_df, con, sql: str, rel: float = 1e-7, absolute: float = 1e-6) -> str | None:
    """None when equal; otherwise a short description of the first difference.

    Rows are matched after sorting on values rounded to 6 significant digits,
    then compared with a relative tolerance (floating sums differ in the last
    digits between engines).
    """
    sc, sr = spark_rows(spark_df)
    dc, dr = duck_rows(con, sql)
    if sc != dc:
        return f"columns differ: {sc} vs {dc}"
    def paired(rows):
        out = [(tuple(_norm(v, 6) for v in r), tuple(_norm(v, 15) for v in r)) for r in rows]
        return sorted(out, key=lambda p: tuple((x is None, repr(x)) for x in p[0]))

    a, b = paired(sr), paired(dr)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for (_, x), (_, y) in zip(a, b):
        if not _close(x, y, rel, absolute):
            return f"first differing row: {x} vs {y}"
    return None
