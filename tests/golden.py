"""Small hand-made order exports for golden tests (all values invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketlens.sources.tables import ORDER_EXPORT

# order_id, user_id, created_at (raw text), basket, discount_type, discount_cost
GOLDEN_ORDERS = [
    (1, 1, "1/31/2022", 100000, 1, 10000),
    (2, 1, "2/28/2022", 50000, None, 0),
    (3, 1, "2/28/2022", 70000, 2, 5000),
    (4, 1, "3/10/2022", 80000, None, 0),
    (5, 2, "1/1/2022", 999000, None, 0),
    (6, 2, "2/5/2022", 60000, None, 0),
    (7, 2, "2/5/2022", 40000, 1, 20000),
    (8, 2, "3/1/2022", 30000, None, 0),
    (9, 2, "3/22/2022", 90000, None, 0),
    (10, 3, "1/15/2022", 120000, 1, 45000),
    (11, 4, "2/10/2022", 55000, None, 0),
    (12, 4, "4/10/2022", 65000, None, None),
    (13, 4, "4/20/2022", 75000, None, 0),
    (14, 5, "not a date", 10000, None, 0),
    (15, 6, "1/20/2023", 45000, 1, 10001),
]

EXPORTED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def export_rows(orders, source_file="exports/golden.xlsx", exported_at=EXPORTED):
    return [(o, u, c, _money(b), t, _money(d), source_file, i + 2, exported_at)
            for i, (o, u, c, b, t, d) in enumerate(orders)]


def export_frame(spark, orders=GOLDEN_ORDERS, **kw):
    return spark.createDataFrame(export_rows(orders, **kw), ORDER_EXPORT)
