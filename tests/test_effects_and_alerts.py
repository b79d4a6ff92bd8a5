"""The discount's effect with its interval, and unusual days. All orders are invented for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from basketlens.operators import alerts
from basketlens.sources.exports import CLEAN_ORDERS_SQL

ORDERS = "order_id long, user_id long, created_at date, basket decimal(18,2), discount_type int, discount_cost decimal(18,2)"
START = dt.date(2023, 1, 1)


def first_orders(spark, customers):
    """One order per customer: (day of joining, discount type, spend)."""
    return spark.createDataFrame(
        [(i, i, START + dt.timedelta(days=day), None if spend is None else Decimal(spend), kind, Decimal(0)) for i, (day, kind, spend) in enumerate(customers)], ORDERS)


def effect_of(customers):
    """The effect by its definition; customers are rows of month, treated and spend."""
    total = n = 0
    for month in np.unique(customers[:, 0]):
        rows = customers[customers[:, 0] == month]
        treated = rows[:, 1] == 1
        if 0 < treated.sum() < len(rows):
            total += len(rows) * (rows[treated, 2].mean() - rows[~treated, 2].mean())
            n += len(rows)
    return total / n


def test_unusual_days_equal_brute_force(spark):
    source = random.Random(5)
    homes = {1: " Lyon", 2: "lyon ", 3: "Oslo", 4: None}
    rows = [(source.choice((1, 2, 3, 4, 5, None)), day) for day in range(100) for _ in range(source.choice((0, 60, 80, 200)))]
    orders = spark.createDataFrame([(i, user, START + dt.timedelta(days=day)) for i, (user, day) in enumerate(rows)], "order_id long, user_id long, created_at date")
    accounts = spark.createDataFrame([*homes.items(), (1, " Lyon"), (None, "Rome")], "user_id long, city string")
    counts = Counter(((homes.get(user) or "unknown").strip().lower(), day) for user, day in rows)
    days = [day for _, day in rows]
    expected = set()
    for city in {city for city, _ in counts}:
        for day in range(min(days) + 56, max(days) + 1):
            n, usual = counts[city, day], sum(counts[city, day - 7 * week] for week in range(1, 9)) / 8
            if (n - usual) ** 2 > 9 * usual:
                expected.add((city, START + dt.timedelta(days=day), n, usual, "high" if n > usual else "low"))
    found = [tuple(r) for r in alerts.unusual_sales_days(orders, accounts).collect()]
    assert {r[4] for r in found} == {"high", "low"} and len(found) == len(set(found)) and set(found) == expected
    assert alerts.unusual_sales_days(orders.limit(0), accounts).count() == 0
