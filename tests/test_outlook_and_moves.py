"""Forecasts per customer, activity sketches and moves between segments. All orders are invented for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from basketlens.operators import outlook

ORDERS = "order_id long, user_id long, created_at date, basket decimal(18,2), discount_type int, discount_cost decimal(18,2)"
START = dt.date(2023, 1, 1)


def order_table(spark, rows):
    return spark.createDataFrame([(i, user, START + dt.timedelta(days=day), None if spend is None else Decimal(spend), None, Decimal(0)) for i, (user, day, spend) in enumerate(rows)], ORDERS)


def steady_and_gone(source):
    """Half of the customers order about every 20 days all along, the others stop after the first weeks."""
    rows = []
    for user in range(400):
        day = source.randrange(20)
        while day < (330 if user % 2 else 60):
            rows.append((user, day, 10 + user % 7))
            day += source.randrange(10, 31)
    return rows


def test_outlook_tells_who_comes_back_from_the_past_alone(spark):
    rows = steady_and_gone(random.Random(1))
    at = START + dt.timedelta(days=299)
    found = {r.user_id: r for r in outlook.customer_outlook(order_table(spark, rows), 30, at).collect()}
    for user, r in found.items():
        later = [spend for u, day, spend in rows if u == user and 299 < day <= 329]
        assert (r.orders, r.reordered, r.spent) == (sum(u == user and day <= 299 for u, day, _ in rows), bool(later), sum(later))
        assert (r.probability > 0.7 and r.expected > 8) if user % 2 else (r.probability < 0.1 and r.expected < 1), r
    past = order_table(spark, [r for r in rows if r[1] <= 299] + [(None, 5, 1)])
    blind = {r.user_id: (r.probability, r.expected) for r in outlook.customer_outlook(past, 30, at).collect()}
    assert blind == {user: (r.probability, r.expected) for user, r in found.items()}


def test_outlook_without_a_past(spark):
    found = outlook.customer_outlook(order_table(spark, [(1, 3, None)]), 30, START + dt.timedelta(days=3)).collect()
    assert [(r.user_id, r.probability, r.expected, r.spent) for r in found] == [(1, 0.5, 0.0, 0)]
    assert outlook.customer_outlook(order_table(spark, [(1, 3, 1)]).limit(0), 30, START).count() == 0


def test_outlook_sums_up_orders_before_it_looks_at_each_date(spark, capsys):
    dates = [START + dt.timedelta(days=d) for d in (60, 30)]
    known = outlook.customers_at(order_table(spark, [(1, 3, 5), (1, 40, 7), (2, 61, 9)]), dates, 30)
    assert {(r["at"], r.user_id, r.orders, r.reordered, r.spent) for r in known.collect()} == {
        (dates[0], 1, 2, False, 0), (dates[1], 1, 1, True, 7)}
    known.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Aggregate")
