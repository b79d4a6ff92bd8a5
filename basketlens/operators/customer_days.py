"""The customer-day table: the pre-aggregate most customer analyses start from.

Orders are first reduced to one row per customer and calendar day. Every
per-customer window then runs over at most one row per active day, so a
customer holding a large share of all orders (a corporate account, or the
guest checkouts that share a null ``user_id``) costs as many window rows as it
has active days, not as many as it has orders. Per-order results join the day
values back on ``(user_id, created_at)``; a skewed day is split by adaptive
skew-join handling, since the day side has one row per key.

A null ``user_id`` is one customer: windows group nulls together, and joins on
the customer key use null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.amounts import MONEY_TOTAL, NULLS_PROPAGATE, net_amount
from basketlens.sources.exports import tasks_for

def by_customer():
    return Window.partitionBy("user_id")


def by_day():
    return by_customer().orderBy("created_at")


def up_to_day():
    return by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def customer_days(orders: DataFrame, nulls: str = NULLS_PROPAGATE) -> DataFrame:
    """One row per ``(user_id, created_at)`` with the day's order totals.

    Columns: ``orders`` (count), ``net`` and ``null_net`` (sum of net amounts
    and how many were null), ``basket`` and ``null_basket``, and
    ``first_order_id`` (the day's smallest ``order_id``).
    """
    net = net_amount(nulls=nulls)
    return orders.groupBy("user_id", "created_at").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(net).alias("net"),
        F.count_if(net.isNull()).alias("null_net"),
        F.sum("basket").alias("basket"),
        F.count_if(F.col("basket").isNull()).alias("null_basket"),
        F.min("order_id").alias("first_order_id"),
    )


def dealt_customer_days(orders: DataFrame, nulls: str = NULLS_PROPAGATE) -> DataFrame:
    """The customer-day table of a stored order table, with all days of a customer in one task.

    However large the table is, a task sums up or holds a bounded number of
    rows. Orders are dealt by customer and day first, so that a customer with
    a large share of them is spread over many tasks until only days are left.
    """
    tasks = tasks_for(orders)
    return customer_days(orders.repartition(tasks, "user_id", "created_at"), nulls).repartition(tasks, "user_id")


def with_history(days: DataFrame) -> DataFrame:
    """Add each customer's history to the customer-day table.

    ``first_day`` (earliest order date), ``prev_day`` and ``next_day`` (the
    neighbouring active days), ``cumulative_rev`` (net through the end of the
    day, null from the first null net on), ``lifetime_basket`` (sum of basket,
    null if any is null) and ``total_orders``.
    """
    cum_null = F.sum("null_net").over(up_to_day())
    return days.select(
        "*",
        F.min("created_at").over(by_customer()).alias("first_day"),
        F.lag("created_at").over(by_day()).alias("prev_day"),
        F.lead("created_at").over(by_day()).alias("next_day"),
        F.when(cum_null == 0, F.sum("net").over(up_to_day())).cast(MONEY_TOTAL).alias("cumulative_rev"),
        F.when(F.sum("null_basket").over(by_customer()) == 0,
               F.sum("basket").over(by_customer())).cast(MONEY_TOTAL).alias("lifetime_basket"),
        F.sum("orders").over(by_customer()).alias("total_orders"),
    )


def join_days_to_orders(orders: DataFrame, days: DataFrame, day_columns: list[str]) -> DataFrame:
    """Attach customer-day columns to each order on ``(user_id, created_at)``.

    The customer key is compared null-safely, so guest orders find their day.
    """
    o, d = orders.alias("o"), days.select("user_id", "created_at", *day_columns).alias("d")
    cond = [F.col("o.user_id").eqNullSafe(F.col("d.user_id")), F.col("o.created_at") == F.col("d.created_at")]
    return o.join(d, cond, "inner").select("o.*", *[F.col(f"d.{c}") for c in day_columns])


def join_customer_values(rows: DataFrame, customers: DataFrame, columns: list[str],
                         how: str = "inner") -> DataFrame:
    """Attach per-customer columns to rows by null-safe ``user_id`` equality."""
    r, c = rows.alias("r"), customers.select("user_id", *columns).alias("c")
    joined = r.join(c, F.col("r.user_id").eqNullSafe(F.col("c.user_id")), how)
    return joined.select("r.*", *[F.col(f"c.{x}") for x in columns])
