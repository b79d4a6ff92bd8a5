"""Joining cohorts and lifetime revenue per cohort.

A customer's cohort is the month of their first order. The cohort lifetime
revenue cell ``(initial_join, month_year)`` averages, over the order rows of
that month, the customer's running net revenue through the order's day. All
orders of one customer-day share that value, so the cell mean is a weighted
mean over customer-days: no order-level window and no join back are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.amounts import NULLS_PROPAGATE
from basketlens.functions.dates import month_label, month_start, whole_months
from basketlens.operators.customer_days import (
    customer_days, dealt_customer_days, join_days_to_orders, with_history,
)

WEIGHT_ORDER = "order"
WEIGHT_CUSTOMER = "customer"


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """``user_id, initial_join``: month (first day) of each customer's first order."""
    return orders.groupBy("user_id").agg(month_start(F.min("created_at")).alias("initial_join"))


def cumulative_revenue(orders: DataFrame, nulls: str = NULLS_PROPAGATE) -> DataFrame:
    """Every order with its customer's running net revenue through its day.

    Orders on one day share the end-of-day value; once a null net is met the
    value stays null for that customer. Columns: ``order_id, user_id,
    created_at, cumulative_rev``.
    """
    days = with_history(customer_days(orders, nulls))
    base = orders.select("order_id", "user_id", "created_at")
    return join_days_to_orders(base, days, ["cumulative_rev"])


def _cohort_days(orders: DataFrame, nulls: str) -> DataFrame:
    return _with_cohort(customer_days(orders, nulls))


def _with_cohort(days: DataFrame) -> DataFrame:
    return with_history(days).select(
        "user_id", "created_at", "orders", "cumulative_rev", "next_day",
        month_start("first_day").alias("initial_join"),
        month_start("created_at").alias("month_year"),
    )


def _cells(days: DataFrame, keys: list[str], weight: str) -> DataFrame:
    if weight == WEIGHT_ORDER:
        valid = F.col("cumulative_rev").isNotNull()
        num = F.sum(F.when(valid, F.col("orders") * F.col("cumulative_rev"))).cast("double")
        den = F.sum(F.when(valid, F.col("orders"))).cast("double")
        out = days.groupBy(*keys).agg(F.try_divide(num, den).alias("lifetime_revenue"))
        cols = []
    elif weight == WEIGHT_CUSTOMER:
        month_end = F.col("next_day").isNull() | (month_start("next_day") != F.col("month_year"))
        out = days.where(month_end).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("cumulative_rev").cast("double")).alias("lifetime_revenue"),
        )
        cols = ["customers"]
    else:
        raise ValueError(f"weight must be {WEIGHT_ORDER!r} or {WEIGHT_CUSTOMER!r}, not {weight!r}")
    return out.select(
        *keys, whole_months("initial_join", "month_year").alias("month_diff"), *cols, "lifetime_revenue",
    )


def cohort_lifetime_revenue(orders: DataFrame, weight: str = WEIGHT_ORDER,
                            nulls: str = NULLS_PROPAGATE) -> DataFrame:
    """Mean lifetime revenue per joining cohort and calendar month.

    ``weight="order"`` (default) averages over order rows, so frequent buyers
    weigh more. ``weight="customer"`` counts each active customer's month-end
    running revenue once and adds a ``customers`` column. Columns:
    ``initial_join, month_year, month_diff, [customers,] lifetime_revenue``.
    """
    return _cells(_cohort_days(orders, nulls), ["initial_join", "month_year"], weight)


def cohort_lifetime_revenue_by_city(orders: DataFrame, cities: DataFrame,
                                    nulls: str = NULLS_PROPAGATE) -> DataFrame:
    """The cohort table computed per delivery city (null city is its own slice).

    ``cities`` has ``user_id, city`` with one row per account. Cohorts use all
    of the customer's orders.
    """
    days = _cohort_days(orders, nulls)
    with_city = days.join(cities.select("user_id", "city"), "user_id", "left")
    return _cells(with_city, ["city", "initial_join", "month_year"], WEIGHT_ORDER)


def cohort_revenue_cube(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lifetime revenue per order month by joining cohort, delivery city and signup channel, with every subtotal.

    ``orders`` is a stored table. ``accounts`` has ``user_id, city, channel``; a missing value, account or
    ``user_id`` reads ``unknown``. A null ``initial_join``, ``city`` or
    ``channel`` stands for all of them together. ``lifetime_revenue`` is the
    mean running revenue over the orders that have one. All three are fixed per
    customer, so orders are first reduced to customer-months: the subtotals
    then cost eight rows per customer-month, and customers are counted without
    a distinct count.
    """
    dims = ("initial_join", "city", "channel")
    valid = F.col("cumulative_rev").isNotNull()
    months = _with_cohort(dealt_customer_days(orders)).groupBy("user_id", "initial_join", "month_year").agg(
        F.sum("orders").alias("orders"), F.sum(F.when(valid, F.col("orders"))).alias("known"),
        F.sum(F.when(valid, F.col("orders") * F.col("cumulative_rev").cast("double"))).alias("revenue"))
    rows = months.join(accounts.select("user_id", "city", "channel"), "user_id", "left").fillna("unknown", ["city", "channel"])
    levels = [["month_year", *(d for i, d in enumerate(dims) if chosen >> i & 1)] for chosen in range(8)]
    return rows.groupingSets(levels, "month_year", *dims).agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"),
        F.try_divide(F.sum("revenue"), F.sum("known").cast("double")).alias("lifetime_revenue"))


def cohort_matrix(cells: DataFrame) -> DataFrame:
    """Cohort-by-age grid: ``initial_join, revenue_by_age`` (ages 0..A).

    A is the largest ``month_diff`` of the whole cell table; absent cells are
    null. The cell table has at most one row per pair of calendar months, so
    the global maximum runs over a table bounded by the calendar, not the data.
    """
    per_cohort = cells.groupBy("initial_join").agg(
        F.map_from_entries(F.collect_list(F.struct("month_diff", "lifetime_revenue"))).alias("_by_age"),
        F.max("month_diff").alias("_age"),
    )
    top = F.max("_age").over(Window.partitionBy())
    return per_cohort.select(
        "initial_join",
        F.transform(F.sequence(F.lit(0), top), lambda i: F.element_at(F.col("_by_age"), i)).alias("revenue_by_age"),
    )


def customer_active_days(orders: DataFrame) -> DataFrame:
    """Distinct customer days with the first day and the same day a month later.

    Columns: ``user_id, created_at, creation_date, lead_variable``. The month
    is added with clamping (2022-01-31 gives 2022-02-28).
    """
    days = orders.select("user_id", "created_at").distinct()
    first = F.min("created_at").over(Window.partitionBy("user_id"))
    return days.select(
        "user_id", "created_at", first.alias("creation_date"),
        F.add_months(first, 1).alias("lead_variable"),
    )


def next_month_activity(orders: DataFrame, unit: str = "days") -> DataFrame:
    """Activity in the calendar month after the joining month.

    ``unit="days"`` (default) counts distinct order days; ``unit="orders"``
    counts orders. Customers with no order in that month are absent. Columns:
    ``user_id, lead_month, activity``.
    """
    days = customer_days(orders)
    lead = F.add_months(month_start(F.min("created_at").over(Window.partitionBy("user_id"))), 1)
    marked = days.select("user_id", "created_at", "orders", lead.alias("lead_month"))
    active = marked.where(month_start("created_at") == F.col("lead_month"))
    measure = F.count(F.lit(1)) if unit == "days" else F.sum("orders")
    if unit not in ("days", "orders"):
        raise ValueError(f"unit must be 'days' or 'orders', not {unit!r}")
    return active.groupBy("user_id", "lead_month").agg(measure.cast("bigint").alias("activity"))


def new_customers_by_month(orders: DataFrame) -> DataFrame:
    """``join_month, new_customers``: customers by month of their first order.

    Orders without a ``user_id`` are not counted as customers here.
    """
    first = (orders.where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(month_start(F.min("created_at")).alias("join_month")))
    return first.groupBy("join_month").agg(F.count(F.lit(1)).alias("new_customers"))


def acquisition_trend(orders: DataFrame) -> DataFrame:
    """New customers per month with a chart label such as ``Mar 2022``."""
    return new_customers_by_month(orders).select(
        "join_month", month_label("join_month").alias("label"), "new_customers")


def repeat_rate_by_cohort(orders: DataFrame) -> DataFrame:
    """Per cohort: ``customers``, ``repeat_customers`` (more than one order), ``rate``."""
    per_customer = orders.groupBy("user_id").agg(
        month_start(F.min("created_at")).alias("initial_join"), F.count(F.lit(1)).alias("n"))
    out = per_customer.groupBy("initial_join").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") > 1).alias("repeat_customers"))
    return out.select(
        "initial_join", "customers", "repeat_customers",
        F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers").cast("double")).alias("rate"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each joining cohort ordering again a number of months later.

    Columns: ``initial_join, month_diff, active_customers, cohort_customers,
    retention``. A customer is active in a month with at least one order; the
    cohort size is the number active at ``month_diff`` 0 (every customer is
    active in their joining month). Orders are reduced to customer-months
    first (partial aggregation spreads a hot customer over its months), the
    joining month is a window over each customer's months, and the cohort size
    is a window over the cohort-by-age table, which is bounded by the calendar.
    """
    months = orders.select("user_id", month_start("created_at").alias("month_year")).distinct()
    joined = months.select("month_year", F.min("month_year").over(Window.partitionBy("user_id")).alias("initial_join"))
    cells = joined.groupBy("initial_join", whole_months("initial_join", "month_year").alias("month_diff")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_diff") == 0, F.col("active_customers"))).over(Window.partitionBy("initial_join"))
    return cells.select(
        "initial_join", "month_diff", "active_customers", size.alias("cohort_customers"),
        F.try_divide(F.col("active_customers").cast("double"), size.cast("double")).alias("retention"))


# Reference SQL (DuckDB), written in the long form (aggregate, then join back)
# so that it checks the window formulation independently. Each is appended to
# the clean-orders common table expression.
CUSTOMER_COHORTS_SQL = """
SELECT user_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS initial_join
FROM orders GROUP BY user_id
"""

CUMULATIVE_REVENUE_SQL = """
, daily AS (
  SELECT user_id, created_at, sum(basket - discount_cost) AS net,
         count(*) FILTER (WHERE basket IS NULL OR discount_cost IS NULL) AS nulls
  FROM orders GROUP BY user_id, created_at
), running AS (
  SELECT a.user_id, a.created_at,
         CASE WHEN sum(b.nulls) = 0 THEN sum(b.net) END AS cumulative_rev
  FROM daily a JOIN daily b
    ON a.user_id IS NOT DISTINCT FROM b.user_id AND b.created_at <= a.created_at
  GROUP BY a.user_id, a.created_at
)
SELECT o.order_id, o.user_id, o.created_at, CAST(r.cumulative_rev AS DECIMAL(38,2)) AS cumulative_rev
FROM orders o JOIN running r
  ON o.user_id IS NOT DISTINCT FROM r.user_id AND o.created_at = r.created_at
"""

COHORT_LIFETIME_REVENUE_SQL = CUMULATIVE_REVENUE_SQL.replace(
    "SELECT o.order_id, o.user_id, o.created_at, CAST(r.cumulative_rev AS DECIMAL(38,2)) AS cumulative_rev",
    ", cohort AS (SELECT user_id, date_trunc('month', min(created_at)) AS initial_join FROM orders GROUP BY user_id)"
    ", per_order AS (SELECT o.user_id, o.created_at, r.cumulative_rev",
).rstrip() + """)
SELECT CAST(c.initial_join AS DATE) AS initial_join,
       CAST(date_trunc('month', p.created_at) AS DATE) AS month_year,
       CAST(date_diff('month', c.initial_join, date_trunc('month', p.created_at)) AS INTEGER) AS month_diff,
       CAST(avg(p.cumulative_rev) AS DOUBLE) AS lifetime_revenue
FROM per_order p JOIN cohort c ON p.user_id IS NOT DISTINCT FROM c.user_id
GROUP BY 1, 2, 3
"""

COHORT_LIFETIME_REVENUE_BY_CUSTOMER_SQL = CUMULATIVE_REVENUE_SQL.split("SELECT o.order_id")[0].rstrip() + """
, cohort AS (SELECT user_id, date_trunc('month', min(created_at)) AS initial_join FROM orders GROUP BY user_id)
, last_day AS (SELECT user_id, date_trunc('month', created_at) AS m, max(created_at) AS d FROM daily GROUP BY 1, 2)
SELECT CAST(c.initial_join AS DATE) AS initial_join, CAST(l.m AS DATE) AS month_year,
       CAST(date_diff('month', c.initial_join, l.m) AS INTEGER) AS month_diff,
       count(*) AS customers, CAST(avg(r.cumulative_rev) AS DOUBLE) AS lifetime_revenue
FROM last_day l
JOIN running r ON l.user_id IS NOT DISTINCT FROM r.user_id AND l.d = r.created_at
JOIN cohort c ON l.user_id IS NOT DISTINCT FROM c.user_id
GROUP BY 1, 2, 3
"""

ACQUISITION_TREND_SQL = """
SELECT CAST(date_trunc('month', first_day) AS DATE) AS join_month,
       strftime(date_trunc('month', first_day), '%b %Y') AS label, count(*) AS new_customers
FROM (SELECT user_id, min(created_at) AS first_day FROM orders WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY 1, 2
"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', first_day) AS DATE) AS join_month, count(*) AS new_customers
FROM (SELECT user_id, min(created_at) AS first_day FROM orders WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY 1
"""

REPEAT_RATE_BY_COHORT_SQL = """
SELECT CAST(date_trunc('month', first_day) AS DATE) AS initial_join, count(*) AS customers,
       count(*) FILTER (WHERE n > 1) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) AS rate
FROM (SELECT user_id, min(created_at) AS first_day, count(*) AS n FROM orders GROUP BY user_id)
GROUP BY 1
"""

CUSTOMER_ACTIVE_DAYS_SQL = """
, d AS (SELECT DISTINCT user_id, created_at FROM orders),
f AS (SELECT user_id, min(created_at) AS creation_date FROM d GROUP BY user_id)
SELECT d.user_id, d.created_at, f.creation_date,
       CAST(f.creation_date + INTERVAL 1 MONTH AS DATE) AS lead_variable
FROM d JOIN f ON d.user_id IS NOT DISTINCT FROM f.user_id
"""

NEXT_MONTH_ACTIVITY_SQL = """
, f AS (SELECT user_id, date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS lead_month
        FROM orders GROUP BY user_id)
SELECT o.user_id, CAST(f.lead_month AS DATE) AS lead_month, count(DISTINCT o.created_at) AS activity
FROM orders o JOIN f ON o.user_id IS NOT DISTINCT FROM f.user_id
WHERE date_trunc('month', o.created_at) = f.lead_month
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = """
, um AS (SELECT DISTINCT user_id, date_trunc('month', created_at) AS m FROM orders),
c AS (SELECT user_id, min(m) AS initial_join FROM um GROUP BY user_id),
s AS (SELECT initial_join, count(*) AS cohort_customers FROM c GROUP BY initial_join),
cells AS (
  SELECT c.initial_join, CAST(date_diff('month', c.initial_join, um.m) AS INTEGER) AS month_diff,
         count(*) AS active_customers
  FROM um JOIN c ON um.user_id IS NOT DISTINCT FROM c.user_id GROUP BY 1, 2
)
SELECT CAST(cells.initial_join AS DATE) AS initial_join, month_diff, active_customers, s.cohort_customers,
       CAST(active_customers AS DOUBLE) / s.cohort_customers AS retention
FROM cells JOIN s ON cells.initial_join = s.initial_join
"""

COHORT_REVENUE_CUBE_SQL = """
, days AS (
  SELECT user_id, created_at, count(*) AS orders, sum(basket - discount_cost) AS net,
         count(*) FILTER (WHERE basket IS NULL OR discount_cost IS NULL) AS nulls
  FROM orders GROUP BY user_id, created_at
), running AS (
  SELECT *, min(created_at) OVER (PARTITION BY user_id) AS first_day,
         CASE WHEN sum(nulls) OVER w = 0 THEN CAST(sum(net) OVER w AS DOUBLE) END AS cumulative_rev
  FROM days WINDOW w AS (PARTITION BY user_id ORDER BY created_at)
), placed AS (
  SELECT CAST(date_trunc('month', r.created_at) AS DATE) AS month_year, CAST(date_trunc('month', first_day) AS DATE) AS initial_join,
         coalesce(lower(trim(city)), 'unknown') AS city, coalesce(channel, 'unknown') AS channel,
         coalesce(CAST(o.user_id AS VARCHAR), 'guest') AS customer, cumulative_rev
  FROM orders o JOIN running r ON o.user_id IS NOT DISTINCT FROM r.user_id AND o.created_at = r.created_at
  LEFT JOIN customer_accounts a ON a.user_id = o.user_id
)
SELECT month_year, initial_join, city, channel, count(*) AS orders, count(DISTINCT customer) AS customers, avg(cumulative_rev) AS lifetime_revenue
FROM placed GROUP BY month_year, CUBE (initial_join, city, channel)
"""
