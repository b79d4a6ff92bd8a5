"""Purchase frequency, days between purchases and repeat buying.

Per-customer measures are single grouped aggregates with map-side partial
aggregation, so a customer with a huge number of orders costs one small
partial row per task. The mean days between consecutive orders telescopes:
it is ``(last date - first date) / (orders - 1)``, so no per-order window is
needed for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.amounts import MONEY_TOTAL, net_amount, sum_or_null, sum_or_zero
from basketlens.functions.bins import centred_bin
from basketlens.functions.quantiles import values_at_ranks
from basketlens.functions.ranges import integer_steps
from basketlens.operators.customer_days import customer_days, join_days_to_orders, with_history
from basketlens.streaming.state_table import run_folder


def purchase_frequency(orders: DataFrame) -> DataFrame:
    """``user_id, occurrences``: orders per customer (same-day orders all count)."""
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("occurrences"))


def purchase_frequency_stats(orders: DataFrame) -> DataFrame:
    """One row: ``mean_occurrence`` and ``max_occurrence`` over customers."""
    return purchase_frequency(orders).agg(
        F.avg(F.col("occurrences").cast("double")).alias("mean_occurrence"),
        F.max("occurrences").alias("max_occurrence"))


def top_customers(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with most orders; ties by ascending ``user_id``, null last.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps ``n`` rows.
    """
    top = purchase_frequency(orders).orderBy(F.desc("occurrences"), F.asc_nulls_last("user_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc_nulls_last("user_id")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "occurrences")


def top_customers_by_spend(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime net spend (basket minus
    discount): ``rank, user_id, net_revenue, orders``.

    A customer with a missing amount has no known total and ranks after every
    known total; ties go to the smaller ``user_id``, the null customer last.
    Planned as a top-k over the per-customer aggregate.
    """
    per = orders.groupBy("user_id").agg(sum_or_null(net_amount()).alias("net_revenue"),
                                        F.count(F.lit(1)).alias("orders"))
    order = [F.desc_nulls_last("net_revenue"), F.asc_nulls_last("user_id")]
    top = per.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "user_id", "net_revenue", "orders")


def purchase_intervals(orders: DataFrame) -> DataFrame:
    """Every order with ``interval_days`` since the customer's previous order.

    Orders are ordered by date, then ``order_id``: the day's first order is
    compared with the previous active day, later orders that day get 0, and the
    customer's first order gets null.
    """
    days = with_history(customer_days(orders))
    base = orders.select("order_id", "user_id", "created_at")
    joined = join_days_to_orders(base, days, ["prev_day", "first_order_id"])
    interval = F.when(F.col("order_id") == F.col("first_order_id"),
                      F.datediff("created_at", "prev_day")).otherwise(F.lit(0))
    return joined.select("order_id", "user_id", "created_at", interval.cast("int").alias("interval_days"))


def customer_profile(orders: DataFrame) -> DataFrame:
    """``user_id, mean_interval, total_basket, total_purchases`` per customer.

    ``mean_interval`` is null for one order; ``total_basket`` skips nulls and
    is 0 when all are null.
    """
    per = orders.groupBy("user_id").agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
        F.count(F.lit(1)).alias("total_purchases"), sum_or_zero("basket").alias("total_basket"))
    mean_interval = F.try_divide(F.datediff("_last", "_first").cast("double"),
                                 (F.col("total_purchases") - 1).cast("double"))
    return per.select("user_id", mean_interval.alias("mean_interval"), "total_basket", "total_purchases")


def rfm_scores(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Every customer's recency, frequency and spend, each scored from 1 to ``levels``.

    A score is 1 plus the number of ``levels``-ths of all customers who are
    strictly worse, so equal values score equally. The limits between scores
    are exact order statistics, found without sorting all customers in one task.
    """
    per = orders.groupBy("user_id").agg(
        F.max("created_at").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("basket"), F.lit(0)).cast(MONEY_TOTAL).alias("monetary"))
    path = f"{run_folder(orders.sparkSession, 'rfm_scores')}/customers"
    per.write.parquet(path)
    per = orders.sparkSession.read.parquet(path)
    latest = per.agg(F.max("_last")).first()[0]
    per = per.select("user_id", F.datediff(F.lit(latest).cast("date"), "_last").alias("recency_days"), "frequency", "monetary")
    better = {"r": -F.col("recency_days"), "f": F.col("frequency"), "m": F.col("monetary")}
    values = per.select(*[v.cast("double").alias(c) for c, v in better.items()])
    counts, at = values_at_ranks(values, list(better), lambda n: [-(-k * n // levels) - 1 for k in range(1, levels)])

    def score(c: str) -> F.Column:
        limits = [at[c, -(-k * counts[c] // levels) - 1] for k in range(1, levels)] if counts[c] else []
        return sum(((better[c].cast("double") > limit).cast("int") for limit in limits), F.lit(1)).alias(f"{c}_score")

    return per.select("*", *map(score, better))


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """One row: ``repeat_customers`` (more than one order), ``customers``, ``rate``."""
    out = purchase_frequency(orders).agg(
        F.count_if(F.col("occurrences") > 1).alias("repeat_customers"), F.count(F.lit(1)).alias("customers"))
    return out.select("repeat_customers", "customers",
                      F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers").cast("double")).alias("rate"))


def time_between_purchases(orders: DataFrame) -> DataFrame:
    """One row: ``mean_days``, the mean over repeat customers of their mean interval."""
    return customer_profile(orders).agg(F.avg("mean_interval").alias("mean_days"))


def frequency_histogram(orders: DataFrame) -> DataFrame:
    """``occurrences, customers`` for every count from the smallest to the largest."""
    hist = purchase_frequency(orders).groupBy("occurrences").agg(F.count(F.lit(1)).alias("customers"))
    grid = integer_steps(hist.agg(F.min("occurrences").alias("lo"), F.max("occurrences").alias("hi")),
                         "lo", "hi", "occurrences")
    return grid.join(hist, "occurrences", "left").select(
        "occurrences", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def interval_histogram(orders: DataFrame, width: float = 10.0) -> DataFrame:
    """Customers per ``width``-day bin of mean interval; one-order customers excluded.

    Bins are right-closed and centred on multiples of ``width``. The lowest
    edge is inclusive: customers whose value is the overall minimum and lies
    exactly on an edge go to the bin above. The bin table is bounded by the
    calendar span, so the global minimum is a window over that small table.
    """
    x = customer_profile(orders).where(F.col("mean_interval").isNotNull()).select("mean_interval")
    u = F.col("mean_interval") / F.lit(float(width)) - F.lit(0.5)
    on_edge = F.when(u == F.floor(u), F.col("mean_interval"))
    bins = x.groupBy(centred_bin("mean_interval", width).alias("centre"), on_edge.alias("edge_x")).agg(
        F.count(F.lit(1)).alias("n"), F.min("mean_interval").alias("lo_x"))
    lowest = F.min("lo_x").over(Window.partitionBy())
    shifted = bins.select(
        F.when(F.col("edge_x") == lowest, F.col("centre") + F.lit(float(width))).otherwise(F.col("centre")).alias("centre"),
        "n")
    hist = shifted.groupBy("centre").agg(F.sum("n").alias("customers"))
    steps = hist.agg((F.min("centre") / F.lit(float(width))).alias("lo"), (F.max("centre") / F.lit(float(width))).alias("hi"))
    grid = integer_steps(steps, "lo", "hi", "_k").select((F.col("_k") * F.lit(float(width))).alias("centre"))
    return grid.join(hist, "centre", "left").select(
        F.col("centre").cast("double").alias("centre"), F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def interval_spend_points(orders: DataFrame) -> DataFrame:
    """``user_id, mean_interval, total_basket`` for customers with two or more orders."""
    return customer_profile(orders).where(F.col("total_purchases") >= 2).select(
        "user_id", "mean_interval", "total_basket")


# Reference SQL (DuckDB), appended to the clean-orders common table expression.
PURCHASE_FREQUENCY_SQL = "SELECT user_id, count(*) AS occurrences FROM orders GROUP BY user_id"

PURCHASE_FREQUENCY_STATS_SQL = """
SELECT avg(CAST(n AS DOUBLE)) AS mean_occurrence, max(n) AS max_occurrence
FROM (SELECT user_id, count(*) AS n FROM orders GROUP BY user_id)
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, n AS occurrences
FROM (SELECT user_id, count(*) AS n FROM orders GROUP BY user_id)
ORDER BY n DESC, user_id ASC NULLS LAST LIMIT 10
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY net DESC NULLS LAST, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, net AS net_revenue, n AS orders
FROM (SELECT user_id, count(*) AS n,
             CASE WHEN count(*) FILTER (WHERE basket IS NULL OR discount_cost IS NULL) = 0
                  THEN CAST(sum(basket - discount_cost) AS DECIMAL(38,2)) END AS net
      FROM orders GROUP BY user_id)
ORDER BY net DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 10
"""

PURCHASE_INTERVALS_SQL = """
SELECT order_id, user_id, created_at,
       CAST(date_diff('day', lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, order_id),
                      created_at) AS INTEGER) AS interval_days
FROM orders
"""

CUSTOMER_PROFILE_SQL = """
SELECT user_id,
       CASE WHEN count(*) > 1 THEN CAST(date_diff('day', min(created_at), max(created_at)) AS DOUBLE) / (count(*) - 1) END AS mean_interval,
       CAST(coalesce(sum(basket), 0) AS DECIMAL(38,2)) AS total_basket,
       count(*) AS total_purchases
FROM orders GROUP BY user_id
"""

REPEAT_PURCHASE_RATE_SQL = """
SELECT count(*) FILTER (WHERE n > 1) AS repeat_customers, count(*) AS customers,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) END AS rate
FROM (SELECT user_id, count(*) AS n FROM orders GROUP BY user_id)
"""

TIME_BETWEEN_PURCHASES_SQL = """
SELECT avg(CAST(date_diff('day', f, l) AS DOUBLE) / (n - 1)) FILTER (WHERE n > 1) AS mean_days
FROM (SELECT user_id, min(created_at) AS f, max(created_at) AS l, count(*) AS n FROM orders GROUP BY user_id)
"""

FREQUENCY_HISTOGRAM_SQL = """
, h AS (SELECT n, count(*) AS customers FROM (SELECT user_id, count(*) AS n FROM orders GROUP BY user_id) GROUP BY n)
SELECT g.occurrences, coalesce(h.customers, 0) AS customers
FROM (SELECT unnest(range((SELECT min(n) FROM h), (SELECT max(n) FROM h) + 1)) AS occurrences) g
LEFT JOIN h ON h.n = g.occurrences
"""

INTERVAL_HISTOGRAM_SQL = """
, x AS (SELECT CAST(date_diff('day', min(created_at), max(created_at)) AS DOUBLE) / (count(*) - 1) AS v
        FROM orders GROUP BY user_id HAVING count(*) > 1),
b AS (SELECT CASE WHEN v = (SELECT min(v) FROM x) AND v / 10 - 0.5 = floor(v / 10 - 0.5)
                  THEN 10 * ceil(v / 10 - 0.5) + 10 ELSE 10 * ceil(v / 10 - 0.5) END AS centre FROM x),
h AS (SELECT centre, count(*) AS customers FROM b GROUP BY centre)
SELECT CAST(g.k * 10 AS DOUBLE) AS centre, coalesce(h.customers, 0) AS customers
FROM (SELECT unnest(range(CAST((SELECT min(centre) FROM h) / 10 AS BIGINT),
                          CAST((SELECT max(centre) FROM h) / 10 AS BIGINT) + 1)) AS k) g
LEFT JOIN h ON h.centre = g.k * 10
"""

INTERVAL_SPEND_POINTS_SQL = """
SELECT user_id, CAST(date_diff('day', min(created_at), max(created_at)) AS DOUBLE) / (count(*) - 1) AS mean_interval,
       CAST(coalesce(sum(basket), 0) AS DECIMAL(38,2)) AS total_basket
FROM orders GROUP BY user_id HAVING count(*) > 1
"""

RFM_SCORES_SQL = """
, per AS (SELECT user_id, CAST(date_diff('day', max(created_at), (SELECT max(created_at) FROM orders)) AS INTEGER) AS recency_days,
                 count(*) AS frequency, CAST(coalesce(sum(basket), 0) AS DECIMAL(38,2)) AS monetary
          FROM orders GROUP BY user_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM per
"""
