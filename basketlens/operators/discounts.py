"""First-order discounts and later spend.

Two definitions of "discounted customer" are kept side by side, as the
analysis uses both:

* arms: the customer's first order (earliest date, then ``order_id``) used
  the treated discount type, or no discount;
* bands: any treated order on the customer's first day, banded by cost.

Per-customer values are grouped aggregates with partial aggregation; the
per-order views join them back on the customer key (null-safe, so guests
form one customer). Arm means weight each customer by their order count at
customer grain, without re-expanding orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.amounts import MONEY_TOTAL, mean_or_null, sum_or_null, sum_or_zero
from basketlens.functions.bins import DISCOUNT_BREAKS, DISCOUNT_LABELS, right_closed_band
from basketlens.functions.dates import as_date, parse_mdy_date
from basketlens.operators.customer_days import join_customer_values
from basketlens.sources.exports import DEFAULT_CUTOFF, latest_export_rows

ARM_TREATED = "discounted"
ARM_CONTROL = "none"

FEATURE_COLUMNS = ("user_id", "created_at", "basket", "discount_type", "discount_cost",
                   "first_order_discount_type", "total_orders_per_user", "total_basket_per_user")


def customer_first_orders(orders: DataFrame) -> DataFrame:
    """Per customer: first order ``(first_day, first_order_id, first_type)``,
    ``total_orders`` and ``total_basket`` (null if any basket is null)."""
    per = orders.groupBy("user_id").agg(
        F.min(F.struct("created_at", "order_id", "discount_type")).alias("_first"),
        F.count(F.lit(1)).alias("total_orders"),
        sum_or_null("basket").alias("total_basket"))
    return per.select(
        "user_id", F.col("_first.created_at").alias("first_day"), F.col("_first.order_id").alias("first_order_id"),
        F.col("_first.discount_type").alias("first_type"), "total_orders", "total_basket")


def customer_arms(orders: DataFrame, treated_type: int = 1) -> DataFrame:
    """Customers in an arm: ``user_id, arm, first_day, total_orders, total_basket``."""
    arm = (F.when(F.col("first_type") == treated_type, F.lit(ARM_TREATED))
           .when(F.col("first_type").isNull(), F.lit(ARM_CONTROL)))
    return (customer_first_orders(orders).select("user_id", arm.alias("arm"), "first_day", "total_orders", "total_basket")
            .where(F.col("arm").isNotNull()))


def first_discount_arms(orders: DataFrame, treated_type: int = 1) -> DataFrame:
    """One row per order of a customer in an arm: ``order_id, arm, user_id, total_basket``."""
    arms = customer_arms(orders, treated_type)
    rows = join_customer_values(orders.select("order_id", "user_id"), arms, ["arm", "total_basket"])
    return rows.select("order_id", "arm", "user_id", "total_basket")


def discount_arm_means(orders: DataFrame, treated_type: int = 1, weight: str = "order") -> DataFrame:
    """Per arm: ``n`` observations and ``mean_total_basket`` (null if any is null).

    ``weight="order"`` repeats each customer's total once per order, as the
    original analysis does; ``weight="customer"`` counts each customer once,
    which is the statistically sound choice.
    """
    arms = customer_arms(orders, treated_type)
    w = F.col("total_orders") if weight == "order" else F.lit(1)
    if weight not in ("order", "customer"):
        raise ValueError(f"weight must be 'order' or 'customer', not {weight!r}")
    out = arms.groupBy("arm").agg(
        F.sum(w).alias("n"), F.sum(w * F.col("total_basket")).alias("_s"),
        F.count_if(F.col("total_basket").isNull()).alias("_nulls"))
    return out.select("arm", F.col("n").cast("bigint").alias("n"),
                      F.when(F.col("_nulls") == 0, F.try_divide(F.col("_s").cast("double"), F.col("n").cast("double")))
                      .alias("mean_total_basket"))


def _feature_rows(orders: DataFrame) -> DataFrame:
    firsts = customer_first_orders(orders)
    rows = join_customer_values(orders, firsts, ["first_day", "first_order_id", "first_type", "total_orders", "total_basket"])
    is_first = (F.col("order_id") == F.col("first_order_id"))
    return rows.select(
        "user_id", "created_at", "basket", "discount_type", "discount_cost",
        F.when(is_first, F.col("discount_type")).alias("first_order_discount_type"),
        F.col("total_orders").alias("total_orders_per_user"),
        F.col("total_basket").cast(MONEY_TOTAL).alias("total_basket_per_user"),
        "first_day")


def order_features(orders: DataFrame) -> DataFrame:
    """Orders with first-order discount type, customer order count and spend.

    ``first_order_discount_type`` is set on the customer's first order only.
    Rows equal in every output column are then kept once (``order_id`` is not
    an output column), so identical same-day orders collapse.
    """
    return _feature_rows(orders).select(*FEATURE_COLUMNS).distinct()


def first_day_discount_bands(orders: DataFrame, treated_type: int = 1,
                             breaks=DISCOUNT_BREAKS, labels=DISCOUNT_LABELS) -> DataFrame:
    """Deduplicated order features dated on the customer's first day with the
    treated type, plus ``discount_group``: the right-closed cost band, null for
    0, above the top break, or null cost."""
    rows = _feature_rows(orders).distinct()
    picked = rows.where((F.col("created_at") == F.col("first_day")) & (F.col("discount_type") == treated_type))
    return picked.select(*FEATURE_COLUMNS, right_closed_band("discount_cost", breaks, labels).alias("discount_group"))


def discount_band_summary(bands: DataFrame) -> DataFrame:
    """Per band (null its own row): ``mean_total_basket, mean_total_orders, total_basket_amount``."""
    return bands.groupBy("discount_group").agg(
        mean_or_null("total_basket_per_user").alias("mean_total_basket"),
        F.avg(F.col("total_orders_per_user").cast("double")).alias("mean_total_orders"),
        sum_or_null("total_basket_per_user").alias("total_basket_amount"))


def category_levels(export: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """``level, discount_type, orders``: the discount types in ascending order, numbered from 1.

    A type is a level if any order's latest export row has it, whatever the
    order's date; ``orders`` counts those after the cutoff.
    """
    latest = latest_export_rows(export).where(F.col("discount_type").isNotNull())
    kept = parse_mdy_date("created_at") > F.lit(as_date(cutoff))
    levels = latest.groupBy("discount_type").agg(F.count_if(kept).alias("orders"))
    return levels.select(F.row_number().over(Window.orderBy("discount_type")).alias("level"), "discount_type", "orders")


def second_order_curve(orders: DataFrame, treated_type: int = 1) -> DataFrame:
    """Share of each arm's customers who have placed a second order by each day after their first.

    A product-limit estimate: customers with one order so far count as at risk
    up to the latest order date of the table. Works on customer-days, so a
    customer with very many orders costs no more than their active days.
    """
    latest = orders.agg(F.max("created_at")).first()[0]
    days = orders.groupBy("user_id", "created_at").agg(
        F.min(F.struct("order_id", "discount_type")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_order = Window.partitionBy("user_id").orderBy("created_at")
    joined = days.select("*", F.lead("created_at").over(in_order).alias("_next"),
                         F.row_number().over(in_order).alias("_place")).where(F.col("_place") == 1)
    first_type = F.col("_first.discount_type")
    arm = F.when(first_type == treated_type, F.lit(ARM_TREATED)).when(first_type.isNull(), F.lit(ARM_CONTROL))
    second = F.when(F.col("_n") > 1, F.col("created_at")).otherwise(F.col("_next"))
    waits = joined.select(arm.alias("arm"), F.datediff(F.coalesce(second, F.lit(latest).cast("date")), "created_at").alias("day"),
                          second.isNotNull().alias("_again")).where(F.col("arm").isNotNull())
    per_day = waits.groupBy("arm", "day").agg(F.count(F.lit(1)).alias("_left"), F.count_if("_again").alias("reordered"))
    from_day_on = Window.partitionBy("arm").orderBy(F.desc("day"))
    up_to_day = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risks = per_day.select("arm", "day", F.sum("_left").over(from_day_on).alias("at_risk"), "reordered")
    stays = 1 - F.col("reordered") / F.col("at_risk")
    return risks.where(F.col("reordered") > 0).select(
        "arm", "day", "at_risk", "reordered", (1 - F.product(stays).over(up_to_day)).alias("reorder_share"))


def discount_usage_by_type(orders: DataFrame, discount_types: DataFrame) -> DataFrame:
    """Per discount type (null included): ``label, orders, customers, discount_total, mean_basket``.

    The lookup joins the per-type aggregate, which has one row per type;
    Spark broadcasts whichever side its measured size allows. The null
    customer key counts as one customer.
    """
    per = orders.groupBy("discount_type").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.count_distinct("user_id") + F.when(F.count_if(F.col("user_id").isNull()) > 0, 1).otherwise(0))
        .cast("bigint").alias("customers"),
        sum_or_zero("discount_cost").alias("discount_total"),
        F.avg(F.col("basket").cast("double")).alias("mean_basket"))
    labels = discount_types.select("discount_type", "label")
    return per.join(labels, "discount_type", "left").select(
        "discount_type", "label", "orders", "customers", "discount_total", "mean_basket")


# Reference SQL (DuckDB), appended to the clean-orders common table expression.
_FIRSTS_SQL = """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS seq FROM orders
), firsts AS (
  SELECT user_id, count(*) AS total_orders,
         CASE WHEN count(*) FILTER (WHERE basket IS NULL) = 0 THEN sum(basket) END AS total_basket,
         max(CASE WHEN seq = 1 THEN discount_type END) AS first_type,
         max(CASE WHEN seq = 1 THEN order_id END) AS first_order_id,
         min(created_at) AS first_day
  FROM numbered GROUP BY user_id
), arms AS (
  SELECT *, CASE WHEN first_type = 1 THEN 'discounted' WHEN first_type IS NULL THEN 'none' END AS arm
  FROM firsts
)
"""

FIRST_DISCOUNT_ARMS_SQL = _FIRSTS_SQL + """
SELECT o.order_id, a.arm, o.user_id, CAST(a.total_basket AS DECIMAL(38,2)) AS total_basket
FROM orders o JOIN arms a ON o.user_id IS NOT DISTINCT FROM a.user_id WHERE a.arm IS NOT NULL
"""

DISCOUNT_ARM_MEANS_SQL = _FIRSTS_SQL + """
, rows_ AS (SELECT a.arm, a.total_basket FROM orders o JOIN arms a ON o.user_id IS NOT DISTINCT FROM a.user_id
            WHERE a.arm IS NOT NULL)
SELECT arm, count(*) AS n,
       CASE WHEN count(*) FILTER (WHERE total_basket IS NULL) = 0 THEN avg(CAST(total_basket AS DOUBLE)) END AS mean_total_basket
FROM rows_ GROUP BY arm
"""

_FEATURES_SQL = _FIRSTS_SQL + """
, feats AS (
  SELECT DISTINCT o.user_id, o.created_at, o.basket, o.discount_type, o.discount_cost,
         CASE WHEN o.order_id = f.first_order_id THEN o.discount_type END AS first_order_discount_type,
         f.total_orders AS total_orders_per_user,
         CAST(f.total_basket AS DECIMAL(38,2)) AS total_basket_per_user, f.first_day
  FROM orders o JOIN firsts f ON o.user_id IS NOT DISTINCT FROM f.user_id
), bands AS (
  SELECT user_id, created_at, basket, discount_type, discount_cost, first_order_discount_type,
         total_orders_per_user, total_basket_per_user,
         CASE WHEN discount_cost > 0 AND discount_cost <= 10000 THEN 'Group 1'
              WHEN discount_cost > 10000 AND discount_cost <= 20000 THEN 'Group 2'
              WHEN discount_cost > 20000 AND discount_cost <= 30000 THEN 'Group 3'
              WHEN discount_cost > 30000 AND discount_cost <= 40000 THEN 'Group 4' END AS discount_group
  FROM feats WHERE created_at = first_day AND discount_type = 1
)
"""

ORDER_FEATURES_SQL = _FEATURES_SQL + """
SELECT user_id, created_at, basket, discount_type, discount_cost, first_order_discount_type,
       total_orders_per_user, total_basket_per_user FROM feats
"""

FIRST_DAY_DISCOUNT_BANDS_SQL = _FEATURES_SQL + "SELECT * FROM bands"

DISCOUNT_BAND_SUMMARY_SQL = _FEATURES_SQL + """
SELECT discount_group,
       CASE WHEN count(*) FILTER (WHERE total_basket_per_user IS NULL) = 0
            THEN avg(CAST(total_basket_per_user AS DOUBLE)) END AS mean_total_basket,
       avg(CAST(total_orders_per_user AS DOUBLE)) AS mean_total_orders,
       CAST(CASE WHEN count(*) FILTER (WHERE total_basket_per_user IS NULL) = 0
                 THEN sum(total_basket_per_user) END AS DECIMAL(38,2)) AS total_basket_amount
FROM bands GROUP BY discount_group
"""

DISCOUNT_USAGE_BY_TYPE_SQL = """
SELECT o.discount_type, d.label, count(*) AS orders,
       count(DISTINCT o.user_id) + CASE WHEN count(*) FILTER (WHERE o.user_id IS NULL) > 0 THEN 1 ELSE 0 END AS customers,
       CAST(coalesce(sum(o.discount_cost), 0) AS DECIMAL(38,2)) AS discount_total,
       avg(CAST(o.basket AS DOUBLE)) AS mean_basket
FROM orders o LEFT JOIN discount_types d ON o.discount_type = d.discount_type
GROUP BY o.discount_type, d.label
"""

DISCOUNT_ARM_MEANS_BY_CUSTOMER_SQL = _FIRSTS_SQL + """
SELECT arm, count(*) AS n,
       CASE WHEN count(*) FILTER (WHERE total_basket IS NULL) = 0 THEN avg(CAST(total_basket AS DOUBLE)) END AS mean_total_basket
FROM arms WHERE arm IS NOT NULL GROUP BY arm
"""

CATEGORY_LEVELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY discount_type) AS INTEGER) AS level, discount_type,
       count(*) FILTER (WHERE created_at > DATE '2022-01-01') AS orders
FROM parsed_export WHERE discount_type IS NOT NULL GROUP BY discount_type
"""

SECOND_ORDER_CURVE_SQL = """
, placed AS (SELECT user_id, created_at, discount_type,
                    row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS place FROM orders),
waits AS (
  SELECT CASE WHEN a.discount_type = 1 THEN 'discounted' ELSE 'none' END AS arm,
         date_diff('day', a.created_at, coalesce(b.created_at, (SELECT max(created_at) FROM orders))) AS day,
         b.created_at IS NOT NULL AS again
  FROM (SELECT * FROM placed WHERE place = 1) a
  LEFT JOIN (SELECT * FROM placed WHERE place = 2) b ON a.user_id IS NOT DISTINCT FROM b.user_id
  WHERE a.discount_type = 1 OR a.discount_type IS NULL
), per AS (SELECT arm, day, count(*) AS n, count(*) FILTER (WHERE again) AS reordered FROM waits GROUP BY 1, 2),
risk AS (SELECT arm, day, CAST(sum(n) OVER (PARTITION BY arm ORDER BY day DESC) AS BIGINT) AS at_risk, reordered FROM per)
SELECT arm, day, at_risk, reordered,
       1 - product(1 - reordered / at_risk) OVER (PARTITION BY arm ORDER BY day) AS reorder_share
FROM risk WHERE reordered > 0
"""
