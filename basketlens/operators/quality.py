"""Data-quality checks over the raw order exports, as one validation report.

One-row aggregates (row checks, lookup checks, whole-row repeats, per-order checks)
are unpivoted to ``check_name, n`` and unioned. The account and discount
lookups are checked per key: export rows are counted per user's day and
per discount code first, and only those counts meet the lookups, so the
export itself is never joined. Repeats and changes are looked for within tasks
that hold all rows of an order and a bounded number of rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import as_date, parse_mdy_date
from basketlens.sources.exports import DEFAULT_CUTOFF, tasks_for

CHECKS = ("rows", "repeated_rows", "orders", "changed_orders", "null_user", "unknown_user", "bad_date",
          "before_cutoff", "null_basket", "null_discount_cost", "negative_net", "cost_without_type",
          "unknown_discount_type", "inactive_discount_type")


def _long(one_row: DataFrame, names) -> DataFrame:
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("n")) for n in names])).alias("c")).select("c.*")


def order_data_quality_report(export: DataFrame, discount_types: DataFrame, accounts: DataFrame,
                              cutoff: str | _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """``check_name, n`` for each of the fourteen checks (0 when none fail)."""
    d = parse_mdy_date("created_at")
    net = F.col("basket") - F.col("discount_cost")
    row_checks = export.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(d.isNull()).alias("bad_date"),
        F.count_if(d <= F.lit(as_date(cutoff))).alias("before_cutoff"),
        F.count_if(F.col("basket").isNull()).alias("null_basket"),
        F.count_if(F.col("discount_cost").isNull()).alias("null_discount_cost"),
        F.count_if(net < 0).alias("negative_net"),
        F.count_if(F.col("discount_type").isNull() & (F.col("discount_cost") > 0)).alias("cost_without_type"))
    # Lookups are checked per key: rows are first counted per user's day and per
    # discount code, so a customer holding many rows costs as many here as days.
    tasks = tasks_for(export)
    per_day = (export.where(F.col("user_id").isNotNull()).repartition(tasks, "user_id", "created_at")
               .groupBy("user_id", "created_at").agg(F.count(F.lit(1)).alias("_n")))
    per_user = per_day.repartition(tasks, "user_id").groupBy("user_id").agg(F.sum("_n").alias("_n"))
    users = (per_user.join(accounts.select("user_id"), "user_id", "left_anti")
             .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("unknown_user")))
    per_type = (export.where(F.col("discount_type").isNotNull()).groupBy("discount_type")
                .agg(F.count(F.lit(1)).alias("_n")))
    types = per_type.join(discount_types.select("discount_type", F.col("active").alias("_active")), "discount_type", "left")
    type_checks = types.agg(
        F.coalesce(F.sum(F.when(F.col("_active").isNull(), F.col("_n"))), F.lit(0)).alias("unknown_discount_type"),
        F.coalesce(F.sum(F.when(F.col("_active") == F.lit(False), F.col("_n"))), F.lit(0)).alias("inactive_discount_type"))
    by_order = export.repartition(tasks, "order_id")
    repeats = (by_order.groupBy(*export.columns).agg(F.count(F.lit(1)).alias("_c"))
               .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("repeated_rows")))
    per_order = (by_order.groupBy("order_id")
                 .agg(F.count_distinct(F.struct("basket", "discount_type", "discount_cost")).alias("_v"))
                 .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_v") > 1).alias("changed_orders")))
    lookups = ("unknown_user", "unknown_discount_type", "inactive_discount_type")
    return (_long(row_checks, [c for c in CHECKS if c not in ("repeated_rows", "orders", "changed_orders", *lookups)])
            .unionByName(_long(users, ["unknown_user"]))
            .unionByName(_long(type_checks, ["unknown_discount_type", "inactive_discount_type"]))
            .unionByName(_long(repeats, ["repeated_rows"]))
            .unionByName(_long(per_order, ["orders", "changed_orders"])))


_TRY_DATE = ("CAST(try_strptime(regexp_extract(trim(created_at), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}', 0), '%m/%d/%Y') AS DATE)")

ORDER_DATA_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT e.*, {_TRY_DATE} AS d, a.user_id IS NOT NULL AS known, t.active AS active, t.discount_type IS NOT NULL AS typed
  FROM order_export e LEFT JOIN customer_accounts a ON e.user_id = a.user_id
  LEFT JOIN discount_types t ON e.discount_type = t.discount_type
), s AS (
  SELECT count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export)) AS repeated_rows,
         (SELECT count(DISTINCT order_id) FROM order_export) AS orders,
         (SELECT count(*) FROM (SELECT order_id FROM order_export GROUP BY order_id
                                HAVING count(DISTINCT (basket, discount_type, discount_cost)) > 1)) AS changed_orders,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user,
         count(*) FILTER (WHERE user_id IS NOT NULL AND NOT known) AS unknown_user,
         count(*) FILTER (WHERE d IS NULL) AS bad_date,
         count(*) FILTER (WHERE d <= DATE '2022-01-01') AS before_cutoff,
         count(*) FILTER (WHERE basket IS NULL) AS null_basket,
         count(*) FILTER (WHERE discount_cost IS NULL) AS null_discount_cost,
         count(*) FILTER (WHERE basket - discount_cost < 0) AS negative_net,
         count(*) FILTER (WHERE discount_type IS NULL AND discount_cost > 0) AS cost_without_type,
         count(*) FILTER (WHERE discount_type IS NOT NULL AND NOT typed) AS unknown_discount_type,
         count(*) FILTER (WHERE active = false) AS inactive_discount_type
  FROM r
)
UNPIVOT s ON {", ".join(CHECKS)} INTO NAME check_name VALUE n
"""
