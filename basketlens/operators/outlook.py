"""What customers will do next: who orders again within some days, and how much they spend.

Customers are seen as they were at several past dates, each a horizon apart.
How recently and how often they had ordered puts them into cells, on a
logarithmic scale so that the cells fit any history, and what the customers of
a cell then did is the forecast for those who are in it now. The fit is one
grouped aggregate; only its cells, some hundred rows whatever the number of
customers, meet the customers again.

Only orders up to the forecast's date are used, for the cells as for the
outcomes that they are learned from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.amounts import MONEY_TOTAL, NULLS_ZERO
from basketlens.operators.customer_days import dealt_customer_days

#: Past dates that the forecast is learned from.
SNAPSHOTS = 3
#: A cell with this many customers weighs as much as all customers who ordered as recently.
STEADY = 20
#: Levels of recency, more than any number of days has; one that the past lacks is taken for the nearest that it has.
LEVELS = 64


def customers_at(orders: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """Each customer as known at each date, and what they did in the ``horizon`` days after it.

    Columns: ``at, user_id, orders, recency`` and ``frequency`` (the cell),
    ``reordered, spent``. One aggregate over customer-days finds the values for
    all dates, so a customer takes one row until their orders are summed up.
    """
    values = []
    for i, at in enumerate(dates):
        after = F.datediff("created_at", F.lit(at))
        soon = (after > 0) & (after <= horizon)
        values += [F.sum(F.when(after <= 0, F.col("orders"))).alias(f"orders_{i}"), F.max(F.when(after <= 0, after)).alias(f"last_{i}"),
                   F.count_if(soon).alias(f"next_{i}"), F.sum(F.when(soon, F.col("net"))).alias(f"spent_{i}")]
    per = dealt_customer_days(orders, NULLS_ZERO).groupBy("user_id").agg(*values)
    each = per.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(at).alias("at"), *[F.col(f"{c}_{i}").alias(c) for c in ("orders", "last", "next", "spent")])
        for i, at in enumerate(dates)])).alias("_known")).select("user_id", "_known.*").where(F.col("orders") > 0)
    return each.select(
        "at", "user_id", "orders", F.floor(F.log2(1 - F.col("last")) * 3).alias("recency"), F.floor(F.log2("orders")).alias("frequency"),
        (F.col("next") > 0).alias("reordered"), F.coalesce("spent", F.lit(0)).cast(MONEY_TOTAL).alias("spent"))


def customer_outlook(orders: DataFrame, horizon: int, at: dt.date) -> DataFrame:
    """``user_id, orders, reordered, spent, probability, expected`` of every customer with an order up to ``at``.

    ``probability`` (of another order) and ``expected`` (net spend) are for the
    ``horizon`` days after ``at``; ``reordered`` and ``spent`` are what the
    given orders show for those days. Guests (null ``user_id``) are left out.
    Without any past to learn from, the probability is 0.5 and the spend 0.
    """
    dates = [at - dt.timedelta(days=horizon * i) for i in range(SNAPSHOTS + 1)]
    customers = customers_at(orders.where(F.col("user_id").isNotNull()), dates, horizon)
    past = customers.where(F.col("at") < F.lit(at))
    cells = past.groupBy("recency", "frequency").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("reordered").alias("back"), F.sum("spent").alias("spend"))
    rows = [r.asDict() for r in cells.collect()]  # bounded by the logarithms of days and of orders
    sums = {r["recency"]: {c: float(sum(x[c] for x in rows if x["recency"] == r["recency"])) for c in ("n", "back", "spend")} for r in rows}
    recent = {level: sums[min(sums, key=lambda known: (abs(known - level), known))] for level in range(LEVELS) if sums}

    def forecast(known: dict, level: dict) -> tuple[float, float]:
        weight = known["n"] + STEADY
        return (known["back"] + STEADY * level["back"] / level["n"]) / weight, float(known["spend"]) / known["n"]

    fitted = [(r["recency"], r["frequency"], *forecast(r, recent[r["recency"]])) for r in rows]
    table = orders.sparkSession.createDataFrame(fitted, "recency long, frequency long, probability double, expected double")
    levels = [(k, v["back"] / v["n"], v["spend"] / v["n"]) for k, v in recent.items()]
    level_table = orders.sparkSession.createDataFrame(levels, "recency long, level_probability double, level_expected double")
    now = customers.where(F.col("at") == F.lit(at)).join(table, ["recency", "frequency"], "left").join(level_table, "recency", "left")
    return now.select("user_id", "orders", "reordered", "spent",
                      F.coalesce("probability", "level_probability", F.lit(0.5)).alias("probability"),
                      F.coalesce("expected", "level_expected", F.lit(0.0)).alias("expected"))
