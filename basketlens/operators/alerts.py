"""Days on which a city had unusually many or few orders.

A day is held against the same weekday in the eight weeks before. Every count
is sent on to the eight days that it helps to judge, so one grouped sum gives
each day's orders and what is usual for it, and only days with orders, now or
in the weeks before, take any work: a city without either has nothing unusual.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.accounts import account_cities

WEEKS = 8
#: Standard deviations of a random count that a day may be off.
TOLERANCE = 3
UNKNOWN_CITY = "unknown"


def unusual_sales_days(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """``city, day, orders, usual, direction`` (``high`` or ``low``) of each unusual day.

    Days with fewer than eight weeks of history are not judged. Orders without
    a user, an account or a city count for the city ``unknown``.
    """
    first, last = orders.agg(F.min("created_at"), F.max("created_at")).first()
    cities = accounts.where(F.col("user_id").isNotNull()).transform(account_cities).groupBy("user_id").agg(F.min("city").alias("city"))
    customer_days = orders.groupBy("user_id", F.col("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    city_days = (customer_days.join(cities, "user_id", "left")
                 .groupBy(F.coalesce("city", F.lit(UNKNOWN_CITY)).alias("city"), "day").agg(F.sum("n").alias("n")))
    judged = city_days.select("city", "n", "day", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("week")).groupBy(
        "city", F.date_add("day", F.col("week") * 7).alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("week") == 0, F.col("n"))), F.lit(0)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("week") > 0, F.col("n"))), F.lit(0)).alias("before"))
    start = (first or dt.date.max - dt.timedelta(days=7 * WEEKS)) + dt.timedelta(days=7 * WEEKS)
    off = F.col("orders") * WEEKS - F.col("before")  # whole numbers, so a day on the limit is judged exactly
    unusual = judged.where(F.col("day").between(F.lit(start), F.lit(last or start)) & (off * off > TOLERANCE**2 * WEEKS * F.col("before")))
    return unusual.select("city", "day", "orders", (F.col("before") / WEEKS).alias("usual"), F.when(off > 0, "high").otherwise("low").alias("direction"))
