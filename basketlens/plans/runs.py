"""Jobs that write: the order load, the incremental merge and the whole analysis run.

Output folders are arguments. The functions named after a result table
(taking only a session and a table folder) write into a fresh run folder
under the session's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import (
    accounts as account_ops, activity as active, alerts, cohorts, discounts, effects, forecasting, frequency, inference, outlook,
    profiling, quality, segments, trends,
)
from basketlens.sources import combined, exports, merge, workbooks
from basketlens.sources.accounts import account_cities, normalized_city
from basketlens.sources.tables import read_table
from basketlens.streaming.state_table import run_folder

#: Result tables that an analysis run computes side by side.
TABLES_AT_A_TIME = 6


def load_orders_job(spark: SparkSession, folder: str, out: str, cutoff=exports.DEFAULT_CUTOFF) -> DataFrame:
    """Validate ``order_export``, write the rejected rows to ``out/quarantine`` and
    the clean table to ``out/orders`` (partitioned by order month); a rerun
    replaces both. Returns the stored clean table."""
    export = read_table(spark, folder, "order_export")
    exports.write_quarantine(exports.rejected_export_rows(export, cutoff), f"{out}/quarantine")
    exports.write_clean_orders(exports.clean_orders(export, cutoff), f"{out}/orders")
    return exports.read_clean_orders(spark, f"{out}/orders")


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh run folder and read from there."""
    path = f"{run_folder(df.sparkSession, 'customer_analysis')}/shared"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def analysis_tables(spark: SparkSession, orders: DataFrame, accounts: DataFrame, discount_types: DataFrame, export: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every result table of the analysis, computed from one clean order table; only restatements need the raw ``export``.

    Some tables need Spark jobs before their plan is known (segments, for
    example, or exact quantiles), so each is given as a function that plans it.
    What several tables start from is stored once.
    """
    cities = account_cities(accounts)
    arms = _kept(discounts.customer_arms(orders))
    bands = _kept(discounts.first_day_discount_bands(orders))
    segs = segments.segment_customers(orders)
    behavior = _kept(segments.segment_behavior(orders, segs))
    cells = _kept(cohorts.cohort_lifetime_revenue(orders))
    city_arms = arms.join(cities, "user_id", "left")
    treated, control = discounts.ARM_TREATED, discounts.ARM_CONTROL
    revenue_series = _kept(forecasting.monthly_revenue_series_by_city(orders, cities))
    activity = _kept(forecasting.activity_series(orders))
    return {
        "customer_cohorts": lambda: cohorts.customer_cohorts(orders),
        "cumulative_revenue": lambda: cohorts.cumulative_revenue(orders),
        "cohort_retention": lambda: cohorts.cohort_retention(orders),
        "customer_active_days": lambda: cohorts.customer_active_days(orders),
        "first_discount_arms": lambda: discounts.first_discount_arms(orders),
        "order_features": lambda: discounts.order_features(orders),
        "first_day_discount_bands": lambda: bands,
        "discount_arm_means_by_customer": lambda: discounts.discount_arm_means(orders, weight="customer"),
        "welch_t_test_by_city": lambda: inference.welch_t_test(city_arms, "arm", "total_basket", treated, control,
                                                       weight="total_orders", by=["city"]),
        "welch_t_test_by_customer": lambda: inference.welch_t_test(arms, "arm", "total_basket", treated, control),
        "purchase_frequency": lambda: frequency.purchase_frequency(orders),
        "purchase_intervals": lambda: frequency.purchase_intervals(orders),
        "interval_spend_points": lambda: frequency.interval_spend_points(orders),
        "top_customers_by_spend": lambda: frequency.top_customers_by_spend(orders),
        "segment_behavior": lambda: behavior,
        "segment_behavior_by_month": lambda: segments.segment_behavior(orders, segs, grain="month"),
        "segment_customers_standardized": lambda: segments.segment_customers(orders, standardize=True),
        "segment_count_selection": lambda: segments.segment_count_selection(orders),
        "monthly_net_revenue_zero_fill": lambda: trends.monthly_net_revenue_zero_fill(orders),
        "monthly_active_customers": lambda: trends.monthly_active_customers(orders),
        "signup_to_first_order": lambda: account_ops.signup_to_first_order(orders, accounts),
        "activity_series": lambda: activity,
        "monthly_revenue_series_by_city": lambda: revenue_series,
        "profile_columns": lambda: profiling.profile_columns(orders),
        "cohort_lifetime_revenue": lambda: cells,
        "cohort_lifetime_revenue_by_customer": lambda: cohorts.cohort_lifetime_revenue(orders, weight=cohorts.WEIGHT_CUSTOMER),
        "cohort_matrix": lambda: cohorts.cohort_matrix(cells),
        "next_month_activity": lambda: cohorts.next_month_activity(orders),
        "new_customers_by_month": lambda: cohorts.new_customers_by_month(orders),
        "acquisition_trend": lambda: cohorts.acquisition_trend(orders),
        "repeat_rate_by_cohort": lambda: cohorts.repeat_rate_by_cohort(orders),
        "cohort_lifetime_revenue_by_city": lambda: cohorts.cohort_lifetime_revenue_by_city(orders, cities),
        "discount_arm_means": lambda: discounts.discount_arm_means(orders),
        "welch_t_test": lambda: inference.welch_t_test(arms, "arm", "total_basket", discounts.ARM_TREATED,
                                               discounts.ARM_CONTROL, weight="total_orders"),
        "discount_band_summary": lambda: discounts.discount_band_summary(bands),
        "one_way_anova": lambda: inference.one_way_anova(bands, "discount_group", "total_basket_per_user"),
        "tukey_hsd": lambda: inference.tukey_hsd(bands, "discount_group", "total_basket_per_user"),
        "tukey_hsd_orders": lambda: inference.tukey_hsd(bands, "discount_group", "total_orders_per_user"),
        "discount_usage_by_type": lambda: discounts.discount_usage_by_type(orders, discount_types),
        "purchase_frequency_stats": lambda: frequency.purchase_frequency_stats(orders),
        "top_customers": lambda: frequency.top_customers(orders),
        "customer_profile": lambda: frequency.customer_profile(orders),
        "repeat_purchase_rate": lambda: frequency.repeat_purchase_rate(orders),
        "time_between_purchases": lambda: frequency.time_between_purchases(orders),
        "frequency_histogram": lambda: frequency.frequency_histogram(orders),
        "interval_histogram": lambda: frequency.interval_histogram(orders),
        "segment_customers": lambda: segs,
        "segment_centers": lambda: segments.segment_centers(segs),
        "segment_sizes": lambda: segments.segment_sizes(segs),
        "segment_trend": lambda: segments.segment_trend(behavior),
        "segment_revenue": lambda: segments.segment_revenue(orders, segs),
        "monthly_net_revenue": lambda: trends.monthly_net_revenue(orders),
        "monthly_metrics": lambda: trends.monthly_metrics(orders),
        "revenue_trend": lambda: trends.revenue_trend(orders),
        "city_monthly_kpis": lambda: account_ops.city_monthly_kpis(orders, cities),
        "customer_360": lambda: account_ops.customer_360(orders, accounts, segs),
        "forecast_accuracy": lambda: forecasting.forecast_accuracy(forecasting.mean_model_fitted(revenue_series)),
        "forecast_backtest": lambda: forecasting.forecast_backtest(revenue_series).select(F.lit("revenue").alias("measure"), "*").union(
            forecasting.forecast_backtest(activity).select(F.lit("activity"), "*")),
        "forecast_by_key": lambda: forecasting.forecast_by_key(revenue_series),
        "category_levels": lambda: discounts.category_levels(export),
        "revenue_restatements": lambda: trends.revenue_restatements(export),
        "cohort_revenue_cube": lambda: cohorts.cohort_revenue_cube(orders, accounts.withColumn("city", normalized_city())),
        "segment_moves": lambda: segments.segment_moves(orders),
        "active_customer_overlap": lambda: active.active_customer_overlap(active.daily_summaries(orders)),
        "discount_effect_interval": lambda: effects.discount_effect_interval(orders),
        "second_order_curve": lambda: discounts.second_order_curve(orders),
        "rfm_scores": lambda: frequency.rfm_scores(orders),
        "forecast_timeline": lambda: forecasting.forecast_timeline(revenue_series),
        "next_month_activity_forecast": lambda: forecasting.forecast_by_key(activity),
    }


def run_customer_analysis(spark: SparkSession, folder: str, out: str) -> list[tuple[str, str]]:
    """Load orders once (stored under ``out``), then compute and write every table.

    Returns ``(table, path)`` pairs. Every table reads the stored clean table,
    so the export deduplication runs once and lineage is cut there. Several
    tables are written at a time: most end in small steps that would leave the
    cluster idle.
    """
    orders = load_orders_job(spark, folder, out)
    accounts = read_table(spark, folder, "customer_accounts")
    types = read_table(spark, folder, "discount_types")
    tables = analysis_tables(spark, orders, accounts, types, read_table(spark, folder, "order_export"))

    def write(name: str) -> tuple[str, str]:
        path = f"{out}/results/{name}"
        tables[name]().write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(TABLES_AT_A_TIME) as pool:
        return list(pool.map(inheritable_thread_target(spark)(write), tables))


def customer_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole analysis into a fresh run folder; one row per written table."""
    out = run_folder(spark, "customer_analysis_run")
    written = run_customer_analysis(spark, folder, out)
    counts = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(counts, "table_name string, path string, rows bigint")


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order load into a fresh run folder and return the stored clean table."""
    return load_orders_job(spark, folder, run_folder(spark, "load_orders"))


def merge_export_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every export of ``order_export`` into a fresh stored table."""
    out = run_folder(spark, "merge_export_batches")
    export = read_table(spark, folder, "order_export")
    merge.merge_pending_batches(spark, export, f"{out}/orders", f"{out}/merge_log")
    return merge.current_orders(spark, f"{out}/orders")


def combine_order_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order history of all sources to a fresh run folder and return it."""
    return combine_orders_job(spark, folder, run_folder(spark, "combine_order_sources"))


def combine_orders_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the order history of all sources to ``out/orders``; a rerun replaces it."""
    tables = [read_table(spark, folder, name) for name in ("order_feed", "order_export", "workbook_files")]
    combined.combined_orders(*tables).write.mode("overwrite").parquet(f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")


def ingest_order_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all workbooks of ``workbook_files`` into a fresh stored table and return its rows."""
    out = run_folder(spark, "ingest_order_workbooks")
    files = read_table(spark, folder, "workbook_files")
    if workbooks.ingest_workbooks(spark, files, f"{out}/rows", f"{out}/rejected", f"{out}/log") is None:
        return workbooks.workbook_rows(files)
    return workbooks.ingested_rows(spark, f"{out}/rows", f"{out}/log")


def order_data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_data_quality_report(read_table(spark, folder, "order_export"),
                                             read_table(spark, folder, "discount_types"),
                                             read_table(spark, folder, "customer_accounts"))


def customer_outlook_job(spark: SparkSession, folder: str, horizon: int, out: str) -> DataFrame:
    """Write the forecast for the ``horizon`` days after the latest order to
    ``out/forecast`` and one made ``horizon`` days earlier, beside what then
    happened, to ``out/backtest``; a rerun replaces both. Returns the backtest."""
    orders = load_orders_job(spark, folder, out)
    latest = orders.where(F.col("user_id").isNotNull()).agg(F.max("created_at")).first()[0] or exports.DEFAULT_CUTOFF
    ahead = outlook.customer_outlook(orders, horizon, latest).select("user_id", "orders", "probability", "expected")
    ahead.write.mode("overwrite").parquet(f"{out}/forecast")
    outlook.customer_outlook(orders, horizon, latest - dt.timedelta(days=horizon)).write.mode("overwrite").parquet(f"{out}/backtest")
    return spark.read.parquet(f"{out}/backtest")


def reorder_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Who orders again within 30 days: the predicted chance beside what customers did."""
    return customer_outlook_job(spark, folder, 30, run_folder(spark, "reorder_prediction")).select("user_id", "orders", "reordered", "probability")


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Net spend of every customer within 90 days: the forecast beside what they spent."""
    return customer_outlook_job(spark, folder, 90, run_folder(spark, "customer_value_forecast")).select("user_id", "spent", "expected")


def unusual_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Unusual days over the order history of all sources, which is written to a fresh run folder first."""
    orders = combine_orders_job(spark, folder, run_folder(spark, "unusual_sales_days"))
    return alerts.unusual_sales_days(orders, read_table(spark, folder, "customer_accounts"))
