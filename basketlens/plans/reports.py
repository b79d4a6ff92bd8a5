"""Result tables computed from a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the result as a lazy
``DataFrame``; the caller writes or collects it. Orders are always cleaned
from the raw weekly exports by the same rule (latest export per order, date
``M/D/YYYY`` strictly after the cutoff).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import (
    accounts, activity, cohorts, discounts, effects, forecasting, frequency, inference, profiling, segments, trends,
)
from basketlens.sources import workbooks
from basketlens.sources.accounts import account_cities, normalized_city
from basketlens.sources.exports import DEFAULT_CUTOFF, clean_orders, read_clean_orders, rejected_export_rows
from basketlens.sources.tables import read_table
from basketlens.streaming.state_table import run_folder


def orders_from(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The clean order table of a folder's ``order_export``."""
    return clean_orders(read_table(spark, folder, "order_export"), cutoff)


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The clean order table written once to the shared folder.

    For analyses that join per-customer values back to the orders: both sides
    then read the stored table, and the export is cleaned a single time.
    """
    path = f"{run_folder(spark, 'clean_orders')}/orders"
    orders_from(spark, folder).write.parquet(path)
    return read_clean_orders(spark, path)


def quarantine_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_export_rows(read_table(spark, folder, "order_export"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.customer_cohorts(orders_from(spark, folder))


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cumulative_revenue(stored_orders(spark, folder))


def cohort_lifetime_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_lifetime_revenue(orders_from(spark, folder))


def cohort_lifetime_revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_lifetime_revenue(orders_from(spark, folder), weight=cohorts.WEIGHT_CUSTOMER)


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_matrix(cohorts.cohort_lifetime_revenue(orders_from(spark, folder)))


def customer_active_days(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.customer_active_days(orders_from(spark, folder))


def next_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.next_month_activity(orders_from(spark, folder))


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.new_customers_by_month(orders_from(spark, folder))


def acquisition_trend(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.acquisition_trend(orders_from(spark, folder))


def repeat_rate_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.repeat_rate_by_cohort(orders_from(spark, folder))


def purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.purchase_frequency(orders_from(spark, folder))


def purchase_frequency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.purchase_frequency_stats(orders_from(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.top_customers(orders_from(spark, folder), 10)


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.purchase_intervals(orders_from(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.customer_profile(orders_from(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.repeat_purchase_rate(orders_from(spark, folder))


def time_between_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.time_between_purchases(orders_from(spark, folder))


def frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.frequency_histogram(orders_from(spark, folder))


def interval_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.interval_histogram(orders_from(spark, folder), 10.0)


def interval_spend_points(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.interval_spend_points(orders_from(spark, folder))


def monthly_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_net_revenue(orders_from(spark, folder))


def monthly_net_revenue_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_net_revenue_zero_fill(orders_from(spark, folder))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return trends.revenue_restatements(read_table(spark, folder, "order_export"))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.revenue_trend(orders_from(spark, folder))


def monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_metrics(orders_from(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_columns(orders_from(spark, folder))


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_columns(orders_from(spark, folder), approx=True)


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_monthly_active_customers(orders_from(spark, folder))


def approx_basket_quartiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_basket_quartiles_by_month(orders_from(spark, folder))


def _cities(spark: SparkSession, folder: str) -> DataFrame:
    return account_cities(read_table(spark, folder, "customer_accounts"))


def cohort_lifetime_revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_lifetime_revenue_by_city(orders_from(spark, folder), _cities(spark, folder))


def first_discount_arms(spark: SparkSession, folder: str) -> DataFrame:
    return discounts.first_discount_arms(stored_orders(spark, folder))


def discount_arm_means(spark: SparkSession, folder: str) -> DataFrame:
    return discounts.discount_arm_means(orders_from(spark, folder))


def welch_t_test(spark: SparkSession, folder: str) -> DataFrame:
    arms = discounts.customer_arms(orders_from(spark, folder))
    return inference.welch_t_test(arms, "arm", "total_basket", discounts.ARM_TREATED, discounts.ARM_CONTROL,
                                  weight="total_orders")


def welch_t_test_by_city(spark: SparkSession, folder: str) -> DataFrame:
    arms = discounts.customer_arms(orders_from(spark, folder)).join(_cities(spark, folder), "user_id", "left")
    return inference.welch_t_test(arms, "arm", "total_basket", discounts.ARM_TREATED, discounts.ARM_CONTROL,
                                  weight="total_orders", by=["city"])


def order_features(spark: SparkSession, folder: str) -> DataFrame:
    return discounts.order_features(stored_orders(spark, folder))


def first_day_discount_bands(spark: SparkSession, folder: str) -> DataFrame:
    return discounts.first_day_discount_bands(stored_orders(spark, folder))


def discount_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    return discounts.discount_band_summary(discounts.first_day_discount_bands(stored_orders(spark, folder)))


def one_way_anova(spark: SparkSession, folder: str) -> DataFrame:
    bands = discounts.first_day_discount_bands(stored_orders(spark, folder))
    return inference.one_way_anova(bands, "discount_group", "total_basket_per_user")


def tukey_hsd(spark: SparkSession, folder: str) -> DataFrame:
    bands = discounts.first_day_discount_bands(stored_orders(spark, folder))
    return inference.tukey_hsd(bands, "discount_group", "total_basket_per_user")


def tukey_hsd_orders(spark: SparkSession, folder: str) -> DataFrame:
    bands = discounts.first_day_discount_bands(stored_orders(spark, folder))
    return inference.tukey_hsd(bands, "discount_group", "total_orders_per_user")


def discount_usage_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return discounts.discount_usage_by_type(orders_from(spark, folder), read_table(spark, folder, "discount_types"))


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    return discounts.category_levels(read_table(spark, folder, "order_export"))


def second_order_curve(spark: SparkSession, folder: str) -> DataFrame:
    return discounts.second_order_curve(stored_orders(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.rfm_scores(orders_from(spark, folder))


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_customers(orders_from(spark, folder))


def segment_customers_standardized(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_customers(orders_from(spark, folder), standardize=True)


def segment_count_selection(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_count_selection(orders_from(spark, folder))


def segment_centers(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_centers(segments.segment_customers(orders_from(spark, folder)))


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_sizes(segments.segment_customers(orders_from(spark, folder)))


def segment_behavior(spark: SparkSession, folder: str) -> DataFrame:
    orders = stored_orders(spark, folder)
    return segments.segment_behavior(orders, segments.segment_customers(orders))


def segment_trend(spark: SparkSession, folder: str) -> DataFrame:
    orders = stored_orders(spark, folder)
    return segments.segment_trend(segments.segment_behavior(orders, segments.segment_customers(orders)))


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    orders = stored_orders(spark, folder)
    return segments.segment_revenue(orders, segments.segment_customers(orders))


def activity_series(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.activity_series(orders_from(spark, folder))


def monthly_revenue_series_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.monthly_revenue_series_by_city(orders_from(spark, folder), _cities(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtests of the city revenue series and of the activity series, told apart by ``measure``."""
    orders = stored_orders(spark, folder)
    revenue = forecasting.forecast_backtest(forecasting.monthly_revenue_series_by_city(orders, _cities(spark, folder)))
    activity = forecasting.forecast_backtest(forecasting.activity_series(orders))
    return revenue.select(F.lit("revenue").alias("measure"), "*").union(activity.select(F.lit("activity"), "*"))


def forecast_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.forecast_by_key(monthly_revenue_series_by_city(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    series = monthly_revenue_series_by_city(spark, folder)
    return forecasting.forecast_accuracy(forecasting.mean_model_fitted(series))


def forecast_timeline(spark: SparkSession, folder: str) -> DataFrame:
    orders = stored_orders(spark, folder)
    return forecasting.forecast_timeline(forecasting.monthly_revenue_series_by_city(orders, _cities(spark, folder)))


def next_month_activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.forecast_by_key(activity_series(spark, folder))


def workbook_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.workbook_audit(read_table(spark, folder, "workbook_files"))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    orders = stored_orders(spark, folder)
    return accounts.customer_360(orders, read_table(spark, folder, "customer_accounts"),
                                 segments.segment_customers(orders))


def signup_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.signup_to_first_order(orders_from(spark, folder), read_table(spark, folder, "customer_accounts"))


def city_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.city_monthly_kpis(orders_from(spark, folder), _cities(spark, folder))


def discount_arm_means_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return discounts.discount_arm_means(orders_from(spark, folder), weight="customer")


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_active_customers(orders_from(spark, folder))


def welch_t_test_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The first-order discount test with one observation per customer."""
    arms = discounts.customer_arms(orders_from(spark, folder))
    return inference.welch_t_test(arms, "arm", "total_basket", discounts.ARM_TREATED, discounts.ARM_CONTROL)


def segment_behavior_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Segment behaviour per calendar month instead of per day."""
    orders = stored_orders(spark, folder)
    return segments.segment_behavior(orders, segments.segment_customers(orders), grain="month")


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention(orders_from(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.top_customers_by_spend(orders_from(spark, folder))


def cohort_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime revenue by cohort, delivery city and signup channel, with every subtotal."""
    accounts_table = read_table(spark, folder, "customer_accounts").withColumn("city", normalized_city())
    return cohorts.cohort_revenue_cube(stored_orders(spark, folder), accounts_table)


def segment_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who move between the four segments, month by month."""
    return segments.segment_moves(stored_orders(spark, folder))


def active_customer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Customers active in both of any two months, from daily summaries that are stored first."""
    path = f"{run_folder(spark, 'activity')}/daily_summaries"
    activity.daily_summaries(orders_from(spark, folder)).write.parquet(path)
    return activity.active_customer_overlap(spark.read.parquet(path))


def discount_effect_interval(spark: SparkSession, folder: str) -> DataFrame:
    return effects.discount_effect_interval(orders_from(spark, folder))
