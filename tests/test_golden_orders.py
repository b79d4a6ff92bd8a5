"""Golden values on a small hand-made order table with missing amounts and a bad date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from basketlens.operators import cohorts, discounts, frequency
from basketlens.sources.exports import clean_orders, rejected_export_rows
from golden import export_frame

D = dt.date


@pytest.fixture(scope="module")
def orders(spark):
    return clean_orders(export_frame(spark)).cache()


def by_key(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def test_load_drops_cutoff_day_and_bad_date(orders, spark):
    ids = sorted(r.order_id for r in orders.collect())
    assert 5 not in ids and 14 not in ids and len(ids) == 13
    assert orders.select("user_id").distinct().count() == 5
    rej = {r.order_id: r.reason for r in rejected_export_rows(export_frame(spark)).collect()}
    assert rej == {5: "before_cutoff", 14: "bad_date"}


def test_cumulative_revenue(orders):
    got = by_key(cohorts.cumulative_revenue(orders), "order_id", "cumulative_rev")
    expect = {1: 90000, 2: 205000, 3: 205000, 4: 285000, 6: 80000, 7: 80000, 8: 110000, 9: 200000,
              10: 75000, 11: 55000, 12: None, 13: None, 15: 34999}
    assert {k: (None if v is None else float(v)) for k, v in got.items()} == expect


def test_cohort_lifetime_revenue(orders):
    got = by_key(cohorts.cohort_lifetime_revenue(orders).withColumn("k", F.struct("initial_join", "month_diff")),
                 "k", "lifetime_revenue")
    got = {(k.initial_join, k.month_diff): v for k, v in got.items()}
    assert got[(D(2022, 1, 1), 0)] == pytest.approx(82500)
    assert got[(D(2022, 1, 1), 1)] == pytest.approx(205000)
    assert got[(D(2022, 1, 1), 2)] == pytest.approx(285000)
    assert got[(D(2022, 2, 1), 0)] == pytest.approx(71666.6667)
    assert got[(D(2022, 2, 1), 1)] == pytest.approx(155000)
    assert got[(D(2022, 2, 1), 2)] is None
    assert got[(D(2023, 1, 1), 0)] == pytest.approx(34999)
    assert len(got) == 7


def test_cohort_matrix(orders):
    m = by_key(cohorts.cohort_matrix(cohorts.cohort_lifetime_revenue(orders)), "initial_join", "revenue_by_age")
    assert m[D(2023, 1, 1)] == [pytest.approx(34999), None, None]
    assert m[D(2022, 2, 1)][2] is None


def test_next_month_activity(orders):
    got = by_key(cohorts.next_month_activity(orders), "user_id", "activity")
    assert got == {1: 1, 2: 2}
    assert by_key(cohorts.next_month_activity(orders, unit="orders"), "user_id", "activity") == {1: 2, 2: 2}


def test_arm_means_by_order_and_customer(orders):
    got = by_key(discounts.discount_arm_means(orders), "arm", "n", "mean_total_basket")
    assert got["discounted"][0] == 6 and got["discounted"][1] == pytest.approx(227500)
    assert got["none"][0] == 7 and got["none"][1] == pytest.approx(209285.714, rel=1e-6)
    per = by_key(discounts.discount_arm_means(orders, weight="customer"), "arm", "mean_total_basket")
    assert per == {"discounted": pytest.approx(155000), "none": pytest.approx(207500)}


def test_first_day_bands(orders):
    rows = discounts.first_day_discount_bands(orders).collect()
    got = sorted((r.user_id, r.discount_group) for r in rows)
    assert got == [(1, "Group 1"), (2, "Group 2"), (3, None), (6, "Group 2")]


def test_purchase_intervals(orders):
    got = by_key(frequency.purchase_intervals(orders), "order_id", "interval_days")
    assert [got[i] for i in (1, 2, 3, 4)] == [None, 28, 0, 10]
    assert [got[i] for i in (6, 7, 8, 9)] == [None, 0, 24, 21]
    assert [got[i] for i in (11, 12, 13)] == [None, 59, 10]


def test_customer_profile(orders):
    got = by_key(frequency.customer_profile(orders), "user_id", "mean_interval", "total_basket", "total_purchases")
    assert got[1][0] == pytest.approx(12.6667, rel=1e-4) and float(got[1][1]) == 300000 and got[1][2] == 4
    assert got[2][0] == pytest.approx(15) and float(got[2][1]) == 220000
    assert got[3][0] is None and got[3][2] == 1
    assert got[4][0] == pytest.approx(34.5) and float(got[4][1]) == 195000


def test_frequency_summaries(orders):
    s = frequency.purchase_frequency_stats(orders).first()
    assert s.mean_occurrence == pytest.approx(2.6) and s.max_occurrence == 4
    assert [r.user_id for r in frequency.top_customers(orders, 1).collect()] == [1]
    r = frequency.repeat_purchase_rate(orders).first()
    assert (r.repeat_customers, r.customers, r.rate) == (3, 5, pytest.approx(0.6))
    assert frequency.time_between_purchases(orders).first().mean_days == pytest.approx(20.7222, rel=1e-4)
    h = by_key(frequency.interval_histogram(orders), "centre", "customers")
    assert h == {10.0: 2, 20.0: 0, 30.0: 1}


def test_new_customers(orders):
    got = by_key(cohorts.new_customers_by_month(orders), "join_month", "new_customers")
    assert got == {D(2022, 1, 1): 2, D(2022, 2, 1): 2, D(2023, 1, 1): 1}
    labels = by_key(cohorts.acquisition_trend(orders), "join_month", "label")
    assert labels[D(2022, 2, 1)] == "Feb 2022"


def test_identical_first_orders_collapse(spark):
    # One customer with three identical type-1 first orders (only order_id differs).
    rows = [(i, 9, "3/3/2022", 100, 1, 5000) for i in (1, 2, 3)]
    o = clean_orders(export_frame(spark, rows))
    feats = discounts.order_features(o).collect()
    assert len(feats) == 2 and {r.total_orders_per_user for r in feats} == {3}


def test_null_customer_is_one_group(spark):
    rows = [(1, None, "3/3/2022", 100, None, 0), (2, None, "3/5/2022", 100, None, 0)]
    o = clean_orders(export_frame(spark, rows))
    assert frequency.purchase_frequency(o).collect()[0].occurrences == 2
    assert [r.interval_days for r in frequency.purchase_intervals(o).orderBy("order_id").collect()] == [None, 2]


def test_empty_table(spark):
    o = clean_orders(export_frame(spark, []))
    assert cohorts.cohort_lifetime_revenue(o).count() == 0
    r = frequency.repeat_purchase_rate(o).first()
    assert r.customers == 0 and r.rate is None
    assert frequency.frequency_histogram(o).count() == 0
