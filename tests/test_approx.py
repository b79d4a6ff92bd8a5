"""Approximate summaries stay within their stated error bounds."""

import bisect

import duckdb
import pytest

from basketlens.plans import reports
from basketlens.sources.exports import CLEAN_ORDERS_SQL


@pytest.fixture(scope="module")
def setup(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_export AS SELECT * FROM read_parquet('{folder}/order_export.parquet')")
    return folder, con


def within_rank(sorted_vals, value, p, n):
    lo, hi = bisect.bisect_left(sorted_vals, value), bisect.bisect_right(sorted_vals, value)
    return hi > lo and (lo - 0.01 * n <= p * n <= hi + 0.01 * n)


def test_monthly_active_customers(spark, setup):
    folder, con = setup
    exact = dict(con.execute(CLEAN_ORDERS_SQL + """
        SELECT CAST(date_trunc('month', created_at) AS DATE), count(DISTINCT coalesce(user_id, -1))
        FROM orders GROUP BY 1""").fetchall())
    got = {r.month_year: r.active_customers for r in reports.approx_monthly_active_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, v in exact.items():
        assert got[m] == v if v < 100 else abs(got[m] - v) <= 0.05 * v


def test_basket_quartiles_by_month(spark, setup):
    folder, con = setup
    baskets = {}
    for m, b in con.execute(CLEAN_ORDERS_SQL + "SELECT date_trunc('month', created_at)::DATE, basket FROM orders "
                            "WHERE basket IS NOT NULL").fetchall():
        baskets.setdefault(m, []).append(b)
    for r in reports.approx_basket_quartiles_by_month(spark, folder).collect():
        vals = sorted(baskets[r.month_year])
        assert r.n == len(vals)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert within_rank(vals, q, p, len(vals))


def test_approx_profile(spark, setup):
    folder, _ = setup
    exact = {r.column_name: r for r in reports.profile_columns(spark, folder).collect()}
    orders = reports.orders_from(spark, folder)
    for r in reports.approx_profile_columns(spark, folder).collect():
        e = exact[r.column_name]
        assert (r.min, r.max, r.missing) == (e.min, e.max, e.missing) and r.mean == pytest.approx(e.mean)
        col = orders.selectExpr(f"CAST({'unix_date(created_at)' if r.column_name == 'created_at' else r.column_name} AS DOUBLE) AS v")
        vals = sorted(x.v for x in col.where("v IS NOT NULL").collect())
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert within_rank(vals, q, p, len(vals))
