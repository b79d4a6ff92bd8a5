"""Queries without reference SQL, checked against a brute-force pandas version.

The clean order table (itself checked against reference SQL) is brought to
pandas and the statistics are recomputed order by order.
"""

import math

import numpy as np
import pandas as pd
import pytest

from basketlens.plans import reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def orders(spark, folder):
    pdf = reports.orders_from(spark, folder).toPandas()
    pdf["user_key"] = pdf["user_id"].astype("Int64").astype(str)  # a null customer is one customer
    return pdf.sort_values(["user_key", "created_at", "order_id"]).reset_index(drop=True)


def _lifetime(orders):
    basket = orders["basket"].astype(object)
    return orders.assign(_b=basket).groupby("user_key")["_b"].agg(
        lambda s: None if s.isna().any() else float(sum(s)))


def test_welch_by_customer(spark, folder, orders):
    first = orders.groupby("user_key").head(1).set_index("user_key")["discount_type"]
    total = _lifetime(orders)
    arm = first.map(lambda t: "discount" if t == 1 else ("no_discount" if pd.isna(t) else None))
    frame = pd.DataFrame({"arm": arm, "total": total}).dropna()
    a = frame.loc[frame["arm"] == "discount", "total"].to_numpy(float)
    b = frame.loc[frame["arm"] == "no_discount", "total"].to_numpy(float)
    got = reports.welch_t_test_by_customer(spark, folder).first()
    assert (got.n_a, got.n_b) == (len(a), len(b))
    if len(a) < 2 or len(b) < 2:
        assert got.t is None
        return
    ua, ub = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(ua + ub)
    df = (ua + ub) ** 2 / (ua ** 2 / (len(a) - 1) + ub ** 2 / (len(b) - 1))
    assert got.mean_a == pytest.approx(a.mean()) and got.mean_b == pytest.approx(b.mean())
    assert got.t == pytest.approx(t) and got.df == pytest.approx(df)
    assert 0.0 <= got.p_value <= 1.0
    assert got.ci_low < a.mean() - b.mean() < got.ci_high


def test_segment_behavior_by_month(spark, folder, orders):
    segs = reports.segment_customers(spark, folder).toPandas()
    segs["user_key"] = segs["user_id"].astype("Int64").astype(str)
    o = orders.copy()
    prev = o.groupby("user_key")["created_at"].shift()
    o["interval"] = [None if pd.isna(p) else (c - p).days for c, p in zip(o["created_at"], prev)]
    o["lifetime"] = o["user_key"].map(_lifetime(o))
    o = o.merge(segs[["user_key", "segment"]], on="user_key", how="inner")
    o["month"] = [d.replace(day=1) for d in o["created_at"]]
    expect = {}
    for (seg, month), g in o.groupby(["segment", "month"], dropna=False):
        iv = g["interval"].dropna()
        lt = g["lifetime"].dropna()
        expect[(None if pd.isna(seg) else int(seg), month)] = (
            float(np.mean(iv.astype(float))) if len(iv) else None,
            float(np.mean(lt.astype(float))) if len(lt) else None)
    got = {(r.segment, r.created_at): (r.mean_interval, r.mean_lifetime_basket)
           for r in reports.segment_behavior_by_month(spark, folder).collect()}
    assert set(got) == set(expect)
    for key, (iv, lt) in expect.items():
        gi, gl = got[key]
        assert (gi is None) == (iv is None) and (gl is None) == (lt is None)
        if iv is not None:
            assert gi == pytest.approx(iv)
        if lt is not None:
            assert gl == pytest.approx(lt)
