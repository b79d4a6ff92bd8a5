"""Physical plan properties: column pruning at the scan, no row-pair joins, no
Python in the hot path of the core analyses."""

import re
import threading

import pytest

from basketlens.plans import reports, runs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture()
def long_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _export_columns_read(plan: str) -> set[str]:
    schemas = re.findall(r"order_export\.parquet\].*?ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    return {name for s in schemas for name in re.findall(r"(\w+):", s)}


@pytest.mark.parametrize("name, unused", [
    ("new_customers_by_month", {"basket", "discount_type", "discount_cost"}),
    ("monthly_net_revenue", {"user_id", "discount_type"}),
])
def test_unused_export_columns_are_not_read(spark, folder, long_metadata, name, unused):
    read = _export_columns_read(_final_plan(getattr(reports, name)(spark, folder)))
    assert not (read & unused), read


def test_flagship_has_no_join_and_one_scan(spark, folder, long_metadata):
    plan = _final_plan(reports.cohort_lifetime_revenue(spark, folder))
    assert "Join" not in plan
    assert len(_export_columns_read(plan)) == 8


@pytest.mark.parametrize("name", ["welch_t_test_by_city",
                                  
                                  "discount_usage_by_type", "customer_360"])
def test_no_row_pair_joins(spark, folder, name):
    plan = _final_plan(getattr(reports, name)(spark, folder))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_analysis_run_computes_tables_side_by_side(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)  # broken unless two tables are under way at once

    def table():
        both.wait()
        return spark.range(3)

    for name, value in {"load_orders_job": None, "read_table": None, "analysis_tables": {"a": table, "b": table}}.items():
        monkeypatch.setattr(runs, name, lambda *_, value=value: value)
    written = runs.run_customer_analysis(spark, "unused", str(tmp_path))
    assert [(name, spark.read.parquet(path).count()) for name, path in written] == [("a", 3), ("b", 3)]

