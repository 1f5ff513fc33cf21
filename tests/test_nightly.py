"""Quality gate, daily aggregate refresh and backfill, and the nightly job."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators import quality, reports
from orderlake.plans import nightly
from orderlake.schemas import FACT_ORDERS
from orderlake.sources.warehouse import Warehouse

from .conftest import data_dir

NOW = dt.datetime(2026, 6, 1, 12, 0)
DAY = dt.date(2025, 12, 1)


def _measures(rows):
    out = [(r["sale_date"], r["category"], r["region"], r["total_orders"], r["total_revenue"],
            r["total_profit"], r["avg_order_value"], r["cancelled_orders"], r["returned_orders"]) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_refresh_replaces_one_day_and_is_repeatable(spark, scratch):
    folder = data_dir("sf0.01")
    stored = Warehouse(spark, folder).table("agg_daily_sales").collect()
    first = nightly.daily_sales_refresh(spark, folder, scratch, DAY, NOW).collect()
    other_days = sorted(tuple(r) for r in stored if r["sale_date"] != DAY)
    assert sorted(tuple(r) for r in first if r["sale_date"] != DAY) == other_days
    fresh = reports.daily_sales(*[Warehouse(spark, folder).table(t) for t in
                                  ("fact_orders", "dim_time", "dim_products", "dim_locations")])
    expected = _measures(fresh.where(F.col("sale_date") == DAY).collect())
    assert _measures([r for r in first if r["sale_date"] == DAY]) == expected
    new_ids = [r["agg_id"] for r in first if r["sale_date"] == DAY]
    assert min(new_ids) > max(r["agg_id"] for r in stored)
    second = nightly.daily_sales_refresh(spark, folder, scratch, DAY, NOW).collect()
    assert _measures([r for r in second if r["sale_date"] == DAY]) == expected
    assert len(second) == len(first)


def test_backfill_equals_day_by_day_refresh(spark, tmp_path):
    folder = data_dir("sf0.001")
    start, end = dt.date(2025, 11, 28), dt.date(2025, 12, 3)
    ranged = nightly.daily_sales_backfill(spark, folder, str(tmp_path / "a"), start, end, NOW).collect()
    root = str(tmp_path / "b")
    day = end
    while day >= start:
        rows = nightly.daily_sales_refresh(spark, folder, root, day, NOW).collect()
        day -= dt.timedelta(days=1)
    assert _measures(ranged) == _measures(rows)


def test_gate_precedence_and_failed_gate_writes_nothing(spark, scratch):
    # Made-up facts: one with a null order UUID and a negative amount.
    bad = spark.createDataFrame([(1, None, Decimal("-1.00"))], "order_id long, order_uuid string, final_amount decimal(10,2)")
    rows = {r["check"]: r for r in quality.quality_gate(bad).collect()}
    assert rows["null_order_uuid"]["first_failure"] and not rows["negative_final_amount"]["first_failure"]
    assert not rows["null_order_uuid"]["passed"] and not rows["negative_final_amount"]["passed"]
    empty = spark.createDataFrame([], FACT_ORDERS)
    rows = {r["check"]: r for r in quality.quality_gate(empty).collect()}
    assert rows["non_empty"]["first_failure"] and rows["non_empty"]["observed"] == 0
    wh = Warehouse(spark, data_dir("sf0.001"), scratch)
    wh.append("fact_orders", spark.createDataFrame([], FACT_ORDERS))
    broken = Warehouse(spark, None, scratch)
    with pytest.raises(nightly.QualityGateFailed) as err:
        nightly.run_nightly(broken, dt.date(2025, 12, 2), NOW)
    assert err.value.check == "non_empty"
    assert broken.appended("agg_daily_sales") is None


def test_nightly_runs_gate_refresh_and_reports(spark, scratch):
    folder = data_dir("sf0.001")
    gate = nightly.nightly_batch(spark, folder, scratch, dt.date(2025, 12, 2), NOW).collect()
    assert [r["check"] for r in gate] == quality.GATE_CHECKS and all(r["passed"] for r in gate)
    assert spark.read.parquet(f"{scratch}/reports/revenue_summary").count() > 0
    assert spark.read.parquet(f"{scratch}/reports/order_health").count() == 1
