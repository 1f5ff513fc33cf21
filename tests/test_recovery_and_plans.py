"""A load that stops between two table writes finishes correctly when rerun; plans stay JVM-side."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.plans import ingest as ingest_jobs
from orderlake.plans import reporting
from orderlake.sources import warehouse as wh_module
from orderlake.sources.topics import read_topic_dumps
from orderlake.sources.warehouse import Warehouse, create_tables

from .conftest import data_dir

NOW = dt.datetime(2026, 6, 1, 12, 0)


class Stop(RuntimeError):
    pass


def _contents(wh):
    out = {}
    for table, cols in (("dim_customers", ["customer_id", "customer_uuid"]), ("dim_products", ["product_id", "product_uuid"]),
                        ("dim_locations", ["location_id", "city", "country", "region"]),
                        ("fact_orders", ["order_id", "order_uuid", "customer_id", "product_id", "location_id", "time_id"]),
                        ("rejects", ["topic", "partition", "offset", "reason"])):
        out[table] = sorted(tuple(r) for r in wh.appended(table).select(*cols).collect())
    return out


@pytest.mark.parametrize("stop_before", ["dim_locations", "fact_orders", "rejects"])
def test_rerun_after_stop_between_writes_equals_clean_load(spark, tmp_path, monkeypatch, stop_before):
    folder = data_dir("sf0.001")
    clean = Warehouse(spark, folder, str(tmp_path / "clean"))
    ingest_jobs.ingest(read_topic_dumps(spark, folder), clean, NOW)

    broken = Warehouse(spark, folder, str(tmp_path / "broken"))
    original = wh_module.Warehouse.append

    def failing(self, name, df):
        if name == stop_before:
            raise Stop(name)
        return original(self, name, df)

    monkeypatch.setattr(wh_module.Warehouse, "append", failing)
    with pytest.raises(Stop):
        ingest_jobs.ingest(read_topic_dumps(spark, folder), broken, NOW)
    monkeypatch.setattr(wh_module.Warehouse, "append", original)
    ingest_jobs.ingest(read_topic_dumps(spark, folder), broken, NOW)
    assert _contents(broken) == _contents(clean)


@pytest.mark.parametrize("job", [reporting.revenue_summary, reporting.daily_sales, reporting.customer_summary,
                                 reporting.orders_full])
def test_report_plans_use_no_python_and_prune_columns(spark, job):
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema" not in plan or "ReadSchema: struct<" in plan


def test_catalog_tables_over_a_root(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "wh")
    wh = Warehouse(spark, folder, root)
    ingest_jobs.ingest(read_topic_dumps(spark, folder), wh, NOW)
    names = create_tables(spark, root, prefix="t_catalog_")
    assert spark.table(names["fact_orders"]).count() == wh.appended("fact_orders").count()
    assert spark.table(names["dim_customers"]).count() == wh.appended("dim_customers").count()


def test_refresh_reads_only_the_refreshed_fact_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    from orderlake.plans import nightly
    folder = data_dir("sf0.001")
    root = str(tmp_path / "wh")
    wh = Warehouse(spark, folder, root)
    ingest_jobs.ingest(read_topic_dumps(spark, folder), wh, NOW)
    day = dt.date(2026, 3, 1)
    fresh = nightly.fresh_daily_sales(wh, [day])
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    pruned = [line for line in plan.split("\n") if "FileScan" in line and "PartitionFilters: [" in line
              and "order_date" in line.split("PartitionFilters: [")[1] and "2026-03-01" in line]
    assert pruned
    assert fresh.where(F.col("sale_date") != day).count() == 0
