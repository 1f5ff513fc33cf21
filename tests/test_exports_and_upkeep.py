"""Extracts read back unchanged; the streamed aggregate equals a fresh one after the same load."""

from __future__ import annotations

import datetime as dt

from orderlake.operators import reports
from orderlake.plans import exports, ingest
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import ingest as stream_jobs

from .conftest import data_dir

NOW = dt.datetime(2026, 6, 1, 12, 0)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_csv_round_trip_keeps_every_value(spark, scratch):
    folder = data_dir("odd")
    back = exports.csv_extract_roundtrip(spark, folder, scratch).collect()
    wh = Warehouse(spark, folder)
    original = reports.revenue_by_category_brand(wh.table("fact_orders"), wh.table("dim_products")).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in original]


def test_event_round_trip_and_manifest(spark, tmp_path):
    folder = data_dir("sf0.01")
    rows = exports.encode_events_roundtrip(spark, folder, str(tmp_path / "events")).collect()
    assert rows and all(r["roundtrip_equal"] for r in rows)
    assert len({r["order_id"] for r in rows}) == len(rows)
    manifest = dict(exports.bi_export_manifest(spark, folder, str(tmp_path / "bundle")).collect())
    wh = Warehouse(spark, folder)
    assert manifest["Orders"] == wh.table("fact_orders").count()
    assert manifest["Daily_Sales"] == wh.table("agg_daily_sales").count()
    back = exports.read_extract(spark, str(tmp_path / "bundle" / "Revenue_Category"), exports.CATEGORY_BRAND_SCHEMA)
    assert back.count() == manifest["Revenue_Category"]


def test_streamed_upkeep_equals_fresh_aggregate(spark, tmp_path):
    folder = data_dir("sf0.001")
    kept = stream_jobs.stream_daily_sales_upkeep(spark, folder, str(tmp_path / "stream"), NOW).collect()
    batch_root = str(tmp_path / "batch")
    ingest.batch_ingest(spark, folder, batch_root, NOW)
    wh = Warehouse(spark, folder, batch_root)
    fresh = reports.daily_sales(wh.table("fact_orders"), wh.table("dim_time"), wh.table("dim_products"),
                                wh.table("dim_locations")).collect()
    assert _sorted(kept) == _sorted(fresh)


def test_stream_replay_from_the_start_adds_nothing(spark, scratch):
    folder = data_dir("sf0.001")
    added = dict(stream_jobs.stream_replay_dedup(spark, folder, scratch, NOW).collect())
    assert set(added) == {"dim_customers", "dim_products", "dim_locations", "fact_orders", "rejects"}
    assert all(v == 0 for v in added.values())
    wh = Warehouse(spark, folder, scratch)
    assert wh.appended("fact_orders").count() > 0
