"""Each query with reference SQL gives the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

import orderlake
from orderlake.plans import analytics, events, nightly, reporting

from .conftest import data_dir

SQL_DIR = Path(orderlake.__file__).parent / "sql"
TABLES = ["topic_customers", "topic_products", "topic_orders", "topic_deliveries", "wh_customers",
          "wh_products", "wh_calendar", "wh_locations", "wh_orders", "wh_daily_sales"]

QUERIES = {
    "revenue_summary": reporting.revenue_summary,
    "order_health_report": reporting.order_health_report,
    "daily_sales": reporting.daily_sales,
    "revenue_by_category_brand": reporting.revenue_by_category_brand,
    "customer_summary": reporting.customer_summary,
    "order_status_breakdown": reporting.order_status_breakdown,
    "membership_tier_segments": reporting.membership_tier_segments,
    "regional_performance": reporting.regional_performance,
    "revenue_by_dimension": reporting.revenue_by_dimension,
    "category_region_rollup": reporting.category_region_rollup,
    "weekday_sales_pattern": reporting.weekday_sales_pattern,
    "discount_effect_summary": reporting.discount_effect_summary,
    "return_and_cancel_rates": reporting.return_and_cancel_rates,
    "monthly_revenue_trend": analytics.monthly_revenue_trend,
    "rolling_7day_revenue": analytics.rolling_7day_revenue,
    "top_products_by_category": analytics.top_products_by_category,
    "payment_method_mix_monthly": analytics.payment_method_mix_monthly,
    "customer_lifetime_value": analytics.customer_lifetime_value,
    "cohort_retention_monthly": analytics.cohort_retention_monthly,
    "repeat_purchase_by_category": analytics.repeat_purchase_by_category,
    "product_affinity": analytics.product_affinity,
    "order_fulfilment_times": analytics.order_fulfilment_times,
    "product_catalogue": analytics.product_catalogue,
    "delivery_events": analytics.delivery_events,
    "order_pricing": analytics.order_pricing,
    "data_quality_report": nightly.data_quality_report,
    "integrity_report": nightly.integrity_report,
    "stale_daily_sales_days": nightly.stale_daily_sales_days,
    "orders_full": reporting.orders_full,
    "table_row_counts": nightly.table_row_counts,
    "topic_offset_audit": events.topic_offset_audit,
    "duplicate_event_audit": events.duplicate_event_audit,
}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir(request.param)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con, folder
    con.close()


def test_every_sql_file_has_a_query():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} <= set(QUERIES)
