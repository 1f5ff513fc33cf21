"""Report jobs over a warehouse folder: each reads the tables it needs and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..sources.warehouse import Warehouse


def _wh(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    return Warehouse(spark, snapshot_dir=warehouse_dir)


def revenue_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Revenue by product category over all history, largest first."""
    wh = _wh(spark, warehouse_dir)
    return reports.revenue_summary(wh.table("fact_orders"), wh.table("dim_products"))


def order_health_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One-row pipeline health report over the whole fact."""
    return reports.health_report(_wh(spark, warehouse_dir).table("fact_orders"))


def revenue_by_category_brand(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Revenue by category and brand with an unrounded (16-place) average."""
    wh = _wh(spark, warehouse_dir)
    return reports.revenue_by_category_brand(wh.table("fact_orders"), wh.table("dim_products"))


def daily_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The daily aggregate computed fresh over all days."""
    wh = _wh(spark, warehouse_dir)
    return reports.daily_sales(wh.table("fact_orders"), wh.table("dim_time"), wh.table("dim_products"),
                               wh.table("dim_locations"))


def orders_full(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Full orders extract: every fact with all dimension attributes."""
    wh = _wh(spark, warehouse_dir)
    return reports.orders_full(wh.table("fact_orders"), wh.table("dim_customers"), wh.table("dim_products"),
                               wh.table("dim_time"), wh.table("dim_locations"))


def customer_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per ordering customer: profile and KPIs."""
    wh = _wh(spark, warehouse_dir)
    return reports.customer_summary(wh.table("fact_orders"), wh.table("dim_customers"))


def revenue_by_dimension(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Revenue and profit by country, brand and category in one labelled result."""
    wh = _wh(spark, warehouse_dir)
    return reports.revenue_by_dimension(wh.table("fact_orders"), wh.table("dim_products"), wh.table("dim_locations"))


def order_status_breakdown(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Orders, revenue and share per stored status."""
    return reports.status_breakdown(_wh(spark, warehouse_dir).table("fact_orders"))


def membership_tier_segments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Ordering customers and KPIs per membership tier."""
    wh = _wh(spark, warehouse_dir)
    return reports.tier_segments(wh.table("fact_orders"), wh.table("dim_customers"))


def regional_performance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """KPIs and mean promised delivery days per region."""
    wh = _wh(spark, warehouse_dir)
    return reports.regional_performance(wh.table("fact_orders"), wh.table("dim_locations"))


def category_region_rollup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Category x region revenue with category subtotals and a grand total."""
    wh = _wh(spark, warehouse_dir)
    return reports.category_region_rollup(wh.table("fact_orders"), wh.table("dim_products"), wh.table("dim_locations"))


def weekday_sales_pattern(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Orders and revenue per weekday from the calendar."""
    wh = _wh(spark, warehouse_dir)
    return reports.weekday_pattern(wh.table("fact_orders"), wh.table("dim_time"))


def discount_effect_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Orders, revenue, profit and margin per discount level."""
    return reports.discount_summary(_wh(spark, warehouse_dir).table("fact_orders"))


def return_and_cancel_rates(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return and cancellation rates per category and brand."""
    wh = _wh(spark, warehouse_dir)
    return reports.return_cancel_rates(wh.table("fact_orders"), wh.table("dim_products"))
