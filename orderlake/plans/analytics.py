"""Analytics jobs over a warehouse folder: trends, customers, derivations, sketches and models."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ..operators import affinity, analytics, enrich, identity, late_revenue, models, sketches
from ..sources.warehouse import Warehouse


def _wh(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    return Warehouse(spark, snapshot_dir=warehouse_dir)


def monthly_revenue_trend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Monthly orders and revenue with growth against the previous calendar month."""
    return analytics.monthly_trend(_wh(spark, warehouse_dir).table("fact_orders"))


def rolling_7day_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Daily revenue with a trailing seven-day sum."""
    return analytics.rolling_7day(_wh(spark, warehouse_dir).table("fact_orders"))


def top_products_by_category(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The ten highest-revenue products of each category."""
    wh = _wh(spark, warehouse_dir)
    return analytics.top_products(wh.table("fact_orders"), wh.table("dim_products"))


def payment_method_mix_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per month: each payment method's orders, revenue and share."""
    return analytics.payment_mix(_wh(spark, warehouse_dir).table("fact_orders"))


def customer_lifetime_value(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per customer: orders, revenue, profit, first/last order and mean days between orders."""
    return analytics.lifetime_value(_wh(spark, warehouse_dir).table("fact_orders"))


def rfm_segments(spark: SparkSession, warehouse_dir: str, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return analytics.rfm(_wh(spark, warehouse_dir).table("fact_orders"), as_of)


def cohort_retention_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Monthly first-order cohorts and their activity in later months."""
    return analytics.cohort_retention(_wh(spark, warehouse_dir).table("fact_orders"))


def repeat_purchase_by_category(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Buyers and repeat buyers per category."""
    wh = _wh(spark, warehouse_dir)
    return analytics.repeat_purchase(wh.table("fact_orders"), wh.table("dim_products"))


def order_pricing(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Exact repricing of every fact from its product's price and cost."""
    wh = _wh(spark, warehouse_dir)
    return enrich.order_pricing(wh.table("fact_orders"), wh.table("dim_products"))


def order_fulfilment_times(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Shipping and delivery timestamps derived from order time, status and transit days."""
    return enrich.fulfilment_times(_wh(spark, warehouse_dir).table("fact_orders"))


def product_catalogue(spark: SparkSession, warehouse_dir: str, ratio: Decimal = Decimal("0.55")) -> DataFrame:
    """Derived product name, subcategory and cost price from a cost ratio."""
    return enrich.catalogue(_wh(spark, warehouse_dir).table("dim_products"), ratio)


def order_events(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Order events assembled from facts, products and customers."""
    wh = _wh(spark, warehouse_dir)
    return enrich.order_events(wh.table("fact_orders"), wh.table("dim_products"), wh.table("dim_customers"))


def delivery_events(spark: SparkSession, warehouse_dir: str,
                    now: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """One delivery status event per loaded order."""
    return enrich.delivery_events(_wh(spark, warehouse_dir).table("fact_orders"), now)


def pricing_consistency_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Facts whose stored amounts disagree with exact repricing."""
    wh = _wh(spark, warehouse_dir)
    return enrich.pricing_audit(wh.table("fact_orders"), wh.table("dim_products"))


def approx_distinct_customers_daily(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Facts and an estimated count of distinct customers per order date."""
    return sketches.distinct_customers_daily(_wh(spark, warehouse_dir).table("fact_orders"))


def approx_order_value_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of final amounts per category."""
    wh = _wh(spark, warehouse_dir)
    return sketches.order_value_quantiles(wh.table("fact_orders"), wh.table("dim_products"))


def approx_top_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Customers with at least one percent of all facts, from bounded-memory summaries."""
    return sketches.heavy_hitters(_wh(spark, warehouse_dir).table("fact_orders"))


def customer_identity_clusters(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Customer records grouped into probable people by shared email or name and city."""
    return identity.identity_clusters(_wh(spark, warehouse_dir).table("dim_customers"))


def product_affinity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Products that the same customers buy, with how much more often than by chance."""
    wh = _wh(spark, warehouse_dir)
    return affinity.product_affinity(wh.table("fact_orders"), wh.table("dim_products"))


def return_risk_model(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return-probability scores per order from a model trained on labelled orders."""
    wh = _wh(spark, warehouse_dir)
    return models.score_returns(wh.table("fact_orders"), wh.table("dim_products"), wh.table("dim_customers"))


def daily_revenue_forecast(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Next 30 days of revenue per category."""
    wh = _wh(spark, warehouse_dir)
    return models.revenue_forecast(wh.table("fact_orders"), wh.table("dim_products"))


def late_revenue_estimate(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Revenue of each order date so far, and expected once its late orders are in."""
    return late_revenue.expected_revenue(_wh(spark, warehouse_dir).table("fact_orders"))
