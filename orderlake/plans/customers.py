"""Jobs on customers over time: profile versions, and sales by what a customer was when ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import events, history
from ..schemas import CUSTOMERS_TOPIC
from ..session import temporary_tables
from ..sources.topics import read_topic_dumps
from ..sources.warehouse import Warehouse
from .ingest import ingest, open_warehouse, run_time


def _history(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    staged = events.stage(read_topic_dumps(spark, source_dir, [CUSTOMERS_TOPIC]), [CUSTOMERS_TOPIC])
    return history.customer_history(staged, wh.table("dim_customers"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's profile with its period, from the customer topic and the warehouse."""
    return _history(spark, source_dir, Warehouse(spark, snapshot_dir=source_dir))


def sales_by_tier_when_ordered(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                               now: dt.datetime | None = None) -> DataFrame:
    """Load the topics, then report sales by the membership tier that each customer had when ordering."""
    before = Warehouse(spark, snapshot_dir=source_dir)
    wh = open_warehouse(spark, source_dir, warehouse_root, "sales_by_tier_when_ordered")
    with temporary_tables(spark):
        ingest(read_topic_dumps(spark, source_dir), wh, run_time(now))
    facts = history.with_tier_when_ordered(wh.table("fact_orders"), _history(spark, source_dir, before), wh.table("dim_customers"))
    return history.sales_by_tier(facts)
