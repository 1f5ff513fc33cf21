"""Jobs over the topic dumps: decoding, validation, routing, audits and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits, deliveries, drift, events, loads
from ..operators.dedup import new_rows
from ..schemas import ORDER_EVENT
from ..session import new_work_dir
from ..sources.topics import read_topic_dumps
from ..sources.warehouse import Warehouse


def decode_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per message of all four topics: parsed, own UUID, field count, missing required keys."""
    return events.decode_summary(read_topic_dumps(spark, source_dir))


def conform_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, product and order message: valid, and the first failing reason."""
    return events.conform_topics(read_topic_dumps(spark, source_dir))


def route_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per topic and the loader each topic feeds."""
    return events.route_counts(read_topic_dumps(spark, source_dir))


def topic_offset_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic partition: message count, offset range and gaps, publish-time range."""
    return audits.offset_audit(read_topic_dumps(spark, source_dir))


def duplicate_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic: exact replays and keys whose messages disagree."""
    return audits.duplicate_audit(read_topic_dumps(spark, source_dir))


def payload_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields that appear, vanish or change type in each topic's payloads, with the day it began."""
    return drift.payload_drift(read_topic_dumps(spark, source_dir))


def rejected_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message a load of the folder's topics refuses, with the first reason (validation or
    orphan), computed without writing anything."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    staged = events.stage(read_topic_dumps(spark, source_dir))
    return audits.rejects(staged, wh.table("dim_customers"), wh.table("dim_products"))


def reject_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refused messages and distinct keys per (topic, reason)."""
    return audits.reject_counts(rejected_messages(spark, source_dir))


def rejects_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refused messages per topic, reason and publish day, to spot a producer that starts sending bad payloads."""
    return audits.rejects_by_day(rejected_messages(spark, source_dir), read_topic_dumps(spark, source_dir, events.CONFORMED_TOPICS))


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid order messages whose customer (first) or product is unknown."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    staged = events.stage(read_topic_dumps(spark, source_dir))
    out = loads.orphan_orders(staged, wh.table("dim_customers"), wh.table("dim_products"))
    return out.select("partition", "offset", "order_uuid", "customer_uuid", "product_uuid",
                      F.col("orphan_reason").alias("reason"))


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order UUIDs in valid order messages that the fact lacks, with their message counts."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    valid = events.valid_events(events.stage(read_topic_dumps(spark, source_dir, [ORDER_EVENT.topic]), [ORDER_EVENT.topic]), ORDER_EVENT)
    counted = valid.groupBy("order_uuid").agg(F.count(F.lit(1)).alias("messages"))
    return new_rows(counted, wh.table("fact_orders"), "order_uuid")


def order_time_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar id of each valid order message's date (null when absent or out of range)."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    valid = events.valid_events(events.stage(read_topic_dumps(spark, source_dir, [ORDER_EVENT.topic]), [ORDER_EVENT.topic]), ORDER_EVENT)
    dated = valid.select("partition", "offset", "order_uuid", F.to_date("ordered_at").alias("order_date"))
    return loads.resolve_time(dated, wh.table("dim_time")).select("partition", "offset", "order_uuid", "order_date", "time_id")


def event_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per publish month: how late first order events arrive relative to the order time."""
    staged = events.stage(read_topic_dumps(spark, source_dir, [ORDER_EVENT.topic]), [ORDER_EVENT.topic])
    return audits.lateness_profile(staged)


def customer_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose valid events disagree, with the first and last tier seen."""
    staged = events.stage(read_topic_dumps(spark, source_dir, ["ecom.customers"]), ["ecom.customers"])
    return audits.attribute_conflicts(staged)


def order_status_from_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest delivery status per order against the status stored in the fact."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    updates = deliveries.usable_updates(read_topic_dumps(spark, source_dir, ["ecom.deliveries"]))
    return deliveries.status_vs_fact(updates, wh.table("fact_orders"))


def delivery_carrier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates, orders, deliveries and mean ship-to-deliver hours per carrier."""
    updates = deliveries.usable_updates(read_topic_dumps(spark, source_dir, ["ecom.deliveries"]))
    return deliveries.carrier_performance(updates)


def delivery_sla_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders per carrier and month, and how many arrived later than promised."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    updates = deliveries.usable_updates(read_topic_dumps(spark, source_dir, ["ecom.deliveries"]))
    return deliveries.sla_breaches(updates, wh.table("fact_orders"))


def apply_delivery_updates(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the warehouse's fact anew with statuses and times from the delivery topic; returns what can change."""
    updates = deliveries.usable_updates(read_topic_dumps(spark, source_dir, ["ecom.deliveries"]))
    wh = Warehouse(spark, source_dir, warehouse_root or new_work_dir(spark, "apply_delivery_updates"))
    wh.replace("fact_orders", deliveries.updated_facts(updates, wh.table("fact_orders")))
    return wh.table("fact_orders").select("order_id", "order_uuid", "order_status", "shipped_at", "delivered_at")
