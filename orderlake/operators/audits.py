"""Audits of topic dumps and streams: completeness, replays, rejects, lateness, conflicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import days_between, utc_wall_time
from ..schemas import CUSTOMER_EVENT, ORDER_EVENT
from .dedup import first_by_arrival
from .events import rejected_events, valid_events
from .loads import CUSTOMER_ATTRS, orphan_orders

REJECT_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason"]


def offset_audit(envelope: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset range, offset gaps and publish-time range."""
    return (envelope.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_published"), F.max("timestamp").alias("last_published"))
            .withColumn("offset_gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
            .select("topic", "partition", "messages", "min_offset", "max_offset", "offset_gaps",
                    "first_published", "last_published"))


def duplicate_audit(envelope: DataFrame) -> DataFrame:
    """Per topic: messages, distinct keys, exact replays and keys carrying different values.

    Two aggregation levels: messages fold to one row per (topic, key, value) first, so even a key
    repeated in a third of all messages is reduced map-side before the shuffle.
    """
    pairs = (envelope.groupBy("topic", "key", "value")
             .agg(F.count(F.lit(1)).alias("_copies")))
    per_key = (pairs.groupBy("topic", "key")
               .agg(F.sum("_copies").alias("_msgs"), F.count(F.lit(1)).alias("_values")))
    return (per_key.groupBy("topic")
            .agg(F.sum("_msgs").cast("long").alias("messages"),
                 F.count("key").alias("distinct_keys"),
                 (F.sum("_msgs") - F.sum("_values")).cast("long").alias("exact_replays"),
                 F.count_if(F.col("key").isNotNull() & (F.col("_values") > 1)).alias("conflicting_keys")))


def rejects(staged: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every refused customer, product or order message with its first failing reason.

    Validation failures come first; valid orders whose customer or product is unknown (to the
    warehouse and to the same input) follow as unknown_customer / unknown_product.
    """
    refused = [rejected_events(staged)]
    orphans = orphan_orders(staged, customers, products).select(
        "topic", "partition", "offset", "key", "value", F.col("orphan_reason").alias("reason"))
    return reduce(DataFrame.unionByName, refused + [orphans]).select(*REJECT_COLUMNS)


def reject_counts(reject_rows: DataFrame) -> DataFrame:
    """Refused messages and distinct non-null keys per (topic, reason)."""
    return reject_rows.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("distinct_keys"))


def rejects_by_day(reject_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Refused messages per topic, reason and UTC publish day, beside all messages of that topic and day."""
    dated = messages.select("topic", "partition", "offset", F.to_date(utc_wall_time(F.col("timestamp"))).alias("publish_day"))
    refused = (reject_rows.select("topic", "partition", "offset", "reason").join(dated.distinct(), ["topic", "partition", "offset"])
               .groupBy("topic", "reason", "publish_day").agg(F.count(F.lit(1)).alias("messages")))
    every = dated.groupBy("topic", "publish_day").agg(F.count(F.lit(1)).alias("topic_messages"))
    return refused.join(every, ["topic", "publish_day"]).select("topic", "reason", "publish_day", "messages", "topic_messages")


def first_valid_orders(staged: DataFrame) -> DataFrame:
    """Each order UUID's first valid message by arrival, with its publish time."""
    orders = valid_events(staged, ORDER_EVENT).select(
        "partition", "offset", "order_uuid", "ordered_at", "final_amount", "timestamp", "customer_uuid", "order_status",
        "delivery_days")
    return first_by_arrival(orders.where(F.col("order_uuid").isNotNull()), "order_uuid")


def order_lateness(staged: DataFrame) -> DataFrame:
    """First valid message per order with an order time, and its lag behind publishing in days."""
    firsts = first_valid_orders(staged).where(F.col("ordered_at").isNotNull())
    return firsts.withColumn("lag_days", days_between(utc_wall_time(F.col("timestamp")), F.col("ordered_at")))


def lateness_profile(staged: DataFrame) -> DataFrame:
    """Per publish month: orders, mean and max lag, orders over 30 days late and orders ahead."""
    lagged = order_lateness(staged)
    month = F.trunc(F.to_date(utc_wall_time(F.col("timestamp"))), "month")
    return (lagged.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("lag_days").alias("avg_lag_days"),
                 F.max("lag_days").alias("max_lag_days"),
                 F.count_if(F.col("lag_days") > 30).alias("late_over_30"),
                 F.count_if(F.col("lag_days") < 0).alias("ahead")))


def late_orders(staged: DataFrame) -> DataFrame:
    """Orders whose first valid message came over 30 days after the order time, or before it."""
    return late_orders_from_firsts(first_valid_orders(staged))


def late_orders_from_firsts(firsts: DataFrame) -> DataFrame:
    """Late (over 30 days) or ahead (negative lag) orders among first valid messages."""
    dated = firsts.where(F.col("ordered_at").isNotNull())
    lagged = dated.withColumn("lag_days", days_between(utc_wall_time(F.col("timestamp")), F.col("ordered_at")))
    kind = F.when(F.col("lag_days") > 30, "late").when(F.col("lag_days") < 0, "ahead")
    return (lagged.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("order_uuid", "ordered_at", F.col("timestamp").alias("published_at"), "lag_days", "kind"))


def attribute_conflicts(staged: DataFrame) -> DataFrame:
    """Customers whose valid events disagree on profile attributes, with first and last tier."""
    events = valid_events(staged, CUSTOMER_EVENT).select("partition", "offset", "customer_uuid", *CUSTOMER_ATTRS)
    order = F.struct("partition", "offset")
    variants = (events.groupBy("customer_uuid", *CUSTOMER_ATTRS)
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.min(F.struct(order.alias("o"), F.col("membership_tier").alias("t"))).alias("_first"),
                     F.max(F.struct(order.alias("o"), F.col("membership_tier").alias("t"))).alias("_last")))
    return (variants.groupBy("customer_uuid")
            .agg(F.sum("_n").cast("long").alias("events"), F.count(F.lit(1)).alias("variants"),
                 F.min("_first").alias("_first"), F.max("_last").alias("_last"))
            .where(F.col("variants") > 1)
            .select("customer_uuid", "events", "variants", F.col("_first.t").alias("first_tier"),
                    F.col("_last.t").alias("last_tier")))
