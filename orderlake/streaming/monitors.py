"""Streaming monitors over the order and delivery topics.

Each monitor appends what a micro-batch adds to tables under its root, with ``foreachBatch``: messages
per publish hour, each order's first valid message of the batch, and delivery updates. Reading the
tables picks the earliest message over all batches, so a result depends neither on how the topic is
split into batches nor on restarts, and a batch written twice counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import utc_wall_time
from ..operators import audits, deliveries, events
from ..operators.dedup import first_by_arrival
from ..schemas import DELIVERIES_TOPIC, ORDER_EVENT, SUM_TYPE
from ..session import new_work_dir, path_exists, temporary_tables
from ..sources.topics import read_envelope_stream
from .ingest import topic_stream_path

HOUR = "1 hour"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


FIRSTS_SCHEMA = ("order_uuid string, partition int, offset long, timestamp timestamp, ordered_at timestamp_ntz, "
                 "final_amount decimal(10,2), customer_uuid string, order_status string, delivery_days int")
HOURLY_SCHEMA = "window_start timestamp, messages long, last_published timestamp, batch_id long"
UPDATES_SCHEMA = ("partition int, offset long, delivery_uuid string, order_uuid string, status string, carrier string, "
                  "updated_at timestamp_ntz")
CLOSED = ("DELIVERED", "CANCELLED", "RETURNED")


def _count_messages(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add a batch's messages per publish hour, unless an earlier attempt did."""
    hourly = (batch.groupBy(F.window("timestamp", HOUR).start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_published"))
              .withColumn("batch_id", F.lit(batch_id).cast("long")))
    done = _read(batch.sparkSession, path, HOURLY_SCHEMA)
    if done is not None:
        hourly = hourly.join(done.where(F.col("batch_id") == batch_id), ["window_start", "batch_id"], "left_anti")
    hourly.write.mode("append").parquet(path)


def track_orders(batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch of order messages into the monitor's tables."""
    with temporary_tables(batch.sparkSession):
        _count_messages(batch, batch_id, f"{root}/hourly_messages")
        firsts = audits.first_valid_orders(events.stage(batch, [ORDER_EVENT.topic]))
        firsts.write.mode("append").parquet(f"{root}/order_firsts")


def track_deliveries(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add one micro-batch of usable delivery updates to the tracker's tables."""
    batch = batch.where(F.col("topic") == DELIVERIES_TOPIC)
    _count_messages(batch, batch_id, f"{root}/hourly_deliveries")
    deliveries.usable_updates(batch).write.mode("append").parquet(f"{root}/updates")


def _run(spark: SparkSession, source_dir: str, table: str, track: Callable, root: str) -> str:
    stream = read_envelope_stream(spark, topic_stream_path(source_dir, table))
    (stream.writeStream.foreachBatch(lambda df, bid: track(df, bid, root))
     .option("checkpointLocation", f"{root}/_checkpoints/{table}").trigger(availableNow=True).start().awaitTermination())
    return root


def run_order_monitor(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    """Stream the folder's order topic through the monitor until consumed; returns its root."""
    return _run(spark, source_dir, "topic_orders", track_orders, root or new_work_dir(spark, "order_monitor"))


def order_firsts(spark: SparkSession, root: str) -> DataFrame:
    """Each order's first valid message over all batches."""
    return first_by_arrival(spark.read.schema(FIRSTS_SCHEMA).parquet(f"{root}/order_firsts"), "order_uuid")


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per publish hour: messages, orders first seen (validly) in it, and their revenue."""
    msgs = (spark.read.schema(HOURLY_SCHEMA).parquet(f"{root}/hourly_messages")
            .groupBy("window_start").agg(F.sum("messages").cast("long").alias("messages")))
    firsts = (order_firsts(spark, root).groupBy(F.window("timestamp", HOUR).start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("new_orders"), F.sum("final_amount").cast(SUM_TYPE).alias("revenue")))
    return (msgs.join(firsts, "window_start", "left")
            .select("window_start", "messages", F.coalesce("new_orders", F.lit(0)).alias("new_orders"), "revenue"))


def late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose first valid message came over 30 days after the order time, or before it."""
    return audits.late_orders_from_firsts(order_firsts(spark, root))


def stream_hourly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order topic and return messages, new orders and revenue per publish hour."""
    return hourly_volume(spark, run_order_monitor(spark, source_dir))


def stream_late_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order topic and return the orders that arrived late or dated ahead."""
    return late_orders(spark, run_order_monitor(spark, source_dir))


def run_status_tracker(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    """Stream the delivery topic through the tracker until consumed; returns its root."""
    return _run(spark, source_dir, "topic_deliveries", track_deliveries, root or new_work_dir(spark, "status_tracker"))


def current_status(spark: SparkSession, root: str) -> DataFrame:
    """Each order's distinct updates and its latest status, carrier and time."""
    rows = spark.read.schema(UPDATES_SCHEMA).parquet(f"{root}/updates")
    return deliveries.latest_status(deliveries.once_each(rows))


def keep_updates(envelope: DataFrame, checkpoint: str) -> None:
    """Stream delivery messages into Spark's keyed state until consumed: each update once, at its earliest copy.

    The state lives in the checkpoint. It grows with the updates that orders get; replays fold into what is
    there. Neither the split into batches nor a restart changes it, as the earliest copy wins whenever it comes.
    """
    rows = deliveries.usable_rows(envelope)
    unnamed = F.col("delivery_uuid").isNull()  # such an update is known by its place alone
    key = ["delivery_uuid", F.when(unnamed, F.col("partition")).alias("at_partition"), F.when(unnamed, F.col("offset")).alias("at_offset")]
    kept = rows.groupBy(*key).agg(F.min(F.struct("partition", "offset", "order_uuid", "status", "carrier", "updated_at")).alias("first"))
    (kept.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def kept_updates(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The updates that the state holds, read straight from the stream's checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.delivery_uuid", "value.*").select("delivery_uuid", "min.*")


def stream_order_status_tracker(spark: SparkSession, source_dir: str, checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the delivery topic into keyed state and return each order's latest delivery status."""
    checkpoint = checkpoint or new_work_dir(spark, "order_status")
    keep_updates(read_envelope_stream(spark, topic_stream_path(source_dir, "topic_deliveries"), max_files_per_trigger), checkpoint)
    return deliveries.latest_status(kept_updates(spark, checkpoint))


def overdue_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open orders whose promised delivery time has passed by the latest message of either topic."""
    clocks = [spark.read.schema(HOURLY_SCHEMA).parquet(f"{root}/{t}").select("last_published")
              for t in ("hourly_messages", "hourly_deliveries")]
    now = clocks[0].unionByName(clocks[1]).agg(F.max("last_published")).select(
        utc_wall_time(F.col("max(last_published)")).alias("now"))
    # Intervals hold 106 million days; no order promises so many.
    days = F.when(F.abs(F.col("delivery_days").cast("long")) < 100_000_000, F.col("delivery_days"))
    due = order_firsts(spark, root).withColumn("due_at", F.col("ordered_at") + F.make_dt_interval(days=days))
    latest = current_status(spark, root).select("order_uuid", "latest_status")
    status = F.coalesce("latest_status", "order_status")
    # One row: the time that the streams have reached.
    return (due.join(F.broadcast(now), F.col("due_at") < F.col("now")).join(latest, "order_uuid", "left")
            .select("order_uuid", "customer_uuid", "due_at", status.alias("last_status"))
            .where(~F.coalesce(F.upper(F.trim("last_status")).isin(*CLOSED), F.lit(False))))


def stream_overdue_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream orders and deliveries and return the open orders that are past their promised delivery."""
    root = run_order_monitor(spark, source_dir)
    return overdue_orders(spark, run_status_tracker(spark, source_dir, root))
