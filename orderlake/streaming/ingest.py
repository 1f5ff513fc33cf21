"""Continuous ingestion of the four topics into the warehouse with Structured Streaming.

The stream hands each micro-batch to :func:`orderlake.plans.ingest.ingest` through
``foreachBatch``: dimensions are loaded before facts in every batch, bad messages go to the
rejects table, and no watermark is set, so orders of any age load. Progress lives in the
checkpoint; a batch that is replayed after a failure (even one that stopped between two table
writes) only fills in rows that are missing, because every write is an anti join on the
target's natural key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..plans.ingest import LOAD_TABLES, ingest, open_warehouse, refused, run_time, summary
from ..plans.nightly import AGG_COLUMNS, refresh_dates
from ..session import temporary_tables
from ..sources.topics import read_envelope_stream
from ..sources.warehouse import Warehouse


def topic_stream_path(source_dir: str, table: str = "topic_") -> str:
    """A file-stream glob over the topic dumps in a folder whose names start with ``table``
    (one Parquet table per topic; all four by default)."""
    return f"{source_dir}/{table}*.parquet"


def start_ingest(events: DataFrame, wh: Warehouse, checkpoint: str, now: dt.datetime | None = None,
                 available_now: bool = True, processing_time: str | None = None):
    """Start the ingest stream over streaming envelope rows; returns the StreamingQuery."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            ingest(batch, wh, run_time(now))

    writer = events.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def added_rows(wh: Warehouse) -> dict[str, int]:
    """Rows each load target holds under the warehouse root (what this root's loads added)."""
    with temporary_tables(wh.spark):
        counts = {"rejects": refused(wh).count()}
    for table in LOAD_TABLES[:-1]:
        extra, given = wh.appended(table), wh.given(table) if wh.replaced(table) else None
        counts[table] = (0 if extra is None else extra.count()) - (0 if given is None else given.count())
    return counts


def stream_ingest(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                  checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                  now: dt.datetime | None = None) -> DataFrame:
    """Stream the folder's topic dumps into the warehouse until all are consumed; returns the
    rows each table gained."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "stream_ingest")
    events = read_envelope_stream(spark, topic_stream_path(source_dir), max_files_per_trigger)
    query = start_ingest(events, wh, checkpoint or f"{wh.root}/_checkpoints/ingest", now)
    query.awaitTermination()
    return summary(spark, added_rows(wh))


def stream_rejects(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """Stream the folder's topics into the warehouse and return the rejects table it wrote:
    every refused customer, product or order message with its first reason."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "stream_rejects")
    start_ingest(read_envelope_stream(spark, topic_stream_path(source_dir)), wh,
                 f"{wh.root}/_checkpoints/ingest", now).awaitTermination()
    return refused(wh)


def stream_replay_dedup(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                        now: dt.datetime | None = None) -> DataFrame:
    """Ingest everything, replay the topics from the start with a new checkpoint, and return the
    rows the replay added to each table (zero for all)."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "stream_replay_dedup")
    path = topic_stream_path(source_dir)
    start_ingest(read_envelope_stream(spark, path), wh, f"{wh.root}/_checkpoints/first", now).awaitTermination()
    before = added_rows(wh)
    start_ingest(read_envelope_stream(spark, path), wh, f"{wh.root}/_checkpoints/replay", now).awaitTermination()
    after = added_rows(wh)
    return summary(spark, {t: after[t] - before[t] for t in LOAD_TABLES})


def stream_daily_sales_upkeep(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                              now: dt.datetime | None = None) -> DataFrame:
    """Ingest the topics as a stream and keep the daily aggregate current for every day a batch
    touches (late orders included); returns the aggregate's measures afterwards.

    The aggregate is first brought up to date for all stored days and all days with facts; each batch then replaces
    only the date partitions of the facts it added.
    """
    now = run_time(now)
    wh = open_warehouse(spark, source_dir, warehouse_root, "stream_daily_sales_upkeep")
    table = wh.ensure_aggregate()
    ordered = wh.table("dim_time").join(wh.table("fact_orders").select("time_id"), "time_id", "left_semi")
    stored = spark.table(table).select("sale_date")
    refresh_dates(wh, stored.unionByName(ordered.select(F.col("full_date").alias("sale_date"))), now)

    def note_days(facts: DataFrame) -> None:
        # Noted before the facts are in: if the batch breaks off after that, its next attempt finds the days here.
        wh.append("stale_days", facts.where("order_date is not null").select(F.col("order_date").alias("sale_date")).distinct())

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            ingest(batch, wh, now, before_facts=note_days)
            refresh_dates(wh, wh.table("stale_days"), now)
            wh.replace("stale_days", wh.table("stale_days").limit(0))

    events = read_envelope_stream(spark, topic_stream_path(source_dir))
    (events.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{wh.root}/_checkpoints/upkeep")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.table(table).select(*[c for c in AGG_COLUMNS if c not in ("agg_id", "computed_at")])


def fresh_daily_sales(wh: Warehouse) -> DataFrame:
    """The daily aggregate computed from scratch over the warehouse (for comparison)."""
    return reports.daily_sales(wh.table("fact_orders"), wh.table("dim_time"), wh.table("dim_products"),
                               wh.table("dim_locations"))
