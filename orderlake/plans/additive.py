"""Daily sales kept by adding what each load brings, without reading older facts again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import exact_mean, money_sum
from ..operators import reports
from ..operators.keys import max_id
from ..session import temporary_tables
from ..sources.topics import read_envelope_stream
from ..sources.warehouse import Warehouse, conform_to
from .ingest import IngestResult, ingest, open_warehouse, run_time

DAY = ["sale_date", "category", "region"]
ADDED = ["total_orders", "priced_orders", "cancelled_orders", "returned_orders"]


def sales_parts(facts: DataFrame, wh: Warehouse, load: int) -> DataFrame:
    """Sums per day, category and region of some facts. Unlike an average, they add up over loads."""
    rows = reports.star(conform_to(facts, "fact_orders"), wh.table("dim_time"), wh.table("dim_products"), wh.table("dim_locations"))
    return rows.groupBy(*DAY).agg(
        F.count("*").alias("total_orders"), F.count("final_amount").alias("priced_orders"),
        money_sum("final_amount").alias("total_revenue"), money_sum("profit").alias("total_profit"),
        F.count_if(F.col("order_status") == reports.CANCELLED).alias("cancelled_orders"),
        F.count_if("is_returned").alias("returned_orders")).withColumn("load", F.lit(load).cast("long"))


def start_parts(wh: Warehouse) -> None:
    """Store the sums of all facts there are, once; every load adds its own from then on."""
    if not wh.replaced("sales_parts"):
        wh.replace("sales_parts", sales_parts(wh.table("fact_orders"), wh, 0))


def ingest_adding(envelope: DataFrame, wh: Warehouse, now: dt.datetime) -> IngestResult:
    """Load a batch and add its sums to the stored ones.

    They are written just before the facts, under the first order id that these get. If the load breaks off
    between the two, no fact has that id: the next load finds sums ahead of the fact, and drops them before it adds
    its own. So each fact counts once, however often a batch is tried or replayed.
    """
    start_parts(wh)
    highest = max_id(wh.table("fact_orders"), "order_id")

    def add(facts: DataFrame) -> None:
        stored = wh.table("sales_parts")
        if not stored.where(F.col("load") > highest).isEmpty():
            wh.replace("sales_parts", stored.where(F.col("load") <= highest))
        wh.append("sales_parts", sales_parts(facts, wh, highest + 1))

    return ingest(envelope, wh, now, before_facts=add)


def summed_daily_sales(wh: Warehouse) -> DataFrame:
    """The daily aggregate from the stored sums: the same rows as one computed from all facts."""
    stored = wh.table("sales_parts").where(F.col("load") <= max_id(wh.table("fact_orders"), "order_id"))
    summed = stored.groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in ADDED], money_sum("total_revenue").alias("total_revenue"),
                                      money_sum("total_profit").alias("total_profit"))
    return summed.select(*DAY, "total_orders", "total_revenue", "total_profit",
                         exact_mean(F.col("total_revenue"), F.col("priced_orders")).alias("avg_order_value"), "cancelled_orders", "returned_orders")


def compact_parts(wh: Warehouse) -> None:
    """Fold the sums of all loads into one row per day, category and region."""
    highest = max_id(wh.table("fact_orders"), "order_id")
    folded = wh.table("sales_parts").where(F.col("load") <= highest).groupBy(*DAY).agg(
        F.max("load").alias("load"), *[F.sum(c).alias(c) for c in ADDED], F.sum("total_revenue").alias("total_revenue"), F.sum("total_profit").alias("total_profit"))
    wh.replace("sales_parts", folded)


def daily_sales_by_adding(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                          now: dt.datetime | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the folder's topics into the warehouse, adding each batch's sales to the stored sums; returns the daily aggregate."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "daily_sales_by_adding")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            ingest_adding(batch, wh, run_time(now))

    stream = read_envelope_stream(spark, f"{source_dir}/topic_*.parquet", max_files_per_trigger)
    (stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{wh.root}/_checkpoints/adding")
     .trigger(availableNow=True).start().awaitTermination())
    compact_parts(wh)
    return summed_daily_sales(wh)
