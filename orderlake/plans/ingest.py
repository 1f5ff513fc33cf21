"""Loading topic messages into the warehouse: dimensions first, then facts, then rejects.

One function, :func:`ingest`, does a load for any set of envelope rows; the batch job passes a
whole dump and the streaming job passes each micro-batch. Every write goes through an anti join
against the target's natural key (UUIDs, the location triple, or topic/partition/offset for
rejects), and new rows are checkpointed before they are written, so a rerun or a restart after a
failure between two table writes fills in only what is missing and never writes a row twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits, events, loads
from ..operators.dedup import named_by, new_rows
from ..schemas import ORDER_EVENT
from ..session import ensure_checkpoint_dir, materialize, new_work_dir, temporary_tables
from ..sources.topics import read_topic_dumps
from ..sources.warehouse import Warehouse

LOAD_TABLES = ["dim_customers", "dim_products", "dim_locations", "fact_orders", "rejects"]


def run_time(now: dt.datetime | None = None) -> dt.datetime:
    """The load's timestamp: the given one, or the current UTC wall-clock time."""
    return now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class IngestResult:
    staged: DataFrame
    customers: DataFrame
    products: DataFrame
    locations: DataFrame
    facts: DataFrame
    counts: dict[str, int]


PLACE = ["topic", "partition", "offset"]
# What only orders that wait need of their message.
MESSAGE = ["key", "value", "timestamp", "timestampType"]


def load_dimensions(staged: DataFrame, wh: Warehouse, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Append the new customers and products of validated messages; returns both."""
    customers = loads.load_customers(staged, wh.table("dim_customers"), now)
    wh.append("dim_customers", customers)
    products = loads.load_products(staged, wh.table("dim_products"), now)
    wh.append("dim_products", products)
    return customers, products


def load_facts(loadable: DataFrame, wh: Warehouse, now: dt.datetime,
               before: Callable[[DataFrame], None] | None = None) -> tuple[DataFrame, DataFrame]:
    """Append the facts of orders with known customers and products, and their new locations; returns both.

    ``before`` sees the facts before they are appended.
    """
    new_facts = loads.dated_facts(loadable, wh.table("dim_time"), wh.table("fact_orders"), now)
    locations = loads.load_locations(new_facts, wh.table("dim_locations"))
    wh.append("dim_locations", locations)
    # Written before the append, so that its ids and rows stay the same after it.
    facts = materialize(loads.with_location_ids(new_facts, wh.table("dim_locations")), "facts")
    if before:
        before(facts)
    wh.append("fact_orders", facts)
    return facts, locations


def ingest(envelope: DataFrame, wh: Warehouse, now: dt.datetime, before_facts: Callable[[DataFrame], None] | None = None) -> IngestResult:
    """Load one batch of envelope rows into the warehouse and return what each table gained.

    Order of writes: customers, products, locations, facts, pending orders, rejects. Orders are checked
    against the customers and products known after this batch's dimensions are in. Those that name an
    unknown one wait in ``pending_orders``, and every later load tries them again; until then they
    count as refused (see :func:`refused`). So the outcome doesn't depend on how messages are batched.
    Orders that have loaded leave the table, so it is as large as what still waits.
    """
    ensure_checkpoint_dir(envelope.sparkSession)
    staged = events.stage(envelope)
    customers, products = load_dimensions(staged, wh, now)

    arrived = events.valid_events(staged, ORDER_EVENT)
    waiting = wh.table("pending_orders")
    orders = new_rows(arrived, waiting, PLACE).withColumn("_waited", F.lit(False)).unionByName(waiting.withColumn("_waited", F.lit(True)))
    # Messages are several times as large as the order in them, so the joins go without.
    tagged = loads.with_entity_ids(orders.drop(*MESSAGE), wh.table("dim_customers"), wh.table("dim_products"))
    tagged = materialize(tagged, "orders")
    facts, locations = load_facts(tagged.where("orphan_reason is null"), wh, now, before_facts)

    invalid = materialize(new_rows(events.rejected_events(staged), wh.table("rejects"), PLACE), "refused")
    orphan = F.col("orphan_reason").isNotNull()
    new_orphans, gone = tagged.agg(F.count_if(orphan & ~F.col("_waited")), F.count_if(~orphan & F.col("_waited"))).first()
    if new_orphans or gone:
        wh.replace("pending_orders", named_by(orders, tagged.where(orphan), [*PLACE, "customer_uuid", "product_uuid"], null_safe=True))
    wh.append("rejects", invalid)
    counts = {"dim_customers": customers.count(), "dim_products": products.count(), "dim_locations": locations.count(),
              "fact_orders": facts.count(), "rejects": new_orphans + invalid.count()}
    return IngestResult(staged, customers, products, locations, facts, counts)


def refused(wh: Warehouse) -> DataFrame:
    """Every message that the warehouse's loads refused, with its reason.

    Messages that fail validation are stored as rejects, until they are mended and load; orders count while their customer or product is unknown.
    """
    orphans = loads.with_entity_ids(wh.table("pending_orders"), wh.table("dim_customers"), wh.table("dim_products"))
    orphans = orphans.where("orphan_reason is not null").withColumn("reason", F.col("orphan_reason"))
    return new_rows(wh.table("rejects"), wh.table("recovered"), PLACE).unionByName(orphans.select(*audits.REJECT_COLUMNS))


def summary(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """``table_name, rows_added`` for the five load targets."""
    rows = [(t, int(counts.get(t, 0))) for t in LOAD_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def open_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None, job: str) -> Warehouse:
    """The warehouse over a snapshot folder, writing under ``warehouse_root`` (or a fresh
    folder under the session's checkpoint root)."""
    return Warehouse(spark, snapshot_dir=source_dir, root=warehouse_root or new_work_dir(spark, job))


FACT_OUTPUT = ["order_id", "order_uuid", "customer_uuid", "product_uuid", "time_id", "quantity", "unit_price",
               "total_amount", "discount_pct", "final_amount", "profit", "order_status", "payment_method",
               "delivery_days", "is_returned", "region", "city", "country", "ordered_at", "shipped_at",
               "delivered_at", "order_date", "ingested_at"]


# -- Jobs -----------------------------------------------------------------------------------

def batch_ingest(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                 now: dt.datetime | None = None) -> DataFrame:
    """Load the four topic dumps once; returns the rows each warehouse table gained."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "batch_ingest")
    with temporary_tables(spark):
        result = ingest(read_topic_dumps(spark, source_dir), wh, run_time(now))
    return summary(spark, result.counts)


def fact_orders_load(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    """Run the load and return the new fact rows with their natural keys."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "fact_orders_load")
    result = ingest(read_topic_dumps(spark, source_dir), wh, run_time(now))
    return result.facts.select(*FACT_OUTPUT)


def dim_locations_load(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                       now: dt.datetime | None = None) -> DataFrame:
    """Run the load and return the location rows it added."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "dim_locations_load")
    return ingest(read_topic_dumps(spark, source_dir), wh, run_time(now)).locations


def dim_customers_load(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                       now: dt.datetime | None = None) -> DataFrame:
    """Append new customers (first loadable event per UUID) and return them."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "dim_customers_load")
    staged = events.stage(read_topic_dumps(spark, source_dir, ["ecom.customers"]), ["ecom.customers"])
    rows = loads.load_customers(staged, wh.table("dim_customers"), run_time(now))
    wh.append("dim_customers", rows)
    return rows


def dim_products_load(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                      now: dt.datetime | None = None) -> DataFrame:
    """Append new products (first loadable event per UUID) and return them."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "dim_products_load")
    staged = events.stage(read_topic_dumps(spark, source_dir, ["ecom.products"]), ["ecom.products"])
    rows = loads.load_products(staged, wh.table("dim_products"), run_time(now))
    wh.append("dim_products", rows)
    return rows


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ids new customers receive: dense above the current maximum, in UUID order."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    staged = events.stage(read_topic_dumps(spark, source_dir, ["ecom.customers"]), ["ecom.customers"])
    rows = loads.load_customers(staged, wh.table("dim_customers"))
    return rows.select("customer_uuid", "customer_id")


def dim_time_calendar(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                      start: dt.date = dt.date(2020, 1, 1), end: dt.date = dt.date(2027, 12, 31)) -> DataFrame:
    """Extend the calendar to [start, end] and return the days it added."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "dim_time_calendar")
    rows = loads.build_calendar(spark, start, end, wh.table("dim_time"))
    wh.append("dim_time", rows)
    return rows


def days_touched_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates a load of the topic dumps would add facts to, with counts and revenue."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    staged = events.stage(read_topic_dumps(spark, source_dir))
    customers, products = wh.table("dim_customers"), wh.table("dim_products")
    orders = loads.with_entity_ids(events.valid_events(staged, ORDER_EVENT), customers.unionByName(loads.load_customers(staged, customers)),
                                   products.unionByName(loads.load_products(staged, products)))
    new_facts = loads.dated_facts(orders.where("orphan_reason is null"), wh.table("dim_time"), wh.table("fact_orders"))
    return (new_facts.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("new_facts"), F.sum("final_amount").cast("decimal(20,2)").alias("new_revenue"),
                 F.max(F.col("time_id").isNotNull()).alias("in_calendar")))
