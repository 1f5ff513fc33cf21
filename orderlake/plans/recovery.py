"""Find out what became of every order, and load refused messages again once they are mended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events, loads, reconcile
from ..operators.dedup import first_by_arrival, new_rows
from ..schemas import CUSTOMER_EVENT, ORDER_EVENT, PRODUCT_EVENT
from ..session import materialize, temporary_tables
from ..sources.topics import read_topic_dumps
from ..sources.warehouse import Warehouse
from .ingest import PLACE, ingest, load_dimensions, load_facts, open_warehouse, refused, run_time

REFUSED, KNOWN, LOADED = "refused", "known", "loaded"


def _outcomes(loadable: DataFrame, existing: DataFrame, uuid_col: str) -> DataFrame:
    """For each loadable message, whether it is the one to load or its own UUID is known by then."""
    places = loadable.select(*PLACE, uuid_col)
    chosen = first_by_arrival(new_rows(places, existing, uuid_col), uuid_col).select(*PLACE, F.lit(LOADED).alias("chosen"))
    return materialize(places.join(chosen, PLACE, "left").select(*PLACE, F.coalesce("chosen", F.lit(KNOWN)).alias("outcome")), "outcomes")


def recover(wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Try every refused message again; returns topic, partition, offset, reason (why it was refused) and outcome.

    Whole numbers sent as text or with a fraction are mended; all other rules stay. Customers and products load
    before orders, so an order whose customer was refused loads with them. ``loaded`` messages are the earliest of
    their UUID; ``known`` ones found it in the warehouse. Both leave the refused; what is ``refused`` still stays there.
    Running it again after a stop loads what is missing and nothing twice.
    """
    asked = materialize(refused(wh), "asked")
    messages = asked.select("key", "value", *PLACE, F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("int").alias("timestampType"))
    staged = events.stage(messages, mend_numbers=True)
    done = _outcomes(events.valid_events(staged, CUSTOMER_EVENT), wh.table("dim_customers"), "customer_uuid").unionByName(
        _outcomes(events.valid_events(staged, PRODUCT_EVENT), wh.table("dim_products"), "product_uuid"))
    load_dimensions(staged, wh, now)

    orders = loads.with_entity_ids(events.valid_events(staged, ORDER_EVENT), wh.table("dim_customers"), wh.table("dim_products"))
    loadable = materialize(orders.where("orphan_reason is null"), "loadable")
    done = done.unionByName(_outcomes(loadable, wh.table("fact_orders"), "order_uuid"))
    load_facts(loadable, wh, now)

    result = materialize(asked.select(*PLACE, "reason").join(done, PLACE, "left").withColumn("outcome", F.coalesce("outcome", F.lit(REFUSED))), "recovered")
    settled = result.where(F.col("outcome") != REFUSED)
    wh.append("recovered", new_rows(settled.join(wh.table("rejects").select(PLACE), PLACE, "left_semi"), wh.table("recovered"), PLACE))
    waiting = wh.table("pending_orders")
    if not waiting.join(settled, PLACE, "left_semi").isEmpty():
        wh.replace("pending_orders", new_rows(waiting, settled, PLACE))
    return result


def reject_recovery(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                    now: dt.datetime | None = None) -> DataFrame:
    """Load the topic dumps, then mend and load again what the load refused; one row per refused message."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "reject_recovery")
    with temporary_tables(spark):
        ingest(read_topic_dumps(spark, source_dir), wh, run_time(now))
    return recover(wh, run_time(now))


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each order of the topic and the warehouse is loaded as sent, differs, is missing, refused or has no source."""
    wh, messages = Warehouse(spark, snapshot_dir=source_dir), read_topic_dumps(spark, source_dir)
    customers, products, fact = (wh.table(t) for t in ("dim_customers", "dim_products", "fact_orders"))
    sources = reconcile.loadable_sources(events.stage(messages), customers, products)
    return reconcile.reconcile(messages, sources, reconcile.stored_orders(fact, customers, products, wh.table("dim_locations")), fact)
