"""Dimension and fact loads: first loadable event wins, known keys are never updated.

Every load has the same shape: validated events, minus keys the target already holds (an anti
join), reduced to the earliest event per key in arrival order, then given surrogate ids above the
table's maximum. Orders additionally resolve their customer, product, calendar and location ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns
from ..schemas import CUSTOMER_EVENT, ORDER_EVENT, PRODUCT_EVENT
from ..session import materialize
from .dedup import first_by_arrival, named_by, new_rows
from .events import valid_events
from .keys import assign_keys, max_id

CUSTOMER_ATTRS = ["full_name", "email", "age", "gender", "membership_tier", "city", "country"]
PRODUCT_ATTRS = ["product_name", "category", "subcategory", "brand", "unit_price", "cost_price"]
LOCATION_ATTRS = ["city", "country", "region"]
UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_PRODUCT = "unknown_product"


def load_time(now: dt.datetime | None) -> Column:
    """The load's audit timestamp: a fixed value when given, else the local time of the query."""
    if now is None:
        return F.localtimestamp()
    return F.lit(now).cast("timestamp_ntz")


def _new_entities(events: DataFrame, existing: DataFrame, uuid_col: str) -> DataFrame:
    fresh = new_rows(events, existing, uuid_col)
    return first_by_arrival(fresh, uuid_col)


def load_customers(staged: DataFrame, existing: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """New customer rows: earliest valid event per unknown UUID, ids above the current maximum."""
    events = valid_events(staged, CUSTOMER_EVENT).select("partition", "offset", "customer_uuid", *CUSTOMER_ATTRS)
    firsts = _new_entities(events, existing, "customer_uuid").drop("partition", "offset")
    keyed = assign_keys(firsts, "customer_id", ["customer_uuid"], max_id(existing, "customer_id"))
    return keyed.select("customer_id", "customer_uuid", *CUSTOMER_ATTRS, load_time(now).alias("created_at"))


def load_products(staged: DataFrame, existing: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """New product rows: earliest valid event per unknown UUID, prices in cents, new ids."""
    events = valid_events(staged, PRODUCT_EVENT).select("partition", "offset", "product_uuid", *PRODUCT_ATTRS)
    firsts = _new_entities(events, existing, "product_uuid").drop("partition", "offset")
    keyed = assign_keys(firsts, "product_id", ["product_uuid"], max_id(existing, "product_id"))
    return keyed.select("product_id", "product_uuid", *PRODUCT_ATTRS, load_time(now).alias("created_at"))


def known_keys(existing: DataFrame, staged: DataFrame, spec, uuid_col: str) -> DataFrame:
    """Distinct UUIDs known to the warehouse or carried by a valid event of the same input."""
    incoming = valid_events(staged, spec).select(uuid_col)
    return existing.select(uuid_col).unionByName(incoming).where(F.col(uuid_col).isNotNull()).distinct()


def tag_orphans(orders: DataFrame, known_customers: DataFrame, known_products: DataFrame) -> DataFrame:
    """Add ``orphan_reason``: unknown_customer, else unknown_product, else null.

    Matching is exact text; a null UUID is never known. Both lookups are joins against distinct
    key sets, so an order is never duplicated.
    """
    kc = known_customers.select(F.col("customer_uuid").alias("_kc"))
    kp = known_products.select(F.col("product_uuid").alias("_kp"))
    joined = (orders.join(kc, orders["customer_uuid"] == kc["_kc"], "left")
              .join(kp, F.col("product_uuid") == kp["_kp"], "left"))
    reason = (F.when(F.col("_kc").isNull(), F.lit(UNKNOWN_CUSTOMER))
              .when(F.col("_kp").isNull(), F.lit(UNKNOWN_PRODUCT)))
    return joined.withColumn("orphan_reason", reason).drop("_kc", "_kp")


def orphan_orders(staged: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid order messages whose customer (checked first) or product is unknown."""
    orders = valid_events(staged, ORDER_EVENT)
    tagged = tag_orphans(orders,
                         known_keys(customers, staged, CUSTOMER_EVENT, "customer_uuid"),
                         known_keys(products, staged, PRODUCT_EVENT, "product_uuid"))
    return tagged.where(F.col("orphan_reason").isNotNull())


def resolve_time(orders: DataFrame, calendar: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``time_id`` of the order's date; a missing or out-of-range date gives null.

    The calendar holds one row per day of a bounded date range, so the planner broadcasts it under
    its size threshold; no hint forces that.
    """
    cal = (calendar.select(F.col("full_date").alias("_d"), F.col("time_id").alias("_tid"))
           .groupBy("_d").agg(F.min("_tid").alias("_tid")))
    return (orders.join(cal, orders[date_col] == cal["_d"], "left")
            .withColumnRenamed("_tid", "time_id").drop("_d"))


def location_keys(locations: DataFrame) -> DataFrame:
    """One id per distinct (city, country, region): the smallest id holding that triple."""
    return locations.groupBy(*LOCATION_ATTRS).agg(F.min("location_id").alias("location_id"))


def load_locations(new_facts: DataFrame, existing: DataFrame) -> DataFrame:
    """Location rows for triples of new facts that no location row holds yet (nulls equal)."""
    triples = new_facts.select(*LOCATION_ATTRS).distinct()
    fresh = new_rows(triples, existing, LOCATION_ATTRS, null_safe=True)
    keyed = assign_keys(fresh, "location_id", LOCATION_ATTRS, max_id(existing, "location_id"))
    return keyed.select("location_id", "city", F.lit(None).cast("string").alias("state"), "country",
                        "region", F.lit(None).cast("string").alias("postal_code"))


def ids_named_by(dim: DataFrame, rows: DataFrame, uuid_col: str, id_col: str) -> DataFrame:
    """``uuid_col, id_col`` for the UUIDs in ``rows`` that the dimension holds: the smallest id of each."""
    return named_by(dim.select(uuid_col, id_col), rows, uuid_col).groupBy(uuid_col).agg(F.min(id_col).alias(id_col))


def with_entity_ids(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with ``customer_id``, ``product_id`` and ``orphan_reason`` (null where both are known).

    The ids that the orders name are written first. Joined as plain tables they are broadcast while
    small; beyond that, adaptive execution can split a customer or product that holds many orders.
    """
    who = materialize(ids_named_by(customers, orders, "customer_uuid", "customer_id"), "customer-ids")
    what = materialize(ids_named_by(products, orders, "product_uuid", "product_id"), "product-ids")
    reason = (F.when(F.col("customer_id").isNull(), F.lit(UNKNOWN_CUSTOMER))
              .when(F.col("product_id").isNull(), F.lit(UNKNOWN_PRODUCT)))
    return (orders.join(who, "customer_uuid", "left").join(what, "product_uuid", "left")
            .withColumn("orphan_reason", reason))


def dated_facts(loadable: DataFrame, calendar: DataFrame, existing_facts: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The first loadable message of each order that the fact lacks, with time id and new order id."""
    cols = ["partition", "offset"] + [f.name for f in ORDER_EVENT.fields] + ["customer_id", "product_id"]
    firsts = first_by_arrival(new_rows(loadable.select(*cols), existing_facts, "order_uuid"), "order_uuid")
    timed = resolve_time(firsts.withColumn("order_date", F.to_date("ordered_at")), calendar)
    keyed = assign_keys(timed.drop("partition", "offset"), "order_id", ["order_uuid"], max_id(existing_facts, "order_id"))
    return keyed.withColumn("ingested_at", load_time(now))


def with_location_ids(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach the location id of each fact's (city, country, region), nulls being equal."""
    ids = materialize(location_keys(named_by(locations, facts, LOCATION_ATTRS, null_safe=True)), "location-ids")
    renamed = ids.select(*[F.col(c).alias(f"_l_{c}") for c in LOCATION_ATTRS], "location_id")
    cond = facts["city"].eqNullSafe(renamed["_l_city"])
    for c in LOCATION_ATTRS[1:]:
        cond = cond & facts[c].eqNullSafe(renamed[f"_l_{c}"])
    return facts.join(renamed, cond, "left").drop(*[f"_l_{c}" for c in LOCATION_ATTRS])


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date, existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows for every day of [start, end] that ``existing`` lacks, with new time ids."""
    days = (end - start).days + 1
    span = spark.range(0, max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    start_id = 0
    if existing is not None:
        span = new_rows(span, existing, "full_date")
        start_id = max_id(existing, "time_id")
    keyed = assign_keys(span, "time_id", ["full_date"], start_id)
    attrs = calendar_columns(F.col("full_date"))
    return keyed.select("time_id", "full_date", *[v.alias(k) for k, v in attrs.items()])
