"""Account for every order that the order topic or the fact names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CUSTOMER_EVENT, ORDER_EVENT, PRODUCT_EVENT
from ..session import materialize
from .dedup import first_by_arrival
from .events import decode_summary, valid_events
from .loads import LOCATION_ATTRS, known_keys, tag_orphans

COMPARED = sorted(f.name for f in ORDER_EVENT.fields if f.name != "order_uuid")


def loadable_sources(staged: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order's earliest message that is valid and names a known customer and product, typed as it loads."""
    tagged = tag_orphans(valid_events(staged, ORDER_EVENT), materialize(known_keys(customers, staged, CUSTOMER_EVENT, "customer_uuid"), "known-customers"),
                         materialize(known_keys(products, staged, PRODUCT_EVENT, "product_uuid"), "known-products"))
    return first_by_arrival(tagged.where("orphan_reason is null").select("partition", "offset", "order_uuid", *COMPARED), "order_uuid")


def stored_orders(fact: DataFrame, customers: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Each order's fact with the smallest order id, its customer, product and place as messages name them."""
    first = first_by_arrival(fact.where("order_uuid is not null"), "order_uuid", ["order_id"])
    return (first.join(customers.select("customer_id", "customer_uuid"), "customer_id", "left")
            .join(products.select("product_id", "product_uuid"), "product_id", "left")
            .join(locations.select("location_id", *LOCATION_ATTRS), "location_id", "left").select("order_uuid", *COMPARED))


def reconcile(envelope: DataFrame, sources: DataFrame, stored: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per order: outcome, the columns in which fact and source differ, and how often either names it.

    ``matched`` and ``differs`` orders have a fact and a source, ``unsourced`` ones only a fact, ``missing`` ones only a source;
    all messages of ``refused`` ones were refused.
    """
    named = decode_summary(envelope.where(F.col("topic") == ORDER_EVENT.topic)).where("entity_uuid is not null")
    counts = (named.select(F.col("entity_uuid").alias("order_uuid"), F.lit(1).alias("m"), F.lit(0).alias("f"))
              .unionByName(fact.where("order_uuid is not null").select("order_uuid", F.lit(0).alias("m"), F.lit(1).alias("f")))
              .groupBy("order_uuid").agg(F.sum("m").alias("messages"), F.sum("f").alias("facts")))
    sent = sources.select("order_uuid", F.struct(*COMPARED).alias("sent"))
    held = stored.select("order_uuid", F.struct(*COMPARED).alias("held"))
    both = F.col("sent").isNotNull() & F.col("held").isNotNull()
    differing = F.array_compact(F.array(*[F.when(both & ~F.col(f"sent.{c}").eqNullSafe(F.col(f"held.{c}")), c) for c in COMPARED]))
    outcome = (F.when(both & (F.size("differing") == 0), "matched").when(both, "differs").when(F.col("held").isNotNull(), "unsourced")
               .when(F.col("sent").isNotNull(), "missing").otherwise("refused"))
    return (counts.join(sent, "order_uuid", "left").join(held, "order_uuid", "left").withColumn("differing", differing)
            .select("order_uuid", outcome.alias("outcome"), "differing", "messages", "facts"))
