"""Versions of customer profiles over time, and facts as of a version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import utc_instant, utc_wall_time
from ..schemas import CUSTOMER_EVENT, SUM_TYPE
from ..session import materialize
from .dedup import first_by_arrival
from .events import valid_events
from .loads import CUSTOMER_ATTRS

VERSION_COLUMNS = ["customer_uuid", "version", *CUSTOMER_ATTRS, "valid_from", "valid_to"]


def customer_history(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Every version of each customer's profile: its number, attributes and period ``[valid_from, valid_to)``.

    Valid messages are taken by arrival. One that repeats an earlier message of its customer byte for byte is a
    replay and changes nothing. Neighbours with equal attributes form one version, so going back to earlier
    attributes starts a new one. Periods run by publish time; the last is open. Customers known only to the
    warehouse have one version: the stored attributes, from the time they were loaded.

    Replays fold before the shuffle. The window then reads a customer's distinct messages as a stream.
    """
    events = valid_events(staged, CUSTOMER_EVENT).select("customer_uuid", "value", "partition", "offset", "timestamp", *CUSTOMER_ATTRS)
    profile = F.struct(*CUSTOMER_ATTRS)
    arrival = Window.partitionBy("customer_uuid").orderBy("partition", "offset")
    by_version = Window.partitionBy("customer_uuid").orderBy("version")
    changes = (first_by_arrival(events, ["customer_uuid", "value"])
               .withColumns({"before": F.lag(profile).over(arrival), "nth": F.row_number().over(arrival)})
               .where((F.col("nth") == 1) | ~profile.eqNullSafe(F.col("before")))
               .withColumn("version", F.row_number().over(arrival))
               .withColumnRenamed("timestamp", "valid_from").withColumn("valid_to", F.lead("valid_from").over(by_version)))

    silent = customers.join(events.select("customer_uuid").distinct(), "customer_uuid", "left_anti")
    stored = (first_by_arrival(silent.select("customer_uuid", "customer_id", *CUSTOMER_ATTRS, "created_at"), "customer_uuid", ["customer_id"])
              .withColumns({"version": F.lit(1), "valid_from": utc_instant(F.col("created_at")), "valid_to": F.lit(None).cast("timestamp")}))
    return changes.select(VERSION_COLUMNS).unionByName(stored.select(VERSION_COLUMNS))


def with_tier_when_ordered(fact: DataFrame, history: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts of known customers with ``customer_uuid`` and the ``membership_tier`` of the version valid at ``ordered_at``.

    Without a version that old, or without an order time, it is the tier of the customer's stored row. Periods
    of one customer don't overlap, so each fact meets one at most. Both joins are plain joins on the customer, so that
    adaptive execution can split one who has many facts.
    """
    uuids = customers.select("customer_id", "customer_uuid")
    stored = materialize(first_by_arrival(customers.select("customer_uuid", "customer_id", F.col("membership_tier").alias("stored_tier")),
                                          "customer_uuid", ["customer_id"]).drop("customer_id").join(uuids, "customer_uuid"), "stored-tiers")
    by_time = Window.partitionBy("of").orderBy("since", "version")
    periods = (history.select(F.col("customer_uuid").alias("of"), "version", F.col("membership_tier").alias("tier"),
                              utc_wall_time(F.col("valid_from")).alias("since"))
               .withColumn("until", F.lead("since").over(by_time)).where("until is null or since < until").withColumn("found", F.lit(True)))
    periods = materialize(periods.drop("version"), "periods")
    known = fact.join(stored, "customer_id")
    valid = (F.col("customer_uuid") == F.col("of")) & (F.col("since") <= F.col("ordered_at")) & (F.col("until").isNull() | (F.col("ordered_at") < F.col("until")))
    return known.join(periods, valid, "left").withColumn(
        "membership_tier", F.when(F.col("found"), F.col("tier")).otherwise(F.col("stored_tier"))).drop(*periods.columns, "stored_tier")


def sales_by_tier(facts: DataFrame) -> DataFrame:
    """Customers, orders, revenue and profit per ``membership_tier``; a customer is one row before tiers are gathered."""
    each = facts.groupBy("membership_tier", "customer_uuid").agg(
        F.count("*").alias("n"), F.sum("final_amount").alias("revenue"), F.sum("profit").alias("profit"))
    return each.groupBy("membership_tier").agg(
        F.count("*").alias("customers"), F.sum("n").alias("total_orders"),
        F.sum("revenue").cast(SUM_TYPE).alias("total_revenue"), F.sum("profit").cast(SUM_TYPE).alias("total_profit"))
