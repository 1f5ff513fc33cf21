"""Mend a warehouse whose dimensions repeat keys and whose facts repeat orders or point nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# What makes two rows of a dimension the same one. A null UUID or date identifies nothing; null places are equal.
DIMENSION_KEYS = {
    "dim_customers": ("customer_id", ["customer_uuid"]),
    "dim_products": ("product_id", ["product_uuid"]),
    "dim_time": ("time_id", ["full_date"]),
    "dim_locations": ("location_id", ["city", "state", "country", "region", "postal_code"]),
}


def kept_ids(dim: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """For every id of a dimension, the smallest id with the same key: (``id_col``, ``kept``).

    Only keys that several rows share go through the join; written first, so that a key which most rows
    share can be split over tasks.
    """
    shared = dim if len(keys) > 1 else dim.where(F.col(keys[0]).isNotNull())
    first = materialize(shared.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(id_col).alias("kept"), F.count("*").alias("_rows"))
                        .where("_rows > 1").drop("_rows"), "shared-keys")
    same = F.lit(True)
    for k in keys:
        same = same & dim[k].eqNullSafe(first[f"_{k}"])
    return dim.join(first, same, "left").select(id_col, F.coalesce("kept", id_col).alias("kept"))


def repaired_dimension(dim: DataFrame, id_col: str, kept: DataFrame) -> DataFrame:
    """The rows that stay: those whose id is the smallest of their key."""
    return dim.join(kept.where(F.col(id_col) == F.col("kept")).select(id_col), id_col, "left_semi")


def repaired_fact(fact: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """Each order's fact with the smallest order id, its dimension ids corrected.

    ``kept`` has a (id, kept) table for each id column. The id of a merged row becomes the one it merged into, an id
    of no row becomes null. No fact leaves but those stored twice.
    """
    twice = materialize(fact.where("order_uuid is not null").groupBy("order_uuid").agg(F.min("order_id").alias("_first"), F.count("*").alias("_rows"))
                        .where("_rows > 1").drop("_rows"), "repeated-orders")
    once = fact.join(twice, "order_uuid", "left").where("_first is null or order_id = _first").drop("_first")
    for id_col, ids in kept.items():
        once = once.join(ids.withColumnRenamed("kept", "_kept"), id_col, "left").withColumn(id_col, F.col("_kept")).drop("_kept")
    return once.select(*fact.columns)
