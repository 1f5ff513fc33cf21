"""Approximate aggregates with bounded memory: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MONEY_TYPE

# The per-partition summary below runs in Python workers; ship it by value so that executors
# need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_customers_daily(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact facts and a HyperLogLog++ estimate of distinct customers per order date."""
    return (fact.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_id", rsd).alias("customers")))


def order_value_quantiles(fact: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Orders and approximate median, p90 and p99 of final amounts per category.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at most
    1/accuracy of the group size.
    """
    joined = (fact.where(F.col("final_amount").isNotNull()).select("product_id", "final_amount")
              .join(products.select("product_id", "category"), "product_id"))
    q = F.percentile_approx("final_amount", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("category", "orders", *[F.col("_q")[i].cast(MONEY_TYPE).alias(n)
                                               for i, n in enumerate(["p50", "p90", "p99"])])


def _misra_gries(batches, k: int):
    """Misra-Gries summary of one partition's keys, at most ``k`` counters kept between batches.

    Each counter underestimates its key's count by at most (rows seen) / (k + 1).
    """
    counters = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        keys = batch["customer_id"].dropna()
        total += len(batch)
        if keys.empty:
            continue
        counters = counters.add(keys.astype("int64").value_counts(), fill_value=0)
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    yield pd.DataFrame({"customer_id": counters.index.astype("int64"), "count": counters.values.astype("int64"),
                        "rows": 0})
    yield pd.DataFrame({"customer_id": pd.Series([None], dtype="Int64"), "count": [0], "rows": [total]})


def heavy_hitters(fact: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Customers holding at least ``share`` of all facts, from mergeable Misra-Gries summaries.

    Each partition keeps at most k = ceil(1/slack) counters while streaming its Arrow batches;
    summaries are added up per customer (at most k rows per partition are shuffled). Estimates
    are below the truth by at most N/(k+1) < slack x N, so every customer at or above ``share``
    is reported, with an estimated count, and none below ``share - slack``.
    """
    k = math.ceil(1 / slack)
    summaries = fact.select("customer_id").mapInPandas(
        lambda it: _misra_gries(it, k), "customer_id long, count long, rows long")
    merged = summaries.groupBy("customer_id").agg(F.sum("count").alias("orders"), F.sum("rows").alias("_rows"))
    total = merged.agg(F.sum("_rows").alias("n"))
    cand = merged.where(F.col("customer_id").isNotNull()).withColumn("_k", F.lit(1))
    joined = cand.join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    return (joined.where(F.col("orders") >= (share - slack) * F.col("n"))
            .select("customer_id", "orders", (F.col("orders") / F.col("n")).alias("share")))
