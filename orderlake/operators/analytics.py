"""Customer and trend analytics over the order fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.money import money_sum
from ..functions.timestamps import days_between
from ..schemas import SUM_TYPE
from ..session import materialize
from .keys import smaller_count
from .reports import with_share


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month, with the previous month's revenue and growth."""
    monthly = (fact.where(F.col("order_date").isNotNull())
               .groupBy(F.trunc("order_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), money_sum("final_amount").alias("revenue")))
    prev = monthly.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue"))
    out = monthly.join(prev, "month", "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return out.select("month", "orders", "revenue", "prev_revenue", growth.alias("growth"))


def rolling_7day(fact: DataFrame) -> DataFrame:
    """Daily orders and revenue with the revenue of the trailing seven calendar days.

    Each day's total is sent to itself and the six following days (seven rows per active day)
    and summed per receiving day, so no window ever holds the whole history.
    """
    daily = (fact.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_amount").alias("_rev")))
    offsets = daily.select("day", "_rev", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"))
    spread = offsets.select(F.date_add("day", F.col("_k")).alias("day"), "_rev")
    trailing = spread.groupBy("day").agg(F.sum("_rev").cast(SUM_TYPE).alias("revenue_7d"))
    return daily.join(trailing, "day").select("day", "orders", F.col("_rev").cast(SUM_TYPE).alias("revenue"),
                                              "revenue_7d")


def top_products(fact: DataFrame, products: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` products with the highest revenue in each category (ties by product UUID).

    Two-stage top-k: products are first ranked within (category, hash bucket of the product) and
    only each bucket's best ``k`` go on to the per-category ranking, so even a category holding a
    third of all products sends at most ``buckets x k`` rows to its final window.
    """
    per_product = fact.groupBy("product_id").agg(money_sum("final_amount").alias("revenue"),
                                                 F.count(F.lit(1)).alias("orders"))
    joined = per_product.join(products.select("product_id", "product_uuid", "product_name", "category"), "product_id")
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_first("product_uuid"), F.asc("product_id")]
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets))
    local = (joined.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("category", "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
    return (ranked.where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "product_uuid", "product_name", "revenue", "orders"))


def payment_mix(fact: DataFrame) -> DataFrame:
    """Per month and payment method: orders, revenue and share of the month's orders."""
    per = (fact.where(F.col("order_date").isNotNull())
           .groupBy(F.trunc("order_date", "month").alias("month"), "payment_method")
           .agg(F.count(F.lit(1)).alias("orders"), money_sum("final_amount").alias("revenue")))
    return with_share(per, "orders", ["month"]).select("month", "payment_method", "orders", "revenue", "share")


def lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, profit, first and last order time, mean days between orders."""
    per = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), money_sum("final_amount").alias("revenue"),
                money_sum("profit").alias("profit"), F.min("ordered_at").alias("first_order_at"),
                F.max("ordered_at").alias("last_order_at"), F.count("ordered_at").alias("_n")))
    gap = F.when(F.col("_n") >= 2, days_between(F.col("last_order_at"), F.col("first_order_at")) / (F.col("_n") - 1))
    return per.select("customer_id", "orders", "revenue", "profit", "first_order_at", "last_order_at",
                      gap.alias("avg_days_between"))


def rfm(fact: DataFrame, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer with a dated order.

    score = 1 + floor(5 s / n), s the number of customers with a strictly smaller value (for
    recency, a strictly larger number of days), n the number of customers; ties share a score.
    The counts s come from a distributed rank, not a single-partition window.
    """
    per = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                F.coalesce(F.sum("final_amount"), F.lit(0)).cast(SUM_TYPE).alias("monetary"))
           .where(F.col("_last").isNotNull())
           .select("customer_id", F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"),
                   "frequency", "monetary"))
    # One row per customer, written once: each rank reads it instead of the fact.
    per = materialize(per, "rfm")
    ranked = smaller_count(per, "recency_days", "_sr", descending=True)
    ranked = smaller_count(ranked, "frequency", "_sf")
    ranked = smaller_count(ranked, "monetary", "_sm")
    n = per.count()
    score = {c: (F.lit(1) + F.floor(F.col(s) * 5 / F.lit(max(n, 1)))).cast("int") for c, s in
             (("r_score", "_sr"), ("f_score", "_sf"), ("m_score", "_sm"))}
    out = ranked.select("customer_id", "recency_days", "frequency", "monetary",
                        *[v.alias(k) for k, v in score.items()])
    return out.withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers per first-order month and how many order again k months later."""
    active = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (active.join(cohorts, "customer_id")
           .select("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
           .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active")))
    return (per.join(sizes, "cohort")
            .select("cohort", "months_after", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def repeat_purchase(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: buyers and buyers with two or more orders in it."""
    per = (fact.where(F.col("customer_id").isNotNull()).groupBy("product_id", "customer_id")
           .agg(F.count(F.lit(1)).alias("_n")))
    per_cat = (per.join(products.select("product_id", "category"), "product_id")
               .groupBy("category", "customer_id").agg(F.sum("_n").alias("_n")))
    out = per_cat.groupBy("category").agg(F.count(F.lit(1)).alias("buyers"),
                                          F.count_if(F.col("_n") >= 2).alias("repeat_buyers"))
    return out.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
