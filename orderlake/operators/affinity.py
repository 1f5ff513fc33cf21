"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Products of one customer that one task pairs with the rest of that customer's.
SHARE = 2000


def product_affinity(fact: DataFrame, products: DataFrame, share: int = SHARE) -> DataFrame:
    """Pairs of products that at least two customers have both bought, with their lift.

    Returns product_a < product_b, ``customers`` who bought both, and ``lift``: how many times more often than if
    purchases were independent. Facts without a customer or a known product don't count; nor does buying again.

    Pairing all products of every customer would let one who bought everything make up most of the work, for pairs
    that nobody else shares. So customers are ranked by how many products they bought, and each product
    leaves out its highest-ranking one. Two products with two common customers still share the lower of them, and
    every pair found is completed by one look-up: of the two customers left out, only the lower can have bought both
    (or it is the same one). A customer with many products left to pair is dealt to several tasks.
    """
    bought = materialize(fact.where("customer_id is not null").select("customer_id", "product_id")
                         .join(products.select("product_id").distinct(), "product_id", "left_semi").distinct(), "baskets")
    sizes = materialize(bought.groupBy("customer_id").agg(F.count("*").alias("size")), "basket-sizes")
    ranked = materialize(bought.join(sizes, "customer_id").select("product_id", F.struct("size", "customer_id").alias("buyer")), "buyers")
    tops = materialize(ranked.groupBy("product_id").agg(F.max("buyer").alias("top"), F.count("*").alias("buyers")), "top-buyers")

    rest = ranked.join(tops.select("product_id", "top"), "product_id").where("buyer < top").select("product_id", "buyer.*")
    turns = F.ceil(F.col("size") / share).cast("int")
    left = rest.select(F.col("product_id").alias("product_a"), "customer_id", F.pmod(F.hash("product_id"), turns).alias("turn"))
    right = rest.select(F.col("product_id").alias("product_b"), "customer_id", F.explode(F.sequence(F.lit(0), turns - 1)).alias("turn"))
    pairs = (left.join(right, ["customer_id", "turn"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("found")))

    a, b = (tops.select(F.col("product_id").alias(f"product_{x}"), F.col("top").alias(f"top_{x}"), F.col("buyers").alias(f"buyers_{x}")) for x in "ab")
    known = pairs.join(a, "product_a").join(b, "product_b")
    # The lower of the two left out, and the product whose list it could be in as well.
    asked = materialize(known.select(
        "*", F.least("top_a", "top_b").customer_id.alias("asked_customer"),
        F.when(F.col("top_a") < F.col("top_b"), F.col("product_b")).otherwise(F.col("product_a")).alias("asked_product")), "pairs")
    held = bought.select(F.col("customer_id").alias("asked_customer"), F.col("product_id").alias("asked_product"), F.lit(1).alias("more"))
    total = sizes.agg(F.count("*").alias("n"))
    return (asked.join(held, ["asked_customer", "asked_product"], "left")
            .withColumn("customers", F.col("found") + F.coalesce("more", F.lit(0))).where("customers > 1")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "customers",
                    (F.col("customers").cast("double") * F.col("n") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift")))
