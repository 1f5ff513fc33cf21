"""Customer identity resolution: connected components of records that share identifying text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def normalise(col: Column) -> Column:
    """Trim Unicode white space at both ends and lower-case (no accent folding)."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def link_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, link key) pairs: one key per normalised email, one per normalised name + city.

    Records sharing a key are linked; a key is a hub rather than a list of pairs, so a key held
    by many records costs one row per record, never one per pair.
    """
    email = normalise(F.col("email"))
    name, city = normalise(F.col("full_name")), normalise(F.col("city"))
    by_email = customers.where(email.isNotNull()).select("customer_id", F.concat(F.lit("e\u0000"), email).alias("link"))
    by_name = customers.where(name.isNotNull() & city.isNotNull()).select(
        "customer_id", F.concat(F.lit("n\u0000"), name, F.lit("\u0000"), city).alias("link"))
    return by_email.unionByName(by_name).distinct()


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Per customer record: the smallest customer id of its connected component and its size.

    Min-label propagation over the record-key graph: each round, every key takes the smallest
    label among its records and every record the smallest label among its keys. Each round's
    labels are written to the shared checkpoint folder, so lineage stays short; it stops when no
    label changes (one number reaches the driver per round). Labels only decrease, so this ends
    after at most as many rounds as the longest shortest path in a component.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    edges = materialize(link_keys(customers), "identity-edges")
    labels = materialize(ids.withColumn("label", F.col("customer_id")), "identity-labels")
    while True:
        key_label = edges.join(labels, "customer_id").groupBy("link").agg(F.min("label").alias("key_label"))
        best = edges.join(key_label, "link").groupBy("customer_id").agg(F.min("key_label").alias("via_key"))
        updated = (labels.join(best, "customer_id", "left")
                   .select("customer_id", F.least("label", F.coalesce("via_key", "label")).alias("label"),
                           (F.col("via_key") < F.col("label")).alias("_changed")))
        updated = materialize(updated, "identity-labels")
        changed = updated.where("_changed").count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")
