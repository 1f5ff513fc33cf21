"""Surrogate keys: dense, increasing ids in natural-key order above the current maximum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize


def max_id(existing: DataFrame, id_col: str) -> int:
    """The largest id of a table, 0 when it is empty (a single scalar reaches the driver)."""
    value = existing.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_keys(df: DataFrame, id_col: str, order_by: list[str | Column], start: int,
                partitions: int | None = None) -> DataFrame:
    """Give each row ``id_col = start + r``, r its 1-based position in ``order_by`` order.

    Rows are range-partitioned on the ordering and sorted within each partition, then each row's
    partition and position are written once so they cannot change between the two passes. One pass counts rows per
    partition (one number per partition reaches the driver); the second adds each partition's
    offset to the row's position inside it. The partition and position are stored with each row,
    so the written layout can be read back in any split. No step puts all rows in one task, and
    the ids do not depend on how the input was split. Ties in ``order_by`` should not occur (use a natural key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(n, *[c.asc_nulls_first() for c in cols])
              .sortWithinPartitions(*[c.asc_nulls_first() for c in cols])
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)))
    ranged = materialize(ranged, "keys")
    counts = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = {}, start
    for pid, cnt in counts:
        offsets[pid] = running
        running += cnt
    if not offsets:
        return ranged.drop("_pid", "_pos").withColumn(id_col, F.lit(None).cast("long"))
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off).cast("long"))])
    return (ranged.withColumn(id_col, offset_map[F.col("_pid")] + F.col("_pos") + F.lit(1))
            .drop("_pid", "_pos"))


def smaller_count(df: DataFrame, value_col: str, out_col: str, descending: bool = False,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: how many rows have a strictly smaller ``value_col`` (strictly larger when
    ``descending``); equal values get equal counts, as with ``rank() - 1``. Nulls count as smallest.

    A distributed rank over the value histogram: rows fold to one row per distinct value first
    (so a value held by a third of all rows is one row), the histogram is range-partitioned and
    each partition sums the counts before each value, the totals of earlier partitions (one
    number per partition reaches the driver) are added on, and the result joins back by value.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_first()
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = materialize(hist.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id()), "rank")
    totals = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.sum("_cnt").alias("n")).collect())
    offsets, running = {}, 0
    for pid, cnt in totals:
        offsets[pid] = running
        running += cnt
    if not offsets:
        return df.withColumn(out_col, F.lit(None).cast("long"))
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off).cast("long"))])
    before = F.coalesce(F.sum("_cnt").over(Window.partitionBy("_pid").orderBy(order)
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = ranged.select(F.col(value_col).alias("_v"), (offset_map[F.col("_pid")] + before).cast("long").alias(out_col))
    return df.join(ranks, df[value_col].eqNullSafe(ranks["_v"])).drop("_v")
