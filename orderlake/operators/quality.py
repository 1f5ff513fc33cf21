"""Data-quality gate over the fact and key-integrity audit of the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gate checks in precedence order: the first failing one names the failure.
GATE_CHECKS = ["null_order_uuid", "negative_final_amount", "non_empty"]


def quality_gate(fact: DataFrame) -> DataFrame:
    """Three rows (check, observed, passed, first_failure), computed in one scan of the fact."""
    counts = fact.agg(
        F.count_if(F.col("order_uuid").isNull()).alias("c0"),
        F.count_if(F.col("final_amount") < 0).alias("c1"),
        F.count(F.lit(1)).alias("c2"))
    passed = counts.select("*", (F.col("c0") == 0).alias("p0"), (F.col("c1") == 0).alias("p1"),
                           (F.col("c2") > 0).alias("p2"))
    first = passed.select("*", (~F.col("p0")).alias("f0"), (F.col("p0") & ~F.col("p1")).alias("f1"),
                          (F.col("p0") & F.col("p1") & ~F.col("p2")).alias("f2"))
    rows = ", ".join(f"'{name}', c{i}, p{i}, f{i}" for i, name in enumerate(GATE_CHECKS))
    return first.selectExpr(f"stack(3, {rows}) AS (check, observed, passed, first_failure)")


def first_failure(gate_rows) -> str | None:
    """Name of the first failing check among collected gate rows, or None when all pass."""
    for row in gate_rows:
        if row["first_failure"]:
            return row["check"]
    return None


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit("duplicate_key").alias("check"), F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"), "rows"))


def _dangling(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str, table: str) -> DataFrame:
    per_value = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    missing = per_value.join(dim.select(F.col(dim_key).alias(fk)).distinct(), fk, "left_anti")
    return missing.select(F.lit("dangling_fk").alias("check"), F.lit(table).alias("table_name"),
                          F.lit(fk).alias("column_name"), F.col(fk).cast("string").alias("value"), "rows")


def integrity_report(customers: DataFrame, products: DataFrame, calendar: DataFrame,
                     locations: DataFrame, fact: DataFrame, names: dict[str, str]) -> DataFrame:
    """One row per duplicate key value and per dangling non-null foreign key value of the fact.

    Every check folds its column to one row per value before any join, so a hot value costs one
    row; the dimension side of each dangling check is its distinct ids.
    """
    parts = [
        _duplicates(customers, names["dim_customers"], "customer_id"),
        _duplicates(customers, names["dim_customers"], "customer_uuid"),
        _duplicates(products, names["dim_products"], "product_id"),
        _duplicates(products, names["dim_products"], "product_uuid"),
        _duplicates(calendar, names["dim_time"], "time_id"),
        _duplicates(calendar, names["dim_time"], "full_date"),
        _duplicates(locations, names["dim_locations"], "location_id"),
        _duplicates(fact, names["fact_orders"], "order_id"),
        _duplicates(fact, names["fact_orders"], "order_uuid"),
        _dangling(fact, "customer_id", customers, "customer_id", names["fact_orders"]),
        _dangling(fact, "product_id", products, "product_id", names["fact_orders"]),
        _dangling(fact, "time_id", calendar, "time_id", names["fact_orders"]),
        _dangling(fact, "location_id", locations, "location_id", names["fact_orders"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table (duplicates and rows with nulls included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
