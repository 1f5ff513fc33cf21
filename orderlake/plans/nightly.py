"""The nightly job and its parts: quality gate, daily aggregate refresh and backfill, reports.

The daily aggregate is a Parquet table partitioned by ``sale_date``. A refresh replaces exactly
one date partition with a static ``INSERT OVERWRITE ... PARTITION`` (so a day that now has no
facts ends empty, and other days are untouched); a backfill replaces the partitions of a date
range the same way. Reruns give the same measures.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality, reports
from ..operators.keys import assign_keys, max_id
from ..schemas import TABLES, TOPIC_TABLES
from ..sources.warehouse import Warehouse
from ..session import session_conf
from .ingest import open_warehouse, run_time

log = logging.getLogger(__name__)

AGG_COLUMNS = [f.name for f in TABLES["agg_daily_sales"][0].fields]


class QualityGateFailed(RuntimeError):
    """The nightly gate failed; nothing was written."""

    def __init__(self, check: str):
        super().__init__(f"data quality gate failed: {check}")
        self.check = check


def fresh_daily_sales(wh: Warehouse, days: list[dt.date]) -> DataFrame:
    """The daily aggregate computed from the warehouse for the given days only.

    The calendar key decides which day a fact counts for. Loaded facts are partitioned by order
    date, which agrees with it where it is known, so other dates' partitions aren't read.
    """
    day_values = [F.lit(d) for d in days]
    calendar = wh.table("dim_time").where(F.col("full_date").isin(*day_values))
    given, loaded = wh.snapshot("fact_orders"), wh.appended("fact_orders")
    if loaded is None:
        fact = wh.table("fact_orders")
    else:
        fact = loaded.where(F.col("order_date").isin(*day_values) | F.col("order_date").isNull())
        fact = fact if given is None else given.unionByName(fact)
    return reports.daily_sales(fact, calendar, wh.table("dim_products"), wh.table("dim_locations"))


def _fresh_rows(wh: Warehouse, days: list[dt.date], next_id: int, now: dt.datetime) -> DataFrame:
    fresh = fresh_daily_sales(wh, days)
    keyed = assign_keys(fresh, "agg_id", ["sale_date", "category", "region"], next_id)
    return keyed.withColumn("computed_at", F.lit(now).cast("timestamp_ntz"))


def _empty_select() -> str:
    """A typed, empty SELECT of the aggregate's non-partition columns (reads no table)."""
    types = {f.name: f.dataType.simpleString() for f in TABLES["agg_daily_sales"][0].fields}
    cols = ", ".join(f"CAST(NULL AS {types[c]}) AS {c}" for c in AGG_COLUMNS if c != "sale_date")
    return f"SELECT {cols} WHERE 1 = 0"


def date_range(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of [start, end] in a ``sale_date`` column."""
    days = max((end - start).days + 1, 0)
    return spark.range(0, days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("sale_date"))


def refresh_dates(wh: Warehouse, dates: DataFrame, now: dt.datetime) -> str:
    """Replace the stored aggregate for every date in ``dates`` (a ``sale_date`` column).

    Dates with fresh rows are overwritten partition by partition (dynamic overwrite limited to
    those partitions); stored dates in the set that now have no facts are emptied with a static
    overwrite. The set of days is small (bounded by the calendar), so it is collected and used
    as an ``IN`` filter: a date-partitioned fact is pruned to the refreshed days' partitions.
    Returns the catalog name of the aggregate table.
    """
    spark = wh.spark
    table = wh.ensure_aggregate()
    current = spark.table(table)
    days = sorted(r["sale_date"] for r in dates.select("sale_date").where(F.col("sale_date").isNotNull())
                  .distinct().collect())
    if not days:
        return table
    fresh = _fresh_rows(wh, days, max_id(current, "agg_id"), now)
    stored_days = current.where(F.col("sale_date").isin(*[F.lit(d) for d in days])).select("sale_date").distinct()
    emptied = [r["sale_date"] for r in stored_days.join(fresh.select("sale_date"), "sale_date", "left_anti")
               .distinct().collect()]
    ordered = fresh.select(*[c for c in AGG_COLUMNS if c != "sale_date"], "sale_date")
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        ordered.write.insertInto(table, overwrite=True)
    for day in emptied:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (sale_date = DATE'{day.isoformat()}') {_empty_select()}")
    rows = spark.table(table).count()
    log.info("daily aggregate refreshed; table now holds %d rows", rows)
    return table


def refresh_days(wh: Warehouse, start: dt.date, end: dt.date, now: dt.datetime) -> str:
    """Replace the stored aggregate for every day of [start, end]."""
    return refresh_dates(wh, date_range(wh.spark, start, end), now)


def _aggregate(wh: Warehouse, table: str) -> DataFrame:
    return wh.spark.table(table).select(*AGG_COLUMNS)


def daily_sales_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                        sale_date: dt.date | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Replace one day of the stored aggregate (default: the day before today) and return the table."""
    now = run_time(now)
    day = sale_date or (now.date() - dt.timedelta(days=1))
    wh = open_warehouse(spark, source_dir, warehouse_root, "daily_sales_refresh")
    return _aggregate(wh, refresh_days(wh, day, day, now))


def daily_sales_backfill(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                         from_date: dt.date | None = None, to_date: dt.date | None = None,
                         now: dt.datetime | None = None) -> DataFrame:
    """Recompute the stored aggregate for an inclusive range of days and return the table."""
    now = run_time(now)
    end = to_date or (now.date() - dt.timedelta(days=1))
    start = from_date or end
    wh = open_warehouse(spark, source_dir, warehouse_root, "daily_sales_backfill")
    return _aggregate(wh, refresh_days(wh, start, end, now))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three gate checks over the whole fact, with the first failure marked."""
    return quality.quality_gate(Warehouse(spark, snapshot_dir=source_dir).table("fact_orders"))


def run_nightly(wh: Warehouse, run_date: dt.date, now: dt.datetime) -> DataFrame:
    """Gate, then refresh yesterday's aggregate and write the revenue summary and health report.

    A failed gate raises :class:`QualityGateFailed` before anything is written.
    """
    spark = wh.spark
    gate = quality.quality_gate(wh.table("fact_orders"))
    gate_rows = gate.collect()
    failed = quality.first_failure(gate_rows)
    if failed:
        raise QualityGateFailed(failed)
    day = run_date - dt.timedelta(days=1)
    refresh_days(wh, day, day, now)
    fact = wh.table("fact_orders")
    stamp = run_date.isoformat()
    reports.revenue_summary(fact, wh.table("dim_products")).write.mode("overwrite").parquet(
        f"{wh.path('reports')}/revenue_summary/run_date={stamp}")
    reports.health_report(fact).write.mode("overwrite").parquet(
        f"{wh.path('reports')}/order_health/run_date={stamp}")
    return spark.createDataFrame(gate_rows, gate.schema)


def nightly_batch(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                  run_date: dt.date | None = None, now: dt.datetime | None = None) -> DataFrame:
    """The nightly job for ``run_date`` (default today); returns the gate rows."""
    now = run_time(now)
    wh = open_warehouse(spark, source_dir, warehouse_root, "nightly_batch")
    return run_nightly(wh, run_date or now.date(), now)


def stale_daily_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored aggregate rows against a fresh computation of the same days, with a status."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    stored = wh.table("agg_daily_sales")
    days = stored.select("sale_date").distinct()
    fresh = reports.daily_sales(wh.table("fact_orders"), wh.table("dim_time").join(
        days.withColumnRenamed("sale_date", "full_date"), "full_date", "left_semi"),
        wh.table("dim_products"), wh.table("dim_locations"))
    s = stored.select("sale_date", "category", "region", F.col("total_orders").alias("stored_orders"),
                      F.col("total_revenue").alias("stored_revenue"), F.lit(True).alias("_s"))
    a = fresh.select(F.col("sale_date").alias("_d"), F.col("category").alias("_c"), F.col("region").alias("_r"),
                     F.col("total_orders").alias("actual_orders"), F.col("total_revenue").alias("actual_revenue"),
                     F.lit(True).alias("_a"))
    cond = (s["sale_date"].eqNullSafe(a["_d"]) & s["category"].eqNullSafe(a["_c"]) & s["region"].eqNullSafe(a["_r"]))
    j = s.join(a, cond, "full")
    status = (F.when(F.col("_s").isNull(), "missing").when(F.col("_a").isNull(), "extra")
              .when(F.col("stored_orders").eqNullSafe(F.col("actual_orders"))
                    & F.col("stored_revenue").eqNullSafe(F.col("actual_revenue")), "match")
              .otherwise("differs"))
    return j.select(F.when(F.col("_s").isNotNull(), F.col("sale_date")).otherwise(F.col("_d")).alias("sale_date"),
                    F.when(F.col("_s").isNotNull(), F.col("category")).otherwise(F.col("_c")).alias("category"),
                    F.when(F.col("_s").isNotNull(), F.col("region")).otherwise(F.col("_r")).alias("region"),
                    "stored_orders", "actual_orders", "stored_revenue", "actual_revenue", status.alias("status"))


def integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate keys and dangling foreign keys of the warehouse snapshot."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    names = {k: v[2] for k, v in TABLES.items() if v[2]}
    return quality.integrity_report(wh.table("dim_customers"), wh.table("dim_products"), wh.table("dim_time"),
                                    wh.table("dim_locations"), wh.table("fact_orders"), names)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every topic dump and warehouse table in the folder."""
    names = list(TOPIC_TABLES.values()) + [v[2] for k, v in TABLES.items() if v[2]]
    return quality.row_counts({n: spark.read.parquet(f"{source_dir}/{n}.parquet") for n in names})
