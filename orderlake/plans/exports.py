"""Extracts for BI tools and event publishing: CSV round trip, dataset bundle, JSON events.

Every dataset is written by the executors (one distributed write per dataset), never gathered
on the driver; row counts come from an ``Observation`` attached to the write itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import reports
from ..schemas import MONEY_TYPE, ORDERS_TOPIC, PERCENT_TYPE
from ..session import new_work_dir
from ..sources.topics import ENVELOPE_COLUMNS
from ..sources.warehouse import Warehouse

# The category-and-brand extract as written to CSV.
CATEGORY_BRAND_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(20, 2)),
    T.StructField("total_profit", T.DecimalType(20, 2)),
    T.StructField("avg_order_value", T.DecimalType(30, 16)),
    T.StructField("cancelled", T.LongType()),
    T.StructField("returned", T.LongType()),
])

# Text survives unchanged: blanks at its ends, quotes (doubled), backslashes and line breaks.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "nullValue": "", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# What the reader gives for empty text, apart from null: no text holds it.
EMPTY = "\ufdd0"
# A file with line breaks in its text is read by one task.
MAX_RECORDS_PER_FILE = 1_000_000


def write_extract(df: DataFrame, path: str, fmt: str = "csv") -> int:
    """Write a dataset (CSV with a header, or Parquet) and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, emptyValue='""', maxRecordsPerFile=MAX_RECORDS_PER_FILE).csv(path)
    else:
        writer.parquet(path)
    return int(obs.get["rows"])


def read_extract(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "csv") -> DataFrame:
    """Read a dataset written by :func:`write_extract`; an explicit schema is preferred for CSV,
    otherwise types are inferred."""
    if fmt != "csv":
        return spark.read.parquet(path)
    reader = spark.read.options(**CSV_OPTIONS, emptyValue=EMPTY)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    rows = reader.csv(path)
    return rows.withColumns({f.name: F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name))
                             for f in rows.schema if isinstance(f.dataType, T.StringType)})


def csv_extract_roundtrip(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the category-and-brand extract as CSV with a header and read it back unchanged."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    extract = reports.revenue_by_category_brand(wh.table("fact_orders"), wh.table("dim_products"))
    path = f"{out_dir or new_work_dir(spark, 'csv_extract')}/revenue_by_category_brand"
    write_extract(extract, path)
    back = read_extract(spark, path, CATEGORY_BRAND_SCHEMA)
    return reports.by_revenue(back, "category", "brand")


def dashboard_datasets(wh: Warehouse) -> dict[str, DataFrame]:
    """The four datasets a dashboard reads, by sheet name."""
    fact = wh.table("fact_orders")
    return {
        "Orders": reports.orders_full(fact, wh.table("dim_customers"), wh.table("dim_products"),
                                      wh.table("dim_time"), wh.table("dim_locations")),
        "Daily_Sales": wh.table("agg_daily_sales"),
        "Revenue_Category": reports.revenue_by_category_brand(fact, wh.table("dim_products")),
        "Customers": reports.customer_summary(fact, wh.table("dim_customers")),
    }


def export_bundle(spark: SparkSession, datasets: dict[str, DataFrame], path: str, fmt: str = "csv") -> DataFrame:
    """Write each dataset under ``path/<name>`` and return the manifest (dataset, rows)."""
    rows = [(name, write_extract(df, f"{path}/{name}", fmt)) for name, df in datasets.items()]
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def bi_export_manifest(spark: SparkSession, source_dir: str, out_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write the four dashboard datasets with headers; returns their row counts."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    return export_bundle(spark, dashboard_datasets(wh), out_dir or new_work_dir(spark, "bi_export"), fmt)


# -- Order events as JSON -------------------------------------------------------------------

ORDER_EVENT_FIELDS = T.StructType([
    T.StructField("order_uuid", T.StringType()),
    T.StructField("customer_uuid", T.StringType()),
    T.StructField("product_uuid", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY_TYPE),
    T.StructField("total_amount", MONEY_TYPE),
    T.StructField("discount_pct", PERCENT_TYPE),
    T.StructField("final_amount", MONEY_TYPE),
    T.StructField("profit", MONEY_TYPE),
    T.StructField("order_status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("delivery_days", T.IntegerType()),
    T.StructField("is_returned", T.BooleanType()),
    T.StructField("ordered_at", T.TimestampNTZType()),
    T.StructField("shipped_at", T.TimestampNTZType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def order_payloads(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows as order events: the fields typed as on the wire, UUIDs looked up by id."""
    c = customers.select("customer_id", "customer_uuid").dropDuplicates(["customer_id"])
    p = products.select("product_id", "product_uuid").dropDuplicates(["product_id"])
    joined = fact.join(c, "customer_id", "left").join(p, "product_id", "left")
    return joined.select("order_id", F.struct(*[F.col(f.name) for f in ORDER_EVENT_FIELDS.fields]).alias("event"))


def encode_events(events: DataFrame, key_col: str = "order_uuid", topic: str = ORDERS_TOPIC) -> DataFrame:
    """Keyed JSON messages: key = UTF-8 of the event's UUID, value = the event as a JSON object
    with every field present (nulls as JSON null) and six-digit zoneless timestamps."""
    return events.select(
        "*", F.col(f"event.{key_col}").cast("binary").alias("key"),
        F.to_json("event", JSON_OPTIONS).cast("binary").alias("value"), F.lit(topic).alias("topic"))


def decode_order_events(messages: DataFrame) -> DataFrame:
    """Typed order events back from JSON message values."""
    return messages.withColumn("decoded", F.from_json(F.col("value").cast("string"), ORDER_EVENT_FIELDS, JSON_OPTIONS))


def encode_events_roundtrip(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the fact as keyed JSON order events into a folder, read them back, and check that
    every message decodes to the same typed values."""
    wh = Warehouse(spark, snapshot_dir=source_dir)
    events = order_payloads(wh.table("fact_orders"), wh.table("dim_customers"), wh.table("dim_products"))
    messages = encode_events(events)
    path = f"{out_dir or new_work_dir(spark, 'order_events')}/{ORDERS_TOPIC}"
    envelope = messages.select(
        "key", "value", "topic", F.pmod(F.xxhash64("key"), F.lit(6)).cast("int").alias("partition"),
        F.col("order_id").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    envelope.select(*ENVELOPE_COLUMNS).write.mode("errorifexists").parquet(path)
    back = decode_order_events(spark.read.parquet(path))
    original = events.select(F.col("order_id").alias("offset"), F.col("event").alias("_original"))
    checked = back.join(original, "offset")
    return checked.select(F.col("offset").alias("order_id"), "key", "value",
                          F.coalesce(F.col("decoded").eqNullSafe(F.col("_original")), F.lit(False)).alias("roundtrip_equal"))
