"""Event and warehouse schemas: field kinds, required keys, length limits and table layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Topic names on the message bus and the loader each one feeds.
CUSTOMERS_TOPIC = "ecom.customers"
PRODUCTS_TOPIC = "ecom.products"
ORDERS_TOPIC = "ecom.orders"
DELIVERIES_TOPIC = "ecom.deliveries"
TOPICS = (CUSTOMERS_TOPIC, PRODUCTS_TOPIC, ORDERS_TOPIC, DELIVERIES_TOPIC)
TOPIC_TARGETS = {
    CUSTOMERS_TOPIC: "dim_customers",
    PRODUCTS_TOPIC: "dim_products",
    ORDERS_TOPIC: "fact_orders",
    DELIVERIES_TOPIC: "discarded",
}

# The message-bus envelope as a Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Field kinds decide the JSON type a value must have and how it is typed on load.
TEXT = "text"          # JSON string
INT = "int"            # JSON whole number
MONEY = "money"        # JSON number or numeric string, stored as decimal(10,2)
PERCENT = "percent"    # JSON number or numeric string, stored as decimal(5,2)
BOOL = "bool"          # JSON boolean
TIMESTAMP = "timestamp"  # ISO-8601 text, stored zoneless
IGNORED = "ignored"    # read but never loaded (the event's own creation time)


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    required: bool
    max_len: int | None = None


@dataclass(frozen=True)
class EventSpec:
    topic: str
    uuid_field: str
    fields: tuple[Field, ...]
    conformed: bool = True

    @property
    def required(self) -> list[str]:
        return sorted(f.name for f in self.fields if f.required)

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)


CUSTOMER_EVENT = EventSpec(CUSTOMERS_TOPIC, "customer_uuid", (
    Field("customer_uuid", TEXT, True, 50),
    Field("full_name", TEXT, True, 100),
    Field("email", TEXT, True, 100),
    Field("age", INT, True),
    Field("gender", TEXT, True, 20),
    Field("membership_tier", TEXT, True, 20),
    Field("city", TEXT, True, 100),
    Field("country", TEXT, True, 100),
    Field("created_at", IGNORED, False),
))

PRODUCT_EVENT = EventSpec(PRODUCTS_TOPIC, "product_uuid", (
    Field("product_uuid", TEXT, True, 50),
    Field("product_name", TEXT, True, 200),
    Field("category", TEXT, True, 100),
    Field("subcategory", TEXT, True, 100),
    Field("brand", TEXT, True, 100),
    Field("unit_price", MONEY, True),
    Field("cost_price", MONEY, True),
    Field("created_at", IGNORED, False),
))

ORDER_EVENT = EventSpec(ORDERS_TOPIC, "order_uuid", (
    Field("order_uuid", TEXT, True, 50),
    Field("customer_uuid", TEXT, True, 50),
    Field("product_uuid", TEXT, True, 50),
    Field("quantity", INT, True),
    Field("unit_price", MONEY, True),
    Field("total_amount", MONEY, True),
    Field("discount_pct", PERCENT, True),
    Field("final_amount", MONEY, True),
    Field("profit", MONEY, True),
    Field("order_status", TEXT, True, 30),
    Field("payment_method", TEXT, True, 30),
    Field("delivery_days", INT, True),
    Field("is_returned", BOOL, True),
    Field("region", TEXT, False, 50),
    Field("city", TEXT, False, 100),
    Field("country", TEXT, False, 100),
    Field("ordered_at", TIMESTAMP, False),
    Field("shipped_at", TIMESTAMP, False),
    Field("delivered_at", TIMESTAMP, False),
))

DELIVERY_EVENT = EventSpec(DELIVERIES_TOPIC, "delivery_uuid", (
    Field("delivery_uuid", TEXT, True),
    Field("order_uuid", TEXT, True),
    Field("status", TEXT, True),
    Field("carrier", TEXT, True),
    Field("tracking_no", TEXT, True),
    Field("updated_at", TIMESTAMP, True),
), conformed=False)

EVENT_SPECS = {s.topic: s for s in (CUSTOMER_EVENT, PRODUCT_EVENT, ORDER_EVENT, DELIVERY_EVENT)}

# Decimal bounds of the warehouse columns: integer digits allowed after rounding to cents.
MONEY_TYPE = T.DecimalType(10, 2)
PERCENT_TYPE = T.DecimalType(5, 2)
SUM_TYPE = T.DecimalType(20, 2)
INT_DIGITS = {MONEY: 8, PERCENT: 3}

# Warehouse tables, as stored. The fact is partitioned by order date, the aggregate by sale date.
DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_uuid", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("membership_tier", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_uuid", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit_price", MONEY_TYPE),
    T.StructField("cost_price", MONEY_TYPE),
    T.StructField("created_at", T.TimestampNTZType()),
])

DIM_TIME = T.StructType([
    T.StructField("time_id", T.LongType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_holiday", T.BooleanType()),
])

DIM_LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])

FACT_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_uuid", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("time_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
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
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("order_date", T.DateType()),
])

AGG_DAILY_SALES = T.StructType([
    T.StructField("agg_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", SUM_TYPE),
    T.StructField("total_profit", SUM_TYPE),
    T.StructField("avg_order_value", MONEY_TYPE),
    T.StructField("cancelled_orders", T.LongType()),
    T.StructField("returned_orders", T.LongType()),
    T.StructField("computed_at", T.TimestampNTZType()),
])

REJECTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

# Valid orders whose customer or product was unknown when they arrived: the message and its typed fields.
_LOADED_AS = {TEXT: T.StringType(), INT: T.IntegerType(), BOOL: T.BooleanType(), MONEY: MONEY_TYPE,
              PERCENT: PERCENT_TYPE, TIMESTAMP: T.TimestampNTZType()}
PENDING_ORDERS = T.StructType(ENVELOPE.fields + [
    T.StructField(f.name, _LOADED_AS[f.kind]) for f in ORDER_EVENT.fields if f.kind != IGNORED])

# Refused messages that loaded after they were mended, and days whose aggregate a broken-off load left behind.
RECOVERED = T.StructType(REJECTS.fields[:3])
STALE_DAYS = T.StructType([T.StructField("sale_date", T.DateType())])

# What one load added to a day's sales, in sums that add up; ``load`` is the first order id that the load gave.
SALES_PARTS = T.StructType([T.StructField("load", T.LongType())] + AGG_DAILY_SALES.fields[1:4] + [
    T.StructField("total_orders", T.LongType()), T.StructField("priced_orders", T.LongType()),
    T.StructField("total_revenue", SUM_TYPE), T.StructField("total_profit", SUM_TYPE),
    T.StructField("cancelled_orders", T.LongType()), T.StructField("returned_orders", T.LongType())])

# Logical warehouse tables: schema, partition column, and the name of the table in a snapshot folder.
TABLES = {
    "dim_customers": (DIM_CUSTOMERS, None, "wh_customers"),
    "dim_products": (DIM_PRODUCTS, None, "wh_products"),
    "dim_time": (DIM_TIME, None, "wh_calendar"),
    "dim_locations": (DIM_LOCATIONS, None, "wh_locations"),
    "fact_orders": (FACT_ORDERS, "order_date", "wh_orders"),
    "agg_daily_sales": (AGG_DAILY_SALES, "sale_date", "wh_daily_sales"),
    "rejects": (REJECTS, "topic", None),
    "pending_orders": (PENDING_ORDERS, None, None),
    "recovered": (RECOVERED, None, None),
    "stale_days": (STALE_DAYS, None, None),
    "sales_parts": (SALES_PARTS, None, None),
}

# Topic dumps in a snapshot folder.
TOPIC_TABLES = {
    CUSTOMERS_TOPIC: "topic_customers",
    PRODUCTS_TOPIC: "topic_products",
    ORDERS_TOPIC: "topic_orders",
    DELIVERIES_TOPIC: "topic_deliveries",
}
