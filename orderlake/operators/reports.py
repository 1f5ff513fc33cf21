"""Sales reports over the star schema: daily aggregate, revenue summaries and dashboard sheets.

Order KPIs everywhere follow one rule set: revenue and profit include cancelled and returned
orders, a fact stored twice counts twice, averages are sum / count of non-null amounts rounded
half away from zero, ``cancelled`` means the status is exactly 'CANCELLED' and ``returned`` means
``is_returned`` is true (null is no). Where a report groups facts by a dimension attribute, facts
are first folded per dimension id (map-side partial aggregation) and only then joined, so a hot
customer or product is reduced to one row before any join or shuffle by attribute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import count_where, exact_mean, money_sum, safe_ratio
from ..schemas import SUM_TYPE

CANCELLED = "CANCELLED"
DELIVERED = "DELIVERED"


def _partials() -> list[Column]:
    """Additive per-group pieces from which every order KPI can be finished."""
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum("final_amount").alias("_rev"),
        F.sum("profit").alias("_prof"),
        F.count("final_amount").alias("_n_amt"),
        count_where(F.col("order_status") == CANCELLED).alias("_canc"),
        count_where(F.col("is_returned")).alias("_ret"),
    ]


def _avg(total: Column, n: Column, scale: int = 2, precision: int = 10) -> Column:
    return exact_mean(total, n, scale, precision)


def _finish(cancelled: str = "cancelled", returned: str = "returned", scale: int = 2, precision: int = 10) -> list[Column]:
    """Order KPIs from summed partials."""
    rev = F.sum("_rev")
    return [
        F.sum("_n").cast("long").alias("total_orders"),
        rev.cast(SUM_TYPE).alias("total_revenue"),
        F.sum("_prof").cast(SUM_TYPE).alias("total_profit"),
        _avg(rev, F.sum("_n_amt"), scale, precision).alias("avg_order_value"),
        F.sum("_canc").cast("long").alias(cancelled),
        F.sum("_ret").cast("long").alias(returned),
    ]


def order_kpis(cancelled: str = "cancelled", returned: str = "returned") -> list[Column]:
    """KPIs computed straight from fact rows (one aggregation)."""
    return [
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("final_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        _avg(F.sum("final_amount"), F.count("final_amount")).alias("avg_order_value"),
        count_where(F.col("order_status") == CANCELLED).alias(cancelled),
        count_where(F.col("is_returned")).alias(returned),
    ]


def by_revenue(df: DataFrame, *keys: str) -> DataFrame:
    """Largest revenue first, a null revenue before all others, then the group keys ascending."""
    return df.orderBy(F.desc_nulls_first("total_revenue"), *[F.asc_nulls_first(k) for k in keys])


def _per(fact: DataFrame, id_col: str) -> DataFrame:
    return fact.groupBy(id_col).agg(*_partials())


# -- Daily aggregate ------------------------------------------------------------------------

def star(fact: DataFrame, calendar: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Facts with sale date, category and region; facts missing any dimension drop out.

    No join carries a broadcast hint: the planner broadcasts a dimension only while its measured
    size is under the broadcast threshold (the calendar always is) and shuffles it beyond that.
    """
    cal = calendar.select("time_id", F.col("full_date").alias("sale_date"))
    return (fact.join(cal, "time_id")
            .join(products.select("product_id", "category"), "product_id")
            .join(locations.select("location_id", "region"), "location_id"))


def daily_sales(fact: DataFrame, calendar: DataFrame, products: DataFrame, locations: DataFrame,
                from_date: dt.date | None = None, to_date: dt.date | None = None) -> DataFrame:
    """Orders, revenue, profit, average, cancelled and returned per (sale_date, category, region).

    The aggregate is partial on the map side right after the joins. Location ids are close to
    unique per order, so folding facts per id before the join would add a full shuffle without
    shrinking them; a join that is not broadcast is split by adaptive skew handling instead.

    An optional inclusive date range restricts the calendar before the join (and the fact by its
    own order date, which prunes partitions of a date-partitioned fact).
    """
    if from_date is not None or to_date is not None:
        lo, hi = from_date or dt.date.min, to_date or dt.date.max
        calendar = calendar.where(F.col("full_date").between(F.lit(lo), F.lit(hi)))
        fact = fact.where(F.col("order_date").between(F.lit(lo), F.lit(hi)) | F.col("order_date").isNull())
    return (star(fact, calendar, products, locations)
            .groupBy("sale_date", "category", "region")
            .agg(*order_kpis("cancelled_orders", "returned_orders")))


# -- Whole-history reports ------------------------------------------------------------------

def revenue_summary(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, revenue, profit and average per category, largest revenue first."""
    per_product = _per(fact, "product_id").join(products.select("product_id", "category"), "product_id")
    out = per_product.groupBy("category").agg(*_finish()).drop("cancelled", "returned")
    return by_revenue(out, "category")


def health_report(fact: DataFrame) -> DataFrame:
    """One row over the whole fact: orders, revenue, average, delivered, cancelled, returned."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("final_amount").alias("total_revenue"),
        _avg(F.sum("final_amount"), F.count("final_amount")).alias("avg_order_value"),
        count_where(F.col("order_status") == DELIVERED).alias("delivered"),
        count_where(F.col("order_status") == CANCELLED).alias("cancelled"),
        count_where(F.col("is_returned")).alias("returned"),
    )


def revenue_by_category_brand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per (category, brand): KPIs with a 16-place average, largest revenue first."""
    per_product = _per(fact, "product_id").join(products.select("product_id", "category", "brand"), "product_id")
    out = per_product.groupBy("category", "brand").agg(*_finish(scale=16, precision=30))
    return by_revenue(out, "category", "brand")


def customer_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ordering customer: name, tier, country and order KPIs."""
    per_customer = _per(fact, "customer_id")
    dims = customers.select("customer_id", "customer_uuid", "full_name", "membership_tier", "country")
    return (per_customer.join(dims, "customer_id")
            .groupBy("customer_id", "customer_uuid", "full_name", "membership_tier", "country")
            .agg(*_finish()))


def tier_segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per membership tier: ordering customers and order KPIs."""
    per_customer = _per(fact, "customer_id").join(customers.select("customer_id", "membership_tier"), "customer_id")
    return (per_customer.groupBy("membership_tier")
            .agg(F.count(F.lit(1)).alias("customers"), *_finish()))


def regional_performance(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Per sales region: order KPIs and mean promised delivery days."""
    partials = _partials() + [F.sum("delivery_days").alias("_dd"), F.count("delivery_days").alias("_ndd")]
    per_location = fact.groupBy("location_id").agg(*partials)
    joined = per_location.join(locations.select("location_id", "region"), "location_id")
    return (joined.groupBy("region")
            .agg(*_finish(), (F.sum("_dd").cast("double") / F.sum("_ndd")).alias("avg_delivery_days")))


def status_breakdown(fact: DataFrame) -> DataFrame:
    """Orders, revenue and share of all facts per stored order status."""
    per_status = fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"),
                                                   money_sum("final_amount").alias("revenue"))
    return with_share(per_status, "orders", [])


def revenue_by_dimension(fact: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders, revenue and profit by order country, by brand and by category, labelled.

    Facts are folded per country, brand and category right after the joins: folding them per location
    id before would shuffle them all, as these ids are close to unique per order.
    """
    partial = [F.count(F.lit(1)).alias("_n"), F.sum("final_amount").alias("_rev"), F.sum("profit").alias("_prof")]
    enriched = (fact.join(products.select("product_id", "brand", "category"), "product_id", "left")
                .join(locations.select("location_id", "country"), "location_id", "left")
                .groupBy("country", "brand", "category").agg(*partial))
    stacked = enriched.select(
        F.explode(F.array(
            F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")),
            F.struct(F.lit("brand").alias("dimension"), F.col("brand").alias("value")),
            F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        )).alias("d"), "_n", "_rev", "_prof")
    return (stacked.groupBy("d.dimension", "d.value")
            .agg(F.sum("_n").cast("long").alias("total_orders"),
                 F.sum("_rev").cast(SUM_TYPE).alias("total_revenue"),
                 F.sum("_prof").cast(SUM_TYPE).alias("total_profit")))


def category_region_rollup(fact: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue and orders per (category, region), per category, and in total, with a level."""
    partial = [F.count(F.lit(1)).alias("_n"), F.sum("final_amount").alias("_rev"), F.sum("profit").alias("_prof")]
    joined = (fact.join(products.select("product_id", "category"), "product_id")
              .join(locations.select("location_id", "region"), "location_id")
              .groupBy("category", "region").agg(*partial))
    rolled = (joined.rollup("category", "region")
              .agg(F.grouping_id().alias("_gid"),
                   F.sum("_n").cast("long").alias("orders"),
                   F.sum("_rev").cast(SUM_TYPE).alias("revenue"),
                   F.sum("_prof").cast(SUM_TYPE).alias("profit")))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "category", "region", "orders", "revenue", "profit")


def weekday_pattern(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders and revenue per weekday, with the mean revenue per active day of that weekday."""
    per_day = fact.groupBy("time_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("final_amount").alias("_rev"))
    cal = calendar.select("time_id", "full_date", "day_of_week", "day_name", "is_weekend")
    joined = per_day.join(cal, "time_id")
    per_date = joined.groupBy("full_date", "day_of_week", "day_name", "is_weekend").agg(
        F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev"))
    return (per_date.groupBy("day_of_week")
            .agg(F.first("day_name").alias("day_name"), F.first("is_weekend").alias("is_weekend"),
                 F.sum("_n").cast("long").alias("orders"), F.sum("_rev").cast(SUM_TYPE).alias("revenue"),
                 F.count(F.lit(1)).alias("_days"))
            .withColumn("avg_daily_revenue", F.col("revenue").cast("double") / F.col("_days"))
            .drop("_days"))


def orders_full(fact: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame,
                locations: DataFrame) -> DataFrame:
    """Every fact row with its customer, product, calendar and location attributes (left joins)."""
    c = customers.select("customer_id", "customer_uuid", "full_name", "membership_tier",
                         F.col("city").alias("customer_city"), F.col("country").alias("customer_country"))
    p = products.select("product_id", F.col("product_uuid"), "product_name", "category", "subcategory", "brand")
    t = calendar.select("time_id", "full_date", "year", "month", "week", "day_name")
    loc = locations.select("location_id", "region", F.col("city").alias("location_city"),
                           F.col("country").alias("location_country"))
    fact_cols = fact.columns
    out = (fact.join(c, "customer_id", "left").join(p, "product_id", "left")
           .join(t, "time_id", "left").join(loc, "location_id", "left"))
    extra = ["customer_uuid", "full_name", "membership_tier", "customer_city", "customer_country",
             "product_uuid", "product_name", "category", "subcategory", "brand",
             "full_date", "year", "month", "week", "day_name", "region", "location_city", "location_country"]
    return out.select(*fact_cols, *extra)


def discount_summary(fact: DataFrame) -> DataFrame:
    """Orders, revenue, profit, average and margin per stored discount level."""
    out = fact.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("final_amount").alias("revenue"),
        money_sum("profit").alias("profit"),
        _avg(F.sum("final_amount"), F.count("final_amount")).alias("avg_order_value"))
    return out.withColumn("margin", safe_ratio(F.col("profit"), F.col("revenue")))


def return_cancel_rates(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, returns, cancellations and their rates per (category, brand)."""
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), count_where(F.col("is_returned")).alias("_ret"),
        count_where(F.col("order_status") == CANCELLED).alias("_canc"))
    joined = per_product.join(products.select("product_id", "category", "brand"), "product_id")
    out = joined.groupBy("category", "brand").agg(
        F.sum("_n").cast("long").alias("orders"), F.sum("_ret").cast("long").alias("returned"),
        F.sum("_canc").cast("long").alias("cancelled"))
    return (out.withColumn("return_rate", F.col("returned") / F.col("orders"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("orders")))


def with_share(df: DataFrame, count_col: str, within: list[str], share_col: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over rows sharing ``within`` (all rows when empty).

    The totals are a separate aggregate joined back on the grouping keys; the grand total is a
    single row, broadcast on a constant key, so no window runs in one partition.
    """
    totals = df.groupBy(*within).agg(F.sum(count_col).alias("_total"))
    if not within:
        joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k").drop("_k")
    else:
        joined = df.join(totals, [df[c].eqNullSafe(totals[c]) for c in within]).drop(*[totals[c] for c in within])
    return joined.withColumn(share_col, F.col(count_col) / F.col("_total")).drop("_total")
