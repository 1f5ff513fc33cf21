"""Order-event derivations: exact pricing, fulfilment timestamps, catalogue attributes,
delivery events and the assembled order event."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import MONEY_TYPE

# Carriers assigned to delivery events by order id modulo 4, in this order.
CARRIERS = ["Swiftline", "Parcelo", "Kuriero", "Northpost"]


def _cents(c: Column) -> Column:
    return F.round(c, 2).cast(MONEY_TYPE)


def price(unit_price: Column, cost_price: Column, quantity: Column, discount_pct: Column) -> dict[str, Column]:
    """total = price x quantity; final = total x (1 - discount/100); profit = final - cost x quantity.

    Decimal arithmetic throughout, each step rounded half away from zero to cents before the
    next; a null input makes every value that depends on it null.
    """
    total = _cents(unit_price * quantity)
    final = _cents(total * (F.lit(Decimal(1)) - discount_pct / F.lit(Decimal(100))))
    profit = _cents(final - cost_price * quantity)
    return {"total_amount": total, "final_amount": final, "profit": profit}


def order_pricing(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Reprice each fact from its product's price and cost, its quantity and discount."""
    joined = fact.select("order_id", "product_id", "quantity", "discount_pct").join(
        products.select("product_id", "unit_price", "cost_price"), "product_id")
    priced = price(F.col("unit_price"), F.col("cost_price"), F.col("quantity"), F.col("discount_pct"))
    return joined.select("order_id", *[v.alias(k) for k, v in priced.items()])


def fulfilment(ordered_at: Column, status: Column, transit_days: Column) -> dict[str, Column]:
    """Shipped a day after ordering unless still PLACED; delivered ``transit_days`` later only
    when DELIVERED. Cancelled orders do get a shipping time."""
    shipped = F.when(~status.eqNullSafe("PLACED"), ordered_at + F.make_dt_interval(days=F.lit(1)))
    delivered = F.when(status == "DELIVERED", shipped + F.make_dt_interval(days=transit_days))
    return {"shipped_at": shipped, "delivered_at": delivered}


def fulfilment_times(fact: DataFrame) -> DataFrame:
    """Shipping and delivery timestamps derived from each fact's order time, status and transit."""
    times = fulfilment(F.col("ordered_at"), F.col("order_status"), F.col("delivery_days"))
    return fact.select("order_id", *[v.alias(k) for k, v in times.items()])


def catalogue(products: DataFrame, ratio: Decimal = Decimal("0.55")) -> DataFrame:
    """Product name from brand and item, subcategory = item, cost = price x ratio in cents."""
    return products.select(
        "product_id",
        F.concat(F.col("brand"), F.lit(" "), F.col("subcategory")).alias("product_name"),
        "subcategory",
        _cents(F.col("unit_price") * F.lit(ratio)).alias("cost_price"))


def delivery_events(fact: DataFrame, now: dt.datetime) -> DataFrame:
    """One delivery status event per fact row: id, order, status, carrier and tracking number."""
    carrier = F.element_at(F.array(*[F.lit(c) for c in CARRIERS]), (F.pmod(F.col("order_id"), F.lit(4)) + 1).cast("int"))
    tracking = F.upper(F.concat(F.lit("tr"), F.lpad(F.pmod(F.col("order_id"), F.lit(100_000_000)).cast("string"), 8, "0")))
    return fact.select(
        F.concat(F.lit("D"), F.col("order_uuid")).alias("delivery_uuid"), "order_uuid",
        F.col("order_status").alias("status"), carrier.alias("carrier"), tracking.alias("tracking_no"),
        F.lit(now).cast("timestamp_ntz").alias("updated_at"))


def order_events(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Full order events from facts: product price and cost, customer city and country, then the
    pricing and fulfilment rules. Facts without a known product or customer are left out."""
    joined = (fact.join(products.select("product_id", "product_uuid", F.col("unit_price").alias("_p"),
                                        F.col("cost_price").alias("_c")), "product_id")
              .join(customers.select("customer_id", "customer_uuid", F.col("city").alias("_city"),
                                     F.col("country").alias("_country")), "customer_id"))
    priced = price(F.col("_p"), F.col("_c"), F.col("quantity"), F.col("discount_pct"))
    times = fulfilment(F.col("ordered_at"), F.col("order_status"), F.col("delivery_days"))
    return joined.select(
        "order_uuid", "customer_uuid", "product_uuid", "quantity", F.col("_p").alias("unit_price"),
        priced["total_amount"].alias("total_amount"), "discount_pct",
        priced["final_amount"].alias("final_amount"), priced["profit"].alias("profit"),
        "order_status", "payment_method", "delivery_days", "is_returned",
        F.lit(None).cast("string").alias("region"), F.col("_city").alias("city"),
        F.col("_country").alias("country"), "ordered_at",
        times["shipped_at"].alias("shipped_at"), times["delivered_at"].alias("delivered_at"))


def pricing_audit(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Facts whose stored amounts differ from repricing with their own price and the product cost."""
    joined = fact.join(products.select("product_id", F.col("cost_price").alias("_c")), "product_id")
    expected = price(F.col("unit_price"), F.col("_c"), F.col("quantity"), F.col("discount_pct"))
    differs = (~F.col("total_amount").eqNullSafe(expected["total_amount"])
               | ~F.col("final_amount").eqNullSafe(expected["final_amount"])
               | ~F.col("profit").eqNullSafe(expected["profit"]))
    return joined.where(differs).select(
        "order_id", "final_amount", "profit", expected["final_amount"].alias("expected_final_amount"),
        expected["profit"].alias("expected_profit"))
