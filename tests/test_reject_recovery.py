"""Refused messages that load once mended: made-up messages, and whole tables against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderlake.plans.ingest import ingest, refused
from orderlake.plans.recovery import recover, reject_recovery
from orderlake.schemas import CUSTOMER_EVENT, ENVELOPE, EVENT_SPECS, INT, ORDER_EVENT, PRODUCT_EVENT
from orderlake.sources.topics import read_topic_dumps
from orderlake.sources.warehouse import Warehouse

from .conftest import data_dir
from .test_events import expected_reason

NOW = dt.datetime(2026, 6, 1, 12, 0)


def customer(offset, uuid, age):
    # Made up for the test.
    return _message("ecom.customers", offset, {"customer_uuid": uuid, "full_name": "A", "email": "a@b", "age": age, "gender": "F",
                                               "membership_tier": "GOLD", "city": "X", "country": "Y"})


def product(offset, uuid):
    return _message("ecom.products", offset, {"product_uuid": uuid, "product_name": "A", "category": "B", "subcategory": "C",
                                              "brand": "D", "unit_price": 5, "cost_price": 2})


def order(offset, uuid, who, quantity=1, days=3):
    return _message("ecom.orders", offset, {
        "order_uuid": uuid, "customer_uuid": who, "product_uuid": "p", "quantity": quantity, "unit_price": 5, "total_amount": 5,
        "discount_pct": 0, "final_amount": 5, "profit": 1, "order_status": "PLACED", "payment_method": "CARD", "delivery_days": days,
        "is_returned": False, "ordered_at": "2026-01-05T10:00:00"})


def _message(topic, offset, doc):
    return (None, json.dumps(doc).encode(), topic, 0, offset, NOW, 0)


def test_mended_messages_load_in_order(spark, scratch):
    sent = [product(1, "p"), customer(1, "c1", 30), customer(2, "c2", " 41 "), customer(3, "c2", 42.0), customer(4, "c3", "x"), customer(5, "c4", 3e9),
            order(1, "o1", "c2"), order(2, "o2", "c1", quantity=2.5), order(3, "o2", "c1", quantity="7"), order(4, "o3", "c1", days="-3"),
            order(5, "o4", "c3"), order(6, "o5", "c3", quantity="2"), order(7, "o6", "c1", quantity="2.5"), order(8, "o7", "c1", quantity="3"), order(9, "o7", "c1")]
    wh = Warehouse(spark, root=scratch)
    ingest(spark.createDataFrame(sent, ENVELOPE), wh, NOW)
    got = {(r.topic[5:6], r.offset): (r.reason, r.outcome) for r in recover(wh, NOW).collect()}
    assert got == {
        ("c", 2): ("bad_type", "loaded"), ("c", 3): ("bad_type", "known"), ("c", 4): ("bad_type", "refused"), ("c", 5): ("bad_type", "refused"),
        ("o", 1): ("unknown_customer", "loaded"), ("o", 2): ("bad_type", "loaded"), ("o", 3): ("bad_type", "known"), ("o", 4): ("bad_type", "loaded"),
        ("o", 5): ("unknown_customer", "refused"), ("o", 6): ("bad_type", "refused"), ("o", 7): ("bad_type", "refused"), ("o", 8): ("bad_type", "known")}
    assert {(r.customer_uuid, r.age) for r in wh.table("dim_customers").collect()} == {("c1", 30), ("c2", 41)}
    assert {(r.order_uuid, r.quantity, r.delivery_days) for r in wh.table("fact_orders").collect()} == {("o1", 1, 3), ("o2", 3, 3), ("o3", 1, -3), ("o7", 1, 3)}
    left = {(r.topic[5:6], r.offset) for r in refused(wh).collect()}
    assert left == {k for k, (_, outcome) in got.items() if outcome == "refused"}
    assert {r.outcome for r in recover(wh, NOW).collect()} == {"refused"} and wh.table("fact_orders").count() == 4
    ingest(spark.createDataFrame(sent, ENVELOPE), wh, NOW)  # the same messages once more
    assert {(r.topic[5:6], r.offset) for r in refused(wh).collect()} == left and wh.table("fact_orders").count() == 4


def mended(value, spec):
    """The message with its whole numbers mended, as bytes, or unchanged if it can't be read."""
    try:
        doc = json.loads(value.decode(), parse_float=Decimal)
        for f in spec.fields:
            v = doc.get(f.name)
            if f.kind == INT and isinstance(v, str) and re.fullmatch(" *[+-]?[0-9]+ *", v):
                doc[f.name] = int(v)
            elif f.kind == INT and isinstance(v, Decimal):
                doc[f.name] = int(v.quantize(Decimal(1), ROUND_HALF_UP))
        return json.dumps(doc, default=float).encode()
    except Exception:
        return value


@pytest.mark.parametrize("scale", ["odd"])
def test_outcomes_equal_plain_python(spark, scratch, scale):
    folder = data_dir(scale)
    before = Warehouse(spark, folder, scratch)
    first = {(r.topic, r.partition, r.offset): r.outcome for r in reject_recovery(spark, folder, scratch, NOW).collect()}
    clean = Warehouse(spark, folder, scratch + "-clean")
    ingest(read_topic_dumps(spark, folder), clean, NOW)
    known = {t: {r[0] for r in clean.table(t).select(u).collect()} for t, u in (
        ("dim_customers", "customer_uuid"), ("dim_products", "product_uuid"), ("fact_orders", "order_uuid"))}
    want = {}
    messages = sorted(refused(clean).collect(), key=lambda r: (r.partition, r.offset))
    for spec, table in ((CUSTOMER_EVENT, "dim_customers"), (PRODUCT_EVENT, "dim_products"), (ORDER_EVENT, "fact_orders")):
        for r in messages:
            if r.topic != spec.topic:
                continue
            value = mended(r.value and bytes(r.value), EVENT_SPECS[r.topic])
            doc = json.loads(value) if expected_reason(value, spec) is None else None
            if doc is None or (spec is ORDER_EVENT and (doc["customer_uuid"] not in known["dim_customers"] or doc["product_uuid"] not in known["dim_products"])):
                outcome = "refused"
            else:
                outcome = "known" if doc[spec.uuid_field] in known[table] else "loaded"
                known[table].add(doc[spec.uuid_field])
            want[r.topic, r.partition, r.offset] = outcome
    assert first == want
    assert {r[0] for r in before.table("fact_orders").select("order_uuid").collect()} == known["fact_orders"]
