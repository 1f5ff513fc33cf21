"""Message decoding and validation, checked against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from orderlake.operators import events
from orderlake.plans import events as event_jobs
from orderlake.schemas import BOOL, CUSTOMER_EVENT, ENVELOPE, INT, MONEY, ORDER_EVENT, PERCENT, PRODUCT_EVENT, TEXT, TIMESTAMP

from .conftest import data_dir

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$")


def _ts_ok(text):
    if not ISO.match(text):
        return False
    local = re.sub(r"(Z|[+-]\d{2}:?\d{2})$", "", text)
    try:
        dt.datetime.fromisoformat(local)
        return True
    except ValueError:
        return False


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _numeric_text(v):
    try:
        float(v)
        return True
    except (TypeError, ValueError):
        return False


def expected_reason(value: bytes | None, spec) -> str | None:
    """The first failing rule of a message, read with Python's own JSON parser."""
    try:
        doc = json.loads(value.decode("utf-8"), parse_float=Decimal)
    except Exception:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    fields = [f for f in spec.fields if f.kind != "ignored"]
    if any(f.required and f.name not in doc for f in fields):
        return "missing_field"
    if doc.get(spec.uuid_field) is None:
        return "null_key"
    bad_type = too_long = overflow = bad_ts = False
    for f in fields:
        if f.name not in doc or doc[f.name] is None:
            continue
        v = doc[f.name]
        if f.kind in (TEXT, TIMESTAMP):
            if not isinstance(v, str):
                bad_type = True
            elif f.kind == TEXT and f.max_len and len(v) > f.max_len:
                too_long = True
            elif f.kind == TIMESTAMP and not _ts_ok(v):
                bad_ts = True
        elif f.kind == INT:
            if not (isinstance(v, int) and not isinstance(v, bool)) or not -2**31 <= v < 2**31:
                bad_type = True
        elif f.kind == BOOL:
            if not isinstance(v, bool):
                bad_type = True
        elif f.kind in (MONEY, PERCENT):
            if not (_is_number(v) or isinstance(v, Decimal) or (isinstance(v, str) and _numeric_text(v))):
                bad_type = True
                continue
            cents = Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            if abs(cents) >= (Decimal(10) ** (8 if f.kind == MONEY else 3)):
                overflow = True
    for flag, reason in ((bad_type, "bad_type"), (too_long, "too_long"), (overflow, "overflow"),
                         (bad_ts, "bad_timestamp")):
        if flag:
            return reason
    return None


SPECS = {s.topic: s for s in (CUSTOMER_EVENT, PRODUCT_EVENT, ORDER_EVENT)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_matches_python_reading(spark, scale):
    folder = data_dir(scale)
    expected = {}
    for table in ("topic_customers", "topic_products", "topic_orders"):
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            expected[(row["topic"], row["partition"], row["offset"])] = expected_reason(row["value"], SPECS[row["topic"]])
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"]
           for r in event_jobs.conform_events(spark, folder).collect()}
    assert got == expected


def _envelope(spark, topic, payloads):
    rows = [(None if p is None else b"k", p if isinstance(p, (bytes, type(None))) else p.encode("utf-8"),
             topic, 0, i, dt.datetime(2026, 1, 1), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_each_reason_on_made_up_orders(spark):
    # Made-up order messages, one per rule, plus a valid one; none of it is real data.
    good = {"order_uuid": "o1", "customer_uuid": "c1", "product_uuid": "p1", "quantity": 2, "unit_price": 10.05,
            "total_amount": 20.1, "discount_pct": 10, "final_amount": 18.09, "profit": 6.09,
            "order_status": "PLACED", "payment_method": "CARD", "delivery_days": 3, "is_returned": None,
            "ordered_at": "2026-04-04T23:30:00-05:00"}
    cases = [
        json.dumps(good),
        "{bad",
        b"\xff\xfe{}",
        json.dumps({k: v for k, v in good.items() if k != "quantity"}),
        json.dumps({**good, "order_uuid": None}),
        json.dumps({**good, "quantity": "3"}),
        json.dumps({**good, "quantity": 2.0}),
        json.dumps({**good, "order_status": "X" * 31}),
        json.dumps({**good, "total_amount": 123456789.0}),
        json.dumps({**good, "ordered_at": "2026-04"}),
        json.dumps({**good, "unit_price": "12.50"}),
        json.dumps({k: v for k, v in good.items() if k != "ordered_at"}),
    ]
    df = events.conform(_envelope(spark, "ecom.orders", cases), ORDER_EVENT).orderBy("offset")
    rows = df.collect()
    assert [r["reason"] for r in rows] == [None, "malformed", "malformed", "missing_field", "null_key", "bad_type",
                                          "bad_type", "too_long", "overflow", "bad_timestamp", None, None]
    first = rows[0]
    assert first["ordered_at"] == dt.datetime(2026, 4, 4, 23, 30)
    assert first["unit_price"] == Decimal("10.05") and first["discount_pct"] == Decimal("10.00")
    assert first["is_returned"] is None
    assert rows[10]["unit_price"] == Decimal("12.50")
    assert rows[11]["ordered_at"] is None


def test_decode_reports_uuid_keys_and_missing(spark):
    # Made-up customer messages: one with escapes and an explicit null, one missing keys, one broken.
    payloads = ['{"customer_uuid": "A\\u00e9", "full_name": "Z", "email": null, "age": 30, "gender": "Other", '
                '"membership_tier": "FREE", "city": "c", "country": "k"}',
                '{"customer_uuid": 5, "full_name": "Y"}', "not json"]
    df = events.decode_summary(_envelope(spark, "ecom.customers", payloads)).orderBy("offset")
    rows = df.collect()
    assert [r["parsed"] for r in rows] == [True, True, False]
    assert rows[0]["entity_uuid"] == "Aé" and rows[0]["missing"] == [] and rows[0]["field_count"] == 8
    assert rows[1]["entity_uuid"] is None and rows[1]["field_count"] == 2
    assert rows[1]["missing"] == sorted(["age", "city", "country", "email", "gender", "membership_tier"])
    assert rows[2]["missing"] is None and rows[2]["field_count"] is None


def test_route_counts_every_message_once(spark):
    folder = data_dir("sf0.01")
    counted = {r["topic"]: (r["messages"], r["target"]) for r in event_jobs.route_events(spark, folder).collect()}
    assert counted["ecom.deliveries"][1] == "discarded"
    total = sum(pq.read_metadata(f"{folder}/{t}.parquet").num_rows
                for t in ("topic_customers", "topic_products", "topic_orders", "topic_deliveries"))
    assert sum(m for m, _ in counted.values()) == total
