"""Jobs over topics and facts against plain Python, on a table with nulls, repeats and broken messages."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pytest

from orderlake.operators.loads import CUSTOMER_ATTRS, LOCATION_ATTRS, PRODUCT_ATTRS
from orderlake.plans import analytics, events, ingest, recovery
from orderlake.schemas import CUSTOMER_EVENT, ORDER_EVENT, PRODUCT_EVENT
from orderlake.sources.topics import read_topic_dumps
from orderlake.sources.warehouse import Warehouse

from .conftest import data_dir
from .test_events import expected_reason

NOW = dt.datetime(2026, 6, 1, 12, 0)
CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def shop(spark):
    """The folder's tables as Python rows, its valid messages by arrival, and what a load makes of its orders."""
    folder = data_dir("odd")
    wh = Warehouse(spark, folder)
    out = SimpleNamespace(folder=folder, **{t: wh.table(t).collect() for t in ("dim_customers", "dim_products", "dim_time", "dim_locations", "fact_orders")})
    rows = read_topic_dumps(spark, folder).selectExpr("*", "timestampadd(MICROSECOND, unix_micros(timestamp), timestamp_ntz'1970-01-01 00:00:00') AS at")
    out.messages = sorted(rows.collect(), key=lambda r: (r.topic, r.partition, r.offset))
    specs = {s.topic: s for s in (CUSTOMER_EVENT, PRODUCT_EVENT, ORDER_EVENT)}
    out.reasons = {(r.topic, r.partition, r.offset): expected_reason(r.value, specs[r.topic]) for r in out.messages if r.topic in specs}
    valid = defaultdict(list)
    for r in out.messages:
        if r.topic in specs and out.reasons[r.topic, r.partition, r.offset] is None:
            valid[r.topic].append((r, json.loads(r.value, parse_float=Decimal)))
    out.customers, out.products, out.orders = (valid[t] for t in specs)
    people = {r.customer_uuid for r in out.dim_customers} | {d["customer_uuid"] for _, d in out.customers}
    goods = {r.product_uuid for r in out.dim_products} | {d["product_uuid"] for _, d in out.products}
    out.orphans, out.loaded, stored = {}, {}, {r.order_uuid for r in out.fact_orders}
    for r, d in out.orders:
        reason = "unknown_customer" if d["customer_uuid"] not in people else "unknown_product" if d["product_uuid"] not in goods else None
        if reason:
            out.orphans[r.partition, r.offset] = (d["order_uuid"], d["customer_uuid"], d["product_uuid"], reason)
        elif d["order_uuid"] not in stored:
            out.loaded.setdefault(d["order_uuid"], d)
    return out


def ordered_at(doc):
    return dt.datetime.fromisoformat(doc["ordered_at"][:26].split("Z")[0].split("+")[0]) if doc.get("ordered_at") else None


def money(value):
    return None if value is None else Decimal(value).quantize(CENT, ROUND_HALF_UP)


def test_orphans_and_missing_orders(spark, shop):
    got = {(r.partition, r.offset): tuple(r)[2:] for r in events.orphan_orders(spark, shop.folder).collect()}
    assert got == shop.orphans and got
    stored = {r.order_uuid for r in shop.fact_orders}
    absent = Counter(d["order_uuid"] for _, d in shop.orders if d["order_uuid"] not in stored)
    assert dict(map(tuple, events.insert_if_absent(spark, shop.folder).collect())) == absent


def test_refused_messages_by_reason_and_day(spark, shop):
    def reason(r):
        orphan = shop.orphans.get((r.partition, r.offset)) if r.topic == ORDER_EVENT.topic else None
        return shop.reasons[r.topic, r.partition, r.offset] or (orphan and orphan[-1])

    refused = [(r, reason(r)) for r in shop.messages if (r.topic, r.partition, r.offset) in shop.reasons and reason(r)]
    keys = defaultdict(list)
    for r, reason in refused:
        keys[r.topic, reason].append(r.key and bytes(r.key))
    got = {(r.topic, r.reason): (r.messages, r.distinct_keys) for r in events.reject_reason_counts(spark, shop.folder).collect()}
    assert got == {k: (len(v), len(set(v) - {None})) for k, v in keys.items()}
    days, sent = Counter((r.topic, reason, r.at.date()) for r, reason in refused), Counter((r.topic, r.at.date()) for r in shop.messages)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in events.rejects_over_time(spark, shop.folder).collect()}
    assert got == {k: (n, sent[k[0], k[2]]) for k, n in days.items()}


def test_order_dates_and_lateness(spark, shop):
    days = {r.full_date: r.time_id for r in shop.dim_time}
    got = {(r.partition, r.offset): tuple(r)[2:] for r in events.order_time_lookup(spark, shop.folder).collect()}
    dates = {(r.partition, r.offset): (d["order_uuid"], ordered_at(d) and ordered_at(d).date()) for r, d in shop.orders}
    assert got == {k: (uuid, date, days.get(date)) for k, (uuid, date) in dates.items()}
    first, lags = {}, defaultdict(list)
    for r, d in shop.orders:
        first.setdefault(d["order_uuid"], (r, d))
    for r, d in first.values():
        if ordered_at(d):
            lags[r.at.date().replace(day=1)].append((r.at - ordered_at(d)) / dt.timedelta(days=1))
    profile = {r.month: r for r in events.event_lateness_profile(spark, shop.folder).collect()}
    assert set(profile) == set(lags)
    for month, lag in lags.items():
        r = profile[month]
        assert (r.orders, r.late_over_30, r.ahead) == (len(lag), sum(x > 30 for x in lag), sum(x < 0 for x in lag))
        assert (r.avg_lag_days, r.max_lag_days) == pytest.approx((sum(lag) / len(lag), max(lag)))


def test_customers_that_disagree(spark, shop):
    by = defaultdict(list)
    for _, d in shop.customers:
        by[d["customer_uuid"]].append(tuple(d[a] for a in CUSTOMER_ATTRS))
    tier = CUSTOMER_ATTRS.index("membership_tier")
    want = {u: (len(v), len(set(v)), v[0][tier], v[-1][tier]) for u, v in by.items() if len(set(v)) > 1}
    assert {r.customer_uuid: tuple(r)[1:] for r in events.customer_attribute_conflicts(spark, shop.folder).collect()} == want


def test_new_products_locations_and_days(spark, shop, tmp_path):
    known, new = {r.product_uuid for r in shop.dim_products}, {}
    for _, d in shop.products:
        if d["product_uuid"] not in known:
            new.setdefault(d["product_uuid"], tuple(money(d[a]) if a.endswith("price") else d[a] for a in PRODUCT_ATTRS))
    got = ingest.dim_products_load(spark, shop.folder, str(tmp_path / "products"), NOW).collect()
    assert {r.product_uuid: tuple(r[a] for a in PRODUCT_ATTRS) for r in got} == new
    assert sorted(r.product_id for r in got) == [max(r.product_id for r in shop.dim_products) + 1 + k for k in range(len(new))]

    places = {tuple(d.get(a) for a in LOCATION_ATTRS) for d in shop.loaded.values()} - {tuple(r[a] for a in LOCATION_ATTRS) for r in shop.dim_locations}
    got = ingest.dim_locations_load(spark, shop.folder, str(tmp_path / "locations"), NOW).collect()
    assert {tuple(r[a] for a in LOCATION_ATTRS) for r in got} == places and len(got) == len(places)

    calendar, days = {r.full_date for r in shop.dim_time}, defaultdict(list)
    for d in shop.loaded.values():
        days[ordered_at(d) and ordered_at(d).date()].append(money(d["final_amount"]))
    got = {r.order_date: (r.new_facts, r.new_revenue, r.in_calendar) for r in ingest.days_touched_by_load(spark, shop.folder).collect()}
    assert got == {day: (len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None, day in calendar) for day, v in days.items()}


def loaded_value(doc, field):
    value = doc.get(field.name)
    if value is not None and field.kind in ("money", "percent"):
        return money(value)
    return ordered_at({"ordered_at": value}) if field.kind == "timestamp" else value


def test_every_order_is_accounted_for(spark, shop):
    fields = sorted((f for f in ORDER_EVENT.fields if f.name != "order_uuid"), key=lambda f: f.name)
    sources, messages, held, facts = {}, Counter(), {}, Counter(f.order_uuid for f in shop.fact_orders)
    for r, d in shop.orders:
        if (r.partition, r.offset) not in shop.orphans:
            sources.setdefault(d["order_uuid"], [loaded_value(d, f) for f in fields])
    for r in shop.messages:
        if r.topic == ORDER_EVENT.topic and shop.reasons[r.topic, r.partition, r.offset] != "malformed":
            uuid = json.loads(r.value).get("order_uuid")
            messages[uuid] += isinstance(uuid, str)
    del messages[None]
    dims = [{r[0]: r.asDict() for r in rows} for rows in (shop.dim_customers, shop.dim_products, shop.dim_locations)]
    for f in sorted(shop.fact_orders, key=lambda f: f.order_id):
        who, what, where = (dim.get(i, {}) for dim, i in zip(dims, (f.customer_id, f.product_id, f.location_id)))
        row = f.asDict() | {"customer_uuid": who.get("customer_uuid"), "product_uuid": what.get("product_uuid")} | {a: where.get(a) for a in LOCATION_ATTRS}
        held.setdefault(f.order_uuid, [row[x.name] for x in fields])
    want = {}
    for uuid in {*messages, *facts}:
        sent, stored = sources.get(uuid), held.get(uuid)
        differing = [f.name for f, a, b in zip(fields, sent, stored) if a != b] if sent and stored else []
        outcome = ("differs" if differing else "matched") if sent and stored else "unsourced" if stored else "missing" if sent else "refused"
        want[uuid] = (outcome, differing, messages[uuid], facts[uuid])
    assert {r.order_uuid: tuple(r)[1:] for r in recovery.source_reconciliation(spark, shop.folder).collect()} == want
    assert {uuid for uuid, row in want.items() if row[0] == "missing"} == set(shop.loaded)


def priced(price, cost, quantity, discount):
    total = None if None in (price, quantity) else money(price * quantity)
    final = None if None in (total, discount) else money(total * (1 - discount / 100))
    return total, final, None if None in (final, cost, quantity) else money(final - cost * quantity)


def test_priced_orders(spark, shop):
    products, customers = {r.product_id: r for r in shop.dim_products}, {r.customer_id: r for r in shop.dim_customers}
    audit, sent = {}, Counter()
    for f in shop.fact_orders:
        p, c = products.get(f.product_id), customers.get(f.customer_id)
        if p:
            want = priced(f.unit_price, p.cost_price, f.quantity, f.discount_pct)
            if (f.total_amount, f.final_amount, f.profit) != want:
                audit[f.order_id] = (f.final_amount, f.profit, *want[1:])
        if p and c:
            shipped = f.ordered_at + dt.timedelta(days=1) if f.ordered_at and f.order_status != "PLACED" else None
            delivered = shipped + dt.timedelta(days=f.delivery_days) if shipped and f.order_status == "DELIVERED" and f.delivery_days is not None else None
            total, final, profit = priced(p.unit_price, p.cost_price, f.quantity, f.discount_pct)
            sent[f.order_uuid, c.customer_uuid, p.product_uuid, f.quantity, p.unit_price, total, f.discount_pct, final, profit, f.order_status, f.payment_method,
                 f.delivery_days, f.is_returned, None, c.city, c.country, f.ordered_at, shipped, delivered] += 1
    assert {r.order_id: tuple(r)[1:] for r in analytics.pricing_consistency_audit(spark, shop.folder).collect()} == audit
    assert Counter(map(tuple, analytics.order_events(spark, shop.folder).collect())) == sent


def test_models_cover_orders_and_days(spark, shop):
    scores = analytics.return_risk_model(spark, shop.folder)
    assert scores.count() > 0
    forecast = analytics.daily_revenue_forecast(spark, shop.folder).collect()
    assert forecast and set(Counter(r.category for r in forecast).values()) == {30}
