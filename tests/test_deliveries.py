"""Orders brought up to date by delivery messages, and open orders past their promise."""

from __future__ import annotations

import datetime as dt
import json
from orderlake.schemas import ENVELOPE
from orderlake.streaming import monitors

DAY = dt.datetime(2026, 1, 1)


def _message(topic, partition, offset, published, body):
    return (None, json.dumps(body).encode(), topic, partition, offset, published, 0)


def _delivery(partition, offset, order, status, at, uuid=None, published=DAY):
    return _message("ecom.deliveries", partition, offset, published, {
        "delivery_uuid": uuid or f"d{partition}-{offset}", "order_uuid": order, "status": status, "carrier": "c",
        "updated_at": at.isoformat()})


def _order(partition, offset, order, status="PLACED", days=3, published=DAY):
    # Made up for the test.
    return _message("ecom.orders", partition, offset, published, {
        "order_uuid": order, "customer_uuid": "c1", "product_uuid": "p1", "quantity": 1, "unit_price": 5.0,
        "total_amount": 5.0, "discount_pct": 0, "final_amount": 5.0, "profit": 1.0, "order_status": status,
        "payment_method": "CARD", "delivery_days": days, "is_returned": False, "region": "North", "city": "A",
        "country": "B", "ordered_at": DAY.isoformat(), "shipped_at": None, "delivered_at": None})


def test_monitors_do_not_depend_on_the_order_of_batches(spark, tmp_path):
    late = DAY + dt.timedelta(days=10)
    orders = [_order(0, 5, "o1", published=late), _order(1, 1, "o1", status="CANCELLED"), _order(0, 6, "o2", status="cancelled "),
              _order(0, 7, "o3", days=30), _order(0, 8, "o4"), _order(0, 9, "o5", days=None)]
    sent = [_delivery(0, 1, "o4", "SHIPPED", DAY), _delivery(1, 1, "o4", "DELIVERED", late, published=late),
            _delivery(0, 2, "o1", "SHIPPED", DAY)]
    results = []
    for name, step in (("forward", 1), ("backward", -1)):
        root = str(tmp_path / name)
        for number, message in list(enumerate(orders))[::step] + [(0, orders[0])]:
            monitors.track_orders(spark.createDataFrame([message], ENVELOPE), number, root)
        for number, message in list(enumerate(sent))[::step] + [(1, sent[1])]:
            monitors.track_deliveries(spark.createDataFrame([message], ENVELOPE), number, root)
        overdue = sorted((r["order_uuid"], r["last_status"]) for r in monitors.overdue_orders(spark, root).collect())
        hours = sorted((r["messages"], r["new_orders"]) for r in monitors.hourly_volume(spark, root).collect())
        results.append((overdue, hours))
    assert results[0] == results[1] == ([("o1", "SHIPPED")], [(1, 1), (5, 4)])


def test_status_in_state_survives_restarts_and_any_split(spark, tmp_path):
    folder, checkpoint = tmp_path / "topics", str(tmp_path / "state")
    hour = dt.timedelta(hours=1)
    sent = [_delivery(0, 1, "o1", "SHIPPED", DAY, "a"), _delivery(0, 2, "o1", "DELIVERED", DAY + 2 * hour, "b"),
            _delivery(0, 3, "o1", "RETURNED", DAY + hour, "c"), _delivery(0, 9, "o1", "LOST", DAY + 9 * hour, "a"),
            _delivery(0, 4, "o2", "SHIPPED", DAY, "d"), _delivery(1, 4, "o2", "DELIVERED", DAY, "e"), _delivery(1, 5, "o2", "x", DAY, "d")]
    sent += [(*m[:4], m[4] + 100, *m[5:]) for m in sent]  # all of it replayed
    want = {("o1", 3, "DELIVERED"), ("o2", 2, "DELIVERED")}
    for number, message in enumerate([sent[3], *sent[7:], *sent[:7]]):  # later copies arrive first
        spark.createDataFrame([message], ENVELOPE).coalesce(1).write.parquet(str(folder / f"topic_deliveries_{number:02d}.parquet"))
        if number in (6, 14):
            got = monitors.stream_order_status_tracker(spark, str(folder), checkpoint, max_files_per_trigger=4)
            tracked = {(r.order_uuid, r.updates, r.latest_status) for r in got.collect()}
    assert tracked == want
    assert monitors.kept_updates(spark, checkpoint).count() == 5
