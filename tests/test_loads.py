"""Loads: first loadable event wins, keys are dense and stable, reruns and restarts add nothing."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlake.operators.dedup import new_rows
from orderlake.plans import ingest as ingest_jobs
from orderlake.schemas import CUSTOMER_EVENT, ENVELOPE, ORDER_EVENT, PRODUCT_EVENT
from orderlake.sources.topics import read_topic_dumps, write_envelope_files
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import ingest as stream_jobs

from .conftest import data_dir
from .test_events import expected_reason
from .test_reject_recovery import customer, order, product

NOW = dt.datetime(2026, 6, 1, 12, 0)


def _messages(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _valid(folder, table, spec):
    out = []
    for row in _messages(folder, table):
        if expected_reason(row["value"], spec) is None:
            out.append((row["partition"], row["offset"], json.loads(row["value"].decode("utf-8"))))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_new_customers_are_first_valid_event_per_unknown_uuid(spark, scratch):
    folder = data_dir("sf0.01")
    known = {r["customer_uuid"] for r in _messages(folder, "wh_customers")}
    expected = {}
    for _, _, doc in _valid(folder, "topic_customers", CUSTOMER_EVENT):
        uuid = doc["customer_uuid"]
        if uuid not in known and uuid not in expected:
            expected[uuid] = (doc["full_name"], doc["email"], doc["age"], doc["membership_tier"])
    got = ingest_jobs.dim_customers_load(spark, folder, scratch, NOW).collect()
    assert {r["customer_uuid"]: (r["full_name"], r["email"], r["age"], r["membership_tier"]) for r in got} == expected
    start = max(r["customer_id"] for r in _messages(folder, "wh_customers"))
    ordered = sorted(got, key=lambda r: r["customer_uuid"].encode("utf-8"))
    assert [r["customer_id"] for r in ordered] == list(range(start + 1, start + 1 + len(got)))
    assert {r["created_at"] for r in got} == {NOW}


def test_new_facts_follow_the_load_rules(spark, scratch):
    folder = data_dir("sf0.01")
    customers = {r["customer_uuid"] for r in _messages(folder, "wh_customers")}
    customers |= {d["customer_uuid"] for _, _, d in _valid(folder, "topic_customers", CUSTOMER_EVENT)}
    products = {r["product_uuid"] for r in _messages(folder, "wh_products")}
    products |= {d["product_uuid"] for _, _, d in _valid(folder, "topic_products", PRODUCT_EVENT)}
    loaded = {r["order_uuid"] for r in _messages(folder, "wh_orders")}
    expected = {}
    for _, _, doc in _valid(folder, "topic_orders", ORDER_EVENT):
        if doc["customer_uuid"] not in customers or doc["product_uuid"] not in products:
            continue
        if doc["order_uuid"] in loaded or doc["order_uuid"] in expected:
            continue
        expected[doc["order_uuid"]] = (doc["quantity"], doc["order_status"], doc.get("region"))
    facts = ingest_jobs.fact_orders_load(spark, folder, scratch, NOW).collect()
    assert {r["order_uuid"]: (r["quantity"], r["order_status"], r["region"]) for r in facts} == expected
    wh = Warehouse(spark, folder, scratch)
    stored = wh.appended("fact_orders")
    assert stored.where(F.col("customer_id").isNull() | F.col("product_id").isNull() | F.col("location_id").isNull()).count() == 0
    assert stored.count() == len(expected)


def test_second_ingest_adds_nothing(spark, scratch):
    folder = data_dir("sf0.001")
    first = dict(ingest_jobs.batch_ingest(spark, folder, scratch, NOW).collect())
    second = dict(ingest_jobs.batch_ingest(spark, folder, scratch, NOW).collect())
    assert sum(first.values()) > 0
    assert all(v == 0 for v in second.values())


def test_stream_in_time_slices_with_restart_equals_batch(spark, tmp_path):
    folder = data_dir("sf0.001")
    batch_root = str(tmp_path / "batch")
    batch = {r["table_name"]: r["rows_added"] for r in ingest_jobs.batch_ingest(spark, folder, batch_root, NOW).collect()}

    # Publish the dumps as a topic log: one file per publish-time slice, oldest first.
    envelope = read_topic_dumps(spark, folder)
    bounds = envelope.agg(F.min("timestamp"), F.max("timestamp")).first()
    edges = [bounds[0] + (bounds[1] - bounds[0]) * i / 6 for i in range(7)]
    log = str(tmp_path / "log")
    for i in range(6):
        lo, hi = edges[i], edges[i + 1]
        part = envelope.where((F.col("timestamp") >= lo) & ((F.col("timestamp") < hi) if i < 5 else F.lit(True)))
        write_envelope_files(part.coalesce(1), f"{log}/slice={i:02d}")
    root = str(tmp_path / "stream")
    wh = Warehouse(spark, folder, root)
    checkpoint = f"{root}/_checkpoint"
    # First run sees only the first three slices; the restart picks up the rest.
    from orderlake.sources.topics import read_envelope_stream
    stream_jobs.start_ingest(read_envelope_stream(spark, f"{log}/slice=0[0-2]", 1), wh, checkpoint, NOW).awaitTermination()
    partial = stream_jobs.added_rows(wh)
    stream_jobs.start_ingest(read_envelope_stream(spark, f"{log}/slice=0*", 1), wh, checkpoint, NOW).awaitTermination()
    final = stream_jobs.added_rows(wh)
    assert final == batch
    assert sum(partial.values()) < sum(final.values())
    fresh = Warehouse(spark, folder, batch_root)
    for table, key in (("dim_customers", "customer_uuid"), ("fact_orders", "order_uuid"), ("rejects", "offset")):
        a = sorted(r[0] for r in wh.appended(table).select(key).collect())
        b = sorted(r[0] for r in fresh.appended(table).select(key).collect())
        assert a == b


def test_stream_gives_the_same_rows_for_any_order_of_topics(spark, tmp_path):
    """One topic at a time, orders possibly first: orders wait for their customers and products."""
    folder = data_dir("sf0.001")
    batch = dict(ingest_jobs.batch_ingest(spark, folder, str(tmp_path / "batch"), NOW).collect())
    wh = Warehouse(spark, folder, str(tmp_path / "stream"))
    waiting = None
    for topic in ("ecom.orders", "ecom.products", "ecom.customers"):
        ingest_jobs.ingest(read_topic_dumps(spark, folder, [topic]), wh, NOW)
        waiting = waiting or stream_jobs.added_rows(wh)
    assert waiting["rejects"] > batch["rejects"] and waiting["fact_orders"] < batch["fact_orders"]
    assert stream_jobs.added_rows(wh) == batch
    clean = Warehouse(spark, folder, str(tmp_path / "batch"))
    rows = [sorted(map(tuple, ingest_jobs.refused(w).select("topic", "partition", "offset", "reason").collect())) for w in (wh, clean)]
    assert rows[0] == rows[1]


def test_only_waiting_orders_take_their_messages_along(spark, scratch, monkeypatch):
    # Made-up messages: the second order's customer is unknown.
    sent = [product(1, "p"), customer(1, "c1", 30), order(1, "o1", "c1"), order(2, "o2", "c2")]
    written, real = {}, ingest_jobs.materialize
    monkeypatch.setattr(ingest_jobs, "materialize", lambda df, label: written.setdefault(label, real(df, label)))
    wh = Warehouse(spark, root=scratch)
    ingest_jobs.ingest(spark.createDataFrame(sent, ENVELOPE), wh, NOW)
    assert not {"key", "value"} & set(written["orders"].columns) and written["orders"].count() == 2
    assert [(r.order_uuid, bytes(r.value)) for r in wh.table("pending_orders").collect()] == [("o2", sent[3][1])]


def test_small_load_does_not_shuffle_all_fact_keys(spark):
    from orderlake.operators.dedup import named_by
    from orderlake.session import materialize
    facts = Warehouse(spark, data_dir("sf0.01")).table("fact_orders")
    few = materialize(spark.createDataFrame([("a",), ("b",)], "order_uuid string"), "few")
    plan = named_by(facts.select("order_uuid"), few, "order_uuid")._jdf.queryExecution().executedPlan().toString()
    # The scan of the fact lies under a broadcast join with the batch's keys, before any exchange of it.
    lines = plan.split("\n")
    scan = next(k for k, line in enumerate(lines) if "FileScan" in line)
    above = next(line for line in reversed(lines[:scan]) if "Exchange" in line or "Join" in line)
    assert "BroadcastHashJoin" in above and "LeftSemi" in above


def test_absent_tables_cost_no_join(spark):
    place = ["topic", "partition", "offset"]
    arrived = spark.createDataFrame([("a", 0, 1)], "topic string, partition int, offset long")
    fresh = new_rows(arrived, Warehouse(spark).table("pending_orders"), place)
    assert "Join" not in fresh._jdf.queryExecution().optimizedPlan().toString() and fresh.count() == 1
