"""Analytics without reference SQL, checked against brute-force pandas versions on real tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq

from orderlake.operators import enrich
from orderlake.plans import analytics, events
from orderlake.streaming import monitors

from .conftest import data_dir


def _table(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pandas()


def test_pricing_example_rounds_each_step(spark):
    # Made-up line: price 10.05, quantity 1, discount 10%, cost 6.00.
    df = spark.createDataFrame([(Decimal("10.05"), Decimal("6.00"), 1, Decimal("10.00"))],
                               "p decimal(10,2), c decimal(10,2), q int, d decimal(5,2)")
    from pyspark.sql import functions as F
    out = df.select(*[v.alias(k) for k, v in enrich.price(F.col("p"), F.col("c"), F.col("q"), F.col("d")).items()]).first()
    assert (out["total_amount"], out["final_amount"], out["profit"]) == (Decimal("10.05"), Decimal("9.05"), Decimal("3.05"))


def test_calendar_attributes(spark):
    from orderlake.operators.loads import build_calendar
    rows = {r["full_date"]: r for r in build_calendar(spark, dt.date(2024, 12, 29), dt.date(2024, 12, 31)).collect()}
    d = rows[dt.date(2024, 12, 30)]
    assert (d["year"], d["week"], d["day_of_week"], d["month_name"], d["day_name"]) == (2024, 1, 1, "December ", "Monday   ")
    assert rows[dt.date(2024, 12, 29)]["is_weekend"] and rows[dt.date(2024, 12, 29)]["day_of_week"] == 0
    assert [rows[k]["time_id"] for k in sorted(rows)] == [1, 2, 3]


def test_rfm_matches_brute_force(spark):
    f = _table("sf0.01", "wh_orders")
    f = f[f.customer_id.notna()].copy()
    f["order_date"] = pd.to_datetime(f["order_date"])
    per = f.groupby("customer_id").agg(last=("order_date", "max"), frequency=("order_id", "size"),
                                      monetary=("final_amount", lambda s: sum((x for x in s if x is not None), Decimal(0))))
    per = per[per["last"].notna()]
    per["recency"] = [(dt.date(2027, 1, 1) - d.date()).days for d in per["last"]]
    n = len(per)

    def score(values, larger=False):
        return [1 + math.floor(5 * sum(1 for w in values if (w > v if larger else w < v)) / n) for v in values]
    expected = dict(zip(per.index.astype(int), zip(score(list(per.recency), True), score(list(per.frequency)),
                                                   score(list(per.monetary)))))
    got = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"])
           for r in analytics.rfm_segments(spark, data_dir("sf0.01")).collect()}
    assert got == expected


def test_identity_clusters_match_union_find(spark):
    c = _table("odd", "wh_customers")
    parent = {int(i): int(i) for i in c.customer_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v.strip().lower()
    groups = {}
    for row in c.itertuples():
        keys = []
        if norm(row.email) is not None:
            keys.append(("e", norm(row.email)))
        if norm(row.full_name) is not None and norm(row.city) is not None:
            keys.append(("n", norm(row.full_name), norm(row.city)))
        for k in keys:
            groups.setdefault(k, []).append(int(row.customer_id))
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {i: find(i) for i in parent}
    sizes = pd.Series(list(comp.values())).value_counts().to_dict()
    expected = {i: (min(j for j in comp if comp[j] == r), sizes[r]) for i, r in comp.items()}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in analytics.customer_identity_clusters(spark, data_dir("odd")).collect()}
    assert got == expected


def test_sketches_stay_within_their_bounds(spark):
    f = _table("sf0.01", "wh_orders")
    n = len(f)
    exact = f[f.customer_id.notna()].groupby("customer_id").size()
    got = {r["customer_id"]: r["orders"] for r in analytics.approx_top_customers(spark, data_dir("sf0.01")).collect()}
    assert set(exact[exact >= 0.01 * n].index.astype(int)) <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(exact[c] - v) <= 0.001 * n for c, v in got.items())
    dated = f[f.order_date.notna()]
    distinct = dated.groupby("order_date").customer_id.nunique()
    for r in analytics.approx_distinct_customers_daily(spark, data_dir("sf0.01")).collect():
        true = distinct[r["order_date"]]
        assert abs(r["customers"] - true) <= (2 if true < 40 else 0.05 * true)


def test_quantiles_meet_rank_bound(spark):
    f = _table("sf0.01", "wh_orders").merge(_table("sf0.01", "wh_products")[["product_id", "category"]], on="product_id")
    f = f[f.final_amount.notna()]
    for r in analytics.approx_order_value_quantiles(spark, data_dir("sf0.01")).collect():
        values = sorted(f[f.category == r["category"]].final_amount)
        assert r["orders"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert any(abs(k - target) <= 0.01 * len(values) + 1 for k in ranks)


def test_stream_monitors_match_batch(spark):
    folder = data_dir("sf0.01")
    root = monitors.run_order_monitor(spark, folder)
    late = {r["order_uuid"]: r["kind"] for r in monitors.late_orders(spark, root).collect()}
    from orderlake.operators import audits, events as ev
    from orderlake.sources.topics import read_topic_dumps
    staged = ev.stage(read_topic_dumps(spark, folder, ["ecom.orders"]), ["ecom.orders"])
    assert late == {r["order_uuid"]: r["kind"] for r in audits.late_orders(staged).collect()}
    hourly = monitors.hourly_volume(spark, root).collect()
    assert sum(r["messages"] for r in hourly) == pq.read_metadata(f"{folder}/topic_orders.parquet").num_rows
    batch_status = {r["order_uuid"]: tuple(r)[1:5] for r in events.order_status_from_deliveries(spark, folder).collect()}
    tracked = {r["order_uuid"]: tuple(r)[1:5] for r in monitors.stream_order_status_tracker(spark, folder).collect()}
    assert tracked == batch_status


def test_half_up_average_on_made_up_amounts(spark):
    # Made-up amounts: 454.78, 454.79 and a null average to 454.79 (half away from zero).
    from orderlake.functions.money import half_up_mean
    df = spark.createDataFrame([(Decimal("454.78"),), (Decimal("454.79"),), (None,)], "x decimal(10,2)")
    row = df.agg(half_up_mean("x").alias("a"), half_up_mean("x", 16, 30).alias("b")).first()
    assert row["a"] == Decimal("454.79")
    assert row["b"] == (Decimal("909.57") / 2).quantize(Decimal("1e-16"), rounding=ROUND_HALF_UP)


def test_delivery_sla_breaches_match_brute_force(spark):
    import json
    folder = data_dir("sf0.01")
    fact = _table("sf0.01", "wh_orders").sort_values("order_id").drop_duplicates("order_uuid")
    fact = fact[fact.ordered_at.notna() & fact.delivery_days.notna()].set_index("order_uuid")
    seen, first = set(), {}
    rows = sorted(pq.read_table(f"{folder}/topic_deliveries.parquet").to_pylist(), key=lambda r: (r["partition"], r["offset"]))
    for r in rows:
        try:
            d = json.loads(r["value"].decode("utf-8"))
        except Exception:
            continue
        if not isinstance(d, dict) or not isinstance(d.get("order_uuid"), str) or not isinstance(d.get("updated_at"), str):
            continue
        if d.get("delivery_uuid") in seen:
            continue
        seen.add(d.get("delivery_uuid"))
        if d.get("status") != "DELIVERED":
            continue
        at = dt.datetime.fromisoformat(d["updated_at"][:26])
        key = (at, r["partition"], r["offset"])
        if d["order_uuid"] not in first or key < first[d["order_uuid"]][0]:
            first[d["order_uuid"]] = (key, d.get("carrier"))
    expected = {}
    for uuid, (key, carrier) in first.items():
        if uuid not in fact.index:
            continue
        o = fact.loc[uuid]
        due = o.ordered_at + pd.Timedelta(days=int(o.delivery_days))
        month = dt.date(o.ordered_at.year, o.ordered_at.month, 1)
        n, b = expected.get((carrier, month), (0, 0))
        expected[(carrier, month)] = (n + 1, b + (1 if key[0] > due else 0))
    got = {(r["carrier"], r["month"]): (r["delivered_orders"], r["breaches"])
           for r in events.delivery_sla_breaches(spark, folder).collect()}
    assert got == expected
