"""Customer versions and sales by tier against plain Python, with replays and returns to earlier profiles."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import events, history
from orderlake.operators.loads import CUSTOMER_ATTRS
from orderlake.plans import customers as jobs
from orderlake.schemas import CUSTOMER_EVENT, CUSTOMERS_TOPIC
from orderlake.sources.topics import read_topic_dumps
from orderlake.sources.warehouse import Warehouse

from .conftest import data_dir
from .test_events import expected_reason

UTC = dt.timezone.utc


def versions(messages, stored):
    """(uuid, version, attributes, valid_from, valid_to) from envelope rows and warehouse customers."""
    by, out = defaultdict(list), []
    for m in sorted(messages, key=lambda m: (m.partition, m.offset)):
        if expected_reason(m.value, CUSTOMER_EVENT) is None:
            doc = json.loads(m.value)
            by[doc["customer_uuid"]].append((bytes(m.value), tuple(doc[a] for a in CUSTOMER_ATTRS), m.at))
    for uuid, sent in by.items():
        seen, runs = set(), []
        for value, profile, at in sent:
            if value not in seen and (not runs or runs[-1][0] != profile):
                runs.append((profile, at))
            seen.add(value)
        ends = [at for _, at in runs[1:]] + [None]
        out += [(uuid, k + 1, profile, at, end) for k, ((profile, at), end) in enumerate(zip(runs, ends))]
    first = {}
    for r in sorted(stored, key=lambda r: r.customer_id):
        if r.customer_uuid not in by:
            first.setdefault(r.customer_uuid, (r.customer_uuid, 1, tuple(r[a] for a in CUSTOMER_ATTRS), r.created_at, None))
    return out + list(first.values())


def wall(column):
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({column}), timestamp_ntz'1970-01-01 00:00:00')")


def collected(frame):
    rows = frame.withColumns({c: wall(c) for c in ("valid_from", "valid_to")}).collect()
    return sorted((r.customer_uuid, r.version, tuple(r[a] for a in CUSTOMER_ATTRS), r.valid_from, r.valid_to) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_equal_plain_python(spark, scale):
    folder = data_dir(scale)
    messages = read_topic_dumps(spark, folder, [CUSTOMERS_TOPIC]).withColumn("at", wall("timestamp")).collect()
    stored = Warehouse(spark, snapshot_dir=folder).table("dim_customers").collect()
    assert collected(jobs.customer_history(spark, folder)) == sorted(versions(messages, stored))


def message(offset, **changes):
    """An invented customer message."""
    doc = {"customer_uuid": "c1", "full_name": "A", "email": None, "age": 30, "gender": "F", "membership_tier": "GOLD", "city": "X", "country": "Y"} | changes
    return (b"c1", json.dumps(doc).encode(), CUSTOMERS_TOPIC, 0, offset, dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(days=offset), 0)


def test_return_to_an_earlier_profile_and_replays(spark):
    sent = [message(1), message(2, created_at="later"), message(3, membership_tier="BASIC"), message(4), message(5, created_at="once more")]
    none = Warehouse(spark).table("dim_customers")

    def tiers(rows):
        staged = events.stage(spark.createDataFrame(rows, read_topic_dumps(spark, data_dir("odd"), [CUSTOMERS_TOPIC]).schema), [CUSTOMERS_TOPIC])
        return [(r.version, r.membership_tier, r.valid_to is None) for r in history.customer_history(staged, none).orderBy("version").collect()]

    # The fourth message repeats the first byte for byte, so only the fifth brings GOLD back.
    assert tiers(sent) == [(1, "GOLD", False), (2, "BASIC", False), (3, "GOLD", True)]
    assert tiers(sent[:4]) == [(1, "GOLD", False), (2, "BASIC", True)]
    replayed = [(*m[:4], m[4] + 100, *m[5:]) for m in sent]
    assert tiers(sent + replayed) == tiers(sent)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_by_tier_when_ordered(spark, scratch, scale):
    folder = data_dir(scale)
    got = {r.membership_tier: tuple(r)[1:] for r in jobs.sales_by_tier_when_ordered(spark, folder, scratch).collect()}
    wh = Warehouse(spark, snapshot_dir=folder, root=scratch)
    people = sorted(wh.table("dim_customers").collect(), key=lambda r: r.customer_id)
    uuid, stored, by = {r.customer_id: r.customer_uuid for r in people}, {}, defaultdict(list)
    for r in people:
        stored.setdefault(r.customer_uuid, r.membership_tier)
    for u, version, profile, since, _ in collected(jobs.customer_history(spark, folder)):
        by[u].append((since, version, profile[CUSTOMER_ATTRS.index("membership_tier")]))
    want = defaultdict(lambda: [set(), 0, None, None])
    for f in wh.table("fact_orders").collect():
        if f.customer_id in uuid:
            who = uuid[f.customer_id]
            past = [v for v in by[who] if f.ordered_at and v[0] and v[0] <= f.ordered_at]
            sums = want[max(past)[2] if past else stored[who]]
            sums[0].add(who)
            sums[1] += 1
            for k, x in ((2, f.final_amount), (3, f.profit)):
                if x is not None:
                    sums[k] = x + (sums[k] or 0)
    assert got == {tier: (len(s[0]), *s[1:]) for tier, s in want.items()}
