"""Expected revenue against the plain formula, on whole tables and on made-up facts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from orderlake.operators.late_revenue import expected_revenue
from orderlake.sources.warehouse import Warehouse

from .conftest import data_dir

DAY = dt.timedelta(days=1)


def expected(facts):
    """facts: (order date, load date, amount)."""
    first, last = min(i for _, i, _ in facts), max(i for _, i, _ in facts)
    by = defaultdict(lambda: defaultdict(Decimal))
    for day, loaded, amount in facts:
        by[day][max((loaded - day).days, 0)] += amount
    upto = lambda day, age: sum(v for a, v in by[day].items() if a <= age)
    factors = []
    for k in range((last - first).days):
        days = [d for d in by if first <= d <= last - (k + 1) * DAY]
        before, after = sum(upto(d, k) for d in days), sum(upto(d, k + 1) for d in days)
        factors.append(float(after) / float(before) if before else 1.0)
    out = {}
    for day in [d for d in by if d <= last]:
        known = expectation = float(sum(by[day].values()))
        for factor in factors[(last - day).days:]:
            expectation *= factor
        out[day] = (known, expectation)
    return out


def check(got, want):
    assert {r.order_date for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert (float(r.known_revenue), r.expected_revenue) == pytest.approx(want[r.order_date], rel=1e-9)


def test_made_up_facts(spark):
    rng, start = random.Random(2), dt.date(2026, 1, 10)
    facts = []
    for _ in range(300):
        day = start + rng.randrange(-8, 24) * DAY
        loaded = max(start, min(day + int(rng.expovariate(0.4)) * DAY, start + 20 * DAY))
        facts.append((day, loaded, Decimal(rng.randrange(100, 9999)) / 100))
    rows = [(d, dt.datetime.combine(i, dt.time(23, 59)), a) for d, i, a in facts] + [(None, dt.datetime(2027, 1, 1), Decimal(1)), (start, None, Decimal(1)), (start, dt.datetime(2027, 1, 1), None)]
    table = spark.createDataFrame(rows, "order_date date, ingested_at timestamp_ntz, final_amount decimal(10,2)")
    check(expected_revenue(table).collect(), expected(facts))
    assert expected_revenue(table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd"])
def test_whole_table(spark, scale):
    fact = Warehouse(spark, data_dir(scale)).table("fact_orders")
    facts = [(r.order_date, r.ingested_at.date(), r.final_amount) for r in fact.collect() if None not in (r.order_date, r.ingested_at, r.final_amount)]
    check(expected_revenue(fact).collect(), expected(facts))
