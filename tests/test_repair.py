"""A repaired warehouse has no violations, keeps its revenue, and needs no second repair."""

from __future__ import annotations

from collections import defaultdict

import pytest

from orderlake.operators.quality import integrity_report
from orderlake.operators.repair import DIMENSION_KEYS
from orderlake.plans.repair import warehouse_repair
from orderlake.sources.warehouse import Warehouse

from .conftest import data_dir


def expected(wh):
    """Facts and the dimension ids they should hold, by plain Python."""
    moved = {}
    for table, (id_col, keys) in DIMENSION_KEYS.items():
        groups = defaultdict(list)
        for r in wh.table(table).collect():
            groups[tuple(r[k] for k in keys)].append(r[id_col])
        moved[id_col] = {i: min(ids) for ids in groups.values() for i in ids}
    first = {}
    for f in sorted(wh.table("fact_orders").collect(), key=lambda f: f.order_id):
        first.setdefault(f.order_uuid, f)
    return {f.order_id: {**f.asDict(), **{c: ids.get(f[c]) for c, ids in moved.items()}} for f in first.values()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair(spark, scratch, scale):
    folder = data_dir(scale)
    want = expected(Warehouse(spark, folder))
    got = warehouse_repair(spark, folder, scratch).collect()
    assert {r.order_id: r.asDict() for r in got} == {k: {c: f[c] for c in got[0].asDict()} for k, f in want.items()} and len(got) == len(want)

    wh = Warehouse(spark, folder, scratch)
    assert {f.order_id: f.asDict() for f in wh.table("fact_orders").collect()} == want
    tables = [wh.table(t) for t in ("dim_customers", "dim_products", "dim_time", "dim_locations", "fact_orders")]
    assert integrity_report(*tables, dict.fromkeys([*DIMENSION_KEYS, "fact_orders"], "t")).isEmpty()
    before = [sorted(map(str, t.collect())) for t in tables]
    warehouse_repair(spark, folder, scratch)
    assert [sorted(map(str, wh.table(t).collect())) for t in ("dim_customers", "dim_products", "dim_time", "dim_locations", "fact_orders")] == before
