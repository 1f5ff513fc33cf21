"""Sales kept by adding equal a fresh aggregate: after several batches, a broken-off load and a replay."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.operators import reports
from orderlake.plans import additive
from orderlake.sources import warehouse as wh_module
from orderlake.sources.topics import read_topic_dumps
from orderlake.sources.warehouse import Warehouse

from .conftest import data_dir

NOW = dt.datetime(2026, 6, 1, 12, 0)


def fresh(wh):
    rows = reports.daily_sales(wh.table("fact_orders"), wh.table("dim_time"), wh.table("dim_products"), wh.table("dim_locations"))
    return sorted(map(str, rows.select(additive.summed_daily_sales(wh).columns).collect()))


def test_batches_stop_and_replay(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, folder, scratch)
    messages = read_topic_dumps(spark, folder)
    additive.ingest_adding(messages.where("topic <> 'ecom.orders' or offset % 3 = 0"), wh, NOW)

    append = wh_module.Warehouse.append

    def stopping(self, name, df):
        if name == "fact_orders":
            raise RuntimeError("stopped")
        append(self, name, df)

    monkeypatch.setattr(wh_module.Warehouse, "append", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        additive.ingest_adding(messages.where("topic = 'ecom.orders' and offset % 3 = 1"), wh, NOW)
    monkeypatch.setattr(wh_module.Warehouse, "append", append)
    summed = lambda: sorted(map(str, additive.summed_daily_sales(wh).collect()))
    assert summed() == fresh(wh)
    before = wh.table("fact_orders").count()
    additive.ingest_adding(messages, wh, NOW)  # the rest, with what has loaded once more
    assert wh.table("fact_orders").count() > before
    assert summed() == fresh(wh)
    additive.compact_parts(wh)
    assert summed() == fresh(wh) and wh.table("sales_parts").count() == len(fresh(wh))


def test_streamed(spark, scratch):
    folder = data_dir("sf0.001")
    got = sorted(map(str, additive.daily_sales_by_adding(spark, folder, scratch, NOW, max_files_per_trigger=2).collect()))
    assert got == fresh(Warehouse(spark, folder, scratch))
