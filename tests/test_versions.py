"""Tables written anew: readers change over at once, later loads append to the new version."""

from __future__ import annotations

import datetime as dt

from orderlake.plans.events import apply_delivery_updates
from orderlake.sources.warehouse import Warehouse

from .conftest import data_dir


def days(spark, *numbers):
    return spark.createDataFrame([(dt.date(2026, 1, n),) for n in numbers], "sale_date date")


def read(wh):
    return sorted(r.sale_date.day for r in wh.table("stale_days").collect())


def test_replaced_table(spark, scratch):
    wh = Warehouse(spark, root=scratch)
    wh.append("stale_days", days(spark, 1, 2))
    wh.replace("stale_days", wh.table("stale_days").where("sale_date > '2026-01-01'"))
    wh.append("stale_days", days(spark, 5))
    assert read(wh) == [2, 5] == read(Warehouse(spark, root=scratch))
    days(spark, 9).write.parquet(f"{scratch}/stale_days.v2/_temporary/0")  # a write that broke off
    assert read(wh) == [2, 5]
    wh.replace("stale_days", wh.table("stale_days").limit(0))
    assert read(wh) == []


def test_delivery_updates_twice(spark, scratch):
    folder = data_dir("odd")
    first = sorted(map(str, apply_delivery_updates(spark, folder, scratch).collect()))
    assert sorted(map(str, apply_delivery_updates(spark, folder, scratch).collect())) == first
    assert len(first) == Warehouse(spark, folder).table("fact_orders").count()
