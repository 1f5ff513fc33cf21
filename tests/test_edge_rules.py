"""Rules for odd rows: facts without an order date, awkward text in extracts, text after a payload."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from .conftest import data_dir
from orderlake.functions.timestamps import zoneless
from orderlake.operators.enrich import fulfilment
from orderlake.operators.events import conform
from orderlake.plans import exports, nightly, reporting
from orderlake.schemas import EVENT_SPECS


def test_backfill_counts_facts_without_an_order_date(spark):
    folder, days = data_dir("odd"), F.col("sale_date").between("2025-11-01", "2025-12-31")
    measures = ["sale_date", "category", "region", "total_orders", "total_revenue"]
    stored = nightly.daily_sales_backfill(spark, folder, from_date=dt.date(2025, 11, 1), to_date=dt.date(2025, 12, 31))
    fresh = reporting.daily_sales(spark, folder).where(days).select(measures)
    assert fresh.count() and stored.where(days).select(measures).exceptAll(fresh).count() == 0
    assert fresh.exceptAll(stored.select(measures)).count() == 0


def test_extracts_keep_awkward_text(spark, scratch):
    # Made-up text of each kind that CSV readers tend to change.
    rows = [(1, " a ", 'q"q'), (2, "", "back\\slash"), (3, None, "line\nbreak"), (4, '""', "\r\nx"), (5, "\\", '\\"')]
    table = spark.createDataFrame(rows, "k int, a string, b string")
    exports.write_extract(table, f"{scratch}/extract")
    assert sorted(map(tuple, exports.read_extract(spark, f"{scratch}/extract", table.schema).collect())) == rows


def test_orders_without_a_status_ship(spark):
    rows = spark.sql("SELECT TIMESTAMP_NTZ'2025-01-01 00:00:00' AS t, s FROM VALUES (NULL), ('PLACED'), ('SHIPPED') AS v(s)")
    shipped = fulfilment(F.col("t"), F.col("s"), F.lit(2))["shipped_at"].isNotNull()
    assert {r.s: r.y for r in rows.select("s", shipped.alias("y")).collect()} == {None: True, "PLACED": False, "SHIPPED": True}


def test_text_after_a_payload_is_malformed(spark):
    spec = EVENT_SPECS["ecom.customers"]
    good = json.dumps({k: None for k in spec.required} | {spec.uuid_field: "u"})
    values = [good, f" {good}\n", f"{good} xyz", good + good, good + "}", good + "]", good + ","]  # deliberately corrupted
    rows = spark.createDataFrame([(k, bytearray(v.encode())) for k, v in enumerate(values)], "k int, value binary")
    assert [r.reason for r in conform(rows, spec).orderBy("k").collect()] == [None] * 2 + ["malformed"] * 5


def test_a_line_break_ends_no_timestamp(spark):
    rows = spark.createDataFrame([("2025-01-01T00:00:00",), ("2025-01-01T00:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(zoneless(F.col("t"))).collect()] == [False, True]
