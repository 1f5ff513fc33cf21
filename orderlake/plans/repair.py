"""Repair a warehouse and check that nothing is left to mend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import repair
from ..session import materialize
from ..sources.warehouse import Warehouse
from .ingest import open_warehouse


def repair_warehouse(wh: Warehouse) -> None:
    """Merge repeated dimension rows, drop facts stored twice and correct the ids that facts hold.

    Each table is written anew. The fact comes first: the ids it then holds are in the old dimensions as well
    as in the new ones, so a run that stops halfway leaves a warehouse that reads well and repairs to the same result.
    """
    kept = {}
    for table, (id_col, keys) in repair.DIMENSION_KEYS.items():
        kept[id_col] = materialize(repair.kept_ids(wh.table(table), id_col, keys), "kept-ids")
    wh.replace("fact_orders", repair.repaired_fact(wh.table("fact_orders"), kept))
    for table, (id_col, _) in repair.DIMENSION_KEYS.items():
        wh.replace(table, repair.repaired_dimension(wh.table(table), id_col, kept[id_col]))


def warehouse_repair(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Repair the warehouse; returns each fact that stays with its dimension ids."""
    wh = open_warehouse(spark, source_dir, warehouse_root, "warehouse_repair")
    repair_warehouse(wh)
    return wh.table("fact_orders").select("order_id", "order_uuid", *[id_col for id_col, _ in repair.DIMENSION_KEYS.values()])
