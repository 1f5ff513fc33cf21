"""First-arrival selection and insert-if-absent, the two halves of a load that never updates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL = ["partition", "offset"]


def first_by_arrival(df: DataFrame, key: str | list[str], order: list[str] = ARRIVAL) -> DataFrame:
    """One row per key: the earliest by ``order`` (arrival order, ``(partition, offset)``).

    Written as ``min`` over a struct that leads with the ordering columns: a sort aggregate with a
    map-side partial step, so a hot key is folded before the shuffle instead of landing whole in one task (unlike ``row_number`` over a key window, or ``dropDuplicates``,
    which keeps an arbitrary row).
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in rest]).alias("_row"))
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order], "_first._row.*")
            .select(*df.columns))


def null_safe_condition(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def named_by(existing: DataFrame, rows: DataFrame, key: str | list[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``existing`` whose key occurs in ``rows``.

    The keys of ``rows`` are the side that the planner may broadcast, so a small batch doesn't
    shuffle a large table: only rows that match go on.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = rows.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    same = [existing[k].eqNullSafe(wanted[f"_k_{k}"]) if null_safe else existing[k] == wanted[f"_k_{k}"] for k in keys]
    return existing.join(wanted, reduce(lambda a, b: a & b, same), "left_semi")


def new_rows(incoming: DataFrame, existing: DataFrame, key: str | list[str], null_safe: bool = False) -> DataFrame:
    """Incoming rows whose key is not in ``existing`` (``INSERT ... ON CONFLICT DO NOTHING``).

    A left anti join with the existing keys that ``incoming`` names: only key columns are scanned,
    and nulls match nulls when ``null_safe`` is set.
    """
    keys = [key] if isinstance(key, str) else list(key)
    right = named_by(existing.select(*keys), incoming, keys, null_safe)
    if null_safe:
        return incoming.join(right, null_safe_condition(incoming, right, keys), "left_anti")
    return incoming.join(right, keys, "left_anti")
