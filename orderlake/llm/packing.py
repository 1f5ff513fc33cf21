"""Pack texts into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import Scratch

_BINS = "capacity int, used int, pieces array<struct<doc_id: long, start: long, n_tokens: int>>"


def sequence_cost(capacity: int, fixed: int = 64, attention_length: int = 8192) -> float:
    """What training on one sequence costs, in tokens: attention grows with the square of its length.

    At ``attention_length`` it costs as much as all other work on the tokens. ``fixed`` comes with each sequence.
    """
    return fixed + capacity * (1 + capacity / attention_length)


def pack_sequences(lengths: DataFrame, capacities: Sequence[int] = (2048, 4096, 8192), cost_per_sequence: int = 64,
                   attention_length: int = 8192, pieces_per_group: int = 50000) -> DataFrame:
    """Best-fit packing into sequences of the given capacities: (capacity, used, pieces).

    ``lengths`` has ``doc_id`` and ``n_tokens``; other columns are ignored, and so are rows without an
    id or tokens. Texts longer than the largest capacity are cut into full sequences and a rest.
    ``pieces`` names each part by its doc_id, first token and number of tokens; together they cover
    every token of every text once. A row that is there twice is packed twice.

    Longest pieces go first. Each goes to the open sequence that it fills best; where none has room, to
    a new one of the capacity that costs least (see ``sequence_cost``) for each token that the piece
    and those still to come would fill, without counting on a piece for two sequences. At the end each sequence takes the
    smallest capacity that holds it. Groups of about ``pieces_per_group`` rows, dealt by a hash, are
    packed apart: a group leaves no more than a few sequences half full.
    """
    capacities = sorted(set(capacities))
    rows = lengths.where("doc_id is not null and n_tokens > 0").select(F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"))
    rows = Scratch(lengths.sparkSession, "packing").write(rows, "lengths")  # counting tokens once
    groups = rows.count() // pieces_per_group + 1

    def packed(group: pa.Table) -> pa.Table:
        return _packed(group, {c: sequence_cost(c, cost_per_sequence, attention_length) for c in capacities})

    return (rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(groups))).groupBy("group")
            .applyInArrow(packed, _BINS))


def _plan(sizes: list[int], later: list[int], at: int, capacity: int) -> list[int]:
    """A sequence that takes piece ``at`` and then, again and again, the longest later one that fits and isn't planned for.

    ``sizes`` holds the pieces' lengths below zero, in order; ``later`` leads from each piece to the next unplanned one.
    """
    plan, room = [], capacity
    while at < len(sizes):
        plan.append(at)
        room += sizes[at]
        at = bisect_left(sizes, -room, at + 1) if room else len(sizes)
        while later[at] != at:
            later[at] = later[later[at]]
            at = later[at]
    return plan


def _packed(group: pa.Table, costs: dict[int, float]) -> pa.Table:
    capacities, bins, pieces = list(costs), [], []
    largest = capacities[-1]
    for doc_id, n in zip(group.column("doc_id").to_pylist(), group.column("n_tokens").to_pylist()):
        for start in range(0, n, largest):
            size = min(largest, n - start)
            pieces.append((size, doc_id, start))
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    sizes, later = [-p[0] for p in pieces], list(range(len(pieces) + 1))
    room: list[tuple[int, int]] = []  # free tokens and number of each open sequence, in order
    for k, piece in enumerate(pieces):
        at = bisect_left(room, (piece[0], -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            plans = {c: _plan(sizes, later, k, c) for c in capacities if c >= piece[0]}
            free = min(plans, key=lambda c: (costs[c] / -sum(sizes[x] for x in plans[c]), c))
            for x in plans[free]:
                later[x] = x + 1
            number = len(bins)
            bins.append([])
        bins[number].append(piece)
        if free > piece[0]:
            insort(room, (free - piece[0], number))
    used = [sum(p[0] for p in b) for b in bins]
    return pa.table({
        "capacity": pa.array([capacities[bisect_left(capacities, u)] for u in used], pa.int32()), "used": pa.array(used, pa.int32()),
        "pieces": pa.array([[{"doc_id": d, "start": s, "n_tokens": n} for n, d, s in b] for b in bins],
                           pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int32())])))})
