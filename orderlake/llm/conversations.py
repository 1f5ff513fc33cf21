"""Find faults in conversations and repair their structure with the cheapest edits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import Scratch

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# What a kept message may be: a first system message, one from the user, one from the assistant, neither.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
# Where a repaired conversation stands: before its first message, or after one of these roles.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_NEXT = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
_ROLE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
# Symbols of a message: its role, the same for a truncated one, and one for all that have to go.
MUST_GO = 8
SYMBOLS = 9
BLOCK = 4
_FAR = 99


@dataclass(frozen=True)
class Repair:
    """``report``, a row for each conversation, and ``edits``, a row for each edit (see ``repair_conversations``)."""

    report: DataFrame
    edits: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair conversations so that an optional system message comes first, then user and assistant by turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Messages are taken by turn,
    null turns first, those of equal turn by role and text. A null role or text counts as one space. A message's
    first fault counts: blank, duplicate (same role and text as an earlier one), truncated (doesn't end in
    ``.``, ``!`` or ``?``). Roles go by their first letter.

    Edits keep a message (free), give it the role due (2), delete it (3; blank and duplicate ones have to go) or insert
    an empty message (2); a truncated message that stays costs 1. Of the cheapest series of edits, the one whose
    letters (K, R, D, I) come first in ASCII is chosen.

    ``report``: conv_id, messages, gaps (turns missing between the first and the last), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost and audit (the edits' letters). ``edits``: conv_id,
    step, edit, turn, role and text after the edit; the repaired conversation is what isn't deleted, by step. Rows
    without a conv_id form one conversation. An empty table gives empty ones.

    Of each message, one number goes to the task that chooses the edits; texts join the edits afterwards, so that a very
    long conversation never has to fit a task. The least costs of the rest of a conversation form a vector over the
    states above. Less its minimum, it is one of a few, so the step over every block of four symbols is
    looked up in a table made once, from the end to the start; blocks are opened again, symbol by symbol, to choose edits.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(x).cast("string"), F.lit(" ")).alias(x) for x in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ending = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(ending == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"))
    ordered = scratch.write(rows.repartition("conv_id").withColumn("fault", fault).withColumns({
        "at": F.row_number().over(in_order), "new_turn": ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))}), "ordered")

    role = F.coalesce(*[F.when(F.left("role", F.lit(1)) == x, k) for k, x in enumerate("sua")], F.lit(OTHER))
    state = F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNotNull(), 2).otherwise(0)
    count = lambda condition: F.count_if(condition).cast("long")
    gathered = ordered.groupBy("conv_id").agg(
        count(F.lit(True)).alias("messages"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("turn").isNotNull() & F.col("new_turn")), F.lit(0).cast("long")).alias("gaps"),
        *[count(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.col("at").cast("long") * 16 + state * 4 + role)).alias("codes"))
    steps = "array<struct<edit: string, at: int, role: string>>"
    kinds = {x.name: x.dataType.simpleString() for x in gathered.schema}
    kept = [x for x in kinds if x != "codes"]
    chosen = scratch.write(gathered.mapInArrow(_chosen, ", ".join(f"{x} {kinds[x]}" for x in kept) + f", illegal long, cost long, audit string, steps {steps}"), "chosen")
    edits = chosen.select("conv_id", F.posexplode("steps").alias("step", "e")).select("conv_id", "step", "e.edit", "e.at", F.col("e.role").alias("due"))
    told = ordered.select(F.col("conv_id").alias("of"), F.col("at").alias("place"), "turn", "role", "text")
    edits = edits.join(told, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("at") == F.col("place")), "left").select(
        "conv_id", "step", "edit", "turn", F.coalesce("due", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(chosen.drop("steps"), edits)


def _inserted(costs: list[int]) -> list[int]:
    """Least costs where messages may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[_NEXT[q]]) for q, c in enumerate(costs)]
    return costs


def _options(symbol: int, q: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a message in a state: edit, cost, next state; in ASCII order of the edits."""
    out = [(DELETE, DELETE_COST, q)]
    if symbol != MUST_GO:
        extra, role = TRUNCATED_COST * (symbol // 4), symbol % 4
        if (role == SYSTEM and q == START) or (role == USER and _NEXT[q] == AFTER_USER) or (role == ASSISTANT and q == AFTER_USER):
            out.append((KEEP, extra, role + 1))
        out.append((REROLE, extra + REROLE_COST, _NEXT[q]))
    return out


@dataclass(frozen=True)
class Tables:
    """Cost vectors less their minimum, by number, and the steps between them.

    ``one`` and ``block``: for a vector after a symbol (after a block) and that symbol (block), the vector before it and
    what the minimum gains. ``moves``: for the vector after a symbol, the symbol and the state before it, the edits up to it.
    """

    vectors: list[tuple[int, ...]]
    one: np.ndarray
    block: np.ndarray
    moves: dict[tuple[int, int, int], tuple[str, int]]


@cache
def tables() -> Tables:
    """Transitions for every symbol and for every block of ``BLOCK`` symbols."""
    last = tuple(_inserted([0, _FAR, _FAR, 0]))
    vectors, numbers, one, moves = [last], {last: 0}, [], {}
    for after in vectors:  # grows while new vectors are found
        steps = []
        for symbol in range(SYMBOLS):
            full = _inserted([min(cost + after[to] for _, cost, to in _options(symbol, q)) for q in range(4)])
            least = min(full)
            before = tuple(x - least for x in full)
            if before not in numbers:
                numbers[before] = len(vectors)
                vectors.append(before)
            steps.append((numbers[before], least))
            for q in range(4):
                moves[numbers[after], symbol, q] = _edits(symbol, q, full, after)
        one.append(steps)
    single = np.array(one)
    block = np.stack([np.repeat(np.arange(len(vectors))[:, None], SYMBOLS ** BLOCK, 1), np.zeros((len(vectors), SYMBOLS ** BLOCK), int)], axis=2)
    codes = np.arange(SYMBOLS ** BLOCK)
    for k in range(BLOCK):  # the last symbol is a block's lowest digit
        step = single[block[:, :, 0], codes // SYMBOLS ** k % SYMBOLS]
        block = np.stack([step[:, :, 0], block[:, :, 1] + step[:, :, 1]], axis=2)
    return Tables(vectors, single, block, moves)


def _edits(symbol: int, q: int, full: list[int], after: tuple[int, ...]) -> tuple[str, int]:
    """The ASCII-least cheapest edits up to and with a symbol, and the state they lead to."""
    done = ""
    while True:
        ways = {edit: to for edit, cost, to in _options(symbol, q) if cost + after[to] == full[q]}
        if INSERT_COST + full[_NEXT[q]] == full[q]:
            ways[INSERT] = _NEXT[q]
        edit = min(ways)
        done, q = done + edit, ways[edit]
        if edit != INSERT:
            return done, q


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """Least cost and the ASCII-least audit of a conversation's symbols."""
    t = tables()
    head = len(symbols) % BLOCK
    blocks = (symbols[head:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
    now, cost, ends = 0, 0, []
    for block in reversed(blocks):
        ends.append(now)
        now, gained = t.block[now, block].tolist()
        cost += gained
    ends.append(now)
    for symbol in symbols[:head][::-1]:
        now, gained = t.one[now, symbol].tolist()
        cost += gained
    cost += t.vectors[now][START]

    audit, q, start = [], START, 0
    for stop, end in zip(range(head, len(symbols) + 1, BLOCK), reversed(ends)):
        part, after = symbols[start:stop].tolist(), [end]
        for symbol in part[:0:-1]:
            after.append(int(t.one[after[-1], symbol, 0]))
        for symbol, vector in zip(part, reversed(after)):
            edits, q = t.moves[vector, symbol, q]
            audit.append(edits)
        start = stop
    while q not in (START, AFTER_ASSISTANT):
        audit.append(INSERT)
        q = _NEXT[q]
    return cost, "".join(audit)


def _steps(audit: str, symbols: list[int]) -> list[dict]:
    """Each edit with the message it is about (none for inserted ones) and the role it gives."""
    out, at, q = [], 0, START
    for edit in audit:
        at += edit != INSERT
        role = None
        if edit in (INSERT, REROLE):
            q = _NEXT[q]
            role = _ROLE[q]
        elif edit == KEEP:
            q = symbols[at - 1] % 4 + 1
        out.append({"edit": edit, "at": at if edit != INSERT else None, "role": role})
    return out


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("edit", pa.string()), ("at", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        found = []
        for codes in batch.column("codes"):
            codes = codes.values.to_numpy() & 15
            roles = codes % 4
            legal = ((roles[:-1] != ASSISTANT) & (roles[1:] == roles[:-1] + 1) & (roles[1:] != OTHER)) | ((roles[:-1] == ASSISTANT) & (roles[1:] == USER))
            symbols = np.minimum(codes, MUST_GO)
            cost, audit = cheapest_edits(symbols)
            found.append((int((~legal).sum()), cost, audit, _steps(audit, symbols.tolist())))
        columns = [pa.array(list(x), k) for x, k in zip(zip(*found) if found else [[]] * 4, (pa.int64(), pa.int64(), pa.string(), kind))]
        kept = [x for x in batch.schema.names if x != "codes"]
        yield pa.RecordBatch.from_arrays([batch.column(x) for x in kept] + columns, [*kept, "illegal", "cost", "audit", "steps"])
