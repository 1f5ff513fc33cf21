"""Conversation repair against an exhaustive search, and on a small table of made-up chats with faults."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pytest

from orderlake.llm import conversations as c


def searched(symbols):
    """Least (cost, audit) over all edits, message by message."""
    @cache
    def best(at, q, inserted):
        ways = []
        if at == len(symbols):
            if q in (c.START, c.AFTER_ASSISTANT):
                ways.append((0, ""))
        else:
            role, extra = symbols[at] % 4, symbols[at] // 4
            tries = [("D", 3, q)]
            if symbols[at] != c.MUST_GO:
                due = 2 if q == 2 else 1
                tries.append(("R", 2 + extra, due + 1))
                if role == due or (role == 0 and q == 0):
                    tries.append(("K", extra, role + 1))
            for edit, cost, to in tries:
                rest = best(at + 1, to, 0)
                ways.append((cost + rest[0], edit + rest[1]))
        if inserted < 3:
            rest = best(at, 3 if q == 2 else 2, inserted + 1)
            ways.append((2 + rest[0], "I" + rest[1]))
        return min(ways, default=(10 ** 6, ""))

    return best(0, 0, 0)


def test_edits_equal_exhaustive_search():
    rng = np.random.default_rng(0)
    for length in [*range(10)] * 40 + [60]:
        symbols = rng.integers(0, c.SYMBOLS, length) if rng.random() < 0.5 else rng.choice([1, 2, 5, 8], length)
        assert c.cheapest_edits(symbols) == searched(tuple(symbols.tolist()))


def repaired(spark, rows, schema="conv_id long, turn long, role string, text string, cost string"):
    """Reports and repaired messages by conversation; one column clashes with a result's."""
    done = c.repair_conversations(spark.createDataFrame([(*r, "clash") for r in rows], schema))
    chats = {}
    for r in sorted(done.edits.collect(), key=lambda r: r.step):
        if r.edit != "D":
            chats.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in done.report.collect()}, chats


def test_faults_and_repairs(spark):
    # Made-up chats, damaged on purpose.
    rows = [(1, 2, "assistant", "Yes."), (1, 1, "user", "Is it?"), (1, 0, "system", "Be brief."),
            (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 5, "assistant", " \t\n"), (2, 6, "assistant", "Hi, I am "),
            (3, None, None, None), (3, None, "user", ""), (4, 3, "assistant", "So?"), (5, 1, "tool", "Out.")]
    report, chats = repaired(spark, rows)
    assert chats[1] == [("system", "Be brief."), ("user", "Is it?"), ("assistant", "Yes.")] and report[1].audit == "KKK"
    assert chats[2] == [("user", "Hello."), ("assistant", "Hi, I am ")]
    assert (report[2].gaps, report[2].blank, report[2].duplicate, report[2].truncated, report[2].illegal, report[2].cost) == (4, 1, 1, 1, 2, 7)
    assert 3 not in chats and (report[3].gaps, report[3].blank, report[3].audit) == (0, 2, "DD")
    assert chats[4] == [("user", ""), ("assistant", "So?")] and report[4].audit == "IK"
    assert report[5].audit == "D" and report[5].cost == 3


def test_long_conversation(spark):
    rows = [(1, k, "user" if k % 2 else "system", f"Line {k}." if k % 7 else "Same.") for k in range(5000)]
    report, chats = repaired(spark, rows)
    assert re.fullmatch("s?(ua)+", "".join(r[0] for r, _ in chats[1]))
    symbols = np.array([8 if k % 7 == 0 and k not in (0, 7) else k % 2 for k in range(5000)])
    assert (report[1].cost, report[1].audit) == c.cheapest_edits(symbols)
    assert report[1].messages == 5000


def test_no_messages(spark):
    assert repaired(spark, []) == ({}, {})


@pytest.mark.parametrize("length", [0, 1, 4, 5, 8])
def test_tables_cover_every_length(length):
    assert c.cheapest_edits(np.array([1, 2] * 4, int)[:length])[1] == ("KK" * 4)[:length] + "I" * (length % 2)
