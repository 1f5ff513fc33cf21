"""The word model against plain counts and a dictionary version of its predictive probabilities."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlake.llm import queries, word_model
from orderlake.llm.arrays import Words, unpacked

SCHEMA = "doc_id long, text string, n_tokens string"


def made_up_texts(seed=1, texts=120):
    """Texts in which some words follow others more often than by chance."""
    rng = random.Random(seed)
    names = [a + b for a, b in itertools.product("abcdef", "xyz")]
    out = []
    for _ in range(texts):
        words = [rng.choice(names)]
        while rng.random() < 0.95:
            words.append(names[(names.index(words[-1]) * 5 + rng.choice((1, 1, 1, 2, 9))) % len(names)])
        out.append(" ".join(words))
    return out


def table(spark, texts):
    """Texts with a column that clashes with one of the result."""
    return spark.createDataFrame([(k, x, "clash") for k, x in enumerate(texts)], SCHEMA)


def print_of(word):
    import pyarrow as pa
    return int(Words.of(pa.array([word]), lower=True).hashes()[0]) if word else int(word_model.END)


def predictive(model):
    """chance(word, word before), averaged over samples, from the stored seating."""
    h, seats, count = model.hyper, defaultdict(dict), Counter()
    roots = {}
    for row in model.table.collect():
        sizes = unpacked(row.sizes, np.int32)
        words = np.repeat(unpacked(row.words, np.uint64), sizes)
        tables = [unpacked(x, np.int32) for x in row.tables]
        before = [int(x) for x in (*model.frequent, *unpacked(row.others, np.uint64))]
        for k, (w, u, c) in enumerate(zip(words, unpacked(row.contexts, np.int32), unpacked(row.counts))):
            count[int(w), before[u]] = int(c)
            seats[int(w)][before[u]] = [int(t[k]) for t in tables]
        for k, w in enumerate(unpacked(row.words, np.uint64)):
            roots[int(w)] = [int(unpacked(x)[k]) for x in row.roots]
    samples = range(len(model.root))

    def chance(word, before):
        u, out = print_of(before), 0
        customers = sum(c for (_, v), c in count.items() if v == u)
        for s in samples:
            all_tables = sum(x[s] for by in seats.values() for x in by.values())
            here = sum(by[u][s] for by in seats.values() if u in by)
            word_tables = sum(x[s] for x in seats.get(print_of(word), {}).values())
            top = roots.get(print_of(word), [0] * len(samples))[s]
            parent = (word_tables - h.root_discount * top + (h.root_strength + h.root_discount * sum(r[s] for r in roots.values()))
                      / (len(roots) + 1)) / (h.root_strength + all_tables)
            mine = seats.get(print_of(word), {}).get(u, [0] * len(samples))[s]
            out += (count[print_of(word), u] - h.discount * mine + (h.strength + h.discount * here) * parent) / (h.strength + customers)
        return out / len(samples)

    return chance


@pytest.mark.parametrize("settings", [{}, {"rarest": 12, "tokens_per_part": 300}])
def test_scores_equal_predictive_probabilities(spark, settings):
    texts = made_up_texts()
    model = word_model.fit(table(spark, texts), **settings)
    chance = predictive(model)
    known = {w for x in texts for w in x.split()} | {None}
    for before in ("ax", None, "new"):
        assert sum(chance(w, before) for w in known) + chance("never seen", before) == pytest.approx(1)
    asked = [texts[0].upper(), "ax new", "", None, "by  by\tfz\n"]
    got = {r.doc_id: r for r in word_model.score_texts(table(spark, asked), model).collect()}
    count = Counter(w for x in texts for w in [*x.split(), None])
    n, v = sum(count.values()), len(count)
    for k, text in enumerate(asked):
        words = [*(text or "").lower().split(), None]
        assert (got[k].n_tokens, got[k].n_known) == (len(words), sum(w in count for w in words))
        assert got[k].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words), abs=1e-7)
        assert got[k].score == pytest.approx(sum(math.log10(chance(w, b)) for b, w in zip([None, *words], words)), abs=1e-6)


def test_rare_words_have_their_own_followers(spark):
    texts = [f"{a}{k} {b}{k}" for k in range(40) for a, b in ("px", "qy") for _ in range(3)]
    model = word_model.fit(table(spark, texts), rarest=10)
    got = {r.doc_id: r.score for r in word_model.score_texts(table(spark, ["p7 x7", "p7 x8", "p8 x7"]), model).collect()}
    assert len(model.frequent) == 1 and got[0] > max(got[1], got[2]) + 1


def test_tokens_after_rare_words_travel_in_few_bytes():
    import pyarrow as pa
    rng = random.Random(3)
    words = [f"rare{rng.randrange(10 ** 9)} {rng.choice('abcdefgh')}" for _ in range(20000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(200), "text": [" ".join(words[k::200]) for k in range(200)]})
    frequent = np.sort(np.array([print_of(x) for x in "abcdefgh"], np.uint64))
    sent = [x for b in word_model._after_others(frequent, 3, iter([batch])) for c in b.columns[1:] for x in c.to_pylist()]
    # A fingerprint has 8 bytes, so that of the word before leaves 3 for the token and its text.
    assert sum(map(len, sent)) < 11 * 20000


def test_order_of_words_lowers_perplexity(spark):
    model = word_model.fit(table(spark, made_up_texts(1, 400)))
    got = word_model.score_texts(table(spark, made_up_texts(2, 60)), model).collect()
    score, base, n = (sum(r[x] for r in got) for x in ("score", "base_score", "n_tokens"))
    assert 10 ** (-score / n) < 0.6 * 10 ** (-base / n)


def test_counts_merge_in_any_number_of_steps(spark, monkeypatch):
    texts = table(spark, made_up_texts(texts=60)).repartition(12)
    once = word_model.fit(texts)
    monkeypatch.setattr(word_model, "_MERGED", 2)
    steps = word_model.fit(texts)
    assert once.tokens == steps.tokens and (once.customers == steps.customers).all() and (once.tables == steps.tables).all()


def test_table_counts_follow_the_seating_distribution():
    numbers, rng = word_model.seating_numbers(0.5, 8), np.random.default_rng(0)
    weight, customers = 0.7, 4
    chance = Counter()  # every way to seat four customers one by one, each table weighed by the seats it has taken
    def seat(left, sizes, mass):
        if not left:
            chance[len(sizes)] += mass
            return
        seat(left - 1, [*sizes, 1], mass * weight)
        for k, size in enumerate(sizes):
            seat(left - 1, [*sizes[:k], size + 1, *sizes[k + 1:]], mass * (size - 0.5))
    seat(customers, [], 1.0)
    drawn = Counter(word_model.draw_tables(np.full(40000, customers), np.full(40000, weight), 0.5, numbers, rng).tolist())
    for tables, mass in chance.items():
        assert drawn[tables] / 40000 == pytest.approx(mass / sum(chance.values()), abs=0.01)


def test_no_texts_repeats_and_long_words(spark):
    nothing = word_model.fit(table(spark, []))
    assert [r.score for r in word_model.score_texts(table(spark, ["a b"]), nothing).collect()] == [0.0]
    model = word_model.fit(table(spark, ["a b", "x" * 5000 + " b " * 3000]))
    assert word_model.score_texts(table(spark, []), model).count() == 0
    twice = spark.createDataFrame([(7, "a b"), (7, "b"), (None, "a")], "doc_id long, text string")
    assert [(r.doc_id, r.n_tokens) for r in word_model.score_texts(twice, model).collect()] == [(7, 5)]
    assert word_model.score_texts(table(spark, ["b " * 200000]), model).first().n_tokens == 200001


def test_report_learns_from_six_sevenths(spark, scratch):
    texts = made_up_texts(texts=40)
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.text_probabilities(spark, scratch).collect()}
    held_out = {k for k in range(40) if zlib.crc32(str(k).encode()) % 7 == 2}
    assert {k for k, r in got.items() if r.held_out} == held_out and len(got) == 40
    assert {r.train_tokens for r in got.values()} == {sum(len(re.findall(r"\S+", x)) + 1 for k, x in enumerate(texts) if k not in held_out)}
