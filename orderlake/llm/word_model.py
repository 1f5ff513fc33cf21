"""Hierarchical Pitman-Yor language model of words: how probable is a text, given a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import Words, dealt, joined, packed, prime_from, runs, slices, unpacked
from orderlake.llm.storage import Scratch, with_small_batches

# The token after each text's last word; it also stands before the first.
END = np.uint64(0)
# Customers of one dish in one restaurant up to which table counts are drawn exactly.
_SEATED = 256
# Slices whose counts one task merges.
_MERGED = 512
# Sums of logarithms travel as whole numbers of this unit.
_UNIT = 2.0 ** -30
_COUNTS = "part long, salt long, words binary, sizes binary, contexts binary, counts binary, others binary"
_MODEL = _COUNTS + ", tables array<binary>, roots array<binary>"
_OTHERS = "house long, others binary, totals array<binary>"
_AFTER = "house long, before binary, words binary, rare binary, places binary, docs binary"
_ASKED = "part long, salt long, words binary, sizes binary, contexts binary, places binary, docs binary, others binary, totals array<binary>"


@dataclass(frozen=True)
class Hyper:
    """Discounts and strengths of the context restaurants and of the one above them."""

    discount: float = 0.8
    strength: float = 1.0
    root_discount: float = 0.8
    root_strength: float = 1.0


@dataclass(frozen=True)
class WordModel:
    """A fitted model: seating by word in ``table``, and what all its words share.

    ``frequent`` are the fingerprints of words whose restaurants' totals every task gets: ``customers`` per restaurant, ``tables``
    per sample and restaurant. The last of these is empty, for words never seen. ``others`` has the totals of all other words'
    restaurants, dealt to ``houses`` (null without such words). ``root`` per sample: customers and tables above.
    """

    table: DataFrame
    hyper: Hyper
    parts: int
    tokens: int
    words: int
    frequent: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    root: np.ndarray
    shares: np.ndarray
    others: DataFrame | None
    houses: int


def fit(docs: DataFrame, hyper: Hyper = Hyper(), rarest: int = 1 << 18, samples: int = 4, burn_in: int = 3,
        tokens_per_part: int = 1 << 22) -> WordModel:
    """Learn how words follow each other in the whole texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Tokens are words ``[^\\x20\\x09-\\x0D]+`` with A-Z in lower case, and one end for each text (a null text is empty).
    Every word has a restaurant, whose customers are the tokens after it. All restaurants have one parent, which has a
    customer for each of their tables; above it, all known words and one unknown are equally likely. Words that make up one in
    ``rarest`` tokens or more are ``rarest`` at most, however large the corpus, so all tasks get the totals of their
    restaurants. Those of all other words are kept in a table; this changes where they are looked up, not what they are.

    Seating is sampled by Gibbs. Given the rest, a dish's number of tables depends on its customers and on how likely
    a new table is; generalised Stirling numbers count the seatings, so the number is drawn in one step
    (beyond 256 customers, the expected further tables are added). Words are dealt to parts by fingerprint. A
    part samples its own dishes and takes its tables for a fair share of all; the totals that probabilities need
    are exact, summed over parts afterwards. Draws are seeded by part: a task that runs again gives the same seating.
    """
    docs = _texts(docs)
    scratch = Scratch(docs.sparkSession, "word-model")
    seen = scratch.write(docs.mapInArrow(partial(_frequent, rarest), "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"), F.count("*").alias("slices")), "frequent")
    total = seen.where("word is null").first()
    tokens, n_slices = (total.n, total.slices) if total else (0, 0)
    # At most `rarest` words can be this frequent.
    frequent = np.array([r.word for r in seen.where("word is not null").where(F.col("n") * rarest >= tokens).select("word").collect()], np.int64)
    frequent = np.sort(frequent.view(np.uint64))
    scratch.drop(seen)
    parts = prime_from(tokens // tokens_per_part + 1)

    salts = -(-n_slices // _MERGED)
    counts = docs.mapInArrow(partial(_slice_counts, frequent, parts), _COUNTS)
    shown = len(frequent)
    while salts > 1:
        counts = counts.withColumn("salt", F.pmod("salt", F.lit(salts))).groupBy("part", "salt").applyInArrow(
            lambda group: _merged_counts(group, shown), _COUNTS)
        salts = -(-salts // _MERGED)

    def seated(group: pa.Table) -> pa.Table:
        return _seated(group, hyper, parts, shown, samples, burn_in)

    table = scratch.write(counts.groupBy("part").applyInArrow(seated, _MODEL), "seating")
    sums = table.mapInArrow(partial(_totals, shown), "kind string, at long, n array<long>").groupBy("kind", "at").agg(
        F.array(*[F.sum(F.col("n")[k]) for k in range(samples + 1)]).alias("n")).collect()
    by_context, root, shares = np.zeros((len(frequent) + 1, samples + 1), np.int64), np.zeros((2, samples + 1), np.int64), np.zeros(parts, np.int64)
    for kind, at, n in sums:
        if kind == "part":
            shares[at] = n[0]
        else:
            (by_context if kind == "context" else root)[at] = n
    rest = tokens - int(by_context[:, 0].sum())
    # Their tokens meet there word by word, not in counts, so a house has fewer than a part.
    houses = prime_from(8 * rest // tokens_per_part + 1)
    others = scratch.write(table.mapInArrow(partial(_other_totals, shown, houses), _OTHERS).groupBy("house").applyInArrow(
        _merged_totals, _OTHERS), "other-restaurants") if rest else None
    return WordModel(table, hyper, parts, tokens, int(root[0, 0]), frequent, by_context[:, 0], by_context[:, 1:].T, root[:, 1:].T,
                     -(-shares // (2 * tokens_per_part)), others, houses)


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """Each text's log10 probability: (doc_id, n_tokens, n_known, base_score, score).

    ``n_known`` counts the tokens that the model's corpus has. ``base_score`` takes each token alone, by its
    count plus one; ``score`` is the log10 probability under the fitted model, each token's predictive
    probability averaged over the sampled seatings. Null and empty texts consist of their end. Rows without a doc_id are left
    out; rows that repeat one give one row with their sums.

    Each slice of texts sends its tokens to the parts that hold their words, and each part returns one sum for each text. A
    part whose words make up much of all text is held by several tasks, each with some of the slices. Tokens after a word that
    isn't frequent first fetch the totals of its restaurant.
    """
    docs = _texts(docs)
    spread = np.maximum(model.shares, 1)
    asked = docs.mapInArrow(partial(_slice_tokens, model.frequent, spread, model.others is not None), _ASKED)
    if model.others is not None:
        frequent, samples = model.frequent, len(model.root)
        after = docs.mapInArrow(partial(_after_others, frequent, model.houses), _AFTER)
        asked = asked.unionAll(model.others.groupBy("house").cogroup(after.groupBy("house")).applyInArrow(
            lambda totals, texts: _with_totals(totals, texts, frequent, samples, spread), _ASKED))
    copies = F.get(F.array(*[F.lit(int(x)) for x in spread]), F.col("part").cast("int")) if len(spread) < 1000 else None
    if copies is None:
        of_part = docs.sparkSession.createDataFrame([(k, int(x)) for k, x in enumerate(spread) if x > 1], "part long, copies int")
        held = model.table.join(of_part, "part", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    else:
        held = model.table.withColumn("copies", copies)
    held = held.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies").cast("long") - 1))).drop("copies")
    shards = prime_from(2 * model.parts)
    shared = {k: getattr(model, k) for k in ("hyper", "tokens", "words", "customers", "tables", "root")}

    def answered(seating: pa.Table, texts: pa.Table) -> pa.Table:
        return _answered(seating, texts, shards, **shared)

    sums = asked.groupBy("part", "salt")
    found = held.groupBy("part", "salt").cogroup(sums).applyInArrow(answered, "shard long, docs binary, sums array<binary>")
    return found.groupBy("shard").applyInArrow(_by_text, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def _texts(docs: DataFrame) -> DataFrame:
    return with_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a slice: each token's fingerprint, the one before it, and its text's row."""
    words = Words.of(batch.column("text"), lower=True)
    lengths = np.diff(words.first) + 1
    tokens = np.full(int(lengths.sum()), END)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(lengths) - 1] = False
    tokens[inner] = words.hashes()
    return tokens, np.concatenate([[END], tokens[:-1]]), np.repeat(np.arange(len(lengths)), lengths)


def _frequent(rarest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with at least half the share that a restaurant takes, and the number of all tokens (under null)."""
    for batch in slices(batches):
        tokens, _, _ = _tokens(batch)
        words, counts = np.unique(tokens, return_counts=True)
        often = counts * 2 * rarest >= len(tokens)
        yield pa.RecordBatch.from_arrays([pa.array([None, *words[often].view(np.int64).tolist()], pa.int64()),
                                          pa.array(np.concatenate([[len(tokens)], counts[often]]))], ["word", "n"])


def _contexts(before: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The restaurant of each token, by the word before it: frequent words' first, then those of the other words, also returned."""
    at = np.searchsorted(frequent, before)
    rest = np.append(frequent, END)[at] != before
    rest |= at == len(frequent)
    others, place = np.unique(before[rest], return_inverse=True)
    at[rest] = len(frequent) + place
    return at, others


def _renumbered(contexts: np.ndarray, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts with only those other words numbered that occur among them, and which these are."""
    contexts, rest = contexts.copy(), contexts >= frequent
    used, place = np.unique(contexts[rest], return_inverse=True)
    contexts[rest] = frequent + place
    return contexts, used - frequent


def _counted(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct words, restaurants per word, and for each pair of both its restaurant and count."""
    distinct, index = np.unique(words, return_inverse=True)
    keys = index.astype(np.int64) << 32 | contexts
    if counts is None:
        pairs, counts = np.unique(keys, return_counts=True)
    else:
        order = np.argsort(keys, kind="stable")
        begin, _ = runs(keys[order])
        pairs, counts = keys[order][begin], np.add.reduceat(counts[order], begin) if len(begin) else counts
    return distinct, np.bincount(pairs >> 32, minlength=len(distinct)), pairs & 0xFFFFFFFF, counts


def _small(values: np.ndarray) -> bytes:
    return packed(values.astype(np.int32), ordered=False)


def _sums(values: np.ndarray) -> list[bytes]:
    """Each row of a table of counts or sums, which come in no order."""
    return [packed(x, ordered=False) for x in values]


def _slice_counts(frequent: np.ndarray, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part, how often its words follow each restaurant's in a slice."""
    for batch in slices(batches):
        tokens, before, _ = _tokens(batch)
        contexts, others = _contexts(before, frequent)
        words, sizes, contexts, counts = _counted(tokens, contexts)
        salt = int(batch.column("doc_id")[0].as_py()) + len(tokens)
        first = np.cumsum(sizes) - sizes
        rows = []
        for part, at in dealt((words % np.uint64(parts)).astype(np.int64)):
            pairs = _ranges(first[at], sizes[at])
            own, used = _renumbered(contexts[pairs], len(frequent))
            rows.append((part, salt, packed(words[at]), _small(sizes[at]), _small(own), packed(counts[pairs], ordered=False), packed(others[used])))
        yield _batch(rows, _COUNTS)


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices first, first + 1, ... of each range, one after another."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    names, types = zip(*[x.split() for x in schema.split(", ")])
    return pa.RecordBatch.from_arrays([pa.array(list(x), kinds[t]) for x, t in zip(zip(*rows) if rows else [[]] * len(names), types)], list(names))


def _gathered(group: pa.Table, frequent: int) -> tuple[np.ndarray, ...]:
    """The counts of several slices as those of one, and the other words that are contexts in them."""
    words, contexts, counts = [], [], []
    others = np.unique(joined(group["others"].to_pylist(), np.uint64))
    for row in group.select(["words", "sizes", "contexts", "counts", "others"]).to_pylist():
        words.append(np.repeat(unpacked(row["words"], np.uint64), unpacked(row["sizes"], np.int32)))
        own = unpacked(row["contexts"], np.int32).astype(np.int64)
        rest = own >= frequent
        own[rest] = frequent + np.searchsorted(others, unpacked(row["others"], np.uint64))[own[rest] - frequent]
        contexts.append(own)
        counts.append(unpacked(row["counts"]))
    return *_counted(np.concatenate(words), np.concatenate(contexts), np.concatenate(counts)), others


def _merged_counts(group: pa.Table, frequent: int) -> pa.Table:
    words, sizes, contexts, counts, others = _gathered(group, frequent)
    row = (group["part"][0].as_py(), group["salt"][0].as_py(), packed(words), _small(sizes), _small(contexts), packed(counts, ordered=False), packed(others))
    return pa.Table.from_batches([_batch([row], _COUNTS)])


def seating_numbers(discount: float, most: int) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: in how many ways, weighted, c customers fill t tables."""
    out = np.full((most + 1, most + 1), -np.inf)
    out[1, 1] = 0.0
    t = np.arange(1, most + 1)
    for c in range(1, most):
        with np.errstate(divide="ignore", invalid="ignore"):
            out[c + 1, 1:] = np.logaddexp(out[c, :-1], np.where(t <= c, np.log(np.maximum(c - discount * t, 0)), 0) + out[c, 1:])
    return out


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, numbers: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A number of tables for each dish, given its customers and the weight of a new table."""
    tables = np.minimum(customers, 1)
    held = np.minimum(customers, len(numbers) - 1)
    for count, at in dealt(held):
        if count < 2:
            continue
        for k in range(0, len(at), 1 + (1 << 20) // count):
            some = at[k:k + 1 + (1 << 20) // count]
            chance = numbers[count, 1:count + 1] + np.log(weight[some])[:, None] * np.arange(1, count + 1)
            chance = np.cumsum(np.exp(chance - chance.max(1, keepdims=True)), axis=1)
            tables[some] = 1 + (chance < random.random(len(some))[:, None] * chance[:, -1:]).sum(1)
    many = np.flatnonzero(customers > held)
    now, further, goal = held[many].astype(float), tables[many].astype(float), customers[many]
    while (now < goal).any():
        then = np.minimum(now * 1.25, goal)
        further += (then - now) * weight[many] / (weight[many] + (now + then) / 2 - discount * further)
        now = then
    tables[many] = further
    return tables


def _seated(group: pa.Table, hyper: Hyper, parts: int, frequent: int, samples: int, burn_in: int) -> pa.Table:
    """Sampled table counts of one part's words, in their restaurants and in the parent."""
    words, sizes, contexts, counts, others = _gathered(group, frequent)
    part = group["part"][0].as_py()
    random = np.random.default_rng(part)
    numbers, above = seating_numbers(hyper.discount, _SEATED), seating_numbers(hyper.root_discount, _SEATED)
    word, first = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes) - sizes
    even = 1 / (len(words) * parts + 1)
    tables, shared = np.minimum(counts, 1), np.flatnonzero(counts > 1)
    # A small restaurant may have no other dish: its own tables here must not stand for some in other parts.
    share = np.where(contexts[shared] < frequent, 1, parts)
    roots, kept = np.ones(len(words), np.int64), []
    for turn in range(burn_in + samples):
        upward = np.add.reduceat(tables, first)
        roots = draw_tables(upward, np.full(len(words), (hyper.root_strength + hyper.root_discount * roots.sum() * parts) * even),
                            hyper.root_discount, above, random)
        # What a new table weighs leaves out the dish's own tables.
        own = tables[shared]
        rest = upward[word[shared]] - own
        likely = (rest - hyper.root_discount * np.minimum(roots[word[shared]], rest)
                  + (hyper.root_strength + hyper.root_discount * roots.sum() * parts) * even) / (hyper.root_strength + upward.sum() * parts)
        in_use = np.bincount(contexts, tables, frequent + len(others)) * parts
        tables[shared] = draw_tables(counts[shared], (hyper.strength + hyper.discount * (in_use[contexts[shared]] - own * share)) * likely,
                                     hyper.discount, numbers, random)
        if turn >= burn_in:
            upward = np.add.reduceat(tables, first)
            kept.append((_small(tables), packed(np.minimum(roots, upward), ordered=False)))
    row = (part, 0, packed(words), _small(sizes), _small(contexts), packed(counts, ordered=False), packed(others),
           [x for x, _ in kept], [x for _, x in kept])
    return pa.Table.from_batches([_batch([row], _MODEL)])


def _totals(frequent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Customers and sampled tables per frequent word's restaurant; distinct words, customers and tables of the parent; tokens per part."""
    for batch in batches:
        for row in batch.to_pylist():
            contexts, counts = unpacked(row["contexts"], np.int32), unpacked(row["counts"])
            tables = [unpacked(x, np.int32) for x in row["tables"]]
            roots = [unpacked(x) for x in row["roots"]]
            by = np.stack([np.bincount(contexts, x, frequent)[:frequent].astype(np.int64) for x in (counts, *tables)], axis=1)
            used = np.flatnonzero(by[:, 0])
            n = [*by[used].tolist(), [len(roots[0]), *[int(x.sum()) for x in tables]], [0, *[int(x.sum()) for x in roots]],
                 [int(counts.sum())] + [0] * len(tables)]
            yield pa.RecordBatch.from_arrays([pa.array(["context"] * len(used) + ["root", "root", "part"]),
                                              pa.array([*used.tolist(), 0, 1, row["part"]]), pa.array(n, pa.list_(pa.int64()))], ["kind", "at", "n"])


def _other_totals(frequent: int, houses: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Customers and sampled tables that a part adds to each restaurant of a word that isn't frequent."""
    for batch in batches:
        for row in batch.to_pylist():
            contexts, others = unpacked(row["contexts"], np.int32), unpacked(row["others"], np.uint64)
            rest = contexts >= frequent
            n = np.stack([np.bincount(contexts[rest] - frequent, x[rest], len(others)).astype(np.int64)
                          for x in (unpacked(row["counts"]), *[unpacked(x, np.int32) for x in row["tables"]])])
            yield _batch([(house, packed(others[at]), _sums(n[:, at])) for house, at in dealt((others % np.uint64(houses)).astype(np.int64))],
                         _OTHERS)


def _merged_totals(group: pa.Table) -> pa.Table:
    others, totals = _summed([(unpacked(r["others"], np.uint64), np.stack([unpacked(x) for x in r["totals"]])) for r in group.to_pylist()])
    return pa.Table.from_batches([_batch([(group["house"][0].as_py(), packed(others), _sums(totals))], _OTHERS)])


def _slice_tokens(frequent: np.ndarray, spread: np.ndarray, split: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A slice's tokens by part; with ``split``, only those after frequent words."""
    for batch in slices(batches):
        ids = batch.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, batch = ids[order], batch.take(pa.array(order))
        tokens, before, text = _tokens(batch)
        salt = int(ids[0]) + len(tokens)
        contexts = np.minimum(_contexts(before, frequent)[0], len(frequent))
        if split:
            tokens, contexts, text = (x[contexts < len(frequent)] for x in (tokens, contexts, text))
        yield _by_part(tokens, contexts, text, ids, spread, salt)


def _by_part(tokens: np.ndarray, contexts: np.ndarray, text: np.ndarray, ids: np.ndarray, spread: np.ndarray, salt: int,
             frequent: int = 0, others: np.ndarray | None = None, totals: np.ndarray | None = None) -> pa.RecordBatch:
    """Tokens by the part of their word: distinct words, and for each token its restaurant and text."""
    words, index = np.unique(tokens, return_inverse=True)
    order = np.argsort(index.astype(np.int64) * len(ids) + text)
    contexts, text = contexts[order], text[order]
    sizes = np.bincount(index, minlength=len(words))
    first, rows = np.cumsum(sizes) - sizes, []
    for part, at in dealt((words % np.uint64(len(spread))).astype(np.int64)):
        some = _ranges(first[at], sizes[at])
        docs, places = np.unique(text[some], return_inverse=True)
        own, extra = contexts[some], (b"", [])
        if others is not None:
            own, used = _renumbered(own, frequent)
            extra = packed(others[used]), _sums(totals[:, used])
        rows.append((part, salt % int(spread[part]), packed(words[at]), _small(sizes[at]), _small(own), _small(places), packed(ids[docs]), *extra))
    return _batch(rows, _ASKED)


def _after_others(frequent: np.ndarray, houses: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A slice's tokens after words that aren't frequent, by the house of the word before."""
    for batch in slices(batches):
        tokens, before, text = _tokens(batch)
        rest = np.flatnonzero(_contexts(before, frequent)[0] >= len(frequent))
        rest = rest[np.argsort(before[rest], kind="stable")]
        tokens, before, text = tokens[rest], before[rest], batch.column("doc_id").to_numpy()[text[rest]]
        rows = []
        for house, at in dealt((before % np.uint64(houses)).astype(np.int64)):
            # Most are frequent words, whose place in their list is much shorter than a fingerprint.
            words, rare = _contexts(tokens[at], frequent)
            docs, places = np.unique(text[at], return_inverse=True)
            rows.append((house, packed(before[at]), _small(words), packed(rare), _small(places), packed(docs)))
        yield _batch(rows, _AFTER)


def _words_of(places: np.ndarray, frequent: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The fingerprints of words numbered by ``_contexts``."""
    out, rest = np.empty(len(places), np.uint64), places >= len(frequent)
    out[~rest], out[rest] = frequent[places[~rest]], others[places[rest] - len(frequent)]
    return out


def _with_totals(seats: pa.Table, texts: pa.Table, frequent: np.ndarray, samples: int, spread: np.ndarray) -> pa.Table:
    """A house's tokens, dealt to the parts of their words with the totals of their restaurants."""
    before, tokens, docs = joined(texts["before"].to_pylist(), np.uint64), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row in texts.select(["words", "rare", "places", "docs"]).to_pylist():
        tokens.append(_words_of(unpacked(row["words"], np.int32), frequent, unpacked(row["rare"], np.uint64)))
        docs.append(unpacked(row["docs"])[unpacked(row["places"], np.int32)])
    others, place = np.unique(before, return_inverse=True)
    totals = np.zeros((samples + 1, len(others)), np.int64)
    for row in seats.to_pylist():
        _, here, there = np.intersect1d(others, unpacked(row["others"], np.uint64), assume_unique=True, return_indices=True)
        totals[:, here] = np.stack([unpacked(x) for x in row["totals"]])[:, there]
    ids, text = np.unique(np.concatenate(docs), return_inverse=True)
    salt = int(others[0] >> np.uint64(1)) if len(others) else 0
    return pa.Table.from_batches([_by_part(np.concatenate(tokens), len(frequent) + place, text, ids, spread, salt, len(frequent), others, totals)])


def _answered(seating: pa.Table, texts: pa.Table, shards: int, hyper: Hyper, tokens: int, words: int, customers: np.ndarray,
              tables: np.ndarray, root: np.ndarray) -> pa.Table:
    """Sums for each text over the tokens of one part: tokens, known ones, and both scores."""
    even = 1 / (words + 1)
    unseen = (hyper.root_strength + hyper.root_discount * root[:, 1]) * even / (hyper.root_strength + root[:, 0])
    back = (hyper.strength + hyper.discount * tables) / (hyper.strength + customers)
    known = keys = counts = np.zeros(0, np.int64)
    frequent, others = len(customers) - 1, np.zeros(0, np.uint64)
    if seating.num_rows:
        row = seating.to_pylist()[0]
        known, sizes, counts = unpacked(row["words"], np.uint64), unpacked(row["sizes"], np.int32), unpacked(row["counts"])
        contexts, first, others = unpacked(row["contexts"], np.int32), np.cumsum(sizes) - sizes, unpacked(row["others"], np.uint64)
        keys = np.repeat(np.arange(len(known)), sizes) << 32 | contexts
        seats = np.stack([unpacked(x, np.int32) for x in row["tables"]])
        alone = np.append(np.add.reduceat(counts, first), 0)
        parent = (np.add.reduceat(seats, first, axis=1) - hyper.root_discount * np.stack([unpacked(x) for x in row["roots"]])) \
            / (hyper.root_strength + root[:, :1]) + unseen[:, None]
        parent = np.column_stack([parent, unseen])
        direct = np.column_stack([counts - hyper.discount * seats, np.zeros(len(seats))])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> None:
        if not held:
            return
        word, context, doc, size, weight = (np.concatenate(x, axis=-1) for x in zip(*held))
        held.clear()
        if len(known):
            at = np.minimum(np.searchsorted(known, word), len(known) - 1)
            at = np.where(known[at] == word, at, len(known))
            pair = np.minimum(np.searchsorted(keys, at << 32 | context), len(keys) - 1)
            pair = np.where(keys[pair] == (at << 32 | context), pair, len(keys))
            count = alone[at]
            chance = sum(direct[s][pair] / (hyper.strength + size) + weight[s] * parent[s][at] for s in range(len(back))) / len(back)
        else:
            count = np.zeros(len(word), np.int64)
            chance = (weight * unseen[:, None]).mean(0)
        docs, place = np.unique(doc, return_inverse=True)
        logs = np.log10((count + 1) / (tokens + words + 1)), np.log10(chance)
        found.append((docs, np.stack([np.bincount(place), np.bincount(place, count > 0),
                                      *[np.rint(np.bincount(place, x) / _UNIT) for x in logs]]).astype(np.int64)))

    for row in texts.select(["words", "sizes", "contexts", "places", "docs", "others", "totals"]).to_pylist():
        context = unpacked(row["contexts"], np.int32).astype(np.int64)
        if row["others"]:
            own, asked, totals = context - frequent, unpacked(row["others"], np.uint64), np.stack([unpacked(x) for x in row["totals"]])
            size, weight = totals[0][own], ((hyper.strength + hyper.discount * totals[1:]) / (hyper.strength + totals[0]))[:, own]
            _, here, there = np.intersect1d(asked, others, assume_unique=True, return_indices=True)
            place = np.full(len(asked), len(others))
            place[here] = there
            context = frequent + place[own]
        else:
            size, weight = customers[context], back[:, context]
        held.append((np.repeat(unpacked(row["words"], np.uint64), unpacked(row["sizes"], np.int32)), context,
                     unpacked(row["docs"])[unpacked(row["places"], np.int32)], size, weight))
        if sum(len(x[0]) for x in held) > 1 << 19:
            flush()
    flush()
    if not found:
        return pa.table({"shard": pa.array([], pa.int64()), "docs": pa.array([], pa.binary()), "sums": pa.array([], pa.list_(pa.binary()))})
    docs, sums = _summed(found)
    rows = [(shard, packed(docs[at]), _sums(sums[:, at])) for shard, at in dealt(docs % shards)]
    return pa.Table.from_batches([_batch(rows, "shard long, docs binary, sums array<binary>")])


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    docs, sums = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found], axis=1)
    order = np.argsort(docs, kind="stable")
    begin, _ = runs(docs[order])
    return docs[order][begin], np.add.reduceat(sums[:, order], begin, axis=1)


def _by_text(group: pa.Table) -> pa.Table:
    docs, sums = _summed([(unpacked(r["docs"]), np.stack([unpacked(x) for x in r["sums"]])) for r in group.select(["docs", "sums"]).to_pylist()])
    return pa.table({"doc_id": docs, "n_tokens": sums[0], "n_known": sums[1], "base_score": sums[2] * _UNIT, "score": sums[3] * _UNIT})
