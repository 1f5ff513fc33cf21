"""Similarity join of texts on their word shingles, with adaptive multi-match prefixes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import (Words, components, dealt, joined, mixed, packed, prime_from, runs, slices, unpacked,
                                  window_hashes, window_starts)
from orderlake.llm.graph import connected_components
from orderlake.llm.storage import Scratch, with_small_batches

# Shingles in more texts than this all count as common, whatever their number.
COMMON = 16
# Further matches that a prefix may ask for.
MATCHES = (1, 2, 4, 8, 16)
# Texts compared with each other in one task.
BLOCK = 1024
# Shingles are 64-bit numbers, or 32-bit ones of a named group.
_ROWS = "key long, docs binary, shingles binary, counts binary, set_keys binary, group long"
_PROFILE = ("doc_id long, n_shingles long, set_key binary, matches int, reach int, "
            "prefix array<long>, shingles binary")


def similar_texts(docs: DataFrame, words: int = 5, min_percent: int = 80,
                  shingles_per_group: int = 1 << 20) -> DataFrame:
    """Texts linked, directly or through others, by a Jaccard similarity of ``min_percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text's set holds its distinct
    runs of ``words`` words ``[^\\x20\\x09-\\x0D]+``, A-Z in lower case; a shorter text is one run,
    and a text without words (or null) has an empty set and no links. Returns one row per row of
    ``docs`` with an id: doc_id, n_shingles and component_id (the smallest doc_id reachable).

    1. Shingles are counted over the corpus. Those of one text only can't be shared; they fill a
       text's prefix first, and a text with enough of them needs no comparison at all. The other
       texts keep their rarest shared shingles as prefix: any similar text has one of them too.
    2. Each text lengthens its prefix as far as its candidates' estimated cost asks for, and demands
       as many more matches. Texts that meet in a prefix form families, which tasks compare in
       blocks: first the prefixes, then, for pairs with enough matches, the whole sets.
    3. Equal sets are compared once, and links become components.

    Nothing is capped: large families are dealt to more tasks, never cut.
    """
    docs = with_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    scratch = Scratch(docs.sparkSession, "similar")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 << int(size // (6 * shingles_per_group)).bit_length()
    shards = prime_from(2 * groups)

    def counted(group: pa.Table) -> pa.Table:
        return _counted(groups, shards, group)

    def profiles(shard: pa.Table) -> pa.Table:
        return _profiles(min_percent, shard)

    texts = scratch.write(
        docs.mapInArrow(partial(_shingles, words, groups, shards), _ROWS).groupBy("key").applyInArrow(counted, _ROWS)
        .groupBy("key").applyInArrow(profiles, _PROFILE), "profiles")
    equal = scratch.write(texts.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "equal")
    apart = texts.where("matches > 0").join(equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    families = _families(apart, scratch)
    links = _links(texts, families, min_percent, scratch)
    joined_to = connected_components(links)
    out = (texts.select("doc_id", "n_shingles", "set_key").join(equal, "set_key", "left")
           .join(joined_to.withColumnRenamed("id", "first_id"), "first_id", "left")
           .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))
    out = scratch.write(out, "result")
    scratch.drop(texts, equal, families)
    return out


def _shingles(size: int, groups: int, shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingles, dealt to groups by fingerprint, and its set's key, to its shard."""
    bits = groups.bit_length() - 1
    for batch in slices(batches):
        batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))
        ids = batch.column("doc_id").to_numpy()
        words = Words.of(batch.column("text"), lower=True)
        hashes, first = words.hashes(), words.first
        at, text = window_starts(first, size)
        runs_of = window_hashes(hashes, size)[at]
        bounds = np.searchsorted(text, np.arange(len(ids) + 1))
        sets = []
        for k in range(len(ids)):
            if first[k + 1] - first[k] >= size:
                sets.append(np.unique(runs_of[bounds[k]:bounds[k + 1]]))
            else:
                n = int(first[k + 1] - first[k])
                sets.append(window_hashes(hashes[first[k]:first[k + 1]], n) + np.uint64(n) if n else np.zeros(0, np.uint64))
        counts = np.array([len(x) for x in sets], np.int64)
        every, text = np.concatenate(sets), np.repeat(np.arange(len(ids)), counts)
        sums = np.array([(x.sum(), mixed(x).sum()) for x in sets], np.uint64).reshape(-1, 2)
        rows = [(groups + shard, packed(ids[k]), None, packed(counts[k]), sums[k].tobytes(), None)
                for shard, k in dealt(ids % shards)]
        # A shingle of more texts than COMMON in this slice alone is common: the rest needn't be counted.
        order = np.argsort(every, kind="stable")
        begin, end = runs(every[order])
        spare = np.zeros(len(every), bool)
        spare[order[np.arange(len(order)) - np.repeat(begin, end - begin) > COMMON]] = True
        group = (every >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(every), np.int64)
        code = (group << 32) | ((every << np.uint64(bits)) >> np.uint64(32)).astype(np.int64)
        counted, known = np.flatnonzero(~spare), np.flatnonzero(spare)
        rows += [(g, packed(ids[text[k]]), code[k].astype(np.uint32).tobytes(), None, None, None)
                 for g, k in ((g, counted[k]) for g, k in dealt(group[counted]))]
        rows += [(groups + shard, packed(ids[text[k]]), code[k].tobytes(), np.full(len(k), COMMON + 1, np.uint8).tobytes(), None, None)
                 for shard, k in ((s, known[k]) for s, k in dealt(ids[text[known]] % shards))]
        yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, r)) for r in rows], schema=_SCHEMA)


_SCHEMA = pa.schema([("key", pa.int64())] + [(x, pa.binary()) for x in ("docs", "shingles", "counts", "set_keys")] + [("group", pa.int64())])


def _counted(groups: int, shards: int, group: pa.Table) -> pa.Table:
    """For the shards of their texts, the shingles that other texts have too, with the number of texts."""
    key = group.column("key")[0].as_py()
    if key >= groups:
        return group.set_column(0, "key", pa.array(np.full(len(group), key - groups)))
    docs = joined(group.column("docs").to_pylist(), np.int64)
    codes = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in group.column("shingles")])
    order = np.argsort(codes, kind="stable")
    begin, end = runs(codes[order])
    texts = np.repeat(np.minimum(end - begin, COMMON + 1), end - begin).astype(np.uint8)
    shared = np.sort(order[texts > 1])
    count = np.empty(len(codes), np.uint8)
    count[order] = texts
    rows = []
    for shard, k in dealt(docs[shared] % shards):
        k = shared[k]
        k = k[np.argsort(docs[k], kind="stable")]
        rows.append({"key": shard, "docs": packed(docs[k]), "counts": count[k].tobytes(),
                     "shingles": codes[k].tobytes(), "group": key})
    return pa.Table.from_pylist(rows, schema=_SCHEMA)


def _profiles(percent: int, shard: pa.Table) -> pa.Table:
    """Each text's shared shingles, rarest first, with its prefix; none where no text can be similar."""
    rows = shard.to_pylist()
    sizes, parts = [r for r in rows if r["set_keys"] is not None], [r for r in rows if r["set_keys"] is None]
    ids, counts = joined([r["docs"] for r in sizes], np.int64), joined([r["counts"] for r in sizes], np.int64)
    keys = b"".join(r["set_keys"] for r in sizes)
    docs = joined([r["docs"] for r in parts], np.int64)
    codes = np.concatenate([np.zeros(0, np.int64)] + [
        np.frombuffer(r["shingles"], np.int64) if r["group"] is None
        else np.frombuffer(r["shingles"], np.uint32) | np.int64(r["group"] << 32) for r in parts])
    texts = np.frombuffer(b"".join(r["counts"] for r in parts), np.uint8)
    order = np.lexsort((codes, texts, docs))
    docs, codes, texts = docs[order], codes[order], texts[order]
    begin, end = np.searchsorted(docs, ids, side="left"), np.searchsorted(docs, ids, side="right")
    out = []
    for k, n in enumerate(counts.tolist()):
        row = {"doc_id": int(ids[k]), "n_shingles": n, "set_key": keys[16 * k:16 * k + 16], "matches": 0, "reach": 0}
        shared, own = codes[begin[k]:end[k]], n - int(end[k] - begin[k])
        # Of n shingles, a similar text has n * percent / 100 at least: one more than it may lack is a sure match.
        reach = n - -(-n * percent // 100) + 1 - own
        if n and reach > 0 and len(shared):
            cost = np.cumsum(texts[begin[k]:end[k]].astype(np.int64) - 1)
            # At most cost / m texts share m shingles of the prefix; each is a comparison of whole sets.
            fits = [m for m in MATCHES if reach + m - 1 <= len(shared)] or [1]
            m = min(fits, key=lambda m: cost[min(reach + m - 1, len(shared)) - 1] / m * len(shared) + m * COMMON)
            row |= {"matches": m, "reach": reach, "prefix": shared[:reach + m - 1], "shingles": packed(np.sort(shared))}
        out.append(row)
    return pa.Table.from_pylist(out, schema=pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("matches", pa.int32()),
        ("reach", pa.int32()), ("prefix", pa.list_(pa.int64())), ("shingles", pa.binary())]))


def _families(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Texts that may have a similar one: (doc_id, family, parts), by the prefix shingles they share."""
    met = scratch.write(texts.select("doc_id", F.explode(F.slice("prefix", 1, F.least("reach", F.size("prefix")))).alias("shingle")), "prefixes")
    least = scratch.write(met.groupBy("shingle").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
                          .where("n > 1").drop("n"), "least")
    links = met.join(least, "shingle").where("doc_id <> least").select("doc_id", "least").distinct()
    member = connected_components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    member = scratch.write(member, "members")
    parts = scratch.write(member.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")), "sizes")
    families = scratch.write(member.join(parts, "family"), "families")
    scratch.drop(met, least, member, parts)
    return families


def _links(texts: DataFrame, families: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links between similar texts of a family; enough of them to connect all that are connected."""
    tasks = 4 * families.count() // BLOCK + 1
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    # A family of several parts meets in pairs of parts; small families share tasks.
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks)))
                        .otherwise(F.xxhash64("family", F.least(k, part), F.greatest(k, part))))

    def compared(task: pa.Table) -> pa.Table:
        return _compared(percent, task)

    members = texts.select("doc_id", "n_shingles", "matches", "prefix", "shingles").join(families, "doc_id")
    return (members.withColumn("task", F.explode(pairs)).drop("parts").groupBy("task")
            .applyInArrow(compared, "doc_id long, other_id long"))


def _compared(percent: int, task: pa.Table) -> pa.Table:
    task = task.take(np.lexsort((task.column("doc_id").to_numpy(), task.column("family").to_numpy())))
    ids, sizes, matches = (task.column(x).to_numpy() for x in ("doc_id", "n_shingles", "matches"))
    prefixes, sets = task.column("prefix").to_numpy(), task.column("shingles")
    left, right = [], []
    for begin, end in zip(*runs(task.column("family").to_numpy())):
        asked, n = matches[begin:end], sizes[begin:end]
        met = _shared(list(prefixes[begin:end])) >= np.minimum(asked[:, None], asked)
        np.fill_diagonal(met, False)
        live = np.flatnonzero(met.any(axis=1))
        if not len(live):
            continue
        both, n, met = _shared([unpacked(sets[int(begin + k)].as_py()) for k in live]), n[live], met[np.ix_(live, live)]
        a, b = np.nonzero(met & (both * (100 + percent) >= percent * (n[:, None] + n)))
        root = components(len(live), a, b)
        apart = np.flatnonzero(root != np.arange(len(live)))
        left.append(ids[begin + live[apart]])
        right.append(ids[begin + live[root[apart]]])
    return pa.table({"doc_id": np.concatenate(left + [np.zeros(0, np.int64)]),
                     "other_id": np.concatenate(right + [np.zeros(0, np.int64)])})


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    begin, end = runs(values[order])
    owner = owner[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    often = np.flatnonzero(end - begin > 1)
    for at in range(0, len(often), 1024):
        some = often[at:at + 1024]
        length = end[some] - begin[some]
        column = np.repeat(np.arange(len(some)), length)
        has = np.zeros((len(sets), len(some)), np.float32)
        has[owner[np.repeat(begin[some] - np.cumsum(length) + length, length) + np.arange(length.sum())], column] = 1
        out += has @ has.T
    return out
