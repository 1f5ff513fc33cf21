"""Remove passages that an earlier text already has, found with prefix-partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import (Words, dealt, joined, packed, prime_from, runs, slices, window_hashes,
                                  window_starts)
from orderlake.llm.storage import Scratch, with_small_batches

# A suffix's place in the tree's order: one byte from each of its leading words.
PREFIX_WORDS = 6
SAMPLED = 512
_SUFFIXES = "key long, fingerprints binary, docs binary, starts binary"


def remove_repeated_passages(docs: DataFrame, min_words: int = 20,
                             suffixes_per_group: int = 1 << 20) -> DataFrame:
    """Cut every passage of ``min_words`` words or more that also starts earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    ``[^\\x20\\x09-\\x0D]+``, unchanged. Earlier means a smaller doc_id, or an earlier word of the
    same text. Returns doc_id, n_words, repeats (word ranges ``[start, end)`` of the maximal
    repeats that were cut) and kept_text (the other words, joined by one space).

    Every word position starts a suffix. Suffixes are dealt to groups by a prefix of their leading
    words: a common prefix is lengthened, word by word, until each group is of about
    ``suffixes_per_group`` and fits a task. Each group's tree is cut at depth ``min_words``: what
    hangs below one node there shares a passage, and all but its earliest suffix repeat it. Repeats
    of neighbouring suffixes run together into maximal ones. Before the shuffle, suffixes with the
    same passage within one slice of a task are reduced to the earliest, so a passage that every
    text holds costs its group one row a slice.

    Null or empty text: no words, empty kept_text. Rows without a doc_id are left out. Rows that
    repeat a doc_id keep what starts at the same word in each of them.
    """
    docs = with_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    scratch = Scratch(docs.sparkSession, "passages")
    sample = scratch.write(docs.mapInArrow(partial(_sampled_prefixes, min_words), "prefix double"), "prefixes")
    groups = sample.count() * SAMPLED // suffixes_per_group + 1
    bounds = sample.approxQuantile("prefix", [k / groups for k in range(1, groups)], 0.1 / groups) if groups > 1 else []
    bounds = np.unique(np.array(bounds or [], np.int64))
    scratch.drop(sample)
    shards = prime_from(2 * groups)

    suffixes = docs.mapInArrow(partial(_suffixes, min_words, bounds, shards), _SUFFIXES)

    def later_suffixes(group: pa.Table) -> pa.Table:
        return _later_suffixes(len(bounds) + 1, shards, group)

    def without_repeats(texts: pa.Table, later: pa.Table) -> pa.Table:
        return _without_repeats(min_words, texts, later)

    later = suffixes.groupBy("key").applyInArrow(later_suffixes, "shard long, docs binary, starts binary")
    return (docs.withColumn("shard", F.pmod("doc_id", F.lit(shards))).groupBy("shard")
            .cogroup(later.groupBy("shard"))
            .applyInArrow(without_repeats,
                          "doc_id long, n_words long, repeats array<struct<start: long, end: long>>, kept_text string"))


def _prefixes(words: np.ndarray) -> np.ndarray:
    """For each suffix, a number that sorts by its first word, then its second, and so on."""
    first_bytes = np.concatenate([(words >> np.uint64(56)).astype(np.int64), np.zeros(PREFIX_WORDS, np.int64)])
    out = np.zeros(len(words), np.int64)
    for k in range(PREFIX_WORDS):
        out = (out << 8) | first_bytes[k:k + len(words)]
    return out


def _sampled_prefixes(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes of every 512th suffix, over all texts: how often each prefix occurs."""
    for batch in slices(batches):
        words = Words.of(batch.column("text"))
        starts, _ = window_starts(words.first, min_words)
        found = _prefixes(words.hashes())[starts[len(words.starts) % SAMPLED::SAMPLED]]
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.float64))], ["prefix"])


def _earliest_and_later(prints: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the earliest suffix at each node, and of those that start later than it."""
    order = np.argsort(prints, kind="stable")
    begin, end = runs(prints[order])
    alone = end - begin == 1
    shared = order[np.repeat(~alone, end - begin)]
    shared = shared[np.lexsort((starts[shared], docs[shared], prints[shared]))]
    at, to = runs(prints[shared])
    head = shared[np.repeat(at, to - at)]
    later = (docs[shared] != docs[head]) | (starts[shared] != starts[head])
    return np.concatenate([order[begin[alone]], shared[at]]), shared[later]


def _suffixes(min_words: int, bounds: np.ndarray, shards: int,
              batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes by group; those known to be later than one of the same slice go straight to their texts' shard."""
    for batch in slices(batches):
        batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))
        words = Words.of(batch.column("text"))
        hashes = words.hashes()
        at, text = window_starts(words.first, min_words)
        if not len(at):
            continue
        docs, starts = batch.column("doc_id").to_numpy()[text], (at - words.first[text]).astype(np.int32)
        prints = window_hashes(hashes, min_words)[at]
        earliest, later = _earliest_and_later(prints, docs, starts)
        earliest.sort()
        rows = [(key, prints[k].tobytes(), packed(docs[k]), packed(starts[k]))
                for key, k in ((key, earliest[k]) for key, k in
                               dealt(np.searchsorted(bounds, _prefixes(hashes)[at[earliest]], side="right")))]
        later.sort()
        rows += [(len(bounds) + 1 + shard, None, packed(docs[later[k]]), packed(starts[later[k]]))
                 for shard, k in dealt(docs[later] % shards)]
        yield _batch(rows, "key", "fingerprints", "docs", "starts")


def _batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    kinds = [pa.int64()] + [pa.binary()] * (len(names) - 1)
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], list(names))


def _later_suffixes(groups: int, shards: int, group: pa.Table) -> pa.Table:
    """The group's suffixes that repeat an earlier one, for the shards of their texts."""
    key = group.column("key")[0].as_py()
    if key >= groups:
        rows = [(key - groups, d.as_py(), s.as_py()) for d, s in zip(group.column("docs"), group.column("starts"))]
    else:
        prints = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in group.column("fingerprints")])
        docs, starts = joined(group.column("docs").to_pylist(), np.int64), joined(group.column("starts").to_pylist(), np.int32)
        _, later = _earliest_and_later(prints, docs, starts)
        later = later[np.lexsort((starts[later], docs[later]))]
        rows = [(shard, packed(docs[later[k]]), packed(starts[later[k]])) for shard, k in dealt(docs[later] % shards)]
    return pa.Table.from_batches([_batch(rows, "shard", "docs", "starts")])


def _without_repeats(min_words: int, texts: pa.Table, later: pa.Table) -> pa.Table:
    """Cut the words that repeated suffixes cover."""
    docs, starts = joined(later.column("docs").to_pylist(), np.int64), joined(later.column("starts").to_pylist(), np.int32)
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order].astype(np.int64)
    ids = texts.column("doc_id").to_numpy()
    begin, end = np.searchsorted(docs, ids, side="left"), np.searchsorted(docs, ids, side="right")
    counts, spans, kept = [], [], []
    for k, text in enumerate(texts.column("text")):
        words = (text.as_py() or "").encode().split()
        counts.append(len(words))
        spans.append([])
        if end[k] > begin[k]:
            at = starts[begin[k]:end[k]]
            at = at[at + min_words <= len(words)]
            breaks = np.flatnonzero(np.diff(at) > min_words) + 1
            cut = np.ones(len(words), bool)
            for run in np.split(at, breaks) if len(at) else []:
                spans[-1].append({"start": int(run[0]), "end": int(run[-1]) + min_words})
                cut[run[0]:run[-1] + min_words] = False
            words = compress(words, cut)
        kept.append(b" ".join(words).decode())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(counts, pa.int64()),
                     "repeats": pa.array(spans, kind), "kept_text": pa.array(kept, pa.string())})
