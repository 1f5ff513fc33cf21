"""Array helpers for Arrow tasks: words of many texts at once, fingerprints, packed blocks.

Everything here works on one bounded slice of a task's rows; Spark partitions and shuffles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(8)] + [(1 << 64) - 1], np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_R29, _R32 = np.uint64(29), np.uint64(32)
_LONG_WORD = 256
# Marks blocks that hold values themselves, not their differences.
_AS_THEY_ARE = 1 << 63


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more at the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of a slice: byte ranges, and each text's first word (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        data, offsets = text_bytes(texts)
        inside = np.zeros(len(data) + 1, bool)
        np.logical_not(_SPACE[data], out=inside[:-1])
        begins, ends = inside.copy(), inside[:-1].copy()
        begins[1:] &= ~inside[:-1]
        ends &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins[:-1])
        return cls(_LOWER[data] if lower else data, starts, np.flatnonzero(ends) + 1,
                   np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit fingerprint of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), np.uint64, padded.data, strides=(1,))
        length = self.ends - self.starts
        out = mixed(length.astype(np.uint64))
        live, at = np.arange(len(length)), 0
        while len(live):
            left = length[live] - at
            part = eight[self.starts[live] + at] & _KEEP[np.minimum(left, 8)]
            out[live] = mixed(out[live] ^ part)
            live, at = live[left > 8], at + 8
            if at >= _LONG_WORD:
                break
        for k in live:
            digest = hashlib.blake2b(self.data[self.starts[k]:self.ends[k]].tobytes(), digest_size=8).digest()
            out[k] = np.frombuffer(digest, np.uint64)[0]
        return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (wrapping arithmetic)."""
    values = (values + _M2) * _M1
    values ^= values >> _R32
    values *= _M2
    values ^= values >> _R29
    return values


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of ``size`` consecutive words from each start, joined from runs of 1, 2, 4, ... words."""
    run, span, out, done = words, 1, None, 0
    while size:
        if size & 1:
            out = run if out is None else _joined(out, run, done)
            done += span
        size >>= 1
        if size:
            run, span = _joined(run, run, span), span * 2
    return out


def _joined(left: np.ndarray, right: np.ndarray, apart: int) -> np.ndarray:
    n = max(0, min(len(left), len(right) - apart))
    return mixed(left[:n] * _M1 + right[apart:apart + n])


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie within one text, and the text each belongs to."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return first[text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts), text


def packed(values: np.ndarray, ordered: bool = True) -> bytes:
    """Integers as compressed byte planes: of their differences, which are short for sorted values, or else of themselves."""
    if not len(values):
        return b""
    kept = np.diff(values, prepend=values.dtype.type(0)) if ordered else np.ascontiguousarray(values)
    planes = np.ascontiguousarray(kept.view(np.uint8).reshape(len(kept), -1).T)
    return (len(values) | (0 if ordered else _AS_THEY_ARE)).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, dtype=np.int64) -> np.ndarray:
    """The integers that ``packed`` wrote."""
    if not data:
        return np.zeros(0, dtype)
    head, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    n = head & ~_AS_THEY_ARE
    planes = np.frombuffer(pa.decompress(data[8:], n * width, codec="zstd", asbytes=True), np.uint8)
    kept = np.array(planes.reshape(width, n).T, order="C").view(dtype).ravel()
    return kept if head & _AS_THEY_ARE else np.cumsum(kept, dtype=dtype)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal neighbours in a sorted array."""
    edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.concatenate([[0], edges]).astype(np.int64)[:len(keys)], np.concatenate([edges, [len(keys)]])[:len(keys) or 0]


def components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by links, the smallest node that each can reach."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (up := root[root])).any():
            root = up
    return root


def prime_from(n: int) -> int:
    """The least prime from n on: ids in even steps still spread over so many shards."""
    while any(n % k == 0 for k in range(2, int(n ** 0.5) + 1)):
        n += 1
    return max(n, 2)


def dealt(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with the indices that have it, in their order."""
    order = np.argsort(keys, kind="stable")
    for begin, end in zip(*runs(keys[order])):
        yield int(keys[order[begin]]), order[begin:end]


def joined(blocks: list[bytes], dtype) -> np.ndarray:
    """The integers of several packed blocks."""
    return np.concatenate([np.zeros(0, dtype)] + [unpacked(x, dtype) for x in blocks])
