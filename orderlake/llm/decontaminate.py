"""Find benchmark passages in texts, altered ones too: shared q-grams on diagonals, then banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import slices, text_bytes
from orderlake.llm.storage import with_small_batches

Q = 8
_BITS = 20
_STRETCH = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MATCHES = "doc_id long, item_id long, start long, end long, edits int"


def find_passages(docs: DataFrame, benchmark: DataFrame, max_edit_rate: float = 0.08, passage_bytes: int = 200,
                  quote_bytes: int = 80, benchmark_bytes: int = 1 << 21) -> DataFrame:
    """Where texts hold a passage of a benchmark item with few edits: (doc_id, item_id, start, end, edits).

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns, and
    rows with a null in these, are ignored. Texts are compared as UTF-8 with ASCII letters in lower
    case. An item is searched as passages of ``passage_bytes``, each starting halfway through the one
    before, and of ``quote_bytes``, each starting a quarter of that after the one before: any quote of
    1.25 times as many bytes holds one of these. A shorter item is one passage. Items under 32 bytes are left out: they prove nothing. A
    passage of m bytes is found where a text has it with at most ``max_edit_rate`` * m inserted, left
    out or changed bytes. Returned are the best match (fewest edits, then first) of each passage in a
    text, joined to one row for each text and item, with the edits of the joined stretch; places are characters, the end exclusive.

    With e edits a passage keeps m - q + 1 - e * q of its q-grams, on diagonals at most e apart.
    Overlapping bands of 2e + 1 diagonals that share as many are aligned; no other can match. The
    benchmark is held by the tasks in parts of about ``benchmark_bytes``, one search for each.
    """
    items = benchmark.where("item_id is not null and octet_length(text) >= 32").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // benchmark_bytes + 1
    docs = with_small_batches(docs).where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toPandas()
        some = docs.mapInArrow(_search(Passages(chosen["item_id"], chosen["text"], passage_bytes, quote_bytes, max_edit_rate)), _MATCHES)
        found = some if found is None else found.unionByName(some)
    return found


class Passages:
    """A benchmark's passages with their q-grams, sorted for look-up."""

    def __init__(self, ids, texts, length: int, quote: int, rate: float):
        self.items, self.texts, self.places, self.sources = [], [], [], []
        for item, text in zip(ids, texts):
            data = text.encode().translate(_LOWER)
            cuts = {(start, min(size, len(data))) for size, step in ((length, length // 2), (quote, quote // 4))
                    for start in [*range(0, len(data) - size, step), max(0, len(data) - size)]}
            for start, size in sorted(cuts):
                self.items.append(item)
                self.texts.append(data[start:start + size])
                self.places.append(start)
                self.sources.append(data)
        self.longest = max(self.texts, key=len, default=b"")
        sizes = np.array([len(x) for x in self.texts], np.int64)
        self.edits = np.minimum((rate * sizes).astype(np.int64), (sizes - Q) // Q)
        self.needed = sizes - Q + 1 - self.edits * Q
        grams = [_grams(np.frombuffer(x, np.uint8)) for x in self.texts]
        every = np.concatenate(grams + [np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams] + [np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[_short(self.grams)] = True


    def joint_edits(self, found: list[tuple[int, int]], text: bytes) -> int:
        """Edits between a text and the stretch of the item that (passage, edits) cover; an edit may lie in several."""
        total = sum(edits for _, edits in found)
        source = self.sources[found[0][0]]
        if len(found) == 1 or not total or any(self.sources[p] is not source for p, _ in found):
            return total
        start, end = min(self.places[p] for p, _ in found), max(self.places[p] + len(self.texts[p]) for p, _ in found)
        match = aligned(source[start:end], text, total)
        return match[2] if match else total


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers; they take no memory of their own."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    return np.ndarray((len(data) - Q + 1,), np.uint64, data.data, strides=(1,))


def _short(grams: np.ndarray) -> np.ndarray:
    return (grams * _MIX) >> np.uint64(64 - _BITS)


def _known(passages: Passages, grams: np.ndarray) -> np.ndarray:
    """Places of the q-grams that the benchmark may have, looked up in stretches: as a whole they would take many times the texts' memory."""
    return np.concatenate([np.zeros(0, np.int64)] + [at + np.flatnonzero(passages.seen[_short(grams[at:at + _STRETCH])])
                                                     for at in range(0, len(grams), _STRETCH)])


def _search(passages: Passages):
    lower = np.frombuffer(_LOWER, np.uint8)
    span = len(passages.longest)
    least = int(passages.needed.min()) if len(passages.needed) else 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            data, offsets = text_bytes(batch.column("text"))
            data = lower[data]
            grams = _grams(data)
            hits = _known(passages, grams) if span else np.zeros(0, np.int64)
            if len(hits) >= least:
                # Places in a stretch as long as a passage that shares enough q-grams with the whole benchmark.
                reach = span + int(passages.edits.max())
                first = np.searchsorted(hits, hits - reach, side="left")
                last = np.searchsorted(hits, hits + reach, side="right")
                dense = (last - first) >= least
                # A hit counts if any window that holds it is dense enough.
                hits = hits[dense]
                rows = list(_matches(passages, data, offsets, grams, hits))
            best = {}
            for text, passage, start, end, edits in rows:
                key = (text, passages.items[passage])
                a, b, some = best.get(key, (start, end, []))
                best[key] = (min(a, start), max(b, end), [*some, (passage, edits)])
            out = []
            ids = batch.column("doc_id")
            for (text, item), (start, end, some) in sorted(best.items()):
                whole = data[offsets[text]:offsets[text + 1]]
                edits = passages.joint_edits(some, whole[start:end].tobytes())
                # Bytes that continue a character don't count.
                start, end = (int(((whole[:x] & 0xC0) != 0x80).sum()) for x in (start, end))
                out.append({"doc_id": ids[text].as_py(), "item_id": int(item), "start": start, "end": end, "edits": edits})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()),
                                                                    ("end", pa.int64()), ("edits", pa.int32())]))

    return search


def _bands(passages: Passages, grams: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Bands of diagonals that share enough q-grams with a passage: the passage, and in the lower 32 bits the half that begins the band.

    A q-gram lies in many passages, so hits are taken in stretches; these overlap by as much as a band is long.
    """
    longest, out = len(passages.longest), [np.zeros(0, np.int64)]
    overlap = longest + 2 * int(passages.edits.max(initial=0)) + 2
    for at in range(0, len(grams), _STRETCH):
        some = hits[slice(*np.searchsorted(hits, [at, at + _STRETCH + overlap]))]
        begin, end = (np.searchsorted(passages.grams, grams[some], side=s) for s in ("left", "right"))
        often = end - begin
        entry = np.repeat(begin - np.cumsum(often) + often, often) + np.arange(often.sum())
        passage = passages.owner[entry]
        # Before the first byte there may be as many diagonals as a passage is long.
        diagonal = np.repeat(some, often) - passages.place[entry] + longest
        # Bands of 2 * (e + 1) diagonals, each starting in the middle of the one before: a match fits one of them.
        keys = (passage << 32) + diagonal // (passages.edits[passage] + 1)
        halves, counts = np.unique(keys, return_counts=True)
        both = np.zeros(len(halves), np.int64)
        both[:-1] = np.where(np.diff(halves) == 1, counts[1:], 0)
        out.append(halves[counts + both >= passages.needed[halves >> 32]])
    return np.unique(np.concatenate(out))


def _matches(passages: Passages, data: np.ndarray, offsets: np.ndarray, grams: np.ndarray,
             hits: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, passage, start, end, edits) of each passage's best match in a text."""
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for key in _bands(passages, grams, hits):
        p = int(key >> 32)
        e, passage_text = int(passages.edits[p]), passages.texts[p]
        start = int(key & 0xFFFFFFFF) * (e + 1) - len(passages.longest)
        stop = start + 2 * e + 2 + len(passage_text) + e
        for t in range(*np.searchsorted(offsets, [max(0, start), stop], side="left").clip(1, len(offsets) - 1) - [1, 0]):
            low, high = max(int(offsets[t]), start - e), min(int(offsets[t + 1]), stop)
            match = aligned(passage_text, data[low:high].tobytes(), e, start - low) if high > low else None
            if match and ((t, p) not in found or (match[2], low + match[0]) < (found[t, p][2], found[t, p][0])):
                found[t, p] = (low + match[0], low + match[1], match[2])
    for (t, p), (a, b, edits) in found.items():
        yield t, p, a - int(offsets[t]), b - int(offsets[t]), edits


def aligned(passage: bytes, text: bytes, edits: int, shift: int = 0) -> tuple[int, int, int] | None:
    """(start, end, edits) of the passage's best match in a text that is little longer, if within budget.

    The table holds, for each byte of the passage, only the diagonals from ``shift - edits`` to
    ``shift + 3 * edits + 2``; a match may start anywhere in the text.
    """
    if (at := text.find(passage)) >= 0:
        return at, at + len(passage), 0
    far = len(passage) + len(text)
    lowest, width = shift - edits, 4 * edits + 3
    place = np.frombuffer(text, np.uint8)
    across = np.arange(width)
    column = lowest + across  # the text's byte before each cell
    cost = np.where((column >= 0) & (column <= len(text)), 0, far)
    origin = column.copy()
    for k, byte in enumerate(passage):
        column = lowest + across + k + 1
        inside = (column >= 1) & (column <= len(text))
        change = np.where(inside, place[np.clip(column - 1, 0, max(0, len(text) - 1))] != byte, far)
        match, skip = cost + change, np.append(cost[1:], far) + 1
        begun = np.append(origin[1:], 0)
        new = np.where(skip < match, skip, match)
        start = np.where(skip < match, begun, origin)
        # Bytes that only the text has: the least cost to the left plus the distance.
        run = np.minimum.accumulate(new - across)
        source = np.maximum.accumulate(np.where(new - across == run, across, 0))
        more = run + across < new
        cost, origin = np.where(more, run + across, new), np.where(more, start[source], start)
        if cost.min() > edits:
            return None
    k = int(cost.argmin())
    return int(origin[k]), lowest + k + len(passage), int(cost[k])
