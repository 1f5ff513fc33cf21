"""Find credentials in texts: plain patterns, and a character network for what they miss."""

from __future__ import annotations

import pickle
import random
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from orderlake.llm.arrays import slices, text_bytes
from orderlake.llm.storage import Scratch, with_small_batches

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WORDS = ("passw", "secret", "token", "api")

# What a view shows: characters of a candidate, those before and those after. Views of longer ones are STEP apart.
BEFORE, WITHIN, AFTER, STEP = 24, 40, 12, 20
KERNEL, FILTERS = 5, 24
SHORTEST = 16
# How many examples are made up after the patterns, at least: (letters, start, fewest, most letters).
MADE = 500
# Examples are trained in blocks of at least so many, and in so many blocks at most; examples a step, and steps after which passes end.
BLOCK, BLOCKS = 1 << 16, 64
_AT_ONCE, _ENOUGH = 256, 1800
# A logit's steps when held-out examples are counted by it.
_STEPS = 1000
_VALUES = (("0123456789abcdef", "", 20, 64), (string.ascii_uppercase + string.digits, "AKIA", 16, 16),
           (string.ascii_letters + string.digits, "", 16, 48), (string.ascii_letters + string.digits + "+/_-", "", 16, 48))
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-:\"' \n"
_CODES = np.full(256, len(_LETTERS) + 1, np.int64)
_CODES[np.frombuffer(_LETTERS.encode(), np.uint8)] = np.arange(1, len(_LETTERS) + 1)
_SYMBOLS = len(_LETTERS) + 2
_PART, _DIGIT = np.zeros(256, bool), np.zeros(256, bool)
_PART[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8)] = True
_DIGIT[ord("0"):ord("9") + 1] = True
# Words of ordinary long runs, so that a letter that the texts lack doesn't make a secret.
_COMMON = ("the and with without any plain just longer ordinary words again here there which would have been about their "
           "config service product production version example index user order very quick brown fox jumps over lazy dog "
           "public static value number zone query major object key backup explain mixture Project Version Working Group "
           "HOME PATH DEFAULT MAX SIZE LEVEL QUICK JOB BY").split()


def base_findings(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the plain patterns' matches, in order; places are characters."""
    found = []
    low = text.lower()
    if any(w in low for w in _WORDS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _candidates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of all runs of ``SHORTEST`` or more letters, digits and ``+/_=-`` within one text."""
    part = _PART[data]
    begins, closes = part.copy(), part.copy()
    begins[1:] &= ~part[:-1]
    closes[:-1] &= ~part[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a run from one text into the next is two runs
    begins[edges], closes[edges - 1] = part[edges], part[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    long = ends - starts >= SHORTEST
    return starts[long], ends[long]


def _places(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The views that cover each candidate: its index, and where the view's part of it starts."""
    more = np.maximum(0, -((WITHIN - (ends - starts)) // STEP))
    which = np.repeat(np.arange(len(starts)), more + 1)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    return which, np.minimum(starts[which] + STEP * nth, np.maximum(starts, ends - WITHIN)[which])


def _views(data: np.ndarray, places: np.ndarray, begins: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Character codes around each place: 0 beyond its text, the context before and after included."""
    at = places[:, None] + np.arange(-BEFORE, WITHIN + AFTER)
    within = (at >= begins[:, None]) & (at < closes[:, None])
    return np.where(within, _CODES[data[np.clip(at, 0, max(0, len(data) - 1))]], 0)


@dataclass(frozen=True)
class Network:
    """One convolution, the mean answer of each filter over the candidate and its context, one output."""

    kernel: np.ndarray   # position, symbol, filter
    bias: np.ndarray
    out: np.ndarray      # filters, plus a constant
    threshold: float

    def activations(self, codes: np.ndarray) -> np.ndarray:
        n = codes.shape[1] - KERNEL + 1
        kernel = self.kernel.astype(np.float32)
        total = sum(np.take(kernel[k], codes[:, k:k + n], axis=0) for k in range(KERNEL))
        total += self.bias.astype(np.float32)
        return np.maximum(total, 0, out=total)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        strongest = self.activations(codes).mean(axis=1)
        return np.clip(strongest @ self.out[:-1] + self.out[-1], -30, 30)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(codes))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


@dataclass(frozen=True)
class _Block:
    """Some of the examples; where all examples are too few to part, they serve for training and for the threshold."""

    number: int
    codes: np.ndarray
    wanted: np.ndarray
    held: np.ndarray

    def counts(self) -> np.ndarray:
        """Examples by whether they are held out and whether they are secrets."""
        return np.bincount(self.held * 2 + self.wanted, minlength=4).reshape(2, 2)

    def part(self, held: bool, apart: bool) -> tuple[np.ndarray, np.ndarray]:
        rows = self.held == held if apart else slice(None)
        return self.codes[rows], self.wanted[rows]

    def trained(self, state: list[np.ndarray], balance: np.ndarray, apart: bool, passes: int) -> tuple[int, list[np.ndarray]]:
        """How many examples trained the given network further, and to what (gradient descent by Adam)."""
        values, step = [x.copy() for x in state[:-1]], float(state[-1])
        kernel, bias, out = values[:3]
        x, wanted = self.part(False, apart)
        y, weight = wanted.astype(float), balance[wanted.astype(int)]
        rng, symbols = np.random.default_rng([7, self.number, int(step)]), np.eye(_SYMBOLS, dtype=np.float32)
        for _ in range(passes):
            order = rng.permutation(len(x))
            for at in range(0, len(x), _AT_ONCE):
                some, step = order[at:at + _AT_ONCE], step + 1
                seen = x[some]
                active = Network(kernel, bias, out, 0).activations(seen)
                strongest = active.mean(axis=1)
                error = (_sigmoid(np.clip(strongest @ out[:-1] + out[-1], -30, 30)) - y[some]) * weight[some] / len(some)
                back = (error[:, None] * out[:-1] / active.shape[1]).astype(np.float32)[:, None, :] * (active > 0)
                # Places first, so that each shift of the marks is one block of memory.
                marks, ahead = symbols[seen.T], np.ascontiguousarray(back.transpose(1, 0, 2)).reshape(-1, FILTERS)
                kernels = [marks[k:k + active.shape[1]].reshape(-1, _SYMBOLS).T @ ahead for k in range(KERNEL)]
                slopes = [np.stack(kernels), back.sum((0, 1)), np.append(strongest.T @ error, error.sum())]
                for value, slope, m, v in zip(values[:3], slopes, values[3:6], values[6:]):
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope ** 2 - v)
                    value -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return len(x), [*values, np.array(step)]

    def spread(self, network: Network, apart: bool) -> np.ndarray:
        """How many held-out examples have each logit, others and secrets."""
        counts = np.zeros((2, 60 * _STEPS + 1), np.int64)
        codes, wanted = self.part(True, apart)
        for at in range(0, len(codes), 1024):
            steps = np.floor(network.logits(codes[at:at + 1024]) * _STEPS).astype(int) + 30 * _STEPS
            np.add.at(counts, (wanted[at:at + 1024].astype(int), steps), 1)
        return counts


def _learnt(ask: Callable[[Callable[[_Block], object]], list], min_recall: float, rounds: int) -> Network | None:
    """Train on all blocks at once; ``ask`` gives a function's answers for every block, in their order.

    Every block trains the same network in a pass over its own examples, then their mean, by examples, goes on. Passes end
    after ``rounds``, or from the second on once a block has taken ``_ENOUGH`` steps. Held-out examples calibrate the output
    and set the threshold. None if all examples are of one kind.
    """
    blocks = ask(_Block.counts)
    counts = sum(blocks)
    if not counts.sum(0).all():
        return None
    apart = bool(counts.all())
    kinds = counts[0] if apart else counts.sum(0)
    balance = kinds.sum() / (2 * kinds)
    rng = np.random.default_rng(7)
    first = [rng.normal(0, 0.2, (KERNEL, _SYMBOLS, FILTERS)), np.zeros(FILTERS), np.append(rng.normal(0, 0.3, FILTERS), 0.0)]
    state = [*first, *[np.zeros_like(x) for x in first * 2], np.array(0.0)]
    largest = max(int((x[0] if apart else x).sum()) for x in blocks)
    rounds = min(rounds, max(2, -(-_ENOUGH * _AT_ONCE // largest)))
    together = 1 if len(blocks) > 1 else rounds  # one block has nothing to be averaged with
    for _ in range(0, rounds, together):
        answers = ask(partial(_Block.trained, state=state, balance=balance, apart=apart, passes=together))
        total = sum(n for n, _ in answers)
        state = [sum(n / total * x for (n, _), x in zip(answers, values)) for values in zip(*[x for _, x in answers])]

    kernel, bias, out = state[:3]
    # Platt scaling, then the highest threshold that keeps the recall asked for.
    held = sum(ask(partial(_Block.spread, network=Network(kernel, bias, out, 0), apart=apart)))
    logits, share = np.arange(held.shape[1]) / _STEPS - 30, held.sum(0) / held.sum()
    used = np.flatnonzero(share)
    logits, share, truth = logits[used], share[used], held[1, used] / held.sum()
    a, b = 1.0, 0.0
    for _ in range(200):
        error = share * _sigmoid(np.clip(a * logits + b, -30, 30)) - truth
        a, b = a - 0.05 * ((error * logits).sum() + 0.01 * (a - 1)), b - 0.05 * error.sum()
    out = np.append(a * out[:-1], a * out[-1] + b)
    secrets = np.cumsum(sum(ask(partial(_Block.spread, network=Network(kernel, bias, out, 0), apart=apart)))[1])
    lowest = np.searchsorted(secrets, int((1 - min_recall) * secrets[-1]), side="right")
    return Network(kernel, bias, out, float(_sigmoid(lowest / _STEPS - 30)))


def _trained(codes: np.ndarray, wanted: np.ndarray, held: np.ndarray, min_recall: float, rounds: int = 60) -> Network | None:
    """The network that these examples alone teach."""
    return _learnt(lambda work: [work(_Block(0, codes, wanted, held))], min_recall, rounds)


def fit(docs: DataFrame, min_recall: float = 0.95, rounds: int = 60) -> Network | None:
    """Train the network on findings of the plain patterns, the labels at hand, against all other candidates.

    Every candidate of every text is an example; equal views count once. Each finding is also shown
    without its announcement, so that the network learns what secrets look like and not only how they
    are announced. As findings can be rare or missing, each text with a candidate also gets a value made up after the
    patterns, and a run of its own or common words; where fewer than ``MADE`` texts have one, all texts get some. The
    examples are trained where they are stored, in blocks (see :func:`_learnt`). The threshold keeps ``min_recall`` of
    held-out findings, however low that puts it. None only if no text has a character.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    texts = with_small_batches(docs).where("text <> ''").select("text")
    schema = "codes binary, secret boolean, held boolean"
    found = scratch.write(texts.mapInArrow(partial(_labelled, each=None), f"{schema}, made long"), "views")
    made = found.agg(F.sum("made")).first()[0] or 0
    examples = found.drop("made")
    if made < MADE and (n := texts.count()):
        examples = examples.unionByName(texts.mapInArrow(partial(_labelled, each=-(-MADE // n)), f"{schema}, made long").drop("made"))
    examples = scratch.write(examples.distinct(), "examples")
    blocks = max(1, min(BLOCKS, examples.count() // BLOCK))
    stored = scratch.write(examples.groupBy(F.pmod(F.xxhash64("codes"), F.lit(blocks)).alias("block")).applyInArrow(
        _block, "block long, codes binary, secret binary, held binary").repartition(blocks), "blocks")
    scratch.drop(found, examples)

    def ask(work: Callable[[_Block], object]) -> list:
        def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    secret, held = (np.frombuffer(row[x], bool) for x in ("secret", "held"))
                    answer = work(_Block(row["block"], np.frombuffer(row["codes"], np.uint8).reshape(len(secret), -1), secret, held))
                    yield pa.RecordBatch.from_arrays([pa.array([row["block"]], pa.int64()), pa.array([pickle.dumps(answer)], pa.binary())], ["block", "answer"])

        return [pickle.loads(x) for _, x in sorted(stored.mapInArrow(answered, "block long, answer binary").collect())]

    network = _learnt(ask, min_recall, rounds) if not stored.isEmpty() else None
    scratch.drop(stored)
    return network


def _block(key: tuple, group: pa.Table) -> pa.Table:
    """A block's examples as one row, in an order that doesn't depend on how they came."""
    group = group.sort_by([(x, "ascending") for x in ("codes", "secret", "held")])
    flags = [group[x].to_numpy().astype(bool).tobytes() for x in ("secret", "held")]
    return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "codes": pa.array([b"".join(group["codes"].to_pylist())], pa.binary()),
                     "secret": pa.array(flags[:1], pa.binary()), "held": pa.array(flags[1:], pa.binary())})


def _labelled(batches: Iterator[pa.RecordBatch], each: int | None) -> Iterator[pa.RecordBatch]:
    """Examples from texts: all candidates and a made-up value for each text that has one, or ``each`` made-up values for every text."""
    for batch in slices(batches):
        column = batch.column("text")
        if each is None:
            yield from _found_examples(column)
            data, offsets = text_bytes(column)
            column = column.take(pa.array(np.unique(np.searchsorted(offsets, _candidates(data, offsets)[0], side="right") - 1)))
        yield _examples(*_made_examples(column, each or 1), made=len(column))


def _examples(codes: np.ndarray, secret: np.ndarray, fold: np.ndarray, made: int = 0) -> pa.RecordBatch:
    """One row for each view; a fifth is held out, by the number that copies share. The first row has ``made``."""
    return pa.RecordBatch.from_arrays(
        [pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()), pa.array(secret, pa.bool_()), pa.array(fold % 5 == 0, pa.bool_()),
         pa.array(np.where(np.arange(len(codes)) == 0, made, 0), pa.int64())], ["codes", "secret", "held", "made"])


def _found_examples(column: pa.Array) -> Iterator[pa.RecordBatch]:
    """Views of the texts' candidates, and whether the patterns find them."""
    data, offsets = text_bytes(column)
    starts, ends = _candidates(data, offsets)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    secret, first, bare = np.zeros(len(starts), bool), ends.copy(), []
    for k, text in enumerate(column.to_pylist()):
        for start, end, kind in base_findings(text):
            a, b = (offsets[k] + len(text[:x].encode()) for x in (start, end))
            # Candidates are in order and don't overlap.
            hit = slice(np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b))
            secret[hit] = True
            first[hit] = np.minimum(first[hit], np.maximum(a, starts[hit]))
            value = _ASSIGN.match(text, start).start(2) if kind == "assign" else start
            if end - value >= SHORTEST:
                bare.append((text[max(0, start - BEFORE):start], text[value:end], text[end:end + WITHIN + AFTER]))
    which, places = _places(starts, ends)
    # A finding is shown in the last view that starts before it does.
    final = np.append(which[1:] != which[:-1], True)[:len(which)]
    holds = secret[which] & (places <= first[which]) & (final | (np.append(places[1:], 0)[:len(which)] > first[which]))
    kept = np.flatnonzero(holds | ~secret[which])
    fold = np.array([zlib.crc32(data[max(a, b - SHORTEST):b].tobytes()) for a, b in zip(starts, ends)], np.int64)
    for at in range(0, len(kept), 1 << 14):
        some = which[kept[at:at + (1 << 14)]]
        yield _examples(_views(data, places[kept[at:at + (1 << 14)]], offsets[owner[some]], offsets[owner[some] + 1]), secret[some], fold[some])
    shown, again = _shown(bare)
    yield _examples(shown, np.ones(len(bare), bool), np.array(again, np.int64))


def _made_examples(column: pa.Array, each: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Views, whether they show a secret, and a number that copies share: ``each`` times in each text, a value made up after
    the patterns, and some words as one run."""
    examples, secret = [], []
    for text, n in product(column.to_pylist(), range(each)):
        rng = random.Random(zlib.crc32(text.encode()) + n)
        at = rng.randrange(len(text))
        at = text.find(" ", at) + 1 or at
        before, after = text[max(0, at - BEFORE):at], " " + text[at:at + WITHIN + AFTER]
        # One in four ends a longer run, such as a path; some of that is in view.
        path, cut = "", 0
        if rng.random() < 0.25:
            path, cut = "/".join(rng.sample(_COMMON, 8)) + "/", rng.randrange(STEP)
            before = path[:len(path) - cut][-BEFORE:]
        path = path[len(path) - cut:]
        letters, start, least, most = rng.choice(_VALUES)
        examples.append((before, path + start + "".join(rng.choices(letters, k=rng.randint(least, most))), after))
        run = ""
        own = re.findall("[A-Za-z]+", text[at:at + 400])
        for word in own if sum(map(len, own)) >= SHORTEST and rng.random() < 0.5 else rng.sample(_COMMON, SHORTEST):
            run += (run and rng.choice(["", "", "-", "_", "/"])) + word
            if len(run) >= SHORTEST:
                examples.append((before, path + run, after))
                break
        secret += [True, False]
    codes, fold = _shown(examples)
    return codes, np.array(secret, bool), np.array(fold, np.int64)


def _shown(examples: list[tuple[str, str, str]]) -> tuple[np.ndarray, list[int]]:
    """Views of runs given as (text before, run, text after), and a number for each run."""
    parts = [[x.encode() for x in example] for example in examples]
    data, offsets = text_bytes(pa.array([b"".join(x).decode() for x in parts], pa.string()))
    starts = offsets[:-1] + np.array([len(x[0]) for x in parts], np.int64)
    return _views(data, starts, offsets[:-1], offsets[1:]), [zlib.crc32(x[1][-SHORTEST:]) for x in parts]


def find_secrets(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with ``secrets``: (start, end, kind) of each finding, in order; null text has none.

    Places are characters, the end exclusive. Kinds: assign (a named value), access (an access key id),
    hex (32 hex digits or more) and model: other runs of 16 characters or more that the network takes
    for a secret. It judges every run with its context, long ones part by part; those with a plain finding stay as they are.
    """
    if "secrets" in docs.columns:
        raise ValueError("docs has a column named secrets")
    finding = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())])
    schema = StructType([*docs.schema.fields, StructField("secrets", ArrayType(finding))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            findings = [base_findings(x) for x in texts]
            if network is not None:
                for k, start, end in _judged(batch.column("text"), network):
                    start, end = (len(texts[k].encode()[:x].decode()) for x in (start, end))
                    if not any(a < end and b > start for a, b, _ in findings[k]):
                        findings[k].append((start, end, "model"))
            rows = [[dict(zip(("start", "end", "kind"), x)) for x in sorted(f, key=lambda x: (x[0], KINDS.index(x[2])))] for f in findings]
            column = pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))
            yield batch.append_column("secrets", column)

    return with_small_batches(docs).mapInArrow(found, schema)


def _judged(column: pa.Array, network: Network) -> Iterator[tuple[int, int, int]]:
    """(text, first byte, last byte) of each candidate that the network takes for a secret."""
    data, offsets = text_bytes(column)
    starts, ends = _candidates(data, offsets)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    which, places = _places(starts, ends)
    highest = np.zeros(len(starts))
    for at in range(0, len(which), 1024):
        some = which[at:at + 1024]
        codes = _views(data, places[at:at + 1024], offsets[owner[some]], offsets[owner[some] + 1])
        np.maximum.at(highest, some, network.probabilities(codes))
    for k in np.flatnonzero(highest >= network.threshold):
        yield int(owner[k]), int(starts[k] - offsets[owner[k]]), int(ends[k] - offsets[owner[k]])


def redacted(docs: DataFrame, mark: str = "<SECRET>") -> DataFrame:
    """``docs`` (with ``secrets``) with each finding in ``text`` replaced by a mark; overlapping ones by one."""
    schema = docs.schema

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, findings in zip(batch.column("text").to_pylist(), batch.column("secrets").to_pylist()):
                parts, done = [], 0
                for f in findings:
                    if f["start"] >= done:
                        parts += [text[done:f["start"]], mark]
                    done = max(done, f["end"])
                texts.append(text if not findings else "".join(parts) + text[done:])
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(masked, schema)
