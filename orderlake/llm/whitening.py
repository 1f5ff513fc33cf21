"""Whiten vectors along their principal components, found by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import Scratch

# Entries are held as 32-bit whole numbers; larger ones count as the largest.
_LARGEST = 2 ** 31 - 1
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` found: ``count`` distinct vectors, their ``sums`` per dimension, one unit component per row of
    ``axes`` by falling variance, each one's ``variances`` and share of the total, and ``identity_error``, the
    largest entry by which the covariance of the whitened vectors differs from the identity."""

    per_unit: int
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, components: int = 16, per_unit: int = 64, seed: int = 1) -> Whitening:
    """Principal components of the distinct vectors, in double precision.

    ``vectors`` has ``embedding`` (array of numbers); other columns are ignored. Entries are rounded down to
    multiples of 1/``per_unit`` and held as whole numbers, so that counts and sums are exact in any order of rows.
    Equal vectors then count once. Vectors that are null or hold a null or non-finite entry are left out;
    shorter ones count as filled up with zeros.

    With X the centred rows, each step extends two orthonormal bases: u from Xv, then the next v from X'u. A u has an
    entry for every row, so it is never gathered: it is held as the short vector w with u = Xw. One pass over the
    rows gives Xw, its products with all earlier u and X'Xw, which is all that full reorthogonalisation takes; a step whose u
    was mostly along earlier ones passes again. The driver holds a few numbers per dimension and step, and the
    singular vectors of the small bidiagonal matrix turn the bases into components. Directions without variance
    are no components, so there can be fewer than asked for: none at all for one distinct vector or an empty table.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    usable = _usable(vectors).select("embedding")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    codes = usable.mapInArrow(lambda batches: _coded(batches, per_unit, width), "code binary")
    rows = scratch.write(codes.distinct().mapInArrow(_blocks, "block binary"), "rows")

    def passed(product: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """The sum of ``product`` over all blocks of rows; Spark adds up, entry by entry."""
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in batch.column("block"):
                    part = product(np.frombuffer(block.as_buffer(), np.int32).reshape(-1, max(width, 1)))
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(total.dtype)))], ["part"])

        found = rows.mapInArrow(sums, f"part array<{kind}>").select(F.posexplode("part")).groupBy("pos").agg(F.sum("col")).collect()
        return np.array([x for _, x in sorted(found)])

    first = passed(lambda x: np.append(x.sum(0, dtype=np.int64), len(x)), "long")
    if not width or not len(first):
        scratch.drop(rows)
        return Whitening(per_unit, int(first[-1]) if len(first) else 0, np.zeros(width, np.int64), np.zeros((0, width)), np.zeros(0), np.zeros(0), 0.0)
    count, sums = int(first[-1]), first[:-1]
    mean = sums / count
    total = float(passed(lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    axes, lengths = _bidiagonalised(lambda product: passed(lambda x: product(x - mean)), width, total, components, seed)
    variances = lengths ** 2 / count
    error = 0.0
    if len(axes):
        scaled = (axes / np.sqrt(variances)[:, None]).T
        around = passed(lambda x: (((x - mean) @ scaled).T @ ((x - mean) @ scaled)).ravel())
        error = float(np.abs(around.reshape(len(axes), -1) / count - np.eye(len(axes))).max())
    scratch.drop(rows)
    return Whitening(per_unit, count, sums, axes, variances, lengths ** 2 / total if total else lengths, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each usable vector's ``whitened`` entries, one per component, and its exact distance from the mean.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns vec_id, deviation and whitened,
    a row for each row whose vector is usable (see ``fit``), repeats included. With n distinct vectors, ``deviation`` is n * n
    times the squared distance, in whole numbers; null if it needs more than 64 bits.
    """
    width = len(model.sums)
    scaled = (model.axes / np.sqrt(model.variances)[:, None]).T

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _matrix(batch.column("embedding"), model.per_unit, width)
            away = codes.astype(np.int64) * model.count - model.sums
            deviation = _squared(away)
            whitened = (away / model.count) @ scaled
            ends = np.arange(len(codes) + 1, dtype=np.int32) * len(model.axes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), deviation, pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))],
                ["vec_id", "deviation", "whitened"])

    return _usable(vectors).select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        projected, "vec_id long, deviation long, whitened array<double>")


def _usable(vectors: DataFrame) -> DataFrame:
    values = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    return values.where("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def _matrix(column: pa.Array, per_unit: int, width: int) -> np.ndarray:
    """Whole-number entries of a batch of vectors, filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int32)
    row = np.repeat(np.arange(len(column)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = at < width
    out[row[inside], at[inside]] = np.clip(np.floor(column.flatten().to_numpy(False) * per_unit), -_LARGEST, _LARGEST)[inside]
    return out


def _coded(batches: Iterator[pa.RecordBatch], per_unit: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = _matrix(batch.column("embedding"), per_unit, width)
        ends = np.arange(len(codes) + 1, dtype=np.int32) * (4 * width)
        yield pa.RecordBatch.from_arrays(
            [pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(ends), pa.py_buffer(codes.tobytes())])], ["code"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many rows as one value, so that a pass reads them without a step for each."""
    held, size = [], 0
    for batch in batches:
        held.append(b"".join(batch.column("code").to_pylist()))
        size += len(held[-1])
        if size >= _BLOCK_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["block"])
            held, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["block"])


def _squared(away: np.ndarray) -> pa.Array:
    """Exact sums of squares per row, null beyond 64 bits."""
    if not away.size or float(np.abs(away).max()) ** 2 * away.shape[1] < 2.0 ** 62:
        return pa.array((away * away).sum(1))
    exact = [sum(int(x) * int(x) for x in row) for row in away]
    return pa.array([x if x < 2 ** 63 else None for x in exact], pa.int64())


def _bidiagonalised(passed: Callable, width: int, total: float, components: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors of the centred rows, as rows, and their singular values, the largest first."""
    random = np.random.default_rng(seed)
    right, left, back = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    diagonal, above = [], []
    none = np.zeros((0, width)), np.zeros(0)
    tiny = 1e-10 * np.sqrt(total)
    while right.shape[1] < width and total > 0:
        if not above or above[-1] == 0:  # the start, or a new one where the rows have no more along the last
            v = _orthogonal(random.normal(size=width), right)
            v /= np.linalg.norm(v)
        w = v - (above[-1] * left[:, -1] if above else 0)
        while True:
            def products(x: np.ndarray, w: np.ndarray = w) -> np.ndarray:
                u = x @ w
                return np.concatenate([x.T @ u, (x @ left).T @ u, [u @ u]])

            found = passed(products)
            onto, along, size = found[:width], found[width:-1], found[-1]
            w, onto, rest = w - left @ along, onto - back @ along, size - along @ along
            if rest > 0.5 * size or size <= tiny ** 2:
                break
        length = np.sqrt(max(rest, 0.0))
        right = np.column_stack([right, v])
        if length <= tiny:  # v has no variance of its own
            diagonal.append(0.0)
            left, back = np.column_stack([left, np.zeros(width)]), np.column_stack([back, np.zeros(width)])
            above.append(0.0)
        else:
            diagonal.append(length)
            left, back = np.column_stack([left, w / length]), np.column_stack([back, onto / length])
            v = _orthogonal(back[:, -1] - length * v, right)
            above.append(np.linalg.norm(v))
            if above[-1] <= tiny:
                above[-1] = 0.0
            else:
                v = v / above[-1]
        small = np.diag(diagonal) + np.diag(above[:-1], 1)
        one_side, values, other = np.linalg.svd(small)
        if total - (values ** 2).sum() <= 1e-13 * total:
            break
        if len(values) > components and above[-1] and above[-1] * np.abs(one_side[-1, :components]).max() <= 1e-14 * values[0]:
            break
    if not diagonal:
        return none
    kept = np.flatnonzero(values > 1e-8 * values[0])[:components]
    return (right @ other[kept].T).T, values[kept]


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v
