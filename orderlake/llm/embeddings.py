"""Near-duplicate vectors by cosine, with product-quantised inverted lists and an exact check."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import components
from orderlake.llm.graph import connected_components
from orderlake.llm.storage import Scratch

SUBSPACES, CODES = 8, 32
# Centroids of one part of the dimensions: more lists than these are named by a centroid of each of several parts.
CENTROIDS = 512
# Vectors and visiting queries that one task holds of a list.
MEMBERS, VISITORS = 4096, 16384


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, per_list: int = 200,
                           training_rows: int = 16384, recall: float = 0.99) -> DataFrame:
    """Links between vectors of equal label with a cosine of ``min_cosine`` or more, and their components.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns are
    ignored. Returns one row per row with an id: vec_id, n_links (other vectors linked directly) and
    component_id (the smallest vec_id reachable). Vectors that are null, empty, zero or hold a null
    or non-finite number, and those without a label, link with nothing, as do vectors of unequal
    length.

    Coarse centroids and the residuals' subspace codebooks are fitted on at most ``training_rows``
    vectors; every vector is indexed. There is a list for about ``per_list`` vectors, however many
    there are. A vector probes its nearest lists: as many as find ``recall`` of the sample's own links,
    and of the sampled vectors from others made up at just ``min_cosine`` of them. With a recall of 1
    it probes all, and no link is missed. In a list, table look-ups give distances to the coded
    vectors; with each code's own error they are lower bounds, so that only hopeless pairs are left
    out. The rest get their cosine in double precision. Equal vectors are compared once.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    every = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>")
                           .alias("embedding")).where("vec_id is not null")
    usable = every.where("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
                         "and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    usable = usable.withColumn("same", F.struct("label", "embedding"))
    equal = scratch.write(usable.groupBy("same").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "equal")
    distinct = equal.select("first_id", "copies", "same.label", "same.embedding")
    total = distinct.count()
    sample = (distinct.orderBy(F.xxhash64("first_id")).select("embedding").limit(training_rows).toPandas()["embedding"]
              if total else [])
    widths = {len(x) for x in sample}
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + 1e-9
    index = {w: _fitted(np.stack([x for x in sample if len(x) == w]), max(1, total // per_list), min_cosine, recall) for w in widths}

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _probes(batch, index)

    visits = scratch.write(distinct.mapInArrow(
        probed, "first_id long, copies long, label string, embedding array<double>, width int, list long, home boolean"), "visits")
    blocks = scratch.write(visits.groupBy("label", "width", "list").agg(
        F.ceil(F.count_if("home") / MEMBERS).cast("int").alias("parts"),
        F.ceil(F.count("*") / VISITORS).cast("int").alias("turns")).where("parts > 0"), "blocks")
    # A large list is dealt out: each part of its members meets each share of its visitors.
    part, turn = F.pmod(F.xxhash64("first_id"), "parts"), F.pmod(F.hash("first_id"), "turns")
    meets = visits.join(blocks, ["label", "width", "list"]).select(
        "first_id", "copies", "embedding", "label", "width", "list",
        F.explode(F.expr("flatten(transform(sequence(0, parts - 1), p -> transform(sequence(0, turns - 1), t -> struct(p, t))))")).alias("at"),
        (part.alias("part")), turn.alias("turn"), "home").select(
        "first_id", "copies", "embedding", "label", "width", "list", "at",
        (F.col("home") & (F.col("part") == F.col("at.p"))).alias("member"), (F.col("turn") == F.col("at.t")).alias("visitor")
    ).where("member or visitor")

    def compared(group: pa.Table) -> pa.Table:
        return _compared(group, index, min_cosine, reach)

    found = scratch.write(meets.groupBy("label", "width", "list", "at").applyInArrow(
        compared, "first_id long, n long, other_id long"), "found")
    joined = connected_components(found.where("other_id is not null").select("first_id", "other_id"))
    counts = found.groupBy("first_id").agg(F.sum("n").alias("n"))
    classes = scratch.write(equal.join(counts, "first_id", "left").join(joined.withColumnRenamed("id", "first_id"), "first_id", "left")
                            .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                    F.coalesce("component", "first_id").alias("component_id")), "classes")
    linked = usable.select("vec_id", "same").join(classes, "same").select("vec_id", "n_links", "component_id")
    rest = every.where("not coalesce(label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
                       "and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0), false)")
    out = linked.unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    scratch.drop(visits, blocks, found)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _centroids(rows: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(n, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        near = _squared(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        counts = np.bincount(near, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return np.unique(centres, axis=0)


@dataclass(frozen=True)
class Index:
    """Centroids of each part of the dimensions, codebooks of the residuals' subspaces, and how many lists to probe.

    A list is a choice of one centroid for each part; its number has one digit for each.
    """

    coarse: list[np.ndarray]
    codebooks: list[np.ndarray]
    probes: int

    def centre(self, lists: np.ndarray) -> np.ndarray:
        """The centres of lists, given by number."""
        parts = []
        for centres in reversed(self.coarse):
            lists, digit = np.divmod(lists, len(centres))
            parts.append(centres[digit])
        return np.concatenate(parts[::-1], axis=-1)


def _nearest(rows: np.ndarray, coarse: list[np.ndarray], n: int) -> np.ndarray:
    """The numbers of the ``n`` lists nearest to each row, nearest first."""
    lists, far = np.zeros((len(rows), 1), np.int64), np.zeros((len(rows), 1))
    for centres, part in zip(coarse, np.array_split(rows, len(coarse), axis=1)):
        apart = _squared(part, centres)
        near = np.argsort(apart, axis=1, kind="stable")[:, :n]
        far = (far[:, :, None] + np.take_along_axis(apart, near, 1)[:, None]).reshape(len(rows), -1)
        lists = (lists[:, :, None] * len(centres) + near[:, None]).reshape(len(rows), -1)
        # The nearest lists continue the nearest choices for the parts so far.
        best = np.argsort(far, axis=1, kind="stable")[:, :n]
        far, lists = np.take_along_axis(far, best, 1), np.take_along_axis(lists, best, 1)
    return lists


def _fitted(sample: np.ndarray, lists: int, min_cosine: float, recall: float) -> Index:
    sample = _unit(sample)
    parts = 1
    while CENTROIDS ** parts < lists and parts < sample.shape[1]:
        parts += 1
    coarse = [_centroids(x, int(np.ceil(lists ** (1 / parts) - 1e-9))) for x in np.array_split(sample, parts, axis=1)]
    left = sample - Index(coarse, [], 0).centre(_nearest(sample, coarse, 1)[:, 0])
    books = [_centroids(part, CODES) for part in np.array_split(left, min(SUBSPACES, sample.shape[1]), axis=1)]
    return Index(coarse, books, _sufficient(sample, coarse, min_cosine, recall))


def _sufficient(sample: np.ndarray, coarse: list[np.ndarray], min_cosine: float, recall: float, rows: int = 2048) -> int:
    """How many lists a vector must probe to find ``recall`` of those linked with it."""
    every = int(np.prod([len(x) for x in coarse], dtype=float))
    if recall >= 1 or every == 1:
        return every
    some = sample[:rows]
    aside = np.random.default_rng(0).normal(size=some.shape)
    aside -= (aside * some).sum(1, keepdims=True) * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    pairs = [(min_cosine * some + np.sqrt(max(0.0, 1 - min_cosine ** 2)) * aside, some)]
    linked = [np.argwhere(some[k:k + 256] @ sample.T >= min_cosine) + [k, 0] for k in range(0, len(some), 256)]
    a, b = np.concatenate(linked).T
    a, b = a[a != b], b[a != b]
    chosen = np.random.default_rng(1).permutation(len(a))[:8 * rows]
    if len(chosen):
        pairs.append((sample[a[chosen]], sample[b[chosen]]))
    probes = 1
    for visitors, members in pairs:
        home = _nearest(members, coarse, 1)
        while probes < every:
            found = (_nearest(visitors, coarse, probes) == home).any(1)
            if found.mean() >= recall:
                break
            probes += 1 + probes // 8
    return min(probes, every)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _probes(batch: pa.RecordBatch, index: dict[int, Index]) -> pa.RecordBatch:
    """A row for each list that a vector probes; its own comes first."""
    widths = batch.column("embedding").value_lengths().to_numpy()
    rows, lists, homes = [], [], []
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        if width in index:
            near = _nearest(_unit(_matrix(batch.column("embedding").take(pa.array(at)))), index[width].coarse, index[width].probes)
        else:  # too rare for the sample: one list for all vectors of this length
            near = np.zeros((len(at), 1), np.int64)
        rows.append(np.repeat(at, near.shape[1]))
        lists.append(near.ravel())
        homes.append(np.tile(np.arange(near.shape[1]) == 0, len(at)))
    rows = np.concatenate(rows) if rows else np.zeros(0, int)
    out = batch.take(pa.array(rows))
    none = np.zeros(0, int)
    return pa.RecordBatch.from_arrays(
        [out.column("first_id"), out.column("copies"), out.column("label").cast(pa.string()), out.column("embedding"),
         pa.array(widths[rows].astype(np.int32)), pa.array(np.concatenate(lists or [none]).astype(np.int64)),
         pa.array(np.concatenate(homes or [none]).astype(bool))],
        ["first_id", "copies", "label", "embedding", "width", "list", "home"])


def _compared(group: pa.Table, index: dict[int, Index], min_cosine: float, reach: float) -> pa.Table:
    """Links from the visitors of a list to its members, and enough of them to connect all that are connected."""
    ids, copies = group.column("first_id").to_numpy(), group.column("copies").to_numpy()
    raw = _matrix(group.column("embedding").combine_chunks())
    unit = _unit(raw)
    member, visitor = (np.flatnonzero(group.column(x).to_numpy()) for x in ("member", "visitor"))
    counts, left, right = np.zeros(len(ids), np.int64), [], []
    place = group.column("list")[0].as_py()
    books = index.get(raw.shape[1])
    if books:
        centre, codebooks = books.centre(np.int64(place)), books.codebooks
        coded, tables = np.zeros((len(member), raw.shape[1])), []
        cuts = np.cumsum([0] + [b.shape[1] for b in codebooks])
        for book, a, b in zip(codebooks, cuts, cuts[1:]):
            code = _squared(unit[member, a:b] - centre[a:b], book).argmin(1)
            coded[:, a:b] = book[code] + centre[a:b]
            tables.append((code, book, a, b))
        error = np.linalg.norm(unit[member] - coded, axis=1)
    for at in range(0, len(visitor), 256):
        some = visitor[at:at + 256]
        if books:
            far = np.zeros((len(some), len(member)))
            for code, book, a, b in tables:
                far += _squared(unit[some, a:b] - centre[a:b], book)[:, code]
            row, column = np.nonzero(np.sqrt(far) - error <= reach + 1e-6)
        else:
            row, column = np.nonzero(np.ones((len(some), len(member)), bool))
        for k in range(0, len(row), 1 << 17):
            a, b = some[row[k:k + (1 << 17)]], member[column[k:k + (1 << 17)]]
            linked = (np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine) & (a != b)
            a, b = a[linked], b[linked]
            np.add.at(counts, a, copies[b])
            left.append(a)
            right.append(b)
        if sum(map(len, left)) > 1 << 20:
            root = components(len(ids), np.concatenate(left), np.concatenate(right))
            left, right = [np.flatnonzero(root != np.arange(len(ids)))], [root[root != np.arange(len(ids))]]
    none = [np.zeros(0, np.int64)]
    root = components(len(ids), np.concatenate(left + none), np.concatenate(right + none))
    kept = np.flatnonzero((counts > 0) | (root != np.arange(len(ids))))
    return pa.table({"first_id": ids[kept], "n": counts[kept],
                     "other_id": pa.array(ids[root[kept]], mask=root[kept] == kept)})
