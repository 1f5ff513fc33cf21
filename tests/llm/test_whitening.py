"""Whitened vectors against a dense eigendecomposition, on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from orderlake.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def table(spark, vectors):
    """Vectors with a column that clashes with one of the result."""
    return spark.createDataFrame([(k, v, "clash") for k, v in enumerate(vectors)], SCHEMA)


def dense(vectors, per_unit=64):
    codes = np.floor(np.array(vectors) * per_unit).astype(int)
    distinct = np.unique(codes, axis=0)
    centred = distinct - distinct.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    return codes, distinct, values[::-1], axes[:, ::-1]


def test_whitened_vectors_equal_dense_components(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 12)) * np.linspace(3, 0.2, 12) + 5).tolist()
    odd = [None, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] + [0.0] * 11]
    vectors = table(spark, rows + [rows[0]] * 50 + odd)
    model = whitening.fit(vectors.repartition(5), components=4)
    codes, distinct, values, axes = dense(rows)
    assert model.count == len(distinct) and (model.sums == distinct.sum(0)).all()
    assert model.shares == pytest.approx(values[:4] / values.sum()) and model.identity_error < 1e-9
    got = {r.vec_id: r for r in whitening.whiten(vectors, model).collect()}
    assert sorted(got) == list(range(350))
    for k in (0, 7, 299, 320):
        code = codes[k if k < 300 else 0]
        want = (code - distinct.mean(0)) @ axes[:, :4] / np.sqrt(values[:4])
        assert np.abs(got[k].whitened) == pytest.approx(np.abs(want), abs=1e-8)
        assert got[k].deviation == ((len(distinct) * code - distinct.sum(0)) ** 2).sum()


def test_equal_variances_each_get_a_component(spark):
    rows = [[s * float(k == j) for j in range(4)] for k in range(4) for s in (1.0, -1.0)]
    model = whitening.fit(table(spark, rows))
    assert len(model.axes) == 4 and model.shares == pytest.approx([0.25] * 4) and model.identity_error < 1e-9


def test_fewer_directions_than_asked_for(spark):
    line = [[float(k), 2.0 * k, 0.0] for k in range(9)]
    model = whitening.fit(table(spark, line))
    assert len(model.axes) == 1 and model.shares == pytest.approx([1.0])
    same = table(spark, [[1.0, 2.0]] * 5 + [[1.0]])
    assert whitening.fit(same.where("vec_id < 5")).axes.shape == (0, 2)
    assert len(whitening.fit(same).axes) == 1  # the short one is filled up with a zero
    alone = whitening.fit(same.where("vec_id < 5"))
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same.where("vec_id < 5"), alone).collect()] == [(0, [])] * 5


def test_large_entries_and_no_vectors(spark):
    big = table(spark, [[1e30, 0.0], [-1e30, 0.0], [0.0, 1.0]])
    model = whitening.fit(big)
    assert model.count == 3 and {r.deviation is None for r in whitening.whiten(big, model).collect()} == {True, False}
    for none in (table(spark, []), table(spark, [None, []])):
        model = whitening.fit(none)
        assert len(model.axes) == 0 and all(r.whitened == [] for r in whitening.whiten(none, model).collect())


def test_report_has_a_row_for_each_component(spark, scratch):
    rng = np.random.default_rng(1)
    table(spark, rng.normal(size=(60, 3)).tolist() + [None]).write.parquet(f"{scratch}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, scratch).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(k, c) for k in range(60) for c in (1, 2, 3)]
    assert sum({r.component: r.explained for r in got}.values()) == pytest.approx(1) and {r.n for r in got} == {60}
