"""Searches among vectors against plain restatements, also where ranges and bounds are tight."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorfuse.llm import negatives, spectrum, topk, vectors, whitening
from tests.llm import expected

ODD = [(500, 1, None), (550, 1, [1.0, None]), (551, 2, [float("nan")] * 4), (552, 2, [float("inf")] * 4), (600, None, [0.1] * 4), (650, 3, [0.5]), (651, 3, [])]


def labelled(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, label int, embedding array<float>, place string, score string")
    return table.repartition(4)


def single(rows):
    return [(i, label, v and [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "LEAF", 15)
    monkeypatch.setattr(negatives, "SPLITS", 4)
    monkeypatch.setattr(vectors, "BLOCK", 10)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 4))
    rows = [(i, int(draw.integers(4)), [float(x) for x in centres[i % 6] + spread * draw.normal(size=4)]) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2]) for i in range(40)] + [(700, 0, [1e4, 0.0, 0.0, 0.0])] + ODD
    got = negatives.hard_negatives(labelled(spark, rows), F.col("vec_id") % 25 == 0, 256)
    want = expected.hard_negatives(single(rows), lambda i: i % 25 == 0, 256)
    assert want and sorted(map(tuple, got.collect())) == want


def test_hard_negatives_of_few_rows(spark):
    rows = labelled(spark, [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.75, 0.0]), (3, 2, [0.25, 0.0])])
    anchor = F.col("vec_id") == 0
    assert [tuple(r) for r in negatives.hard_negatives(rows, anchor, 100).collect()] == [(0, 1, 1, 2, 10000, 7500)]
    assert negatives.hard_negatives(rows.limit(0), anchor, 100).count() == 0
    assert negatives.hard_negatives(rows.limit(1), anchor, 100).count() == 0


def test_tree_leaves_out_far_groups():
    draw = np.random.default_rng(6)
    rows = np.concatenate([centre + 0.01 * draw.normal(size=(50, 3)) for centre in 10 * np.eye(3)])
    tree = negatives.SplitTree(rows, 20)
    tree.widen(rows)
    leaves = tree.leaf_of(rows)
    (reached,) = tree.reached(rows[:1], np.array([0.0]), np.array([1.0]))
    assert set(leaves[:50]) >= set(reached) and leaves[0] in reached


def test_whitening(spark):
    draw = np.random.default_rng(8)
    rows = [(i, 0, [float(x) for x in draw.normal(size=5) * [3, 2, 1, 1, 0.1]]) for i in range(200)]
    rows += [(200 + i, 0, rows[0][2]) for i in range(30)] + ODD
    got = whitening.whiten(labelled(spark, rows), 3, 256).collect()
    sound = {i: np.array([int(np.floor(256 * x)) for x in v] + [0] * (5 - len(v))) for i, _, v in single(rows)
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    fitted = np.array(sorted({tuple(v.tolist()) for v in sound.values()}))
    n, sums = len(fitted), fitted.sum(0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert sorted(r.vec_id for r in got) == sorted(sound)
    for r in got:
        assert r.n == n and r.deviation == int(((n * sound[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        plain = (sound[r.vec_id] - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
        assert np.allclose(np.abs(r.whitened), np.abs(plain)) and np.allclose(r.explained, values[::-1][:3] / values.sum())


def test_whitening_without_variance(spark):
    same = labelled(spark, [(1, 0, [1.0, 2.0]), (2, 0, [1.0, 2.0])])
    assert whitening.whiten(same, 4, 256).count() == 0 and whitening.whiten(same.limit(0), 4, 256).count() == 0
    line = labelled(spark, [(1, 0, [1.0, 2.0]), (2, 0, [3.0, 2.0]), (3, 0, [1e9, 2.0])])
    assert {(len(r.whitened), r.explained[0]) for r in whitening.whiten(line, 4, 256).collect()} == {(1, 1.0)}


def test_spectrum_of_repeated_and_close_roots(spark):
    matrix = [[10**20, 0, 0, 0], [0, 10**20, 1, 0], [0, 1, 10**20, 0], [0, 0, 0, 0]]
    polynomial = spectrum.characteristic_polynomial(spark, matrix)
    roots = spectrum.largest_roots(polynomial, 9, 3 * 10**20)
    assert [r / 2**spectrum.PLACES - 10**20 for r in roots] == [0, 0, 0] and [(r >> spectrum.PLACES) - 10**20 for r in roots] == [1, 0, -1]
    vectors = np.abs(spectrum.unit_vectors(matrix, roots))
    assert np.allclose(vectors, [[0, 0.5**0.5, 0.5**0.5, 0], [1, 0, 0, 0], [0, 0.5**0.5, 0.5**0.5, 0]])
    twice = spectrum.characteristic_polynomial(spark, [[5, 0, 0], [0, 5, 0], [0, 0, 2]])
    assert twice == [-50, 45, -12, 1] and [r >> spectrum.PLACES for r in spectrum.largest_roots(twice, 3, 12)] == [5, 5, 2]


@pytest.mark.parametrize("block", [20, 10_000])
def test_exact_top_k(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(topk, "STEP", 4)
    draw = np.random.default_rng(5)
    given = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(90)]
    given += [(90 + i, given[0][1]) for i in range(9)] + [(100, None), (101, [1.0, None]), (102, [float("nan")] * 8), (103, [float("inf")] * 8), (120, [0.5])]
    rows = spark.createDataFrame(given, "vec_id long, embedding array<float>")
    single = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in given]
    got = topk.exact_top_k(rows, F.col("vec_id") % 20 == 0, 7, 64)
    assert sorted(map(tuple, got.collect())) == expected.nearest(single, lambda i: i % 20 == 0, 7, 64)
    assert topk.exact_top_k(rows.limit(0), F.col("vec_id") % 20 == 0, 7, 64).count() == 0


@pytest.mark.parametrize("width", [1, 4])
def test_exact_top_k_with_far_outliers(spark, monkeypatch, width):
    monkeypatch.setattr(vectors, "BLOCK", 30)
    monkeypatch.setattr(topk, "STEP", 2)
    draw = np.random.default_rng(width)
    given = [(i, [float(x) * (1e5 if i % 9 == 0 else 1) for x in draw.normal(size=width)]) for i in range(200)]
    rows = spark.createDataFrame(given, "vec_id long, embedding array<double>")
    got = topk.exact_top_k(rows, F.col("vec_id") % 5 == 0, 3, 64)
    assert sorted(map(tuple, got.collect())) == expected.nearest(given, lambda i: i % 5 == 0, 3, 64)
