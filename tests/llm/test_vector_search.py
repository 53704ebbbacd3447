"""Nearest neighbours, hard negatives and whitening against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from propensity.llm import blocks, negatives, neighbours, whitening

NAN, INFINITE = float("nan"), float("inf")


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 100)


def clustered(rng: np.random.Generator, n: int, size: int) -> np.ndarray:
    """A third near one vector, the rest anywhere."""
    vectors = rng.standard_normal((n, size))
    vectors[: n // 3] = vectors[0] + 0.1 * vectors[: n // 3]
    return vectors


def test_nearest_finds_nine_tenths_of_all_neighbours(spark, small_blocks):
    vectors = clustered(np.random.default_rng(3), 900, 24)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 9 = 0"), k=4).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    best = np.argsort(-cosines, axis=1)[:, :4]
    assert len(found) == 4 * 100
    assert all(row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-12) for row in found)
    assert np.mean([row.vec_id in best[row.query_id] for row in found]) >= 0.9


def test_forest_leaves_most_vectors_of_a_large_block_aside():
    rng = np.random.default_rng(5)
    units = clustered(rng, 3000, 32)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    forest = neighbours._Forest(np.arange(3000), units, 48, neighbours.prefix_chances(32), 0.1)
    starts_and_ends = forest.ranges(units[-200:])
    read = (starts_and_ends[1, :, :, 1] - starts_and_ends[1, :, :, 0]).sum(1)
    assert (starts_and_ends[0] == [0, 3000]).all()  # the empty prefix holds all
    assert (np.diff(starts_and_ends, axis=3) >= 1).any()
    assert np.median(read) < 48 * 3000 / 20  # one axis leaves few of them


def test_nearest_ranks_ties_by_id_and_takes_odd_rows(spark):
    rows = [(7, [1.0, 0.0]), (5, [2.0, 0.0]), (3, [2.0, 0.0]), (9, [0.0, 1.0]), (9, [0.0, 1.0]), (None, [1.0, 0.0])]
    rows += [(1, None), (2, [0.0, 0.0]), (4, [NAN, 1.0]), (6, [INFINITE, 1.0]), (8, [None, 1.0]), (10, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table = table.selectExpr("*", "1 block", "2 visits", "3 rank", "4 score")
    found = neighbours.nearest(table, table.where("vec_id in (1, 2, 7, 9)"), k=3).collect()
    ranked = {query: [r.vec_id for r in sorted(found) if r.query_id == query] for query in (1, 2, 7, 9)}
    assert ranked == {1: [], 2: [], 7: [3, 5, 10], 9: [3, 5, 7]}
    assert neighbours.nearest(table, table.limit(0)).count() == 0
    assert neighbours.nearest(table.limit(0), table).count() == 0
    assert neighbours.nearest(table.where("vec_id = 7"), table.where("vec_id = 9")).count() == 1


def expected_negatives(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> set[tuple]:
    out = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, x) for i, (x, v) in rows.items() if i != anchor)
        for best, positive, _ in [row for row in scored if row[2] == label][:5]:
            fits = [(i, -s) for s, i, x in scored if x != label and -30 * best <= -100 * s <= -90 * best]
            out |= {(anchor, positive, k + 1, i, -best, s) for k, (i, s) in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize("scale", [3, 2**28])
def test_hard_negatives_equal_brute_force(spark, small_blocks, scale):
    """Few distinct numbers make many ties; large ones leave the range in which doubles are exact."""
    rng = np.random.default_rng(scale)
    vectors = rng.integers(-scale, scale + 1, (350, 6)).tolist()
    rows = {i: (int(rng.integers(3)), vector) for i, vector in enumerate(vectors)}
    table = spark.createDataFrame([(i, *row) for i, row in rows.items()], "vec_id long, label int, embedding array<long>")
    found = negatives.hard_negatives(table, table.where("vec_id % 20 = 0")).collect()
    assert {tuple(row) for row in found} == expected_negatives(rows, list(range(0, 350, 20)))
    assert len(found) == len(set(found))


def test_hard_negatives_take_odd_rows(spark):
    rows = [(1, 0, [2, 0]), (1, 0, [2, 0]), (2, 0, [2]), (3, 1, [1, 5]), (3, 1, [1, 5]), (4, None, [2, 0]), (None, 1, [1, 0])]
    rows += [(5, 1, None), (6, 1, [None, 1])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<long>").selectExpr("*", "1 score", "2 bests")
    found = negatives.hard_negatives(table, table.where("vec_id in (1, 4, 5)")).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, 3, 4, 2), (1, 2, 2, 3, 4, 2)]
    assert negatives.hard_negatives(table.limit(0), table).count() == 0
    assert negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_whitened_vectors_are_uncorrelated_whatever_their_mean(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 50).astype(int) + 10**9
    table = spark.createDataFrame(list(enumerate(vectors.tolist())) + [(0, vectors[0].tolist())] * 50, "vec_id long, vector array<long>")
    fitted = whitening.fit_whitening(table, 5)
    centred = vectors - vectors.mean(0)
    values = np.linalg.eigvalsh(centred.T @ centred / 400)[::-1]
    assert fitted.n == 400
    assert fitted.variances == pytest.approx(values[:5], rel=1e-12)
    assert fitted.total_variance == pytest.approx(values.sum(), rel=1e-12)
    found = whitening.whiten(table.dropDuplicates(["vec_id"]), fitted).orderBy("vec_id").collect()
    whitened = np.array([row.whitened for row in found])
    assert np.abs(whitened.T @ whitened / 400 - np.eye(5)).max() < 1e-9
    sums = [sum(column) for column in vectors.T.tolist()]
    assert [row.deviation for row in found] == [sum((400 * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for v in vectors.tolist()]


@pytest.mark.parametrize("size", [1, 7, 200])
def test_components_of_large_small_and_repeated_variances(size):
    rng = np.random.default_rng(size)
    axes = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = np.repeat(np.arange(size // 2 + 1, 0, -1.0), 2)[:size]
    covariance = axes * values @ axes.T
    found, components = whitening.leading_components(lambda block: covariance @ block, size, 6)
    assert found == pytest.approx(values[:6], rel=1e-12)
    assert np.abs(covariance @ components - found * components).max() < 1e-11 * values[0]


def test_whitening_takes_odd_rows(spark):
    rows = [(1, [1, 0, 0]), (None, [3]), (3, None), (4, [None, 1]), (5, [5, 0, 0]), (5, [5, 0, 0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "1 whitened", "2 part")
    fitted = whitening.fit_whitening(table)
    assert (fitted.n, len(fitted.variances)) == (3, 1)  # all differ in one direction only
    found = {row.vec_id: (row.deviation, abs(row.whitened[0])) for row in whitening.whiten(table, fitted).collect()}
    assert found == {1: (36, pytest.approx(1.5**0.5)), None: (0, pytest.approx(0)), 5: (36, pytest.approx(1.5**0.5))}
    for few in (table.limit(0), table.limit(1)):
        fitted = whitening.fit_whitening(few)
        assert len(fitted.variances) == 0
        assert [row.whitened for row in whitening.whiten(few, fitted).collect()] == [[]] * few.count()
