"""Whitening against a direct eigendecomposition of the covariance."""

import numpy as np
import pytest

from panelspark.llm import whitening
from panelspark.llm.whitening import Spectrum

SCHEMA = "vec_id long, embedding array<float>, x string"


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(120, 9)) * 50, np.eye(6) * 3, np.zeros((4, 3)), np.random.default_rng(2).integers(0, 2, (80, 5)),
    np.repeat(np.arange(20.0)[:, None], 4, axis=1), np.random.default_rng(3).normal(size=(60, 8)) * 10.0 ** -np.arange(8)])
def test_rank_one_updates_equal_the_scatter_of_all_rows(rows):
    rows = np.asarray(rows, float)
    states = [Spectrum.empty(rows.shape[1]) for _ in range(3)]
    for i, row in enumerate(rows):
        states[i % 3].add(row)
    state = states[0]
    for other in states[1:]:
        state.absorb(other)
    apart = rows - rows.mean(axis=0)
    scatter = apart.T @ apart
    size = max(1, np.abs(scatter).max())
    assert state.n == len(rows) and np.allclose(state.mean, rows.mean(axis=0))
    assert np.abs(state.vectors * state.values @ state.vectors.T - scatter).max() < 1e-11 * size
    assert np.abs(state.vectors.T @ state.vectors - np.eye(rows.shape[1])).max() < 1e-12


def test_whitened_rows_equal_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)  # so that few partitions are combined in several steps
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 7)) * [3, 2.5, 1, .9, .5, .4, .1]).astype(np.float32)
    rows = [(i, [float(c) for c in v], "other") for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[5][1], "copy") for i in range(150)] + [(7, rows[7][1], "again"), (None, rows[8][1], None)]
    odd = [(2000, None, ""), (2001, [None] + rows[0][1][1:], ""), (2002, [float("nan")] + rows[0][1][1:], ""),
           (2003, rows[0][1][:-1] + [float("-inf")], ""), (2004, [], ""), (2005, [1.0], "")]
    out = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(7)).collect()
    assert len(out) == 4 * len(rows)

    grid = np.floor(256 * vectors.astype(float)).astype(np.int64)
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    apart = distinct - sums / n
    values, components = np.linalg.eigh(apart.T @ apart / n)
    found = {(r["vec_id"], r["component"]): r for r in out}
    for k in range(1, 5):
        expected = (grid - sums / n) @ components[:, -k] / np.sqrt(values[-k])
        got = np.array([found[i, k]["whitened"] for i in range(300)])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        assert abs(found[0, k]["explained"] - values[-k] / values.sum()) < 1e-12
        assert found[1000, k]["whitened"] == found[5, k]["whitened"]
    assert {r["n"] for r in out} == {n} and {r["identity_error"] < 1e-9 for r in out} == {True}
    assert all(found[i, 1]["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[i], sums)) for i in range(300))


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 1.0], ""), (2, [0.5, 1.0], "")], SCHEMA)
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.where("false")).count() == 0
    line = spark.createDataFrame([(i, [i * 1.0, -i * 2.0, 0.0], "") for i in range(5)], SCHEMA)
    assert [r["component"] for r in whitening.whiten(line).collect()] == [1] * 5  # one direction is all there is
