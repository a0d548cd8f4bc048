import math

import numpy as np
import pytest

from caseledger.llm.queries import whitened_embeddings
from caseledger.llm.whitening import deviations, leading_components

SCHEMA = "vec_id long, embedding array<float>, id string, x int, deviation string, whitened int"


def stored(spark, tmp_path, vectors):
    """Rows with further columns named like those the operator makes."""
    rows = [(i, v, "own", 1, "own", 2) for i, v in vectors]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitened_embeddings(spark, str(tmp_path)).collect()


def check(rows, vectors):
    """Compare with numpy's own eigenvectors of the full covariance."""
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for _, v in vectors])
    n = len(x)
    centred = x - x.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:8]
    order = order[values[order] > 1e-9 * values.max()]
    exact = ((n * x.astype(object) - x.sum(axis=0).astype(object)) ** 2).sum(axis=1)
    assert len(rows) == n * len(order)
    for k, at in enumerate(order, 1):
        got = [r for r in rows if r.component == k]
        assert sorted((r.vec_id is None, r.vec_id or 0, r.deviation) for r in got) == sorted(
            (i is None, i or 0, d) for (i, _), d in zip(vectors, exact)
        )
        mine = sorted(np.abs([r.whitened for r in got]))
        assert np.allclose(mine, sorted(np.abs(centred @ parts[:, at]) / values[at] ** 0.5), rtol=1e-9, atol=1e-9)
        assert got[0].explained == pytest.approx(values[at] / values.sum(), rel=1e-9)
    assert all(r.n == n and r.identity_error < 1e-9 for r in rows)


def test_equals_full_decomposition(spark, tmp_path):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((700, 12)) * np.linspace(1, 5, 12) @ rng.standard_normal((12, 12))
    vectors = [(i, row.tolist()) for i, row in enumerate(data)]
    check(stored(spark, tmp_path, vectors), vectors)


def test_odd_rows(spark, tmp_path):
    """Unusable vectors take no part; repeated rows, ties and a missing id do."""
    good = [(1, [0.5, -1.0, 2.0]), (1, [0.5, -1.0, 2.0]), (None, [3.0, 0.25, 2.0]), (7, [-2.5, 4.0, 2.0]), (8, [0.0, 0.0, 2.0])]
    bad = [None, [], [1.0, None, 2.0], [math.nan, 1.0, 1.0], [math.inf, 1.0, 1.0], [1.0, 2.0], [1e30, 0.0, 0.0]]
    check(stored(spark, tmp_path, good + [(20 + i, v) for i, v in enumerate(bad)]), good)


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_varies(spark, tmp_path, vectors):
    assert stored(spark, tmp_path, vectors) == []


@pytest.mark.parametrize("spectrum", [0.8 ** np.arange(60), np.r_[np.full(10, 5.0), np.ones(50)], 1000 + np.linspace(0, 1, 60), np.r_[3.0, 2.0, np.zeros(58)]])
def test_components_reach_double_precision(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((60, 60)))[0]
    full = turn @ np.diag(spectrum) @ turn.T
    vectors, values = leading_components(lambda block: full @ block, 60, 8)
    assert np.allclose(values, np.sort(spectrum)[::-1][:8], rtol=0, atol=1e-12 * spectrum.max())
    assert np.linalg.norm(full @ vectors - vectors * values, axis=0).max() <= 1e-13 * spectrum.max()


def test_deviations_beyond_long_are_null():
    x = np.array([[2**40, 0], [3, 1]])
    assert deviations(x, 2, [2**40 + 3, 1]) == [None, None]
    assert deviations(x[1:], 1, [4, 1]) == [1]
