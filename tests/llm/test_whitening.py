"""Whitening against a dense eigensolver, on small tables with odd rows."""

import numpy as np
import pytest

from shelfwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def _rows(n=300, dims=24):
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((n, dims)) @ rng.standard_normal((dims, dims))
    return [(i, [float(np.float32(c)) for c in v], "mine") for i, v in enumerate(mixed)]


def test_matches_dense_eigenvectors(spark):
    rows = _rows()
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 23 + [None], "x"), (903, [float("nan")] * 24, "x"),
           (904, [float("inf")] * 24, "x"), (905, rows[0][1], "x"), (905, rows[0][1], "x"), (None, rows[1][1], None)]
    vectors = whitening.whole_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5))
    fitted = whitening.fit_whitening(vectors, components=5)
    x = {i: np.floor(64 * np.array(v)).astype(np.int64) + 1_000_000 for i, v, _ in rows}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert fitted.n == n
    assert np.allclose(fitted.values, values[:5], rtol=1e-10)
    assert np.allclose(fitted.trace, values.sum(), rtol=1e-10)
    assert np.allclose(np.abs((fitted.vectors * axes[:, :5]).sum(axis=0)), 1, atol=1e-9)
    assert fitted.identity_error < 1e-9

    out = whitening.whiten(vectors, fitted)
    assert out.columns == ["vec_id", "deviation", "component", "whitened"]
    got = out.collect()
    assert len(got) == 5 * (len(rows) + 3)
    x |= {905: x[0], None: x[1]}
    signs = np.sign((fitted.vectors * axes[:, :5]).sum(axis=0))
    for row in got:
        own = x[row["vec_id"]]
        k = row["component"] - 1
        assert row["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(own, sums))
        assert row["whitened"] == pytest.approx(signs[k] * ((own - sums / n) @ axes[:, k]) / values[k] ** 0.5, abs=1e-7)


def test_defined_without_variance_or_rows(spark):
    one = whitening.whole_vectors(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA))
    fitted = whitening.fit_whitening(one)
    assert fitted.n == 1 and len(fitted.values) == 0
    assert whitening.whiten(one, fitted).count() == 0
    assert whitening.fit_whitening(one.where("vec_id > 5")) is None
    line = whitening.whole_vectors(spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0], "") for i in range(9)], SCHEMA))
    assert len(whitening.fit_whitening(line).values) == 1


def test_large_entries_and_mixed_lengths(spark):
    far = whitening.whole_vectors(spark.createDataFrame([(1, [1e30, 0.0], ""), (2, [-1e30, 5.0], "")], SCHEMA))
    rows = whitening.whiten(far, whitening.fit_whitening(far)).collect()
    assert rows and all(r["deviation"] is None for r in rows)
    mixed = whitening.whole_vectors(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))
    with pytest.raises(ValueError, match="lengths from 1 to 2"):
        whitening.fit_whitening(mixed)
