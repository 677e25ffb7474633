import math

import numpy as np
import pytest

from fleetring.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, deviation string, whitened string, grid string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "mine", "too", f"n{i}") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def usable(vector):
    return vector is not None and all(c is not None and math.isfinite(c) for c in vector)


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_whitened_vectors_against_plain_covariance(spark, scale):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6)) * scale + 3 * scale).tolist()
    vectors += [vectors[0]] * 50 + [None, [], [None] * 6, [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    found, model, error = whiten(table(spark, vectors))
    rows = {r.vec_id: r for r in found.collect()}
    grid = {i: [math.floor(256 * c) for c in v] for i, v in enumerate(vectors) if usable(v) and len(v) == 6}
    assert rows.keys() == grid.keys() and rows[0].grid == "n0"
    fit = np.array(sorted(set(map(tuple, grid.values()))), object)
    n, sums = len(fit), fit.sum(0)
    for i, x in grid.items():
        deviation = int(((n * np.array(x, object) - sums) ** 2).sum())
        assert rows[i].deviation == (deviation if deviation < 2**63 else None)
    centred = (n * fit - sums).astype("f8") / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert np.allclose(model.variances, values) and np.isclose(model.total, (centred**2).sum() / n)
    want = {tuple(x): row for x, row in zip(fit, centred @ axes / np.sqrt(values))}
    got = np.array([rows[i].whitened for i in grid])
    assert np.allclose(np.abs(got), np.abs([want[tuple(x)] for x in grid.values()]), atol=1e-6)
    assert error < 1e-6


@pytest.mark.parametrize("vectors, width", [([], None), ([None, []], None), ([[0.5, 1.0]] * 3, 0), ([[0.0, 0.0], [1.0, 1.0]], 1)])
def test_flat_directions_are_left_out(spark, vectors, width):
    found, _, error = whiten(table(spark, vectors))
    assert [len(r.whitened) for r in found.collect()] == ([] if width is None else [width] * len(vectors))
    assert error < 1e-9
