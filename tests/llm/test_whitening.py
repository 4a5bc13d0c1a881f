"""Whitening against the eigenvectors of the whole covariance; all vectors are made up for the tests."""

import math

import numpy as np
import pytest

from scoreline.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, whitened string, grid int"


def frame_of(spark, vectors):
    return spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(vectors)], COLUMNS)


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((80, 7)) * [5, 3, 3, 1, 1, 0.5, 0]).astype("f4").tolist()
    odd = [None, [], [1.0] * 6 + [None], [math.nan] + [1.0] * 6, [math.inf] * 7, [1.0, 2.0]]
    frame = frame_of(spark, good + odd + good[:9])
    model = whitening.fit(frame, 3)
    got = sorted(whitening.whiten(frame, model).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in got] == [*range(80), *range(86, 95)]

    x = np.floor(256 * np.array(good, "f4").astype(float))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    have = np.array([r.whitened for r in got])
    assert np.abs(np.abs(have[:80]) - np.abs(want)).max() < 1e-9 and (have[80:] == have[:9]).all()
    assert model.n == 80 and model.variances == pytest.approx(values[:-4:-1], rel=1e-10)
    assert model.total_variance == pytest.approx(values.sum()) and model.identity_error < 1e-9
    assert [r.deviation for r in got[:80]] == np.square(80 * x - x.sum(0)).sum(1).astype(int).tolist()


def test_equal_variances_and_flat_directions(spark):
    corners = [[a, b, c, 0.0, 2.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    model = whitening.fit(frame_of(spark, corners), 4)
    assert model.variances == pytest.approx([256 ** 2] * 3)
    assert model.identity_error < 1e-9


def test_tables_without_components(spark):
    assert whitening.fit(frame_of(spark, [None, []])) is None
    same = frame_of(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit(same)
    assert model.n == 1 and [(r.deviation, r.whitened) for r in whitening.whiten(same, model).collect()] == [(0, [])] * 3
