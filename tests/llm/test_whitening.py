"""Whitening against a plain computation with fractions and numpy."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from panelscore.llm.whitening import MAX_ENTRY, whiten

SCHEMA = "vec_id long, embedding array<double>, x string, size int"


def vectors(n: int, d: int, seed: int = 3) -> list[list[float]]:
    rng = random.Random(seed)
    base = [[rng.gauss(0, 1) for _ in range(d)] for _ in range(d)]
    return [[sum(w * c for w, c in zip(row, z, strict=True)) for row in base] for z in ([rng.gauss(3, 1) for _ in range(d)] for _ in range(n))]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "clash", -1) for i, v in enumerate(rows)], SCHEMA).repartition(3)


def plain_covariance(x: list[list[int]]) -> tuple[list[int], np.ndarray]:
    n, d = len(x), len(x[0])
    total = [sum(r[a] for r in x) for a in range(d)]
    off = [[n * r[a] - total[a] for a in range(d)] for r in x]
    return [sum(v * v for v in r) for r in off], np.array([[float(Fraction(sum(r[a] * r[b] for r in off), n**3)) for b in range(d)] for a in range(d)])


def test_equals_a_plain_computation(spark):
    rows = vectors(300, 6)
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], []]
    found = defaultdict(dict)
    for r in whiten(frame(spark, rows + odd + [rows[0]]), components=4).collect():
        found[r.vec_id][r.component] = r
    kept = [*range(300), 306]
    assert sorted(found) == kept and all(sorted(v) == [1, 2, 3, 4] for v in found.values())
    x = [[floor(64 * c) + 1_000_000 for c in (rows + odd + [rows[0]])[i]] for i in kept]
    deviation, covariance = plain_covariance(x)
    values, units = np.linalg.eigh(covariance)
    centred = np.array(x) - np.array(x).mean(axis=0)
    for k in range(1, 5):
        own = [found[i][k] for i in kept]
        assert [r.deviation for r in own] == deviation and {r.n for r in own} == {301}
        assert own[0].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert own[0].identity_error < 1e-9
        expected = centred @ units[:, -k] / np.sqrt(values[-k])
        got = np.array([r.whitened for r in own])
        assert np.allclose(got, expected, atol=1e-6) or np.allclose(got, -expected, atol=1e-6)


def test_directions_without_variance_are_null(spark):
    rows = [[a, 2 * a, 5.0] for a in (0.0, 1.0, 2.0, 4.0)]
    found = whiten(frame(spark, rows)).collect()
    assert {(r.component, r.whitened is None) for r in found} == {(1, False), (2, True), (3, True)}
    assert {r.explained for r in found if r.component == 1} == {1.0}
    assert {(r.whitened, r.deviation, r.explained) for r in whiten(frame(spark, [[1.0, 2.0]])).collect()} == {(None, 0, 0.0)}


def test_large_entries_are_summed_exactly_or_refused(spark):
    rows = [[MAX_ENTRY * s, 1.0 + k] for k, s in enumerate((1.0, -1.0, 0.5))]
    deviation, _ = plain_covariance([[floor(64 * c) + 1_000_000 for c in r] for r in rows])
    assert sorted({r.deviation for r in whiten(frame(spark, rows)).collect()}) == sorted(deviation)
    with pytest.raises(Exception, match="embedding entry beyond"):
        whiten(frame(spark, [[2.0 * MAX_ENTRY]])).collect()


def test_no_usable_vectors(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [None, [None], []])).count() == 0
