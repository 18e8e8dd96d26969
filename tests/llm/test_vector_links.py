"""Near-duplicate vectors against all pairs, and components against a plain search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelscore.llm import vector_links
from panelscore.llm.components import components
from panelscore.llm.vector_links import link_vectors


def plain_components(nodes, edges):
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(300, 301), (301, 302), (302, 300), (5, 5)]
    edges += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(130)]
    rng.shuffle(edges)
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == plain_components({n for a, b in edges if a != b for n in (a, b)}, [e for e in edges if e[0] != e[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(params=[8192, 40])
def vectors(spark, request, monkeypatch):
    """Clusters around centres, copies and odd vectors; also with slices much smaller than a label."""
    monkeypatch.setattr(vector_links, "SLICE", request.param)
    rng, rows = np.random.default_rng(1), []
    centres = rng.standard_normal((60, 24))
    for i in range(400):
        v = (centres[i % 60] + rng.standard_normal(24) * rng.choice([0.05, 0.12, 0.3])).astype(np.float32)
        rows.append((1000 - i, [float(x) for x in v], i % 2 if i % 60 else 0))
    rows += [(2000 + i, rows[0][1], 0) for i in range(3)] + [(2100, rows[0][1], None), (2101, None, 0), (2102, [0.0] * 24, 0), (2103, [], 0)]
    rows += [(2104, [float("nan")] * 24, 0), (2105, [float("inf")] * 24, 0), (2106, [None] * 24, 0), (2107, [1.0, 2.0], 0), (2108, [2.0, 4.0], 0)]
    return rows


def test_links_and_components_match_all_pairs(spark, vectors):
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")).collect()}
    good = [r for r in vectors if r[1] and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    pairs = []
    for i, (a, u, k) in enumerate(good):
        for b, v, m in good[:i]:
            if k == m and len(u) == len(v) and np.dot(np.float32(u).astype(float), np.float32(v).astype(float)) >= 0.98 * np.linalg.norm(np.float32(u).astype(float)) * np.linalg.norm(np.float32(v).astype(float)):
                pairs.append((a, b))
    links = sum(r.n_links for r in found.values())
    assert len(found) == len(vectors) and len(pairs) > 300
    assert 0.97 * 2 * len(pairs) <= links <= 2 * len(pairs)
    component = plain_components([r[0] for r in vectors], pairs)
    assert np.mean([found[i].component_id == c for i, c in component.items()]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_an_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
