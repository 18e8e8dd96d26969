"""Estimates of unreported indicators on made-up scores that follow two hidden traits."""

from __future__ import annotations

import random

import pytest

from panelscore.operators.estimates import estimate_unreported_indicators

SCHEMA = "Country_Code string, Indicator_Code string, Year int, ESG_Category string, Normalized_Score double"


def made_up_scores() -> list:
    rng = random.Random(3)
    weights = [(rng.uniform(-20, 20), rng.uniform(-20, 20)) for _ in range(20)]
    rows = []
    for entity in range(150):
        a, b = rng.uniform(-1, 1), rng.uniform(-1, 1)
        rows += [(f"E{entity}", f"I{i}", 2022, "ESG"[i % 3], 50 + u * a + v * b) for i, (u, v) in enumerate(weights) if rng.random() < 0.6]
    return rows


def test_held_out_scores_are_estimated_without_being_seen(spark):
    rows = made_up_scores()
    others = [("E0", "U1", 2022, "U", 1.0), ("OLD", "I0", 2010, "E", 1.0), ("NONE", "I0", 2022, "E", None)]
    got = {tuple(r)[:2]: r for r in estimate_unreported_indicators(spark.createDataFrame(rows + others, SCHEMA)).collect()}
    assert len(got) == 150 * 20 and all(0 <= r.estimate <= 100 for r in got.values())
    assert {k: r.actual for k, r in got.items() if r.actual is not None} == {r[:2]: pytest.approx(r[4]) for r in rows}
    hidden = [r for r in got.values() if r.held_out]
    assert all(r.actual is not None for r in hidden) and 0.08 < len(hidden) / len(rows) < 0.12
    seen = {i: [r.actual for r in got.values() if r.Indicator_Code == i and r.actual is not None and not r.held_out] for _, i in got}
    by_mean = sum(abs(r.actual - sum(seen[r.Indicator_Code]) / len(seen[r.Indicator_Code])) for r in hidden)
    assert sum(abs(r.actual - r.estimate) for r in hidden) <= by_mean / 2

    other = [(*r[:4], 0.0 if got[r[:2]].held_out else r[4]) for r in rows]
    again = {tuple(r)[:2]: r.estimate for r in estimate_unreported_indicators(spark.createDataFrame(other, SCHEMA)).collect()}
    assert again == {k: pytest.approx(r.estimate, abs=0.01) for k, r in got.items()}


def test_no_scores_give_no_estimates(spark):
    assert estimate_unreported_indicators(spark.createDataFrame([], SCHEMA)).count() == 0
