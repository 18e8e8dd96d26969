"""Approximate queries against exact brute force, within their stated error."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from panelscore.plans import jobs
from panelscore.plans.pipeline import ScoringPlan


@pytest.fixture(scope="module")
def plan(spark, sf001):
    return ScoringPlan.from_folder(spark, sf001)


def test_distinct_entities_within_five_percent(spark, sf001, plan):
    est = {r.Indicator_Code: r.est_entities for r in jobs.approx_distinct_entities_by_indicator(spark, sf001).collect()}
    exact = {
        r.Indicator_Code: r.n
        for r in plan.long.groupBy("Indicator_Code").agg(F.count_distinct("Country_Code").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for code, n in exact.items():
        assert abs(est[code] - n) <= 0.05 * n, code


def _rank_ok(values_sorted, v, q, n):
    """Some position of v in the ascending values lies within 0.01 n of ceil(q n)."""
    target = math.ceil(q * n)
    lo = bisect.bisect_left(values_sorted, v) + 1
    hi = bisect.bisect_right(values_sorted, v)
    tol = 0.01 * n
    return hi >= lo and not (hi < target - tol or lo > target + tol)


def test_value_quantiles_rank_error(spark, sf001, plan):
    rows = jobs.approx_value_quantiles(spark, sf001).collect()
    base = plan.long.filter(F.col("Year").between(2020, 2025))
    values = {}
    for r in base.select("Indicator_Code", "Value").collect():
        values.setdefault(r.Indicator_Code, []).append(r.Value)
    assert {r.Indicator_Code for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.Indicator_Code])
        assert r.n == len(vs)
        for q, col in ((0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            assert _rank_ok(vs, r[col], q, len(vs)), (r.Indicator_Code, col)


def test_score_deciles_rank_error(spark, sf001, plan):
    rows = jobs.approx_score_quantiles_by_year(spark, sf001).collect()
    scores = {}
    for r in plan.scores.select("Year", "ESG_Score").collect():
        scores.setdefault(r.Year, []).append(r.ESG_Score)
    assert {(r.Year, r.decile) for r in rows} == {(y, d) for y in scores for d in range(1, 10)}
    for r in rows:
        vs = sorted(scores[r.Year])
        assert _rank_ok(vs, r.score, r.decile / 10, len(vs)), (r.Year, r.decile)
