"""The worked example: expected scores computed by hand from the method."""

from __future__ import annotations

from decimal import Decimal

import pytest

from panelscore.operators import classify
from panelscore.plans.pipeline import ScoringPlan
from tests.builders import golden_inputs

D = Decimal


def _d(x):
    return None if x is None else D(x)


EXPECTED = {
    ("AAA", 2025): ("75.00", "100.00", "100.00", "91.67", "High", 2, 1, 1),
    ("BBB", 2025): ("75.00", "66.67", "50.00", "63.89", "High", 1, 1, 1),
    ("CCC", 2025): ("50.00", "33.33", None, "27.78", "Medium", 1, 1, 0),
    ("DDD", 2025): ("25.00", "0.00", "0.00", "8.33", "Medium", 1, 1, 1),
    ("EEE", 2025): ("0.00", "0.00", "0.00", "0.00", "Medium", 1, 1, 1),
    ("FFF", 2025): (None, None, None, "0.00", "Low", 0, 0, 0),
    ("AAA", 2010): ("-12.50", None, None, "-4.17", "High", 2, 0, 0),
}


@pytest.fixture(scope="module")
def plan(spark):
    return ScoringPlan(golden_inputs(spark))


def test_long_and_normalized_counts(plan):
    assert plan.long.count() == 20
    assert plan.normalized.count() == 19


def test_normalized_scores(plan):
    got = {
        (r.Indicator_Code, r.Country_Code, r.Year): r.Normalized_Score
        for r in plan.normalized.collect()
    }
    assert got[("ENV.A", "BBB", 2025)] == D("75.00")
    assert got[("ENV.A", "AAA", 2010)] == D("-75.00")
    assert got[("ENV.FLAT", "AAA", 2010)] == D("50.00")
    assert got[("SH.MED.BEDS.ZS", "BBB", 2025)] == D("66.67")
    assert got[("SOC.OLD", "AAA", 2010)] is None
    assert got[("EDU.A", "FFF", 2025)] == D("50.00")
    assert ("ENV.A", "AAA", 1990) not in got


def test_coverage_is_full_and_one_override_matched(spark, plan):
    cov = plan.coverage.collect()
    assert len(cov) == 6 and all(r.Coverage_Pct == D("100.00") and r.Meets_Threshold for r in cov)
    units = classify.direction_from_units(plan.inputs.series_meta)
    assert classify.count_overrides(units, plan.inputs.direction_overrides).first().Updated_Rows == 1
    assert plan.direction.count() == 6


def test_scores_match_worked_example(plan):
    rows = {(r.Country_Code, r.Year): r for r in plan.scores.collect()}
    assert set(rows) == set(EXPECTED)
    for key, (e, s, g, c, tier, ne, ns, ng) in EXPECTED.items():
        r = rows[key]
        assert (r.E_Score, r.S_Score, r.G_Score, r.ESG_Score) == (_d(e), _d(s), _d(g), _d(c)), key
        assert r.ESG_Tier == tier, key
        assert (r.E_Indicator_Count, r.S_Indicator_Count, r.G_Indicator_Count) == (ne, ns, ng), key


def test_skip_missing_averages_present_pillars(plan):
    rows = {(r.Country_Code, r.Year): r for r in plan.scores_variant(missing="skip").collect()}
    assert rows[("CCC", 2025)].ESG_Score == D("41.67")
