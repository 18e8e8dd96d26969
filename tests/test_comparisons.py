"""Ranks, group means, redundancy, score changes, impact of overrides and extreme values, and gap filling against plain Python on a small made-up panel."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, product
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.operators import changes, gaps, ranks, redundancy, score
from panelscore.plans.pipeline import PanelInputs, ScoringPlan
from panelscore.sources.tables import ENTITY_META_SCHEMA

from builders import overrides, panel_raw, series_meta

LOW, HIGH = "Lower_Better", "Higher_Better"
SERIES = {  # code: (topic, unit, pillar, direction by unit)
    "E.1": ("Environment: Air", "Mt CO2eq", "E", LOW),
    "E.2": ("Environment: Land", "Percent", "E", HIGH),
    "E.3": ("Environment: Land", None, "E", HIGH),
    "S.1": ("Social: Health", "Per 1000 people", "S", LOW),
    "S.2": ("Education", "Percent", "S", HIGH),
    "G.1": ("Governance: Law", "Percent", "G", HIGH),
    "U.1": ("Other", "Percent", "U", HIGH),
}
TURNED = {"E.1": HIGH, "E.2": HIGH, "S.1": HIGH, "G.1": LOW, "U.1": LOW, "NOT.THERE": LOW}
YEARS = range(2017, 2026)


def made_up_panel() -> dict:
    rng = random.Random(4)
    out = defaultdict(dict)
    for code, year, entity in product(SERIES, YEARS, range(23)):
        if rng.random() < 0.7 and not (entity > 20 and code[0] in "ESG"):
            # Old values far outside the later range overflow; a few values tie.
            value = rng.choice([1, 2, 3.5, rng.uniform(0, 10)]) * (1000 if year == 2017 and rng.random() < 0.1 else 1)
            out[code, year][f"E{entity:02}"] = round(value, 3)
    return out


@pytest.fixture(scope="module")
def observations():
    return made_up_panel()


@pytest.fixture(scope="module")
def plan(spark, observations):
    meta = series_meta(spark, [(code, topic, unit) for code, (topic, unit, *_) in SERIES.items()])
    return ScoringPlan(PanelInputs(panel_raw(spark, observations), meta, overrides(spark, list(TURNED.items()))))


@pytest.fixture(scope="module")
def normalized(plan):
    return plan.normalized_variant(on_overflow="null").cache()


def baseline(observations, code: str, without: str | None = None) -> list:
    """The values of an indicator in the baseline years, optionally without those of one entity."""
    return [v for (i, y), row in observations.items() if i == code and y >= 2020 for e, v in row.items() if e != without]


def plain_cents(observations, turned: dict, ranges: dict | None = None) -> dict:
    """Normalized score in cents by (entity, year, indicator); None where it overflows."""
    ranges = {c: (min(baseline(observations, c)), max(baseline(observations, c))) for c in SERIES} | (ranges or {})
    out = {}
    for (code, year), row in observations.items():
        lo, hi = ranges[code]
        for entity, v in row.items():
            x = (v - lo) / (hi - lo) * 100 if turned.get(code, SERIES[code][3]) == HIGH else (hi - v) / (hi - lo) * 100
            cents = floor(abs(x) * 100 + 0.5) * (1 if x >= 0 else -1)
            out[entity, year, code] = cents if abs(cents) <= 99999 else None
    return out


def plain_means(cents: dict) -> dict:
    """Pillar means in millionths by (entity, year)."""
    parts = defaultdict(lambda: {"E": [], "S": [], "G": []})
    for (entity, year, code), v in cents.items():
        own = parts[entity, year]
        if v is not None and SERIES[code][2] in own:
            own[SERIES[code][2]].append(v)
    return {k: {p: int(Decimal(sum(v) * 10000) / len(v)) if v else 0 for p, v in own.items()} for k, own in parts.items()}


def plain_scores(observations, turned: dict, ranges: dict | None = None) -> dict:
    """Composite in cents and tier by (entity, year)."""
    composite = {k: int(Decimal(sum(m.values())) / 3) for k, m in plain_means(plain_cents(observations, turned, ranges)).items()}
    out = {}
    for year in YEARS:
        order = sorted((k for k in composite if k[1] == year), key=lambda k: (-composite[k], k[0]))
        for bucket, part in enumerate(np.array_split(np.arange(len(order)), 5)):
            for i in part:
                c = composite[order[i]]
                out[order[i]] = ((abs(c) + 5000) // 10000 * (1 if c >= 0 else -1), ["High", "Medium", "Medium", "Medium", "Low"][bucket])
    return out


def test_score_changes_are_split_by_plain_means(normalized, observations):
    twice = normalized.unionByName(normalized.filter("Indicator_Code = 'E.1' and Year = 2020"))
    cents = plain_cents(observations, TURNED)
    years = defaultdict(set)
    for entity, year, _ in cents:
        years[entity].add(year)
    want = {}
    for entity, own in years.items():
        for prev, year in zip(sorted(own), sorted(own)[1:]):
            for pillar in "ESG":
                x = {y: {i: v / 100 for (e, yy, i), v in cents.items() if (e, yy) == (entity, y) and v is not None and i[0] == pillar} for y in (prev, year)}
                rows = {y: [v for i, v in s.items() for _ in range(2 if (i, y) == ("E.1", 2020) else 1)] for y, s in x.items()}
                mean = {y: sum(v) / len(v) if v else 0 for y, v in rows.items()}
                kept = x[prev].keys() & x[year].keys()
                movement = sum(x[year][i] - x[prev][i] for i in kept) / len(kept) / 3 if kept else 0
                change = (mean[year] - mean[prev]) / 3
                numbers = [pytest.approx(v, abs=1e-9) for v in (change, movement, change - movement)]
                want[entity, year, pillar] = (prev, *numbers, len(kept), len(x[year].keys() - kept), len(x[prev].keys() - kept))
    got = {(r.Country_Code, r.Year, r.pillar): (r.prev_year, r.change, r.movement, r.coverage_effect, r.kept, r.gained, r.lost) for r in changes.explain_score_changes(twice).collect()}
    assert got == want
    assert changes.explain_score_changes(normalized.limit(0)).count() == 0


def test_rank_robustness_equals_plain_ranks(normalized, observations):
    means = plain_means(plain_cents(observations, TURNED))
    weightings = [(1, 1, 1), *(w for w in product(range(1, 9), repeat=3) if sum(w) == 10)]
    assert len(weightings) == 37 == len(ranks.pillar_weightings(3))
    want = {}
    for year in YEARS:
        rows = {k: [sum(a * b for a, b in zip(w, m.values(), strict=True)) for w in weightings] for k, m in means.items() if k[1] == year}
        for k, own in rows.items():
            found = [1 + sum(other[i] > own[i] for other in rows.values()) for i in range(37)]
            want[k] = (found[0], min(found), max(found))
    got = {(r.Country_Code, r.Year): tuple(r)[2:] for r in ranks.rank_robustness(score.pillar_means(normalized)).collect()}
    assert got == want
    in_small_blocks = ranks.rank_robustness(score.pillar_means(normalized), block=3).collect()
    assert {(r.Country_Code, r.Year): tuple(r)[2:] for r in in_small_blocks} == want and len(in_small_blocks) == len(want)


def test_redundancy_equals_plain_correlation(normalized, observations, spark):
    twice = normalized.unionByName(normalized.filter("Indicator_Code = 'E.1'"))
    flat = normalized.filter("Indicator_Code = 'E.2'").withColumns({"Indicator_Code": F.lit("E.9"), "Normalized_Score": F.lit(50).cast("decimal(5,2)")})
    got = {(r.indicator_a, r.indicator_b): (r.ESG_Category, r.n_pairs, r.corr) for r in redundancy.indicator_redundancy(twice.unionByName(flat)).collect()}
    cents = {k: v for k, v in plain_cents(observations, TURNED).items() if v is not None}
    assert {k for k in got if "E.9" not in k} == {(a, b) for a, b in combinations(SERIES, 2) if a[0] == b[0] != "U"}
    for (a, b), (pillar, n, corr) in got.items():
        if b == "E.9":
            assert corr is None
            continue
        both = [(v, cents[e, y, b]) for (e, y, i), v in cents.items() if i == a and (e, y, b) in cents]
        assert (pillar, n) == (a[0], len(both)) and corr == pytest.approx(np.corrcoef(np.array(both, float).T)[0, 1], abs=1e-9)


@pytest.fixture(scope="module")
def groups(spark):
    regions, incomes = ["North", "north", "South ", None], ["Low income", None, "High income"]
    rows = [(f"E{i:02}", "Country", regions[i % 4], incomes[i % 3]) for i in range(18)] + [("E18", "Region", None, None), ("E19", "Income group", None, None), ("GONE", "Country", "North", None)]
    return spark.createDataFrame(rows, ENTITY_META_SCHEMA)


def test_peer_ranks_and_group_means(spark, groups):
    rng = random.Random(8)
    scores = {(f"E{i:02}", y): [Decimal(rng.randint(-300, 300)) / 100 if rng.random() < 0.8 else None for _ in "ESG"] + [Decimal(rng.randint(0, 9)) / 4] for i in range(22) for y in (2020, 2021)}
    table = spark.createDataFrame([(*k, *v) for k, v in scores.items()], "Country_Code string, Year int, E_Score decimal(5,2), S_Score decimal(5,2), G_Score decimal(5,2), ESG_Score decimal(5,2)")
    member = {r.Country_Code: (r.Region, r.Income_Group) for r in groups.collect() if r.Entity_Type == "Country"}
    rows = {k: v for k, v in scores.items() if k[0] in member}

    def place(key, same) -> tuple:
        field = [v[3] for k, v in rows.items() if k[1] == key[1] and same(member[k[0]])]
        return 1 + sum(x > rows[key][3] for x in field), len(field)

    want = {}
    for key in rows:
        region, income = member[key[0]]
        want[key] = (*place(key, lambda m: True), *(place(key, lambda m: m[0] == region) if region else (None, None)), *(place(key, lambda m: m[1] == income) if income else (None, None)))
    assert {(r.Country_Code, r.Year): tuple(r)[3:] for r in ranks.peer_ranks(table, groups).collect()} == want

    means = {}
    for kind, at in (("Region", 0), ("Income group", 1)):
        for name, year in product({m[at] for m in member.values()} - {None}, (2020, 2021)):
            own = [v for k, v in rows.items() if k[1] == year and member[k[0]][at] == name]
            columns = [[float(v[i]) for v in own if v[i] is not None] for i in range(4)]
            means[kind, name, year] = (len(own), *(pytest.approx(sum(c) / len(c), abs=1e-9) if c else None for c in columns))
    got = {(r.group_type, r.group_name, r.Year): tuple(r)[3:] for r in ranks.pillar_scores_by_entity_group(table, groups).collect()}
    assert got == means


def test_gaps_are_filled_between_and_after_reported_years(spark):
    rows = [("A", "I", 2016, 1.0), ("A", "I", 2016, 3.0), ("A", "I", 2020, 10.0), ("A", "I", 2022, 4.0), ("A", "J", 2025, 7.0), ("B", "I", 1960, -1.0)]
    long = spark.createDataFrame(rows, "Country_Code string, Indicator_Code string, Year int, Value double")
    got = {tuple(r)[:3]: (r.Value, r.method, r.distance) for r in gaps.fill_panel_gaps(long).collect()}
    assert {k[2]: v for k, v in got.items() if k[:2] == ("A", "I")} == {
        2016: (2.0, "reported", 0), 2017: (4.0, "interpolated", 1), 2018: (6.0, "interpolated", 2), 2019: (8.0, "interpolated", 1),
        2020: (10.0, "reported", 0), 2021: (7.0, "interpolated", 1), 2022: (4.0, "reported", 0),
        2023: (4.0, "carried", 1), 2024: (4.0, "carried", 2), 2025: (4.0, "carried", 3),
    }
    assert got["A", "J", 2025] == (7.0, "reported", 0)
    assert len(got) == 10 + 1 + 66 and got["B", "I", 2025] == (-1.0, "carried", 65)
    assert gaps.fill_panel_gaps(long.limit(0)).count() == 0
