"""Revision feed: winners, withdrawals, order independence, streaming restart (feeds built here)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from panelscore.operators.reshape import ingest_wide_panel, long_panel
from panelscore.plans import jobs
from tests.builders import panel_raw, series_meta


def t(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


FEED = [
    # key A/I.1/2020: a later release wins; an earlier late arrival must not replace it
    ("A", "I.1", 2020, "5", t(2), "REL-202501", "correction"),
    ("A", "I.1", 2020, "4", t(1), "REL-202501", "scheduled release"),
    # key B/I.1/2020: withdrawn
    ("B", "I.1", 2020, None, t(3), "REL-202501", "correction"),
    # key A/I.1/2021: same moment, value beats withdrawal, greater number wins
    ("A", "I.1", 2021, None, t(4), "REL-202501", "scheduled release"),
    ("A", "I.1", 2021, "7", t(4), "REL-202501", "scheduled release"),
    ("A", "I.1", 2021, "9", t(4), "REL-202501", "scheduled release"),
    # exact repeat
    ("A", "I.1", 2021, "9", t(4), "REL-202501", "scheduled release"),
    # unreadable value: quarantined, never applied
    ("A", "I.1", 2019, "..", t(9), "REL-202501", "backfill"),
    # a key the panel lacks, for an indicator only the metadata names
    ("C", "I.2", 2010, "1.5e1", t(5), "REL-202501", "backfill"),
]
PANEL = {("I.1", 2020): {"A": 1, "B": 2}, ("I.1", 2021): {"A": 3}, ("I.1", 2019): {"A": 8}}


@pytest.fixture(scope="module")
def long(spark):
    return long_panel(ingest_wide_panel(panel_raw(spark, PANEL, names={"A": "Aland", "B": "Bland"})))


@pytest.fixture(scope="module")
def meta(spark):
    return series_meta(spark, [("I.1", "Social: x", "Percent"), ("I.2", "Social: y", "Percent")])


def _rows(df):
    return sorted(map(tuple, df.select("Country_Name", "Country_Code", "Indicator_Name", "Indicator_Code", "Year", "Value").collect()), key=str)


def test_streamed_scores_are_current_when_another_query_read_the_feed(spark, sf0001):
    jobs.stream_panel_revisions(spark, sf0001)
    columns = ["Country_Code", "Year", "ESG_Score", "ESG_Tier"]
    streamed = jobs.stream_scores_refresh(spark, sf0001).select(columns)
    want = jobs.incremental_score_refresh(spark, sf0001).select(columns)
    assert streamed.count() > 0
    assert streamed.exceptAll(want).isEmpty() and want.exceptAll(streamed).isEmpty()


def test_revision_score_impact_counts_changes(spark):
    from decimal import Decimal as D

    from panelscore.operators.analytics import revision_score_impact

    schema = "Country_Code string, Year int, ESG_Score decimal(5,2), ESG_Tier string"
    before = spark.createDataFrame([("A", 2020, D("10.00"), "High"), ("B", 2020, D("5.00"), "Low")], schema)
    after = spark.createDataFrame([("A", 2020, D("12.50"), "High"), ("C", 2020, D("1.00"), "Low")], schema)
    r = revision_score_impact(before, after).first()
    assert (r.scored_before, r.scored_after, r.score_changed, r.tier_changed) == (2, 2, 1, 0)
    assert r.max_abs_change == D("2.50")
