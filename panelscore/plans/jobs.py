"""Named jobs over a folder of input tables, each taking (spark, tables_dir).

A job reads <tables_dir>/<table>.parquet, builds its result with the
operators and returns a DataFrame. Jobs that store tables write them under the
session's shared checkpoint location (see sources.store.work_root) through a
versioned TableStore, and return the rows read back from what they stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from panelscore.operators import analytics, changes, classify, direction_model, estimates, gaps, impact, keys, normalize, peers, profile, ranks, redundancy, report
from panelscore.operators import reshape, revisions, score
from panelscore.plans.current_scores import CurrentScores
from panelscore.plans.end_to_end import run_scoring_job
from panelscore.plans.pipeline import PanelInputs, ScoringPlan
from panelscore.plans.score_store import ScoreStore
from panelscore.sources.store import TableStore, fingerprint, new_run_id, work_root, written
from panelscore.sources.tables import read_table, table_path
from panelscore.streaming.revisions import RevisionStream

# Default moment for panel_as_of: the middle of the feed's release period.
DEFAULT_AS_OF = "2025-06-30 23:59:59"


def _plan(spark: SparkSession, tables_dir: str) -> ScoringPlan:
    return ScoringPlan.from_folder(spark, tables_dir)


def _store(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:10]
    return TableStore(spark, work_root(spark, "panelscore-jobs", tag, job))


# ------------------------------------------------------------------ ingest


def reshape_long_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide -> long, with unreadable cells quarantined beside it; returns the stored long table."""
    plan = _plan(spark, tables_dir)
    store = _store(spark, tables_dir, "reshape_long_panel")
    run = new_run_id()
    wide = store.publish("wide", plan.wide, run)
    store.publish("quarantine", reshape.quarantine_cells(wide), run)
    return store.publish("long", reshape.long_panel(reshape.dealt_by_key(wide)), run, partition_by=["Year"], sort_within=["Country_Code", "Indicator_Code"], dealt=True)


def quarantine_bad_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wide-panel cell with text that is not a number, stored beside the long table."""
    plan = _plan(spark, tables_dir)
    store = _store(spark, tables_dir, "reshape_long_panel")
    return store.publish("quarantine", plan.quarantine)


def write_long_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long panel as a year-partitioned folder sorted by entity and indicator, read back."""
    plan = _plan(spark, tables_dir)
    store = _store(spark, tables_dir, "write_long_partitioned")
    return store.publish("long", reshape.long_panel(reshape.dealt_by_key(plan.wide)), partition_by=["Year"], sort_within=["Country_Code", "Indicator_Code"], dealt=True)


def profile_wide_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_cardinality(_plan(spark, tables_dir).wide)


def profile_wide_nulls_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_nulls(_plan(spark, tables_dir).wide)


def profile_value_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_value_range(_plan(spark, tables_dir).wide, 2020)


def sample_recent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.sample_recent(_plan(spark, tables_dir).wide)


def profile_long_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_long(_plan(spark, tables_dir).long)


def preview_long_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.preview_long_ordered(_plan(spark, tables_dir).long)


def read_series_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.read_series_notes(read_table(spark, tables_dir, "series_notes"))


# ------------------------------------------------------------------ dimensions


def distinct_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.distinct_topics(read_table(spark, tables_dir, "series_meta"))


def series_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.series_key_violations(read_table(spark, tables_dir, "series_meta"))


def build_category_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator-to-pillar lookup, checked for key violations, then stored."""
    store = _store(spark, tables_dir, "build_category_lookup")
    return store.publish("lookup", classify.category_lookup(read_table(spark, tables_dir, "series_meta")))


def tag_long_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long panel with each observation's pillar, stored."""
    plan = _plan(spark, tables_dir)
    store = _store(spark, tables_dir, "tag_long_categories")
    return store.publish("long_tagged", classify.tag_categories(plan.long, plan.lookup), partition_by=["Year"])


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return profile.category_summary(classify.tag_categories(plan.long, plan.lookup))


def build_directionality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rules, then overrides as an update; stores the table and the matched-row count."""
    inputs = PanelInputs.from_folder(spark, tables_dir)
    store = _store(spark, tables_dir, "build_directionality")
    run = new_run_id()
    units = classify.direction_from_units(inputs.series_meta)
    store.publish("override_matches", classify.count_overrides(units, inputs.direction_overrides), run)
    return store.publish("direction", classify.apply_overrides(units, inputs.direction_overrides), run)


def direction_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned direction per indicator from its text, flagging disagreements with the rules."""
    inputs = PanelInputs.from_folder(spark, tables_dir)
    return direction_model.direction_classifier(inputs.series_meta, inputs.direction_overrides)


def override_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = PanelInputs.from_folder(spark, tables_dir)
    return classify.count_overrides(classify.direction_from_units(inputs.series_meta), inputs.direction_overrides)


def direction_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.direction_distribution(_plan(spark, tables_dir).direction)


def indicator_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    i = plan.inputs
    return analytics.indicator_catalog(
        i.series_meta, plan.lookup, plan.direction, i.direction_overrides, read_table(spark, tables_dir, "series_notes"), plan.long
    )


def unmatched_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return analytics.unmatched_indicators(plan.long, plan.inputs.series_meta)


# ------------------------------------------------------------------ coverage and normalization


def build_indicator_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "build_indicator_coverage")
    return store.publish("coverage", _plan(spark, tables_dir).coverage)


def indicator_coverage_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).coverage_grid


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return report.coverage_summary(plan.coverage, plan.lookup)


def baseline_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.baseline_minmax(_plan(spark, tables_dir).long_scored_years, 2020, 2025)


def build_normalized_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalized table, clustered by entity and year; the write fails whole on an overflow."""
    store = _store(spark, tables_dir, "build_normalized_scores")
    return store.publish(
        "normalized",
        _plan(spark, tables_dir).normalized,
        cluster_by=["Country_Code", "Year"],
        sort_within=["Country_Code", "Year"],
    )


def normalized_scores_grid_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized scores of indicators above the grid-coverage gate, stored."""
    store = _store(spark, tables_dir, "normalized_scores_grid_gate")
    return store.publish(
        "normalized_grid_gate",
        _plan(spark, tables_dir).normalized_variant(gate="grid"),
        cluster_by=["Country_Code", "Year"],
    )


def normalized_scores_clamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).normalized_variant(clamp=True)


def normalized_scores_overflow_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).normalized_variant(on_overflow="null")


def normalized_detail_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return report.normalized_detail(plan.normalized, plan.direction)


def normalized_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.normalized_out_of_range(_plan(spark, tables_dir).normalized)


def score_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score.score_key_violations(_plan(spark, tables_dir).normalized)


def type_conformance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return analytics.type_conformance_report(plan.long_scored_years, plan.context(), plan.config)


def indicator_score_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.indicator_score_leaders(_plan(spark, tables_dir).normalized)


def score_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.score_drivers(_plan(spark, tables_dir).normalized)


# ------------------------------------------------------------------ scores


def build_country_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores table, with the entity-name report and the key check, stored."""
    plan = _plan(spark, tables_dir)
    store = _store(spark, tables_dir, "build_country_scores")
    run = new_run_id()
    normalized = store.publish("normalized", plan.normalized, run, cluster_by=["Country_Code", "Year"])
    store.publish("score_key_violations", score.score_key_violations(normalized), run)
    scores = score.country_scores(normalized, plan.config)
    keys.assert_empty(keys.key_violations(scores, ["Country_Code", "Year"]), "scores table")
    return store.publish("scores", scores, run)


def country_scores_skip_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).scores_variant(missing="skip")


def scores_detailed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.scores_detailed(_plan(spark, tables_dir).scores)


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.top_countries(_plan(spark, tables_dir).scores_of_year(2025), 2025, 20)


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.tier_distribution(_plan(spark, tables_dir).scores_of_year(2025), 2025)


def country_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.country_score_history(_plan(spark, tables_dir).scores)


def pillar_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.pillar_year_trend(_plan(spark, tables_dir).scores)


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.tier_transitions(_plan(spark, tables_dir).scores)


def composite_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.composite_percentile(_plan(spark, tables_dir).scores)


def pillar_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.pillar_leaderboards(_plan(spark, tables_dir).scores)


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_movers(analytics.country_score_history(_plan(spark, tables_dir).scores))


def scores_wide_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.scores_wide_by_year(_plan(spark, tables_dir).scores)


def approx_score_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_score_quantiles_by_year(_plan(spark, tables_dir).scores)


def export_scores_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores table written with one folder per year, read back."""
    store = _store(spark, tables_dir, "export_scores_by_year")
    return store.publish("scores_by_year", _plan(spark, tables_dir).scores, partition_by=["Year"])


def rank_robustness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst yearly rank of every entity under other pillar weights."""
    return ranks.rank_robustness(score.pillar_means(_plan(spark, tables_dir).normalized))


def peer_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly rank of every country among all countries, its region and its income group."""
    return ranks.peer_ranks(_plan(spark, tables_dir).scores, read_table(spark, tables_dir, "entity_meta"))


def pillar_scores_by_entity_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean scores of regions and income groups."""
    return ranks.pillar_scores_by_entity_group(_plan(spark, tables_dir).scores, read_table(spark, tables_dir, "entity_meta"))


def indicator_redundancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the scores of every two indicators of a pillar."""
    return redundancy.indicator_redundancy(_plan(spark, tables_dir).normalized)


def override_score_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and tiers that would differ without each direction override."""
    plan = _plan(spark, tables_dir)
    units = classify.direction_from_units(plan.inputs.series_meta)
    return impact.override_score_impact(plan.parsed_scored_years, plan.context(), units, plan.inputs.direction_overrides)


def extreme_value_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and tiers that hang on the one entity at each end of an indicator's baseline range."""
    plan = _plan(spark, tables_dir)
    return impact.extreme_value_impact(plan.parsed_scored_years, plan.context())


def explain_score_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly score changes, split into movement of indicators and the effect of which were reported."""
    return changes.explain_score_changes(_plan(spark, tables_dir).normalized_variant(on_overflow="null"))


def estimate_unreported_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline scores of every entity on every indicator, estimated where it reported none."""
    return estimates.estimate_unreported_indicators(_plan(spark, tables_dir).normalized_variant(on_overflow="null"))


def find_peer_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every country the ten with the most similar indicator scores."""
    normalized = _plan(spark, tables_dir).normalized_variant(on_overflow="null")
    return peers.find_peer_countries(normalized, read_table(spark, tables_dir, "entity_meta"))


def _end_to_end(spark: SparkSession, tables_dir: str):
    out = work_root(spark, "panelscore-jobs", hashlib.sha1(tables_dir.encode()).hexdigest()[:10], "end_to_end")
    paths = [table_path(tables_dir, t) for t in ("panel_raw", "series_meta", "direction_overrides")]
    return run_scoring_job(spark, *paths, out)


def score_panel_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: stored tables, key reports and published views; returns the scores.

    Every call is a new run that replaces all tables. To resume a stopped run,
    call run_scoring_job with its run id.
    """
    return _end_to_end(spark, tables_dir).scores


def publish_dashboard_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both dashboard views over the stored tables; their row counts."""
    return _end_to_end(spark, tables_dir).view_counts


# ------------------------------------------------------------------ long-panel analyses


def entity_data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.entity_data_gaps(_plan(spark, tables_dir).long)


def fill_panel_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series of the panel without gaps, each estimate marked as such."""
    return gaps.fill_panel_gaps(_plan(spark, tables_dir).long)


def latest_value_per_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_value_per_indicator(_plan(spark, tables_dir).long)


def indicator_year_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.indicator_year_density(_plan(spark, tables_dir).long)


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duplicate_observations(_plan(spark, tables_dir).long)


def indicator_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.indicator_trend_slope(_plan(spark, tables_dir).long_scored_years)


def direction_from_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation-based direction hints against the most reported indicator."""
    long = _plan(spark, tables_dir).long_scored_years
    return analytics.direction_from_correlation(long, analytics.most_reported_indicator(long))


def approx_distinct_entities_by_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_entities(_plan(spark, tables_dir).long)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_value_quantiles(_plan(spark, tables_dir).long_scored_years)


# ------------------------------------------------------------------ revisions


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "panel_revisions")


def dedup_revision_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.dedup_revision_feed(_feed(spark, tables_dir))


def revision_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable revision rows, stored beside the revised panel."""
    store = _store(spark, tables_dir, "apply_panel_revisions")
    return store.publish("revision_quarantine", revisions.revision_quarantine(_feed(spark, tables_dir)))


def apply_panel_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revised long panel, stored with its quarantine.

    The long panel is stored first: the merge reads it three times (rows kept,
    entity names, indicator names), and reading a stored columnar table is
    cheaper than parsing the wide panel again each time.
    """
    plan = _plan(spark, tables_dir)
    feed = _feed(spark, tables_dir)
    store = _store(spark, tables_dir, "apply_panel_revisions")
    run = new_run_id()
    store.publish("revision_quarantine", revisions.revision_quarantine(feed), run)
    long = store.publish("long", reshape.long_panel(reshape.dealt_by_key(plan.wide)), run, partition_by=["Year"], sort_within=["Country_Code", "Indicator_Code"], dealt=True)
    revised = revisions.apply_panel_revisions(long, feed, plan.inputs.series_meta)
    return store.publish("long_revised", revised, run, partition_by=["Year"], sort_within=["Country_Code"], dealt=True)


def panel_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return revisions.apply_panel_revisions(written(plan.long), _feed(spark, tables_dir), plan.inputs.series_meta, DEFAULT_AS_OF)


def build_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published value with the time span in which it held, stored with the feed's quarantine."""
    feed = _feed(spark, tables_dir)
    store = _store(spark, tables_dir, "build_value_history")
    run = new_run_id()
    store.publish("revision_quarantine", revisions.revision_quarantine(feed), run)
    history = revisions.value_history(_plan(spark, tables_dir).long, feed)
    return store.publish("value_history", history, run, cluster_by=["Country_Code", "Indicator_Code"], sort_within=["Year", "valid_from"])


def incremental_score_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores brought up to the revised panel; only indicators and years that changed since the last call are scored again.

    Revised values can lie far outside an indicator's baseline range, so a
    score that does not fit +-999.99 is stored as NULL (and reported) rather
    than stopping the refresh.
    """
    plan = _plan(spark, tables_dir)
    out = work_root(spark, "panelscore-jobs", hashlib.sha1(tables_dir.encode()).hexdigest()[:10], "refresh")
    revised = revisions.apply_panel_revisions(written(plan.long), _feed(spark, tables_dir), plan.inputs.series_meta)
    return CurrentScores(spark, f"{out}/current_scores").refresh(plan.with_long(written(revised)))


def maintain_score_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the lasting score tables and dashboard views up to date; one row per table and view."""
    root = work_root(spark, "panelscore-jobs", hashlib.sha1(tables_dir.encode()).hexdigest()[:10], "score_store")
    paths = [table_path(tables_dir, t) for t in ("panel_raw", "series_meta", "direction_overrides", "panel_revisions")]
    return ScoreStore(spark, root).refresh(*paths)


def _revision_stream(spark: SparkSession, tables_dir: str, plan: ScoringPlan) -> RevisionStream:
    """The revision stream over the present panel; a changed panel or metadata table begins a new one."""
    feed = table_path(tables_dir, "panel_revisions")
    state = fingerprint(spark, table_path(tables_dir, "panel_raw"), table_path(tables_dir, "series_meta"))
    root = work_root(spark, "panelscore-jobs", hashlib.sha1(feed.encode()).hexdigest()[:10], "stream", state)
    return RevisionStream(spark, feed, root, plan.long, plan.inputs.series_meta)


def stream_panel_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed as a stream (resuming saved progress) and return the stored revised long panel."""
    stream = _revision_stream(spark, tables_dir, _plan(spark, tables_dir))
    stream.run_available()
    return stream.revised_long()


def stream_scores_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed as a stream; after every merged batch the scores that it touches are refreshed.

    They are refreshed once more at the end, which finds nothing to do unless another
    query has read the feed.
    """
    plan = _plan(spark, tables_dir)
    stream = _revision_stream(spark, tables_dir, plan)
    current = CurrentScores(spark, f"{stream.state_root}/current_scores")
    stream.after_merge = lambda stream, run: current.refresh(plan.with_long(stream.revised_long()))
    stream.run_available()
    return current.refresh(plan.with_long(stream.revised_long()))


def revision_score_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, entities whose composite score or tier the revision feed changes."""
    plan = _plan(spark, tables_dir)
    revised_long = revisions.apply_panel_revisions(written(plan.long), _feed(spark, tables_dir), plan.inputs.series_meta)
    revised = plan.with_long(written(revised_long))
    after = score.country_scores(revised.normalized_variant(on_overflow="null"), plan.config)
    return analytics.revision_score_impact(plan.scores, after)


def revision_release_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.revision_release_summary(_feed(spark, tables_dir))


def revision_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.revision_conflicts(_feed(spark, tables_dir))
