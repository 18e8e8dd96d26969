"""Edge cases of reading, classifying, normalizing and rounding (inputs built here)."""

from __future__ import annotations

import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT
from panelscore.functions.numeric import parse_number
from panelscore.operators import analytics, changes, classify, gaps, keys, normalize, ordinal, redundancy, reshape, score
from panelscore.plans.pipeline import PanelInputs, ScoringPlan
from tests.builders import golden_inputs, overrides, panel_raw, series_meta, wide_row
from panelscore.sources import tables
from panelscore.sources.store import TableStore
from panelscore.sources.tables import PANEL_RAW_SCHEMA

D = Decimal


def test_cell_parsing(spark):
    cells = [
        ("", None), ("   ", None), (" 12 ", 12.0), ("1e3", 1000.0), ("1.2500E+03", 1250.0), ("-0.5", -0.5),
        (".5", 0.5), ("5.", 5.0), ("+3", 3.0), ("abc", None), ("NaN", None), ("12%", None),
        ("1,204.5", None), ("..", None), ("Infinity", None), ("1e999", None), ("1.5d", None), ("0x10", None),
        ("\t7\n", 7.0),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cells], "c string")
    got = [r.v for r in df.select(parse_number("c").alias("v")).collect()]
    assert got == [v for _, v in cells]


def test_headers_removed_null_names_kept(spark):
    header = ["Country Name", "Country Code", "Indicator Name", "Indicator Code"] + [str(y) for y in range(1960, 2026)]
    rows = [
        header,
        wide_row("A land", "AAAAAA", "Ind", "I.1", {2020: "1"}),
        header,
        wide_row(None, "BBBBBB", "Ind", "I.1", {2020: "2"}),
        [None, "Country Code"] + header[2:],
    ]
    wide = reshape.ingest_wide_panel(spark.createDataFrame(rows, PANEL_RAW_SCHEMA))
    assert sorted(r.Country_Code for r in wide.collect()) == ["AAAAAA", "BBBBBB"]
    long = reshape.long_panel(wide)
    assert long.count() == 2


def test_quarantine_plus_long_equals_nonblank_cells(spark):
    obs = {("I.1", 2020): {"A": " 1 ", "B": "..", "C": "", "D": "1,2"}, ("I.1", 2021): {"A": "NaN", "B": "3"}}
    wide = reshape.ingest_wide_panel(panel_raw(spark, obs))
    assert reshape.long_panel(wide).count() == 2
    q = reshape.quarantine_cells(wide).collect()
    assert sorted(r.Raw_Text for r in q) == ["..", "1,2", "NaN"]


def test_pillar_rules_case_and_spaces(spark):
    s = series_meta(
        spark,
        [("A", "environment: x", None), ("B", None, None), ("C", " Social: y", None), ("D", "Education", None),
         ("E", "Education: Inputs", None), ("F", "GOVERNANCE", None)],
    )
    got = {r.Indicator_Code: r.ESG_Category for r in classify.category_lookup(s).collect()}
    assert got == {"A": "E", "B": "U", "C": "U", "D": "S", "E": "U", "F": "G"}


def test_repeated_series_code_is_a_violation(spark):
    s = series_meta(spark, [("A", "Social: x", None), ("A", "Environment: y", None)])
    assert classify.series_key_violations(s).count() == 1
    with pytest.raises(keys.KeyViolationError):
        classify.category_lookup(s)
    with pytest.raises(keys.KeyViolationError):
        classify.direction_from_units(s)


def test_direction_rules_and_overrides(spark):
    s = series_meta(
        spark,
        [("A", "x", "MJ per 2021 USD PPP GDP"), ("B", "x", "Degrees Celsius"), ("C", "x", "percent of population"),
         ("D", "x", None), ("E", "x", "kg of oil equivalent per capita")],
    )
    o = overrides(spark, [("C", "Lower_Better"), ("Z", "Lower_Better")])
    got = {r.Indicator_Code: (r.Directionality, r.Rationale) for r in classify.direction_table(s, o).collect()}
    assert got["A"][0] == "Lower_Better" and got["B"][0] == "Lower_Better" and got["E"][0] == "Lower_Better"
    assert got["C"] == ("Lower_Better", "Test rationale for C")
    assert got["D"][0] == "Higher_Better" and got["D"][1]
    assert "Z" not in got
    assert classify.count_overrides(classify.direction_from_units(s), o).first().Updated_Rows == 1


def _overflow_inputs(spark):
    obs = {("I.1", 2020): {"A": 0, "B": 1}, ("I.1", 2005): {"A": 10}}
    return PanelInputs(
        panel_raw=panel_raw(spark, obs),
        series_meta=series_meta(spark, [("I.1", "Social: x", "Percent")]),
        direction_overrides=overrides(spark, []),
    )


def test_overflow_fails_or_nulls_or_clamps(spark):
    plan = ScoringPlan(_overflow_inputs(spark))
    with pytest.raises(Exception, match="999.99"):
        plan.normalized_variant().collect()
    nulled = {r.Country_Code + str(r.Year): r.Normalized_Score for r in plan.normalized_variant(on_overflow="null").collect()}
    assert nulled["A2005"] is None and nulled["B2020"] == D("100.00")
    clamped = {r.Country_Code + str(r.Year): r.Normalized_Score for r in plan.normalized_variant(clamp=True).collect()}
    assert clamped["A2005"] == D("100.00") and clamped["A2020"] == D("0.00")


def test_grid_coverage_gate(spark):
    # 10 entities in 2020; I.SPARSE reported by 3 of 10 -> 30.00, fails; I.OK by 4 -> 40.00, passes.
    ents = [f"E{i}" for i in range(10)]
    obs = {
        ("I.FULL", 2020): {e: 1 for e in ents},
        ("I.SPARSE", 2020): {e: 1 for e in ents[:3]},
        ("I.OK", 2020): {e: 1 for e in ents[:4]},
    }
    inputs = PanelInputs(
        panel_raw=panel_raw(spark, obs),
        series_meta=series_meta(spark, [(c, "Social: x", "Percent") for c in ("I.FULL", "I.SPARSE", "I.OK")]),
        direction_overrides=overrides(spark, []),
    )
    plan = ScoringPlan(inputs)
    grid = {r.Indicator_Code: (r.Coverage_Pct, r.Meets_Threshold) for r in plan.coverage_grid.collect()}
    assert grid == {"I.FULL": (D("100.00"), True), "I.SPARSE": (D("30.00"), False), "I.OK": (D("40.00"), True)}
    gated = {r.Indicator_Code for r in plan.normalized_variant(gate="grid").collect()}
    assert gated == {"I.FULL", "I.OK"}


def test_staged_rounding_of_means(spark):
    # Pillar means 0.005, 0.005 and 0 round to 0.01, 0.01, 0.00; the composite uses unrounded means: 0.00.
    rows = [("X", 2025, "E", D("0.01")), ("X", 2025, "E", D("0.00")), ("X", 2025, "S", D("0.01")),
            ("X", 2025, "S", D("0.00")), ("X", 2025, "G", D("0.00"))]
    df = spark.createDataFrame(rows, "Country_Code string, Year int, ESG_Category string, Normalized_Score decimal(5,2)")
    df = df.withColumn("Country_Name", F.lit("X"))
    r = score.country_scores(df, DEFAULT).first()
    assert (r.E_Score, r.S_Score, r.G_Score, r.ESG_Score) == (D("0.01"), D("0.01"), D("0.00"), D("0.00"))


def test_three_entities_tiers(spark):
    rows = [(c, 2025, "E", D(v)) for c, v in (("A", "90"), ("B", "50"), ("C", "10"))]
    df = spark.createDataFrame(rows, "Country_Code string, Year int, ESG_Category string, Normalized_Score decimal(5,2)")
    got = {r.Country_Code: r.ESG_Tier for r in score.country_scores(df.withColumn("Country_Name", F.lit("n"))).collect()}
    assert got == {"A": "High", "B": "Medium", "C": "Medium"}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_position_within_matches_window(spark, parts):
    rnd = random.Random(parts)
    rows = [(g, rnd.randint(0, 5), f"k{i:04d}") for g in range(4) for i in range(rnd.randint(0, 40))]
    rows += [(9, 1, "only")]
    df = spark.createDataFrame(rows, "g int, v int, k string")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = ordinal.position_within(df, ["g"], order, out="pos", size_col="n", num_partitions=parts)
    got = got.withColumn("b", ordinal.ntile_from_position("pos", "n", 5))
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("g", "v", "k", F.row_number().over(w).alias("pos"), F.ntile(5).over(w).alias("b"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    assert sorted(map(tuple, got.select("g", "v", "k", "pos", "b", "n").collect())) == sorted(
        map(tuple, want.collect())
    )


def test_missing_series_row_gives_null_pillar_and_direction(spark):
    obs = {("NO.META", 2020): {"A": 1, "B": 2}, ("FLAT.NO.META", 2021): {"A": 5, "B": 5}}
    inputs = PanelInputs(panel_raw=panel_raw(spark, obs), series_meta=series_meta(spark, []),
                         direction_overrides=overrides(spark, []))
    rows = {(r.Indicator_Code, r.Country_Code): r for r in ScoringPlan(inputs).normalized.collect()}
    assert rows[("NO.META", "A")].ESG_Category is None and rows[("NO.META", "A")].Normalized_Score is None
    assert rows[("FLAT.NO.META", "A")].Normalized_Score == D("50.00")


def _plan_text(spark, df, view="plan_check") -> str:
    df.createOrReplaceTempView(view)
    return "\n".join(r[0] for r in spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").collect())


def test_scoring_reads_only_scored_years(spark, tmp_path):
    inputs = golden_inputs(spark)
    path = str(tmp_path / "panel_raw.parquet")
    inputs.panel_raw.write.parquet(path)
    inputs.panel_raw = spark.read.schema(inputs.panel_raw.schema).parquet(path)
    text = _plan_text(spark, ScoringPlan(inputs).long_scored_years)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "column45" in read_schema and "column70" in read_schema
    assert "column5:" not in read_schema and "column44" not in read_schema


def test_normalized_plan_broadcasts_dimension_and_stays_in_jvm(spark):
    text = _plan_text(spark, ScoringPlan(golden_inputs(spark)).normalized)
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text and "CartesianProduct" not in text


def test_invalid_options_are_rejected(spark):
    plan = ScoringPlan(golden_inputs(spark))
    with pytest.raises(ValueError):
        normalize.normalize(plan.long_scored_years, plan.context(), on_overflow="maybe", broadcast_context=False)
    with pytest.raises(ValueError):
        score.composite_millionths(missing="mean")


def test_top_k_per_group_limits_before_the_shuffle(spark):
    plan = ScoringPlan(golden_inputs(spark))
    text = _plan_text(spark, analytics.indicator_score_leaders(plan.normalized), view="leaders_check")
    assert "WindowGroupLimit" in text


def test_the_long_table_is_stored_without_dealing_its_rows(spark, tmp_path):
    """Wide rows are dealt instead; each file then holds its year's rows by entity and indicator."""
    rows = [["Name", f"C{k % 40:02d}", "Indicator", f"I{k // 40}", *[str(k)] * 66] for k in range(400)]
    wide = reshape.ingest_wide_panel(spark.createDataFrame(rows, PANEL_RAW_SCHEMA))
    long = reshape.long_panel(reshape.dealt_by_key(wide))
    keys = ["Country_Code", "Indicator_Code"]
    stored = TableStore(spark, str(tmp_path)).publish("long", long, partition_by=["Year"], sort_within=keys, dealt=True)
    assert stored.count() == 400 * 66 and stored.exceptAll(reshape.long_panel(wide)).count() == 0
    for path in stored.filter("Year = 2000").inputFiles():
        found = [(r.Country_Code, r.Indicator_Code) for r in spark.read.parquet(path).select(*keys).collect()]
        assert found == sorted(found)


def test_a_task_reads_a_bounded_part_of_the_wide_panel(spark, tmp_path, monkeypatch):
    """Grouping holds a task's long rows in memory, so large files are read in small parts."""
    monkeypatch.setattr(tables, "SCAN_BYTES", 50_000)
    raw = spark.createDataFrame([[f"{k}x{n}" for n in range(70)] for k in range(2000)], PANEL_RAW_SCHEMA)
    raw.repartition(1).write.option("compression", "none").parquet(str(tmp_path / "panel"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        wide = reshape.ingest_wide_panel(tables.read_parquet(spark, str(tmp_path / "panel"), PANEL_RAW_SCHEMA))
        assert wide.rdd.getNumPartitions() > 10
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_the_rows_of_one_large_row_group_are_shared_out(spark, tmp_path, monkeypatch):
    """A row group is read by a single task, which would otherwise hold the long rows of all of it."""
    monkeypatch.setattr(tables, "SCAN_BYTES", 50_000)
    raw = spark.createDataFrame([["Name", f"C{k}", "Indicator", f"I{k % 7}", *[f"{k}.{n}" for n in range(66)]] for k in range(2000)], PANEL_RAW_SCHEMA)
    raw.repartition(1).write.option("compression", "none").parquet(str(tmp_path / "panel"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        wide = reshape.ingest_wide_panel(tables.read_parquet(spark, str(tmp_path / "panel"), PANEL_RAW_SCHEMA))
        shares = [r["count"] for r in wide.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(shares) == 2000 and max(shares) < 200
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
        for name in ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
            spark.conf.unset(name)


LARGE_PANEL_REPORTS = {
    "indicator_trend_slope": lambda plan: analytics.indicator_trend_slope(plan.long_scored_years),
    "latest_value_per_indicator": lambda plan: analytics.latest_value_per_indicator(plan.long),
    "fill_panel_gaps": lambda plan: gaps.fill_panel_gaps(plan.long),
    "indicator_score_leaders": lambda plan: analytics.indicator_score_leaders(plan.normalized),
    "explain_score_changes": lambda plan: changes.explain_score_changes(plan.normalized),
}


@pytest.mark.parametrize("report", LARGE_PANEL_REPORTS)
def test_a_larger_panel_is_grouped_by_more_tasks(spark, tmp_path, monkeypatch, report):
    """Otherwise the memory of one task grows with the panel."""
    monkeypatch.setattr(tables, "SCAN_BYTES", 50_000)
    raw = spark.createDataFrame([["Name", f"C{k}", "Indicator", f"I{k % 7}", *[f"{k}.{n}" for n in range(66)]] for k in range(2000)], PANEL_RAW_SCHEMA)
    raw.repartition(1).write.option("compression", "none").parquet(str(tmp_path / "panel"))
    scans = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        inputs = golden_inputs(spark)
        panel = tables.read_parquet(spark, str(tmp_path / "panel"), PANEL_RAW_SCHEMA)
        plan = ScoringPlan(PanelInputs(panel, inputs.series_meta, inputs.direction_overrides))
        text = _plan_text(spark, LARGE_PANEL_REPORTS[report](plan), view="large_panel_report")
        parts = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", text)]
        assert parts and min(parts) > 10 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", scans)
        for name in ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
            spark.conf.unset(name)


def test_positions_take_more_slices_where_shuffles_have_more_partitions(spark):
    df = spark.range(10).withColumn("g", F.lit(1))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "77")
    try:
        text = _plan_text(spark, ordinal.position_within(df, ["g"], [F.col("id").asc()], checkpoint=False), view="sliced")
        assert re.search(r"rangepartitioning\(.*, 77\)", text)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_redundancy_shuffles_the_scores_once(spark):
    """Once by entity-year, and then only the sums of the indicator pairs."""
    scores = spark.createDataFrame([("AAA", 2020, "E", "I1", D("1.00"))], "Country_Code string, Year int, ESG_Category string, Indicator_Code string, Normalized_Score decimal(5,2)")
    assert _plan_text(spark, redundancy.indicator_redundancy(scores), view="redundancy_shuffles").count("hashpartitioning") == 2
