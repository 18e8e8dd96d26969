"""Analyses over the long panel and the score tables.

Patterns used for scale:
- per-group top-k uses row_number() <= k, which Spark plans with a partial
  group limit before the shuffle, so each task sends at most k rows per group;
- per-entity windows (history, transitions) are bounded by the number of years;
- ranks within a year are taken from a histogram of the year's distinct
  scores (bounded by the two-decimal score range), never by sorting a year in
  one task;
- distinct counts are done as a grouping on the finer key followed by a count,
  instead of several DISTINCT aggregates expanding every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, MAX_ABS_SCORE_CENTS, MAX_ABS_VALUE, MAX_CODE_LENGTH, MAX_ENTITY_CODE_LENGTH
from panelscore.config import MAX_NAME_LENGTH, ScoringConfig
from panelscore.functions.numeric import decimal_to_cents, trunc_div
from panelscore.operators.dims import small_dimension
from panelscore.operators.normalize import score_cents


def _top_k(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


# ---------------------------------------------------------------- score tables


def country_score_history(scores: DataFrame) -> DataFrame:
    """Each scores row with the entity's previous scored year, tier and change since then."""
    w = Window.partitionBy("Country_Code").orderBy("Year")
    prev_score = F.lag("ESG_Score").over(w)
    return scores.select(
        "Country_Code",
        "Year",
        "ESG_Score",
        "ESG_Tier",
        F.lag("Year").over(w).alias("prev_year"),
        (F.col("ESG_Score") - prev_score).cast("decimal(6,2)").alias("ESG_Change"),
        F.lag("ESG_Tier").over(w).alias("prev_tier"),
    )


def pillar_year_trend(scores: DataFrame, pillars=DEFAULT.pillars) -> DataFrame:
    """Per year and pillar (and the composite 'ESG'): entities scored, mean, min and max score."""
    cols = [*pillars, "ESG"]
    long = scores.select("Year", *[F.col(f"{p}_Score").alias(p) for p in cols]).unpivot(
        ["Year"], cols, "pillar", "score"
    )
    s = F.col("score").cast("double")
    return long.groupBy("Year", "pillar").agg(
        F.count("score").alias("entity_count"),
        F.avg(s).alias("avg_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )


def tier_transitions(scores: DataFrame) -> DataFrame:
    """Entities per (Year, from_tier, to_tier) that have scores in both Year-1 and Year."""
    w = Window.partitionBy("Country_Code").orderBy("Year")
    steps = scores.select(
        "Year",
        F.lag("Year").over(w).alias("_prev_year"),
        F.lag("ESG_Tier").over(w).alias("from_tier"),
        F.col("ESG_Tier").alias("to_tier"),
    ).filter(F.col("_prev_year") == F.col("Year") - 1)
    return steps.groupBy("Year", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("entity_count"))


def top_movers(history: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the k largest rises ('up') and falls ('down') of the composite score."""
    moved = history.filter(F.col("ESG_Change").isNotNull() & (F.col("ESG_Change") != 0)).withColumn(
        "direction", F.when(F.col("ESG_Change") > 0, "up").otherwise("down")
    )
    magnitude = F.when(F.col("direction") == "up", F.col("ESG_Change")).otherwise(-F.col("ESG_Change"))
    ranked = _top_k(
        moved.withColumn("_m", magnitude), ["Year", "direction"], [F.col("_m").desc(), "Country_Code"], k
    )
    return ranked.select("Year", "direction", "rank", "Country_Code", "ESG_Change", "prev_year")


def pillar_leaderboards(scores: DataFrame, pillars=DEFAULT.pillars, k: int = 10) -> DataFrame:
    """Per year and pillar, the k entities with the highest pillar score."""
    long = scores.select("Year", "Country_Code", "Country_Name", *[F.col(f"{p}_Score").alias(p) for p in pillars])
    long = long.unpivot(["Year", "Country_Code", "Country_Name"], list(pillars), "pillar", "score").filter(
        F.col("score").isNotNull()
    )
    ranked = _top_k(long, ["Year", "pillar"], [F.col("score").desc(), "Country_Code"], k)
    return ranked.select("Year", "pillar", "rank", "Country_Code", "Country_Name", "score")


def composite_percentile(scores: DataFrame) -> DataFrame:
    """Percent rank of each composite within its year: (entities strictly lower) / (n - 1).

    The year's order comes from a histogram of distinct scores, which is
    bounded by the number of two-decimal values, so no year is sorted in one task.
    """
    hist = scores.groupBy("Year", "ESG_Score").agg(F.count(F.lit(1)).alias("_k"))
    below = Window.partitionBy("Year").orderBy("ESG_Score").rowsBetween(Window.unboundedPreceding, -1)
    year = Window.partitionBy("Year")
    hist = hist.select(
        "Year",
        "ESG_Score",
        F.coalesce(F.sum("_k").over(below), F.lit(0)).alias("_lower"),
        F.sum("_k").over(year).alias("_n"),
    )
    joined = scores.select("Country_Code", "Year", "ESG_Score").join(
        small_dimension(hist), ["Year", "ESG_Score"], "inner"
    )
    pct = F.when(F.col("_n") > 1, F.col("_lower") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return joined.select("Country_Code", "Year", "ESG_Score", pct.alias("pct_rank"))


def scores_wide_by_year(scores: DataFrame, years=range(2000, 2026)) -> DataFrame:
    """One row per entity, one composite-score column per year (y2000 ...); fixed columns."""
    cols = [F.max(F.when(F.col("Year") == y, F.col("ESG_Score"))).alias(f"y{y}") for y in years]
    return scores.groupBy("Country_Code").agg(F.min("Country_Name").alias("Country_Name"), *cols)


def approx_score_quantiles_by_year(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the composite score per year (mergeable sketches, no sort)."""
    qs = [d / 10 for d in range(1, 10)]
    agg = scores.groupBy("Year").agg(F.percentile_approx("ESG_Score", qs, accuracy).alias("_q"))
    return agg.select("Year", F.posexplode("_q").alias("_i", "score")).select(
        "Year", (F.col("_i") + 1).cast("int").alias("decile"), F.col("score").cast("decimal(5,2)").alias("score")
    )


# ---------------------------------------------------------------- normalized table


def indicator_score_leaders(normalized: DataFrame, k: int = 10) -> DataFrame:
    """Per indicator and year, the k entities with the highest normalized score."""
    best = (
        normalized.filter(F.col("Normalized_Score").isNotNull())
        .groupBy("Indicator_Code", "Year", "Country_Code")
        .agg(F.max("Normalized_Score").alias("Normalized_Score"))
    )
    ranked = _top_k(best, ["Indicator_Code", "Year"], [F.col("Normalized_Score").desc(), "Country_Code"], k)
    return ranked.select("Indicator_Code", "Year", "rank", "Country_Code", "Normalized_Score")


def normalized_out_of_range(normalized: DataFrame) -> DataFrame:
    """Per indicator with scores outside 0-100: how many, the score range and the first such year."""
    s = F.col("Normalized_Score")
    out = (s < 0) | (s > 100)
    agg = normalized.groupBy("Indicator_Code").agg(
        F.count_if(out).alias("out_count"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        F.min(F.when(out, F.col("Year"))).alias("first_year"),
    )
    return agg.filter(F.col("out_count") > 0)


def score_drivers(normalized: DataFrame, pillars=DEFAULT.pillars) -> DataFrame:
    """Each indicator's mean score per entity-year beside its pillar mean, and the gap.

    The rows are shuffled once by entity and year; the per-indicator grouping
    and the per-pillar window both reuse that partitioning.
    """
    rows = normalized.filter(F.col("ESG_Category").isin(*pillars) & F.col("Normalized_Score").isNotNull())
    rows = rows.repartition("Country_Code", "Year")
    cents = decimal_to_cents("Normalized_Score")
    per = rows.groupBy("Country_Code", "Year", "Indicator_Code", "ESG_Category").agg(
        F.avg(F.col("Normalized_Score").cast("double")).alias("score"),
        F.sum(cents).alias("_sum"),
        F.count(cents).alias("_n"),
    )
    w = Window.partitionBy("Country_Code", "Year", "ESG_Category")
    mean = trunc_div(F.sum("_sum").over(w) * 10000, F.sum("_n").over(w)) / 1e6
    out = per.withColumn("pillar_mean", mean)
    return out.select(
        "Country_Code",
        "Year",
        "Indicator_Code",
        "ESG_Category",
        "score",
        "pillar_mean",
        (F.col("score") - F.col("pillar_mean")).alias("deviation"),
    )


# ---------------------------------------------------------------- long panel


def entity_data_gaps(long: DataFrame, baseline=(2020, 2025), latest: int = 2025) -> DataFrame:
    """Per entity: indicators reported at all, in the baseline years, in the latest year; last year."""
    lo, hi = baseline
    per = long.groupBy("Country_Code", "Indicator_Code").agg(
        F.max(F.col("Year").between(lo, hi).cast("int")).alias("_in_base"),
        F.max((F.col("Year") == latest).cast("int")).alias("_in_latest"),
        F.max("Year").alias("_last"),
    )
    return per.groupBy("Country_Code").agg(
        F.count(F.lit(1)).alias("indicator_count"),
        F.sum("_in_base").cast("long").alias("baseline_count"),
        F.sum("_in_latest").cast("long").alias("latest_count"),
        F.max("_last").alias("last_year"),
    )


def latest_value_per_indicator(long: DataFrame) -> DataFrame:
    """Per entity and indicator: latest year with a value, that value (greatest on ties), years reported."""
    # Partitioned by series once, which serves both groupings.
    series = long.select("Country_Code", "Indicator_Code", "Year", "Value").repartition("Country_Code", "Indicator_Code")
    per_year = series.groupBy("Country_Code", "Indicator_Code", "Year").agg(F.max("Value").alias("_v"))
    agg = per_year.groupBy("Country_Code", "Indicator_Code").agg(
        F.max(F.struct("Year", "_v")).alias("_last"), F.count(F.lit(1)).alias("years_reported")
    )
    return agg.select(
        "Country_Code",
        "Indicator_Code",
        F.col("_last.Year").alias("latest_year"),
        F.col("_last._v").alias("latest_value"),
        "years_reported",
    )


def indicator_year_density(long: DataFrame) -> DataFrame:
    """Per indicator and year: distinct reporting entities and rows."""
    per = long.groupBy("Indicator_Code", "Year", "Country_Code").agg(F.count(F.lit(1)).alias("_rows"))
    return per.groupBy("Indicator_Code", "Year").agg(
        F.count(F.lit(1)).alias("entity_count"), F.sum("_rows").cast("long").alias("row_count")
    )


def duplicate_observations(long: DataFrame) -> DataFrame:
    """Entity, indicator and year combinations with more than one long row.

    Rows are first counted per (key, value), so the distinct-value count is a
    plain count of the second grouping (no expanded distinct aggregate).
    """
    key = ["Country_Code", "Indicator_Code", "Year"]
    per_value = long.groupBy(*key, "Value").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_value.groupBy(*key).agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count("Value").alias("distinct_values"),
        F.min("Value").alias("min_value"),
        F.max("Value").alias("max_value"),
    )
    return agg.filter(F.col("row_count") > 1)


def indicator_trend_slope(long: DataFrame, lo: int = 2000, hi: int = 2025) -> DataFrame:
    """Per entity and indicator: least-squares slope of the yearly mean value on the year."""
    # Partitioned by series once, which serves both groupings.
    yearly = (
        long.filter(F.col("Year").between(lo, hi))
        .select("Country_Code", "Indicator_Code", "Year", "Value")
        .repartition("Country_Code", "Indicator_Code")
        .groupBy("Country_Code", "Indicator_Code", "Year")
        .agg(F.avg("Value").alias("_y"))
    )
    x = F.col("Year").cast("double")
    agg = yearly.groupBy("Country_Code", "Indicator_Code").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.covar_pop("_y", x).alias("_cov"),
        F.var_pop(x).alias("_var"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
    )
    slope = F.when((F.col("n_years") >= 2) & (F.col("_var") > 0), F.col("_cov") / F.col("_var"))
    return agg.select("Country_Code", "Indicator_Code", "n_years", slope.alias("slope"), "first_year", "last_year")


def most_reported_indicator(long: DataFrame) -> str | None:
    """The indicator with the most long rows (ties by code); one small row reaches the driver."""
    top = (
        long.groupBy("Indicator_Code")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "Indicator_Code")
        .limit(1)
        .collect()
    )
    return top[0]["Indicator_Code"] if top else None


def direction_from_correlation(long: DataFrame, reference: str, lo: int = 2020, hi: int = 2025) -> DataFrame:
    """Suggest each indicator's direction from its Pearson correlation with a reference indicator.

    Pairs are entity-years where both have a (mean) value in the window; the
    correlation is NULL with fewer than 3 pairs or a constant side.
    """
    x = (
        long.filter(F.col("Year").between(lo, hi))
        .groupBy("Country_Code", "Year", "Indicator_Code")
        .agg(F.avg("Value").alias("_x"))
    )
    ref = x.filter(F.col("Indicator_Code") == reference).select("Country_Code", "Year", F.col("_x").alias("_r"))
    others = x.filter(F.col("Indicator_Code") != reference)
    pairs = others.join(ref, ["Country_Code", "Year"], "left")
    both = F.col("_r").isNotNull()
    xs, rs = F.when(both, F.col("_x")), F.when(both, F.col("_r"))
    agg = pairs.groupBy("Indicator_Code").agg(
        F.count(rs).alias("n_pairs"),
        F.covar_pop(xs, rs).alias("_cov"),
        F.var_pop(xs).alias("_vx"),
        F.var_pop(rs).alias("_vr"),
    )
    # Pearson r from population moments; the guard keeps constant sides from dividing by zero.
    ok = (F.col("n_pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vr") > 0)
    corr = F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vr")))
    out = agg.select("Indicator_Code", "n_pairs", corr.alias("corr"))
    suggested = F.when(F.col("corr") >= 0, "Higher_Better").when(F.col("corr") < 0, "Lower_Better")
    return out.withColumn("suggested", suggested)


def approx_distinct_entities(long: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct entities per indicator (mergeable, fixed memory)."""
    return long.groupBy("Indicator_Code").agg(
        F.approx_count_distinct("Country_Code", rsd).cast("double").alias("est_entities")
    )


def approx_value_quantiles(long: DataFrame, lo: int = 2020, hi: int = 2025, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (1, 25, 50, 75, 99) of baseline-year values per indicator."""
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    agg = (
        long.filter(F.col("Year").between(lo, hi))
        .groupBy("Indicator_Code")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("Value", qs, accuracy).alias("_q"))
    )
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("Indicator_Code", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def unmatched_indicators(long: DataFrame, series: DataFrame) -> DataFrame:
    """Panel indicator codes with no series metadata row (exact text)."""
    known = series.select(F.col("Series_Code").alias("Indicator_Code")).filter(F.col("Indicator_Code").isNotNull())
    rows = long.join(known, "Indicator_Code", "left_anti")
    per = rows.groupBy("Indicator_Code", "Country_Code").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("Year").alias("_first"), F.max("Year").alias("_last")
    )
    return per.groupBy("Indicator_Code").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("entity_count"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
    )


def indicator_catalog(
    series: DataFrame,
    lookup: DataFrame,
    direction: DataFrame,
    overrides: DataFrame,
    notes: DataFrame,
    long: DataFrame,
) -> DataFrame:
    """One row per metadata row: pillar, direction, override flag, footnotes and panel coverage."""
    per_pair = long.groupBy("Indicator_Code", "Country_Code").agg(F.count(F.lit(1)).alias("_rows"))
    usage = per_pair.groupBy("Indicator_Code").agg(
        F.count(F.lit(1)).alias("entity_count"), F.sum("_rows").cast("long").alias("row_count")
    )
    note_counts = notes.groupBy(F.col("SeriesCode").alias("Indicator_Code")).agg(
        F.count(F.lit(1)).alias("note_count")
    )
    flagged = overrides.select("Indicator_Code").distinct().withColumn("_o", F.lit(True))
    base = series.select(
        F.col("Series_Code").alias("Indicator_Code"),
        "Indicator_Name",
        "Topic",
        F.col("Unit_of_measure").alias("Unit"),
    )
    out = (
        base.join(lookup, "Indicator_Code", "left")
        .join(direction.select("Indicator_Code", "Directionality"), "Indicator_Code", "left")
        .join(flagged, "Indicator_Code", "left")
        .join(note_counts, "Indicator_Code", "left")
        .join(usage, "Indicator_Code", "left")
    )
    return out.select(
        "Indicator_Code",
        "Indicator_Name",
        "Topic",
        "Unit",
        "ESG_Category",
        "Directionality",
        F.coalesce("_o", F.lit(False)).alias("overridden"),
        F.coalesce("note_count", F.lit(0)).cast("long").alias("note_count"),
        F.coalesce("entity_count", F.lit(0)).cast("long").alias("entity_count"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )


def read_series_notes(notes: DataFrame) -> DataFrame:
    """Footnotes with the year label kept and its four digits as an int year."""
    label = F.col("Year")
    year = F.when(label.rlike(r"^YR[0-9]{4}$"), F.substring(label, 3, 4).cast("int"))
    return notes.select("SeriesCode", label.alias("Year_Label"), year.alias("Year"), "DESCRIPTION")


def type_conformance_report(long_scored: DataFrame, context: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """One row per declared-limit violation among the rows the normalized table would store."""
    rows = long_scored.filter(F.col("Year") >= config.score_from_year).join(
        small_dimension(context), "Indicator_Code", "inner"
    )
    cents = score_cents("Value", "Min_Value", "Max_Value", "Directionality", config.flat_score)
    checks = F.array(
        F.when(
            (F.length("Indicator_Code") > MAX_CODE_LENGTH) | (F.length("Country_Code") > MAX_ENTITY_CODE_LENGTH),
            F.lit("code_length"),
        ),
        F.when(F.length("Country_Name") > MAX_NAME_LENGTH, F.lit("name_length")),
        F.when(F.abs("Value") >= F.lit(float(MAX_ABS_VALUE)), F.lit("value_overflow")),
        F.when(F.abs(cents) > MAX_ABS_SCORE_CENTS, F.lit("score_overflow")),
    )
    found = rows.select(
        F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check"), "Country_Code", "Indicator_Code", "Year"
    )
    return found


def revision_score_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per year, how applying revisions changes the scores table.

    Both tables are keyed by (Country_Code, Year); one full outer join on that
    key (bounded: one row per key on each side) pairs them.
    """
    b = before.select("Country_Code", "Year", F.col("ESG_Score").alias("_b"), F.col("ESG_Tier").alias("_bt"))
    a = after.select("Country_Code", "Year", F.col("ESG_Score").alias("_a"), F.col("ESG_Tier").alias("_at"))
    j = b.join(a, ["Country_Code", "Year"], "full_outer")
    both = F.col("_b").isNotNull() & F.col("_a").isNotNull()
    return j.groupBy("Year").agg(
        F.count("_b").alias("scored_before"),
        F.count("_a").alias("scored_after"),
        F.count_if(both & (F.col("_b") != F.col("_a"))).alias("score_changed"),
        F.count_if(both & (F.col("_bt") != F.col("_at"))).alias("tier_changed"),
        F.max(F.when(both, F.abs(F.col("_a") - F.col("_b")))).alias("max_abs_change"),
    )
