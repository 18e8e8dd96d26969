"""Coverage, baseline bounds and min-max normalization of the long panel.

Per-indicator statistics are grouped (partial aggregation on the map side), not
windowed, so a headline indicator holding a large share of the rows does not
end up in one task. The per-indicator context is joined to the fact rows as one
size-checked broadcast: the fact rows are never shuffled for scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import (
    DEFAULT,
    HIGHER,
    LOWER,
    MAX_ABS_SCORE_CENTS,
    MAX_ABS_VALUE,
    MAX_NAME_LENGTH,
    ScoringConfig,
)
from panelscore.functions.numeric import cents_to_decimal, ratio_pct_hundredths, to_cents
from panelscore.operators.dims import small_dimension

NORMALIZED_COLUMNS = (
    "Indicator_Code",
    "Country_Name",
    "Country_Code",
    "Year",
    "Value",
    "ESG_Category",
    "Min_Value",
    "Max_Value",
    "Directionality",
    "Normalized_Score",
)


def _coverage_columns(total, present, threshold):
    pct = ratio_pct_hundredths(present, total)
    return [
        F.col(total).cast("long").alias("Total_Records"),
        F.col(present).cast("long").alias("Non_Null_Records"),
        cents_to_decimal(pct).alias("Coverage_Pct"),
        (pct > F.lit(threshold * 100)).alias("Meets_Threshold"),
    ]


def indicator_coverage(long: DataFrame, since: int = 2000, threshold: float = 30) -> DataFrame:
    """Rows from `since` on per indicator, and the share with a value.

    The long panel holds no missing values, so every share is 100 and every
    indicator passes: this is the method as designed and is kept; see
    indicator_coverage_grid for the share of the entity-by-year grid.
    """
    agg = (
        long.filter(F.col("Year") >= since)
        .groupBy("Indicator_Code")
        .agg(F.count(F.lit(1)).alias("_total"), F.count("Value").alias("_present"))
    )
    return agg.select("Indicator_Code", *_coverage_columns("_total", "_present", threshold))


def indicator_coverage_grid(long: DataFrame, since: int = 2000, threshold: float = 30) -> DataFrame:
    """Coverage against the full grid: distinct entities times distinct years since `since`.

    Each indicator's count is its distinct (entity, year) pairs. The grid size
    is one global aggregate; that single number is fetched and attached as a
    literal, so no join is needed to give every indicator the same total.
    """
    rows = long.filter(F.col("Year") >= since)
    grid = rows.agg((F.count_distinct("Country_Code") * F.count_distinct("Year")).alias("_total")).first()
    total = int(grid["_total"]) if grid is not None and grid["_total"] is not None else 0
    pairs = rows.select("Indicator_Code", "Country_Code", "Year").distinct()
    per = pairs.groupBy("Indicator_Code").agg(F.count(F.lit(1)).alias("_present"))
    per = per.withColumn("_total", F.lit(total).cast("long"))
    return per.select("Indicator_Code", *_coverage_columns("_total", "_present", threshold))


def baseline_minmax(long: DataFrame, lo: int = 2020, hi: int = 2025) -> DataFrame:
    """Min and max Value per indicator over the baseline years, all entities pooled."""
    return (
        long.filter(F.col("Year").between(lo, hi))
        .groupBy("Indicator_Code")
        .agg(F.min("Value").alias("Min_Value"), F.max("Value").alias("Max_Value"))
        .withColumn("Equal_Bounds", F.col("Min_Value") == F.col("Max_Value"))
    )


def indicator_stats(long: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Coverage counts and baseline bounds in one pass over the long panel."""
    lo, hi = config.baseline
    since = config.score_from_year
    in_scope = F.col("Year") >= since
    in_base = F.col("Year").between(lo, hi)
    agg = (
        long.filter((F.col("Year") >= min(since, lo)))
        .groupBy("Indicator_Code")
        .agg(
            F.count(F.when(in_scope, F.lit(1))).alias("_total"),
            F.count(F.when(in_scope, F.col("Value"))).alias("_present"),
            F.min(F.when(in_base, F.col("Value"))).alias("Min_Value"),
            F.max(F.when(in_base, F.col("Value"))).alias("Max_Value"),
        )
        .filter(F.col("_total") > 0)
    )
    return agg.select(
        "Indicator_Code",
        *_coverage_columns("_total", "_present", config.coverage_threshold),
        "Min_Value",
        "Max_Value",
    )


def indicator_context(
    long: DataFrame,
    lookup: DataFrame,
    direction: DataFrame,
    config: ScoringConfig = DEFAULT,
    gate: DataFrame | None = None,
) -> DataFrame:
    """One row per indicator that passes the coverage gate, with pillar, direction and bounds.

    gate, when given, is a coverage table (Indicator_Code, Meets_Threshold)
    used instead of the row-count coverage, e.g. the grid coverage.
    """
    stats = indicator_stats(long, config)
    if gate is None:
        passing = stats.filter("Meets_Threshold").select("Indicator_Code", "Min_Value", "Max_Value")
    else:
        keep = gate.filter("Meets_Threshold").select("Indicator_Code")
        passing = stats.join(keep, "Indicator_Code", "left_semi").select("Indicator_Code", "Min_Value", "Max_Value")
    return passing.join(lookup.select("Indicator_Code", "ESG_Category"), "Indicator_Code", "left").join(
        direction.select("Indicator_Code", "Directionality"), "Indicator_Code", "left"
    )


def score_cents(value, lo, hi, direction, flat: int = 50, clamp: bool = False):
    """Min-max score in cents; first rule wins: equal bounds, higher, lower, else NULL.

    Computed on doubles in the method's order of operations, then rounded half
    away from zero. With clamp=True formula scores are limited to 0-100 first.
    """
    v, mn, mx, d = (F.col(x) if isinstance(x, str) else x for x in (value, lo, hi, direction))
    up = (v - mn) / (mx - mn) * 100
    down = (mx - v) / (mx - mn) * 100
    if clamp:
        up = F.least(F.greatest(up, F.lit(0.0)), F.lit(100.0))
        down = F.least(F.greatest(down, F.lit(0.0)), F.lit(100.0))
    return (
        F.when(v.isNull(), F.lit(None).cast("long"))
        .when(mn == mx, F.lit(flat * 100).cast("long"))
        .when(d == HIGHER, to_cents(up))
        .when(d == LOWER, to_cents(down))
    )


def normalize(
    long: DataFrame,
    context: DataFrame,
    config: ScoringConfig = DEFAULT,
    clamp: bool = False,
    on_overflow: str = "error",
    broadcast_context: bool = True,
) -> DataFrame:
    """The normalized table: scored observations from the first scored year on.

    on_overflow="error" fails the job when a score rounds beyond +-999.99, a
    value reaches 10^12 or an entity name exceeds 100 characters (nothing can
    be written then); on_overflow="null" stores such scores as NULL instead.
    """
    if on_overflow not in ("error", "null"):
        raise ValueError(f"on_overflow must be 'error' or 'null', not {on_overflow!r}")
    ctx = small_dimension(context) if broadcast_context else context
    rows = long.filter(F.col("Year") >= config.score_from_year).join(ctx, "Indicator_Code", "inner")
    cents = score_cents("Value", "Min_Value", "Max_Value", "Directionality", config.flat_score, clamp)
    too_big = F.abs(F.col("_cents")) > MAX_ABS_SCORE_CENTS
    if on_overflow == "error":
        checked = F.when(
            too_big, F.raise_error(F.lit("normalized score beyond +-999.99; nothing written"))
        ).otherwise(F.col("_cents"))
    else:
        checked = F.when(~too_big, F.col("_cents"))
    value_ok = F.when(
        F.abs(F.col("Value")) >= F.lit(float(MAX_ABS_VALUE)),
        F.raise_error(F.lit("value of 10^12 or more does not fit decimal(18,6); nothing written")),
    ).otherwise(F.col("Value"))
    name_ok = F.when(
        F.length("Country_Name") > MAX_NAME_LENGTH,
        F.raise_error(F.lit("entity name longer than 100 characters; nothing written")),
    ).otherwise(F.col("Country_Name"))
    return rows.withColumn("_cents", cents).select(
        "Indicator_Code",
        name_ok.alias("Country_Name"),
        "Country_Code",
        "Year",
        value_ok.cast("decimal(18,6)").alias("Value"),
        "ESG_Category",
        F.col("Min_Value").cast("decimal(18,6)").alias("Min_Value"),
        F.col("Max_Value").cast("decimal(18,6)").alias("Max_Value"),
        "Directionality",
        cents_to_decimal(checked).alias("Normalized_Score"),
    )
