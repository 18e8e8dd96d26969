"""Indicator dimensions: pillar lookup, direction table and manual overrides.

These tables have one row per indicator, so they stay small however large the
panel grows; they are built from the metadata with CASE expressions (no join,
no Python) and joined to the fact rows later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.functions.rules import first_match
from panelscore.operators.keys import assert_empty


def pillar_of(topic, config: ScoringConfig = DEFAULT):
    """Pillar from the metadata topic: first matching rule, else the default."""
    return first_match(topic, config.pillar_rules, config.pillar_default)


def distinct_topics(series: DataFrame) -> DataFrame:
    """Distinct topics by exact text, NULL kept as a value of its own."""
    return series.select("Topic").distinct()


def series_key_violations(series: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Series codes that are NULL, repeated, or mapped to more than one pillar."""
    tagged = series.select("Series_Code", pillar_of("Topic", config).alias("pillar"))
    counted = tagged.groupBy("Series_Code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("pillar").alias("pillar_count"),
    )
    return counted.filter(
        F.col("Series_Code").isNull() | (F.col("row_count") > 1) | (F.col("pillar_count") > 1)
    )


def category_lookup(series: DataFrame, config: ScoringConfig = DEFAULT, check: bool = True) -> DataFrame:
    """Indicator_Code -> ESG_Category, one row per distinct non-NULL code.

    With check=True a NULL code or a code with two pillars stops the job.
    """
    lookup = series.select(
        F.col("Series_Code").alias("Indicator_Code"), pillar_of("Topic", config).alias("ESG_Category")
    ).distinct()
    if check:
        bad = lookup.groupBy("Indicator_Code").count().filter(
            F.col("Indicator_Code").isNull() | (F.col("count") > 1)
        )
        assert_empty(bad, "category lookup")
    return lookup.filter(F.col("Indicator_Code").isNotNull())


def direction_from_units(series: DataFrame, config: ScoringConfig = DEFAULT, check: bool = True) -> DataFrame:
    """Direction and rationale from unit rules, before overrides.

    One row per series row with a non-NULL code; with check=True a repeated code
    stops the job.
    """
    direction = series.filter(F.col("Series_Code").isNotNull()).select(
        F.col("Series_Code").alias("Indicator_Code"),
        F.col("Unit_of_measure").alias("Unit"),
        first_match("Unit_of_measure", config.direction_rules, config.direction_default, wrap=True).alias(
            "Directionality"
        ),
        first_match("Unit_of_measure", config.rationale_rules, config.rationale_default, wrap=True).alias(
            "Rationale"
        ),
    )
    if check:
        dup = direction.groupBy("Indicator_Code").count().filter(F.col("count") > 1)
        assert_empty(dup, "direction table")
    return direction


def apply_overrides(direction: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace direction and rationale where an override names the code; never add rows."""
    o = overrides.select(
        F.col("Indicator_Code").alias("_o_code"),
        F.col("New_Directionality").alias("_o_dir"),
        F.col("New_Rationale").alias("_o_why"),
    )
    joined = direction.join(o, direction["Indicator_Code"] == o["_o_code"], "left")
    hit = F.col("_o_code").isNotNull()
    return joined.select(
        "Indicator_Code",
        "Unit",
        F.when(hit, F.col("_o_dir")).otherwise(F.col("Directionality")).alias("Directionality"),
        F.when(hit, F.col("_o_why")).otherwise(F.col("Rationale")).alias("Rationale"),
    )


def count_overrides(direction: DataFrame, overrides: DataFrame) -> DataFrame:
    """Updated_Rows: direction rows whose code an override names, changed or not."""
    codes = overrides.select("Indicator_Code")
    return direction.join(codes, "Indicator_Code", "left_semi").agg(F.count(F.lit(1)).alias("Updated_Rows"))


def direction_table(
    series: DataFrame, overrides: DataFrame, config: ScoringConfig = DEFAULT, check: bool = True
) -> DataFrame:
    """The direction table: unit rules, then overrides as an update."""
    return apply_overrides(direction_from_units(series, config, check), overrides)


def tag_categories(long: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ESG_Category to each observation; NULL when the code has no lookup row."""
    return long.join(lookup, "Indicator_Code", "left").select(*long.columns, "ESG_Category")
