"""Pillar scores, composite score and yearly tiers per entity and year.

One grouped aggregate over the normalized rows (partial sums on the map side,
so the shuffle carries a few longs per entity-year and task) produces integer
sums of cents. Means are truncated to millionths with integer arithmetic, which
makes every result independent of partitioning and summation order. Tiers use
an exact distributed position within the year (see ordinal.position_within).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, TIER_LABELS, ScoringConfig
from panelscore.functions.numeric import cents_to_decimal, decimal_to_cents, millionths_to_cents, trunc_div
from panelscore.operators.ordinal import ntile_from_position, position_within

SCORE_COLUMNS = (
    "Country_Name",
    "Country_Code",
    "Year",
    "E_Score",
    "S_Score",
    "G_Score",
    "ESG_Score",
    "ESG_Tier",
    "E_Indicator_Count",
    "S_Indicator_Count",
    "G_Indicator_Count",
)


def pillar_sums(normalized: DataFrame, pillars=DEFAULT.pillars, also_by: Sequence[str] = ()) -> DataFrame:
    """Per Country_Code and Year (and the columns also_by): smallest name, and for each pillar
    the sum in cents and the count of scored rows."""
    cents = decimal_to_cents("Normalized_Score")
    aggs = [F.min("Country_Name").alias("Country_Name")]
    for p in pillars:
        hit = (F.col("ESG_Category") == p) & cents.isNotNull()
        aggs.append(F.sum(F.when(hit, cents)).alias(f"_{p}_sum"))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"_{p}_n"))
    return normalized.groupBy(*also_by, "Country_Code", "Year").agg(*aggs)


def pillar_means(normalized: DataFrame, pillars=DEFAULT.pillars) -> DataFrame:
    """Per Country_Code and Year: smallest name, and for each pillar the count of
    scored rows and the mean score in millionths (truncated toward zero; NULL if none)."""
    return _counted_means(pillar_sums(normalized, pillars), pillars)


def means_of_shares(shares: DataFrame, pillars=DEFAULT.pillars) -> DataFrame:
    """As pillar_means, from pillar sums that were taken over separate parts of the normalized rows."""
    totals = [F.sum(c).alias(c) for p in pillars for c in (f"_{p}_sum", f"_{p}_n")]
    return _counted_means(shares.groupBy("Country_Code", "Year").agg(F.min("Country_Name").alias("Country_Name"), *totals), pillars)


def _counted_means(sums: DataFrame, pillars) -> DataFrame:
    counts = [F.col(f"_{p}_n").alias(f"{p}_Indicator_Count") for p in pillars]
    return means_of_sums(sums, pillars).select("Country_Name", "Country_Code", "Year", *[f"_{p}_mean" for p in pillars], *counts)


def means_of_sums(sums: DataFrame, pillars=DEFAULT.pillars) -> DataFrame:
    """sums with the mean of each pillar in millionths, from its sum of cents and its count; NULL without scores."""
    return sums.withColumns(
        {f"_{p}_mean": F.when(F.col(f"_{p}_n") > 0, trunc_div(F.col(f"_{p}_sum") * 10000, F.col(f"_{p}_n"))) for p in pillars}
    )


def composite_millionths(pillars=DEFAULT.pillars, missing: str = "zero"):
    """Composite in millionths from the pillar means.

    missing="zero" divides by the number of pillars with NULL as 0 (the method
    as designed); missing="skip" averages only the pillars present, 0 if none.
    """
    means = [F.col(f"_{p}_mean") for p in pillars]
    if missing == "zero":
        total = sum((F.coalesce(m, F.lit(0)) for m in means), F.lit(0))
        return trunc_div(total, F.lit(len(pillars)))
    if missing == "skip":
        total = sum((F.coalesce(m, F.lit(0)) for m in means), F.lit(0))
        present = sum((F.when(m.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for m in means), F.lit(0))
        return F.coalesce(trunc_div(total, present), F.lit(0).cast("long"))
    raise ValueError(f"missing must be 'zero' or 'skip', not {missing!r}")


def tier_of(bucket) -> F.Column:
    """Tier label of a quintile bucket."""
    expr = None
    for b, label in sorted(TIER_LABELS.items()):
        cond = F.col(bucket) == b
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def country_scores(
    normalized: DataFrame,
    config: ScoringConfig = DEFAULT,
    missing: str = "zero",
    num_partitions: int | None = None,
) -> DataFrame:
    """The scores table: pillar scores, composite, tier and counts per entity and year."""
    return scores_of_means(pillar_means(normalized, config.pillars), config, missing, num_partitions)


def scores_of_means(
    means: DataFrame, config: ScoringConfig = DEFAULT, missing: str = "zero", num_partitions: int | None = None
) -> DataFrame:
    """The scores table from the pillar means of whole years."""
    pillars = config.pillars
    ranked = position_within(
        means.withColumn("_c", composite_millionths(pillars, missing)),
        ["Year"],
        [F.col("_c").desc(), F.col("Country_Code").asc_nulls_first()],
        out="_pos",
        size_col="_n",
        num_partitions=num_partitions,
    )
    bucketed = ranked.withColumn("_bucket", ntile_from_position("_pos", "_n", config.tier_buckets))
    pillar_cols = [cents_to_decimal(millionths_to_cents(f"_{p}_mean")).alias(f"{p}_Score") for p in pillars]
    return bucketed.select(
        "Country_Name",
        "Country_Code",
        "Year",
        *pillar_cols,
        cents_to_decimal(millionths_to_cents("_c")).alias("ESG_Score"),
        tier_of("_bucket").alias("ESG_Tier"),
        *[F.col(f"{p}_Indicator_Count") for p in pillars],
    )


def score_key_violations(normalized: DataFrame) -> DataFrame:
    """Entity codes carrying more than one name within a year (NULL counts as a name).

    Names are first made distinct per entity and year (map-side deduplication),
    so the second grouping sees at most one row per name.
    """
    names = normalized.select("Country_Code", "Year", "Country_Name").distinct()
    agg = names.groupBy("Country_Code", "Year").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_join(F.array_sort(F.collect_list("Country_Name")), " | ").alias("names"),
    )
    return agg.filter(F.col("name_count") > 1)
