"""Data profiles of the wide and long panels.

Each profile is a single aggregate over one scan (the several counts of one
report are computed together, then reshaped), so profiling a wide table costs
one pass however many statistics it reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions.numeric import is_blank, parse_number
from panelscore.operators.reshape import year_columns

NULL_PROFILE_YEARS = (1960, 1970, 1980, 1990, 2000, 2010, 2020, 2025)


def profile_cardinality(wide: DataFrame) -> DataFrame:
    """Rows, distinct entity names and distinct indicator names (exact text, NULL not counted)."""
    return wide.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("Country_Name").alias("total_countries"),
        F.count_distinct("Indicator_Name").alias("total_indicators"),
    )


def profile_nulls(wide: DataFrame, years: Sequence[int] = NULL_PROFILE_YEARS) -> DataFrame:
    """Per selected year: missing cells (NULL, empty or blank) and total rows."""
    cols = year_columns(wide, years)
    aggs = [F.count_if(is_blank(F.col(f"`{c}`"))).alias(f"n{c.strip('[]')}") for c in cols]
    one = wide.agg(F.count(F.lit(1)).alias("total"), *aggs)
    labels = [c.strip("[]") for c in cols]
    stacked = one.unpivot(["total"], [f"n{y}" for y in labels], "_k", "null_count")
    return stacked.select(
        F.regexp_replace("_k", "^n", "").alias("year"),
        F.col("null_count").cast("long").alias("null_count"),
        F.col("total").cast("long").alias("total"),
    )


def profile_value_range(wide: DataFrame, year: int = 2020) -> DataFrame:
    """Min, max and mean of the readable numbers of one year column, as (metric, value) rows."""
    (col,) = year_columns(wide, [year])
    v = parse_number(F.col(f"`{col}`"))
    one = wide.agg(F.min(v).alias("Min value"), F.max(v).alias("Max value"), F.avg(v).alias("Avg value"))
    return one.unpivot([], ["Min value", "Max value", "Avg value"], "metric", "value")


def sample_recent(wide: DataFrame, require=(2024, 2025), show=tuple(range(2019, 2026)), n: int = 20) -> DataFrame:
    """First n rows by entity name that have values in all required years, with recent years.

    Planned as a top-k (TakeOrderedAndProject): each task keeps n rows.
    """
    keep = None
    for y in require:
        (c,) = year_columns(wide, [y])
        ok = ~is_blank(F.col(f"`{c}`"))
        keep = ok if keep is None else keep & ok
    shown = [F.col(f"`{c}`").alias(c.strip("[]")) for c in year_columns(wide, show)]
    rows = wide.filter(keep).select("Country_Name", "Indicator_Name", "Indicator_Code", "Country_Code", *shown)
    order = [F.col("Country_Name").asc_nulls_first(), "Indicator_Code", "Country_Code", "Indicator_Name"] + [
        F.col(f"`{c.strip('[]')}`").asc_nulls_first() for c in year_columns(wide, show)
    ]
    top = rows.orderBy(*order).limit(n)
    return top.select("Country_Name", "Indicator_Name", *[f"`{c.strip('[]')}`" for c in year_columns(wide, show)])


def profile_long(long: DataFrame) -> DataFrame:
    """Row count, year range, distinct names and value statistics of the long panel."""
    return long.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("Year").alias("min_year"),
        F.max("Year").alias("max_year"),
        F.count_distinct("Country_Name").alias("country_count"),
        F.count_distinct("Indicator_Name").alias("indicator_count"),
        F.min("Value").alias("min_val"),
        F.max("Value").alias("max_val"),
        F.avg("Value").alias("avg_val"),
        F.stddev_samp("Value").alias("stddev_val"),
    )


def category_summary(tagged: DataFrame) -> DataFrame:
    """Per non-NULL pillar: distinct indicators and observations."""
    return (
        tagged.filter(F.col("ESG_Category").isNotNull())
        .groupBy("ESG_Category")
        .agg(F.count_distinct("Indicator_Code").alias("indicator_count"), F.count(F.lit(1)).alias("total_rows"))
    )


def preview(df: DataFrame, n: int, order_by: Sequence | None = None, where=None) -> DataFrame:
    """First n rows, optionally filtered and ordered (a top-k when ordered)."""
    out = df if where is None else df.filter(where)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def preview_long_ordered(long: DataFrame, n: int = 10) -> DataFrame:
    """First n long rows by entity name (NULL first), indicator, year, code and value."""
    order = [F.col("Country_Name").asc_nulls_first(), "Indicator_Code", "Year", "Country_Code", "Value"]
    return preview(long, n, order).select(*long.columns)
