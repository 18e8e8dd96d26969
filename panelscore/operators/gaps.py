"""Estimates for the years that an entity did not report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import LAST_YEAR


def fill_panel_gaps(long: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """One row for every year from a series' first reported year to last_year, with how its value came about.

    A series is an entity's values of one indicator; several values of one year count
    as their mean. Between two reported years values lie on a straight line; after the
    last one its value is carried on. Every reported year brings along the years up to
    the next, so a series is never gathered in one row.
    """
    series = ["Country_Code", "Indicator_Code"]
    # Partitioned by series once, which serves the means as well as the look ahead.
    reported = long.select(*series, "Year", "Value").repartition(*series).groupBy(*series, "Year").agg(F.avg("Value").alias("y"))
    ahead = Window.partitionBy(*series).orderBy("Year")
    spans = reported.select(*series, F.col("Year").alias("from"), "y", F.lead("Year").over(ahead).alias("to"), F.lead("y").over(ahead).alias("next_y"))
    years = F.sequence("from", F.coalesce(F.col("to") - 1, F.greatest("from", F.lit(last_year))))
    rows = spans.withColumn("Year", F.explode(years))
    gone = F.col("Year") - F.col("from")
    line = F.col("y") + (F.col("next_y") - F.col("y")) * gone / (F.col("to") - F.col("from"))
    between = F.least(F.greatest(line, F.least("y", "next_y")), F.greatest("y", "next_y"))
    method = F.when(gone == 0, "reported").when(F.col("to").isNotNull(), "interpolated").otherwise("carried")
    return rows.select(
        *series,
        "Year",
        F.when(method == "interpolated", between).otherwise(F.col("y")).alias("Value"),
        method.alias("method"),
        F.least(gone, F.col("to") - F.col("Year")).cast("int").alias("distance"),
    )
