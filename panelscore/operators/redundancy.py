"""Indicators of one pillar whose scores move together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import DEFAULT


def indicator_redundancy(normalized: DataFrame, pillars=DEFAULT.pillars, least: int = 3) -> DataFrame:
    """Correlation of every two indicators of a pillar over the entity-years that have both.

    The scores of an entity-year and pillar come together in one short list, at most as
    long as the pillar has indicators. Its pairs are summed up where they arise: only one
    row for each task and pair of indicators is shuffled. Spark sums centred
    moments, so scores far from 0 lose no digits.
    """
    rows = normalized.filter(F.col("ESG_Category").isin(*pillars) & F.col("Normalized_Score").isNotNull())
    # Partitioned by entity-year once, which serves the means as well as the lists.
    rows = rows.select("Country_Code", "Year", "ESG_Category", "Indicator_Code", "Normalized_Score").repartition("Country_Code", "Year")
    x = rows.groupBy("Country_Code", "Year", "ESG_Category", "Indicator_Code").agg(F.avg(F.col("Normalized_Score").cast("double")).alias("x"))
    lists = x.groupBy("Country_Code", "Year", "ESG_Category").agg(F.array_sort(F.collect_list(F.struct("Indicator_Code", "x"))).alias("scores"))
    one = lists.select("ESG_Category", "scores", F.posexplode("scores").alias("at", "a"))
    both = one.select("ESG_Category", "a", F.explode(F.slice("scores", F.col("at") + 2, F.size("scores"))).alias("b"))
    pairs = both.select("ESG_Category", F.col("a.Indicator_Code").alias("indicator_a"), F.col("b.Indicator_Code").alias("indicator_b"), F.col("a.x").alias("x"), F.col("b.x").alias("y"))
    found = pairs.groupBy("ESG_Category", "indicator_a", "indicator_b").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("vary"),
    )
    r = F.when((F.col("n_pairs") >= least) & F.col("vary"), F.least(F.greatest("r", F.lit(-1.0)), F.lit(1.0)))
    return found.select("ESG_Category", "indicator_a", "indicator_b", "n_pairs", r.alias("corr"))
