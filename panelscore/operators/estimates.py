"""Estimates of indicators that an entity never reported, learned from entities with similar scores."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.operators.dims import small_dimension
from panelscore.operators.ordinal import position_within
from panelscore.sources.store import work_root, written

#: One pair in this many is hidden from the learning, to measure the estimates.
HELD_OUT_ONE_IN = 10


def _numbered(pairs: DataFrame, code: str, number: str) -> DataFrame:
    """The distinct codes with whole numbers, as the factor model needs them."""
    codes = position_within(pairs.select(code).distinct(), [], [F.col(code).asc()], out=number, size_col=None)
    return codes.withColumn(number, F.col(number).cast("int"))


def estimate_unreported_indicators(
    normalized: DataFrame, config: ScoringConfig = DEFAULT, rank: int = 3, reg: float = 0.2, iterations: int = 12, seed: int = 7
) -> DataFrame:
    """One row for every entity and indicator: the mean baseline score where reported (actual), and an estimate from 0 to 100.

    A factor model (alternating least squares) learns how scores differ from their
    indicator's mean. A tenth of the reported pairs, chosen by a hash of their codes, is
    held out: neither the means nor the factors see them. An entity without any other
    pair gets the indicators' means, and an indicator without any the middle of the range.
    """
    scored = normalized.filter(F.col("Year").between(*config.baseline) & F.col("ESG_Category").isin(*config.pillars) & F.col("Normalized_Score").isNotNull())
    held_out = F.pmod(F.xxhash64("Country_Code", "Indicator_Code"), F.lit(HELD_OUT_ONE_IN)) == 0
    mean = F.avg(F.col("Normalized_Score").cast("double")).alias("actual")
    pairs = written(scored.groupBy("Country_Code", "Indicator_Code").agg(mean).withColumn("held_out", held_out))
    entities = written(_numbered(pairs, "Country_Code", "entity"))
    means = pairs.groupBy("Indicator_Code").agg(F.coalesce(F.avg(F.when(~F.col("held_out"), F.col("actual"))), F.lit(50.0)).alias("mean"))
    indicators = small_dimension(_numbered(pairs, "Indicator_Code", "indicator").join(means, "Indicator_Code"))
    known = pairs.filter(~F.col("held_out")).join(entities, "Country_Code").join(indicators, "Indicator_Code")
    known = written(known.select("entity", "indicator", (F.col("actual") - F.col("mean")).alias("offset")))

    # Indicators are numbered from 1 without gaps, so every entity can list them all.
    every = F.explode(F.sequence(F.lit(1), F.lit(max(indicators.count(), 1)))).alias("indicator")
    grid = entities.select("Country_Code", "entity", every).join(indicators, "indicator")
    if known.isEmpty():
        predicted = grid.withColumn("prediction", F.lit(0.0))
    else:
        work_root(normalized.sparkSession)  # the learning cuts its lineage with checkpoints
        als = ALS(rank=rank, regParam=reg, maxIter=iterations, userCol="entity", itemCol="indicator", ratingCol="offset", seed=seed)
        predicted = als.fit(known).transform(grid)
    offset = F.coalesce(F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)), F.lit(0.0))
    estimate = F.least(F.greatest(F.col("mean") + offset, F.lit(0.0)), F.lit(100.0))
    return predicted.join(pairs, ["Country_Code", "Indicator_Code"], "left").select(
        "Country_Code", "Indicator_Code", "actual", estimate.alias("estimate"), F.coalesce("held_out", F.lit(False)).alias("held_out")
    )
