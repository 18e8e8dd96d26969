"""Yearly ranks with ties, without sorting a whole year in one task.

A rank is 1 plus the number of rows with a strictly greater value. Where values are
few (two-decimal scores), a histogram of them gives all ranks. Where they are many,
they are cut into bins: a small table counts the rows in higher bins, and only the values
of one bin are compared with each other.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT
from panelscore.functions.numeric import decimal_to_cents
from panelscore.operators.dims import small_dimension
from panelscore.sources.store import written

#: Weightings are whole numbers of at least 1 for each pillar that add up to this.
WEIGHT_TOTAL = 10
#: The highest usual pillar mean, in millionths.
TOP_SCORE = 100_000_000
#: Entity-years of one year in a block. A year has as many bins as blocks.
BLOCK = 50_000


def pillar_weightings(n: int, total: int = WEIGHT_TOTAL) -> list[tuple[int, ...]]:
    """Equal weights, then all whole weights of at least 1 that add up to total."""
    return [(1,) * n, *(w for w in product(range(1, total), repeat=n) if sum(w) == total)]


def rank_robustness(means: DataFrame, pillars=DEFAULT.pillars, total: int = WEIGHT_TOTAL, block: int = BLOCK) -> DataFrame:
    """Rank of every entity-year under equal pillar weights, and its best and worst rank under any weighting.

    means are the pillar means of score.pillar_means; a missing pillar counts as 0. The
    entity-years of one year lie in blocks. A block sends its values under each weighting as
    sorted lists, one for each bin, and gets back lists of ranks. So no single row is
    shuffled or sorted for each weighting.
    """
    weightings = pillar_weightings(len(pillars), total)
    columns = [f"_{p}_mean" for p in pillars]
    rows = written(means.select("Country_Code", "Year", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns]))
    most = rows.groupBy("Year").count().agg(F.max("count")).first()[0] or 0
    parts = most // block + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("Country_Code"), F.lit(parts)))
    widths = [-(-sum(weights) * TOP_SCORE // parts) for weights in weightings]

    bins = [F.floor(sum(F.col(c) * w for c, w in zip(columns, weights, strict=True)) / width) for weights, width in zip(weightings, widths, strict=True)]
    counted = rows.select("Year", F.posexplode(F.array(*bins)).alias("weighting", "bin")).groupBy("weighting", "Year", "bin").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("weighting", "Year").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    above = counted.select("weighting", "Year", "bin", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"))

    lists = rows.groupBy("Year", "block").applyInPandas(
        lambda part: _binned(part, columns, weightings, widths), "weighting int, Year int, bin long, block long, distinct array<long>, n array<long>"
    )
    ranked = lists.join(small_dimension(above), ["weighting", "Year", "bin"]).groupBy("weighting", "Year", "bin").applyInPandas(
        _ranks, "weighting int, Year int, bin long, block long, ranks array<long>"
    )
    return rows.groupBy("Year", "block").cogroup(ranked.groupBy("Year", "block")).applyInPandas(
        lambda part, ranks: _extremes(part, ranks, columns, weightings), "Country_Code string, Year int, equal_rank long, best_rank long, worst_rank long"
    )


def _binned(rows: pd.DataFrame, columns: list[str], weightings: list[tuple[int, ...]], widths: list[int]) -> pd.DataFrame:
    """The distinct values of a block under each weighting in rising order, with their numbers, cut into bins."""
    out = []
    for k, (weights, width) in enumerate(zip(weightings, widths, strict=True)):
        distinct, n = np.unique(rows[columns].to_numpy() @ np.array(weights), return_counts=True)
        bins, starts = np.unique(distinct // width, return_index=True)
        out += zip([k] * len(bins), bins, np.split(distinct, starts[1:]), np.split(n, starts[1:]), strict=True)
    found = pd.DataFrame(out, columns=["weighting", "bin", "distinct", "n"])
    return found.assign(Year=rows["Year"].iloc[0], block=rows["block"].iloc[0])[["weighting", "Year", "bin", "block", "distinct", "n"]]


def _ranks(lists: pd.DataFrame) -> pd.DataFrame:
    """The rank of every value in the lists of one bin: 1 plus the entity-years with a greater one."""
    distinct, at = np.unique(np.concatenate(lists["distinct"].to_numpy()), return_inverse=True)
    n = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(n, at, np.concatenate(lists["n"].to_numpy()))
    ranks = (lists["above"].iloc[0] + 1 + n.sum() - np.cumsum(n))[at]
    ends = np.cumsum(lists["distinct"].str.len())[:-1]
    return lists[["weighting", "Year", "bin", "block"]].assign(ranks=np.split(ranks, ends))


def _extremes(rows: pd.DataFrame, ranks: pd.DataFrame, columns: list[str], weightings: list[tuple[int, ...]]) -> pd.DataFrame:
    """Equal, best and worst rank of a block's entity-years; the ranks of a weighting lie in the order of its distinct values."""
    lists = {k: np.concatenate(found["ranks"].to_numpy()) for k, found in ranks.sort_values("bin").groupby("weighting")}
    out = rows[["Country_Code", "Year"]].copy()
    for k, weights in enumerate(weightings):
        rank = lists[k][np.unique(rows[columns].to_numpy() @ np.array(weights), return_inverse=True)[1]]
        if k == 0:
            equal = best = worst = rank
        best, worst = np.minimum(best, rank), np.maximum(worst, rank)
    return out.assign(equal_rank=equal, best_rank=best, worst_rank=worst)


def countries(entities: DataFrame) -> DataFrame:
    """Region and income group of every single territory, one row each; group aggregates are left out."""
    return entities.filter(F.col("Entity_Type") == "Country").groupBy("Country_Code").agg(F.min("Region").alias("Region"), F.min("Income_Group").alias("Income_Group"))


def peer_ranks(scores: DataFrame, entities: DataFrame) -> DataFrame:
    """Rank and field size of every country and year among all countries, its region and its income group."""
    rows = scores.select("Country_Code", "Year", "ESG_Score").join(countries(entities), "Country_Code")
    counts = small_dimension(rows.groupBy("Year", "Region", "Income_Group", "ESG_Score").agg(F.count(F.lit(1)).alias("n")))
    for name, keys in (("overall", ["Year"]), ("region", ["Year", "Region"]), ("income", ["Year", "Income_Group"])):
        field = Window.partitionBy(*keys)
        above = F.sum("n").over(field.orderBy(F.desc("ESG_Score")).rowsBetween(Window.unboundedPreceding, -1))
        table = counts.groupBy(*keys, "ESG_Score").agg(F.sum("n").alias("n")).select(
            *keys, "ESG_Score", (F.coalesce(above, F.lit(0)) + 1).alias(f"{name}_rank"), F.sum("n").over(field).alias(f"{name}_size")
        )
        rows = rows.join(small_dimension(table), [*keys, "ESG_Score"], "left")
    return rows.select("Country_Code", "Year", "ESG_Score", *[f"{s}_{c}" for s in ("overall", "region", "income") for c in ("rank", "size")])


def pillar_scores_by_entity_group(scores: DataFrame, entities: DataFrame, pillars=DEFAULT.pillars) -> DataFrame:
    """Mean scores of the countries of each region and of each income group, per year, from one pass over the scores."""
    groups = F.array(
        F.struct(F.lit("Region").alias("group_type"), F.col("Region").alias("group_name")),
        F.struct(F.lit("Income group").alias("group_type"), F.col("Income_Group").alias("group_name")),
    )
    columns = [*[f"{p}_Score" for p in pillars], "ESG_Score"]
    members = scores.join(countries(entities), "Country_Code").select("Year", *columns, F.explode(groups).alias("group"))
    means = [(F.sum(decimal_to_cents(c)) / F.count(c) / 100).alias(c) for c in columns]
    named = members.select("*", "group.*").filter(F.col("group_name").isNotNull())
    return named.groupBy("group_type", "group_name", "Year").agg(
        F.count(F.lit(1)).alias("entity_count"), *[F.when(F.count(c) > 0, m).alias(c) for c, m in zip(columns, means, strict=True)]
    )
