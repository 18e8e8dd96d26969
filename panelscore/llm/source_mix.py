"""Mix sources to target sizes: whole copies first, then a Pareto order sample for the rest.

Every source gets a target in words. A document is taken floor(target / source
size) times for certain; the remaining words are drawn by Pareto order sampling:
documents are ranked by random odds divided by inclusion odds, and the lowest
ranks are taken until the source's words are reached. The random number of a
document comes from a hash of its id and text, so reruns draw the same sample.

Nulls: a null text has no words and is never taken; null is a source of its own.
Repeated rows are documents of their own that share one random number. Sources
without words get target 0. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
#: Sources are configured one by one, so their totals are few; more than this is refused.
MAX_SOURCES = 100_000
SLICES = 4096


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Split share * sum(sizes) by weight; a target stops at most * size and the excess is shared again."""
    cap, weight = np.asarray(sizes, float) * most, np.asarray(weights, float)
    target, left = np.zeros(len(cap)), float(np.sum(sizes)) * share
    free = cap > 0
    while free.any() and left > 0:
        offer = left * weight[free] / weight[free].sum()
        full = np.flatnonzero(free)[offer >= cap[free]]
        if not len(full):
            target[free] = offer
            break
        target[full] = cap[full]
        left -= cap[full].sum()
        free[full] = False
    return target


def word_count(text: str) -> Column:
    """Words of a text column; each is replaced by one letter, as a list of a long text's words takes much memory."""
    return F.coalesce(F.length(F.translate(F.regexp_replace(text, WORD, "w"), SPACES, "")), F.lit(0)).cast("long")


def draw_key(seed: int) -> Column:
    """What a document's random number comes from."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    preference: Column | None = None, seed: int = 7,
) -> DataFrame:
    """docs' doc_id and source with size, source_size, target, copies, taken and draw, a hash of id and text.

    weights repeat over the sources in code-point order, null last. preference
    scales a document's inclusion odds for the drawn part (default: fragments of
    few words are drawn less often than longer texts).
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"), draw_key(seed).alias("draw")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = source_targets([r.source_size for r in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    plan = docs.sparkSession.createDataFrame(
        [(r.source, r.source_size, float(t)) for r, t in zip(totals, targets, strict=True)], "source string, source_size long, target double"
    )
    base = F.floor(F.col("target") / F.col("source_size") + F.lit(1e-12))
    plan = plan.withColumn("whole", F.when(F.col("source_size") > 0, base).otherwise(0))
    plan = plan.withColumn("drawn", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))

    chance = F.least(F.greatest(F.col("drawn") / F.col("source_size"), F.lit(1e-9)), F.lit(1 - 1e-9))
    liking = preference if preference is not None else F.col("size") / (F.col("size") + 50)
    random = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rank = (random / (1 - random)) / (chance / (1 - chance) * liking)
    same = sized["source"].eqNullSafe(plan["source"])
    ranked = sized.join(F.broadcast(plan), same).select(sized["*"], "source_size", "target", "whole", "drawn").withColumn("rank", F.when((F.col("size") > 0) & (F.col("drawn") > 0), rank))
    ranked = ranked.withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES).cast("int"))

    # Words up to each slice of ranks tell which slice holds a source's last drawn document; only that slice is put in order.
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ranked.where("slice is not null").groupBy("source", "slice", "drawn").agg(F.sum("size").alias("words"))
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    last = stored(slices.where("before < drawn and before + words >= drawn").select(F.col("source").alias("last_source"), F.col("slice").alias("last_slice"), "before"))
    joined = ranked.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("last_source")), "left").drop("last_source")
    order = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    edge = joined.where("slice = last_slice").withColumn("sofar", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    edge = edge.withColumn("extra", (F.col("sofar") + F.col("size") / 2 <= F.col("drawn")).cast("int")).drop("sofar")
    rest = joined.where("slice is null or last_slice is null or slice != last_slice")
    rest = rest.withColumn("extra", F.when(F.col("slice").isNotNull() & (F.col("last_slice").isNull() | (F.col("slice") < F.col("last_slice"))), 1).otherwise(0))
    copies = F.least(F.col("whole") + F.col("extra"), F.lit(int(most))).cast("int")
    return rest.unionByName(edge).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"), "draw"
    )


def take_copies(docs: DataFrame, mixed: DataFrame, seed: int = 7) -> DataFrame:
    """Each row of docs as often as the mix takes it."""
    copies = mixed.where("copies > 0").select("draw", "copies").dropDuplicates(["draw"])
    taken = docs.withColumn("draw", draw_key(seed)).join(copies, "draw")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
