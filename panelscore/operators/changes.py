"""Why an entity's score changed from one scored year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT
from panelscore.functions.numeric import decimal_to_cents


def explain_score_changes(normalized: DataFrame, pillars=DEFAULT.pillars) -> DataFrame:
    """What each pillar adds to the change of an entity's composite since its previous scored year.

    movement is what the indicators reported in both years add; coverage_effect is the
    rest, which comes from indicators reported in only one of them. kept, gained and lost
    count those indicators. Every entity and scored year but the first has one row for
    each pillar. The rows are dealt by entity once, which serves all steps; an entity
    has no more of them than there are indicators and years.
    """
    year = ["Country_Code", "Year"]
    known = F.col("ESG_Category").isin(*pillars)
    rows = normalized.select(*year, F.when(known, F.col("ESG_Category")).alias("pillar"), "Indicator_Code", decimal_to_cents("Normalized_Score").alias("cents"))
    each = rows.repartition("Country_Code").groupBy(*year, "pillar", "Indicator_Code").agg(F.sum("cents").alias("sum"), F.count("cents").alias("n"))
    score = F.when(F.col("pillar").isNotNull() & (F.col("n") > 0), F.struct("pillar", "Indicator_Code", "sum", "n"))
    years = each.groupBy(*year).agg(F.collect_list(score).alias("scores"))
    before = Window.partitionBy("Country_Code").orderBy("Year")
    pairs = years.select(*year, "scores", F.lag("Year").over(before).alias("prev_year"), F.lag("scores").over(before).alias("prev_scores")).filter("prev_year is not null")

    def side(scores: str, now: bool):
        """The scores of one of the two years, with sum and n in that year's columns and 0 in the other's."""
        zero = F.lit(0).cast("long")
        return F.transform(
            scores,
            lambda s: F.struct(
                s.pillar.alias("pillar"),
                s.Indicator_Code.alias("indicator"),
                *[(s[c] if now == is_now else zero).alias(name) for is_now, c, name in ((True, "sum", "now_sum"), (True, "n", "now_n"), (False, "sum", "then_sum"), (False, "n", "then_n"))],
            ),
        )

    # A row without indicator for each pillar, so that pillars without any score are listed too.
    zeros = [F.lit(0).cast("long").alias(c) for c in ("now_sum", "now_n", "then_sum", "then_n")]
    every = F.array(*[F.struct(F.lit(p).alias("pillar"), F.lit(None).cast("string").alias("indicator"), *zeros) for p in pillars])
    both = pairs.select(*year, "prev_year", F.inline(F.concat(every, side("scores", True), side("prev_scores", False))))
    keys = [*year, "pillar", "prev_year"]
    found = both.groupBy(*keys, "indicator").agg(*[F.sum(c).alias(c) for c in ("now_sum", "now_n", "then_sum", "then_n")])
    now, then = F.col("now_n") > 0, F.col("then_n") > 0
    moved = F.when(now & then, F.try_divide("now_sum", "now_n") - F.try_divide("then_sum", "then_n"))
    mean = {w: F.coalesce(F.try_divide(F.sum(f"{w}_sum"), F.sum(f"{w}_n")), F.lit(0.0)) for w in ("now", "then")}
    points = 100 * len(pillars)
    return (
        found.groupBy(*keys)
        .agg(
            ((mean["now"] - mean["then"]) / points).alias("change"),
            (F.coalesce(F.avg(moved), F.lit(0.0)) / points).alias("movement"),
            F.count_if(now & then).alias("kept"),
            F.count_if(now & ~then).alias("gained"),
            F.count_if(then & ~now).alias("lost"),
        )
        .select(*keys, "change", "movement", (F.col("change") - F.col("movement")).alias("coverage_effect"), "kept", "gained", "lost")
    )
