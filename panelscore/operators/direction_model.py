"""A learned check on indicator directions.

Unit rules decide most directions and the overrides correct some of them. A
text classifier trained on those labels (tokens of the unit, indicator name
and topic, hashed into features, then logistic regression) scores every
indicator; an indicator whose rule-based direction disagrees with a confident
prediction is flagged for review. Training labels are the overrides plus the
indicators a specific unit rule matched (the catch-all default is not a label).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, LOWER, ScoringConfig
from panelscore.functions.rules import first_match
from panelscore.operators.classify import apply_overrides, direction_from_units


def labelled_indicators(series: DataFrame, overrides: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Every indicator with its text, rule direction and, where known, a training label."""
    units = direction_from_units(series, config, check=False)
    final = apply_overrides(units, overrides)
    no_match = "__none__"
    matched = first_match("Unit_of_measure", config.direction_rules, no_match, wrap=True)
    text = F.concat_ws(" ", F.coalesce("Unit_of_measure", F.lit("")), "Indicator_Name", F.coalesce("Topic", F.lit("")))
    base = series.filter(F.col("Series_Code").isNotNull()).select(
        F.col("Series_Code").alias("Indicator_Code"), text.alias("text"), matched.alias("_rule")
    )
    o = overrides.select("Indicator_Code", F.col("New_Directionality").alias("_override"))
    out = base.join(final.select("Indicator_Code", "Directionality"), "Indicator_Code", "left").join(
        o, "Indicator_Code", "left"
    )
    label_dir = F.coalesce(F.col("_override"), F.when(F.col("_rule") != no_match, F.col("_rule")))
    source = F.when(F.col("_override").isNotNull(), "override").when(F.col("_rule") != no_match, "unit_rule")
    return out.select(
        "Indicator_Code",
        "text",
        "Directionality",
        source.alias("label_source"),
        F.when(label_dir.isNotNull(), (label_dir == LOWER).cast("double")).alias("label"),
    )


def direction_pipeline(num_features: int = 1 << 12, reg: float = 0.05) -> Pipeline:
    """Tokens -> hashed term frequencies -> IDF -> logistic regression (label 1 = lower is better)."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}%]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )


def direction_classifier(
    series: DataFrame, overrides: DataFrame, config: ScoringConfig = DEFAULT, flag_at: float = 0.8
) -> DataFrame:
    """Per indicator: rule direction, predicted direction, confidence, and a review flag."""
    data = labelled_indicators(series, overrides, config)
    model = direction_pipeline().fit(data.filter(F.col("label").isNotNull()))
    scored = model.transform(data)
    p_lower = vector_to_array("probability")[1]
    predicted = F.when(p_lower >= 0.5, F.lit(LOWER)).otherwise(F.lit(config.direction_default))
    confidence = F.greatest(p_lower, 1 - p_lower)
    return scored.select(
        "Indicator_Code",
        "Directionality",
        "label_source",
        predicted.alias("predicted_direction"),
        p_lower.alias("p_lower_better"),
        ((predicted != F.col("Directionality")) & (confidence >= flag_at)).alias("flagged"),
    )
