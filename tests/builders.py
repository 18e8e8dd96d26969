"""Small input tables built by the tests (all names, codes and values are made up)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from panelscore.plans.pipeline import PanelInputs
from panelscore.sources.tables import OVERRIDES_SCHEMA, PANEL_RAW_SCHEMA, REVISIONS_SCHEMA, SERIES_META_SCHEMA

HEADER = ["Country Name", "Country Code", "Indicator Name", "Indicator Code"] + [str(y) for y in range(1960, 2026)]


def wide_row(name, code, ind_name, ind_code, cells: dict[int, str | None]):
    """One raw wide row; cells maps year -> text (missing years are NULL)."""
    return [name, code, ind_name, ind_code] + [cells.get(y) for y in range(1960, 2026)]


def panel_raw(spark: SparkSession, observations, names=None, header: bool = True):
    """Wide rows from {(indicator, year): {entity: value}}; entity names default to codes."""
    rows: dict[tuple[str, str], dict[int, str]] = {}
    for (ind, year), by_entity in observations.items():
        for entity, value in by_entity.items():
            rows.setdefault((entity, ind), {})[year] = None if value is None else str(value)
    data = [HEADER] if header else []
    for (entity, ind), cells in sorted(rows.items()):
        name = (names or {}).get(entity, entity)
        data.append(wide_row(name, entity, f"Name of {ind}", ind, cells))
    return spark.createDataFrame(data, PANEL_RAW_SCHEMA)


def series_meta(spark: SparkSession, rows):
    """Series rows from (code, topic, unit) triples."""
    data = [(code, topic, f"Name of {code}", unit, "Annual", None, None, "Test office") for code, topic, unit in rows]
    return spark.createDataFrame(data, SERIES_META_SCHEMA)


def overrides(spark: SparkSession, rows):
    return spark.createDataFrame([(c, d, f"Test rationale for {c}") for c, d in rows], OVERRIDES_SCHEMA)


def revisions(spark: SparkSession, rows):
    return spark.createDataFrame(rows, REVISIONS_SCHEMA)


# The worked example: six indicators, six entities.
GOLDEN_SERIES = [
    ("ENV.A", "Environment: Emissions", "Mt CO2eq"),
    ("ENV.FLAT", "Environment: Land", "Percent"),
    ("SH.MED.BEDS.ZS", "Social: Health", "Per 1000 people"),
    ("SOC.OLD", "Education", "MJ per 2021 USD PPP GDP"),
    ("GOV.A", "Governance: Law", "Score on 1-100 scale"),
    ("EDU.A", "Education: Inputs", None),
]
GOLDEN_OBS = {
    ("ENV.A", 2025): {"AAA": 10, "BBB": 20, "CCC": 30, "DDD": 40, "EEE": 50},
    ("ENV.A", 2010): {"AAA": 80},
    ("ENV.A", 1990): {"AAA": 5},
    ("ENV.FLAT", 2025): {"AAA": 7},
    ("ENV.FLAT", 2010): {"AAA": 9},
    ("SH.MED.BEDS.ZS", 2025): {"AAA": 4, "BBB": 3, "CCC": 2, "DDD": 1, "EEE": 1},
    ("SOC.OLD", 2010): {"AAA": 3},
    ("GOV.A", 2025): {"AAA": 80, "BBB": 60, "DDD": 40, "EEE": 40},
    ("EDU.A", 2025): {"FFF": 1},
}
GOLDEN_OVERRIDES = [("SH.MED.BEDS.ZS", "Higher_Better"), ("NOT.IN.SERIES", "Lower_Better")]


def golden_inputs(spark: SparkSession) -> PanelInputs:
    return PanelInputs(
        panel_raw=panel_raw(spark, GOLDEN_OBS),
        series_meta=series_meta(spark, GOLDEN_SERIES),
        direction_overrides=overrides(spark, GOLDEN_OVERRIDES),
    )
