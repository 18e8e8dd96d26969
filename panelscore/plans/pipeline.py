"""The scoring plan: the relations of the job, built lazily from the inputs.

    wide -> long --+-- coverage + bounds (one aggregate) --+
                   |                                       +-- normalized -- scores
    series -+- pillar lookup ------------------------------+
            +- direction (unit rules, then overrides) -----+

Each property is a lazy DataFrame with pruned year columns and pushed filters.
Only what joins the fact rows is computed ahead: the first use of the normalized
scores parses the years that scoring needs and stores them, then the small table
of indicator bounds, which is therefore broadcast by its known size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import DEFAULT, LAST_YEAR, ScoringConfig
from panelscore.operators import classify, normalize, reshape, score
from panelscore.sources.store import written
from panelscore.sources.tables import read_table


@dataclass
class PanelInputs:
    """The job's input tables."""

    panel_raw: DataFrame
    series_meta: DataFrame
    direction_overrides: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str) -> PanelInputs:
        """Inputs stored as <base>/<table>.parquet."""
        return cls(
            panel_raw=read_table(spark, base, "panel_raw"),
            series_meta=read_table(spark, base, "series_meta"),
            direction_overrides=read_table(spark, base, "direction_overrides"),
        )


class ScoringPlan:
    """Lazily built relations of the scoring job over one set of inputs."""

    def __init__(self, inputs: PanelInputs, config: ScoringConfig = DEFAULT, long: DataFrame | None = None):
        self.inputs = inputs
        self.config = config
        self._long_override = long

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str, config: ScoringConfig = DEFAULT) -> ScoringPlan:
        return cls(PanelInputs.from_folder(spark, base), config)

    def with_long(self, long: DataFrame) -> ScoringPlan:
        """The same plan over another stored long panel (e.g. one with revisions applied)."""
        return ScoringPlan(self.inputs, self.config, long)

    @cached_property
    def wide(self) -> DataFrame:
        return reshape.ingest_wide_panel(self.inputs.panel_raw)

    @cached_property
    def long(self) -> DataFrame:
        if self._long_override is not None:
            return self._long_override
        return reshape.long_panel(self.wide)

    @cached_property
    def quarantine(self) -> DataFrame:
        return reshape.quarantine_cells(self.wide)

    @property
    def first_needed_year(self) -> int:
        return min(self.config.score_from_year, self.config.baseline[0])

    @cached_property
    def long_scored_years(self) -> DataFrame:
        """Long rows of the years scoring reads; only those year columns are scanned."""
        if self._long_override is not None:
            return reshape.filter_years(self._long_override, self.first_needed_year)
        return reshape.long_panel(self.wide, years=range(self.first_needed_year, LAST_YEAR + 1))

    @cached_property
    def parsed_scored_years(self) -> DataFrame:
        """As long_scored_years, stored once: statistics and scoring then share one pass over the panel's text."""
        return self.long_scored_years if self._long_override is not None else written(self.long_scored_years)

    @cached_property
    def lookup(self) -> DataFrame:
        return classify.category_lookup(self.inputs.series_meta, self.config)

    @cached_property
    def direction(self) -> DataFrame:
        return classify.direction_table(self.inputs.series_meta, self.inputs.direction_overrides, self.config)

    @cached_property
    def coverage(self) -> DataFrame:
        return normalize.indicator_coverage(
            self.long_scored_years, self.config.score_from_year, self.config.coverage_threshold
        )

    @cached_property
    def coverage_grid(self) -> DataFrame:
        return normalize.indicator_coverage_grid(
            self.parsed_scored_years, self.config.score_from_year, self.config.coverage_threshold
        )

    def context(self, gate: str = "rows") -> DataFrame:
        grid = self.coverage_grid if gate == "grid" else None
        return normalize.indicator_context(self.parsed_scored_years, self.lookup, self.direction, self.config, grid)

    def normalized_variant(self, gate: str = "rows", clamp: bool = False, on_overflow: str = "error") -> DataFrame:
        return normalize.normalize(self.parsed_scored_years, self.context(gate), self.config, clamp, on_overflow)

    @cached_property
    def normalized(self) -> DataFrame:
        return self.normalized_variant()

    def scores_variant(self, missing: str = "zero") -> DataFrame:
        return score.country_scores(self.normalized, self.config, missing)

    def scores_of_year(self, year: int) -> DataFrame:
        """Scores and tiers of one year; bounds still come from all years, but only this year's rows are ranked."""
        return score.country_scores(reshape.filter_years(self.normalized, year, year), self.config)

    @cached_property
    def scores(self) -> DataFrame:
        return self.scores_variant()
