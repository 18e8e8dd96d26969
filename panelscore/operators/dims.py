"""Joining small per-indicator tables to the fact rows.

A table derived from the panel (coverage, bounds) carries no size statistics,
so the planner would shuffle the fact rows to join it. Once it is written, its
size in bytes is known, and the planner broadcasts it or not by that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelscore.sources.store import written


def small_dimension(df: DataFrame) -> DataFrame:
    """df, written and read back, so that its size in bytes decides how it is joined."""
    return written(df)
