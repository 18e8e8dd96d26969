"""Key checks that stand in for primary-key constraints.

Spark enforces no keys and a join against a dimension with a repeated key
multiplies fact rows, so dimensions are checked before they are joined.
Violations are returned as DataFrames (for reports) and can stop a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(RuntimeError):
    """A table breaks its declared key; the job stops before writing."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or occur on more than one row, with their row count."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.filter((F.col("row_count") > 1) | any_null)


def assert_empty(violations: DataFrame, what: str) -> None:
    """Raise KeyViolationError when the violations DataFrame has any row.

    Only one row is fetched, so the check costs one pass over the key columns.
    """
    first = violations.limit(1).collect()
    if first:
        raise KeyViolationError(f"{what}: key violation, for example {first[0].asDict()}")


def conform_schema(df: DataFrame, schema, max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Rows coerced to a declared schema; a value that does not fit stops the job.

    Casts run under ANSI rules, so an overflowing number or a malformed value
    raises instead of turning into NULL. Strings longer than their declared
    limit in max_lengths raise as well (limits count characters, not bytes).
    """
    max_lengths = max_lengths or {}
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in max_lengths:
            limit = max_lengths[field.name]
            c = F.when(
                F.length(c) > limit, F.raise_error(F.lit(f"{field.name} longer than {limit} characters"))
            ).otherwise(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)
