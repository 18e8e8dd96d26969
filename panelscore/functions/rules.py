"""Ordered pattern rules turned into a single CASE expression.

Rules are data: a tuple of (ILIKE pattern, result) pairs where the first match
wins. Keeping them as a CASE chain lets Catalyst fold them into the projection
of the scan that reads the metadata, with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(c, rules: Iterable[tuple[str, str]], default, wrap: bool = False) -> Column:
    """Result of the first pattern matching column c, compared without regard to case.

    With wrap=True each pattern is wrapped in % on both sides (a "contains" rule).
    A NULL input matches no pattern and gets the default.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for pattern, result in rules:
        p = f"%{pattern}%" if wrap else pattern
        cond = col.ilike(p)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    fallback = F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)
