"""Column expressions for reading numbers from text and for exact rounding.

Scores are rounded in stages (indicator score to cents, pillar means truncated
to millionths, composite truncated to millionths, then back to cents). Doing
that arithmetic on longs keeps results identical whatever the partitioning and
whatever engine recomputes them; doubles are only used where the method itself
computes on doubles (the min-max formula).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable number: optional sign, digits with an optional decimal point (or a
# leading point), optional exponent. Anchored because rlike searches.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")

# White space removed around a cell before it is read.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """NULL, empty, or only white space: a missing cell."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def parse_number(c) -> Column:
    """The cell as a finite double, or NULL when blank or unreadable.

    Written so the trimmed text and the cast appear only in the condition and
    once in the result; Spark's common-subexpression elimination then trims,
    matches and casts each cell exactly once.
    """
    s = strip_ws(_col(c))
    v = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(_INF)), v)


def is_readable(c) -> Column:
    """True when the cell holds a finite decimal number."""
    return parse_number(c).isNotNull()


def is_unreadable(c) -> Column:
    """True when the cell holds text that is neither blank nor a number."""
    return ~is_blank(c) & parse_number(c).isNull()


def trunc_div(a, b) -> Column:
    """Integer division of two long columns, truncated toward zero; NULL if b is 0 or NULL."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a, b))


def to_cents(x) -> Column:
    """A double rounded half away from zero to hundredths, as a long count of cents."""
    x = _col(x)
    up = F.floor(F.abs(x) * 100 + F.lit(0.5)).cast("long")
    return F.when(x < 0, -up).otherwise(up)


def millionths_to_cents(m) -> Column:
    """Millionths rounded half away from zero to cents."""
    m = _col(m)
    up = trunc_div(F.abs(m) + F.lit(5000), F.lit(10000))
    return F.when(m < 0, -up).otherwise(up)


def cents_to_decimal(cents, precision: int = 5, scale: int = 2) -> Column:
    """Cents as a decimal with two places; the cast fails under ANSI when it does not fit."""
    return (_col(cents).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},{scale})")


def decimal_to_cents(d) -> Column:
    """A two-place decimal as a long count of cents."""
    return (_col(d) * 100).cast("long")


def ratio_pct_hundredths(num, den) -> Column:
    """100 * num / den rounded half away from zero to hundredths (non-negative counts)."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return trunc_div(num * 20000 + den, den * 2)


def ratio_pct_tenths(num, den) -> Column:
    """100 * num / den rounded half away from zero to tenths (non-negative counts)."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return trunc_div(num * 2000 + den, den * 2)
