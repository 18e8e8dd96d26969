"""Wide panel -> long panel.

The wide file has four identifier columns and one text column per year. The
long panel has one row per entity, indicator and year whose cell holds a
readable number. Only the wide rows are shuffled, to share them out evenly; what
follows is a narrow transformation (project, expand, filter).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import FIRST_YEAR, HEADER_LABEL, ID_COLUMNS, YEARS
from panelscore.functions.numeric import is_unreadable, parse_number
from panelscore.sources.tables import MOST_DEALT, TASKS_PER_DEAL, small_tasks

HEADER_CODE_LABEL = "Country Code"


def rename_positional(raw: DataFrame, ids: Sequence[str] = ID_COLUMNS, first_year: int = FIRST_YEAR) -> DataFrame:
    """Name positional columns: the identifiers first, then one column per year ("1960", ...)."""
    n_years = len(raw.columns) - len(ids)
    names = list(ids) + [str(first_year + k) for k in range(n_years)]
    return raw.toDF(*names)


def drop_header_rows(
    wide: DataFrame,
    name_col: str = "Country_Name",
    code_col: str = "Country_Code",
    label: str = HEADER_LABEL,
    code_label: str = HEADER_CODE_LABEL,
) -> DataFrame:
    """Remove copies of the file's header line, wherever they occur.

    A header row carries the column titles as values. Rows with a NULL name but
    real data are kept (a plain `name != label` filter would drop them).
    """
    is_header = F.col(name_col).eqNullSafe(label) | F.col(code_col).eqNullSafe(code_label)
    return wide.filter(~is_header)


def ingest_wide_panel(raw: DataFrame) -> DataFrame:
    """The wide panel as imported, with named columns and without header rows.

    A task has to read a whole row group of a Parquet file, which can hold a million wide
    rows. They are dealt out to more tasks before each becomes up to 66 long rows.
    """
    scans = small_tasks(raw)
    wide = drop_header_rows(rename_positional(raw))
    return wide.repartition(min(MOST_DEALT, TASKS_PER_DEAL * scans), "Country_Code", "Indicator_Code") if scans > 1 else wide


def year_columns(wide: DataFrame, years: Iterable[int] | None = None) -> list[str]:
    """Year column names present in the wide panel; accepts plain or bracketed names."""
    wanted = None if years is None else {int(y) for y in years}
    out = []
    for c in wide.columns:
        label = c.strip("[]")
        if label.isdigit() and (wanted is None or int(label) in wanted):
            out.append(c)
    return out


def unpivot_cells(wide: DataFrame, years: Iterable[int] | None = None, ids: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """One row per wide row and year column: identifiers, Year (int) and Raw_Text.

    Only the year columns asked for are read, so a later year filter does not
    force every year column out of the scan.
    """
    cols = year_columns(wide, YEARS if years is None else years)
    long = wide.unpivot(list(ids), cols, "Year_Label", "Raw_Text")
    return long.select(
        *ids,
        F.regexp_replace("Year_Label", r"[\[\]]", "").cast("int").alias("Year"),
        "Raw_Text",
    )


def dealt_by_key(wide: DataFrame) -> DataFrame:
    """The wide panel dealt to tasks by ranges of entity and indicator.

    Its long rows then lie in the same ranges. A wide row is far smaller than the long
    rows made of it, so this costs much less than dealing those.
    """
    conf = wide.sparkSession.conf
    parts = int(conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", conf.get("spark.sql.shuffle.partitions")))
    return wide.repartitionByRange(min(MOST_DEALT, parts), "Country_Code", "Indicator_Code", F.xxhash64(*wide.columns))


def long_panel(wide: DataFrame, years: Iterable[int] | None = None, ids: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Readable cells as (identifiers, Year int, Value double); blank and bad cells give no row.

    Only the year columns asked for are read; the plan is the same for any number of them.
    """
    cells = unpivot_cells(wide, years, ids).filter(F.col("Raw_Text").isNotNull())
    parsed = cells.select(*ids, "Year", parse_number("Raw_Text").alias("Value"))
    return parsed.filter(F.col("Value").isNotNull())


def quarantine_cells(wide: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Cells holding text that is neither blank nor a number, exactly as stored."""
    cells = unpivot_cells(wide, years)
    return cells.filter(is_unreadable("Raw_Text")).select("Country_Code", "Indicator_Code", "Year", "Raw_Text")


def filter_years(long: DataFrame, lo: int | None = None, hi: int | None = None, col: str = "Year") -> DataFrame:
    """Inclusive year window; either bound may be open."""
    out = long
    if lo is not None:
        out = out.filter(F.col(col) >= lo)
    if hi is not None:
        out = out.filter(F.col(col) <= hi)
    return out
