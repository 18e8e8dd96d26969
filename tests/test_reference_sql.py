"""Each query with a DuckDB statement returns exactly the rows of that statement."""

from __future__ import annotations

import pytest

from panelscore.plans import jobs
from panelscore.plans.reference_sql import reference_sql
from tests.support import duckdb_over, multiset_diff, rows_of_duckdb, rows_of_spark

STATEMENTS = reference_sql()
# Queries whose Spark result is compared on these columns only (the rest is free text).
COLUMNS = {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    tables = str(data_dir / folder)
    df = getattr(jobs, name)(spark, tables)
    columns = COLUMNS.get(name, df.columns)
    got = rows_of_spark(df, columns)
    want = rows_of_duckdb(duckdb_over(tables), STATEMENTS[name], columns)
    only_spark, only_sql = multiset_diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"
    assert len(got) == len(want)
