"""CSV exports read back as the tables the job expects (files written by the test)."""

from __future__ import annotations

import csv
import time
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.operators.keys import conform_schema
from panelscore.plans.pipeline import PanelInputs, ScoringPlan
from panelscore.sources.store import FREE_SHUFFLES, written
from panelscore.sources.tables import SERIES_NOTES_SCHEMA, read_metadata_csv, read_wide_csv
from tests.builders import GOLDEN_OBS, golden_inputs, panel_raw


def test_wide_csv_to_scores(spark, tmp_path):
    rows = [list(r) for r in panel_raw(spark, GOLDEN_OBS).collect()]
    path = tmp_path / "wide.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(rows)
    raw = read_wide_csv(spark, str(path))
    assert raw.count() == len(rows) and len(raw.columns) == 70
    inputs = golden_inputs(spark)
    plan = ScoringPlan(PanelInputs(raw, inputs.series_meta, inputs.direction_overrides))
    got = {(r.Country_Code, r.Year): r.ESG_Score for r in plan.scores.collect()}
    assert got[("AAA", 2025)] == Decimal("91.67") and got[("AAA", 2010)] == Decimal("-4.17")


def test_series_notes_csv_with_bom_and_quotes(spark, tmp_path):
    # Made-up footnotes with quotes, commas and accented letters.
    path = tmp_path / "notes.csv"
    text = 'SeriesCode,Year,DESCRIPTION\n"AB.C","YR2016","Series ""X"", revised; Café, Ürün"\n"AB.D","YR1990","plain"\n'
    path.write_bytes(b"\xef\xbb\xbf" + text.encode("utf-8"))
    notes = read_metadata_csv(spark, str(path), SERIES_NOTES_SCHEMA)
    got = sorted(map(tuple, notes.collect()))
    assert got == [("AB.C", "YR2016", 'Series "X", revised; Café, Ürün'), ("AB.D", "YR1990", "plain")]


def test_conform_schema(spark):
    df = spark.createDataFrame([("abc", "12.5")], "name string, v string")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("v", T.DecimalType(5, 2))])
    assert conform_schema(df, schema, {"name": 3}).first().v == Decimal("12.50")
    with pytest.raises(Exception, match="longer than 2"):
        conform_schema(df, schema, {"name": 2}).collect()
    big = spark.createDataFrame([("a", "123456.7")], "name string, v string")
    with pytest.raises(Exception):
        conform_schema(big, schema).collect()


def test_exported_lines_keep_their_texts(spark, tmp_path):
    """Two made-up files, the first with a byte-order mark: quotes, commas, backslashes, blanks, NULL and empty text."""
    (tmp_path / "a.csv").write_bytes('﻿"Country ""Name""",A\\,,""\r\n'.encode())
    (tmp_path / "b.csv").write_text(' Åland ,"x, y",1e3,.. \n', encoding="utf-8")
    rows = {tuple(r) for r in read_wide_csv(spark, str(tmp_path), n_cols=4).collect()}
    assert rows == {('Country "Name"', "A\\", None, ""), (" Åland ", "x, y", "1e3", ".. ")}


def test_written_tables_leave_no_shuffle_files(spark):
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    files = lambda: sum(len(list(Path(folder).rglob("shuffle_*.data"))) for folder in folders)
    before = files()
    rows = written(spark.range(100_000).repartition(4).groupBy(F.col("id") % 1000).count())
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before and rows.count() == 1000
    assert spark.conf.get(FREE_SHUFFLES) == "false"
