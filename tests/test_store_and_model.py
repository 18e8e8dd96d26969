"""Versioned table store, and held-out accuracy of the direction classifier."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelscore.operators.direction_model import direction_pipeline, labelled_indicators
from panelscore.sources.store import TableStore
from panelscore.sources.tables import read_table


def test_publish_replaces_whole_and_resumes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    one = spark.createDataFrame([(1, 2020), (2, 2021)], "x int, Year int")
    two = spark.createDataFrame([(3, 2022)], "x int, Year int")
    store.publish("t", one, "r1", partition_by=["Year"])
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.publish("t", two, "r2", partition_by=["Year"])
    assert [r.x for r in store.read("t").collect()] == [3]
    # Resuming run r2 reuses its finished table instead of writing again.
    back = store.publish("t", one, "r2", partition_by=["Year"])
    assert [r.x for r in back.collect()] == [3]
    # An unfinished attempt (no _SUCCESS marker) is never read.
    partial = tmp_path / "tables" / "t" / "r3-deadbeef"
    partial.mkdir()
    (partial / "part-0.parquet").write_bytes(b"not a finished file")
    assert [r.x for r in store.read("t").collect()] == [3]


def test_empty_table_round_trip(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    empty = spark.createDataFrame([], "x int, Year int")
    assert store.publish("e", empty, partition_by=["Year"]).count() == 0


def test_direction_classifier_held_out(spark, sf001):
    data = labelled_indicators(read_table(spark, sf001, "series_meta"), read_table(spark, sf001, "direction_overrides"))
    labelled = data.filter(F.col("label").isNotNull() & (F.col("label_source") == "unit_rule"))
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    model = direction_pipeline().fit(train)
    scored = model.transform(test).withColumn("hit", (F.col("prediction") == F.col("label")).cast("int"))
    acc = scored.agg(F.avg("hit")).first()[0]
    assert test.count() > 0 and acc >= 0.8


def test_long_table_layout(spark, sf0001, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from panelscore.operators.reshape import ingest_wide_panel, long_panel

    store = TableStore(spark, str(tmp_path / "tables"))
    long = long_panel(ingest_wide_panel(read_table(spark, sf0001, "panel_raw")))
    back = store.publish("long", long, partition_by=["Year"], sort_within=["Country_Code", "Indicator_Code"])
    assert back.count() == long.count()
    folder = store.current_path("long")
    years = {p.rsplit("Year=", 1)[1] for p in glob.glob(f"{folder}/Year=*")}
    assert years == {str(r.Year) for r in long.select("Year").distinct().collect()}
    for f in glob.glob(f"{folder}/Year=*/*.parquet"):
        t = pq.read_table(f, columns=["Country_Code", "Indicator_Code"]).to_pylist()
        keys = [(r["Country_Code"], r["Indicator_Code"]) for r in t]
        assert keys == sorted(keys)
