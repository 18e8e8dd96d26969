"""How stored tables are laid out, and that each run of the scoring job replaces them."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelscore.functions.numeric import trunc_div
from panelscore.sources.store import TableStore
from panelscore.sources.tables import storing_tasks


def test_a_hot_year_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(40_000).select(F.col("id").alias("entity"), F.when(F.col("id") < 100, 2001).otherwise(2000).alias("Year"))
    stored = TableStore(spark, str(tmp_path)).publish("long", rows, partition_by=["Year"])
    assert stored.filter("Year = 2000").select(F.input_file_name()).distinct().count() > 2
    assert stored.count() == 40_000 and stored.filter("Year = 2001").count() == 100


def test_a_panel_stored_by_year_has_few_files_however_many_tasks_made_its_rows(spark, tmp_path):
    """Otherwise files, and the tasks that read them, grow with the square of the panel."""
    rows = spark.range(0, 6000, 1, 60).select(F.col("id").alias("entity"), (F.col("id") % 5 + 2000).alias("Year"))
    stored = TableStore(spark, str(tmp_path)).publish("long", rows, partition_by=["Year"], sort_within=["entity"], dealt=True)
    assert len(stored.inputFiles()) <= 5 * storing_tasks(spark) < 5 * 60
    assert stored.count() == 6000 and stored.exceptAll(rows).count() == 0


def test_integer_division_is_exact_beyond_double_precision(spark):
    row = spark.range(1).select(trunc_div(F.lit(2**60 + 7), F.lit(1)).alias("a"), trunc_div(F.lit(-7), F.lit(2)).alias("b"), trunc_div(F.lit(1), F.lit(0)).alias("c")).first()
    assert tuple(row) == (2**60 + 7, -3, None)


def test_a_larger_number_of_shuffle_partitions_holds_for_stored_tables(spark, tmp_path):
    """It grows with the panel, so that no task has more to sort."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "40")
    try:
        rows = spark.range(4000).selectExpr("id as entity", "2000 as Year")
        stored = TableStore(spark, str(tmp_path)).publish("wide_year", rows, partition_by=["Year"], sort_within=["entity"])
        assert len(stored.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions")) and stored.count() == 4000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
