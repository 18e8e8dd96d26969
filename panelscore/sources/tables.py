"""Readers for the panel's input tables, with declared schemas (no inference).

Inputs arrive either as Parquet (one folder or file per table) or as the CSV
exports the tables come from: a wide file with 70 positional text columns whose
header line is a data row, and metadata files with a header and quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

WIDE_COLUMNS = 70

PANEL_RAW_SCHEMA = T.StructType(
    [T.StructField(f"column{k}", T.StringType(), True) for k in range(1, WIDE_COLUMNS + 1)]
)

SERIES_META_SCHEMA = T.StructType(
    [
        T.StructField("Series_Code", T.StringType(), True),
        T.StructField("Topic", T.StringType(), True),
        T.StructField("Indicator_Name", T.StringType(), True),
        T.StructField("Unit_of_measure", T.StringType(), True),
        T.StructField("Periodicity", T.StringType(), True),
        T.StructField("Aggregation_method", T.StringType(), True),
        T.StructField("Long_definition", T.StringType(), True),
        T.StructField("Source", T.StringType(), True),
    ]
)

OVERRIDES_SCHEMA = T.StructType(
    [
        T.StructField("Indicator_Code", T.StringType(), True),
        T.StructField("New_Directionality", T.StringType(), True),
        T.StructField("New_Rationale", T.StringType(), True),
    ]
)

SERIES_NOTES_SCHEMA = T.StructType(
    [
        T.StructField("SeriesCode", T.StringType(), True),
        T.StructField("Year", T.StringType(), True),
        T.StructField("DESCRIPTION", T.StringType(), True),
    ]
)

REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("Country_Code", T.StringType(), True),
        T.StructField("Indicator_Code", T.StringType(), True),
        T.StructField("Year", T.IntegerType(), True),
        T.StructField("Value", T.StringType(), True),
        T.StructField("released_at", T.TimestampType(), True),
        T.StructField("release_id", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

ENTITY_META_SCHEMA = T.StructType(
    [
        T.StructField("Country_Code", T.StringType(), True),
        T.StructField("Entity_Type", T.StringType(), True),
        T.StructField("Region", T.StringType(), True),
        T.StructField("Income_Group", T.StringType(), True),
    ]
)

#: Declared types of the stored result tables, by table.
STORED_SCHEMAS = {
    "lookup": "Indicator_Code string, ESG_Category string",
    "direction": "Indicator_Code string, Unit string, Directionality string, Rationale string",
    "coverage": "Indicator_Code string, Total_Records bigint, Non_Null_Records bigint, Coverage_Pct decimal(5,2), Meets_Threshold boolean",
    "normalized": "Indicator_Code string, Country_Name string, Country_Code string, Year int, Value decimal(18,6), ESG_Category string, "
    "Min_Value decimal(18,6), Max_Value decimal(18,6), Directionality string, Normalized_Score decimal(5,2)",
    "scores": "Country_Name string, Country_Code string, Year int, E_Score decimal(5,2), S_Score decimal(5,2), G_Score decimal(5,2), "
    "ESG_Score decimal(5,2), ESG_Tier string, E_Indicator_Count bigint, S_Indicator_Count bigint, G_Indicator_Count bigint",
}

SCHEMAS = {
    "entity_meta": ENTITY_META_SCHEMA,
    "panel_raw": PANEL_RAW_SCHEMA,
    "series_meta": SERIES_META_SCHEMA,
    "direction_overrides": OVERRIDES_SCHEMA,
    "series_notes": SERIES_NOTES_SCHEMA,
    "panel_revisions": REVISIONS_SCHEMA,
}


#: Most bytes of files that one task reads. A wide row becomes up to 66 long rows, which grouping holds in memory.
SCAN_BYTES = 16 << 20
#: What opening a file counts as. A stored year has a small file from every task that wrote it; one task reads many of them.
OPEN_BYTES = 64 << 10
#: Bytes that a task takes from a shuffle, and tasks that share out what one task has read. Long rows are ten times larger in memory than in a shuffle.
SHUFFLE_BYTES, TASKS_PER_SCAN = 4 << 20, 8
#: Tasks among which the rows of one scan task's share are dealt, and most tasks for all. To more than 200, Spark holds the rows in memory while it deals them.
TASKS_PER_DEAL, MOST_DEALT = 4, 200


def small_tasks(panel: DataFrame) -> int:
    """Set the session so that a task's share of the panel stays the same however large the panel is.

    Files are read in parts of SCAN_BYTES, small ones together. Shuffles begin with a number of partitions that
    grows with the panel, and small ones are joined up to SHUFFLE_BYTES. Returns the number of tasks that read the panel.
    """
    conf = panel.sparkSession.conf
    conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))
    conf.set("spark.sql.files.openCostInBytes", str(OPEN_BYTES))
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLE_BYTES))
    scans = panel.rdd.getNumPartitions()
    conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(max(int(conf.get("spark.sql.shuffle.partitions")), TASKS_PER_SCAN * scans)))
    return scans


def storing_tasks(spark: SparkSession) -> int:
    """Tasks that store a long panel by year: as many as read the wide one, since each writes a file for every year."""
    parts = int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", spark.conf.get("spark.sql.shuffle.partitions")))
    return max(spark.sparkContext.defaultParallelism, parts // TASKS_PER_SCAN)


def table_path(base: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with a declared schema, so no file footer is inferred on the driver."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the panel's input tables from a folder holding <name>.parquet."""
    return read_parquet(spark, table_path(base, name), SCHEMAS[name])


#: Never found in the files. With it, Spark tells an empty field from an empty text in quotes.
NO_TEXT = "\0"


def _csv(spark: SparkSession, schema: T.StructType, header: bool, multi_line: bool) -> DataFrameReader:
    """Quoted fields with doubled inner quotes; an empty field is NULL, an empty quoted one is empty text.

    Each line is one row, so large files are read in parallel. Only where texts hold line
    breaks is multi_line needed; every file is then read by one task.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NO_TEXT)
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
    )


def read_wide_csv(spark: SparkSession, path: str, n_cols: int = WIDE_COLUMNS, multi_line: bool = False) -> DataFrame:
    """The wide export as positional text columns column1..columnN, header kept as a data row."""
    schema = T.StructType([T.StructField(f"column{k}", T.StringType(), True) for k in range(1, n_cols + 1)])
    return _csv(spark, schema, False, multi_line).csv(path)


def read_metadata_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """A metadata export (series table or series notes): header line, quoted fields, UTF-8."""
    return _csv(spark, schema, True, multi_line).csv(path)
