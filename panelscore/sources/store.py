"""Versioned table folders: whole-table replacement that readers never see half done.

Each publish writes a brand-new attempt folder <root>/<table>/<run_id>-<attempt>/.
Spark's file committer drops a _SUCCESS marker only once every file of the job is
in place, so a reader picks the newest attempt that has one. A job stopped midway
leaves an attempt without the marker, which readers ignore; nothing is ever
deleted or overwritten in place. Rerunning with the same run_id reuses the
attempts that already finished, so a stopped run resumes instead of starting
over. Paths go through Hadoop's FileSystem, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from panelscore.sources.tables import storing_tasks

SUCCESS = "_SUCCESS"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}"


class TableStore:
    """Tables kept as versioned folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _attempts(self, name: str) -> list[str]:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder) if s.isDirectory()]
        done = [n for n in names if self._fs.exists(self._Path(f"{self.root}/{name}/{n}/{SUCCESS}"))]
        return sorted(done)

    def folders(self, path: str) -> list[str]:
        """Names of the folders right below path."""
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path)) if s.isDirectory()]

    def current_path(self, name: str, run_id: str | None = None) -> str | None:
        """Folder of the newest finished attempt, optionally of one run."""
        done = self._attempts(name)
        if run_id is not None:
            done = [n for n in done if n.startswith(f"{run_id}-")]
        return f"{self.root}/{name}/{done[-1]}" if done else None

    def read_all(self, name: str, schema) -> DataFrame:
        """Union of every run's finished attempt (one per run id): an append-only table."""
        latest: dict[str, str] = {}
        for attempt in self._attempts(name):
            latest[attempt.rsplit("-", 1)[0]] = attempt
        paths = [f"{self.root}/{name}/{a}" for a in sorted(latest.values())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no finished version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def ensure(self, name: str, build, run_id: str, **layout) -> DataFrame:
        """The run's finished version of table name, building and publishing it only if missing.

        build is a function returning the DataFrame; it is not called when the
        run already finished this table, so a resumed run skips the work
        (including any eager steps build would run).
        """
        done = self.current_path(name, run_id)
        if done is not None:
            return self.spark.read.parquet(done)
        return self.publish(name, build(), run_id, **layout)

    def publish(
        self,
        name: str,
        df: DataFrame,
        run_id: str | None = None,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        dealt: bool = False,
    ) -> DataFrame:
        """Write df as a new version of table name and return the version read back.

        With a run_id whose version already finished, nothing is recomputed.
        partition_by makes one subfolder per value; cluster_by groups each
        key's rows into few files; sort_within orders rows inside each file. With
        dealt the rows already lie with the right tasks, so each task only sorts its own;
        where many small tasks made them, one task takes the rows of several.
        """
        run_id = run_id or new_run_id()
        done = self.current_path(name, run_id)
        if done is not None:
            return self._read_back(done, df, partition_by)
        path = f"{self.root}/{name}/{run_id}-{uuid.uuid4().hex[:8]}"
        out = df
        sort_keys = [*partition_by, *cluster_by, *[c for c in sort_within if c not in cluster_by]]
        if dealt:
            out = out.coalesce(storing_tasks(self.spark)).sortWithinPartitions(*sort_keys)
        elif partition_by:
            # Partition values (years) are few: range partitioning balances tasks by
            # sampling and gives each task a contiguous key range, so each file holds
            # few partition values. The hash of the row splits a hot value over
            # several tasks even where no sort key does.
            n = int(self.spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", self.spark.conf.get("spark.sql.shuffle.partitions")))
            out = out.repartitionByRange(n, *sort_keys, F.xxhash64(*df.columns)).sortWithinPartitions(*sort_keys)
        elif cluster_by:
            # Clustering keys (entity, year) are many and each holds few rows:
            # hashing spreads them evenly without a sampling pass.
            out = out.repartition(*cluster_by).sortWithinPartitions(*sort_keys)
        elif sort_within:
            out = out.sortWithinPartitions(*sort_keys)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        write_and_free(writer, path)
        return self._read_back(path, df, partition_by)

    def publish_parts(self, name: str, df: DataFrame, part: Column, sort_within: Sequence[str] = ()) -> dict[str, str]:
        """Write df with one folder for each value of part; the folder of every value that has rows."""
        run = new_run_id()
        self.publish(name, df.withColumn("part", part), run, partition_by=["part"], sort_within=sort_within)
        path = self.current_path(name, run)
        return {folder.removeprefix("part="): f"{path}/{folder}" for folder in self.folders(path)}

    def _read_back(self, path: str, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        read = self.spark.read.schema(df.schema)
        if partition_by:
            read = read.option("basePath", path)
        return read.parquet(path).select(*df.columns)


def work_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint location.

    On a cluster spark.checkpoint.dir names a folder every executor can reach,
    and a cluster session without it is refused. Only a local session without
    it gets a fresh local folder, registered as the checkpoint location.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelscore-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts])


def write_and_free(writer: DataFrameWriter, path: str) -> None:
    """Write a table and free the disk that its shuffles took, which Spark otherwise keeps for later uses of the same DataFrame."""
    conf = writer._spark.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        writer.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)


def written(df: DataFrame) -> DataFrame:
    """df, written once to a new table in the shared work folder and read back, so that several uses share one computation."""
    path = work_root(df.sparkSession, "written", uuid.uuid4().hex)
    write_and_free(df.write, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A name for the present state of the files under paths: any file added, removed or rewritten changes it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("state")).first()
    return f"{state.n:x}_{(state.state or 0) % (1 << 64):016x}"
