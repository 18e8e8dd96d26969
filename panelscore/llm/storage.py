"""Cutting lineage through the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from panelscore.sources.store import work_root, write_and_free

#: Most bytes of one Arrow batch sent to a Python worker, so that long texts stay within its memory.
ARROW_BATCH_BYTES = 4 << 20


def stored(df: DataFrame) -> DataFrame:
    """df computed once and kept in the session's checkpoint folder; a lost executor costs no recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint()


def small_batches(df: DataFrame) -> DataFrame:
    """df, after lowering the session's bound on the bytes of an Arrow batch, as whole texts can be long."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return df


def written(df: DataFrame) -> DataFrame:
    """As stored, but as a compressed table in the shared folder, for many narrow rows."""
    path = work_root(df.sparkSession, f"table-{uuid.uuid4().hex}")
    write_and_free(df.write, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
