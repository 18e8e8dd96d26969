"""Exact 1-based position of each row within its group, without one task per group.

`row_number().over(Window.partitionBy(g).orderBy(...))` sends a whole group to
one task. When a group is a whole year of entities, that task grows with the
data. Here rows are range-partitioned on (group, order) instead, so every task
holds a contiguous slice of the global order; each slice numbers its rows
locally, and a small table of per-slice counts (at most one row per slice and
group) turns local numbers into positions. Only that small table is windowed.

The numbered rows are checkpointed to the session's checkpoint folder, so the
numbers cannot change if a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.operators.dims import small_dimension
from panelscore.sources.store import work_root

LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def position_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out: str = "position",
    size_col: str | None = "group_size",
    num_partitions: int | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """Add `out`, the 1-based position of each row in its group under `order`.

    `order` must be a total order within each group (end it with a key), so the
    positions are deterministic. With size_col, also add the group's row count.
    """
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    if checkpoint:
        # Fix the input once, so the range sample and the numbering read the
        # same stored rows instead of recomputing the input twice.
        work_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    # Without a number given, Spark chooses it as for any shuffle, so that slices do not grow with the table.
    ordered = df.repartitionByRange(*([num_partitions] if num_partitions else []), *keys).sortWithinPartitions(*keys)
    numbered = ordered.withColumn("_slice", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(LOCAL_BITS))
    )
    if checkpoint:
        work_root(df.sparkSession)
        numbered = numbered.checkpoint(eager=True)
    slices = numbered.groupBy("_slice", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size_col:
        slices = slices.withColumn(size_col, F.sum("_n").over(whole))
    # At most (slices + groups) rows: contiguous ranges give each slice few groups.
    joined = numbered.join(small_dimension(slices), ["_slice", *group_cols], "inner")
    pos = (F.col("_before") + F.col("_local") - F.col("_first") + 1).alias(out)
    extra = [F.col(size_col)] if size_col else []
    return joined.select(*df.columns, pos, *extra)


def ntile_from_position(position, size, n: int) -> Column:
    """NTILE(n) bucket from a 1-based position in a group of `size` rows.

    Buckets differ in size by at most one and the larger ones come first, as
    SQL's NTILE does.
    """
    pos = F.col(position) if isinstance(position, str) else position
    size = F.col(size) if isinstance(size, str) else size
    q = (size / n).cast("long")
    r = size - q * n
    big = r * (q + 1)
    head = ((pos - 1) / (q + 1)).cast("long") + 1
    tail = r + ((pos - big - 1) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(pos <= big, head).otherwise(tail).cast("int")
