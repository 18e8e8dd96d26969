"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors of one label are put in order of a first random projection and cut into
slices of bounded size; a pair of slices is compared only where their ranges come
within the window. There each vector is the centre of a window on every further
projection, and the projections on which another vector falls into its window are
counted. Pairs with enough collisions are verified by cosine in double precision.
The count is set so that a pair just at the threshold is found with probability
RECALL. Equal vectors are compared once and counted as often as they occur.

Nulls: vectors without label, that are null, zero, or hold null or non-finite
components link with nothing. Vectors of different length never link. Repeated
rows are vectors of their own. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelscore.llm.components import Forest, components
from panelscore.llm.storage import stored
from panelscore.operators.ordinal import position_within

PROJECTIONS = 16
RECALL = 0.995
SLICE = 8192
#: Half a window, in standard deviations of the difference of a pair at the threshold; wider on the sorted projection.
WINDOW, FIRST_WINDOW = 2.0, 3.0


def directions(size: int) -> np.ndarray:
    """Random directions, the same in every task; the first one orders the vectors."""
    return np.random.default_rng(size).standard_normal((size, PROJECTIONS + 1))


def needed_collisions(recall: float = RECALL) -> int:
    """The highest count that a pair at the threshold reaches with probability recall."""
    p = math.erf(WINDOW / math.sqrt(2))
    missed, k = 0.0, 0
    while missed <= 1 - recall:
        missed += math.comb(PROJECTIONS, k) * p**k * (1 - p) ** (PROJECTIONS - k)
        k += 1
    return k - 1


def unit_rows(vectors: pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def add_first_projection(vectors: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.empty(len(batch))
            sizes = np.asarray(batch["size"])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                place[own] = unit_rows(batch["embedding"].take(pa.array(own))) @ directions(int(size))[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=[*batch.schema.names, "place"])

    return vectors.mapInArrow(run, StructType([*vectors.schema.fields, StructField("place", DoubleType())]))


def link_vectors(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector."""
    spread = math.sqrt(2 - 2 * cosine)
    least = needed_collisions()
    plain = rows.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    plain = stored(plain.withColumn("class", F.when(usable, F.xxhash64("label", "embedding"))))
    classes = plain.where("class is not null").groupBy("class").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    placed = add_first_projection(classes.withColumn("size", F.size("embedding")))
    placed = position_within(placed, ["label", "size"], [F.col("place"), F.col("class")], size_col=None)
    placed = stored(placed.withColumn("slice", F.floor((F.col("position") - 1) / SLICE).cast("int")))
    ranges = placed.groupBy("label", "size", "slice").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    first, second = ranges.alias("x"), ranges.alias("y")
    near = (F.col("x.label") == F.col("y.label")) & (F.col("x.size") == F.col("y.size")) & (F.col("x.slice") <= F.col("y.slice"))
    pairs = first.join(second, near & (F.col("y.low") - F.col("x.high") <= FIRST_WINDOW * spread))
    pairs = pairs.select("x.label", "x.size", F.col("x.slice").alias("left"), F.col("y.slice").alias("right"))
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("left", "right"))).alias("slice"))
    members = placed.join(sides, ["label", "size", "slice"]).select("label", "size", "left", "right", "slice", "id", "class", "copies", "place", "embedding")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("place", "ascending"), ("class", "ascending")])
        left, right = table["left"][0].as_py(), table["right"][0].as_py()
        unit = unit_rows(table["embedding"].combine_chunks())
        place, copies, part = np.asarray(table["place"]), np.asarray(table["copies"]), np.asarray(table["slice"])
        others = (unit @ directions(unit.shape[1])[:, 1:]).astype(np.float32)
        links, forest = np.zeros(len(unit), np.int64), Forest(len(unit))
        queries = np.flatnonzero(part == left)
        for a in range(0, len(queries), 256):
            own = queries[a : a + 256]
            lo, hi = np.searchsorted(place, [place[own[0]] - FIRST_WINDOW * spread, place[own[-1]] + FIRST_WINDOW * spread])
            hits = np.zeros((len(own), hi - lo), np.uint8)
            for k in range(PROJECTIONS):
                hits += np.abs(others[own, k, None] - others[None, lo:hi, k]) <= WINDOW * spread
            x, y = np.nonzero(hits >= least)
            x, y = own[x], y + lo
            fits = (part[y] == right) & (y > x if left == right else True)
            x, y = x[fits], y[fits]
            for b in range(0, len(x), 100_000):
                i, j = x[b : b + 100_000], y[b : b + 100_000]
                same = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                i, j = i[same], j[same]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                forest.join(i, j)
        found = np.flatnonzero(links)
        ids = np.asarray(table["id"])
        return pa.table({"class": table["class"].take(pa.array(found)), "id": ids[found], "links": links[found], "root": ids[forest.roots()[found]]})

    linked = stored(members.groupBy("label", "size", "left", "right").applyInArrow(compare, "class long, id long, links long, root long"))
    groups = components(linked.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "first")
    totals = linked.groupBy("class").agg(F.sum("links").alias("links"))
    found = plain.select("vec_id", "class").join(placed.select("class", F.col("id").alias("first"), "copies"), "class", "left")
    found = found.join(totals, "class", "left").join(groups, "first", "left")
    component = F.coalesce("component", "first", "vec_id")
    return found.select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
