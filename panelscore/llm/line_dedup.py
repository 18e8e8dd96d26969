"""Line deduplication: lines that many documents share stay in one of them only.

A line's key is the line without white space at its ends, A-Z in lower case. Keys of
at least MIN_CHARS characters that occur in at least MIN_DOCS documents are dropped
everywhere but in the document with the largest doc_id.

Only 64-bit hashes of the keys are shuffled, with document and line number. They are
range-partitioned and sorted by key, then by falling doc_id: the first document of a
key keeps its lines and the stream names the rest. The ranges also cut at documents,
so that a line found everywhere spreads over many tasks. The result is a compressed
bitmap of kept lines for each document that loses some; texts are read again only to
apply it.

Nulls: a null text is one empty line; a null doc_id counts as the lowest number. Rows
with equal doc_id are one document, each with its own result. Lines repeated within
the document that keeps them all stay. Texts may be of any length. Extra columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.storage import small_batches, written
from panelscore.llm.text_arrays import LOWER_VALUES, Block, blocks, mix, prefix_hashes, span_hashes

MIN_CHARS = 40
MIN_DOCS = 5
NO_ID = -(1 << 63)


def numbered(docs: DataFrame) -> DataFrame:
    """doc_id and text with id, which is never null, and version, which tells rows of equal doc_id but different text apart."""
    return small_batches(docs).select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.hash("text").alias("version"), "text")


def long_lines(block: Block, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key hash, text and line number of every line whose key has at least min_chars characters."""
    starts, ends, _ = block.words()
    line_starts, line_ends, first = block.lines()
    text = np.repeat(np.arange(len(block)), np.diff(first))
    w0, w1 = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = w1 > w0
    text, line_starts, a, b = text[full], line_starts[full], starts[w0[full]], ends[w1[full] - 1]
    chars = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    long = chars[b] - chars[a] >= min_chars
    text, line_starts, a, b = text[long], line_starts[long], a[long], b[long]
    feeds = np.append(0, np.cumsum(block.data == 10))
    return mix(span_hashes(prefix_hashes(block.data, LOWER_VALUES), a, b)).view(np.int64), text, feeds[line_starts] - feeds[block.bounds[text]]


def line_keys(rows: DataFrame, min_chars: int) -> DataFrame:
    """key, id, version and line of every line that is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                key, text, line = long_lines(block, min_chars)
                own = batch.select(["id", "version"]).take(pa.array(text + block.first_row))
                yield pa.RecordBatch.from_arrays([pa.array(key), *own.columns, pa.array(line, pa.int32())], names=["key", "id", "version", "line"])

    return rows.mapInArrow(run, "key long, id long, version int, line int")


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """id, version and line of every line to drop."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            key, doc = np.asarray(batch["key"]), np.asarray(batch["id"])
            new = np.append(True, key[1:] != key[:-1])
            starts, where = np.flatnonzero(new), np.cumsum(new) - 1
            docs = np.add.reduceat(new | np.append(True, doc[1:] != doc[:-1]), starts, dtype=np.int64)
            # The first and last key of a batch may go on next door: all their lines are passed on.
            edge = (where == 0) | (where == where[-1])
            drop = (docs[where] >= min_docs) & (doc != doc[starts][where])
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "version", "line"]).columns, pa.array(key, mask=~edge)], names=["id", "version", "line", "edge"]).filter(pa.array(edge | drop))

    order = ["key", F.desc("id")]
    named = written(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "id long, version int, line int, edge long"))
    # Written, so that its size is known before the join: few keys meet the many lines of a frequent one where these lie.
    edges = written(named.where("edge is not null").groupBy("edge").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("top")).where(F.col("docs") >= min_docs))
    spread = named.join(edges, "edge").where("id != top")
    return named.where("edge is null").unionByName(spread.select(*named.columns)).select("id", "version", "line")


def keep_maps(rows: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """id, version, n_dropped and keep, the compressed bitmap of kept lines, of each document that loses any; lines behind its end stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for lines in batch["lines"]:
                dropped = np.asarray(lines.values)
                keep = np.ones(dropped.max() // 8 * 8 + 8, bool)
                keep[dropped] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "version", "n_dropped"]).columns, pa.array(maps, pa.binary())], names=["id", "version", "n_dropped", "keep"])

    dropped = repeated_lines(written(line_keys(rows, min_chars)), min_docs)
    listed = dropped.groupBy("id", "version").agg(F.collect_set("line").alias("lines")).withColumn("n_dropped", F.size("lines").cast("long"))
    return listed.mapInArrow(run, "id long, version int, n_dropped long, keep binary")


def kept_text(text: str, keep: bytes) -> str:
    """The text without the lines that the bitmap leaves out."""
    flags = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    lines = text.split("\n")
    return "\n".join([line for line, stays in zip(lines, flags, strict=False) if stays] + lines[len(flags) :])


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """doc_id, n_lines, n_dropped and the remaining text of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch["text"], "")
            keep = batch["keep"].to_pylist()
            left = [t.as_py() if k is None else kept_text(t.as_py(), k) for t, k in zip(text, keep, strict=True)] if any(keep) else text
            columns = [batch["doc_id"], pa.array(pc.add(pc.count_substring(text, "\n"), 1), pa.int64()), pc.fill_null(batch["n_dropped"], 0), pa.array(left, text.type)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_lines", "n_dropped", "text"])

    rows = numbered(docs)
    found = rows.join(keep_maps(rows, min_chars, min_docs), ["id", "version"], "left")
    return found.select("doc_id", "text", "n_dropped", "keep").mapInArrow(run, "doc_id long, n_lines long, n_dropped long, text string")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text that remains."""
    found = drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
