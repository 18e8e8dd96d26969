"""Quality rules: per-document rules and lines that too many documents of a host repeat.

Rules on the document alone fail texts with too few words or too many repeated
three-word windows. Then lines are compared across documents: normalised (A-Z in
lower case, digits alike, trimmed), hashed and counted by distinct documents of
their host, here the source. Lines in more documents than the limit are
boilerplate; a document that loses more than half of its words is rejected.

Nulls: a null text has no words and fails; null is a host of its own. Repeated
rows count as documents of their own and get the same result. Extra columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.storage import small_batches
from panelscore.llm.text_arrays import IS_SPACE, LOWER_VALUES, Block, blocks, mix, prefix_hashes, shingle_hashes, span_hashes

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
#: A line is boilerplate in more than this share of a host's documents, and in more than this many.
LINE_SHARE, LINE_DOCS = 0.01, 20
MAX_REMOVED_PCT = 50

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_VALUES = LOWER_VALUES.copy()
LINE_VALUES[48:58] = LINE_VALUES[48]
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ROWS = "doc_id long, source string, digest long, " + ", ".join(f"{c} long" for c in COUNTS) + ", lines array<long>, line_words array<int>"


def repeated_words(words: np.ndarray) -> int:
    """Words covered by three-word windows that occur at least twice, the first occurrence included."""
    windows = shingle_hashes(words, 3)
    if len(windows) < 2:
        return 0
    _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[where] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def block_rows(block: Block) -> list[np.ndarray | list]:
    """The base counts of each text, its digest, and its distinct normalised lines with their words."""
    data, bounds = block.data, block.bounds
    exact, folded = prefix_hashes(data), prefix_hashes(data, LINE_VALUES)
    starts, ends, first = block.words()
    hashes = mix(span_hashes(exact, starts, ends))
    letters = ~IS_SPACE[data] & ((data & 0xC0) != 0x80)
    line_starts, line_ends, line_first = block.lines()
    w0, w1 = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = w1 > w0
    raw = mix(span_hashes(exact, line_starts, line_ends))
    norm = np.zeros(len(raw), np.uint64)
    norm[full] = mix(span_hashes(folded, starts[w0[full]], ends[w1[full] - 1]))
    dup, repeat, lines, line_words = [], [], [], []
    for i in range(len(block)):
        a, b = line_first[i], line_first[i + 1]
        keep = full[a:b]
        own = raw[a:b][keep]
        dup.append(len(own) - len(np.unique(own)))
        keys, where = np.unique(norm[a:b][keep], return_inverse=True)
        lines.append(keys.view(np.int64))
        line_words.append(np.bincount(where, (w1 - w0)[a:b][keep], len(keys)).astype(np.int32))
        repeat.append(repeated_words(hashes[first[i] : first[i + 1]]))
    digest = mix(span_hashes(exact, bounds[:-1], bounds[1:]) + np.diff(bounds).astype(np.uint64))
    return [digest.view(np.int64), np.diff(first), block.sums(letters), block.sums(IS_SYMBOL[data]), dup, repeat, lines, line_words]


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts) if parts else [], kind))


def document_rows(docs: DataFrame) -> DataFrame:
    """One row per document: digest of its text, base counts and its lines' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in ROWS.split(", ")]
        for batch in batches:
            for block in blocks(batch["text"]):
                own = batch.slice(block.first_row, len(block))
                *plain, lines, line_words = block_rows(block)
                columns = [pa.array(x, pa.int64()) for x in plain]
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["source"], *columns, list_array(lines, pa.int64()), list_array(line_words, pa.int32())], names=names
                )

    return small_batches(docs).select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(run, ROWS)


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, the base counts, base_failed, n_removed_words and kept for every document."""
    rows = document_rows(docs)
    host = F.xxhash64("source")
    hosts = docs.groupBy(host.alias("host")).agg(F.count("*").alias("docs"))
    lines = rows.select(host.alias("host"), F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    common = lines.where(F.col("n") > LINE_DOCS).join(hosts, "host").where(F.col("n") > LINE_SHARE * F.col("docs")).select("host", "line", F.lit(True).alias("common"))

    # Each document is one row that carries its counts and one row for each of its lines, so that one grouping brings all together.
    own = F.array(F.struct(F.xxhash64("doc_id", "digest").alias("line"), F.lit(0).alias("words"), F.lit(1).alias("rows")))
    each = F.transform(F.arrays_zip("lines", "line_words"), lambda x: F.struct(x["lines"].alias("line"), x["line_words"].alias("words"), F.lit(0).alias("rows")))
    spread = rows.select("doc_id", "digest", host.alias("host"), *COUNTS, F.explode(F.concat(own, each)).alias("at")).select("*", "at.*")
    counts = [F.max(F.when(F.col("rows") == 1, F.col(c))).alias(c) for c in COUNTS]
    found = spread.join(common, ["host", "line"], "left").groupBy("doc_id", "digest", "host").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("common"), F.col("words")).otherwise(0)).alias("removed"), *counts
    )
    removed = (F.col("removed") / F.col("rows")).cast("long")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    judged = found.select("doc_id", *COUNTS, failed.alias("base_failed"), removed.alias("n_removed_words"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return judged.drop("col").withColumn("kept", ~F.col("base_failed") & (100 * F.col("n_removed_words") <= MAX_REMOVED_PCT * F.col("n_words")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict for every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
