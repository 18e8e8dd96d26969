"""Fill-in-middle transformation: texts cut at two ranks, with the middle moved to the end.

A text is a row of units: a word with the white space before it, or white space that
ends the text. Two hashes of the row's key choose the ranks to cut at. An indexable
skip list over the units leads to them: each lane spans FAN nodes of the lane below,
and every node holds how many units and how many characters it skips. Walking down
from the top lane adds up these widths until the rank is reached, which gives the cut
in characters, exact for any text.

Forms: psm is prefix, suffix, middle; spm is suffix, prefix, middle; plain is the text
as it is. Texts that hold a mark of their own stay plain, so restored() gives every
text back exactly.

Nulls: a null or empty text is plain and empty; a null doc_id hashes as empty text.
Repeated rows are cut alike. Texts may be of any length. Extra columns are ignored. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.storage import small_batches
from panelscore.llm.text_arrays import Block, blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Percent of texts that are cut, and of those the percent that begin with their suffix.
CUT_PCT, SPM_PCT = 50, 80
FAN = 16
ROWS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """Nodes with the units and characters that each skips, in lanes that get sparser by FAN."""

    def __init__(self, units: np.ndarray, chars: np.ndarray):
        self.lanes = [(units, chars)]
        while len(units) > FAN:
            at = np.arange(0, len(units), FAN)
            units, chars = np.add.reduceat(units, at), np.add.reduceat(chars, at)
            self.lanes.append((units, chars))

    def reach(self, ranks: np.ndarray) -> np.ndarray:
        """Characters before the unit of each rank."""
        node, passed, skipped = np.zeros((3, len(ranks)), np.int64)
        for units, chars in reversed(self.lanes):
            node *= FAN
            going = np.arange(len(ranks))
            while len(going := going[node[going] < len(units)]):
                going = going[passed[going] + units[node[going]] <= ranks[going]]
                passed[going] += units[node[going]]
                skipped[going] += chars[node[going]]
                node[going] += 1
        return skipped


def unit_chars(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Characters of every unit of the block, and how many units each text has."""
    _, ends, first = block.words()
    last = np.append(-1, ends)[first[1:]]
    filled = np.diff(block.bounds) > 0
    tail = filled & ((np.diff(first) == 0) | (last < block.bounds[1:]))
    ends = np.sort(np.append(ends, block.bounds[1:][tail]))
    chars = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    return np.diff(chars[np.append(0, ends)]), np.diff(first) + tail


def cut_points(block: Block, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its first and second cut."""
    chars, n = unit_chars(block)
    begin = np.cumsum(n) - n
    cuts = np.sort(draws % (n + 1), axis=0)
    index = SkipList(np.ones(len(chars), np.int64), chars)
    start, one, two = index.reach(np.concatenate([begin, begin + cuts[0], begin + cuts[1]])).reshape(3, -1)
    return n, one - start, two - start


def fill_in_middle(docs: DataFrame, cut_pct: int = CUT_PCT, spm_pct: int = SPM_PCT, seed: int = SEED) -> DataFrame:
    """doc_id, number of units, form, characters of prefix and middle, and the output text of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in ROWS.split(", ")]
        for batch in batches:
            draws = np.stack([np.asarray(batch[f"h{k}"]) for k in range(1, 5)])
            for block in blocks(batch["text"]):
                rows = slice(block.first_row, block.first_row + len(block))
                n, one, two = cut_points(block, draws[:2, rows])
                forms = np.where(draws[2, rows] % 100 >= cut_pct, "plain", np.where(draws[3, rows] % 100 < spm_pct, "spm", "psm")).tolist()
                outputs = [x.as_py() or "" for x in batch["text"].slice(block.first_row, len(block))]
                for i, (text, a, b) in enumerate(zip(outputs, one.tolist(), two.tolist(), strict=True)):
                    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text:
                        forms[i] = "plain"
                    elif forms[i] == "psm":
                        outputs[i] = "".join((PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]))
                    elif forms[i] == "spm":
                        outputs[i] = "".join((SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]))
                plain = np.array([f == "plain" for f in forms])
                columns = [batch["doc_id"].slice(block.first_row, len(block)), pa.array(n), pa.array(forms), pa.array(one, mask=plain), pa.array(two - one, mask=plain), pa.array(outputs, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    return small_batches(docs).select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(run, ROWS)


def restored(output: str, form: str) -> Column:
    """The original text, from the columns that hold an output and its form."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2])).when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
