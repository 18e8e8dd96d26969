"""Language-model scores by context-tree weighting.

The next byte of a text is coded as eight binary decisions. For each decision a
context tree holds, for every context of zero to DEPTH preceding bytes, how often
the decision went either way. Krichevsky-Trofimov estimates of all depths are
mixed with weights that follow from how well each depth codes the training texts.
The log probability of a text, its end included, is the sum over its bytes.

Spark counts the contexts and words of all training texts and weights the 255
trees in parallel, split by context. What the scoring tasks hold is bounded: they
have the frequent contexts; the others stay in a table, to which the byte strings
that may have a longer context there are joined. A unigram word score is returned
beside it; words outside the bounded table of frequent words are joined likewise.

Nulls: a null text is empty: one end token, and a score for ending at once. With
no training texts each byte counts as one in 256. Repeated rows count each and get
equal scores. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.storage import small_batches, stored, written
from panelscore.llm.text_arrays import LOWER_VALUES, Block, KeyCounter, KeyTable, blocks, mix, prefix_hashes, span_hashes

DEPTH = 5
END = 0xFF
#: Contexts that share this many nearest bytes are weighted and looked up together; all shorter ones are in every scoring task.
NEAR = 3
#: Byte strings in one part of the model, and the fewest parts.
PART_ROWS, LEAST_PARTS = 1 << 17, 128
#: Most (longer context, next byte) pairs and words that a scoring task holds; the others are joined.
MAX_ENTRIES = 1_000_000
MAX_WORDS = 500_000
END_TOKEN = 1
#: Bytes of text that are counted or scored at once.
BLOCK = 1 << 20
WORDS, GRAMS, TEXTS = 0, 1, 2
MODEL_ROWS = "key long, n long, log_p double, rest boolean"


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def byte_grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end, it and the DEPTH bytes before it in one number; and where texts begin.

    The byte is lowest, then the nearest context byte; before a text lie zeros.
    """
    n, size = len(block), np.diff(block.bounds)
    padded = np.zeros(len(block.data) + n * (DEPTH + 1), np.uint8)
    shift = np.arange(n) * (DEPTH + 1) + DEPTH
    padded[np.arange(len(block.data)) + np.repeat(shift, size)] = block.data
    ends = block.bounds[1:] + shift
    padded[ends] = END
    wide = padded.astype(np.uint64)
    gram = wide.copy()
    for k in range(1, DEPTH + 1):
        gram[k:] |= wide[:-k] << np.uint64(8 * k)
    real = np.ones(len(padded), bool)
    for k in range(DEPTH):
        real[ends - size - 1 - k] = False
    return gram[real], block.bounds[:-1] + np.arange(n)


def word_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with A-Z in lower case, and each text's first word."""
    starts, ends, first = block.words()
    return np.maximum(mix(span_hashes(prefix_hashes(block.data, LOWER_VALUES), starts, ends)), np.uint64(2)), first


def count_training(docs: DataFrame) -> DataFrame:
    """kind, key, n: counts of words (text ends included) and of byte strings of DEPTH + 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {WORDS: KeyCounter(), GRAMS: KeyCounter()}

        def emit(kind: int) -> Iterator[pa.RecordBatch]:
            keys, counts = counters[kind].take()
            for a in range(0, len(keys), 100_000):
                part = keys[a : a + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), kind, np.int32)), pa.array(part.view(np.int64)), pa.array(counts[a : a + 100_000])], names=["kind", "key", "n"]
                )

        for batch in batches:
            for block in blocks(batch["text"], BLOCK):
                words = np.append(word_keys(block)[0], np.full(len(block), END_TOKEN, np.uint64))
                for kind, keys in ((WORDS, words), (GRAMS, byte_grams(block)[0])):
                    if counters[kind].add(keys):
                        yield from emit(kind)
        for kind in counters:
            yield from emit(kind)

    return small_batches(docs).select("text").mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln gamma(x) for x > 0, by Stirling's series after moving x above 8."""
    low, shift = np.asarray(x, float), np.zeros(np.shape(x))
    while (small := low < 8).any():
        shift = shift - np.where(small, np.log(np.where(small, low, 1.0)), 0.0)
        low = np.where(small, low + 1, low)
    return shift + (low - 0.5) * np.log(low) - low + 0.5 * math.log(2 * math.pi) + 1 / (12 * low) - 1 / (360 * low**3) + 1 / (1260 * low**5)


def log_kt(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with a zeros and b ones."""
    return log_gamma(a + 0.5) + log_gamma(b + 0.5) - log_gamma(a + b + 1) - math.log(math.pi)


@dataclass
class Level:
    """The contexts of one depth in some of the trees.

    A key is the tree above 40 bits of context. stop is the weight of a context's own
    estimate against those of longer contexts, above each one's place a depth higher up.
    """

    key: np.ndarray
    counts: np.ndarray
    best: np.ndarray
    stop: np.ndarray
    above: np.ndarray | None = None

    @property
    def estimate(self) -> np.ndarray:
        return (self.counts[1] + 0.5) / (self.counts.sum(axis=0) + 1)


def weigh_levels(key: np.ndarray, counts: np.ndarray, best: np.ndarray, deepest: int, top: int) -> list[Level]:
    """Levels from top to deepest; given are the distinct contexts of the deepest, how often either bit followed and ln of how well each codes them."""
    levels = [Level(key, counts, best, np.ones(len(key)))]
    for d in range(deepest - 1, top - 1, -1):
        below = levels[0]
        key, below.above = np.unique(below.key & np.uint64((0xFF << 40) | ((1 << (8 * d)) - 1)), return_inverse=True)
        counts = np.array([np.bincount(below.above, c, len(key)) for c in below.counts])
        own = log_kt(*counts)
        best = np.logaddexp(own, np.bincount(below.above, below.best, len(key))) - math.log(2)
        levels.insert(0, Level(key, counts, best, np.exp(own - math.log(2) - best)))
    return levels


def mix_levels(levels: list[Level], sofar: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level, the mixed probability of a one, and what shorter contexts add to it and leave over.

    sofar and left are the latter two for the first level.
    """
    for i, level in enumerate(levels):
        if i:
            upper = levels[i - 1]
            sofar, left = (sofar + left * upper.stop * upper.estimate)[level.above], (left * (1 - upper.stop))[level.above]
        yield np.clip(sofar + left * level.estimate, 1e-12, 1 - 1e-12), sofar, left


def byte_rows(depth: int, key: np.ndarray, counts: np.ndarray, one: np.ndarray) -> pd.DataFrame:
    """key, n, log_p and rest of each byte seen after each context of one depth, and one row with rest for all bytes never seen there.

    Given are the contexts in all trees, in order of key. n is how often the context occurs.
    """
    tree, context = key >> np.uint64(40), key & np.uint64((1 << 40) - 1)
    last = [np.flatnonzero((tree >= 128) & (c > 0)) for c in counts]
    byte = np.concatenate([(tree[at] * np.uint64(2) + np.uint64(bit)) & np.uint64(255) for bit, at in enumerate(last)])
    context = context[np.concatenate(last)]
    log_p = np.zeros(len(byte))
    for j in range(8):
        at = np.searchsorted(key, ((byte + np.uint64(256)) >> np.uint64(8 - j)) << np.uint64(40) | context)
        log_p += np.log10(np.where((byte >> np.uint64(7 - j)) & np.uint64(1) == 1, one[at], 1 - one[at]))
    owner, where, seen = np.unique(context, return_inverse=True, return_counts=True)
    unseen = np.log10(np.maximum(1 - np.bincount(where, 10**log_p, len(owner)), 1e-12) / np.maximum(256 - seen, 1))
    n = counts.sum(axis=0)[np.searchsorted(key, np.uint64(1 << 40) | owner)].astype(np.int64)
    keys = np.concatenate([context << np.uint64(8) | byte, owner << np.uint64(8)]) | np.uint64(depth << 56)
    return pd.DataFrame({"key": keys.view(np.int64), "n": np.concatenate([n[where], n]), "log_p": np.concatenate([log_p, unseen]), "rest": np.arange(len(keys)) >= len(byte)})


def fewest(counted: DataFrame, most: int) -> int:
    """The lowest count n for which the rows (n, entries) that reach it have at most this many entries in all."""
    total, least = 0, 1
    for row in counted.groupBy("n").agg(F.sum("entries").alias("entries")).orderBy(F.desc("n")).toLocalIterator():
        total += row.entries
        if total > most:
            return row.n + 1
    return least


@dataclass(frozen=True)
class ByteModel:
    """log10 probabilities of bytes after contexts, and of each byte that a context was never followed by."""

    keys: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> ByteModel:
        """From rows as byte_rows makes them."""
        key, log_p, rest = rows["key"].to_numpy(np.int64).view(np.uint64), rows["log_p"].to_numpy(np.float32), rows["rest"].to_numpy(bool)
        tag = key[rest] & np.uint64(0xFF << 56)
        return cls(key[~rest], log_p[~rest], (key[rest] ^ tag) >> np.uint64(8) | tag, log_p[rest])

    @cached_property
    def tables(self) -> tuple[KeyTable, KeyTable]:
        return KeyTable(self.keys, self.log_p), KeyTable(self.contexts, self.log_rest)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of the lowest byte of each gram after the longest context known, and that context's length; -1 where none is."""
        seen, rest = self.tables
        out, depth = np.full(len(grams), -math.log10(256), np.float32), np.full(len(grams), -1, np.int8)
        left = np.arange(len(grams))
        for d in range(DEPTH, -1, -1):
            own = grams[left] & np.uint64((1 << (8 * d + 8)) - 1)
            tag = np.uint64(d << 56)
            found = seen.get(own | tag)
            lost = np.flatnonzero(np.isnan(found))
            found[lost] = rest.get((own[lost] >> np.uint64(8)) | tag)
            known = ~np.isnan(found)
            out[left[known]], depth[left[known]] = found[known], d
            left = left[~known]
            if not len(left):
                break
        return out, depth

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the lowest byte of each gram after the others."""
        return self.find(grams)[0]


def part_of(near: Column, parts: int) -> Column:
    """The part in which all contexts with the same NEAR nearest bytes lie."""
    return F.pmod(F.xxhash64(near.cast("long")), F.lit(parts)).cast("int")


def parts_for(rows: int) -> int:
    return max(LEAST_PARTS, -(-rows // PART_ROWS))


def weigh_bytes(grams: DataFrame) -> tuple[pd.DataFrame, DataFrame]:
    """Weight the context trees over the counted byte strings: rows of contexts shorter than NEAR, and a table of all others.

    Contexts with the same NEAR nearest bytes are weighted together, then what they
    have in common tree by tree, which gives each part the weights it starts from.
    """
    parts = parts_for(grams.count())
    dealt = grams.select("key", "n", part_of(F.shiftright("key", 8).bitwiseAND((1 << (8 * NEAR)) - 1), parts).alias("part")).groupBy("part")

    def levels(rows: pd.DataFrame) -> list[Level]:
        gram, n = rows["key"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy()
        byte, context = gram & np.uint64(255), gram >> np.uint64(8)
        # One tree for each beginning of the next byte: bits so far, after a leading one.
        trees = np.concatenate([(byte + np.uint64(256)) >> np.uint64(8 - j) for j in range(8)])
        bit = np.concatenate([(byte >> np.uint64(7 - j)) & np.uint64(1) for j in range(8)])
        key, at = np.unique(trees << np.uint64(40) | np.tile(context, 8), return_inverse=True)
        counts = np.array([np.bincount(at, np.tile(n, 8) * (bit == side), len(key)) for side in (0, 1)])
        return weigh_levels(key, counts, log_kt(*counts), DEPTH, NEAR)

    def upward(rows: pd.DataFrame) -> pd.DataFrame:
        top = levels(rows)[0]
        return pd.DataFrame({"tree": (top.key >> np.uint64(40)).astype(np.int32), "key": top.key.view(np.int64), "zeros": top.counts[0], "ones": top.counts[1], "best": top.best})

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        found = weigh_levels(rows["key"].to_numpy(np.int64).view(np.uint64), rows[["zeros", "ones"]].to_numpy(float).T, rows["best"].to_numpy(), NEAR, 0)
        mixed = mix_levels(found, np.zeros(1), np.ones(1))
        return pd.concat([
            pd.DataFrame({"depth": d, "key": x.key.view(np.int64), "zeros": x.counts[0], "ones": x.counts[1], "one": one, "sofar": sofar, "left": left})
            for d, (x, (one, sofar, left)) in enumerate(zip(found, mixed, strict=True))
        ])

    def downward(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        start, found = start.sort_values("key"), levels(rows)
        mixed = mix_levels(found, start["sofar"].to_numpy(), start["left"].to_numpy())
        return pd.concat([byte_rows(NEAR + i, x.key, x.counts, one) for i, (x, (one, _, _)) in enumerate(zip(found, mixed, strict=True))])

    tops = dealt.applyInPandas(upward, "tree int, key long, zeros double, ones double, best double")
    shared = stored(tops.groupBy("tree").applyInPandas(across, "depth int, key long, zeros double, ones double, one double, sofar double, left double"))
    short = shared.where(F.col("depth") < NEAR).select("depth", "key", "zeros", "ones", "one").toArrow().to_pandas().sort_values(["depth", "key"])
    near = [byte_rows(d, x["key"].to_numpy(np.int64).view(np.uint64), x[["zeros", "ones"]].to_numpy().T, x["one"].to_numpy()) for d, x in short.groupby("depth")]
    start = shared.where(F.col("depth") == NEAR).select("key", "sofar", "left", part_of(F.col("key").bitwiseAND((1 << 40) - 1), parts).alias("part"))
    far = dealt.cogroup(start.groupBy("part")).applyInPandas(downward, MODEL_ROWS)
    return pd.concat(near) if near else pd.DataFrame({"key": [], "n": [], "log_p": [], "rest": []}), written(far)


def split_model(grams: DataFrame) -> tuple[ByteModel, DataFrame | None]:
    """The frequent contexts, for every scoring task, and a table of all others; None without others."""
    near, far = weigh_bytes(grams)
    least = fewest(far.where(~F.col("rest")).groupBy("n").agg(F.count("*").alias("entries")), MAX_ENTRIES)
    head = pd.concat([near, far.where(F.col("n") >= least).toArrow().to_pandas()])
    return ByteModel.of(head), far.where(F.col("n") < least) if least > 1 else None


def learn_bytes(grams: DataFrame) -> ByteModel:
    """The frequent part of the model."""
    return split_model(grams)[0]


def look_up(grams: DataFrame, far: DataFrame) -> DataFrame:
    """key and value: how much log10 probability each distinct gram (key, base) gains over base by its longest context in the table."""
    parts = parts_for(grams.count() + far.count())
    near = part_of(F.shiftright("key", 8).bitwiseAND((1 << (8 * NEAR)) - 1), parts).alias("part")

    def find(wanted: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        log_p, depth = ByteModel.of(rows).find(wanted["key"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"key": wanted["key"], "value": log_p.astype(float) - wanted["base"]})[depth >= 0]

    return grams.select("*", near).groupBy("part").cogroup(far.select("*", near).groupBy("part")).applyInPandas(find, "key long, value double")


ROWS = "doc_id long, row long, kind int, key long, part_score double, n_tokens long, n_known long, base double, score double, n_bytes long"


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte of each text."""
    counts = stored(count_training(training))
    words = counts.where(F.col("kind") == WORDS)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = fewest(words.select("n", F.lit(1).alias("entries")), MAX_WORDS)
    head = words.where(F.col("n") >= least).select("key", "n").toArrow()
    spread = math.log10(total + 0.5 * (distinct + 1))
    common = (np.array(head["key"], np.int64).view(np.uint64), np.array(head["n"], np.float64))
    frequent, far = split_model(counts.where(F.col("kind") == GRAMS))
    model = docs.sparkSession.sparkContext.broadcast((frequent, common))
    partial = far is not None
    tables: dict = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_, (keys, times) = model.value
        known = tables.setdefault("words", KeyTable(keys, times))
        names = [x.split()[0] for x in ROWS.split(", ")]

        def details(row: np.ndarray, kind: int, key: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
            nothing = pa.nulls(len(row), pa.int64())
            floats = nothing.cast(pa.float64())
            columns = [nothing, pa.array(row), pa.array(np.full(len(row), kind, np.int32)), pa.array(key.view(np.int64)), pa.array(score), nothing, nothing, floats, floats, nothing]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for block in blocks(batch["text"], BLOCK):
                n = len(block)
                grams, starts = byte_grams(block)
                log_p, depth = bytes_.find(grams)
                score = np.add.reduceat(log_p.astype(np.float64), starts)
                hashes, first = word_keys(block)
                hashes = np.insert(hashes, first[1:], np.uint64(END_TOKEN))
                begins = first[:-1] + np.arange(n)
                count = known.get(hashes).astype(np.float64)
                rare = np.isnan(count)
                base = np.add.reduceat(np.where(rare, 0.0, np.log10(np.where(rare, 0.0, count) + 0.5) - spread), begins)
                sums = np.add.reduceat(~rare, begins, dtype=np.int64)
                ids = batch["doc_id"].slice(block.first_row, n)
                row = mix(score.view(np.uint64) ^ mix(np.array(ids.fill_null(-1), np.int64).view(np.uint64))).view(np.int64)
                tokens = np.diff(np.append(begins, len(hashes)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(row), pa.array(np.full(n, TEXTS, np.int32)), pa.array(row), pa.array(np.zeros(n)), pa.array(tokens), pa.array(sums), pa.array(base), pa.array(score), pa.array(np.diff(block.bounds))], names=names
                )
                at = np.flatnonzero(rare)
                if len(at):
                    yield details(row[np.searchsorted(begins, at, "right") - 1], WORDS, hashes[at], np.zeros(len(at)))
                at = np.flatnonzero(depth < DEPTH) if partial else at[:0]
                if len(at):
                    yield details(row[np.searchsorted(starts, at, "right") - 1], GRAMS, grams[at], log_p[at].astype(np.float64))

    # A text is one row with its sums and one row for each rare word or context; what these add is joined, then all comes together.
    rows = small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ROWS)
    rare = words.where(F.col("n") < least).select(F.lit(WORDS).alias("kind"), "key", F.log10(F.col("n") + 0.5).alias("value"))
    if partial:
        rows = written(rows)
        wanted = stored(rows.where(F.col("kind") == GRAMS).groupBy("key").agg(F.first("part_score").alias("base")))
        rare = rare.unionByName(look_up(wanted, far).select(F.lit(GRAMS).alias("kind"), "key", "value"))
    joined = rows.join(rare, ["kind", "key"], "left")
    word, gram = F.col("kind") == WORDS, F.col("kind") == GRAMS
    copies = F.sum(F.when(F.col("kind") == TEXTS, 1).otherwise(0))
    found = joined.groupBy("row").agg(
        copies.alias("copies"), F.sum(F.when(word, F.coalesce("value", F.lit(math.log10(0.5))) - spread).otherwise(0.0)).alias("rare_base"),
        F.sum(F.when(word & F.col("value").isNotNull(), 1).otherwise(0)).alias("rare_known"), F.sum(F.when(gram, F.coalesce("value", F.lit(0.0))).otherwise(0.0)).alias("rare_score"),
        *[F.max(c).alias(c) for c in ("doc_id", "n_tokens", "n_known", "base", "score", "n_bytes")],
    )
    repeated = found.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).withColumn("score", F.col("score") + F.col("rare_score") / F.col("copies"))
    return repeated.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("rare_known") / F.col("copies")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_base") / F.col("copies")).alias("base_score"), "score", (-F.col("score") * math.log2(10) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under a model of the documents outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = score_texts(docs, docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *found.columns[1:])
