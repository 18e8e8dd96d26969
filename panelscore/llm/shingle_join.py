"""N-gram Jaccard self-join with signature trees.

Two documents link when their sets of word shingles have a Jaccard similarity of
at least 3/4. Documents with equal sets form a class and are compared once.
Classes meet under keys: the KEYS smallest shingle hashes of each set. A pair at
the threshold shares none of them with probability 4**-KEYS at most; a set of up to
KEYS shingles has all of them as keys.

Under a key, a signature tree finds the pairs worth comparing: its leaves are
classes in order of key and size, its nodes hold the OR of their bitmaps and their
ranges of key, size, bits and component. Two nodes are compared with each other
from the top down and dropped when no pair below them can overlap enough. What
remains is verified on the sets themselves.

A first pass compares the classes of a key in small overlapping parts and links each
to a few others. That joins large groups of near copies without visiting all their
pairs: where one key's rows are cut between tasks, those of another key go on. A
second pass finds every link between components that are still apart. A key of many classes (a common passage) serves
only classes that have few other keys, as all others meet there.

Nulls: a null text, or one without words, has an empty set and links with nothing.
With fewer words than a shingle has, the whole sequence is one. Repeated rows are
members of one class. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.llm.components import components
from panelscore.llm.line_quality import list_array
from panelscore.llm.storage import small_batches, stored
from panelscore.llm.text_arrays import LOWER_VALUES, Block, blocks, mix, prefix_hashes, shingle_hashes, span_hashes

SHINGLE = 5
KEYS = 16
SIGNATURE_WORDS = 16
#: A key of more classes than this is common; classes with enough other keys are not looked up under it.
COMMON, ENOUGH = 1000, 12
#: Keys that two larger sets must share; a pair at the threshold shares fewer with a probability below one in a million.
SHARED_KEYS = 3
#: Rows of one signature tree, children of a node, and node pairs looked at together.
TREE_ROWS, FAN, NODE_PAIRS = 1 << 15, 8, 20_000
#: Rows of a key that the first pass compares with each other.
PART_ROWS = 256


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, words with A-Z in lower case."""
    starts, ends, first = block.words()
    words = mix(span_hashes(prefix_hashes(block.data, LOWER_VALUES), starts, ends))
    runs = shingle_hashes(words, SHINGLE)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield np.unique(runs[a : b - SHINGLE + 1]) if b - a >= SHINGLE else shingle_hashes(words[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0]


def set_class(shingles: np.ndarray) -> int:
    """A number for the set, the same for equal sets."""
    return int(mix(np.array([np.add.reduce(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def signature(shingles: np.ndarray) -> bytes:
    bits = np.zeros(SIGNATURE_WORDS * 64, bool)
    bits[shingles % np.uint64(SIGNATURE_WORDS * 64)] = True
    return np.packbits(bits).tobytes()


def set_rows(docs: DataFrame, whole: bool) -> DataFrame:
    """doc_id, n_shingles and class of each text, with keys and signature, or with the whole set."""
    shape = "doc_id long, n_shingles long, class long, " + ("shingles binary" if whole else "keys array<long>, signature binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in shape.split(", ")]
        for batch in batches:
            for block in blocks(batch["text"]):
                sets = list(shingle_sets(block))
                columns = [batch["doc_id"].slice(block.first_row, len(block)), pa.array([len(x) for x in sets], pa.int64()), pa.array([set_class(x) for x in sets], pa.int64())]
                if whole:
                    columns.append(pa.array([x.tobytes() for x in sets], pa.binary()))
                else:
                    columns += [list_array([x[:KEYS].view(np.int64) for x in sets], pa.int64()), pa.array([signature(x) for x in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, shape)


def tree_pairs(key: np.ndarray, size: np.ndarray, bits: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows under one key, of different groups, whose bitmaps allow a similarity of 3/4; keys are in order. They come in parts of bounded size."""
    count = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [(key, key, size, size, bits, count, group, group)]
    while len(levels[-1][0]) > 1:
        low_key, high_key, least, most, ored, fewest, low, high = levels[-1]
        at = np.arange(0, len(low_key), FAN)
        levels.append((
            low_key[at], np.maximum.reduceat(high_key, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.bitwise_or.reduceat(ored, at, axis=0),
            np.minimum.reduceat(fewest, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
        ))
    one, two = np.repeat(np.arange(FAN), FAN), np.tile(np.arange(FAN), FAN)

    def descend(depth: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        low_key, high_key, least, most, ored, fewest, low, high = levels[depth]
        for i in range(0, len(a), NODE_PAIRS):
            x, y = a[i : i + NODE_PAIRS], b[i : i + NODE_PAIRS]
            fits = (low_key[y] <= high_key[x]) & (3 * least[y] <= 4 * most[x]) & (3 * least[x] <= 4 * most[y])
            fits &= ~((low[x] == high[x]) & (low[y] == high[y]) & (low[x] == low[y]))
            x, y = x[fits], y[fits]
            shared = np.bitwise_count(ored[x] & ored[y]).sum(axis=1, dtype=np.int64)
            # Each bit of one set that the other side lacks is a shingle outside the overlap.
            fits = (4 * (fewest[x] - shared) <= most[x]) & (4 * (fewest[y] - shared) <= most[y])
            if depth:
                x, y = x[fits], y[fits]
                x, y = (x[:, None] * FAN + one).ravel(), (y[:, None] * FAN + two).ravel()
                fits = (x <= y) & (y < len(levels[depth - 1][0]))
                yield from descend(depth - 1, x[fits], y[fits])
            else:
                overlap = np.minimum(most[x] - fewest[x], most[y] - fewest[y]) + shared
                fits &= (7 * overlap >= 3 * (most[x] + most[y])) & (x != y)
                yield x[fits], y[fits]

    root = np.zeros(min(len(key), 1), np.int64)
    yield from descend(len(levels) - 1, root, root)


def parts_of(key: np.ndarray, size: int, shift: int) -> np.ndarray:
    """A number for each row that grows at every new key, and within a key after every size rows, the first time after size - shift."""
    new = np.append(True, key[1:] != key[:-1])
    rank = np.arange(len(key)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return np.cumsum(new | ((rank + shift) % size == 0))


def share_keys(keys: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows a and b have enough keys in common; sets that are all keys always do."""
    out = (size[a] <= KEYS) | (size[b] <= KEYS)
    for i in range(0, len(a), 100_000):
        x, y = keys[a[i : i + 100_000]], keys[b[i : i + 100_000]]
        out[i : i + 100_000] |= sum((x == y[:, k : k + 1]).any(axis=1).astype(np.int8) for k in range(KEYS)) >= SHARED_KEYS
    return out


def under_first_key(keys: np.ndarray, served: np.ndarray, key: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows a and b meet here under the first key that serves both classes, so that each pair is found once."""
    out = np.zeros(len(a), bool)
    for i in range(0, len(a), 100_000):
        x, y = a[i : i + 100_000], b[i : i + 100_000]
        mine = np.where((served[x, None] >> np.arange(KEYS)) & 1 == 1, keys[x], 0)
        open_ = np.ones(len(x), bool)
        for k in range(KEYS):
            meet = open_ & ((served[y] >> k) & 1 == 1) & (mine == keys[y, k, None]).any(axis=1)
            out[i : i + 100_000] |= meet & (keys[y, k] == key[x])
            open_ &= ~meet
    return out


def candidates(postings: DataFrame, spanning: bool, part: int = PART_ROWS) -> DataFrame:
    """Distinct pairs of classes (a, b) to verify.

    With spanning, only as many as connect what may be similar: the rows of a key are
    compared in parts of bounded size, each half in common with the next.
    """

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, size, own, group = (np.asarray(rows[c]) for c in ("key", "n_shingles", "class", "component"))
        bits = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(-1, SIGNATURE_WORDS)
        keys = rows["keys"].combine_chunks()
        length = np.diff(np.asarray(keys.offsets))
        padded = np.zeros((len(key), KEYS), np.int64)
        padded[np.arange(KEYS) < length[:, None]] = np.asarray(keys.flatten())

        def batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            a, b = own[a], own[b]
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        if spanning:
            # Every row keeps the first and the nearest partner of its part only.
            for shift in (0, part // 2):
                first, nearest = np.full(len(key), len(key)), np.full(len(key), -1)
                for a, b in tree_pairs(parts_of(key, part, shift), size, bits, group):
                    enough = share_keys(padded, size, a, b)
                    np.minimum.at(first, b[enough], a[enough])
                    np.maximum.at(nearest, b[enough], a[enough])
                b = np.flatnonzero(nearest >= 0)
                yield batch(np.concatenate([first[b], nearest[b]]), np.concatenate([b, b]))
            return
        served = np.asarray(rows["served"], np.int64)
        for a, b in tree_pairs(key, size, bits, group):
            enough = share_keys(padded, size, a, b)
            a, b = a[enough], b[enough]
            once = under_first_key(padded, served, key, a, b)
            if once.any():
                yield batch(a[once], b[once])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows, most = 0, max(TREE_ROWS, 2 * part) if spanning else TREE_ROWS
        for own in batches:
            if not len(own):
                continue
            held.append(own)
            rows += len(own)
            if rows < most:
                continue
            whole = pa.Table.from_batches(held).combine_chunks()
            if spanning:
                # The next rows may belong to the last part.
                cut, kept = rows, rows - part
            else:
                # The last key may go on in the next batch: its rows wait for it.
                key = np.asarray(whole["key"])
                cut = kept = int(np.searchsorted(key, key[-1]))
            if cut:
                yield from compare(whole.slice(0, cut).combine_chunks())
                held = whole.slice(kept).to_batches()
                rows -= kept
        if held:
            yield from compare(pa.Table.from_batches(held).combine_chunks())

    rows = postings.select("key", "n_shingles", "class", "component", "signature", "keys", "served")
    if spanning:
        # Ranges also cut within a key, so that one with very many classes spreads over tasks.
        order = ["key", "n_shingles", "class"]
        ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    else:
        # Classes of one component lie together, so that the tree drops them together.
        ordered = rows.repartition("key").sortWithinPartitions("key", "component", "n_shingles", "class")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose sets have a Jaccard similarity of at least 3/4."""
    wanted = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct().join(classes.select("class", "first"), "class").select(F.col("first").alias("doc_id")).distinct()
    sets = stored(set_rows(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), whole=True).select("class", "shingles").dropDuplicates(["class"]))
    both = pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("y")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                merged = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(merged[1:] == merged[:-1]))
                similar.append(100 * common >= 75 * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def join_shingles(docs: DataFrame, part: int = PART_ROWS) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) of every document."""
    rows = stored(set_rows(docs, whole=False))
    full = rows.where("n_shingles > 0")
    classes = full.groupBy("class").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"), F.first("signature").alias("signature"))
    classes = stored(classes)
    spread = classes.select("class", F.posexplode("keys").alias("place", "key"))
    keys = spread.groupBy("key").agg(F.count("*").alias("classes")).where("classes > 1")
    shared = spread.join(keys, "key")
    others = Window.partitionBy("class")
    rare = F.sum(F.when(F.col("classes") <= COMMON, 1).otherwise(0)).over(others)
    alone = F.size("keys") - F.count("*").over(others)
    shared = shared.join(classes, "class").withColumn("others", rare + alone).where((F.col("classes") <= COMMON) | (F.col("others") < ENOUGH))
    shared = shared.withColumn("served", F.sum(F.expr("shiftleft(1, place)")).over(others))
    shared = stored(shared.select("key", "place", "served", "class", "n_shingles", "signature", "keys"))

    links = stored(verified(candidates(shared.where("place < 3").withColumn("component", F.col("class")), spanning=True, part=part), docs, classes))
    groups = components(links)
    apart = shared.join(groups.withColumnRenamed("id", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    mixed = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    more = verified(stored(candidates(apart.join(mixed, "key"), spanning=False)), docs, classes)
    groups = components(links.unionByName(more)).withColumnRenamed("id", "class")

    named = classes.select("class", "first").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(least, "component").select("class", "component_id")
    joined = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class")).join(found, "class", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicate texts of every document."""
    return join_shingles(spark.read.parquet(f"{tables_dir}/documents.parquet"))
