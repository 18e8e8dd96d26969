"""Remove repeated passages, found by a suffix sort that compares by hashes.

Every byte is removed that lies in a string of LENGTH bytes which also starts
somewhere else, in the same text or another. To find these strings without sorting
every suffix in one place, each string is tied to an anchor: the place in it whose
next ANCHOR bytes have the smallest hash, moved back by whole steps until it is
less than a step from the string's start. Equal strings have equal anchors, and all
strings of one anchor share the CORE bytes that follow it, so only suffixes around
anchors with equal cores need to be sorted together.

Surroundings that occur twice as a whole are repeated throughout; only anchors with
differing surroundings are sorted. Where a passage has more than CROWD different
surroundings, no task takes them all: their few strings are counted by hash instead. Suffixes are merge sorted: prefix polynomial
hashes and a binary search give the common extension of two suffixes, and so a
comparison in logarithmic time. Neighbours in the order have the longest common
extensions; those are verified byte by byte. How far a repeat reaches never falls
from one start to the next, so few starts of each anchor have to be sorted.

Nulls: a null text is empty. Repeated rows are copies of each other. Extra columns
are passed through by remove_repeats; ids may repeat or be null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelscore.llm.storage import small_batches, written
from panelscore.llm.text_arrays import Block, blocks, mix, power_table, prefix_hashes, span_hashes

LENGTH = 200
ANCHOR = 32
#: Most bytes from a string's start to its anchor, and the bytes from there on that all strings of an anchor share.
REACH = 24
CORE = LENGTH - REACH
#: Most different surroundings of one anchor that are sorted in one task.
CROWD = 1000
#: The filters that tell tasks which anchors matter have at least this many bits for each hash, and set this many of them:
#: of the anchors that do not matter, less than 1 in 400 pass, however many there are.
FILTER_BITS, FILTER_PLACES = 16, 4
#: Spreads places in a text over the bits of its row's hash.
PLACE_STEP = 2654435761
SPREAD, HIGH_HALF = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xFFFFFFFF00000000)
#: Bytes of text looked at in one go; small enough for a core's cache.
LOOK_BYTES = 1 << 18
#: Surroundings sorted together in one go; a single anchor's are never split.
SORT_ROWS = 1 << 14


def anchors(block: Block, prefix: np.ndarray) -> np.ndarray:
    """The anchors of all strings of LENGTH bytes within a text."""
    n = len(block.data) - ANCHOR + 1
    starts = n - (LENGTH - ANCHOR)
    if starts <= 0:
        return np.zeros(0, np.int64)
    # The polynomial hash of each ANCHOR bytes, spread by one product; its high half ranks, the place breaks ties.
    hashes = (prefix[ANCHOR:] - prefix[:-ANCHOR]) * power_table(n, "down")
    rank = (hashes ^ (hashes >> np.uint64(32))) * SPREAD & HIGH_HALF | np.arange(n, dtype=np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while 2 * width <= wanted:
        rank = np.minimum(rank[:-width], rank[width:])
        width *= 2
    rank = np.minimum(rank[:starts], rank[wanted - width :][:starts])
    # Starts with one ranking place follow each other; only those whose string ends within the text count.
    first = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    last = np.append(first[1:], starts) - 1
    place = (rank[first] & ~HIGH_HALF).astype(np.int64)
    text = np.searchsorted(block.bounds, place, "right") - 1
    first, last = np.maximum(first, block.bounds[text]), np.minimum(last, block.bounds[text + 1] - LENGTH)
    fits = first <= last
    place, steps, fewest = place[fits], (place - first)[fits] // (REACH + 1), (place - last)[fits] // (REACH + 1)
    n = steps - fewest + 1
    steps = np.repeat(steps + np.cumsum(n) - n, n) - np.arange(n.sum())
    return np.unique(np.repeat(place, n) - steps * (REACH + 1))


def core_hashes(prefix: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mix(span_hashes(prefix, at, at + CORE))


def surroundings(block: Block, prefix: np.ndarray, at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of all that strings with these anchors can cover."""
    start, end = np.maximum(at - REACH, block.bounds[text]), np.minimum(at + LENGTH, block.bounds[text + 1])
    return start, end, mix(span_hashes(prefix, start, end) + (end - start).astype(np.uint64) + (at - start).astype(np.uint64) * np.uint64(1 << 20))


def filter_places(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The FILTER_PLACES bits of each hash in a filter of size bits, a power of two."""
    for _ in range(FILTER_PLACES):
        hashes = mix(hashes)
        yield hashes & np.uint64(size - 1)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A Bloom filter of a stored column of hashes: what lacks one of its bits is not among them. It grows with their number."""
    size = 1 << max(16, (FILTER_BITS * hashes.count() - 1).bit_length())

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in filter_places(np.asarray(batch[0]).view(np.uint64), size):
                bits = np.uint64(1) << (place & np.uint64(63))
                yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int32)), pa.array(bits.view(np.int64))], names=["word", "bits"])

    found = hashes.mapInArrow(words, "word int, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    held = np.zeros(size >> 6, np.uint64)
    held[np.asarray(found["word"])] = np.asarray(found["bits"]).view(np.uint64)
    return held


def in_filter(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for place in filter_places(hashes, len(held) << 6):
        found &= (held[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return found


def anchor_keys(texts: DataFrame) -> DataFrame:
    """The hash of each anchor of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], LOOK_BYTES):
                prefix = prefix_hashes(block.data)
                at = anchors(block, prefix)
                yield pa.RecordBatch.from_arrays([pa.array(core_hashes(prefix, at).view(np.int64))], names=["key"])

    return small_batches(texts).select("text").mapInArrow(run, "key long")


def anchor_rows(texts: DataFrame, keys: np.ndarray) -> DataFrame:
    """For each anchor whose hash is in the filter: its place, its hash and the hash of its surroundings."""
    wanted = texts.sparkSession.sparkContext.broadcast(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], LOOK_BYTES):
                prefix = prefix_hashes(block.data)
                at = anchors(block, prefix)
                at = at[in_filter(wanted.value, core_hashes(prefix, at))]
                text = np.searchsorted(block.bounds, at, "right") - 1
                around = surroundings(block, prefix, at, text)[2]
                rows = np.asarray(batch["row"])[block.first_row :][text]
                key = core_hashes(prefix, at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pa.array((at - block.bounds[text]).astype(np.int32)), pa.array(key.view(np.int64)), pa.array(around.view(np.int64))], names=["row", "at", "key", "around"]
                )

    return small_batches(texts).select("row", "text").mapInArrow(run, "row long, at int, key long, around long")


class Suffixes:
    """Suffixes of strings laid end to end, compared through prefix hashes."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data, self.prefix, self.ends = data, prefix_hashes(data), ends
        padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
        #: The eight bytes from each place on, the first one highest.
        self.head = np.zeros(len(data) + 1, np.uint64)
        for k in range(8):
            self.head |= padded[k : k + len(self.head)] << np.uint64(56 - 8 * k)

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common extension of the suffixes at a and b, most at the longest."""
        gap = self.head[a] ^ self.head[b]
        out = most.copy()
        early = np.flatnonzero(gap)
        alike = sum(((gap[early] >> np.uint64(56 - 8 * k)) == 0).astype(np.int64) for k in range(7))
        out[early] = np.minimum(alike, most[early])
        left = np.flatnonzero(gap == 0)
        x, y = a[left], b[left]
        left = left[span_hashes(self.prefix, x, x + most[left]) != span_hashes(self.prefix, y, y + most[left])]
        x, y, low, high = a[left], b[left], np.zeros(len(left), np.int64), most[left] - 1
        # All of these differ somewhere; halve the range in which they do.
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high + 1) >> 1
            same = span_hashes(self.prefix, x, x + mid) == span_hashes(self.prefix, y, y + mid)
            low, high = np.where(same, mid, low), np.where(same, high, np.maximum(mid - 1, low))
        out[left] = low
        return out

    def order(self, at: np.ndarray, end: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Merge sort of the suffixes at[i], which end at end[i], within each bucket; buckets are contiguous."""
        n = len(at)
        order = np.arange(n)
        first = np.searchsorted(bucket, bucket)
        size = np.searchsorted(bucket, bucket, "right") - first
        place = order - first
        run = 1
        while (busy := np.flatnonzero(size > run)).size:
            # Each suffix moves to its place among its own run plus its place in the run beside it.
            own = place[busy] // run
            side = first[busy] + (own ^ 1) * run
            low = np.minimum(side, first[busy] + size[busy])
            stop = np.minimum(side + run, first[busy] + size[busy])
            begin, high = low.copy(), stop.copy()
            item, left = order[busy], own % 2 == 0
            while (open_ := np.flatnonzero(low < high)).size:
                mid = (low[open_] + high[open_]) >> 1
                x, y = item[open_], order[mid]
                most = np.minimum(end[x] - at[x], end[y] - at[y])
                same = self.common(at[x], at[y], most)
                done = same == most
                u, v = at[x] + np.where(done, 0, same), at[y] + np.where(done, 0, same)
                gap = np.where(done, (end[y] - at[y]) - (end[x] - at[x]), self.data[v].astype(np.int64) - self.data[u])
                before = np.where(left[open_], gap < 0, gap <= 0)
                low[open_] = np.where(before, mid + 1, low[open_])
                high[open_] = np.where(before, high[open_], mid)
            moved = first[busy] + (own // 2) * 2 * run + place[busy] % run + (low - begin)
            order[moved] = item
            run *= 2
        return order

    def verify(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """length, cut at the first byte that differs."""
        out = length.copy()
        for i in range(0, len(a), 20_000):
            n = length[i : i + 20_000]
            full = np.flatnonzero(n)
            if not len(full):
                continue
            n = n[full]
            begin = np.cumsum(n) - n
            step = np.arange(int(n.sum())) - np.repeat(begin, n)
            same = self.data[np.repeat(a[i + full], n) + step] == self.data[np.repeat(b[i + full], n) + step]
            out[i + full] = np.minimum.reduceat(np.where(same, np.repeat(n, n), step), begin)
        return out


def repeated_starts(key: np.ndarray, left: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each anchor's surroundings, at which distances before the anchor a repeated string starts.

    Rows are in order of key; left is the anchor's place in its text. Column d of
    the result stands for the start d bytes before the anchor.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    anchor = ends - np.array([len(t) for t in texts]) + left
    suffixes = Suffixes(data, ends)
    n = len(key)
    group = np.cumsum(np.append(False, key[1:] != key[:-1]))
    reach = np.full((n, REACH + 1), np.iinfo(np.int16).min, np.int16)
    known = np.zeros((n, REACH + 1), bool)
    asked = np.unique(np.concatenate([group * 1000, group * 1000 + left]))
    first = np.searchsorted(group, np.arange(group[-1] + 2))
    while len(asked):
        own, back = asked // 1000, asked % 1000
        size = np.diff(first)[own]
        row = np.repeat(first[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
        bucket, back = np.repeat(np.arange(len(asked)), size), np.repeat(back, size)
        fits = left[row] >= back
        row, bucket, back = row[fits], bucket[fits], back[fits]
        at, end = anchor[row] - back, ends[row]
        order = suffixes.order(at, end, bucket)
        x, y = order[:-1], order[1:]
        near = np.flatnonzero(bucket[x] == bucket[y])
        x, y = x[near], y[near]
        most = np.minimum(end[x] - at[x], end[y] - at[y])
        same = suffixes.verify(at[x], at[y], suffixes.common(at[x], at[y], most))
        longest = np.zeros(len(row), np.int64)
        np.maximum.at(longest, x, same)
        np.maximum.at(longest, y, same)
        reach[row, back] = longest - back
        known[row, back] = True
        # Between two sorted starts the reach lies between theirs; halve the gaps where that leaves a start open.
        i, d = np.nonzero(known)
        pair = np.flatnonzero((i[1:] == i[:-1]) & (d[1:] - d[:-1] > 1))
        i, near_d, far_d = i[pair], d[pair], d[pair + 1]
        near_r, far_r = reach[i, near_d].astype(np.int64), reach[i, far_d].astype(np.int64)
        open_ = (near_r > far_r) & (near_r >= LENGTH - far_d + 1) & (far_r < LENGTH - near_d - 1)
        asked = np.unique(group[i[open_]] * 1000 + ((near_d + far_d) >> 1)[open_])
    # A start that was not sorted reaches as far as the next one before it that was.
    back = np.arange(REACH, -1, -1)
    filled = np.maximum.accumulate(np.where(known, reach, np.iinfo(np.int16).min)[:, ::-1], axis=1)
    return ((filled >= LENGTH - back) & (back <= left[:, None]))[:, ::-1]


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first column and end of each run of true values in each row."""
    edge = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    return row, start, np.nonzero(edge == -1)[1]


def sort_around(pieces: DataFrame) -> DataFrame:
    """For surroundings (key, around, back, piece) of shared anchors: the bytes around each anchor that are repeated."""

    def find(held: pa.Table) -> pa.RecordBatch:
        key, around = np.asarray(held["key"]), np.asarray(held["around"])
        held = held.take(np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (around[1:] != around[:-1]))))
        flags = repeated_starts(np.asarray(held["key"]), np.asarray(held["back"], np.int64), held["piece"].to_pylist())
        row, low, high = runs_of(flags)
        keep = pa.array(row)
        return pa.RecordBatch.from_arrays(
            [held["key"].combine_chunks().take(keep), held["around"].combine_chunks().take(keep), pa.array((1 - high).astype(np.int32)), pa.array((LENGTH - low).astype(np.int32))],
            names=["key", "around", "low", "high"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            if len(held) >= SORT_ROWS:
                key = np.asarray(held["key"])
                if cut := int(np.searchsorted(key, key[-1])):
                    yield find(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None and len(held):
            yield find(held)

    return pieces.repartition("key").sortWithinPartitions("key", "around").mapInArrow(run, "key long, around long, low int, high int")


def count_around(pieces: DataFrame) -> DataFrame:
    """As sort_around, by counting each string; for anchors with too many surroundings for one task."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["piece"].to_pylist()
            n = np.array([len(t) - LENGTH + 1 for t in texts], np.int64)
            first = np.cumsum(n + LENGTH - 1) - n - LENGTH + 1
            row = np.repeat(np.arange(len(n)), n)
            step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = first[row] + step
            low = step - np.asarray(batch["back"], np.int64)[row]
            # Neighbouring anchors of a text share strings, so each anchor counts its own.
            key = mix(np.asarray(batch["key"]).view(np.uint64)[row] + low.astype(np.uint64))
            string = mix(span_hashes(prefix_hashes(np.frombuffer(b"".join(texts), np.uint8)), at, at + LENGTH) ^ key)
            keep = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch["key"].take(keep), batch["around"].take(keep), pa.array(low.astype(np.int32)), pa.array(string.view(np.int64))], names=["key", "around", "low", "string"])

    found = written(pieces.mapInArrow(strings, "key long, around long, low int, string long"))
    again = found.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return found.join(again, "string").select("key", "around", "low", (F.col("low") + LENGTH).alias("high"))


def cut_pieces(texts: DataFrame, places: np.ndarray, crowds: np.ndarray) -> DataFrame:
    """key, around, back and piece: the surroundings of the anchors whose row and place are in a filter; crowded if the key is in the other."""
    wanted = texts.sparkSession.sparkContext.broadcast((places, crowds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], LOOK_BYTES):
                prefix = prefix_hashes(block.data)
                at = anchors(block, prefix)
                text = np.searchsorted(block.bounds, at, "right") - 1
                rows = np.asarray(batch["row"])[block.first_row :][text]
                hit = in_filter(wanted.value[0], rows.view(np.uint64) ^ ((at - block.bounds[text]) * PLACE_STEP).astype(np.uint64))
                at, text = at[hit], text[hit]
                start, end, around = surroundings(block, prefix, at, text)
                key = core_hashes(prefix, at)
                data = block.data.tobytes()
                pieces = [data[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(around.view(np.int64)), pa.array((at - start).astype(np.int32)), pa.array(pieces, pa.binary()), pa.array(in_filter(wanted.value[1], key))],
                    names=["key", "around", "back", "piece", "crowded"],
                )

    return small_batches(texts).select("row", "text").mapInArrow(run, "key long, around long, back int, piece binary, crowded boolean")


def find_repeats(texts: DataFrame) -> DataFrame:
    """row and its repeated byte ranges, (low, high) pairs in one flat list, for texts (row, text)."""
    keys = written(anchor_keys(texts).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    found = written(anchor_rows(texts, hash_filter(keys)))
    around = found.groupBy("key", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("one"))
    around = written(around.select("key", "around", "n", "one.row", "one.at"))
    mixed = written(around.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    places = written(around.join(mixed, "key").select(F.col("row").bitwiseXOR(F.col("at") * F.lit(PLACE_STEP)).alias("place")))
    pieces = written(cut_pieces(texts, hash_filter(places), hash_filter(mixed.where(F.col("kinds") > CROWD).select("key"))))
    partly = sort_around(pieces.where("not crowded").drop("crowded")).unionByName(count_around(pieces.where("crowded").drop("crowded")))
    # Surroundings that occur twice are repeated from end to end, as far as they reach within the text.
    whole = around.where("n > 1").select("key", "around", F.lit(-REACH).alias("low"), F.lit(LENGTH).alias("high"))
    once = around.where("n = 1").select("key", "around").join(partly, ["key", "around"])
    ranges = found.join(whole.unionByName(once), ["key", "around"])
    low, high = (F.col("at") + F.col("low")).cast("int"), (F.col("at") + F.col("high")).cast("int")
    return ranges.groupBy("row").agg(F.flatten(F.collect_list(F.array(low, high))).alias("ranges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs with text reduced to what is not repeated, and n_bytes, n_removed, n_spans and kept_sha256.

    A character that loses some of its bytes is dropped from the text; the digest
    covers all remaining bytes. Columns of docs with the added names are replaced.
    """
    added = [StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept_sha256", StringType())]
    names = [f.name for f in added]
    kept = [f for f in docs.schema.fields if f.name not in names]
    keyed = small_batches(docs).select(F.xxhash64("doc_id", "text").alias("_row"), *[f.name for f in kept])
    ranges = find_repeats(keyed.select(F.col("_row").alias("row"), F.col("text").alias("text")).where("text is not null"))
    joined = keyed.join(ranges.withColumnRenamed("row", "_row").withColumnRenamed("ranges", "_ranges"), "_row", "left").drop("_row")
    place = [f.name for f in kept].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, ranges in zip(batch["text"], batch["_ranges"], strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                spans, left = [], data
                if ranges.is_valid:
                    edges = np.clip(np.asarray(ranges.values).reshape(-1, 2), 0, len(data))
                    depth = np.bincount(edges[:, 0], minlength=len(data) + 1) - np.bincount(edges[:, 1], minlength=len(data) + 1)
                    gone = np.cumsum(depth[:-1]) > 0
                    spans = np.flatnonzero(gone & ~np.append(False, gone[:-1]))
                    left = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((left.decode(errors="ignore") if text.is_valid else None, len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest()))
            text, *plain = zip(*out, strict=True) if out else ((),) * 5
            columns = batch.columns[:-1]
            columns[place] = pa.array(text, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(c, pa.string() if i == 3 else pa.int64()) for i, c in enumerate(plain)]], names=[*[f.name for f in kept], *names])

    return joined.mapInArrow(run, StructType([*kept, *added]))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses as repeated text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).drop("text")
