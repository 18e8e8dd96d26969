"""SentencePiece encoding by sampling, and exact decoding.

A text's segmentations into pieces form a lattice. The k highest Gumbel-perturbed
segmentations are k distinct samples without replacement. They are found best
first, as in A* search: each region of the space (a shared beginning, one unit cut
differently, a free rest) has its exact total probability as bound, so the region
with the highest perturbed bound holds the next sample.

Where no piece of the vocabulary joins two neighbouring characters, the lattice
falls apart into units, much like words. Each distinct unit of a block gets its lattice once, and numpy samples all units of the block together.
Random numbers are hashes of the seed, the row's key, the unit and the step:
results do not depend on how rows are partitioned.

Pieces have Zipf weights by their rank in the vocabulary, as a merge vocabulary
has no probabilities of its own. Characters without a piece, and the blank mark
U+2581 itself, become byte pieces; there is no dummy first blank. So decoding
gives every text back exactly.

Nulls: a null or empty text has one empty segmentation. Texts with fewer than k
segmentations give fewer rows. Repeated rows get equal samples; extra columns are
ignored.
"""

from __future__ import annotations

import os
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.storage import small_batches
from panelscore.llm.text_arrays import Block, blocks, mix, prefix_sums, span_hashes

BLANK = 0x2581
LONGEST = 16
SEEN_BITS = 20
UNKNOWN_SCORE = -20.0
BLOCK = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by hash, their scores, and the bytes that each id stands for."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @cached_property
    def seen(self) -> np.ndarray:
        """Which leading bits occur among the keys; most strings that are no piece stop here."""
        seen = np.zeros(1 << SEEN_BITS, bool)
        seen[self.keys >> np.uint64(64 - SEEN_BITS)] = True
        return seen

    @cached_property
    def joined(self) -> np.ndarray:
        """Whether a piece holds two bytes next to each other, by first * 256 + second; always so inside a character."""
        joined = np.zeros((256, 256), bool)
        joined[:, 0x80:0xC0] = True
        inside = np.ones(len(self.data), bool)
        inside[self.offsets[:-1][np.diff(self.offsets) > 0]] = False
        at = np.flatnonzero(inside)
        joined[self.data[at - 1], self.data[at]] = True
        return joined.ravel()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces, means, byte_ids = [], [], np.zeros(256, np.int32)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                means.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                means.append(b"")
            else:
                pieces.append((piece, i))
                means.append(piece.replace(chr(BLANK), " ").encode())
        codes = np.frombuffer("".join(p for p, _ in pieces).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) for p, _ in pieces])
        keys = span_hashes(prefix_sums(mix(codes)), np.append(0, ends[:-1]), ends)
        scores = -np.log(np.arange(len(pieces)) + 10.0).astype(np.float32)
        order = np.argsort(keys)
        return cls(
            keys[order], np.array([i for _, i in pieces], np.int32)[order], scores[order], byte_ids,
            np.frombuffer(b"".join(means), np.uint8), np.append(0, np.cumsum([len(m) for m in means])),
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that ids stand for."""
        starts, lengths = self.offsets[ids], self.offsets[np.asarray(ids) + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        return self.data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


def unit_starts(block: Block, vocabulary: Vocabulary) -> np.ndarray:
    """Where units begin: at texts, and at characters that no piece joins to the one before."""
    starts = np.zeros(len(block.data), bool)
    pairs = block.data[:-1].astype(np.uint16) << np.uint16(8) | block.data[1:]
    starts[1:] = ~vocabulary.joined[pairs]
    starts[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
    return np.flatnonzero(starts)


class Lattice:
    """Lattices of distinct units: for each character, the pieces of every length that begin there."""

    def __init__(self, units: pa.Array, vocabulary: Vocabulary):
        codes = np.frombuffer("".join(units.to_pylist()).encode("utf-32-le"), np.uint32).copy()
        lengths = np.array(pc.utf8_length(units), np.int64)
        ends = np.cumsum(lengths)
        n = len(codes)
        self.first = ends - lengths
        self.left = (np.repeat(ends, lengths) - np.arange(n)).astype(np.int32)
        self.vocabulary, self.raw = vocabulary, codes.copy()
        codes[self.raw == BLANK] = 0xFFFFFFFF
        codes[self.raw == 32] = BLANK
        prefix = prefix_sums(mix(codes))
        hits = []
        for size in range(1, LONGEST + 1):
            at = np.flatnonzero(self.left >= size)
            key = span_hashes(prefix, at, at + size)
            maybe = vocabulary.seen[key >> np.uint64(64 - SEEN_BITS)]
            at, key = at[maybe], key[maybe]
            where = np.minimum(np.searchsorted(vocabulary.keys, key), len(vocabulary.keys) - 1)
            hit = vocabulary.keys[where] == key
            hits.append((at[hit], where[hit]))
        # As wide as the longest piece found.
        self.width = longest = max([size for size, (at, _) in enumerate(hits, 1) if len(at)], default=1)
        scores = np.full((n, longest), -np.inf, np.float32)
        self.piece = np.full((n, longest), -1, np.int32)
        for size, (at, where) in enumerate(hits[:longest]):
            scores[at, size] = vocabulary.scores[where]
            self.piece[at, size] = vocabulary.ids[where]
        scores[self.piece[:, 0] < 0, 0] = UNKNOWN_SCORE

        # Total weight from each node to its unit's end, for all nodes that are equally far from it at once.
        order = np.argsort(self.left, kind="stable")
        steps = np.searchsorted(self.left[order], np.arange(1, int(self.left.max(initial=0)) + 2))
        total = np.zeros(n + longest)
        self.upto = np.empty((n, longest), np.float32)
        for far, (a, b) in enumerate(zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True), 1):
            if a == b:
                continue
            own, width = order[a:b], min(far, longest)
            w = scores[own, :width] + total[own[:, None] + np.arange(1, width + 1)]
            if far <= longest:
                w[:, -1] = scores[own, width - 1]
            top = w.max(axis=1, keepdims=True)
            share = np.cumsum(np.exp(w - top), axis=1)
            total[own] = top[:, 0] + np.log(share[:, -1])
            share /= share[:, -1:]
            share[:, -1] = 2.0
            self.upto[own, :width] = share
            self.upto[own, width:] = 2.0
        self.total = total
        self.scores = scores

    def sample(self, unit: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One segmentation for each unit: all ids, where each unit's ids begin, and log probabilities."""
        node, who = self.first[unit], np.arange(len(unit))
        count, log_p = np.zeros(len(unit), np.int64), -self.total[node]
        taken, step = [], 0
        while len(who):
            chance = ((mix(seed[who] + np.uint64(step)) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)
            size = (chance[:, None] >= self.upto[node]).sum(axis=1)
            piece = self.piece[node, size]
            log_p[who] += self.scores[node, size]
            bare = np.flatnonzero(piece < 0)
            taken.append((who, count[who], piece, bare, node[bare]))
            count[who] += 1
            count[who[bare]] += self._wide(node[bare]) - 1
            node = node + size + 1
            more = size + 1 < self.left[node - size - 1]
            who, node = who[more], node[more]
            step += 1
        begins = np.append(0, np.cumsum(count))
        ids = np.empty(begins[-1], np.int32)
        for who, at, piece, bare, node in taken:
            at = begins[who] + at
            ids[at] = piece
            # A character without a piece is written as its bytes.
            codes, places = self.raw[node], at[bare]
            ids[places] = self.vocabulary.byte_ids[np.minimum(codes, 127)]
            for k in np.flatnonzero(codes > 127).tolist():
                spelled = chr(codes[k]).encode()
                ids[places[k] : places[k] + len(spelled)] = self.vocabulary.byte_ids[list(spelled)]
        return ids, begins, np.minimum(log_p, 0.0)

    def avoid(self, unit: int, chance: np.ndarray, gone: dict) -> tuple[np.ndarray, float]:
        """A segmentation of one unit that is not among gone, drawn exactly, however little probability is left."""
        node = int(self.first[unit])
        begin = node
        open_ = {path: p + self.total[begin] for path, p in gone.items()}
        ids, score = b"", 0.0
        for draw in chance:
            left = int(self.left[node])
            edges, weights = [], []
            for size in range(1, min(left, self.width) + 1):
                own = float(self.scores[node, size - 1])
                if own == -np.inf:
                    continue
                piece = self.piece[node, size - 1]
                spelled = self.vocabulary.byte_ids[list(chr(self.raw[node]).encode())] if piece < 0 else piece
                path = ids + np.asarray(spelled, np.int32).tobytes()
                rest = 0.0 if size == left else self.total[node + size]
                spent = sum(np.exp(p - score - self.total[node]) for x, p in open_.items() if x.startswith(path))
                edges.append((path, own, size))
                weights.append(max(np.exp(own + rest - self.total[node]) - spent, 0.0))
            upto = np.cumsum(weights)
            ids, own, size = edges[min(int(np.searchsorted(upto, draw * upto[-1], "right")), len(edges) - 1)]
            score += own
            node += size
            if size == left:
                break
        return np.frombuffer(ids, np.int32), float(score - self.total[begin])

    def _wide(self, node: np.ndarray) -> np.ndarray:
        """UTF-8 bytes of the character at each node."""
        code = self.raw[node]
        return 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)


def redraw(lattice: Lattice, wanted: list[tuple[int, int, dict]]) -> list[tuple[np.ndarray, float]]:
    """For each (unit, seed, banned segmentations), a segmentation that is not banned, by repeated draws of all together; what they miss is drawn alone."""
    found: list = [None] * len(wanted)
    open_, tries = list(range(len(wanted))), 0
    for copies in (8, 64) if open_ else ():
        unit = np.repeat(np.array([wanted[i][0] for i in open_]), copies)
        seed = np.repeat(np.array([wanted[i][1] for i in open_], np.uint64), copies)
        turn = np.tile(np.arange(tries, tries + copies, dtype=np.uint64), len(open_))
        ids, begins, log_p = lattice.sample(unit, mix(seed ^ (turn << np.uint64(24))))
        for n, i in enumerate(open_):
            for at in range(n * copies, (n + 1) * copies):
                cut = ids[begins[at] : begins[at + 1]]
                if cut.tobytes() not in wanted[i][2]:
                    found[i] = (cut.copy(), float(log_p[at]))
                    break
        tries += copies
        open_ = [i for i in open_ if found[i] is None]
        if not open_:
            break
    for i in open_:
        unit, seed, gone = wanted[i]
        steps = np.arange(int(lattice.left[lattice.first[unit]]), dtype=np.uint64)
        found[i] = lattice.avoid(unit, (mix(mix(np.array([seed], np.uint64)) + steps) >> np.uint64(11)) * 2.0**-53, gone)
    return found


def log_rest(p: np.ndarray | float) -> np.ndarray:
    """log(1 - p); minus infinity where nothing is left."""
    with np.errstate(divide="ignore"):
        return np.log(np.where(np.asarray(p) < 1 - 1e-12, 1 - np.asarray(p), 0.0))


def gumbel_below(mass: np.ndarray, bound: float, seed: int) -> np.ndarray:
    """Highest perturbed value in regions of log probability mass, known to lie below bound."""
    noise = -np.log(((mix(np.arange(len(mass), dtype=np.uint64) + np.uint64(seed)) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
    return mass - np.log(np.exp(mass - bound) + noise)


def distinct_samples(unit: np.ndarray, passes: list, lo: int, hi: int, key: int, k: int) -> Generator:
    """Up to k segmentations of the units lo to hi: ids, log probability and log inclusion probability.

    passes are independent segmentations of all units. Where a region needs a unit
    cut in a way not seen yet, its unit, a seed and the cuts seen are yielded, and
    the new cut is sent back; so one redraw serves all texts of a block.
    """

    def own_ids(turn: int, a: int, b: int) -> np.ndarray:
        ids, begins, _ = passes[turn]
        return ids[begins[a] : begins[b]]

    top = float(gumbel_below(np.zeros(1), np.inf, key ^ 0x5DEECE66D)[0])
    # A sample: the ids of its beginning, the unit where its free rest starts, the pass that the rest comes from.
    samples = [(np.zeros(0, np.int32), lo, 0, passes[0][2][lo:hi], top)]
    regions: list[tuple[np.ndarray, int, int, dict]] = []
    while True:
        _, start, _, log_p, value = samples[-1]
        mass = (np.append(0.0, np.cumsum(log_p))[:-1] + log_rest(np.exp(log_p)))[start - lo :]
        regions.append((gumbel_below(mass, value, (key + len(regions) * 0x9E3779B9) & (2**63 - 1)), len(samples) - 1, start, {}))
        values, parent, first, banned = max(regions, key=lambda r: r[0].max(initial=-np.inf))
        threshold = float(values.max(initial=-np.inf))
        if len(samples) == k or threshold == -np.inf:
            break
        j = int(np.argmax(values))
        at = first + j
        head, start, turn, log_p, _ = samples[parent]
        gone = banned.setdefault(j, {own_ids(turn, at, at + 1).tobytes(): float(log_p[at - lo])})
        cut, cut_p = yield int(unit[at]), (key * 31 + (at - lo) * 8191 + len(samples)) & (2**63 - 1), gone
        gone[cut.tobytes()] = cut_p
        left = log_p[: at - lo].sum() + log_rest(sum(np.exp(p) for p in gone.values()))
        values[j] = gumbel_below(np.array([left]), threshold, (key + 31 * len(samples) + at - lo) & (2**63 - 1))[0]
        turn_new = len(samples)
        new_p = np.concatenate([log_p[: at - lo], [cut_p], passes[turn_new][2][at + 1 : hi]])
        samples.append((np.concatenate([head, own_ids(turn, start, at), cut]), at + 1, turn_new, new_p, threshold))
    out = []
    for head, start, turn, log_p, _ in samples:
        total = float(log_p.sum())
        gap = total - threshold
        chance = gap if gap < -30 else 0.0 if gap > 5 else float(np.log(-np.expm1(-np.exp(gap))))
        out.append((np.concatenate([head, own_ids(turn, start, hi)]), total, chance))
    return out


def sample_texts(lattice: Lattice, unit: np.ndarray, passes: list, bounds: np.ndarray, keys: np.ndarray, k: int) -> list:
    """distinct_samples for all texts, whose units lie between bounds."""
    found: list = [None] * len(keys)
    runs = {i: distinct_samples(unit, passes, int(bounds[i]), int(bounds[i + 1]), int(keys[i]), k) for i in range(len(keys))}
    answers: dict = dict.fromkeys(runs)
    while answers:
        wanted = {}
        for i, answer in answers.items():
            try:
                wanted[i] = runs[i].send(answer)
            except StopIteration as end:
                found[i] = end.value
        answers = dict(zip(wanted, redraw(lattice, list(wanted.values())), strict=True))
    return found


ROWS = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, n_bytes long, decoded boolean"


def sample_pieces(docs: DataFrame, vocabulary: Vocabulary, k: int = 2, seed: int = 11) -> DataFrame:
    """k distinct segmentations of each text, most favoured first.

    log_inclusion is the log probability that a draw of this kind includes the
    segmentation; decoded tells that the ids give the text back.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    keyed = small_batches(docs).select(F.col("doc_id").cast("long"), F.xxhash64(F.lit(seed), "doc_id").alias("key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = held.value
        for batch in batches:
            for block in blocks(batch["text"], BLOCK):
                own = batch.slice(block.first_row, len(block))
                keys = (np.array(own["key"], np.int64).view(np.uint64) >> np.uint64(2)).astype(np.int64)
                starts = unit_starts(block, vocabulary)
                bounds = np.searchsorted(starts, block.bounds)
                texts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(block.data))), pa.py_buffer(np.ascontiguousarray(block.data)))
                coded = texts.dictionary_encode()
                lattice, unit = Lattice(coded.dictionary, vocabulary), np.array(coded.indices)
                place = np.arange(len(unit)) - np.repeat(bounds[:-1], np.diff(bounds))
                base = mix(np.repeat(keys, np.diff(bounds)).astype(np.uint64) + (place.astype(np.uint64) << np.uint64(20)))
                passes = [lattice.sample(unit, base + np.uint64((turn * 0x9E3779B97F4A7C15) % 2**64)) for turn in range(k)]
                samples = sample_texts(lattice, unit, passes, bounds, keys, k)
                rows: list[tuple] = []
                for i, doc_id in enumerate(own["doc_id"].to_pylist()):
                    text = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes()
                    for n, (ids, log_p, chance) in enumerate(samples[i]):
                        rows.append((doc_id, n, ids, log_p, chance, len(text), vocabulary.decode(ids) == text))
                    if i % 512 == 511 or i == len(block) - 1:
                        yield _batch(rows)
                        rows = []

    return keyed.mapInArrow(run, ROWS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, sample, ids, log_p, chance, size, decoded = zip(*rows, strict=True)
    lists = pa.ListArray.from_arrays(np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32), np.concatenate(ids))
    plain = [pa.array(x, t) for x, t in ((doc_id, pa.int64()), (sample, pa.int32()), (log_p, pa.float64()), (chance, pa.float64()), (size, pa.int64()), (decoded, pa.bool_()))]
    return pa.RecordBatch.from_arrays([*plain[:2], lists, *plain[2:]], names=[x.split()[0] for x in ROWS.split(", ")])


def default_vocabulary() -> Vocabulary:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sample_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_vocabulary())
