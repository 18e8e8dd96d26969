"""Whole texts of an Arrow batch as flat numpy arrays: bytes, words, lines and their hashes.

Texts are never cut: a block holds as many whole texts as fit, at least one.
Hashes are 64-bit polynomial hashes read off one prefix sum, so the hash of any
span costs two lookups. They do not depend on the block a text lies in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = np.array(values, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_CODE = np.arange(256, dtype=np.int64)
_LOWER = np.where((_CODE >= 65) & (_CODE <= 90), _CODE + 32, _CODE)
#: A random value for each byte; LOWER_VALUES treats A-Z as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
LOWER_VALUES = BYTE_VALUES[_LOWER]


def power_table(n: int, way: str) -> np.ndarray:
    if len(_powers[way]) < n:
        step = np.full(max(n, BLOCK_BYTES + 1), _BASE if way == "up" else _BASE_INVERSE, np.uint64)
        step[0] = 1
        _powers[way] = np.cumprod(step)
    return _powers[way][:n]


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Prefix sums from which span_hashes reads the hash of any span of data."""
    return prefix_sums(values[data])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """As prefix_hashes, from one 64-bit value for each item."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power_table(len(values), "up"), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end): equal spans have equal hashes wherever they lie."""
    return (prefix[ends] - prefix[starts]) * power_table(len(prefix), "down")[starts]


@dataclass
class Block:
    """Some whole texts, one after the other; text i is data[bounds[i]:bounds[i + 1]]."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """For each text, the sum of flags over its bytes."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and first-span indices by text of the maximal runs of inside; none crosses a text."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(self.bounds) > 0)
        at = self.bounds[filled]
        first[at] = inside[at]
        at = self.bounds[filled + 1] - 1
        last[at] = inside[at]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(~IS_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The non-empty pieces between line feeds."""
        return self.spans(self.data != 10)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in blocks of about limit bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of size consecutive word hashes."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = out * _BASE + words[k : k + len(out)]
    return mix(out)


class KeyCounter:
    """Counts 64-bit keys, holding about limit distinct keys at most between calls of take()."""

    def __init__(self, limit: int = 2_000_000):
        self.limit, self.held, self.parts = limit, 0, []

    def add(self, keys: np.ndarray) -> bool:
        """Count keys; True when it is time to take()."""
        self.parts.append(np.unique(keys, return_counts=True))
        self.held += len(self.parts[-1][0])
        if self.held > self.limit:
            self._merge()
        return self.held > self.limit // 2

    def _merge(self) -> None:
        if len(self.parts) > 1:
            keys = np.concatenate([k for k, _ in self.parts])
            order = np.argsort(keys)
            keys, counts = keys[order], np.concatenate([n for _, n in self.parts])[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            self.parts = [(keys[first], np.add.reduceat(counts, first))]
            self.held = len(first)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys and their counts so far; counting starts anew."""
        self._merge()
        keys, counts = self.parts[0] if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.parts, self.held = [], 0
        return keys, counts


class KeyTable:
    """Looks up a number for each of many 64-bit keys at once; keys are distinct."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.layers = []
        while len(keys):
            bits = max(4, int(2 * len(keys) - 1).bit_length())
            slot = self._slots(keys, len(self.layers), bits)
            _, first = np.unique(slot, return_index=True)
            held, found = np.zeros(1 << bits, np.uint64), np.full(1 << bits, np.nan, np.float32)
            held[slot[first]], found[slot[first]] = keys[first], values[first]
            self.layers.append((bits, held, found))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]

    @staticmethod
    def _slots(keys: np.ndarray, layer: int, bits: int) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * (_BASE + np.uint64(2 * layer))) >> np.uint64(64 - bits)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values, NaN for keys that the table lacks."""
        out = np.full(len(keys), np.nan, np.float32)
        left = None
        for layer, (bits, held, found) in enumerate(self.layers):
            own = keys if left is None else keys[left]
            slot = self._slots(own, layer, bits)
            hit = (held[slot] == own) & ~np.isnan(found[slot])
            if left is None:
                out[hit] = found[slot[hit]]
                left = np.flatnonzero(~hit)
            else:
                out[left[hit]] = found[slot[hit]]
                left = left[~hit]
            if not len(left):
                break
        return out
