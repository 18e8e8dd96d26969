"""Chat formatting by columnar byte assembly.

A conversation becomes one text: each turn is <|im_start|>role, a line feed, its
text, <|im_end|> and a line feed. Control strings inside texts get a backslash
after "<", which reading back removes, so every text survives. The loss mask
covers the text of assistant turns.

For a batch of turns numpy computes segment lengths, cumulative offsets and one
gather index, and copies headers and contents into one preallocated buffer.
Turns stream through in order, so a conversation of any length comes out as
several parts and never sits in memory whole.

Nulls: a null role or text is empty, rows without conv_id form one conversation,
null turns come first. Repeated rows are turns of their own; turns with equal
numbers are ordered by role, then text. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelscore.llm.storage import small_batches

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
PARTS = "conv_id long, formatted string, loss_starts array<long>, loss_lengths array<long>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    """Put a backslash into everything that reads like the start of a control string."""
    return pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def assemble(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Format turns sorted by conversation: one row for each conversation in the batch."""
    roles, texts = pc.replace_substring(escape(batch["role"]), "\n", LINE), escape(batch["text"])
    head, mid, tail = (np.frombuffer(x.encode(), np.uint8) for x in (START, "\n", END + "\n"))
    (role_data, role_at), (text_data, text_at) = _bytes(roles), _bytes(texts)
    source = np.concatenate([head, mid, tail, role_data, text_data])
    n = len(batch)
    role_base = len(head) + len(mid) + len(tail)
    starts = np.empty((n, 5), np.int64)
    lengths = np.empty((n, 5), np.int64)
    for k, (at, size) in enumerate((
        (0, len(head)), (role_base + role_at[:-1], np.diff(role_at)), (len(head), len(mid)),
        (role_base + len(role_data) + text_at[:-1], np.diff(text_at)), (len(head) + len(mid), len(tail)),
    )):
        starts[:, k], lengths[:, k] = at, size
    ends = np.cumsum(lengths.ravel())
    begins = ends - lengths.ravel()
    out = np.empty(int(ends[-1]), np.uint8)
    np.take(source, np.repeat(starts.ravel() - begins, lengths.ravel()) + np.arange(len(out)), out=out)

    ids = batch["conv_id"]
    held, null = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False), pc.is_null(ids).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], (held[1:] != held[:-1]) | (null[1:] != null[:-1])]))
    turn_begins = begins.reshape(n, 5)
    offsets = np.append(turn_begins[first, 0], len(out))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out))
    # The mask counts bytes from the start of the conversation's part.
    said = np.flatnonzero(pc.equal(pc.fill_null(batch["role"], ""), "assistant").to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, said, "right") - 1
    bounds = np.searchsorted(said, np.append(first, n)).astype(np.int32)
    mask_starts = pa.ListArray.from_arrays(bounds, turn_begins[said, 3] - offsets[owner])
    mask_lengths = pa.ListArray.from_arrays(bounds, lengths[said, 3])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), formatted.cast(pa.string()), mask_starts, mask_lengths],
        names=["conv_id", "formatted", "loss_starts", "loss_lengths"],
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """Formatted conversations with their loss masks.

    The parts of a conversation are consecutive rows of one partition, in order;
    most conversations have one part. Masks are byte spans within the part.
    """
    ordered = small_batches(turns).select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (assemble(b) for b in batches if len(b))

    return ordered.mapInArrow(run, PARTS)


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]


def summarize_chats(parts: DataFrame) -> DataFrame:
    """Per conversation, what the formatted text says when read back: counts and digests of turns and loss text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in SUMMARY.split(", ")]
        now: list | None = None
        done: list[tuple] = []

        def close() -> tuple:
            conv, turns, digest, chars, loss, total = now
            return conv, turns, digest.hexdigest(), chars, loss.hexdigest(), total

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_starts", "loss_lengths")), strict=True):
                conv, formatted, starts, lengths = row
                if now is None or now[0] != conv:
                    if now is not None:
                        done.append(close())
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in TURN.findall(formatted):
                    now[1] += 1
                    now[2].update(f"{unescape(role.replace(LINE, chr(10)))}\n{unescape(text)}\n".encode())
                raw = formatted.encode()
                for start, length in zip(starts, lengths, strict=True):
                    text = unescape(raw[start : start + length].decode())
                    now[3] += len(text)
                    now[4].update(text.encode())
                now[5] += len(formatted)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done, strict=True), TYPES, strict=True)], names=names)
                done = []
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(close(), TYPES, strict=True)], names=names)

    return parts.mapInArrow(run, SUMMARY)
