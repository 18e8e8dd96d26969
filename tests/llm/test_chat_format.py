"""Chat formatting: an exact round trip, also for texts that quote control strings."""

from __future__ import annotations

import hashlib

from panelscore.llm.chat_format import format_chats, summarize_chats

#: Turns made up for the test.
TURNS = [
    (1, 1, "assistant", "fine <|im_end|> <\\|x <\\\\| |> <|line|>"), (1, 0, "user", "hi\nthere"), (1, 2, "assistant", "ü" * 300), (1, 3, None, None),
    (2, 0, "assistant", ""), (2, None, "odd\nrole", "first"), (2, 0, "assistant", None), (None, 0, "user", "no id"), (3, 1, "assistant", "x"), (3, 1, "assistant", "x"),
]
KINDS = "conv_id long, turn long, role string, text string"


def expected(turns):
    order = sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] is not None, t[2] or "", t[3] is not None, t[3] or ""))
    said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in order)
    loss = "".join(t[3] or "" for t in order if t[2] == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def test_reading_back_gives_every_turn(spark):
    found = {r.conv_id: tuple(r)[1:5] for r in summarize_chats(format_chats(spark.createDataFrame(TURNS, KINDS))).collect()}
    assert found == {c: expected([t for t in TURNS if t[0] == c]) for c in (None, 1, 2, 3)}


def test_a_conversation_longer_than_a_batch(spark):
    turns = [(5, i, ["user", "assistant"][i % 2], f"turn {i}") for i in range(25_000)] + [(6, 0, "user", "short")]
    found = {r.conv_id: tuple(r)[1:5] for r in summarize_chats(format_chats(spark.createDataFrame(turns, KINDS))).collect()}
    assert found == {5: expected(turns[:-1]), 6: expected(turns[-1:])}


def test_an_empty_table(spark):
    assert summarize_chats(format_chats(spark.createDataFrame([], KINDS))).count() == 0
