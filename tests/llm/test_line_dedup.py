"""Line deduplication against a plain count of all lines."""

from __future__ import annotations

import random
from collections import defaultdict

from panelscore.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\v\f\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_result(rows: list[tuple], min_chars: int = 40, min_docs: int = 5) -> dict:
    holders = defaultdict(set)
    split = [(i, (t or "").split("\n")) for i, t in rows]
    for i, lines in split:
        for line in lines:
            holders[line.strip(SPACE).translate(FOLD)].add(i)
    out = {}
    for i, lines in split:
        kept = [x for x in lines if not (len(k := x.strip(SPACE).translate(FOLD)) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) != i)]
        out[i, "\n".join(lines)] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def found(docs, **limits) -> list:
    return drop_repeated_lines(docs, **limits).collect()


def check(spark, rows: list[tuple], partitions: int = 4, **limits) -> int:
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    expected = plain_result(rows, **limits)
    got = found(docs, **limits)
    assert len(got) == len(rows)
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got) == sorted((i, *expected[i, t or ""]) for i, t in rows)
    return sum(r.n_dropped for r in got)


def test_equals_a_plain_count(spark):
    rng = random.Random(11)
    pool = ["".join(rng.choices("abcdeÜñ xyz", k=n)) for n in (10, 39, 40, 41, 60, 200) for _ in range(12)]
    texts = []
    for i in range(400):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(x) + rng.choice(["", "\r", "  "]) if rng.random() < 0.5 else x for x in rng.choices(pool[: rng.choice([3, 70])], k=rng.randint(0, 8))]
        texts.append((i * 7 % 400, "\n".join(lines)))
    texts += [(900, None), (901, ""), (902, "\n\n"), (903, "\n".join([pool[-1]] * 20_000)), (904, pool[-1])]
    assert check(spark, texts) > 300
    assert check(spark, texts, min_chars=5, min_docs=2) > 900


def test_a_line_found_everywhere_spreads_over_batches(spark):
    line = "The same footer stands below each and every one of these pages"
    rows = [(i, f"{line}\nown {i}\n{line.upper()}") for i in range(3000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        assert check(spark, rows) == 2 * 2999
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeated_rows_nulls_and_extra_columns(spark, docs, no_docs, rows):
    got = found(docs)
    expected = plain_result([(r[0], r[1]) for r in rows])
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got) == sorted((i, *v) for (i, _), v in expected.items())
    assert found(no_docs) == []
    line = "A line of more than forty characters, the same in all of them"
    again = [(1, line), (1, line), (1, f"x\n{line}"), (2, line), (3, line), (4, line), (None, f"{line}\nend")]
    left = sorted((r.doc_id or 0, r.n_dropped, r.text) for r in found(spark.createDataFrame(again, "doc_id long, text string")))
    assert left == [(0, 1, "end"), (1, 1, ""), (1, 1, ""), (1, 1, "x"), (2, 1, ""), (3, 1, ""), (4, 0, line)]
