"""Repeated text against a count of every string of 200 bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.llm import repeated_text
from panelscore.llm.repeated_text import remove_repeats


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        left = bytes(x for x, g in zip(d, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((len(d), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def check(spark, texts):
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in sorted(found, key=lambda r: r.doc_id)] == plain(texts)


def test_odd_rows_match_a_plain_count(spark, rows):
    check(spark, [r[1] for r in rows])


@pytest.mark.parametrize(("sort_rows", "crowd"), [(1 << 14, 1000), (50, 1000), (50, 5)])
def test_passages_of_all_lengths_and_edits(spark, monkeypatch, sort_rows, crowd):
    """Passages around 200 bytes between other text, near copies, and texts that repeat themselves."""
    monkeypatch.setattr(repeated_text, "SORT_ROWS", sort_rows)
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefg é", k=n))
    texts = []
    passages = [noise(n) for n in (170, 185, 195, 205, 230, 400, 900)]
    for _ in range(80):
        a = rng.choice(passages)
        cut = rng.randint(0, 40)
        texts.append(noise(rng.randint(0, 300)) + a[cut:] + noise(rng.randint(0, 300)) + rng.choice(["", a[: len(a) - cut]]))
    for _ in range(30):
        near = list(rng.choice(texts))
        for at in rng.sample(range(len(near)), len(near) // 150):
            near[at] = "X"
        texts.append("".join(near))
    check(spark, texts)


def test_other_columns_stay_and_an_empty_table(docs, no_docs, rows):
    found = remove_repeats(docs)
    assert found.columns[: len(docs.columns)] == docs.columns and found.where("text is null").count() == 2
    assert {tuple(r) for r in found.select("doc_id", "words", "key").collect()} == {(r[0], r[5], r[7]) for r in rows}
    assert remove_repeats(no_docs).count() == 0


def test_the_filter_of_anchors_grows_with_their_number(spark):
    """However many hashes are wanted, few others pass."""
    hashes = spark.range(3_000_000).select(F.xxhash64("id").alias("key"))
    wanted = repeated_text.hash_filter(hashes)
    inside, others = (np.array(spark.range(start, start + 50_000).select(F.xxhash64("id")).toPandas()).ravel().view(np.uint64) for start in (0, 5_000_000))
    assert repeated_text.in_filter(wanted, inside).all()
    assert repeated_text.in_filter(wanted, others).mean() < 0.01
