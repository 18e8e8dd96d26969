"""Sampled segmentations: exact decoding, distinct samples, and the right distribution."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.llm.subword_sampling import Vocabulary, default_vocabulary, sample_pieces
from panelscore.llm.text_arrays import mix, prefix_sums, span_hashes


def small_vocabulary(pieces: dict[str, float]) -> Vocabulary:
    """Ids 0-255 are bytes, then the given pieces with their scores."""
    codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(p) for p in pieces])
    keys = span_hashes(prefix_sums(mix(codes)), np.append(0, ends[:-1]), ends)
    order = np.argsort(keys)
    means = [bytes([i]) for i in range(256)] + [p.replace("▁", " ").encode() for p in pieces]
    return Vocabulary(
        keys[order], (256 + np.arange(len(pieces), dtype=np.int32))[order], np.array(list(pieces.values()))[order], np.arange(256, dtype=np.int32),
        np.frombuffer(b"".join(means), np.uint8), np.append(0, np.cumsum([len(m) for m in means])),
    )


def test_every_text_comes_back_and_samples_differ(docs, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = sample_pieces(docs, default_vocabulary(), k=3).collect()
    assert all(r.decoded for r in found) and {r.doc_id for r in found} == {r[0] for r in rows}
    by = {}
    for r in found:
        by.setdefault(r.doc_id, []).append(r)
    for doc_id, text, *_ in rows:
        own = by[doc_id]
        assert len({tuple(r.ids) for r in own}) == len(own)
        assert len(own) == (1 if not text else 3) or len(text) < 10
    again = sample_pieces(docs.repartition(5), default_vocabulary(), k=3).collect()
    assert sorted((r.doc_id, r.sample, r.ids) for r in found) == sorted((r.doc_id, r.sample, r.ids) for r in again)


def test_samples_follow_the_distribution_without_replacement(spark):
    vocabulary = small_vocabulary({"▁": -1.0, "a": -1.0, "b": -1.5, "ab": -1.2, "▁a": -0.7, "ba": -2.0})
    cuts = {("ab", "▁a"): -1.9, ("ab", "▁", "a"): -3.2, ("a", "b", "▁a"): -3.2, ("a", "b", "▁", "a"): -4.5}
    total = np.logaddexp.reduce(list(cuts.values()))
    p = {c: float(np.exp(s - total)) for c, s in cuts.items()}
    names = {256 + i: x for i, x in enumerate(["▁", "a", "b", "ab", "▁a", "ba"])}
    n = 6000
    found = sample_pieces(spark.range(n).select(F.col("id").alias("doc_id"), F.lit("ab a").alias("text")), vocabulary, k=2).collect()
    drawn = {(r.doc_id, r.sample): tuple(names[i] for i in r.ids) for r in found}
    assert len(drawn) == 2 * n
    first, pairs = Counter(drawn[i, 0] for i in range(n)), Counter((drawn[i, 0], drawn[i, 1]) for i in range(n))
    for a in cuts:
        assert first[a] / n == pytest.approx(p[a], abs=0.025)
        for b in cuts:
            assert pairs[a, b] / n == pytest.approx(0 if a == b else p[a] * p[b] / (1 - p[a]), abs=0.025)
    for r in found:
        assert np.exp(r.log_prob) == pytest.approx(p[drawn[r.doc_id, r.sample]]) and r.log_inclusion <= 0
    # Weighted by 1 / inclusion probability, the samples estimate the number of segmentations without bias.
    weights = [np.exp(r.log_prob - r.log_inclusion) for r in found]
    assert sum(weights) / n == pytest.approx(1, abs=0.03)


def test_fewer_segmentations_than_asked_for_and_an_empty_table(spark, no_docs):
    vocabulary = small_vocabulary({"a": -1.0, "aa": -1.0})
    texts = spark.createDataFrame([(1, "aa"), (2, "a"), (3, "\n\x00"), (4, None)], "doc_id long, text string")
    found = {(r.doc_id, tuple(r.ids)): r.log_inclusion for r in sample_pieces(texts, vocabulary, k=5).collect()}
    assert found == {(1, (256, 256)): 0.0, (1, (257,)): 0.0, (2, (256,)): 0.0, (3, (10, 0)): 0.0, (4, ()): 0.0}
    assert sample_pieces(no_docs, vocabulary).count() == 0
