"""Context-tree scores: probabilities sum to one, a plain tree agrees, word scores are exact."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.llm import context_tree
from panelscore.llm.context_tree import GRAMS, count_training, held_out, learn_bytes, log_kt, mix_levels, score_texts, weigh_levels


def plain_tree(counts: dict[str, tuple[int, int]], depth: int, context: str = "") -> float:
    """ln of the weighted probability of a context (nearest symbol last) by the recursion itself."""
    own = float(log_kt(np.array([counts[context][0]]), np.array([counts[context][1]]))[0])
    if len(context) == depth:
        return own
    return math.log(0.5 * math.exp(own) + 0.5 * math.exp(sum(plain_tree(counts, depth, c + context) for c in "AB" if c + context in counts)))


def test_kt_and_mixed_estimates_match_the_recursion():
    assert math.exp(log_kt(np.array([1.0]), np.array([1.0]))[0]) == pytest.approx(1 / 8)
    history = "ABBABABBBAABABBAABABABBB"
    counts: dict[str, tuple[int, int]] = {}
    for i in range(2, len(history)):
        for d in range(3):
            zeros, ones = counts.get(c := history[i - d : i], (0, 0))
            counts[c] = (zeros + (history[i] == "A"), ones + (history[i] == "B"))
    code = {c: sum(ord(x) << (8 * (len(c) - 1 - k)) for k, x in enumerate(c)) for c in counts}
    deepest = sorted((code[c], c) for c in counts if len(c) == 2)
    seen = np.array([counts[c] for _, c in deepest], float).T
    levels = weigh_levels(np.array([x for x, _ in deepest], np.uint64), seen, log_kt(*seen), 2, 0)
    one = list(mix_levels(levels, np.zeros(1), np.ones(1)))[2][0]
    found = {(2, x, 1): math.log10(p) for (x, c), p in zip(deepest, one, strict=True) if counts[c][1]}
    # The next symbol's probability is the ratio of the weighted probabilities with and without it.
    for last in ("AA", "AB", "BA", "BB"):
        more = {c: (a, b + 1) if last.endswith(c) else (a, b) for c, (a, b) in counts.items()}
        ratio = math.exp(plain_tree(more, 2) - plain_tree(counts, 2))
        if (2, code[last], 1) in found:
            assert 10 ** found[2, code[last], 1] == pytest.approx(ratio)


def test_word_scores_and_odd_rows(docs, rows):
    found = {r.doc_id: r for r in score_texts(docs, docs.where(~held_out(F.col("doc_id")))).collect()}
    out = {r.doc_id for r in docs.where(held_out(F.col("doc_id"))).collect()}
    tokens = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in rows}
    seen = Counter(t for i, ts in tokens.items() if i not in out for t in ts)
    spread = sum(seen.values()) + 0.5 * (len(seen) + 1)
    assert len(found) == len(rows)
    for i, ts in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(t in seen for t in ts), sum(seen.values()))
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 0.5) / spread) for t in ts))
        assert r.score < 0


def test_next_byte_probabilities_sum_to_one(docs):
    model = learn_bytes(count_training(docs).where(F.col("kind") == GRAMS))
    for before in (b"st an", b"\0\0\0\0\0", b"zzzzz", b"aaaaa", "éñü".encode()[:5]):
        context = int.from_bytes(before, "big") << 8
        log_p = model.score(np.arange(256, dtype=np.uint64) + np.uint64(context))
        assert np.sum(10 ** log_p.astype(float)) == pytest.approx(1, abs=1e-4)


def test_no_training_texts_repeated_rows_and_an_empty_table(docs, no_docs, rows):
    assert score_texts(no_docs, docs).count() == 0
    twice = score_texts(docs.unionByName(docs), no_docs).collect()
    assert len(twice) == 2 * len(rows) and {round(r.bits_per_byte, 4) for r in twice} == {8.0}


def test_scores_do_not_depend_on_how_many_contexts_a_task_holds(docs, monkeypatch):
    training = docs.where(~held_out(F.col("doc_id")))
    whole = {r.doc_id: r.score for r in score_texts(docs, training).collect()}
    monkeypatch.setattr(context_tree, "MAX_ENTRIES", 20)
    assert {r.doc_id: r.score for r in score_texts(docs, training).collect()} == pytest.approx(whole, rel=1e-5)
