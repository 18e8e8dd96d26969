"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from panelscore.llm import shingle_join
from panelscore.llm.shingle_join import join_shingles


def plain_sets(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    return sets


def plain_components(sets):
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def check(spark, texts, **options):
    sets = plain_sets(texts)
    found = join_shingles(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), **options).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_components(sets)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_odd_rows_match_all_pairs(spark, rows):
    check(spark, {r[0]: r[1] for r in rows})


@pytest.mark.parametrize("common", [1000, 5])
def test_near_copies_around_the_threshold(spark, monkeypatch, common):
    """Chains of edits, shared passages and short texts; also with a passage counted as common early."""
    monkeypatch.setattr(shingle_join, "COMMON", common)
    monkeypatch.setattr(shingle_join, "TREE_ROWS", 200)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    passage, texts = [word() for _ in range(30)], {}
    for family in range(25):
        base = [word() for _ in range(rng.choice([4, 12, 60, 150, 400]))] + (passage if family % 2 else [])
        for _ in range(8):
            copy = list(base)
            for at in rng.sample(range(len(copy)), max(0, len(copy) // rng.choice([25, 35, 50, 1000]))):
                copy[at] = word()
            texts[3000 - len(texts)] = " ".join(copy)
            base = copy if rng.random() < 0.3 else base
    check(spark, texts)


def test_large_groups_of_near_copies_are_compared_in_parts(spark):
    """Two groups of differing copies of one text, too far apart to link, and texts that link only some of them."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base, texts = [word() for _ in range(200)], {}
    other = [word() if i < 40 else w for i, w in enumerate(base)]
    for i in range(500):
        copy = list(base if i % 2 else other)
        for at in rng.sample(range(40, 200), rng.choice([1, 1, 2, 5])):
            copy[at] = word()
        texts[(i * 7919) % 10_007] = " ".join(copy)
    check(spark, texts, part=16)


def test_no_part_of_the_work_lists_all_pairs_of_a_key():
    n = 6000
    same = np.ones((n, shingle_join.SIGNATURE_WORDS), np.uint64)
    parts = [len(a) for a, _ in shingle_join.tree_pairs(np.zeros(n, np.int64), np.full(n, 16), same, np.arange(n))]
    assert sum(parts) == n * (n - 1) // 2 and max(parts) <= shingle_join.NODE_PAIRS
    cut = shingle_join.parts_of(np.zeros(n, np.int64), 256, 128)
    assert np.bincount(cut).max() == 256 and sum(len(a) for a, _ in shingle_join.tree_pairs(cut, np.full(n, 16), same, np.arange(n))) < n * 128


def test_an_empty_table(no_docs):
    assert join_shingles(no_docs).count() == 0
