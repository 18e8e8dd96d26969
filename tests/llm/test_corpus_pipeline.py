"""The pipeline's stages on the small corpus, one after the other."""

from __future__ import annotations

import os

import pytest

from corpus_pipeline import STAGES


def test_stages_follow_on_each_other(spark, docs, no_docs, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    now, counts = docs.unionByName(docs), []
    for name, stage in STAGES[:-1]:
        now = stage(spark, now, "").cache()
        assert now.columns == docs.columns, name
        counts.append((now.count(), now.select("doc_id").distinct().count()))
    assert counts[0][0] == 2 * counts[0][1] and counts[1][0] == counts[1][1] < counts[0][1] and counts[2][1] <= counts[1][1]
    pieces = STAGES[-1][1](spark, now, "")
    assert pieces.where("not decoded").count() == 0 and pieces.select("doc_id").distinct().count() == counts[3][1]
    for _, stage in STAGES:
        assert stage(spark, no_docs, "").count() == 0
