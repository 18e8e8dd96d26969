"""Mixing: targets by weight, words near the targets, whole copies and unequal chances."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from panelscore.llm.source_mix import mix_sources, source_targets


def test_targets_stop_at_the_cap_and_share_the_excess():
    assert list(source_targets([100, 100, 100], [3, 1, 2], 1.5, 2)) == [200, pytest.approx(83.333, abs=1e-2), pytest.approx(166.667, abs=1e-2)]
    assert list(source_targets([0, 10], [3, 1], 1.5, 2)) == [0, 15]
    assert list(source_targets([], [], 1.5, 2)) == []


def test_every_source_comes_near_its_target(docs, rows):
    found = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])) and 0 <= r.taken <= 2 * r["size"]
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        largest = max(r["size"] for r in own)
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest / 2 + 1
    assert sorted(found) == sorted(mix_sources(docs.repartition(7)).collect())


def test_preferred_documents_are_drawn_more_often(spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("w " * 10).alias("text"), F.lit("s").alias("source"))
    found = mix_sources(many, share=0.3, preference=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    drawn = {r.even: r.n for r in found.groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.sum("copies").alias("n")).collect()}
    assert drawn[True] + drawn[False] == 1200 and 2 < drawn[True] / drawn[False] < 4


def test_an_empty_table(no_docs):
    assert mix_sources(no_docs).count() == 0
