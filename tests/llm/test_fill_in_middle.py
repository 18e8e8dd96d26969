"""Fill-in-middle against plain slicing of each text, and the exact way back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from panelscore.llm.fill_in_middle import SkipList, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_result(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_slicing(spark, docs, rows, no_docs):
    texts = [(r[0], r[1]) for r in rows]
    # Texts that quote marks, made up for the test, and one of two million characters.
    texts += [(1000 + i, t) for i, t in enumerate(["a <P> b", "x <M>", "<S", "P> <", "<", ">", " lead", "tail \n", "é" * 5, "a b c"] * 12)]
    texts += [(5000 + i, "long Wörter \n" * 150_000) for i in range(6)] + [(None, "no number here")]
    found = fill_in_middle(spark.createDataFrame(texts, "doc_id long, text string").repartition(5)).withColumn("back", restored("output", "form")).collect()
    assert len(found) == len(texts)
    own = {(r.doc_id, r.back): (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found}
    assert own == {(i, t or ""): plain_result(i, t) for i, t in texts}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0


def test_rates(docs):
    assert {r.form for r in fill_in_middle(docs, cut_pct=0).collect()} == {"plain"}
    forms = fill_in_middle(docs, cut_pct=100, spm_pct=0).where(F.length("output") > 0).select("form").distinct().collect()
    assert {r.form for r in forms} == {"psm"}


def test_skip_list_reaches_every_rank():
    chars = np.random.default_rng(1).integers(1, 9, 5000)
    index = SkipList(np.ones(5000, np.int64), chars)
    assert len(index.lanes) == 4
    assert np.array_equal(index.reach(np.arange(5001)), np.append(0, np.cumsum(chars)))
    assert SkipList(np.zeros(0, np.int64), np.zeros(0, np.int64)).reach(np.zeros(2, np.int64)).tolist() == [0, 0]
