"""Quality rules against a plain count of each text."""

from __future__ import annotations

import re
from collections import Counter

from panelscore.llm.line_quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_a_plain_count(docs, rows):
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        r, n = found[doc_id], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, text
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert r.kept == (not r.base_failed)


def test_a_document_made_of_common_lines_is_rejected(spark):
    common = "\n".join(f"Shared line number {w} with a few more words in it" for w in "abcdefg")
    own = [" ".join(f"{chr(97 + i // 26)}{chr(97 + i % 26)}{chr(97 + k % 26)}{k // 26}" for k in range(60)) for i in range(40)]
    rows = [(i, own[i] if i < 15 else common if i == 39 else f"{common.upper()}\n{own[i]}", "host") for i in range(40)]
    kept = {r.doc_id: (r.kept, r.n_removed_words) for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] == (True, 0) for i in range(15))
    assert all(kept[i][1] == 77 for i in range(15, 40))
    assert not kept[39][0] and not kept[20][0]


def test_repeated_rows_and_an_empty_table(docs, no_docs, rows):
    assert judge_quality(no_docs).count() == 0
    twice = judge_quality(docs.unionByName(docs)).groupBy("doc_id").count().collect()
    assert {r["count"] for r in twice} == {2} and len(twice) == len(rows)
