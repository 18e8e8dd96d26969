"""A small made-up corpus with copies, near copies, odd rows and clashing extra columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, words string, size long, key long"


def sentence(rng: random.Random, n: int) -> str:
    syllables = ["ta", "re", "Mo", "li", "en", "Über", "ñu", "st", "and", "the", "x1"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", " ", ", ", ".\n", "  ", "\t"]) for w in words)


def corpus_rows() -> list[tuple]:
    rng = random.Random(5)
    passage = sentence(rng, 60)
    texts: list[str | None] = [sentence(rng, rng.choice([3, 20, 80, 200])) for _ in range(40)]
    for i in range(0, 12):
        words = texts[i].split(" ")
        for at in rng.sample(range(len(words)), max(1, len(words) // rng.choice([15, 30, 60]))):
            words[at] = rng.choice(["changed", "new", "words"])
        texts.append(" ".join(words))
    texts += [texts[3], texts[3], texts[7]]
    texts += [sentence(rng, 30) + passage + sentence(rng, 30) for _ in range(5)]
    texts += [None, "", " \n\t ", "one", "one", "two words", "now▁here ▁", "... 123 ???", "#*$% & |<>", "a" * 1500, "ab " * 600, "same line here\n" * 30]
    texts += [sentence(rng, 9000), "日本語 テキスト", "é \U0001F600 ok", None]
    langs = ["en", "fr", None]
    return [
        (i, t, langs[i % 3], [None, "a", "b", "A"][i % 4], 0 if t is None else len(t), "clash", -1, 7) for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return corpus_rows()


@pytest.fixture(scope="session")
def docs(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS)
