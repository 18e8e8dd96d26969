"""Language identification on invented languages: held-out accuracy and rejection."""

from __future__ import annotations

import base64
import random
import string

import pytest
from pyspark.sql import functions as F

from panelscore.llm.language_id import held_out, identify_languages, learn_languages

SYLLABLES = {"aa": ["the", "ing", "and", "er"], "bb": ["ción", "los", "que", "ado"], "cc": ["sch", "über", "keit", "ein"]}


@pytest.fixture(scope="module")
def texts(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        lang = ["aa", "bb", "cc"][i % 3]
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(4, 80))]
        text = " ".join(words)
        rows.append((i, text.upper() if i % 7 == 0 else text, lang if i % 5 else None, lang, 0.5))
    rows += [(600, None, "aa", "und", 0.5), (601, "", "bb", "und", 0.5), (602, "12 34 !!", "cc", "und", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string, score double")


def test_held_out_texts_get_their_language(texts):
    found = identify_languages(texts, learn_languages(texts)).where(held_out(F.col("doc_id")) | (F.col("truth") == "und")).collect()
    assert len(found) > 100 and all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == r.truth and r.rejected == (r.truth == "und") for r in found)


def test_a_text_unlike_all_languages_is_rejected(spark, texts):
    rng = random.Random(1)
    text = " ".join("".join(rng.choices("жђкщюяфывџњљ", k=6)) for _ in range(60))
    odd = spark.createDataFrame([(1, text), (2, "жђк")], "doc_id long, text string")
    assert {r.doc_id: r.rejected for r in identify_languages(odd, learn_languages(texts)).collect()} == {1: True, 2: False}


def test_strings_of_random_letters_are_rejected_and_short_texts_are_not(spark):
    """The languages, the odd documents labelled with them and the random strings are made up for this test."""
    rng = random.Random(8)
    letters = lambda n: " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(n))
    words = {lang: ["".join(rng.choice(first) + rng.choice(second) for _ in range(rng.randint(1, 4))) for _ in range(400)]
             for lang, first, second in (("aa", "bdgklmnprst", "aeio"), ("bb", ["sch", "v", "tr", "z", "h", "n", "r"], ["ij", "u", "oe", "en", "a"]))}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, text(lang, rng.choice([15, 40, 150, 400])), lang) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    rows += [(300 + i, letters(25), ("aa", "bb")[i % 2]) for i in range(8)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    noise = [x for n in (400, 3000, 20000) for x in (letters(n // 6), base64.b64encode(rng.randbytes(n)).decode(), rng.randbytes(n).hex())]
    clean = [text(lang, n) for lang in words for n in (12, 20, 60, 1000) for _ in range(10)]
    found = identify_languages(spark.createDataFrame(list(enumerate(noise + clean)), "doc_id long, text string"), model).collect()
    assert {r.doc_id for r in found if r.rejected} == set(range(len(noise)))


def test_no_labels_odd_rows_and_an_empty_table(docs, no_docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert learn_languages(unlabelled) is None
    assert {r.lang_pred for r in identify_languages(unlabelled, None).collect()} == {"und"}
    model = learn_languages(docs)
    assert identify_languages(docs, model).count() == len(rows)
    assert identify_languages(no_docs, model).count() == 0
