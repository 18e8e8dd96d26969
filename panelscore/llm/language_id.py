"""Language identification by nearest centroid.

A text is a vector of hashed n-grams of two to four bytes over its letters, in
lower case, weighted by TF-IDF and scaled to length one. Each language has a few
centroids, found by clustering a bounded sample of labelled documents. A text
gets the language of the centroid with the highest cosine. Cosines grow with the
number of distinct n-grams, so a text is rejected when it lies much farther from the
centroid than the language's sample documents of its size usually do, unless it has
too few n-grams for the distance to mean anything.

Nulls: a null text, or one without letters, is "und" with score 0 and rejected.
Rows without lang are classified but not learned from; with no labelled rows at
all every text is "und". Repeated rows are judged alike. Ties go to the language
that sorts first. Extra columns are ignored or passed through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from panelscore.llm.storage import small_batches, stored
from panelscore.llm.text_arrays import blocks

#: Labelled documents learned from in each language; the only bound on what is read.
SAMPLE_PER_LANGUAGE = 300
CENTROIDS = 3
SLOT_BITS = 13
SLOTS = 1 << SLOT_BITS
#: A text is rejected below this share of the median cosine of its language's sample documents of its size.
REJECT_SHARE = 0.4
#: A centroid of a smaller share of the sample stands for odd documents, not for the language.
LEAST_SHARE = 0.05
#: Fewer distinct n-grams than this are too few to reject a text.
MIN_GRAMS = 100
#: Numbers of distinct n-grams, as powers of two, at which the usual cosine is kept; and the fewest documents that give one.
SIZES = np.linspace(np.log2(MIN_GRAMS), SLOT_BITS, 14)
FEW = 5

_CODE = np.arange(256)
LETTER = np.where((_CODE >= 128) | ((_CODE >= 97) & (_CODE <= 122)), _CODE, 32).astype(np.uint32)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each n-gram slot occurs."""
    for block in blocks(pc.utf8_lower(texts)):
        letters = LETTER[block.data]
        slots, gram = [], letters
        for n in (2, 3, 4):
            gram = gram[: len(letters) - n + 1] | (letters[n - 1 :] << np.uint32(8 * (n - 1)))
            slots.append((gram * np.uint32(0x9E3779B1) ^ np.uint32(n)) >> np.uint32(32 - SLOT_BITS))
        for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
            counts = np.zeros(SLOTS, np.int64)
            for n, slot in zip((2, 3, 4), slots, strict=True):
                if b - a >= n:
                    counts += np.bincount(slot[a : b - n + 1], minlength=SLOTS)
            yield counts


def unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts).astype(np.float32) * idf
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def usual_cosines(grams: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """The median cosine at each of SIZES, from documents with so many distinct n-grams; zeros without any of MIN_GRAMS."""
    order = np.argsort(grams)
    order = order[grams[order] >= MIN_GRAMS]
    if not len(order):
        return np.zeros(len(SIZES))
    size, cosines = np.log2(grams[order]), cosines[order]
    cuts = [0]
    for at in np.flatnonzero(np.diff(np.floor(size))) + 1:
        if at - cuts[-1] >= FEW and len(size) - at >= FEW:
            cuts.append(int(at))
    middle = [float(np.median(x)) for x in np.split(size, cuts[1:])]
    usual = [float(np.median(x)) for x in np.split(cosines, cuts[1:])]
    # A part of a text has a cosine that falls with the root of its n-grams.
    return np.interp(SIZES, middle, usual) * np.minimum(1.0, 2 ** ((SIZES - middle[0]) / 2))


def cluster(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: centroids of length one, and the usual cosines of vectors to their own."""
    centres = [vectors.mean(axis=0)]
    for _ in range(1, min(k, len(vectors))):
        centres.append(vectors[np.argmin(np.max(vectors @ np.array(centres).T, axis=1))])
    centres = np.array(centres)
    for _ in range(10):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    members = np.bincount(np.argmax(vectors @ centres.T, axis=1), minlength=len(centres))
    centres = centres[members >= LEAST_SHARE * len(vectors)]
    return centres, usual_cosines((vectors > 0).sum(axis=1), np.max(vectors @ centres.T, axis=1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    usual: np.ndarray
    idf: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is too far from the centroid."""
        cosines = self.centroids @ unit_vector(counts, self.idf)
        best = int(np.argmax(cosines))
        score = float(min(max(cosines[best], 0.0), 1.0))
        grams = np.count_nonzero(counts)
        return self.languages[best], score, bool(grams >= MIN_GRAMS and score < REJECT_SHARE * np.interp(np.log2(grams), SIZES, self.usual[best]))


def learn_languages(docs: DataFrame) -> LanguageModel | None:
    """Fit on a bounded sample of the labelled documents; None without any."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    chosen = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_PER_LANGUAGE).select("id").distinct()
    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"]).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.minimum(x, 65535).astype(np.uint16).tobytes() for x in ngram_counts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(grams, pa.binary())], names=["lang", "grams"])

    sample = stored(small_batches(texts).select("lang", "text").mapInArrow(count, "lang string, grams binary"))

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        return np.array([np.frombuffer(x, np.uint16) for x in sorted(rows["grams"])])

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"docs": [len(rows)], "df": [(matrix(rows) > 0).sum(axis=0).astype(np.int64).tobytes()]})

    found = sample.groupBy("lang").applyInPandas(spread, "docs long, df binary").toPandas()
    if not len(found):
        return None
    df = np.sum([np.frombuffer(x, np.int64) for x in found["df"]], axis=0)
    idf = (np.log((1 + found["docs"].sum()) / (1 + df)) + 0.1).astype(np.float32)

    def centres(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found, usual = cluster(np.array([unit_vector(x, idf) for x in matrix(rows)]), CENTROIDS)
        return pd.DataFrame({"lang": [key[0]] * len(found), "centre": [x.astype(np.float32).tobytes() for x in found], "usual": [usual.tobytes()] * len(found)})

    fitted = sample.groupBy("lang").applyInPandas(centres, "lang string, centre binary, usual binary").toPandas().sort_values(["lang", "centre"])
    centroids, usual = (np.array([np.frombuffer(x, kind) for x in fitted[c]]) for c, kind in (("centre", np.float32), ("usual", np.float64)))
    return LanguageModel(list(fitted["lang"]), centroids, usual, idf)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """docs with lang_pred, score and rejected; columns of docs with these names are replaced."""
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    names = [f.name for f in added]
    kept = [f for f in docs.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_pylist()
            grams = ngram_counts(batch["text"])
            found = [model.predict(x) if has and model else ("und", 0.0, True) for has, x in zip(letters, grams, strict=True)]
            columns = [pa.array([x[i] for x in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *names])

    return small_batches(docs).select(*[f.name for f in kept]).mapInArrow(run, StructType([*kept, *added]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
