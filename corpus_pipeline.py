"""From raw documents to sampled training tokens, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept; every result is stored as Parquet before the next stage reads it. All stages
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.language_id import identify_languages, learn_languages
from panelscore.llm.repeated_text import remove_repeats
from panelscore.llm.shingle_join import join_shingles
from panelscore.llm.source_mix import mix_sources, take_copies
from panelscore.llm.storage import written
from panelscore.llm.subword_sampling import default_vocabulary, sample_pieces


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike any learned language."""
    return identify_languages(docs, learn_languages(docs)).where("not rejected").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one of equal rows."""
    later = join_shingles(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that also occur elsewhere; documents that consist of them go."""
    found = remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources asks for."""
    return take_copies(docs, mix_sources(docs))


def sampled_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each text."""
    return sample_pieces(docs, default_vocabulary())


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate join", one_of_each_group),
    ("repeated passages", without_repeats),
    ("source mixing", mixed_sources),
    ("subword sampling", sampled_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
