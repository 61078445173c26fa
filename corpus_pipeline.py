"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns the places of their token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import remove_benchmark
from tidewater.llm.ngram_join import ngram_jaccard_join
from tidewater.llm.quality import keep_quality
from tidewater.llm.queries import packed, with_pseudonyms
from tidewater.llm.scratch import Scratch
from tidewater.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not read like those labelled as good."""
    return keep_quality(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents without an id stay; rows that share an id stay or go together.
    """
    groups = ngram_jaccard_join(docs, words=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    clean = remove_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal identifiers by pseudonyms."""
    return with_pseudonyms(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's token pieces in sequences of 1,024 tokens."""
    return packed(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each returns."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
    return docs
