"""Jobs that apply each operator, with production parameters, to its whole table."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.class_model import class_model_scores
from tidewater.llm.decontamination import benchmark_hits
from tidewater.llm.embedding_dedup import near_duplicate_vectors
from tidewater.llm.exact_dedup import exact_duplicates
from tidewater.llm.html_text import extract_main_text
from tidewater.llm.ngram_join import ngram_jaccard_join
from tidewater.llm.packing import pack_pieces, token_pieces
from tidewater.llm.pseudonyms import pseudonymise
from tidewater.llm.quality import keep_quality
from tidewater.llm.sharding import shard_documents
from tidewater.llm.warc import read_archives, train_dictionary, write_archives
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

SHARD_BYTES = 16 << 20
# The secret key of all pseudonyms, as hexadecimal digits.
KEY_SETTING = "spark.tidewater.pseudonymKey"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group that near copies (85 % of 4-word shingles) put it in."""
    return ngram_jaccard_join(read_table(spark, data_dir, "documents"), words=4, percent=85)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 1,024 tokens."""
    return packed(read_table(spark, data_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Places of all pieces of ``docs``, each with a checksum of its ids."""
    pieces = token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, ["doc_id", "piece"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words and the benchmark items that 10-word windows find in it."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and describe each page's record."""
    pages = read_table(spark, data_dir, "pages")
    path = new_run_dir(spark, "page-archives")
    write_archives(pages, path, train_dictionary(pages))
    return read_archives(spark, path).select(
        _page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_number("refers_to").alias("refers_to"), "error")


def _page_number(column: str) -> Column:
    return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal identifiers replaced, and their number."""
    return with_pseudonyms(read_table(spark, data_dir, "documents"), "n_replaced")


def with_pseudonyms(docs: DataFrame, count_column: str | None = None) -> DataFrame:
    """``docs`` under the key of this application's settings, or a new key that is then forgotten."""
    key = docs.sparkSession.conf.get(KEY_SETTING, None)
    out = pseudonymise(docs, bytes.fromhex(key) if key else secrets.token_bytes(32), count_column=count_column)
    return out.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near copies (cosine of 0.9 or more) and the group that they form."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a class model of the others; a seventh is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return class_model_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that read like those labelled as good, with their perplexity."""
    docs = read_table(spark, data_dir, "documents")
    kept = keep_quality(docs, read_table(spark, data_dir, "labels"), score_column="perplexity")
    return kept.select("doc_id", "lang", "source", "perplexity", F.lit(True).alias("kept"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the shard, of at most 16 MiB of text, that its hash puts it in."""
    return shard_documents(read_table(spark, data_dir, "documents"), SHARD_BYTES)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those whose text is the same but for white space."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
