"""Find documents with equal text by content hash, and keep one of each group.

Documents are grouped by a 128-bit hash of their text without white space. The
texts of every hash that occurs more than once are then compared byte by byte,
and a hash that stands for different texts is split. Only hashes, lengths and
ids are shuffled for the grouping; of the texts, each task sends one copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# At most this many repeated hashes, of 16 bytes each, are sent to every task.
LISTED_HASHES = 1_000_000
# Groups with more than this share of all rows are joined without a shuffle; there are fewer than its inverse.
HOT_SHARE = 0.001

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, text_sha256
FROM texts
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


def content_hash(text: Column) -> Column:
    """128 bits that depend on every byte of ``text``."""
    return F.unhex(F.md5(text))


def _groups(rows: DataFrame) -> DataFrame:
    """Size and best row of every hash that several rows share; ids are inverted so that the smallest is the maximum."""
    best = F.max(F.struct("n_chars", F.bitwise_not("id").alias("id"), F.bitwise_not("row").alias("row")))
    return (rows.groupBy("hash").agg(F.count("*").alias("size"), best.alias("best")).where("size > 1")
            .select("hash", "size", F.bitwise_not("best.id").alias("keep_id"), F.bitwise_not("best.row").alias("keep_row")))


def _collisions(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """The hashes among ``repeated`` that stand for different texts, found by comparing the texts themselves."""
    if repeated.count() <= LISTED_HASHES:
        texts = texts.join(F.broadcast(repeated), "hash", "left_semi")
    return texts.distinct().groupBy("hash").count().where("count > 1").select("hash")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     content_hash: Callable[[Column], Column] = content_hash) -> DataFrame:
    """A row per document: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical without their ASCII white space; a
    null text is empty. Of equal texts the one with the most characters, then
    the smallest id, stays: ``keep_id`` is its id and ``kept`` marks its row.
    Of repeated rows one stays; a null id comes after all others. Other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    whole = F.coalesce(F.col(text_column), F.lit(""))
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.char_length(whole).alias("n_chars"),
                         F.regexp_replace(whole, WHITE_SPACE, "").alias("text"))
    rows = scratch.save(source.select("id", "n_chars", content_hash(F.col("text")).alias("hash"),
                                      F.unhex(F.sha2("text", 256)).alias("sha256"),
                                      F.monotonically_increasing_id().alias("row")), "rows")
    groups = scratch.save(_groups(rows), "groups")
    collisions = scratch.save(_collisions(source.select(content_hash(F.col("text")).alias("hash"), "text"),
                                          groups.select("hash")), "collisions")
    if not collisions.isEmpty():  # their texts are told apart by a longer hash
        rows = scratch.save(
            rows.join(collisions.withColumn("split", F.lit(True)), "hash", "left")
            .withColumn("hash", F.when(F.col("split"), F.col("sha256")).otherwise(F.col("hash"))).drop("split"), "split")
        groups = scratch.save(_groups(rows), "split-groups")

    is_hot = F.col("size") > rows.count() * HOT_SHARE
    hot = F.broadcast(groups.where(is_hot))
    found = rows.join(hot, "hash").unionByName(
        rows.join(hot, "hash", "left_anti").join(groups.where(~is_hot), "hash", "left"))
    alone = F.col("size").isNull()
    return found.select(
        F.col("id").alias(id_column), F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"), (alone | (F.col("keep_row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))
