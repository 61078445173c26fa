"""Split documents into shards under a byte limit by extendible hashing.

A directory maps prefixes of the bits of each document's hash to shards. A
shard over the limit is split on its next bit, the others keep their shorter
prefix, so shards are few and a document's place depends on its own hash alone.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch

HASH_BITS = 64
# Bits that one pass over the documents looks ahead, beyond those that an even split needs.
AHEAD = 4


def _shifted(value: str, by: str) -> Column:
    """``value`` without its last ``by`` bits, 0 to 64 of them; one shift takes at most 63."""
    half = f"cast(({by}) div 2 as int)"
    return F.expr(f"shiftrightunsigned(shiftrightunsigned({value}, {half}), {by} - {half})")


def shard_documents(docs: DataFrame, max_bytes: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row per document: (id, n_bytes, shard_id).

    ``shard_id`` is the hash prefix as binary digits, "-" for the whole table.
    Every shard has at most ``max_bytes`` bytes of text, but for a single
    document, or rows equal in id and text, that exceed it by themselves. Null
    and empty texts have no bytes.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    left = scratch.save(docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
        .alias("n_bytes"), F.xxhash64(id_column, text_column).alias("hash")), "sizes")
    low, placed = 0, []
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    high = min(HASH_BITS, max(0, ceil(log2(max(total, 1) / max_bytes))) + AHEAD)
    while True:
        leaves = left.groupBy(_shifted("hash", str(HASH_BITS - high)).alias("leaf")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
        levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn(
            "node", _shifted("leaf", f"{high} - depth"))
        fitting = levels.groupBy("depth", "node").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).where(
            (F.col("bytes") <= max_bytes) | (F.col("n") == 1) | (F.col("depth") == HASH_BITS))
        directory = scratch.save(levels.select("leaf", "depth", "node").join(fitting, ["depth", "node"])
                                 .groupBy("leaf").agg(F.min("depth").alias("depth")), f"directory-{high}")
        found = left.withColumn("leaf", _shifted("hash", str(HASH_BITS - high))).join(directory, "leaf", "left")
        placed.append(found.where("depth is not null").select("id", "n_bytes", "hash", "depth"))
        left = found.where("depth is null").select("id", "n_bytes", "hash")
        if high == HASH_BITS or left.isEmpty():
            break
        left = scratch.save(left, f"left-{high}")
        low, high = high + 1, min(HASH_BITS, high + 2 * AHEAD)
    bits = F.lpad(F.bin("hash"), HASH_BITS, "0")
    return reduce(DataFrame.unionByName, placed).select(
        F.col("id").alias(id_column), "n_bytes",
        F.when(F.col("depth") == 0, "-").otherwise(F.substring(bits, F.lit(1), F.col("depth"))).alias("shard_id"))
