"""Joins of points with the ranges that cover them, and exact quantiles of whole numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _aligned_blocks(ranges: DataFrame, first: str, last: str) -> DataFrame:
    """Cut every range into blocks ``_block`` of 2^``_level`` whole numbers that start at a multiple of their size.

    A range of n numbers has at most two blocks of each size up to n, and a
    number lies in exactly one block of each size.
    """
    sized = ranges.where(F.col(first) <= F.col(last)).withColumn("_level", F.explode(F.sequence(
        F.lit(0), F.floor(F.log2(F.col(last) - F.col(first) + 1)).cast("int") + 1)))
    size = F.expr("shiftleft(1L, _level)")
    low, high = F.ceil(F.col(first) / size).cast("long"), F.floor((F.col(last) + 1) / size).cast("long")
    blocks = F.array(F.when(low % 2 != 0, low), F.when(high % 2 != 0, high - 1))
    return sized.where(low < high).withColumn("_block", F.explode(F.array_compact(blocks)))


def least_covering(points: DataFrame, ranges: DataFrame, keys: list[str], at: str, first: str, last: str,
                   value: str) -> DataFrame:
    """``points`` with the least ``value`` of all ``ranges`` from ``first`` to ``last`` that cover ``at``; null if none.

    Ranges belong to their ``keys``, may overlap and may have any length. They
    are cut into aligned blocks, of which only the least value is kept, so that
    every point looks up one block of each size in use and no pairs of points
    and ranges are formed. Rows of ``points`` must be distinct.
    """
    blocks = _aligned_blocks(ranges, first, last).groupBy(*keys, "_level", "_block").agg(F.min(value).alias(value))
    levels = [r["_level"] for r in blocks.select("_level").distinct().collect()] or [0]  # at most 64
    looked_up = points.withColumn("_level", F.explode(F.array(*map(F.lit, levels)))).withColumn(
        "_block", F.expr(f"shiftright(`{at}`, _level)"))
    return looked_up.join(blocks, [*keys, "_level", "_block"], "left").groupBy(*points.columns).agg(F.min(value).alias(value))


def exact_quantile(df: DataFrame, keys: list[str], value: str, percent: int, out: str, block: int = 1 << 16) -> DataFrame:
    """Per ``keys`` the smallest occurring ``value`` that at least ``percent`` % of the values do not exceed.

    Values are counted, first by blocks of ``block`` whole numbers; only the
    counts of the block that holds the quantile are then put in order.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("_n")).withColumn("_part", F.floor(F.col(value) / block))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    up_to = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_part"))
    reached: Column = F.col("_up_to") * 100 >= F.col("_total") * percent
    parts = (counts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_n"))
             .withColumns({"_total": total, "_up_to": up_to}).where(reached)
             .groupBy(*keys).agg(F.min_by(F.struct("_part", "_total", (F.col("_up_to") - F.col("_n")).alias("_before")), "_part")
                                 .alias("_p")).select(*keys, "_p.*"))
    inside = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys).orderBy(value))
    return (counts.join(parts, [*keys, "_part"]).withColumn("_up_to", inside).where(reached)
            .groupBy(*keys).agg(F.min(value).alias(out)))
