"""Ordered scans and rankings that stay parallel under hot keys.

A window partitioned by a key sends every row of that key to one task, and
change logs are skewed: one permit or one account may carry a large share of
all rows. These helpers split each key's ordered rows into buckets (a range of
offsets, an hour), scan inside a bucket, and carry a per-bucket summary across
buckets. The cross-bucket step sees one row per bucket, never the raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def blocked_scans(df: DataFrame, keys: list[str], order: list[str], bucket: Column | str,
                  scans: list[tuple[Column | str, str, str, str]]) -> DataFrame:
    """Several ordered scans over a key's rows in one pass; see :func:`blocked_scan`.

    ``scans`` holds ``(value, func, out, frame)`` tuples. One aggregate
    summarises every scan per (key, bucket), carry rows for all of them are
    unioned in, and a single window operator computes every output.
    """
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    tagged = df.withColumn("_bucket", b)
    for i, (value, _, _, _) in enumerate(scans):
        tagged = tagged.withColumn(f"_v{i}", F.col(value) if isinstance(value, str) else value)
    summary = tagged.groupBy(*keys, "_bucket").agg(
        *[_AGGS[func](f"_v{i}").alias(f"_b{i}") for i, (_, func, _, _) in enumerate(scans)])
    rows = tagged.withColumn("_kind", F.lit(1))
    for kind, following in ((0, False), (2, True)):
        picked = [i for i, (_, _, _, frame) in enumerate(scans) if (frame == "following") == following]
        if not picked:
            continue
        across = Window.partitionBy(*keys).orderBy("_bucket")
        across = (across.rowsBetween(1, Window.unboundedFollowing) if following
                  else across.rowsBetween(Window.unboundedPreceding, -1))
        carry = summary.select(*keys, "_bucket", F.lit(kind).alias("_kind"),
                               *[_AGGS[scans[i][1]](f"_b{i}").over(across).alias(f"_v{i}") for i in picked])
        carried = reduce(Column.__or__, [F.col(f"_v{i}").isNotNull() for i in picked])
        rows = rows.unionByName(carry.where(carried), allowMissingColumns=True)  # most keys have a single bucket
    within = Window.partitionBy(*keys, "_bucket").orderBy("_kind", *order)
    frames = {"preceding": (Window.unboundedPreceding, -1),
              "through": (Window.unboundedPreceding, Window.currentRow),
              "following": (1, Window.unboundedFollowing)}
    outs = []
    for i, (_, func, out, frame) in enumerate(scans):
        if frame not in frames:
            raise ValueError(f"unknown frame {frame!r}")
        outs.append(_AGGS[func](f"_v{i}").over(within.rowsBetween(*frames[frame])).alias(out))
    scanned = rows.select("*", *outs)
    helpers = ["_bucket", "_kind"] + [f"_v{i}" for i in range(len(scans))]
    return scanned.where(F.col("_kind") == 1).drop(*helpers)


def blocked_scan(df: DataFrame, keys: list[str], order: list[str], bucket: Column | str,
                 value: Column | str, func: str, out: str, frame: str = "preceding") -> DataFrame:
    """Add column ``out`` = ``func`` of ``value`` over a key's rows in order.

    ``frame`` is ``preceding`` (rows strictly before), ``through`` (rows up to
    and including this one) or ``following`` (rows strictly after). ``bucket``
    must be non-decreasing along ``order`` within a key. ``func`` is ``max``,
    ``min`` or ``sum``; ``max`` and ``min`` also work on structs, which lets a
    scan carry a whole row (such as the latest quote so far).

    Per (key, bucket) a summary is aggregated and scanned across buckets (one
    row per bucket); each bucket then receives one carry row holding the
    summary of all earlier (or later) buckets, unioned into the data and
    ordered ahead of (or behind) the bucket's rows. A single window over
    (key, bucket) finishes the scan, so the data is shuffled once and no join
    is needed.
    """
    return blocked_scans(df, keys, order, bucket, [(value, func, out, frame)])


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int, rank_col: str = "rank",
          salt_cols: list[str] | None = None, salts: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (a total order), with ``rank_col``.

    First ranks inside (group, salt) sub-groups and keeps each sub-group's top
    k; every global top-k row survives that step. The final ranking then sees
    at most ``k * salts`` candidates per group, so one huge group is spread
    over many tasks instead of sorted in one.
    """
    salt_src = [F.col(c) for c in (salt_cols or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salts)))
    local = Window.partitionBy(*groups, "_salt").orderBy(*order)
    cands = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return cands.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def rank_all(spark: SparkSession, df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """All rows with their place, from 1, in a total ``order``, without sorting them in one task.

    Rows are dealt into ranges of the order and stored, so that no retry deals
    them anew; each range is ranked by itself, after the number of rows in the
    ranges before it. The counts joined are one a partition.
    """
    stored = cut_lineage(spark, df)  # dealing reads the rows twice, first to choose the ranges
    dealt = cut_lineage(spark, stored.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", F.coalesce(before, F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (dealt.withColumn("_place", inside).join(F.broadcast(starts), "_range")
            .withColumn(rank_col, F.col("_before") + F.col("_place")).drop("_range", "_place", "_before"))
