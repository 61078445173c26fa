"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are rounded to whole numbers, so that scores are exact. Several
candidates' components are made positive and put into separate fields of one
wide number; one multiplication per anchor component then adds to the scores of
all of them, which are read from the fields of the sum. Blocks of anchors meet
blocks of rows in separate tasks, and the best of each block are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch

# Vector components in a block of rows and in one of anchors, and scores held at once.
ROW_VALUES, ANCHOR_VALUES, TILE_SCORES = 1 << 19, 1 << 20, 1 << 21
# Doubles are exact up to 53 bits and multiply fastest; Python's integers take any width.
EXACT_BITS, WIDE_FIELDS = 53, 4
NO_SCORE = np.iinfo(np.int64).min


def _packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products, by fields that are wide enough for the largest of them."""
    bias = int(max(np.abs(anchors).max(initial=1), np.abs(rows).max(initial=1)))
    size = anchors.shape[1]
    width = (size * (2 * bias) ** 2).bit_length()
    fields, kind = (EXACT_BITS // width, np.float64) if width <= EXACT_BITS else (WIDE_FIELDS, object)
    each = -(-len(rows) // fields)
    packed = np.zeros((each, size), dtype=kind)
    for field in range(fields):
        part = rows[field * each:(field + 1) * each]
        packed[:len(part)] += (part.astype(kind) + bias) * (1 << (width * field))
    whole = object if kind is object else np.int64
    sums = ((anchors.astype(kind) + bias) @ packed.T).astype(whole)
    found = np.concatenate([(sums >> (width * field)) & ((1 << width) - 1) for field in range(fields)], axis=1)
    own, other = (x.astype(whole).sum(axis=1) for x in (anchors, rows))
    return (found[:, :len(rows)] - bias * (own[:, None] + other[None, :] + size * bias)).astype(np.int64)


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all ``anchors`` with all ``rows``, whole numbers of 64 bits.

    Vectors with large components are multiplied apart, so that they do not
    widen the fields of the others.
    """
    limit = int(((1 << EXACT_BITS // 2) / max(anchors.shape[1], 1)) ** 0.5 / 2)
    wide = [np.abs(x).max(axis=1, initial=0) > limit for x in (anchors, rows)]
    if not wide[0].any() and not wide[1].any():
        return _packed_products(anchors, rows)
    out = np.zeros((len(anchors), len(rows)), dtype=np.int64)
    for one in (wide[0], ~wide[0]):
        for two in (wide[1], ~wide[1]):
            if one.any() and two.any():
                out[np.ix_(one, two)] = _packed_products(anchors[one], rows[two])
    return out


def _best(scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``keep`` highest scores of every row, at equal scores the first columns."""
    at = scores.shape[1] - keep
    least = np.partition(scores, at, axis=1)[:, at, None] if at > 0 else NO_SCORE
    i, j = np.nonzero((scores >= least) & (scores > NO_SCORE))
    order = np.lexsort((j, -scores[i, j], i))
    i, j = i[order], j[order]
    first = np.arange(len(i)) - np.searchsorted(i, i) < keep
    return i[first], j[first]


def _share(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of whole numbers, rounded down, without leaving 64 bits."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _vectors(table: pa.Table) -> np.ndarray:
    flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(len(table), -1)


def _labels(*tables: pa.Table) -> list[np.ndarray]:
    """The tables' labels as numbers."""
    whole = pa.chunked_array([c for t in tables for c in t.column("label").chunks], pa.string())
    codes = whole.combine_chunks().dictionary_encode().indices.to_numpy()
    return np.split(codes, np.cumsum([len(t) for t in tables])[:-1])


def _positives(keep: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("row", "ascending")])
        one, two = _vectors(anchors), _vectors(rows)
        labels, others = _labels(anchors, rows)
        names, numbers = anchors.column("row").to_numpy(), rows.column("row").to_numpy()
        found = [(np.zeros(0, np.int64),) * 3]
        for label in np.unique(labels):
            mine, same = np.flatnonzero(labels == label), np.flatnonzero(others == label)
            step = max(TILE_SCORES // max(len(same), 1), 1)
            for at in range(0, len(mine) if len(same) else 0, step):
                part = mine[at:at + step]
                scores = inner_products(one[part], two[same])
                scores[names[part][:, None] == numbers[same][None, :]] = NO_SCORE
                i, j = _best(scores, keep)
                found.append((part[i], same[j], scores[i, j]))
        i, j, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"anchor": names[i], "id": rows.column("id").to_numpy()[j], "row": numbers[j], "score": scores})
    return run


def _negatives(keep: int, lowest: int, highest: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("row", "ascending")])
        one, two = _vectors(anchors), _vectors(rows)
        labels, others = _labels(anchors, rows)
        positives = anchors.column("positives").combine_chunks()
        ends = np.concatenate([[0], np.cumsum(positives.value_lengths().to_numpy())])
        goal = positives.flatten().to_numpy()
        low, high = -_share(-goal, lowest), _share(goal, highest)
        found = [(np.zeros(0, np.int64),) * 4]
        step = max(TILE_SCORES // len(two), 1)
        for at in range(0, len(one), step):
            scores = inner_products(one[at:at + step], two)
            scores[labels[at:at + step][:, None] == others[None, :]] = NO_SCORE
            spans = range(at, min(at + step, len(one)))
            bounds = [(low[ends[a]:ends[a + 1]].min(), high[ends[a]:ends[a + 1]].max()) for a in spans]
            floor, top = np.array(bounds).T
            i, j = np.nonzero((scores >= floor[:, None]) & (scores <= top[:, None]) & (scores > NO_SCORE))
            order = np.lexsort((j, -scores[i, j], i))
            i, j = i[order], j[order]
            value = scores[i, j]
            starts = np.searchsorted(i, np.arange(len(spans) + 1))
            for a in np.unique(i):
                mine = value[starts[a]:starts[a + 1]]
                for place in range(ends[at + a], ends[at + a + 1]):
                    first = np.searchsorted(-mine, -high[place])
                    chosen = np.arange(first, min(first + keep, len(mine)))
                    chosen = chosen[mine[chosen] >= low[place]]
                    found.append((np.full(len(chosen), at + a), np.full(len(chosen), place - ends[at + a]),
                                  j[starts[a] + chosen], mine[chosen]))
        i, place, j, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"anchor": anchors.column("row").to_numpy()[i], "place": place,
                         "id": rows.column("id").to_numpy()[j], "row": rows.column("row").to_numpy()[j],
                         "score": scores})
    return run


def _meet(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], compare: Callable, schema: str) -> DataFrame:
    """Apply ``compare`` to every pair of a block of anchors and a block of rows with vectors of one length."""
    blocks = [F.ceil(F.col("size") * n / most).cast("int") for n, most in zip(
        counts, (ANCHOR_VALUES, ROW_VALUES), strict=True)]

    def dealt(df: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("row"), own_blocks).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), other_blocks - 1))})

    left = dealt(anchors, "a", blocks[0], "b", blocks[1]).groupBy("size", "a", "b")
    right = dealt(rows, "b", blocks[1], "a", blocks[0]).groupBy("size", "a", "b")
    nothing = pa.schema([(field.split()[0], pa.int64()) for field in schema.split(", ")]).empty_table()
    return left.cogroup(right).applyInArrow(
        lambda one, two: compare(one, two) if len(one) and len(two) else nothing, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Up to ``negatives`` rows of other labels for each of an anchor's ``positives`` best rows of its own label.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Scores are inner products of components times ``scale``,
    rounded down; the highest come first, ties by id. A negative scores
    between ``lowest`` and ``highest`` percent of its positive. Rows take no
    part if the id, the label or the vector is null, if the vector is empty or
    has a null or non-finite component, or if it is so long that a score could
    leave 64 bits. Vectors of different lengths are not compared. Rows that
    share an id are separate rows. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                            F.col(vector_column).cast("array<double>").alias("v"),
                            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).withColumn("size", F.size("v"))
    largest = F.lit(float(1 << 31)) / F.sqrt("size") - 1
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < largest))
    rows = scratch.save(
        source.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.col("size") > 0) & usable)
        .withColumns({"v": F.transform("v", lambda x: F.floor(x * scale).cast("int")),
                      "row": F.monotonically_increasing_id()}), "rows")
    anchors, candidates = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    counts = anchors.count(), rows.count()

    def first(df: DataFrame, keys: list[str], keep: int) -> DataFrame:
        order = Window.partitionBy(keys).orderBy(F.desc("score"), "id", "row")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    near = first(_meet(anchors, candidates, counts, _positives(positives), "anchor long, id long, row long, score long"),
                 ["anchor"], positives)
    chosen = scratch.save(near.groupBy("anchor").agg(F.array_sort(F.collect_list(
        F.struct("rank", "id", "score"))).alias("positives")), "positives")
    known = scratch.save(anchors.join(chosen.withColumnRenamed("anchor", "row"), "row"), "anchors")
    found = _meet(known.withColumn("positives", F.col("positives.score")), candidates, counts,
                  _negatives(negatives, lowest, highest), "anchor long, place long, id long, row long, score long")
    named = known.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"),
                         F.posexplode("positives").alias("place", "positive"))
    return (first(found, ["anchor", "place"], negatives).join(named, ["anchor", "place"])
            .select("anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score")))
