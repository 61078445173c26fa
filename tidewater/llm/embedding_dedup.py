"""Find near-equal embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many directions. Around each query vector a window
is laid on each projection; vectors within the cosine threshold fall into most
of the windows, others into few. Pairs with enough collisions are verified
exactly. The window and the count follow from the threshold and the recall that
is asked for. Blocks of vectors are compared with each other in separate tasks.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.scratch import Scratch

PROJECTIONS = 48
BLOCK_VECTORS = 6144
TILE = 512
WINDOW_STEPS = 12


def directions(dimension: int) -> np.ndarray:
    """PROJECTIONS fixed random unit vectors, orthogonal as far as the dimension allows."""
    rng = np.random.default_rng(20)
    parts = [np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
             for _ in range(-(-PROJECTIONS // dimension))]
    return np.concatenate(parts, axis=1)[:, :PROJECTIONS]


def calibrate(threshold: float, dimension: int, recall: float) -> tuple[float, int]:
    """Half the window and the least count for pairs at the threshold to pass with probability ``recall``."""
    spread = sqrt(2 - 2 * threshold) / sqrt(dimension)
    half = 1.2 * spread
    inside, passed, count = erf(1.2 / sqrt(2)), 0.0, PROJECTIONS + 1
    while passed < recall and count > 0:
        count -= 1
        passed += comb(PROJECTIONS, count) * inside ** count * (1 - inside) ** (PROJECTIONS - count)
    return half, count


def linked_pairs(one: np.ndarray, two: np.ndarray, threshold: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs found whose unit vectors have a cosine of ``threshold`` or more."""
    dimension = one.shape[1]
    half, least = calibrate(threshold, dimension, recall)
    axes = directions(dimension)
    # In steps of a fraction of the window, modulo 256: wrapping can only add collisions.
    steps = [np.floor(x @ axes * (WINDOW_STEPS / half)).astype(np.int64).astype(np.uint8) for x in (one, two)]
    width = np.uint8(2 * WINDOW_STEPS)
    found = [np.zeros((0, 2), dtype=np.int64)]
    for a in range(0, len(one), TILE):
        query = np.ascontiguousarray(steps[0][a:a + TILE].T) - np.uint8(WINDOW_STEPS)
        for b in range(0, len(two), 4 * TILE):
            other = np.ascontiguousarray(steps[1][b:b + 4 * TILE].T)
            count = np.zeros((query.shape[1], other.shape[1]), dtype=np.uint8)
            for q, o in zip(query, other, strict=True):
                count += (o[None, :] - q[:, None]) <= width
            i, j = np.nonzero(count >= least)
            for s in range(0, len(i), 1 << 18):
                x, y = i[s:s + (1 << 18)] + a, j[s:s + (1 << 18)] + b
                near = np.einsum("ij,ij->i", one[x], two[y]) >= threshold
                found.append(np.stack([x[near], y[near]], axis=1))
    pairs = np.concatenate(found)
    return pairs[:, 0], pairs[:, 1]


def _forest(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Each linked vector's smallest reachable position, for positions linked by (i, j)."""
    label = np.arange(len(ids))
    while True:
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if np.array_equal(before, label):
            return label


def _compare(threshold: float, recall: float):
    def run(table: pa.Table) -> pa.Table:
        block = table.column("block").to_numpy()
        ids = table.column("id").to_numpy()
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        unit = flat.reshape(len(ids), -1)
        unit = unit / np.abs(unit).max(axis=1)[:, None]  # squares of very large or small components stay in range
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        first = np.flatnonzero(block == block.min())
        second = np.flatnonzero(block == block.max())
        i, j = linked_pairs(unit[first], unit[second], threshold, recall)
        i, j = first[i], second[j]
        if first[0] == second[0]:
            i, j = i[i < j], j[i < j]
        links = np.bincount(np.concatenate([i, j]), minlength=len(ids))
        near = np.flatnonzero(links)
        root = _forest(ids, i, j)[near]
        return pa.table({"id": ids[near], "root": ids[root], "links": links[near]})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.9999,
                           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """A row per vector: (id, n_links, component_id, kept).

    Vectors link when their cosine in double precision is ``threshold`` or
    more. ``component_id`` is the smallest id that links reach, ``kept`` marks
    the vector that has it, and one of them if several rows share that id. A
    null id comes after all others. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing; vectors of different lengths are
    not compared with each other. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    source = vectors.select(F.col(id_column).cast("long").alias("id"),
                            F.col(vector_column).cast("array<double>").alias("v"))
    usable = (F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    rows = scratch.save(source.select(F.monotonically_increasing_id().alias("row"), "id", F.when(usable, F.col("v")).alias("v")),
                        "rows")
    units = rows.where("v is not null").select(F.col("row").alias("id"), F.size("v").alias("size"), "v")
    sizes = units.groupBy("size").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = units.join(F.broadcast(sizes), "size").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    found = scratch.save(tasks.groupBy("size", "low", "high").applyInArrow(
        _compare(threshold, recall), "id long, root long, links long"), "links")
    components = connected_components(scratch, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy(F.col("id").alias("row")).agg(F.sum("links").alias("n_links"))
    named = rows.select("row", "id")
    members = components.withColumnRenamed("node", "row").join(named, "row")
    first = members.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    linked = members.join(first, "component").select("row", "first")
    alone = F.col("first").isNull()
    return named.join(counts, "row", "left").join(linked, "row", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"))
