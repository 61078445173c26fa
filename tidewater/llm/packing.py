"""Pack tokenised documents into as few fixed-length sequences as possible.

Bins are planned on the histogram of lengths, which has at most one entry per
length up to the capacity however many documents there are. Lengths above a
third of the capacity are matched in pairs, each with the largest partner that
fits; shorter ones then fill the smallest gap that holds them. The documents
take their places in that plan by their rank among those of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch
from tidewater.llm.tokens import token_ids

END_ID = 2
RANK_GROUP = 200_000


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", capacity: int = 1024, end_id: int = END_ID) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Returns (id, piece, start, length, ids) with ids as little-endian unsigned
    32-bit integers. Only documents above ``capacity`` are cut; all their
    pieces are full but the first. Null and empty texts are just the end id.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"row": [], "piece": [], "start": [], "length": [], "ids": []}
            for row, text in enumerate(batch.column("text")):
                ids = token_ids(folder)(text.as_py()) + end_id.to_bytes(4, "little")
                size = len(ids) // 4
                cuts = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    for name, value in zip(out, (row, piece, start, end - start, ids[4 * start:4 * end]),
                                           strict=True):
                        out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(out["row"], pa.int64())), pa.array(out["piece"], pa.int32()),
                 pa.array(out["start"], pa.int64()), pa.array(out["length"], pa.int64()),
                 pa.array(out["ids"], pa.binary())], ["id", "piece", "start", "length", "ids"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, "id long, piece int, start long, length long, ids binary").withColumnRenamed(
        "id", id_column)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Groups of equal bins as (how many, lengths in each) for ``counts`` documents of each length."""
    left = {n: c for n, c in counts.items() if c}
    gaps: dict[int, list[tuple[int, list[int]]]] = {}

    def put(many: int, lengths: list[int]) -> None:
        if many:
            gaps.setdefault(capacity - sum(lengths), []).append((many, lengths))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            partner = next((m for m in large if m <= capacity - n and left[m] > (m == n)), None)
            many = left[n] if partner is None else left[n] // 2 if partner == n else min(left[n], left[partner])
            left[n] -= many
            if partner is not None:
                left[partner] -= many
            put(many, [n] if partner is None else [n, partner])
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = min((g for g in gaps if g >= n), default=None)
            if gap is None:
                each = min(capacity // n, left[n])
                put(left[n] // each, [n] * each)
                left[n] %= each
                continue
            many, lengths = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            each = min(gap // n, left[n])
            used = min(many, left[n] // each)
            put(many - used, lengths)
            put(used, lengths + [n] * each)
            left[n] -= used * each
    return [group for groups in gaps.values() for group in groups]


def _places(bins: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """Per length the rows (first rank, first sequence, offset) of its places, by rank."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for many, lengths in bins:
        offset = 0
        for n in lengths:
            places.setdefault(n, []).append((taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + many
            offset += n
        sequence += many
    return {n: np.array(rows, dtype=np.int64) for n, rows in places.items()}


def pack_pieces(pieces: DataFrame, order_by: list[str], capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    ``order_by`` names columns that tell the rows apart. Ranks among equal
    lengths are taken within groups of bounded size and then moved up by the
    sizes of the groups before, so no length is sorted in one task. An empty
    table gives an empty result.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    stored = scratch.save(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    places = _places(plan_bins(counts, capacity))
    groups = max(1, -(-max(counts.values(), default=1) // RANK_GROUP))
    keyed = stored.withColumn("_group", F.pmod(F.xxhash64(*order_by), F.lit(groups)))
    before = keyed.groupBy("length", "_group").count().withColumn(
        "_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).drop("count")
    ranked = keyed.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy(*order_by)) - 1).join(before, ["length", "_group"])
    ranked = ranked.select(*stored.columns, (F.col("_rank") + F.col("_before")).alias("_rank"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for n in np.unique(length):
                rows, table = np.flatnonzero(length == n), places[int(n)]
                found = table[np.searchsorted(table[:, 0], rank[rows], "right") - 1]
                sequence[rows], offset[rows] = found[:, 1] + rank[rows] - found[:, 0], found[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {t}" for c, t in stored.dtypes)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")
