"""Similarity join on word n-grams by partial signatures with exact verification.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold. That bounds the number of n-grams in which they may differ. With
both sets in order of their hashes, each such n-gram breaks up only the runs
of RUN neighbours around it, so the texts share a known part of their runs,
and one of those is among the first few of each text. These are its
signatures. Texts that share a signature are gathered into families, and only
inside a family are sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.scratch import Scratch
from tidewater.llm.words import BASE, bounded, mix, shingle_sets, word_hashes

# A signature covers this many n-grams: more make unlike texts share fewer, but each text has more of them.
RUN = 3
# Bytes of a signature that are sent to its bucket, and the part of a set's key that names its text there.
MARK_BYTES, NODE_MASK = 5, 0xFFFFFFFF
FILTER_WORDS = 1 << 18
# A comparison task holds at most about this many n-grams; larger families are compared in blocks.
BLOCK_SHINGLES = 2_000_000


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The signatures under which a sorted set of n-gram hashes is indexed.

    Any two different sets whose similarity is ``percent`` or more share one.
    Of n n-grams in a circle, n-grams that only one set has break up at most
    ``run - 1`` common runs each, which leaves ``n - run * (100 - percent) / 100 * n``
    of them; so one is among the ``run * (100 - percent) / 100 * n + 1`` runs with
    the smallest hashes, in both sets.
    """
    size, other = len(shingles), 100 - percent
    if 100 * size < percent * (size + 1):
        return shingles[:0]  # one n-gram more or less already makes a set unlike this one
    run = min(RUN, 99 // other) if other else 1
    hashes = shingles
    for k in range(1, run):
        hashes = mix(hashes * np.uint64(BASE) + np.roll(shingles, -k))
    first = run * other * size // 100 + 1
    return mix(np.partition(hashes, first - 1)[:first] if first < size else hashes)


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number that names a whole set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _profiles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = shingle_sets(*word_hashes(batch.column("text")), words)
            rows = [(len(s), set_key(s) if len(s) else None) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], pa.int64())], ["id", "n_shingles", "key"])
    return run


def _entries(words: int, percent: int, buckets: int):
    """Per batch and bucket the signatures, each with the node of a text that has it.

    Texts that share a signature here come as pairs of nodes instead, so a
    signature enters its bucket once per batch however many texts have it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found, nodes = [np.zeros(0, np.uint64)], []
            for shingles in shingle_sets(*word_hashes(batch.column("text")), words):
                if len(shingles):
                    found.append(signatures(shingles, percent))
                    nodes.append(set_key(shingles) & NODE_MASK)
            owners = np.repeat(np.array(nodes, dtype=np.int64), [len(f) for f in found[1:]])
            yield _packed(np.concatenate(found), owners, buckets)
    return run


def _shared(marks: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of one entry for each signature, by signature, and pairs of nodes that share one."""
    order = np.argsort(marks)
    ordered, nodes = marks[order], nodes[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(marks) else np.zeros(0, bool)
    lead = nodes[first][np.cumsum(first) - 1]
    pairs = np.stack([nodes, lead], axis=1)[nodes != lead]
    return order[first], np.unique(pairs, axis=0) if len(pairs) else pairs


def _packed(marks: np.ndarray, owners: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Buckets are ranges of the upper half of a signature; its lower bytes are enough inside one."""
    chosen, pairs = _shared(marks, owners)
    marks, owners = marks[chosen], owners[chosen].astype(np.uint32)
    bucket = ((marks >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    low = marks.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES]
    rows = [(b, low[s:e].tobytes(), owners[s:e].tobytes())
            for b, (s, e) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if e > s]
    if len(pairs):
        rows.append((int(pairs[0, 0]) % buckets, None, pairs.tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2))],
        ["bucket", "marks", "owners"])


def _candidate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes that share a signature: each node with one fixed node per signature."""
    marks, nodes, pairs = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], [np.zeros((0, 2), np.int64)]
    for batch in batches:
        for bucket, mark, owner in zip(*batch.columns, strict=True):
            if mark.is_valid:
                low = np.frombuffer(mark.as_buffer(), np.uint8).reshape(-1, MARK_BYTES)
                whole = np.zeros((len(low), 8), np.uint8)
                whole[:, :MARK_BYTES] = low
                marks.append(whole.view("<u8").reshape(-1) ^ np.uint64(bucket.as_py() << 8 * MARK_BYTES))
                nodes.append(np.frombuffer(owner.as_buffer(), np.uint32))
            else:
                pairs.append(np.frombuffer(owner.as_buffer(), np.int64).reshape(-1, 2))
    pairs.append(_shared(np.concatenate(marks), np.concatenate(nodes))[1].astype(np.int64))
    found = np.unique(np.concatenate(pairs), axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets that links connect, found by exact comparison.

    A search from each set in turn: the ids of the set at hand are marked, and
    one pass over the sets of similar size that no link has reached yet counts
    the marked ids of each.
    """
    order = np.array(sorted(range(len(sets)), key=lambda i: len(sets[i])))
    size = np.array([len(sets[i]) for i in order])
    ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1].reshape(-1)
    at = np.concatenate([[0], np.cumsum(size)])
    own = [ids[at[i]:at[i + 1]] for i in range(len(order))]
    mark = np.zeros(len(ids) + 1, dtype=np.uint8)
    left, flat, starts, sizes = np.arange(len(order)), ids, at[:-1], size
    waiting = np.ones(len(order), dtype=bool)
    edges, queue = [], []
    while True:
        if not queue:
            rest = left[waiting[left]]
            if not len(rest):
                return edges
            queue.append(int(rest[0]))
            waiting[rest[0]] = False
        if waiting[left].sum() * 2 < len(left):
            left = left[waiting[left]]
            if not len(left):
                return edges
            flat, sizes = np.concatenate([own[i] for i in left]), size[left]
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        here = queue.pop()
        n = size[here]
        lo, hi = np.searchsorted(sizes, -(-n * percent // 100)), np.searchsorted(sizes, n * 100 // percent, "right")
        if lo == hi:
            continue
        mark[own[here]] = 1
        end = starts[hi] if hi < len(starts) else len(flat)
        common = np.add.reduceat(mark[flat[starts[lo]:end]], starts[lo:hi] - starts[lo], dtype=np.int64)
        mark[own[here]] = 0
        near = left[lo:hi][(100 * common >= percent * (n + sizes[lo:hi] - common)) & waiting[left[lo:hi]]]
        waiting[near] = False
        queue.extend(near.tolist())
        edges.extend((int(order[here]), int(order[i])) for i in near)


def _verified(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        sets = list(shingle_sets(*word_hashes(table.column("text").combine_chunks()), words))
        edges = linked(sets, percent)
        return pa.table({"a": pa.array([keys[i] for i, _ in edges], pa.int64()),
                         "b": pa.array([keys[j] for _, j in edges], pa.int64())})
    return run


def _likely(source: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``source`` without most of those whose id is not in ``members``, so that their texts are not shuffled.

    A table of FILTER_WORDS * 64 bits, whatever the number of ids, marks the hashes of the members' ids.
    """
    word, bit = F.expr(f"pmod(shiftright(xxhash64(id), 6), {FILTER_WORDS})"), F.expr("shiftleft(1L, cast(pmod(xxhash64(id), 64) as int))")
    marked = members.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return source.withColumn("word", word).join(F.broadcast(marked), "word").where(
        F.col("bits").bitwiseAND(bit) != 0).select(source.columns)


def ngram_jaccard_join(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns a row per input row: the id, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id that links reach from it, itself
    included. Words are runs of bytes other than white space, A-Z in lower
    case; a text of fewer than ``words`` words is one n-gram. Null and empty
    texts have no n-grams and link with nothing. Equal texts are one member of
    every comparison. Rows that share an id are each a row of the result.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram-join")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = scratch.save(source.mapInArrow(_profiles(words), "id long, n_shingles long, key long"), "profiles")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (source.select("text").mapInArrow(_entries(words, percent, buckets), "bucket int, marks binary, owners binary")
             .repartition(buckets, "bucket").mapInArrow(_candidate_pairs, "a long, b long"))
    families = connected_components(scratch, pairs, "families")

    # Texts of one node are in one family, so a family may have a single node.
    members = (profiles.where("key is not null").groupBy("key")
               .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"))
               .withColumn("node", F.col("key").bitwiseAND(NODE_MASK)).join(families, "node", "left")
               .select("key", "id", "n", F.coalesce("component", "node").alias("component")))
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("texts")).where("texts > 1")
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    members = scratch.save(members.select("id", "key", "component", "blocks", "block"), "members")
    texts = _likely(source, members).join(members, "id")
    tasks = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "text", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    links = tasks.groupBy("component", "one", "two").applyInArrow(_verified(words, percent), "a long, b long")
    components = connected_components(scratch, links, "links")

    classes = profiles.where("key is not null").groupBy("key").agg(F.min("id").alias("least"))
    classes = (classes.join(components.withColumnRenamed("node", "key"), "key", "left")
               .select("key", "least", F.coalesce("component", "key").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(smallest, "component").select("key", "component_id")
    return (profiles.join(classes, "key", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id")))
