"""Find benchmark passages in training text and cut them out.

Every batch of training documents is a shard with an FM-index of its own, in
which all windows of the benchmark are searched at once. Only stretches made of
benchmark words alone can hold a window, so only these enter the index. A
benchmark of more than PART_BYTES is searched part by part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.fm_index import FMIndex
from tidewater.llm.scratch import Scratch
from tidewater.llm.words import ALPHANUMERIC, bounded, split_words, text_bytes, word_hashes

# Text of the benchmark that the driver and every task hold at once.
PART_BYTES = 16 << 20
SHARD_BYTES = 16 << 20


class Phrases:
    """The distinct windows of all benchmark items, as numbers of a shared vocabulary from 1 up."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int) -> None:
        hashes, rows = word_hashes(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        self.words = ids.reshape(-1).astype(np.int32) + 1
        sizes = np.diff(rows)
        many = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        item = np.repeat(np.arange(len(items)), many)
        starts = np.arange(len(item)) - np.repeat(np.cumsum(many) - many, many) + rows[:-1][item]
        lengths = np.minimum(sizes[item], window)
        texts = np.append(self.words, np.zeros(window, np.int32))[starts[:, None] + np.arange(window)]
        texts[np.arange(window) >= lengths[:, None]] = 0
        _, first, same = np.unique(texts.view(f"V{4 * window}").reshape(-1), return_index=True, return_inverse=True)
        self.starts, self.lengths = starts[first], lengths[first]
        named = np.array([name is not None for name, _ in items], dtype=bool)[item]
        owned = np.unique(same.reshape(-1)[named] * len(items) + item[named])
        self.owners = np.array([name or 0 for name, _ in items], dtype=np.int64)[owned % max(len(items), 1)]
        self.owned = np.searchsorted(owned // max(len(items), 1), np.arange(len(first) + 1))
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[self.vocabulary >> np.uint64(44)] = True

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of words; 0 for words that no benchmark item has."""
        out = np.zeros(len(hashes), dtype=np.int64)
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == hashes[maybe]
        out[maybe[same]] = at[same] + 1
        return out

    def occurrences(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, first word) of all occurrences in texts whose words start at ``rows``."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.lengths) or not len(words):
            return none
        number = self.number(words)
        edge = np.zeros(len(number) + 1, dtype=bool)
        edge[0] = edge[-1] = True
        edge[rows] = True
        edge[:-1] |= number == 0
        edge[1:] |= number == 0
        cuts = np.flatnonzero(edge)
        long = (np.diff(cuts) >= self.lengths.min()) & (number[cuts[:-1]] > 0)
        starts, sizes = cuts[:-1][long], np.diff(cuts)[long] + 1
        if not len(starts):
            return none
        ends = np.cumsum(sizes)
        origin = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
        text = np.append(number, 0)[origin]
        text[ends - 1] = 0
        index = FMIndex(text, len(self.vocabulary) + 1)
        low, high = index.search(self.words, self.starts, self.lengths)
        many = np.maximum(high - low, 0)
        stop = np.cumsum(many)
        suffixes = np.repeat(low - stop + many, many) + np.arange(stop[-1])
        return np.repeat(np.arange(len(many)), many), origin[index.locate(suffixes)]


FOUND = "struct<items: array<bigint>, spans: array<struct<start: bigint, end: bigint>>>"


def scan(column: pa.Array, phrases: Phrases,
         earlier: list[dict] | None = None) -> Iterator[tuple[int, int, list[int], list[dict]]]:
    """Per text: words, words inside a window, items found, and the merged byte spans of the hit words.

    ``earlier`` has the items and spans that other parts of the benchmark gave each text.
    """
    done = 0
    for batch in bounded(iter([pa.record_batch([column], ["text"])]), size=SHARD_BYTES):
        part = batch.column(0)
        data, bounds = text_bytes(part)
        found = [*split_words(data, bounds, ALPHANUMERIC)] or [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)]
        starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        rows = np.searchsorted(starts, bounds)
        window, at = phrases.occurrences(hashes, rows)
        change = np.zeros(len(starts) + 1, dtype=np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.lengths[window], -1)
        items: dict[int, set[int]] = {}
        for row, w in set(zip((np.searchsorted(rows, at, "right") - 1).tolist(), window.tolist(), strict=True)):
            items.setdefault(row, set()).update(phrases.owners[phrases.owned[w]:phrases.owned[w + 1]].tolist())
        for row, known in enumerate(earlier[done:done + len(part)] if earlier else ()):
            if known and known["spans"]:
                items.setdefault(row, set()).update(known["items"])
                for edge, step in (("start", 1), ("end", -1)):
                    np.add.at(change, np.searchsorted(starts, [bounds[row] + s[edge] for s in known["spans"]]), step)
        done += len(part)
        hit = np.concatenate([[0], np.cumsum(change[:-1]) > 0]).cumsum()
        for row in range(len(part)):
            first, end = rows[row], rows[row + 1]
            spans = []
            if row in items:
                marks = np.diff(np.concatenate([[0], np.diff(hit[first:end + 1]), [0]]))
                spans = [{"start": int(starts[first + s] - bounds[row]), "end": int(ends[first + e - 1] - bounds[row])}
                         for s, e in zip(np.flatnonzero(marks == 1), np.flatnonzero(marks == -1), strict=True)]
            yield int(end - first), int(hit[end] - hit[first]), sorted(items.get(row, ())), spans


def _search_parts(docs: DataFrame, text_column: str, benchmark: DataFrame, item_column: str, window: int,
                  part_bytes: int) -> tuple[DataFrame, str, Phrases]:
    """Search all parts of the benchmark but the last, whose phrases are returned.

    ``docs`` gets a column with what was found, of the returned name, if there
    was more than one part. Each part's result is stored before the next.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col("text"))
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes)
    found = "_found"
    while found in docs.columns:
        found += "_"

    def phrases_of(part: int) -> Phrases:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else items
        return Phrases([tuple(r) for r in rows.toLocalIterator()], window)

    def marked(phrases: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = scan(batch.column(text_column), phrases, batch.column(found).to_pylist())
                at = batch.schema.get_field_index(found)
                values = pa.array([{"items": h[2], "spans": h[3]} for h in hits], batch.schema.field(at).type)
                yield batch.set_column(at, batch.schema.field(at), values)
        return run

    if parts > 1:
        scratch = Scratch(docs.sparkSession, "benchmark-parts")
        docs = docs.withColumn(found, F.lit(None).cast(FOUND))
        for part in range(parts - 1):
            docs = scratch.save(docs.mapInArrow(marked(phrases_of(part)), docs.schema), f"part-{part}")
            scratch.drop(f"part-{part - 1}")
    return docs, found, phrases_of(max(parts - 1, 0))


def _earlier(batch: pa.RecordBatch, found: str) -> list[dict] | None:
    return batch.column(found).to_pylist() if found in batch.schema.names else None


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id",
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document the benchmark windows it holds: (id, n_words, n_hit, items, spans).

    Words are runs of ASCII letters, digits and non-ASCII bytes with A-Z in
    lower case. A window is ``window`` consecutive words of one item; a shorter
    item is one window. ``n_hit`` counts words inside any window, ``items``
    lists the items found, ``spans`` the merged stretches of hit words as byte
    offsets. Null and empty texts, and benchmarks without words, give no hits.
    An item without an id gives hits, but is not listed. The text of
    ``benchmark`` is in its column ``text``.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    source, found_column, phrases = _search_parts(source, "text", benchmark, item_column, window, part_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(scan(batch.column("text"), phrases, _earlier(batch, found_column)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.list_(pa.int64())),
                 pa.array([f[3] for f in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "n_words", "n_hit", "items", "spans"])

    schema = "id long, n_words long, n_hit long, items array<long>, spans array<struct<start: long, end: long>>"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text",
                     item_column: str = "item_id", part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with every stretch of words that lies in a benchmark window cut out of the text.

    Texts without a hit, and all other columns, stay as they are.
    """
    schema = docs.schema
    docs, found_column, phrases = _search_parts(docs, text_column, benchmark, item_column, window, part_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = batch.column(at).to_pylist()
            for row, (_, _, _, spans) in enumerate(scan(batch.column(at), phrases, _earlier(batch, found_column))):
                if spans:
                    raw, kept = texts[row].encode(), 0
                    parts = []
                    for span in spans:
                        parts.append(raw[kept:span["start"]])
                        kept = span["end"]
                    texts[row] = b"".join([*parts, raw[kept:]]).decode()
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(
                schema.fieldNames())

    return docs.mapInArrow(run, schema)
