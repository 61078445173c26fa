"""Keep documents that read like trusted text, by perplexity under a Kneser-Ney model.

The model counts runs of four characters in trusted documents, with characters
in 32 classes, so it has at most 32^4 counts whatever its training text. Every
level of shorter runs is estimated from the number of different characters that
precede them, with three discounts. Documents are kept up to a quantile of the
perplexity of trusted documents in their own language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.scratch import Scratch
from tidewater.llm.words import text_bytes

ORDER, KINDS = 4, 32
QUANTILE = 0.99
SLICE = 1 << 19
# Ids are hashed to 2^26 places, kept as one bit each in PLACE_PARTS rows of 2^15 bits.
PLACE_PARTS = 1 << 11

# 26 letters; capitals, digits, white space, stops, other ASCII signs and bytes of other characters.
CAPITAL, DIGIT, SPACE, STOP, SIGN, OTHER = range(26, 32)
KIND = np.full(256, SIGN, dtype=np.int32)
KIND[0x61:0x7B] = np.arange(26)
KIND[0x41:0x5B] = CAPITAL
KIND[0x30:0x3A] = DIGIT
KIND[[0x20, *range(0x09, 0x0E)]] = SPACE
KIND[[0x2C, 0x2E]] = STOP
KIND[0x80:] = OTHER


def runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, row) of the run of ORDER characters that ends at each byte; texts start after white space."""
    data, bounds = text_bytes(column)
    for start in range(0, len(data), SLICE):
        end = min(start + SLICE, len(data))
        kinds = KIND[data[max(start - ORDER + 1, 0):end]]
        kinds = np.concatenate([np.full(end - start + ORDER - 1 - len(kinds), SPACE, np.int32), kinds])
        row = np.repeat(np.arange(len(bounds) - 1), np.clip(bounds[1:], start, end) - np.clip(bounds[:-1], start, end))
        since = np.arange(start, end) - bounds[row]
        codes = kinds[ORDER - 1:].copy()
        for back in range(1, ORDER):
            before = kinds[ORDER - 1 - back:len(kinds) - back]
            codes += np.where(since >= back, before, SPACE) << (5 * back)
        yield codes, row


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(KINDS ** ORDER, dtype=np.int64)
    for batch in batches:
        for codes, _ in runs(batch.column("text")):
            total += np.bincount(codes, minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["code", "c"])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Interpolated modified Kneser-Ney log10 probabilities of the last character of every run."""
    levels = [counts]
    while len(levels[0]) > KINDS:
        levels.insert(0, (levels[0].reshape(KINDS, -1) > 0).sum(axis=0))
    lower = np.full(1, 1 / KINDS)
    for level in levels:
        once, twice, thrice, more = (max(int((level == n).sum()), 1) for n in (1, 2, 3, 4))
        share = once / (once + 2 * twice)
        discounts = np.clip([0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice,
                             3 - 4 * share * more / thrice], [0, 0.1, 0.2, 0.3], [0, 0.9, 1.8, 2.7])
        taken = discounts[np.minimum(level, 3)].reshape(-1, KINDS)
        seen = level.reshape(-1, KINDS)
        total = seen.sum(axis=1, keepdims=True)
        below = np.resize(lower, level.size if lower.size > 1 else KINDS).reshape(-1, KINDS)
        mixed = (seen - taken + taken.sum(axis=1, keepdims=True) * below) / np.maximum(total, 1)
        lower = np.where(total > 0, mixed, below).reshape(-1)
    return np.log10(lower).astype(np.float32)


def perplexities(column: pa.Array, model: np.ndarray) -> np.ndarray:
    """Perplexity per character of each text; NaN for texts without any."""
    total = np.zeros(len(column))
    for codes, row in runs(column):
        total += np.bincount(row, weights=model[codes], minlength=len(column))
    size = np.diff(text_bytes(column)[1])
    with np.errstate(invalid="ignore", divide="ignore"):
        return 10 ** (-total / size)


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("id"), 38)


def _marks(ids: DataFrame) -> np.ndarray:
    """A bit for every place, set where the hash of any of ``ids`` falls; 8 MiB whatever their number."""
    found = (ids.select(_place().alias("place")).groupBy(F.shiftright("place", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(0x7FFF)).alias("bits")).toArrow())
    marks = np.zeros((PLACE_PARTS, 1 << 12), dtype=np.uint8)
    for part, bits in zip(found.column("part").to_pylist(), found.column("bits").to_pylist(), strict=True):
        marks[part] = np.frombuffer(bits, np.uint8)
    return marks.reshape(-1)


def _marked(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(id, text) of the rows whose places are marked."""
    for batch in batches:
        place = batch.column("place").to_numpy()
        found = marks[place >> 3] >> (place & 7).astype(np.uint8) & 1
        yield batch.select(["id", "text"]).filter(pa.array(found.astype(bool)))


def trusted_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(code, c): how often each run occurs in the documents whose ids ``trusted`` lists.

    Texts are counted where they are read if the place of their id has trusted
    documents only. Those at places that other documents share are joined with
    ``trusted``, so that few texts are shuffled. That join always shuffles: a
    broadcast would put both Python steps into one task, and executors would
    keep two Python processes for each core from then on.
    """
    good, others = _marks(trusted), _marks(docs.join(trusted, "id", "left_anti"))
    alone, shared = good & ~others, good & others
    placed, schema = docs.select("id", "text", _place().alias("place")), "code long, c long"
    certain = placed.mapInArrow(lambda batches: _counts(_marked(batches, alone)), schema)
    joined = (placed.mapInArrow(lambda batches: _marked(batches, shared), "id long, text string")
              .join(trusted.hint("merge"), "id", "left_semi").select("text").mapInArrow(_counts, schema))
    return certain.unionAll(joined).groupBy("code").agg(F.sum("c").alias("c"))


def train(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Fit the model on all documents whose ids ``trusted`` lists."""
    found = trusted_counts(docs, trusted).toArrow()
    counts = np.zeros(KINDS ** ORDER, dtype=np.int64)
    counts[found.column("code").to_numpy()] = found.column("c").to_numpy()
    return kneser_ney(counts)


def keep_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, id_column: str = "doc_id",
                 text_column: str = "text", language_column: str = "lang",
                 score_column: str | None = None) -> DataFrame:
    """The rows of ``docs`` that read like trusted text, with all their columns.

    ``labels`` has the id and ``quality`` (1: trusted). A document stays if its
    perplexity is at most the ``quantile`` of trusted documents in its
    language, however few they are. Null and empty texts go; all others stay in
    languages without a trusted document. ``score_column`` names an added
    column with the perplexity; it takes the place of one of that name.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                         F.col(language_column).alias("lang"))
    trusted = labels.where("quality = 1").select(F.col(id_column).cast("long").alias("id")).distinct()
    model = train(source, trusted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lang"), pa.array(perplexities(batch.column("text"), model))],
                ["id", "lang", "perplexity"])

    scores = scratch.save(source.mapInArrow(score, "id long, lang string, perplexity double"), "scores")
    known = scores.join(trusted, "id", "left_semi").where(~F.isnan("perplexity"))
    limits = {r["lang"]: r["top"] for r in known.groupBy("lang").agg(
        F.percentile_approx("perplexity", quantile, 10_000).alias("top")).collect()}

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = perplexities(batch.column(text_column), model)
            top = np.array([limits.get(lang, np.inf) for lang in batch.column(language_column).to_pylist()])
            if score_column:
                batch = batch.append_column(score_column, pa.array(found))
            yield batch.filter(pa.array(found <= top))

    docs = docs.drop(score_column) if score_column else docs
    added = [StructField(score_column, DoubleType())] if score_column else []
    return docs.mapInArrow(keep, StructType([*docs.schema.fields, *added]))
