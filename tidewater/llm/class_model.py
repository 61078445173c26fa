"""Score texts with a class-based bigram model learnt from a corpus.

Words are put into classes by exchange: every word moves to the class under
which its neighbours are likeliest, round after round. The most frequent words
find their classes first; then all words seen LEAST_COUNT times or more do, with
the classes of each one's neighbours counted in a distributed table. A text's
probability is that of its sequence of classes times that of each word within
its class. Counts of rarer words stay a distributed table that is joined with
the words to score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch
from tidewater.llm.words import bounded, word_hashes

LEAST_COUNT = 3
FIRST_WORDS = 2_048
CLASSES = 64
EXCHANGE_ROUNDS = 6
# Symbols besides the words of the lexicon, and the classes of their own that they have.
OTHER, END = 0, 1
PRIOR = 5.0
# A neighbour's code is its word's symbol, whether it follows (AFTER), and its class, in 8 bits.
AFTER = 128
HELD_CODES, HELD_ROWS, OUT_ROWS = 1 << 22, 1 << 15, 1 << 16


class Lexicon:
    """Words in the order of their hashes, with their counts; the symbol of each is its position plus 2."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        words = words.view(np.uint64)
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, whether it is there) of each word."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def sequence(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all texts with an end after each, and (position, found) of their words."""
        at, found = self.find(words)
        return np.insert(np.where(found, at + 2, OTHER), rows[1:], END), at, found


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        words, counts = np.unique(word_hashes(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "c"])


def _symbols(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words, rows = word_hashes(batch.column("text"))
            symbols = lexicon.sequence(words, rows)[0].astype(np.int32)
            ends = pa.array(rows + np.arange(len(rows)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(symbols))], ["symbols"])
    return run


def _pair_counts(sequences: DataFrame, kinds: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` kinds of symbols follows each other one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            path = kinds[batch.column("symbols").flatten().to_numpy()].astype(np.int64)
            if len(path):
                pairs = np.concatenate([[END], path[:-1]]) * size + path
                if len(pairs) > len(total):
                    total += np.bincount(pairs, minlength=len(total))
                else:
                    np.add.at(total, pairs, 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "c"])

    found = sequences.mapInArrow(run, "pair long, c long").groupBy("pair").agg(F.sum("c").alias("c")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found.column("pair").to_numpy()] = found.column("c").to_numpy()
    return pairs.reshape(size, size)


def transitions(counts: np.ndarray) -> np.ndarray:
    """Smoothed probabilities of the next class from counts of pairs of classes."""
    share = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    return (counts + PRIOR * share) / (counts.sum(axis=1, keepdims=True) + PRIOR)


def exchange(pairs: np.ndarray, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """A class for every symbol of the square matrix ``pairs`` of neighbour counts.

    Classes start from frequency ranks dealt in turn. In every round half of
    the words move, each to the class that makes its own occurrences likeliest
    while the others stay; a word alone in its class can be joined there.
    """
    symbols = len(pairs)
    classes = np.concatenate([[OTHER, END], 2 + np.arange(symbols - 2) % CLASSES])
    total = CLASSES + 2
    own = pairs.sum(axis=0)
    for turn in range(2 * rounds):
        member = np.zeros((symbols, total))
        member[np.arange(symbols), classes] = 1
        after, before = pairs @ member, (member.T @ pairs).T
        step = np.log(transitions(member.T @ after))
        size = np.maximum(np.bincount(classes, weights=own, minlength=total), 1)
        gain = after @ step.T + before @ step - own[:, None] * np.log(size)
        moving = np.arange(2 + turn % 2, symbols, 2)
        classes[moving] = 2 + np.argmax(gain[moving, 2:], axis=1)
    return classes


def _neighbours(classes: np.ndarray, moving: np.ndarray):
    """Counts of the classes before and after every moving word."""
    def counted(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.unique(np.concatenate(parts), return_counts=True)
        for at in range(0, len(codes), OUT_ROWS):
            part = slice(at, at + OUT_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(codes[part]), pa.array(counts[part], pa.int32())], ["code", "c"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            symbols = batch.column("symbols").flatten().to_numpy()
            path = classes[symbols].astype(np.int64)
            at = np.flatnonzero(moving[symbols])
            word = symbols[at].astype(np.int64) << 8
            # Every text ends with END, so the last class is also what comes before the first word.
            parts += [word + path[at - 1], word + AFTER + path[at + 1]]
            held += 2 * len(at)
            if held >= HELD_CODES:
                yield from counted(parts)
                parts, held = [], 0
        if held:
            yield from counted(parts)
    return run


def _best_classes(step: np.ndarray, size: np.ndarray):
    """The likeliest class of each word, from its neighbours' counts in the order of their codes."""
    total = len(step)

    def best(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        words, row = np.unique(codes >> 8, return_inverse=True)
        table = np.bincount(row * 256 + (codes & 255), weights=counts, minlength=256 * len(words)).reshape(-1, 256)
        before, after = table[:, :total], table[:, AFTER:AFTER + total]
        gain = after @ step.T + before @ step - before.sum(axis=1, keepdims=True) * np.log(size)
        return pa.RecordBatch.from_arrays(
            [pa.array(words), pa.array(2 + np.argmax(gain[:, 2:], axis=1), pa.int32())], ["symbol", "class"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            parts.append((batch.column("code").to_numpy(), batch.column("c").to_numpy()))
            held += len(batch)
            if held >= HELD_ROWS:
                codes, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
                cut = np.searchsorted(codes, codes[-1] >> 8 << 8)
                if cut:
                    yield best(codes[:cut], counts[:cut])
                parts, held = [(codes[cut:], counts[cut:])], len(codes) - cut
        if held:
            yield best(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    return run


def cluster(sequences: DataFrame, counts: np.ndarray, rounds: int = EXCHANGE_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """(class of every symbol, counts of pairs of classes) for words with ``counts`` in ``sequences``.

    The FIRST_WORDS most frequent words are clustered among themselves. The
    first round over all texts gives every other word its class; in each later
    one half of all words move.
    """
    first = np.argsort(-counts, kind="stable")[:FIRST_WORDS] + 2
    kinds = np.zeros(len(counts) + 2, dtype=np.int32)
    kinds[END] = END
    kinds[first] = np.arange(len(first)) + 2
    classes = exchange(_pair_counts(sequences, kinds, len(first) + 2), rounds)[kinds].astype(np.int8)
    words = np.arange(len(classes))
    for turn in range(rounds):
        pairs = _pair_counts(sequences, classes, CLASSES + 2)
        moving = (words > END) & ((words % 2 == turn % 2) if turn else (classes == OTHER))
        if moving.any():
            moved = (sequences.mapInArrow(_neighbours(classes, moving), "code long, c int")
                     .repartition(F.shiftright("code", 8)).sortWithinPartitions("code")
                     .mapInArrow(_best_classes(np.log(transitions(pairs)), np.maximum(pairs.sum(axis=0), 1)),
                                 "symbol long, class int").toArrow())
            classes = classes.copy()
            classes[moved.column("symbol").to_numpy()] = moved.column("class").to_numpy()
    return classes, _pair_counts(sequences, classes, CLASSES + 2)


def _partial_scores(lexicon: Lexicon, classes: np.ndarray, step: np.ndarray, emission: np.ndarray, end_log: float):
    """Per text what the lexicon settles: sums over frequent words, and the other words with their numbers."""
    known_log = np.log10(lexicon.counts + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words, rows = word_hashes(batch.column("text"))
            symbols, at, found = lexicon.sequence(words, rows)
            path = classes[symbols]
            moves = np.concatenate([[0.0], np.cumsum(step[np.concatenate([[END], path[:-1]]), path])])
            ends = rows + np.arange(len(rows))
            at = at[found]
            known = np.concatenate([[0], np.cumsum(found)])[rows]
            base, own = (np.concatenate([[0.0], np.cumsum(x[at])])[known] for x in (known_log, emission))
            rest_rows = rows - known
            rest = words[~found].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), batch.column("held_out"), pa.array(np.diff(rows) + 1), pa.array(np.diff(known)),
                 pa.array(np.diff(base) + end_log), pa.array(np.diff(own) + np.diff(moves[ends])),
                 pa.ListArray.from_arrays(pa.array(rest_rows, pa.int32()), pa.array(rest))],
                ["row", "id", "held_out", "n_tokens", "n_frequent", "base", "score", "rest"])
    return run


def class_model_scores(docs: DataFrame, held_out: Column, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Learn from all rows where ``held_out`` is not true and score every row's whole text.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are the words, runs of bytes other than white space with A-Z in
    lower case, and one end. ``n_known`` counts tokens seen in training,
    ``train_tokens`` all training tokens. ``base_score`` is the log10
    probability under add-one smoothed word frequencies, ``score`` the class
    model's; both treat every word unseen in training as one more word. Null
    and empty texts are just their end. Rows that share an id are scored apart.
    """
    scratch = Scratch(docs.sparkSession, "class-model")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = source.where(~F.col("held_out")).select("text")
    counts = scratch.save(training.mapInArrow(_word_counts, "word long, c long").groupBy("word")
                          .agg(F.sum("c").alias("c")), "counts")
    texts = training.count()
    listed = F.col("c") >= LEAST_COUNT
    found = counts.where(listed).toArrow()
    lexicon = Lexicon(found.column("word").to_numpy(), found.column("c").to_numpy())
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("tokens"), F.count("*").alias("words"),
                       F.count_if(~listed).alias("other"), F.count_if(F.col("c") == 1).alias("once"),
                       F.count_if(F.col("c") == 2).alias("twice")).first()
    tokens, words = total["tokens"] + texts, total["words"] + (texts > 0)
    discount = max(0.1, total["once"] / max(total["once"] + 2 * total["twice"], 1))

    sequences = scratch.save(training.mapInArrow(_symbols(lexicon), "symbols array<int>"), "sequences")
    classes, pairs = cluster(sequences, lexicon.counts)
    scratch.drop("sequences")
    step, size = np.log10(transitions(pairs)), pairs.sum(axis=0)
    emission, open_size = np.log10(lexicon.counts / np.maximum(size[classes[2:]], 1)), size[OTHER]

    schema = "row long, id long, held_out boolean, n_tokens long, n_frequent long, base double, score double, rest array<long>"
    partial = scratch.save(source.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_partial_scores(
        lexicon, classes, step, emission, float(np.log10(texts + 1))), schema), "partial")
    seen = F.coalesce("c", F.lit(0))
    rest = (partial.select("row", F.explode("rest").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.when(seen > 0, 1).otherwise(0)).alias("seen"), F.sum(F.log10(seen + 1)).alias("more_base"),
                 F.sum(F.log10(F.when(seen > 0, seen - discount).otherwise(discount * total["other"] + 1)
                               / (open_size + 1))).alias("more_score")))
    nothing = F.lit(0)
    return partial.join(rest, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("seen", nothing) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", nothing)
         - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", nothing)).alias("score"))
