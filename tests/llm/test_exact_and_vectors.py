"""Exact copies, hard negatives and whitening, on rows made up for these tests."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_matches_sql, duck
from tidewater.llm import tokens
from tidewater.llm.class_model import class_model_scores
from tidewater.llm.embedding_dedup import near_duplicate_vectors
from tidewater.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from tidewater.llm.hard_negatives import hard_negatives, inner_products
from tidewater.llm.queries import exact_duplicate_documents
from tidewater.llm.tokens import token_ids
from tidewater.llm.whitening import fit_whitening, rank_one_update

TEXTS = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, "a b"), (5, None), (6, ""), (7, " \n"), (8, "AB"), (9, "a\tb\x0b\r"),
         (10, "é" * 9), (None, "é" * 9), (11, "x" * 300_000), (12, "x" * 300_000 + " "), (13, "twice"), (13, "twice")]


def expected_copies(rows):
    groups = {}
    for at, (i, text) in enumerate(rows):
        key = (text or "").translate(dict.fromkeys(map(ord, " \t\n\x0b\f\r")))
        groups.setdefault(key, []).append((-len(text or ""), i is None, i or 0, at))
    out = []
    for key, members in groups.items():
        best = min(members)
        keep = rows[best[3]][0]
        out += [(rows[m[3]][0], keep, len(members), hashlib.sha256(key.encode()).hexdigest()) for m in members]
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [128, 0])
def test_exact_copies_match_a_plain_version(spark, bits):
    """Also when all texts have one hash, so that only their bytes tell them apart."""
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, size int").repartition(5)
    weak = {} if bits else {"content_hash": lambda text: F.unhex(F.lit("00"))}
    got = exact_duplicates(docs, **weak).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected_copies(TEXTS)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_duplicates(docs.limit(0)).isEmpty()


def test_exact_copies_match_sql(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        assert_matches_sql(exact_duplicate_documents(spark, folder), duck(folder), EXACT_DUPLICATES_SQL, os.path.basename(folder))


def test_packed_products_are_exact():
    rng = np.random.default_rng(5)
    for size, top in ((1, 5), (64, 255), (64, 10 ** 6), (7, 2 ** 30), (700, 60)):
        one, two = rng.integers(-top, top, (9, size)), rng.integers(-top, top, (21, size))
        two[3] *= 1 + (top < 10 ** 5) * 5000
        assert (inner_products(one, two) == one.astype(object) @ two.T.astype(object)).all()


def expected_negatives(rows):
    """Every anchor against every row, in plain Python."""
    use = [(i, str(label), [int(np.floor(256 * x)) for x in v]) for i, v, label in rows
           if None not in (i, v, label) and len(v) and None not in v and np.isfinite(v).all()]
    out = []
    for i, label, v in use:
        if i % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in use if j != i and len(w) == len(v))
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            hard = [x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p]
            out += [(i, positive, rank + 1, j, -p, -n) for rank, (n, j, _) in enumerate(hard[:3])]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((6, 8))
    rows = [(i, [float(x) for x in np.round(centres[i % 6] + rng.standard_normal(8) * 0.5, 1)], int(rng.integers(0, 4)))
            for i in range(300)]
    rows += [(300, None, 1), (305, [None] * 8, 1), (310, [float("nan")] * 8, 1), (315, [1.0] * 8, None), (320, [], 1),
             (325, [3.0, 4.0], 1), (326, [3.0, 4.0], 1), (327, [2.0, 3.0], 2), (None, [1.0] * 8, 1), (330, [9e5] * 8, 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit("x"))
    expected = expected_negatives(rows)
    assert len(expected) > 500
    for values in (1 << 19, 400):  # one block, and many small ones
        monkeypatch.setattr("tidewater.llm.hard_negatives.ROW_VALUES", values)
        monkeypatch.setattr("tidewater.llm.hard_negatives.ANCHOR_VALUES", values)
        got = hard_negatives(table, F.col("vec_id") % 5 == 0)
        assert sorted(map(tuple, got.collect())) == expected
    assert hard_negatives(table.limit(0), F.lit(True)).isEmpty()


def test_rank_one_updates_keep_the_eigendecomposition():
    rng = np.random.default_rng(7)
    for size in (1, 2, 9, 40):
        values, vectors, whole = np.zeros(size), np.eye(size), np.zeros((size, size))
        for turn in range(3 * size):
            added = rng.standard_normal(size) * (rng.random(size) < 0.4) * 10.0 ** rng.integers(-3, 3)
            if turn % 4 == 3:
                added = vectors[:, turn % size] * 2  # touches one direction only
            values, vectors = rank_one_update(values, vectors, added)
            whole += np.outer(added, added)
        scale = max(np.abs(whole).max(), 1)
        assert np.abs(vectors * values @ vectors.T - whole).max() < 1e-11 * scale
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-11
        assert (np.diff(values) >= -1e-11 * scale).all()


def test_whitening_matches_the_covariance(spark, monkeypatch):
    rng = np.random.default_rng(8)
    data = np.floor(rng.standard_normal((400, 12)) * 2.0 ** np.arange(12)) + 1_000_000
    data[:, 3] = data[:, 4]  # one direction without any variance
    rows = [(i, [float(x) for x in v]) for i, v in enumerate([*data, *data[:150], data[0]])]
    odd = [(900, None), (901, [None] * 12), (902, [float("inf")] * 12), (903, [])]
    table = spark.createDataFrame([*rows, *odd], "id long, embedding array<double>").repartition(7)
    monkeypatch.setattr("tidewater.llm.whitening.COMBINED", 3)
    fitted, error = fit_whitening(table, 16)
    unique = np.unique(data, axis=0)
    values = np.linalg.eigvalsh(np.cov(unique.T, bias=True))[::-1]
    assert fitted.n == len(unique) and fitted.sums == list(unique.sum(axis=0)) and len(fitted.values) == 11
    assert np.allclose(fitted.values, values[:11], rtol=1e-8) and error < 1e-8
    out = fitted.add(spark.createDataFrame(rows, "id long, embedding array<double>"), "embedding", "w").collect()
    white = np.array([r.w for r in out if r.id < 400])
    assert len(out) == len(rows) and np.allclose(white, fitted.project(data))
    assert fit_whitening(table.limit(0)) == (None, 0.0)
    assert fit_whitening(table.where("id = 0")) == (None, 0.0)


def test_rows_that_share_an_id_are_told_apart(spark):
    vectors = [(7, [1.0, 0.0]), (7, [1.0, 0.01]), (None, [1.0, 0.02]), (9, [0.0, 1.0]), (None, [-1.0, 0.0]), (9, None)]
    got = near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(7, 2, 7, True), (7, 2, 7, False), (None, 2, 7, False), (9, 0, 9, True), (None, 0, None, True), (9, 0, 9, True)], key=str)
    docs = [(1, "a b rare"), (1, "a a a"), (None, "b b other"), (None, ""), (2, "a b")] + [(3, "a b")] * 5
    scored = class_model_scores(spark.createDataFrame(docs, "doc_id long, text string"), F.lit(False)).collect()
    assert all(r.n_known == r.n_tokens for r in scored) and len(scored) == len(docs)


def test_token_ids_are_those_of_the_vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ours = token_ids(folder)
    for text in ("a <|endoftext|> b", "<|endoftext|>", "x \n<|endoftext|><|endoftext|>\t y", "a  b", "<|endof text|>", "É 12.\n"):
        assert ours(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_token_encoder_keeps_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 50)
    ours = tokens.TokenIds(os.environ["TOKENIZER_DIR"])
    for i in range(200):
        assert ours(f"w{i} v{i}") == tokens.packed(ours.encode(f"w{i} v{i}"))
        assert len(ours.first) + len(ours.later) <= 50
