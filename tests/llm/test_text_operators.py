"""Text operators against plain-Python versions, on rows made up for these tests."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import quality
from tidewater.llm.class_model import class_model_scores
from tidewater.llm.decontamination import benchmark_hits, remove_benchmark
from tidewater.llm.ngram_join import _entries, ngram_jaccard_join, signatures
from tidewater.llm.packing import pack_pieces, plan_bins, token_pieces
from tidewater.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonymised
from tidewater.llm.quality import KINDS, ORDER, keep_quality, kneser_ney, runs, train, trusted_counts
from tidewater.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, id string, component string"
KEY = b"a key made up for tests"


def made_texts() -> list[tuple[int, str | None]]:
    """Random texts with near copies, repeats, odd white space, nulls and one long text."""
    rng = random.Random(5)
    word = lambda: rng.choice("alpha beta gamma delta eta theta iota kappa".split()) + str(rng.randrange(40))
    texts: list[str | None] = [None, "", "  \n", "one", "One", "a b", "x\ty z  w\n\nq"]
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(3, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts.append(" ".join(word() for _ in range(30_000)))
    return list(enumerate(texts + texts[7:12]))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in made_texts()], SCHEMA).repartition(3).cache()


def shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_ngram_join_finds_the_same_groups_as_all_pairs(docs, n, percent):
    sets = {i: shingles(t, n) for i, t in made_texts()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
                    changed = True
    got = {r[0]: tuple(r[1:]) for r in ngram_jaccard_join(docs, words=n, percent=percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for percent in (55, 70, 80, 85, 95):
        for size in (*range(1, 40), 300):
            for _ in range(20):
                pool = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
                common = rng.integers(size * percent // 100, size + 1)
                a, b = np.sort(pool[:size]), np.sort(np.concatenate([pool[:common], pool[size:size + rng.integers(size - common + 1)]]))
                same = len(np.intersect1d(a, b))
                if same < len(np.union1d(a, b)) and 100 * same >= percent * len(np.union1d(a, b)):
                    assert len(np.intersect1d(signatures(a, percent), signatures(b, percent)))


def test_signatures_take_no_more_room_in_more_buckets():
    rng = random.Random(9)
    texts = pa.array([" ".join(str(rng.randrange(10_000)) for _ in range(300)) for _ in range(400)])
    few, many = (sum(len(value.as_py() or b"") for batch in _entries(5, 80, buckets)(iter([pa.record_batch([texts], ["text"])]))
                     for column in batch.columns[1:] for value in column) for buckets in (20, 2000))
    assert many == few < texts.nbytes * 1.5


def test_benchmark_windows_match_a_direct_search(spark, docs):
    texts = dict(made_texts())
    items = [(1, " ".join(texts[8].split()[:14])), (2, texts[20]), (3, "ONE"), (4, None), (5, "-"), (6, texts[20]),
             *((n, " ".join(texts[30 + n].split()[n:n + 25])) for n in range(7, 12))]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = find(text)
        for i in range(max(len(words) - 10, 0) + 1 if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    expected = {}
    for i, text in texts.items():
        words, hit, found = find(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        expected[i] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, benchmark).collect()}
    assert got == expected
    clean = remove_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    for row in clean.collect():
        assert (row.text == texts[row.doc_id]) == (not expected[row.doc_id][1])
    size = sum(len((t or "").encode()) for _, t in items) // 3  # the same in three or four parts
    in_parts = benchmark_hits(docs, benchmark, part_bytes=size)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in in_parts.collect()} == expected
    assert sorted(map(str, remove_benchmark(docs, benchmark, part_bytes=size).collect())) == sorted(map(str, clean.collect()))
    unnamed = benchmark_hits(docs, benchmark.withColumn("item_id", F.lit(None).cast("long"))).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in unnamed} == {i: (e[1], []) for i, e in expected.items()}


def test_packing_keeps_every_token_once(docs, tmp_path):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_pieces(token_pieces(docs), ["doc_id", "piece"]).collect()
    ids = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids[row.doc_id]) and row.length == len(row.ids) // 4 <= 1024
        ids[row.doc_id] += memoryview(bytes(row.ids)).cast("I").tolist()
    for i, text in made_texts():
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 1024
    assert len(ends) <= sum(ends.values()) / 1024 * 1.1 + 1


def test_bins_hold_all_lengths():
    counts = {1024: 3, 600: 5, 500: 4, 400: 7, 341: 9, 20: 50, 1: 7}
    held = Counter()
    for many, lengths in plan_bins(counts, 1024):
        assert sum(lengths) <= 1024 and sum(3 * n > 1024 for n in lengths) <= 2
        held.update({n: many * k for n, k in Counter(lengths).items()})
    assert held == counts


def test_class_model_beats_word_frequencies(docs):
    import math

    rows = {r.doc_id: r for r in class_model_scores(docs, F.col("doc_id") % 4 == 1).collect()}
    counts = Counter()
    for i, text in made_texts():
        if i % 4 != 1:
            counts.update([*(text or "").encode().lower().split(), None])
    for i, text in made_texts():
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            len(tokens), sum(counts[t] > 0 for t in tokens), counts.total())
        assert rows[i].base_score == pytest.approx(base)
    held_out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_class_model_learns_the_neighbours_of_rarer_words(spark):
    rng = random.Random(2)
    pair = lambda: f"left{rng.randrange(100)} right{rng.randrange(100)}"
    texts = [" ".join(f"common{n}" for n in rng.sample(range(2_100), 2_100)) for _ in range(20)]
    texts += [" ".join(pair() for _ in range(10)) for _ in range(80)]
    words = [f"{side}{n}" for n in range(20) for side in ("left", "right")]
    texts += [" ".join(words), " ".join(sorted(words))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    paired, apart = [r.score for r in class_model_scores(rows, F.col("doc_id") >= 100).where("held_out")
                     .orderBy("doc_id").collect()]
    assert paired > apart + 5


def test_quality_keeps_text_like_the_trusted(spark):
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice("the cat sat on a mat and saw one more dog".split()) for _ in range(60)) + "."
    texts = [(i, plain() if i % 3 else plain().upper().replace(" ", "!! "), "en") for i in range(300)]
    docs = spark.createDataFrame([*texts, (300, None, None), (301, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    kept = {r.doc_id for r in keep_quality(docs, labels).collect()}
    good = {i for i in range(300) if i % 3}
    assert kept <= good and len(kept) >= 0.95 * len(good)


def test_quality_limits_are_those_of_each_language(spark):
    rng = random.Random(9)
    letters = {"common": "aeiou", "rare": "qxzjkvw", "unlabelled": "bcdfghmn"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(60))
    langs = ["common"] * 400 + ["rare"] * 20 + ["unlabelled"] * 20
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(langs)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(403)], "doc_id long, quality int")
    kept = Counter(r.lang for r in keep_quality(docs, labels).collect())
    assert kept["common"] >= 390 and kept["rare"] >= 3 and kept["unlabelled"] == 20


def test_shards_fit_and_have_no_common_prefix(docs):
    rows = shard_documents(docs, 2_000).collect()
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len((t or "").encode()) for i, t in made_texts()}
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard_id].append(row.n_bytes)
    assert all(sum(sizes) <= 2_000 or len(sizes) == 1 for sizes in shards.values())
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))


def test_pseudonyms_keep_formats_and_links(spark):
    # All identifiers here are made up for the test.
    assert sorted(permute(i, 500, KEY, "x") for i in range(500)) == list(range(500))
    text = "Jo at jo.x9@mail.example.com, 4111 1111 1111 1111, born 1984-02-29, +1 (212) 555-0100, 10.1.2.3, 123-45-6789."
    new, count = pseudonymised(text, KEY)
    assert count == 6
    assert re.fullmatch(r"Jo at [a-z]{2}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.com, \d{4} \d{4} \d{4} \d{4}, born \d{4}-\d\d-\d\d, "
                        r"\+1 \(\d{3}\) \d{3}-\d{4}, [\d.]+, \d{3}-\d\d-\d{4}\.", new)
    card = re.sub(r"\D", "", re.search(r"(\d{4} ){3}\d{4}", new)[0])
    assert luhn_digit(card[:-1]) == card[-1] and card != "4111111111111111"
    for plain in (None, "", "version 2.0.1 of 2024", "1234567890123456", "999.1.1.1", "2023-02-30"):
        assert pseudonymised(plain, KEY) == (plain, 0)
    rows = spark.createDataFrame([(1, text, None), (2, "again jo.x9@mail.example.com", "k"), (3, None, "k")],
                                 "doc_id long, text string, other string")
    out = {r.doc_id: r for r in pseudonymise(rows, KEY, count_column="n").collect()}
    assert out[2].text.split()[1] in out[1].text and out[3].text is None and out[1].n == 6


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert ngram_jaccard_join(none).isEmpty()
    assert benchmark_hits(none, benchmark).isEmpty() and benchmark_hits(docs, benchmark).where("n_hit > 0").isEmpty()
    assert pack_pieces(token_pieces(none), ["doc_id", "piece"]).isEmpty()
    assert class_model_scores(none, F.lit(False)).isEmpty()
    assert shard_documents(none, 10).isEmpty()
    assert pseudonymise(none, KEY).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, quality int")
    with_language = docs.withColumn("lang", F.lit("en"))
    assert keep_quality(with_language.limit(0), labels).isEmpty()
    assert keep_quality(with_language.where("doc_id > 3"), labels).count() == docs.where("doc_id > 3").count()


def test_hash_of_held_out_ids_is_the_standard_one(spark):
    got = spark.range(20).select(F.crc32(F.col("id").cast("string"))).collect()
    assert [r[0] for r in got] == [crc32(str(i).encode()) for i in range(20)]


def test_equal_telephone_numbers_stay_equal_in_every_layout(spark):
    # Numbers made up for this test.
    layouts = ["+12125550100", "+1 212 555 0100", "+1 (212) 555-0100", "(212) 555-0100"]
    found = [re.sub(r"\D", "", pseudonymised(f"Call {x} now", KEY)[0])[-10:] for x in layouts]
    assert len(set(found)) == 1 and found[0] != "2125550100"
    assert pseudonymised("Call +442079460958 now", KEY)[0].startswith("Call +44")
    assert pseudonymised("+١ ٢١٢ ٥٥٥ ٠١٠٠", KEY) == ("+١ ٢١٢ ٥٥٥ ٠١٠٠", 0)
    rows = spark.createDataFrame([("+12125550100", "clash")], "text string, n string")
    assert pseudonymise(rows, KEY, count_column="n").first().n == 1


def test_quality_model_counts_every_trusted_text(spark):
    texts = [f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{i}" for i in range(21_000)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, "not trusted")], "id long, text string")
    counts = sum(np.bincount(codes, minlength=KINDS ** ORDER) for codes, _ in runs(pa.array(texts)))
    assert np.array_equal(train(docs, spark.range(21_000)), kneser_ney(counts))


def test_quality_model_runs_one_python_step_per_task(spark, capsys):
    """A table small enough to be broadcast still puts a shuffle between the two steps of the joined texts."""
    docs = spark.createDataFrame([(i, "text") for i in range(20)], "id long, text string")
    trusted_counts(docs, spark.range(0, 20, 2)).explain()
    joined = capsys.readouterr().out.partition("MapInArrow _counts")[2]
    assert "Exchange" in joined.partition("MapInArrow")[0] and "MapInArrow" in joined


@pytest.mark.parametrize("places", [1 << 26, 1 << 10])
def test_quality_model_leaves_texts_where_they_are(spark, monkeypatch, places):
    def stored() -> int:
        manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return sum(file.stat().st_size for x in manager.localDirsString() for file in Path(x).rglob("shuffle_*.data"))

    # With few places most trusted documents share theirs with others, and only a join can tell them apart.
    monkeypatch.setattr(quality, "_place", lambda: F.xxhash64("id").bitwiseAND(places - 1))
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh", k=4_000)) for _ in range(3_000)]
    ids = [None if i % 100 == 1 else i - i % 100 if i % 100 == 2 else i for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "id long, text string")
    known = [text for i, text in zip(ids, texts, strict=True) if i is not None and i % 2 == 0]
    counts = sum(np.bincount(codes, minlength=KINDS ** ORDER) for codes, _ in runs(pa.array(known)))
    limit, before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), stored()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        model = train(docs, spark.range(0, len(texts), 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert np.array_equal(model, kneser_ney(counts))
    assert places < len(texts) or stored() - before < 4_000_000
