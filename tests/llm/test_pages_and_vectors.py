"""Archives, page texts and embeddings, on rows made up for these tests."""

import hashlib
import time

import numpy as np

from tidewater.llm.embedding_dedup import near_duplicate_vectors
from tidewater.llm.html_text import extract_main_text, main_text
from tidewater.llm.warc import read_archives, train_dictionary, write_archives


def test_archives_give_every_page_back(spark, tmp_path):
    rng = np.random.default_rng(3)
    long = [" ".join(f"<p>word{n}</p>" for n in rng.integers(0, 99, 200)) for _ in range(30)]
    pages = [None, "", "short", "short", *long, *long[:5], long[0], "é\r\n\r\n" * 400]
    rows = [(i, None if i == 2 else f"http://example.com/a b/{i}", p, "x") for i, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    for name, dictionary in (("plain", b""), ("trained", train_dictionary(table))):
        path = str(tmp_path / name)
        write_archives(table, path, dictionary)
        got = {int(r.record_id.split(":")[-1]): r for r in read_archives(spark, path).collect()}
        assert len(got) == len(rows)
        for i, page in enumerate(pages):
            data = (page or "").encode()
            last = max(j for j, p in enumerate(pages) if p == page) if len(data) >= 1000 else i
            assert got[i].error is None and got[i].payload_bytes == len(data)
            assert got[i].payload_digest == hashlib.sha1(data).hexdigest()
            assert got[i].record_type == ("response" if last == i else "revisit")
            assert got[i].payload == (data if last == i else None)
            assert got[i].refers_to == (None if last == i else f"urn:page:{last}")


def test_archives_have_a_bounded_size(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, "u", rng.bytes(3000).hex()) for i in range(60)] + [(60 + i, "u", "") for i in range(200)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(table.coalesce(1), str(tmp_path / "small"), train_dictionary(table), archive_bytes=20_000)
    sizes = [f.stat().st_size for f in (tmp_path / "small").glob("part-*")]
    assert len(sizes) > 8 and max(sizes) < 20_000 + 64 * 1024 + 8000
    read = read_archives(spark, str(tmp_path / "small")).where("error is null").select("record_id", "payload").collect()
    assert sorted((int(r[0].split(":")[-1]), r[1].decode()) for r in read) == [(i, html) for i, _, html in rows]
    write_archives(table.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_damaged_archives_are_reported(spark, tmp_path):
    # The archive is cut short on purpose.
    table = spark.createDataFrame([(1, "u", "a" * 50), (2, "u", "b" * 50)], "page_id long, url string, html string")
    write_archives(table.coalesce(1), str(tmp_path / "whole"))
    data = next((tmp_path / "whole").glob("part-*")).read_bytes()
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc.zst").write_bytes(data[:-30])
    rows = read_archives(spark, str(tmp_path / "cut")).collect()
    assert [r.error is None for r in rows] == [True, False]


PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, as all do.</div><div><div>
<h1>Title &amp; more</h1><p>First  paragraph,
with text.<br>Same block.<p>Second one, &lt;here&gt;.<div id=comments><p>Nice, really!</div></div></div>
<aside>Read also: this.</aside><form>Your name, please.</form><footer>All rights reserved.</footer></body>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    expected = "Title & more\n\nFirst paragraph, with text. Same block.\n\nSecond one, <here>."
    assert main_text(PAGE) == expected
    assert [main_text(x) for x in (None, "", "<p></p>", "just text", "<p>a<p title='")] == ["", "", "", "just text", "a"]
    rows = spark.createDataFrame([(1, PAGE, "clash"), (2, None, None)], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_main_text(rows).orderBy("page_id").collect()] == [(1, expected), (2, "")]


def test_names_do_not_hide_the_article():
    text = "<p>A long first sentence, with a comma.</p>"
    for page in ("<body class=has-sidebar>{}</body>", "<article class='post comments-open'>{}</article>",
                 "<div style='overflow:hidden'>{}</div>", "<div aria-hidden=false>{}</div>",
                 "<div class=with-sidebar>{}</div>"):
        assert main_text(page.format(text)) == "A long first sentence, with a comma."
    for mark in ("hidden", "aria-hidden='true'", "class=sidebar"):
        assert main_text(f"{text}<div {mark}><p>Not this, no.</p></div>") == "A long first sentence, with a comma."


def test_self_closed_and_unclosed_elements_do_not_swallow_the_page():
    for tag in ('<svg class="icon"/>', "<math />", "<select>", "<button type=submit>", "<object data=x>"):
        assert main_text(f"<article><p>One, two.</p>{tag}<p>Three, four.</p></article>") == "One, two.\n\nThree, four."
    assert main_text("<p>One, <svg><path d=x /><text>no</text></svg>two.<button>no</button></p>") == "One, two."


def test_pages_without_an_article_element_keep_short_parts():
    long = "A long text, with commas, and stops. " * 20
    page = (f"<body><ul><li><a href=/>Home</a></ul><div id=content><h2>lead</h2><div class=body><p>{long}</p></div>"
            "<table><tr><td>7</td><td>km</td></tr></table><p>The end</p></div></body>")
    assert main_text(page).split("\n\n") == ["lead", long.strip(), "7", "km", "The end"]


def test_only_surroundings_are_dropped():
    text = "A long first sentence, with a comma, and more of it."
    assert main_text(f"<form action=/page><h1>Title</h1><p>{text}</p><p>{text}</p></form>").startswith("Title\n\nA long")
    effects = f"<article><p>{text}</p><section id='social-effects'><p>Short, too.</p></section></article>"
    assert main_text(effects) == f"{text}\n\nShort, too."
    assert main_text(effects.replace("social-effects", "socialShare buttons")) == text
    listed = f"<p>{text}</p><ul><li><a href=/a>First source</a><li><a href=/b>Second</a></ul>"
    menu = "<ul><li><a href=/>Home</a><li><a href=/x>About</a></ul>"
    for page in (f"<body>{menu}<div>{listed}<p>{text}</p></div></body>", f"<body>{menu}<div>{listed}</div></body>",
                 f"<body>{menu}{listed}</body>"):
        assert main_text(page).split("\n\n")[:3] == [text, "First source", "Second"]
    assert main_text(f"<body><h1>Name of the site</h1><article><h2>Title</h2><p>{text}</p></article>") == f"Title\n\n{text}"


def test_time_grows_with_the_page_alone():
    for page in ("<button>" * 16_000 + "<p>x", "<div>x " * 16_000, "<div>" * 16_000 + "</p></ul>" * 16_000 + "x"):
        start = time.process_time()
        assert main_text(page).endswith("x")
        assert time.process_time() - start < 1


def test_near_equal_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    vectors = np.concatenate([c + rng.standard_normal((rng.integers(1, 9), 24)) * rng.uniform(0.05, 0.4) for c in centres])
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1e200] * 24]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(near.astype(float), 1)
    for _ in range(8):
        reach = np.minimum(reach @ reach, 1)
    found = sum(got[i][0] for i in range(len(unit)))
    assert 0.99 * (near.sum() - len(unit)) <= found <= near.sum() - len(unit)
    same = sum(got[i][1] == int(np.argmax(reach[i] > 0)) for i in range(len(unit)))
    assert same >= 0.97 * len(unit)
    assert all(got[1000 + i] == (0, 1000 + i, True) for i in range(len(odd)))
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).isEmpty()
