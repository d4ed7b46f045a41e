"""Web archives by an exact round trip, and main texts of small pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import random
import time

from pyspark.sql import functions as F

from shelterstar.llm import main_text as mt
from shelterstar.llm import web_archive as wa


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>one</p>", "<p>one</p>", None, "", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 200_000, "\r\n", "<p>one</p>"]
    rows = [(9 - k, f"http://www.A.example.com:80/p{k % 3}?q#f" if k else None, h, "x") for k, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    wa.write_archives(pages, f"{tmp_path}/warc")
    got = wa.read_archives(spark, f"{tmp_path}/warc").where("record_type <> 'warcinfo'")
    records = {r.page_id: r for r in got.collect()}
    assert len(records) == got.count() == len(rows)
    payloads = {page: (h or "").encode() for page, _, h, _ in rows}
    for page, payload in payloads.items():
        first, r = min(p for p, other in payloads.items() if other == payload), records[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", first))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    ordered = wa.capture_histories(got.drop("payload")).collect()
    assert [r.page_id for r in ordered] == [r.page_id for r in sorted(ordered, key=lambda r: (r.url_key, r.captured_at, r.page_id))]
    assert records[8].url_key == "com,example,a)/p1?q"


def by_hand(kind: str, name: str, block: bytes, more: str = "") -> bytes:
    http = "Content-Type: application/http\r\n" if kind in ("response", "revisit") else ""
    head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: 2020-02-03T04:05:06Z\r\n{http}{more}content-length:{len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    inner = by_hand("resource", "inner", b"looks like a record")  # archives made up for the test
    page = lambda body: b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + body
    records = {
        "a": by_hand("warcinfo", "a", b"software: other\r\n"),
        "b": by_hand("response", "b", page(inner * 3 + b"WARC/1."), "WARC-Target-URI: http://x.org/WARC/1.0/WARC/1.1\r\n"),
        "c": by_hand("revisit", "c", page(b""), "WARC-Refers-To: <urn:uuid:b>\r\nWARC-Payload-Digest: sha1:ABC\r\n"),
        "d": by_hand("resource", "d", bytes(range(256)) * 9),
        "e": by_hand("response", "e", page(b"")),
    }
    want = {"a": b"software: other\r\n", "b": inner * 3 + b"WARC/1.", "c": None, "d": bytes(range(256)) * 9, "e": b""}
    (tmp_path / "w").mkdir()
    (tmp_path / "w" / "one.warc").write_bytes(b"".join(records.values()))
    (tmp_path / "w" / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records.values())))
    (tmp_path / "w" / "cut.warc").write_bytes(records["d"] + records["d"][:-1000])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in (size, "300b"):  # the second cuts archives within their records
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = wa.read_archives(spark, f"{tmp_path}/w").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        for name in ("one.warc", "two.warc.gz"):
            own = {r.record_id[10:-1]: r for r in got if r.archive.endswith(name)}
            assert {k: r.payload and bytes(r.payload) for k, r in own.items()} == {k: v for k, v in want.items()}
            assert own["b"].url_key == "org,x)/warc/1.0/warc/1.1" and own["b"].captured_at.year == 2020
            assert (own["c"].refers_to_id, own["c"].payload_digest, own["c"].page_id) == ("<urn:uuid:b>", "ABC", None)
        assert sorted(r.payload_bytes for r in got if r.archive.endswith("cut.warc")) == [256 * 9 - 996, 256 * 9]
        assert len(got) == 12


def test_every_archive_begins_with_a_warcinfo_record(spark, tmp_path):
    pages = spark.range(40).selectExpr("id as page_id", "concat('http://a.org/', id) as url", "repeat('x', int(id)) as html").repartition(4)
    wa.write_archives(pages, f"{tmp_path}/warc")
    files = [f.read_bytes() for f in (tmp_path / "warc").glob("part-*") if f.stat().st_size]
    assert files and all(f.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and f.count(b"WARC-Type: warcinfo") == 1 for f in files)
    names = [r.record_id for r in wa.read_archives(spark, f"{tmp_path}/warc").collect()]
    assert len(set(names)) == len(names) == 40 + len(files)


def test_pages_without_an_id_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "same"), (4, "u", "same"), (None, None, None)], "page_id long, url string, html string")
    wa.write_archives(pages, f"{tmp_path}/a")
    found = wa.read_archives(spark, f"{tmp_path}/a").where("record_type <> 'warcinfo'").select("page_id", "record_type", "refers_to").collect()
    assert {tuple(r) for r in found} == {(None, "revisit", 4), (4, "response", None), (None, "response", None)} and len(found) == 3
    wa.write_archives(pages.where("page_id > 9"), f"{tmp_path}/b")
    assert wa.capture_histories(wa.read_archives(spark, f"{tmp_path}/b").where("record_type <> 'warcinfo'").drop("payload")).count() == 0


def test_capture_times_keep_in_any_session_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = [1_730_613_600, 1_730_615_400, 1_730_617_200, 1_710_054_000]  # around both changes of the clocks
        pages = spark.createDataFrame([(s, "u", str(s)) for s in seconds], "page_id long, url string, html string")
        wa.write_archives(pages, f"{tmp_path}/warc", F.timestamp_seconds("page_id"))
        got = wa.read_archives(spark, f"{tmp_path}/warc").where("record_type <> 'warcinfo'").select("page_id", F.unix_seconds("captured_at")).collect()
        head = spark.read.text(f"{tmp_path}/warc").where("value = 'WARC-Date: 2024-11-03T06:00:00Z'").count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, got)) == sorted((s, s) for s in seconds) and head == 1


def test_loser_tree_merges_like_sorting():
    draw = random.Random(1)
    for k in range(14):
        runs = [sorted((draw.randrange(20), i, j) for j in range(draw.randrange(7))) for i in range(k)]
        assert list(wa.merged(runs)) == sorted(itertools.chain.from_iterable(runs))


def test_minimum_cut_equals_the_best_labelling():
    draw = random.Random(2)
    for _ in range(200):
        n = draw.randrange(1, 8)
        scores = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5]

        def cost(label: tuple[bool, ...]) -> float:
            return sum(abs(s) for s, x in zip(scores, label) if (s > 0) != x) + sum(w for a, b, w in edges if label[a] != label[b])

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(tuple(mt.minimum_cut(scores, edges))) - best) < 1e-6


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div id="cookie-notice">We use cookies on this site</div><article><h1>A &amp; B</h1><p>First <b>bold<br>text &lt;here&gt;
goes on<p>Short.<aside>Related</aside><div class="ad">Buy</div><ul><li>one<li>two</ul></article>
<section class="comments"><p>A long comment by a reader of the page who has much to say</p></section><form>Name</form><footer>&copy; Site</footer>"""


def test_main_text_of_a_page():
    assert mt.main_text(PAGE) == "A & B\n\nFirst bold text <here> goes on\n\nShort.\n\none\n\ntwo"
    assert mt.main_text(None) == mt.main_text("") == mt.main_text("<nav>x</nav>") == ""


ARTICLE = "<article><h1>The title</h1>" + "".join(f"<p>Sentence {k} of the article says a little more.</p>" for k in range(9)) + "</article>"


def test_wrappers_and_headings_keep_the_article():
    want = mt.main_text(ARTICLE)
    assert want.startswith("The title\n\nSentence 0") and want.count("\n\n") == 9
    heading = ARTICLE.replace("<h1>The title</h1>", '<header class="entry-header"><h1>The title</h1></header>')
    menu, reader = "<nav><a href=/>Home</a></nav>", '<div class="comments"><p>A reader has much to say here.</p></div>'
    for page in (f"<form id=page>{ARTICLE}</form>", f'<div class="page has-sidebar">{ARTICLE}</div>', f'<div class="post with-comments">{ARTICLE}</div>', heading):
        assert mt.main_text(f"<body>{menu}{page}{reader * 20}") == want


def test_the_cut_overrules_a_block_that_looks_out_of_place():
    lines = [f"Sentence number {k} goes on for long enough to be read as a part of the text." for k in range(5)]
    page = f"<div><p>{lines[0]}<p>{lines[1]}<p><a href=x>See the earlier report</a><p>{lines[2]}</div><div><a href=a>One</a></div><div><a href=b>Two</a></div><div><a href=c>Three</a></div>"
    found = mt.page_blocks(page)
    scores = {b.text: s for b, s in zip(found, mt.content_scores(found))}
    assert scores["See the earlier report"] < 0
    assert mt.main_text(page) == "\n\n".join([*lines[:2], "See the earlier report", lines[2]])


def test_deep_nesting_and_stray_tags_take_linear_time():
    start = time.perf_counter()
    for page in ("<div>x" * 16_000 + "</span>" * 8000, "<b><div>x" * 8000 + "</i>" * 8000 + "<li>y" * 8000):
        mt.page_blocks(page)
    assert time.perf_counter() - start < 4


def test_the_model_is_fitted_to_marked_pages(spark):
    page = "<nav><a href=a>Home</a></nav><nav><a href=b>News</a></nav>" + ARTICLE
    pages = spark.createDataFrame([(k, f"{page}<p>{k}") for k in range(30)], "page_id long, html string")
    weights = mt.fit(pages)
    found = mt.page_blocks(page.replace("nav", "div").replace("article", "div"))
    scores = mt.content_scores(found, weights)
    assert weights != mt.WEIGHTS and max(scores[:2]) < 0 < min(scores[3:])
    assert mt.fit(pages.where("page_id < 0")) == mt.fit(pages.selectExpr("page_id", "null as html")) == mt.WEIGHTS


def test_scripts_and_open_heads_hide_no_text():
    article = "<article><p>The text of the page</p></article>"
    script = "<script>for(i=0;i<n;i++){}</script>"
    for page in (
        f"<body>{script}{article}",
        f"<body>{article}<noscript><style>a<b{{}}</style></noscript>{script}",
        f"<html><head><meta charset=utf-8><title>T</title>{script}<body>{article}",
        f"<head><title>a <b</title><style>p{{}}</style>{article}",
        f"<body><datalist><option value=a><option value=b></datalist>{article}",
    ):
        assert mt.main_text(page) == "The text of the page", page


def test_pages_keep_their_rows(spark, tmp_path):
    pages = [(1, None, PAGE, "x"), (1, None, PAGE, "x"), (None, "u", None, "x"), (2, "u", "<article>" + "<p>word</p>" * 5000, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    got = mt.page_texts(spark, str(tmp_path)).collect()
    assert sorted(r.n_chars for r in got) == [0, len(mt.main_text(PAGE)), len(mt.main_text(PAGE)), 5000 * 6 - 2]
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/none/pages.parquet")
    assert mt.page_texts(spark, f"{tmp_path}/none").collect() == []
