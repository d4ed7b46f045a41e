"""Personal data spans against the plain patterns; all data here is made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shelterstar.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) < 256 for p in value.split("."))
    if kind == "card":
        total = sum(int(d) if k % 2 == 0 else (2 * int(d)) // 10 + (2 * int(d)) % 10 for k, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_spans_equal_the_patterns():
    draw = random.Random(8)
    texts = ["".join(draw.choices("ab12.@-_+% 4()", k=draw.randrange(1, 40))) for _ in range(20000)]
    for t in texts + ["é 4111 1111 1111 1111, +1 (202) 555-0101 x", "a@b.co_x@c.de", "1.2.3.4.5.6.7.8", "000000000001.2.3.4"]:
        want = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, t) if valid(kind, m[0])]
        assert pd.base_spans(t) == want, t


@pytest.fixture(scope="module")
def texts() -> list[str]:
    draw = random.Random(9)
    make = [
        lambda: f"user{draw.randrange(999)}@mail{draw.randrange(9)}.example.com",
        lambda: ".".join(str(draw.randrange(256)) for _ in range(4)),
        lambda: draw.choice(["4111111111111111", "5500 0000 0000 0004", "4012-8888-8888-1881"]),
        lambda: f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}",
    ]
    return [f"some words before {make[k % 4]()} and more after" for k in range(400)]


def test_added_spans_and_redaction(spark, texts):
    odd = ["Card 4111.1111.1111.1111 here", "call +1 (202) 555-0147 4111111111111111 now", "stood at noon. Then 12 34", None, ""]
    docs = spark.createDataFrame([(k, t, 5, "x") for k, t in enumerate(texts + odd)], "doc_id long, text string, n_chars long, spans string")
    out = {r.doc_id: r for r in pd.redact_documents(docs).collect()}
    assert len(out) == len(texts) + 5
    assert out[0].text == "some words before [EMAIL] and more after" and out[0].n_chars == len(out[0].text)
    assert [out[400 + k].text for k in range(5)] == ["Card [CARD] here", "call [PHONE] [CARD] now", odd[2], None, ""]
    judge = pd.train(docs)
    for r in docs.select("text", pd.personal_data(F.col("text"), judge).alias("p")).collect():
        assert {tuple(s) for s in r.p.base} == set(pd.base_spans(r.text or "")) and {tuple(s) for s in r.p.base} <= {tuple(s) for s in r.p.spans}


def test_spelled_out_addresses_and_local_numbers_are_judged(texts):
    context = lambda t, a, b: (t[a:b], t[max(0, a - pd.AROUND) : a], t[b : b + pd.AROUND])
    judge = pd.fit([(kind, *context(t, a, b)) for t in texts for kind, a, b in pd.base_spans(t)])
    for before, value, after in [
        ("write to ", "jane.doe at example.com", " today"),
        ("Mail ", "JANE (AT) EXAMPLE.COM", " now"),
        ("call ", "5551234567", " now"),
        ("phone ", "0171 2345678", " now"),
        ("tel: ", "0049 171 1234567", ""),
    ]:
        text = before + value + after
        assert [text[a:b] for _, a, b in judge.added(text, [])] == [value]
    for text in ("order 5551234567 of 12", "id 1700000000 x", "we met at noon.Then we left"):
        assert judge.added(text, []) == []


def test_rare_kinds_are_learnt_from_the_whole_corpus(spark, texts):
    rare = spark.range(40000).selectExpr("id + 1000 AS doc_id", "'no data in here' AS text")
    docs = rare.union(spark.createDataFrame(list(enumerate(texts)), rare.schema))
    assert set(pd.train(docs).thresholds) == set(pd.KINDS)


def test_no_examples_leaves_the_base_spans(spark):
    docs = spark.createDataFrame([(1, "a@b.co")], "doc_id long, text string")
    assert pd.train(docs) is None
    assert pd.redact_documents(docs).first().text == "[EMAIL]"
    assert pd.redact_documents(docs.where("doc_id > 1")).count() == 0


def test_overlaps_are_found_among_ordered_spans():
    draw = random.Random(3)
    for _ in range(500):
        cuts = sorted(draw.sample(range(40), 2 * draw.randrange(6)))
        taken = list(zip(cuts[::2], cuts[1::2]))
        start = draw.randrange(40)
        end = start + draw.randrange(1, 9)
        assert pd._is_free(taken, start, end) == all(end <= a or start >= b for a, b in taken)


def test_long_logs_keep_the_best_spans_apart(texts):
    found = [(k, t[a:b], t[:a], t[b:]) for t in texts for k, a, b in pd.base_spans(t)]
    log = "\n".join(f"{k}: card 4111.1111.1111.1111 host 10.0.{k % 256}.7 call 0171 {k:07}" for k in range(3000))
    base = pd.base_spans(log)
    spans = sorted((a, b) for _, a, b in base + pd.fit(found).added(log, base))
    assert len(spans) >= 6000 and all(b <= c for (_, b), (c, _) in zip(spans, spans[1:]))
