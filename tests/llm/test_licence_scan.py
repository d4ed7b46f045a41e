"""Licence scans: phrases against brute force, notices quoted whole, in part and with changes."""

from __future__ import annotations

import random
import re

from shelterstar.llm import licence_scan as ls

SCHEMA = "doc_id long, text string, found string, words string"


def words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def places(text: str | None) -> list[tuple[int, str]]:
    found, own = [], words(text)
    for phrase, label in ls.PHRASES.items():
        parts = phrase.split()
        found += [(at, label) for at in range(len(own)) if own[at : at + len(parts)] == parts]
    return sorted(found)


def test_phrases_match_brute_force(spark):
    draw = random.Random(11)
    some = ["cc", "by", "CC-BY", "all", "rights", "Reserved.", "general", "public", "license", "é", "K", "0", "cc by cc by", "--", "\n"]
    texts = [" ".join(draw.choices(some, k=draw.randrange(30))) for _ in range(300)] + [None, "", " ", "cc", "\x00cc\x7fby", "all rights reserved " * 20_000]
    rows = [(k, text, "x", None) for k, text in enumerate(texts)] * 2
    got = ls.scanned(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_words == len(words(texts[r.doc_id]))
        assert sorted(tuple(p) for p in r.places) == places(texts[r.doc_id])


def test_every_notice_is_found_in_a_text_and_alone(spark):
    rows = [(k, f"Some words first (c) 2020. {text.upper()} And some after.", None, None) for k, (_, text, _) in enumerate(ls.NOTICES)]
    got = {r.doc_id: {f.label: f.score for f in r.found} for r in ls.scanned(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k, (label, _, _) in enumerate(ls.NOTICES):
        assert got[k][label] == 1.0


def test_changed_notices_and_texts_that_only_share_words(spark):
    mit = ls.NOTICES[2][1]
    rows = [
        (1, mit.replace("software and associated", "software, its data and associated"), None, None),
        (2, mit.split("to deal in")[0], None, None),
        (3, " ".join(sorted(mit.split())), None, None),
        (4, "The apache flew under a license to version 2 of the plan", None, None),
        (5, f"{mit} Licensed under the Apache License, Version 2.0", None, None),
    ]
    got = {r.doc_id: sorted({f.label for f in r.found}) for r in ls.scanned(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ["mit"], 2: [], 3: [], 4: [], 5: ["apache-2.0", "mit"]}


def test_the_index_prefers_words_of_few_documents(spark):
    docs = spark.createDataFrame([(k, "apache version" if k else "licensed 2 0", None, None) for k in range(9)], SCHEMA)
    index = ls.rare_word_index(docs, ls.NOTICES[:1])
    assert [r["word"] for r in index[0]["rare"]] == ["license", "the", "under", "0"]


def test_no_rows(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    assert ls.document_licences(spark, path).collect() == []
