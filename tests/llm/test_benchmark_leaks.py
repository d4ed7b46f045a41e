"""Benchmark items found in documents, against plain scoring of every passage."""

from __future__ import annotations

import random

from shelterstar.llm import benchmark_leaks as bl

DRAW = random.Random(2)
VOCABULARY = [f"word{k}" for k in range(2000)] + ["the", "of", "and"] * 200


def sentence(n: int) -> str:
    return " ".join(DRAW.choices(VOCABULARY, k=n))


ITEMS = [(k, sentence(DRAW.randrange(12, 90)), sentence(DRAW.randrange(3, 12))) for k in range(60)]


def test_finds_planted_items_and_nothing_else(spark):
    rows, planted = [(900, None, "x"), (901, "", "x"), (902, "the of", "x")], set()
    for doc in range(80):
        text = sentence(DRAW.randrange(5, 900))
        if doc % 2:
            item, question, answer = ITEMS[doc % 60]
            text = f"{text} {question.upper()}, {answer}! {sentence(300)}"
            planted.add((doc, item))
        rows.append((doc, text, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    items = spark.createDataFrame([*ITEMS, ITEMS[0], (None, "q", "a"), (99, None, None)], "item_id long, question string, answer string")
    found = bl.with_leaks(docs, items)
    assert found.columns == docs.columns and found.count() == len(rows)
    assert {(r.doc_id, m.item_id) for r in found.collect() for m in r.leaks} == planted


def test_question_without_its_answer_is_no_leak(spark):
    _, question, _ = ITEMS[3]
    docs = spark.createDataFrame([(1, f"{question} {sentence(20)}")], "doc_id long, text string")
    items = spark.createDataFrame([ITEMS[3]], "item_id long, question string, answer string")
    assert bl.with_leaks(docs, items).first().leaks == []


def test_an_item_after_its_shuffled_words_is_found(spark):
    item, question, answer = ITEMS[3]
    words = f"{question} {answer}".split()
    text = " ".join([*sorted(words), sentence(900), question, answer, sentence(50)])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([ITEMS[3]], "item_id long, question string, answer string")
    assert [m.item_id for m in bl.with_leaks(docs, items).first().leaks] == [item]


def test_items_with_repeated_and_missing_ids_are_found(spark):
    texts = [f"{q} {a}" for _, q, a in ITEMS[:3]]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, " ".join(texts)])], "doc_id long, text string")
    items = spark.createDataFrame([(7, *ITEMS[0][1:]), (7, *ITEMS[1][1:]), (None, *ITEMS[2][1:])], "item_id long, question string, answer string")
    got = {r.doc_id: [m.item_id for m in r.leaks] for r in bl.with_leaks(docs, items).collect()}
    assert got == {0: [7], 1: [7], 2: [None], 3: [7, None]}


def test_bounds_lose_no_passage():
    (index,) = bl.build_indexes(ITEMS)
    words = bl.plain_words(" ".join([sentence(700), ITEMS[5][1], sentence(50)]).encode())
    best: dict[int, float] = {}
    for start in range(0, len(words), bl.STEP):
        here = {index.terms.get(w, 0) for w in words[start : start + 2 * bl.STEP]}
        for item, (terms, impacts) in zip(index.items, index.postings):
            score = float(sum(x for t, x in zip(terms, impacts) if t in here))
            if score >= 0.3:
                best[item] = max(best.get(item, 0), score)
    got = {item: score for item, (score, _) in bl._candidates(index, words, 0.3).items()}
    assert got.keys() == best.keys() and all(abs(got[k] - best[k]) < 1e-5 for k in got)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, question string, answer string")
    assert bl.with_leaks(docs, items).count() == 0
    assert bl.with_leaks(spark.createDataFrame([(1, "a b")], docs.schema), items).first().leaks == []


def test_one_text_splits_into_question_and_answer(spark):
    rows = [(1, "a b c\nd e f"), (2, None), (3, "x")]
    got = bl.split_items(spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "a b c d", "e f"), (2, "", ""), (3, "x", "")]
