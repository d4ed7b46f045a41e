"""The stages of the corpus pipeline on small rows with odd values."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path, draw = str(tmp_path_factory.mktemp("tables")), random.Random(1)
    text = lambda n=60: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))
    item, copied = text(30), text(200)
    rows = [(k, text(), "en", f"s{k % 3}", 9, "x") for k in range(60)]
    rows += [(100 + k, copied, None, "s1", None, None) for k in range(20)]
    rows += [(200, f"{text()} {item} {text()}", "en", None, 1, None), (201, None, None, None, None, None), (202, "short", "en", "s1", 5, None)]
    rows += [(203, f"{text()} joe@example.com", "en", "s1", 1, None), (None, text(), None, None, None, None), (1, rows[1][1], "en", "s1", 9, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        seen[name] = sorted((r.doc_id if r.doc_id is not None else -1) for r in docs.collect())
    clean = [-1, *range(60)]
    assert seen["quality rules"] == sorted([*clean, 1, *range(100, 120), 200, 203])
    assert seen["near-copies"] == [*clean, 100, 200, 203]
    assert seen["benchmark decontamination"] == seen["personal data"] == [*clean, 100, 203]
    assert docs.where("doc_id = 203").first().text.endswith("[EMAIL]")
    assert corpus_pipeline.run(spark, folder).count() == len(clean) + 2


def test_one_version_of_an_article_stays_and_boilerplate_goes(spark, tmp_path):
    draw = random.Random(5)
    line = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    article, notice = [line(40) for _ in range(15)], line(12)
    versions = [(k, "\n".join([*article[:7], f"Version {k} {line(1)}", *article[7:]]), None, "a", 0, None) for k in range(40)]
    others = [(100 + k, f"{line(60)}\n{notice}", None, "a", 0, None) for k in range(40)]
    docs = spark.createDataFrame(versions + others, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) - {k for k, *_ in versions} == {r[0] for r in others}
    assert len(set(left) & {k for k, *_ in versions}) == 1
    assert not any(notice in text for text in left.values())


def test_no_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
