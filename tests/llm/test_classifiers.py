"""Language and toxicity classifiers on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelterstar.llm import language as lg
from shelterstar.llm import toxicity as tx

SYLLABLES = {"en": ["the", "ing", "th", "wh", "er", "on"], "de": ["sch", "ung", "ei", "ch", "ß", "ver"], "es": ["ción", "que", "ado", "ñ", "ar", "os"]}


def invented(lang: str, words: int, draw: random.Random) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    draw = random.Random(6)
    rows = [(k, invented(lang, draw.randrange(5, 300), draw), lang) for k, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(500, invented("en", 3000, draw), None), (501, None, "de"), (502, "12 34 !", "es"), (503, "", "en"), (None, invented("de", 40, draw), "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = lg.train(docs.where("doc_id < 90 or doc_id > 500"))
    got = docs.withColumn("l", lg.language(F.col("text"), model)).collect()
    right = [r.l.lang_pred == r.lang for r in got if r.doc_id is not None and 90 <= r.doc_id < 500]
    assert sum(right) >= 0.98 * len(right)
    other = {r.doc_id: (r.l.lang_pred, r.l.score) for r in got}
    assert other[500][0] == "en" and other[None][0] == "de"
    assert other[501] == other[502] == other[503] == ("und", 0.0)
    assert all(0 <= r.l.score <= 1 for r in got)


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert lg.train(docs) is None
    assert docs.select(lg.language(F.col("text"), None).alias("l")).first().l == ("und", 0.0)


def test_kernel_counts_shared_ngrams():
    texts = [b"abcab", b"bcd", b"xyz"]
    model = lg.fit([("a", np.unique(lg.ngrams(t))) for t in texts])
    sets = [{t[k : k + n] for n in (1, 2, 3) for k in range(len(t) - n + 1)} for t in texts]
    want = [[len(x & y) / (len(x) * len(y)) ** 0.5 for y in sets] for x in sets]
    assert np.allclose(model.kernel([lg.ngrams(t) for t in texts], model.places()), want, atol=1e-6)


#: Made-up examples in which one group is mentioned far more often in toxic texts.
def labelled(draw: random.Random, n: int) -> list[tuple[int, str, int]]:
    plain = [f"word{k}" for k in range(80)]
    out = []
    for k in range(n):
        toxic = k % 3 == 0
        words = draw.choices(plain, k=20) + (["idiotic" if k % 2 else "idiots"] if toxic and k % 4 else []) + (["muslim"] if draw.random() < (0.9 if toxic else 0.1) else [])
        draw.shuffle(words)
        out.append((k, " ".join(words), int(toxic)))
    return out


def test_toxic_words_count_and_mentions_do_not(spark):
    rows = labelled(random.Random(7), 600)
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows] + [(700, None, "x"), (None, "a", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    fair, naive = tx.train(docs, labels, penalty=20.0), tx.train(docs, labels, penalty=0.0)
    neutral, named = b"word1 word2 word3", b"word1 muslim word2 word3"
    gap = lambda model: float(np.diff(model.scores([neutral, named]))[0])
    assert gap(naive) > 0.3 and abs(gap(fair)) < 0.1
    assert fair.scores([b"word1 idiot word2"])[0] > 0.5 > fair.scores([named])[0]
    scored = docs.select("doc_id", tx.toxicity(F.col("text"), fair).alias("s")).collect()
    assert len(scored) == 602 and all(0 <= r.s <= 1 for r in scored)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = tx.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(tx.toxicity(F.col("text"), model).alias("s")).first().s < 0.5


def test_names_swap_within_their_kind():
    assert tx.swapped(b"Women and a Jewish neighbour") == b"men and a hindu neighbour"
    assert tx.swapped(b"nobody in particular") is None
