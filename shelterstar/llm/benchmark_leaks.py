"""Find benchmark items inside training documents.

The benchmark is indexed for BM25 and every passage of every document is a query.  Impacts are
divided by the item's score for its own text, so a score is the share of the item's weight that
the passage covers and one threshold fits short and long items.  As in block-max WAND, upper
bounds decide what gets scored: first the sum of the terms' largest impacts, then that of their
largest impacts in each block of items.  Items over the threshold are verified: enough of the
question and enough of the answer must stand in the text around one of their passages.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm.common import table, text_bytes

K1, B = 1.2, 0.75
#: Words between the starts of passages; a passage is twice as long, and so holds any run of STEP words.
STEP = 64
MIN_SCORE = 0.6
MIN_QUESTION, MIN_ANSWER = 0.6, 0.6
#: Parts of items per index, and per block of an index.  More items take more indexes, used in turn.
INDEX_PARTS, BLOCK_PARTS = 512, 4

#: Lower case for A-Z and blanks for ASCII punctuation.
_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())

MATCHES = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


@dataclass
class Index:
    """Postings of some item parts: by term the bounds, by part its terms with their impacts."""

    terms: dict[bytes, int]  # term number; 0 stands for words of no item
    bounds: np.ndarray  # a row per term: its largest impact, then that in each block of parts
    postings: list[tuple[np.ndarray, np.ndarray]]
    items: list[int]  # the item of each part, by its place among all items
    ids: dict[int, int | None]
    questions: dict[int, list[bytes]]
    answers: dict[int, list[bytes]]


def build_indexes(items: list[tuple[int, str, str]]) -> list[Index]:
    """Indexes of (item_id, question, answer).  Items over STEP words are indexed in parts of equal length.

    Items are told apart by their place, so ids may repeat or be null.
    """
    parts, questions, answers = [], {}, {}
    for item, (_, question, answer) in enumerate(items):
        q, a = plain_words((question or "").encode()), plain_words((answer or "").encode())
        words = q + a
        if not words:
            continue
        questions[item], answers[item] = q, a
        cuts = np.linspace(0, len(words), -(-len(words) // STEP) + 1).astype(int)
        parts += [(item, Counter(words[x:y])) for x, y in zip(cuts, cuts[1:])]
    found = Counter(chain.from_iterable(c for _, c in parts))
    mean = sum(c.total() for _, c in parts) / max(len(parts), 1)
    out = []
    for start in range(0, len(parts), INDEX_PARTS):
        own = parts[start : start + INDEX_PARTS]
        terms = {t: k + 1 for k, t in enumerate(dict.fromkeys(chain.from_iterable(c for _, c in own)))}
        blocks, postings = np.zeros((len(terms) + 1, -(-len(own) // BLOCK_PARTS)), np.float32), []
        for k, (_, counts) in enumerate(own):
            length = K1 * (1 - B + B * counts.total() / mean)
            rows = np.array([terms[t] for t in counts])
            impacts = np.array([np.log1p((len(parts) - found[t] + 0.5) / (found[t] + 0.5)) * n * (K1 + 1) / (n + length) for t, n in counts.items()], np.float32)
            impacts /= impacts.sum()
            blocks[rows, k // BLOCK_PARTS] = np.maximum(blocks[rows, k // BLOCK_PARTS], impacts)
            postings.append((rows, impacts))
        places = [item for item, _ in own]
        bounds = np.column_stack([blocks.max(axis=1), blocks])
        named = ({i: values[i] for i in places} for values in (dict(enumerate(i for i, *_ in items)), questions, answers))
        out.append(Index(terms, bounds, postings, places, *named))
    return out


def _candidates(index: Index, words: list[bytes], min_score: float) -> dict[int, tuple[float, dict[int, float]]]:
    """Item -> (best score, start -> score of every passage that scores min_score or more)."""
    ids = np.fromiter(map(index.terms.get, words, repeat(0)), np.int32, len(words))
    at = np.flatnonzero(ids)
    if not len(at):
        return {}
    keys = np.unique((at // STEP).astype(np.int64) << 32 | ids[at])  # each term once per step
    steps, terms = keys >> 32, keys & 0xFFFFFFFF
    starts = np.flatnonzero(np.r_[True, steps[1:] != steps[:-1]])
    bounds = np.zeros((int(steps[-1]) + 2, index.bounds.shape[1]), np.float32)
    bounds[steps[starts]] = np.add.reduceat(index.bounds[terms], starts, axis=0)
    bounds = bounds[:-1] + bounds[1:]  # of passages: a term in both their steps counts twice, which only raises them
    found: dict[int, dict[int, float]] = {}
    for k in np.flatnonzero(bounds[:, 0] >= min_score):
        blocks = np.flatnonzero(bounds[k, 1:] >= min_score)
        if not len(blocks):
            continue
        here = np.zeros(len(index.bounds), bool)
        here[terms[np.searchsorted(steps, k) : np.searchsorted(steps, k + 2)]] = True
        for block in blocks[index.bounds[here, 1:][:, blocks].sum(axis=0) >= min_score]:
            for part in range(block * BLOCK_PARTS, min((block + 1) * BLOCK_PARTS, len(index.items))):
                rows, impacts = index.postings[part]
                score = float(impacts[here[rows]].sum())
                if score >= min_score:
                    passages, start = found.setdefault(index.items[part], {}), int(k) * STEP
                    passages[start] = max(passages.get(start, 0.0), score)
    return {item: (max(passages.values()), passages) for item, passages in found.items()}


def _overlap(wanted: list[bytes], there: list[bytes], size: int) -> float:
    """Share of the word runs of this size that also stand in there; 1 if nothing is wanted."""
    size = min(size, len(wanted))
    if not size:
        return 1.0
    runs = lambda words: zip(*(words[k:] for k in range(size)))
    have, want = set(runs(there)), list(runs(wanted))
    return sum(r in have for r in want) / len(want)


def leaks(text: Column, indexes: list[Index], min_score: float = MIN_SCORE) -> Column:
    """For each text the items found in it; an empty list if there are none or the text is null."""

    @F.arrow_udf(MATCHES)
    def of_text(texts: pa.Array) -> pa.Array:
        out = []
        for raw in text_bytes(texts):
            words, rows = plain_words(raw), {}
            for index in indexes:
                for item, (_, passages) in _candidates(index, words, min_score).items():
                    question, answer = index.questions[item], index.answers[item]
                    around = len(question) + len(answer) + STEP
                    for start, score in sorted(passages.items(), key=lambda p: (-p[1], p[0])):
                        near = words[max(0, start - around) : start + 2 * STEP + around]
                        q, a = _overlap(question, near, 3), _overlap(answer, near, 2)
                        if q >= MIN_QUESTION and a >= MIN_ANSWER:
                            found = {"item_id": index.ids[item], "score": min(score, 1.0), "question_overlap": q, "answer_overlap": a}
                            rows[found["item_id"]] = max(found, rows.get(found["item_id"], found), key=lambda r: r["score"])
                            break
            out.append([rows[item] for item in sorted(rows, key=lambda i: (i is None, i))])
        kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return of_text.asNondeterministic()(text)  # evaluated once, also under a filter


def split_items(benchmark: DataFrame) -> DataFrame:
    """Rows (item_id, question, answer) of items given as one text: the last third of the words is the answer."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")
    cut = F.ceil(F.size("words") * 2 / 3).cast("int")
    return benchmark.select("item_id", words.alias("words")).select(
        "item_id", F.array_join(F.slice("words", 1, cut), " ").alias("question"), F.array_join(F.slice("words", cut + 1, F.size("words")), " ").alias("answer")
    )


def with_leaks(docs: DataFrame, items: DataFrame, name: str = "leaks", min_score: float = MIN_SCORE) -> DataFrame:
    """docs with one more column: the benchmark items (item_id, question, answer) found in its text.

    The items are the query side and pass through the driver; the documents are read once and not
    shuffled.  Items without words are left out, and with no items every list is empty.  Of several
    items with one id, or with none, each is searched for and the best found is listed.  Null and empty texts have no leaks.  A column of docs with the
    same name is replaced; others pass unchanged.
    """
    rows = items.select("item_id", "question", "answer").distinct().orderBy("item_id", "question", "answer")
    return docs.withColumn(name, leaks(F.col("text"), build_indexes([tuple(r) for r in rows.toLocalIterator()]), min_score))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """docs without the documents that hold a benchmark item; same columns."""
    found = F.col("found")
    return with_leaks(docs.select(F.struct("*").alias("doc"), "text"), items, "found").where(F.size(found) == 0).select("doc.*")


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item found in a document, with its score and overlaps."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = with_leaks(docs, split_items(table(spark, folder, "benchmark")))
    return found.select("doc_id", F.inline("leaks"))
