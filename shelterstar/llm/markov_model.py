"""Language-model scores from a hidden Markov model over words.

The model's symbols are the most frequent words, the end of a text, and classes of all other words
by their endings; a word of a class has its share of the class, smoothed.  Word counts come from
every training text.  Latent states are trained by Baum-Welch: tasks add up expected counts over
their texts and Spark adds up the tasks.  The forward recursion, scaled at every word, gives the
exact probability of a whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelterstar.llm.common import fold, slices, stored, table, text_bytes, unit_hash

STATES = 8
#: Words with a symbol of their own, and classes of the others.
OWN_SYMBOLS, CLASSES = 1024, 64
#: Words with a larger share of all tokens are frequent: there are at most 1 / FREQUENT of them, so
#: every task can hold their counts.  Counts of the others reach the texts by a join.
FREQUENT = 1e-6
#: Rounds of Baum-Welch over all training texts, after some over about START_TEXTS texts to start from.
ROUNDS, START_ROUNDS, START_TEXTS = 3, 15, 2000
#: Texts are trained on in stretches of so many tokens; scores take them whole.
STRETCH = 512
#: Smoothing of word counts, and most words a task holds at once.
ADD = 0.1
HELD_WORDS = 250_000

END = 0


def _key(word: bytes) -> int:
    k = xxh64_intdigest(word)
    return k - (1 << 64) if k >> 63 else k


def _class(word: bytes) -> int:
    return int.from_bytes(word[-2:], "big") % 65521 % CLASSES


def word_counts(docs: DataFrame) -> DataFrame:
    """Stored rows (word, class, n): how often each word, given by its hash, occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(map(_key, held), pa.int64()), pa.array(map(_class, held), pa.int32()), pa.array(held.values(), pa.int64())], ["word", "class", "n"])

        for batch in batches:
            for text in text_bytes(batch.column(0)):
                held.update(text.lower().split())
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    rows = docs.select("text").mapInArrow(count, "word long, class int, n long")
    return stored(rows.groupBy("word", "class").agg(F.sum("n").alias("n")), "markov_model")


@dataclass
class Vocabulary:
    tokens: int  # all training tokens, ends included
    distinct: int
    ends: int
    frequent: dict[int, tuple[int, int]]  # word -> count, symbol
    class_logs: np.ndarray  # log10 of what a smoothed count in the class is divided by

    @property
    def base_log(self) -> float:
        return float(np.log10(self.tokens + ADD * (self.distinct + 1)))


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Totals and frequent words of the counts; texts: how many training texts there are."""
    words = counts.agg(F.sum("n")).first()[0] or 0
    tokens = words + texts
    top = counts.where(F.col("n") > FREQUENT * tokens).orderBy(F.desc("n"), "word").toLocalIterator()
    frequent, totals, kinds = {}, np.zeros(CLASSES), np.zeros(CLASSES)
    for row in top:
        own = len(frequent) < OWN_SYMBOLS
        if own:
            totals[row["class"]] -= row.n
            kinds[row["class"]] -= 1
        frequent[row.word] = (row.n, 1 + len(frequent) if own else 1 + OWN_SYMBOLS + row["class"])
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        totals[row["class"]] += row.n
        kinds[row["class"]] += row.k
    return Vocabulary(tokens, int(kinds.sum()) + min(len(frequent), OWN_SYMBOLS) + bool(texts), texts, frequent, np.log10(totals + ADD * (kinds + 1)))


class _Lookup(dict):
    """word -> position in lists of what a task knows of the words it has met."""

    def __init__(self, v: Vocabulary):
        self.v, self.keys_, self.symbols, self.logs, self.known = v, [], [], [], []

    def __missing__(self, word: bytes) -> int:
        key = _key(word)
        n, symbol = self.v.frequent.get(key, (0, 1 + OWN_SYMBOLS + _class(word)))
        self.keys_.append(key)
        self.symbols.append(symbol)
        self.logs.append(np.log10(n + ADD) if n else 0.0)
        self.known.append(n > 0)
        self[word] = at = len(self)
        return at


ENCODED = "row_no long, doc_id {id}, trains boolean, n_tokens long, n_known long, logs double, class_logs double, symbols binary, rare array<long>, times array<int>"


def encoded(docs: DataFrame, trains: Column, v: Vocabulary) -> DataFrame:
    """Stored rows with the symbols of every text, sums over its frequent words, and its rare words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(v)
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            if len(lookup) > HELD_WORDS:
                lookup = _Lookup(v)
            words = [t.lower().split() for t in text_bytes(batch.column("text"))]
            sizes = np.array([len(w) for w in words])
            ids = np.fromiter(map(lookup.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
            owner, n = np.repeat(np.arange(len(words)), sizes), len(words)
            known, logs = np.array(lookup.known, bool)[ids], np.array(lookup.logs, float)[ids]
            symbols = np.array(lookup.symbols, np.uint16)[ids]
            classes = symbols.astype(int) - 1 - OWN_SYMBOLS
            class_logs = np.where(classes >= 0, v.class_logs[np.maximum(classes, 0)], 0.0)
            own_logs = np.where(symbols <= OWN_SYMBOLS, logs, 0.0)
            ends = np.cumsum(sizes)
            rare, times = np.unique(owner[~known] << 32 | ids[~known], return_counts=True)
            keys = np.array(lookup.keys_, np.int64)[rare & 0xFFFFFFFF]
            cuts = pa.array(np.searchsorted(rare >> 32, np.arange(n + 1)), pa.int32())
            yield pa.record_batch(
                {
                    "row_no": batch.column("row_no"),
                    "doc_id": batch.column("doc_id"),
                    "trains": batch.column("trains"),
                    "n_tokens": pa.array(sizes + 1, pa.int64()),
                    "n_known": pa.array(np.bincount(owner, known, n).astype(np.int64) + (v.ends > 0)),
                    "logs": np.bincount(owner, logs, n) + np.log10(v.ends + ADD),
                    "class_logs": np.bincount(owner, class_logs + own_logs, n) + np.log10(v.ends + ADD),
                    "symbols": pa.array([symbols[e - s : e].tobytes() + b"\0\0" for s, e in zip(sizes, ends)], pa.binary()),
                    "rare": pa.ListArray.from_arrays(cuts, pa.array(keys)),
                    "times": pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32))),
                }
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", trains.alias("trains"), "text")
    return stored(rows.mapInArrow(encode, ENCODED.format(id=docs.schema["doc_id"].dataType.simpleString())), "markov_model")


@dataclass
class MarkovModel:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # a row per symbol


def _by_time(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All first symbols, then all second ones, and so on, longest text first; where each time starts; the texts' order."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    at = np.r_[0, np.cumsum(active)]
    time = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols = np.empty(len(time), np.int32)
    symbols[at[time] + np.repeat(np.arange(len(sizes)), sizes)] = np.concatenate([texts[k] for k in order])
    return symbols, at, order


def log_probabilities(model: MarkovModel, texts: list[np.ndarray]) -> np.ndarray:
    """log10 of the exact probability of each sequence of symbols, by the forward recursion."""
    symbols, at, order = _by_time(texts)
    total, state = np.zeros(len(texts)), np.broadcast_to(model.start, (len(texts), len(model.start)))
    for t, (a, b) in enumerate(zip(at, at[1:])):
        state = (state[: b - a] @ model.moves if t else state) * model.emits[symbols[a:b]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[: b - a] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(model: MarkovModel, texts: list[np.ndarray]) -> MarkovModel:
    """Expected starts, moves and emissions over sequences of symbols (forward and backward)."""
    symbols, at, _ = _by_time(texts)
    emitted = model.emits[symbols]
    forward, scales = np.empty_like(emitted), np.empty(len(symbols))
    state = np.broadcast_to(model.start, (len(texts), len(model.start)))
    for t, (a, b) in enumerate(zip(at, at[1:])):
        state = (state[: b - a] @ model.moves if t else state) * emitted[a:b]
        scales[a:b] = scale = state.sum(axis=1)
        forward[a:b] = state = state / scale[:, None]
    back, moves = np.ones((at[-1] - at[-2], len(model.start))), np.zeros_like(model.moves)
    occupied = forward.copy()
    for t in range(len(at) - 2, 0, -1):
        a, b, before = at[t], at[t + 1], at[t - 1]
        ahead = emitted[a:b] * back / scales[a:b, None]
        moves += forward[before : before + b - a].T @ ahead
        back = np.ones((a - before, len(model.start)))
        back[: b - a] = ahead @ model.moves.T
        occupied[before:a] *= back
    emits = np.stack([np.bincount(symbols, occupied[:, s], len(model.emits)) for s in range(len(model.start))], 1)
    return MarkovModel(occupied.sum(axis=0), moves * model.moves, emits)


def _fitted(counts: MarkovModel) -> MarkovModel:
    share = lambda x, axis: (x + 1e-2) / (x + 1e-2).sum(axis=axis, keepdims=True)
    return MarkovModel(share(counts.start, 0), share(counts.moves, 1), share(counts.emits, 0))


def _stretches(symbols: list[bytes]) -> list[np.ndarray]:
    texts = [np.frombuffer(s, np.uint16) for s in symbols]
    return [t[k : k + STRETCH] for t in texts for k in range(0, len(t), STRETCH)]


def train(texts: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> MarkovModel:
    """Baum-Welch over stored texts (doc_id, symbols).  Without texts all symbols are equally likely."""
    draw, n = np.random.default_rng(8), 1 + OWN_SYMBOLS + CLASSES
    model = _fitted(MarkovModel(np.ones(states), np.ones((states, states)) + 20 * np.eye(states), draw.random((n, states)) + 0.5))
    size = max(texts.count(), 1)
    first = texts.where(unit_hash(F.col("doc_id")) < START_TEXTS / size).select("symbols").limit(2 * START_TEXTS).collect()
    for _ in range(START_ROUNDS if first else 0):
        model = _fitted(expected_counts(model, _stretches(sorted(bytes(r.symbols) for r in first))))
    for _ in range(rounds):

        def counts(batches: Iterator[pa.RecordBatch], model: MarkovModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + n * states)
            for batch in chain.from_iterable(slices(b, "symbols", 1 << 19) for b in batches):
                c = expected_counts(model, _stretches(batch.column(0).to_pylist()))
                total += np.concatenate([c.start, c.moves.ravel(), c.emits.ravel()])
            yield pa.record_batch({"at": np.arange(len(total)), "n": total})

        rows = texts.select("symbols").mapInArrow(counts, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).collect()
        if not rows:
            break
        total = np.zeros(len(rows))
        total[[r.at for r in rows]] = [r.n for r in rows]
        start, moves, emits = np.split(total, [states, states + states * states])
        model = _fitted(MarkovModel(start, moves.reshape(states, states), emits.reshape(n, states)))
    return model


def scored(docs: DataFrame, trains: Column) -> DataFrame:
    """Scores of every document (doc_id, text), learning from those where trains holds.

    base_score is the log10 probability under smoothed word counts, score that of the Markov model.
    Null texts are empty: one end token.  Repeated rows count and are scored one by one.  Other
    columns are not read; no rows give no rows.  Words are told apart by 64-bit hashes.
    """
    trains = F.coalesce(trains, F.lit(False))
    counts = word_counts(docs.where(trains))
    v = vocabulary(counts, docs.where(trains).count())
    texts = encoded(docs, trains, v)
    model = train(texts.where("trains").select("doc_id", "symbols"))

    @F.arrow_udf("double")
    def sequence_log(symbols: pa.Array) -> pa.Array:
        raw = [np.frombuffer(s, np.uint16) for s in symbols.to_pylist()]
        return pa.array(log_probabilities(model, raw) if raw else [], pa.float64())

    rare = texts.select("row_no", F.inline(F.arrays_zip("rare", "times"))).withColumnRenamed("rare", "word")
    found = rare.join(counts.select("word", "n"), "word", "left")
    sums = found.groupBy("row_no").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADD)).alias("rare_logs"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known")
    )
    own = texts.select("row_no", "doc_id", "trains", "n_tokens", "n_known", "logs", "class_logs", sequence_log("symbols").alias("path"))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return own.join(sums, "row_no", "left").select(
        "doc_id",
        "trains",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * v.base_log).alias("base_score"),
        (F.col("path") + F.col("logs") - F.col("class_logs") + rare_logs).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count and Markov-model scores of every document; a tenth of the documents is held out of training."""
    held_out = fold(F.col("doc_id"), 10) == 0
    found = scored(table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
