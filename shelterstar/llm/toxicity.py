"""Toxicity scores from a classifier that is indifferent to who is mentioned.

Features are the beginnings of words, so inflected and compound forms count.  Each training text
that names a group also exists with the name swapped for another of its kind, and a logistic
regression pays for every difference between the two scores.  Group names that merely go along
with toxic examples thus get no weight of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm.common import class_sample, fold, slices, stored, table, text_bytes

#: Group names that may be swapped for each other, by kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "locals"),
)
#: Rows of each label to fit on, about.
TRAIN_ROWS = 8000
#: Word beginnings of these lengths in bytes are features; the best MAX_FEATURES are used.
LENGTHS = (3, 4, 5, 6, 7)
MAX_FEATURES = 4096
MIN_ROWS = 5
PENALTY, RIDGE, STEPS = 1.0, 1e-4, 400

_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word beginning in the texts, with repeats.

    A feature is up to seven bytes as a number; a word that ends earlier ends with a blank, so
    whole words differ from beginnings.
    """
    joined = b"".join(b" " + t.translate(_PLAIN) + b" " for t in texts) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    blank = data == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.cumsum([len(t) + 2 for t in texts])
    owner = np.searchsorted(ends, starts, side="right")
    code, alive, owners, codes = np.zeros(len(starts), np.int64), np.ones(len(starts), bool), [], []
    for k in range(max(LENGTHS)):
        letter = data[starts + k]
        code = np.where(alive, code << 8 | letter, code)
        ended = alive & (letter == 32)
        if k + 1 in LENGTHS or ended.any():
            new = alive if k + 1 in LENGTHS else ended
            owners.append(owner[new])
            codes.append(code[new])
        alive = alive & ~ended
    return np.concatenate(owners), np.concatenate(codes)


def swapped(text: bytes, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> bytes | None:
    """The text with every group name replaced by the next of its kind, or None if it names no group."""
    following = {a.encode(): b.encode() for terms in groups for a, b in zip(terms, terms[1:] + terms[:1])}
    words = text.translate(_PLAIN).split()
    return b" ".join(following.get(w, w) for w in words) if not following.keys().isdisjoint(words) else None


@dataclass
class ToxicityModel:
    codes: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        owner, codes = features(texts)
        at = np.searchsorted(self.codes, codes)
        known = self.codes[np.minimum(at, len(self.codes) - 1)] == codes if len(self.codes) else np.zeros(len(codes), bool)
        pairs = np.unique(owner[known] * len(self.codes) + at[known])
        owner, at = np.divmod(pairs, max(len(self.codes), 1))
        return 1 / (1 + np.exp(-np.clip(self.constant + np.bincount(owner, self.weights[at], len(texts)), -30, 30)))


def fit(codes: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, twins: list[np.ndarray | None], penalty: float = PENALTY) -> ToxicityModel:
    """Fit on the features of each row, as positions in codes, and of its twin with swapped names, if it has one."""

    def pairs(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([*sets, np.empty(0, np.int64)]).astype(np.int64)

    share, named = toxic.mean(), [k for k, t in enumerate(twins) if t is not None]
    (r, c), (tr, tc), (nr, nc) = pairs(rows), pairs([twins[k] for k in named]), pairs([rows[k] for k in named])
    w, constant, importance = np.zeros(len(codes)), float(np.log(share / (1 - share))), importance / importance.sum()
    speed, speed0 = np.full(len(codes), 1e-8), 1e-8
    for _ in range(STEPS):
        wrong = importance * (1 / (1 + np.exp(-np.clip(constant + np.bincount(r, w[c], len(rows)), -30, 30))) - toxic)
        slope = np.bincount(c, wrong[r], len(codes)) + RIDGE * w
        if named:
            gap = 2 * penalty * (np.bincount(nr, w[nc], len(named)) - np.bincount(tr, w[tc], len(named))) / len(named)
            slope += np.bincount(nc, gap[nr], len(codes)) - np.bincount(tc, gap[tr], len(codes))
        speed, speed0 = speed + slope**2, speed0 + wrong.sum() ** 2
        w, constant = w - 0.3 * slope / np.sqrt(speed), constant - 0.3 * wrong.sum() / np.sqrt(speed0)
    return ToxicityModel(codes, w, constant)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows have each feature, and how many toxic ones."""
    for batch in chain.from_iterable(slices(b, "own", 16 << 20) for b in batches):
        sets = [np.frombuffer(x, np.int64) for x in batch.column("own").to_pylist()]
        toxic = np.repeat(batch.column("toxic").to_numpy(), [len(s) for s in sets])
        codes, where = np.unique(np.concatenate(sets), return_inverse=True)
        yield pa.record_batch({"code": codes, "n": np.bincount(where), "bad": np.bincount(where, toxic).astype(np.int64)})


def best_features(rows: DataFrame, share: float) -> np.ndarray:
    """The MAX_FEATURES features that tell toxic rows (a share of all) from others best, by chi-square."""
    counts = rows.select("own", "toxic").mapInArrow(_counts, "code long, n long, bad long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    gain = (F.col("bad") - F.col("n") * share) ** 2 / (F.col("n") * share * (1 - share))
    best = counts.where(F.col("n") >= MIN_ROWS).select("code", gain.alias("gain")).where("gain > 10").orderBy(F.desc("gain"), "code").limit(MAX_FEATURES)
    return np.sort(np.array([r.code for r in best.collect()], np.int64))


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, penalty: float = PENALTY) -> ToxicityModel:
    """A model from docs (doc_id, text) and labels (doc_id, toxic).

    About train_rows rows of each label are drawn before the join, so this side of it is small.
    Features are chosen by counts over these rows, and only the chosen ones reach the driver.  A
    document with several labels counts as toxic if one says so.  With a single label, or none,
    every text gets that label's score.
    """

    @F.arrow_udf("own binary, twin binary")
    def row_and_twin(texts: pa.Array) -> pa.Array:
        own = lambda b: None if b is None else np.unique(features([b])[1]).tobytes()
        raw = text_bytes(texts)
        return pa.StructArray.from_arrays([pa.array(map(own, raw), pa.binary()), pa.array([own(swapped(b, groups)) for b in raw], pa.binary())], ["own", "twin"])

    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    sample, shares = class_sample(marked, "toxic", train_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = stored(rows.select("doc_id", "toxic", row_and_twin.asNondeterministic()("text").alias("f")).select("doc_id", "toxic", "f.*"), "toxicity")
    share = rows.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 5.0 if share else -5.0)
    codes = best_features(rows, share)

    @F.arrow_udf("binary")
    def chosen(sets: pa.Array) -> pa.Array:
        return pa.array([None if s is None else np.flatnonzero(np.isin(codes, np.frombuffer(s, np.int64))).astype(np.int32).tobytes() for s in sets.to_pylist()], pa.binary())

    found = rows.select("doc_id", "toxic", chosen("own").alias("own"), chosen("twin").alias("twin")).collect()
    found = sorted(found, key=lambda r: (r.doc_id, bytes(r.own)))
    read = lambda b: None if b is None else np.frombuffer(b, np.int32)
    importance = np.array([1 / shares[r.toxic] for r in found])
    return fit(codes, [read(r.own) for r in found], np.array([r.toxic for r in found], float), importance, [read(r.twin) for r in found], penalty)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1; null counts as empty, which has the score of no evidence."""

    @F.arrow_udf("double")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            raw = text_bytes(texts)
            yield pa.array(np.concatenate([model.scores(raw[k : k + 256]) for k in range(0, len(raw), 256)] or [np.empty(0)]), pa.float64())

    return of_text.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the documents is held out of training.

    Repeated rows are scored alike; an empty table gives no rows.
    """
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = train(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
