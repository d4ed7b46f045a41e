"""Language identification with string kernels.

The kernel of two texts counts the byte n-grams (lengths 1 to MAX_N) present in both, divided by
the geometric mean of their numbers of n-grams.  Nystroem features come from a few landmark texts
of each language, and one ridge regression per language separates it from the rest.  A batch of
texts is scored by matrix products: n-gram presence by landmarks, then by regression weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm.common import class_sample, fold, table, text_bytes

MAX_N = 3
#: Rows of each language to fit on, about, and how many of them are landmarks.
TRAIN_ROWS = 400
LANDMARKS = 24
RIDGE = 1e-3
#: Long texts are scored in pieces of so many bytes, weighted by length: presence says little once all n-grams are present.
PIECE = 4096
#: Pieces in one matrix product.
BATCH = 128
CODES = 256 + (1 << 16) + (1 << 24)


def ngrams(text: bytes) -> np.ndarray:
    """The n-grams of a text as numbers, in text order with repeats."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.int32)
    two = b[:-1] << 8 | b[1:]
    return np.concatenate([b, 256 + two, 256 + (1 << 16) + (two[:-1] << 8 | b[2:])])


def has_letter(text: bytes) -> bool:
    return next(filter(str.isalpha, text.decode("utf-8", "replace")), None) is not None


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # the landmarks' n-grams
    landmarks: np.ndarray  # presence of the n-grams (rows) in landmarks, over the root of each landmark's count
    weights: np.ndarray  # of landmarks and a constant (rows) for each language

    def kernel(self, texts: list[np.ndarray], place: np.ndarray) -> np.ndarray:
        """Kernel of texts, given by their n-grams, with the landmarks; place: of each n-gram in codes, plus one."""
        present = np.zeros((len(texts), len(self.codes) + 1), np.float32)
        for row, own in zip(present, texts):
            row[place[own]] = 1
        present = present[:, 1:]
        return present @ self.landmarks / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))

    def places(self) -> np.ndarray:
        place = np.zeros(CODES, np.int32)
        place[self.codes] = np.arange(1, len(self.codes) + 1)
        return place


def fit(samples: list[tuple[str, np.ndarray]]) -> LanguageModel:
    """Fit on (language, distinct n-grams) rows; the first LANDMARKS of each language are landmarks."""
    languages = sorted({lang for lang, _ in samples})
    chosen = [own for lang in languages for own in [c for name, c in samples if name == lang][:LANDMARKS]]
    codes = np.unique(np.concatenate(chosen))
    columns = np.zeros((len(codes), len(chosen)), np.float32)
    for k, own in enumerate(chosen):
        columns[np.searchsorted(codes, own), k] = 1 / np.sqrt(len(own))
    model = LanguageModel(languages, codes, columns, np.empty(0))
    place = model.places()
    kernel = np.concatenate([model.kernel([c for _, c in samples[k : k + BATCH]], place) for k in range(0, len(samples), BATCH)]).astype(float)
    values, vectors = np.linalg.eigh((columns.T @ columns).astype(float))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = np.column_stack([kernel @ root, np.ones(len(samples))])
    sides = np.where(np.array([lang for lang, _ in samples])[:, None] == np.array(languages), 1.0, -1.0)
    ridge = np.linalg.solve(features.T @ features + RIDGE * len(samples) * np.eye(features.shape[1]), features.T @ sides)
    model.weights = np.vstack([root @ ridge[:-1], ridge[-1:]]).astype(np.float32)
    return model


def train(labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> LanguageModel | None:
    """A model from (doc_id, text, lang), or None without usable rows.

    About train_rows rows of each language are drawn; their n-grams, not their texts, reach the driver.
    """

    @F.arrow_udf("binary")
    def distinct_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(ngrams(b)).astype(np.int32).tobytes() if has_letter(b) else None for b in text_bytes(texts)], pa.binary())

    sample, _ = class_sample(labelled.select("doc_id", "text", "lang"), "lang", train_rows)
    rows = sample.select("doc_id", "lang", distinct_ngrams.asNondeterministic()("text").alias("codes")).where("codes is not null").collect()
    samples = [(r.lang, np.frombuffer(r.codes, np.int32)) for r in sorted(rows, key=lambda r: (r.lang, str(r.doc_id)[::-1], bytes(r.codes)))]
    return fit(samples) if samples else None


def language(text: Column, model: LanguageModel | None) -> Column:
    """A struct (lang_pred, score) for each text; `und` and 0 for a text without letters, or without a model."""

    @F.arrow_udf("lang_pred string, score double")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = model.places() if model else None
        for texts in batches:
            found = [("und", 0.0)] * len(texts)
            raw = text_bytes(texts)
            pieces = [(k, raw[k][at : at + PIECE]) for k in range(len(raw)) if model and has_letter(raw[k]) for at in range(0, len(raw[k]), PIECE)]
            totals = np.zeros((len(raw), len(model.languages) if model else 0))
            for start in range(0, len(pieces), BATCH):
                owners, own = zip(*pieces[start : start + BATCH])
                scores = model.kernel([ngrams(piece) for piece in own], place) @ model.weights[:-1] + model.weights[-1]
                np.add.at(totals, list(owners), scores * np.array([[len(piece)] for piece in own]))
            for k in {k for k, _ in pieces}:
                best = int(totals[k].argmax())
                found[k] = (model.languages[best], float(np.clip((totals[k, best] / len(raw[k]) + 1) / 2, 0, 1)))
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return of_text.asNondeterministic()(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of training.

    Nulls in any column are allowed: rows without a language are not learned from, null texts get
    `und`.  Repeated rows are scored alike.  An empty table gives no rows.
    """
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 4) == 2
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("l")).select("doc_id", "held_out", "l.*")
