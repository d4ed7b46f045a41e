"""Vector code compression: every vector as a few bytes, each the nearest entry of a small codebook.

Vectors are cut into equal parts, and each part position has its own codebook, fitted by rounds of
assigning and averaging.  The nearest entry is found by Orchard's search: every entry has a list of
the others by distance.  A search walks the list of the best entry so far, jumps to the list of any
better entry it meets, and ends where the list is further from that entry than twice the vector is:
what lies beyond can't be nearer.  Components are integers, so all distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm.common import integer_matrix, stored, table, usable_vectors

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Vectors searched for together, which bounds the memory of a task.
BATCH = 4096


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry, all entries by squared distance from it, and these distances."""
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest(vectors: np.ndarray, entries: np.ndarray, order: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every vector and its squared distance; of equally near ones the first.

    All vectors search side by side, a step at a time, each at its own place of its own list.
    """
    n = len(vectors)
    distance = lambda rows, entry: ((vectors[rows] - entries[entry]) ** 2).sum(axis=1)
    best, place, seen = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros((n, len(entries)), bool)
    least, rows = distance(np.arange(n), best), np.arange(n)
    seen[:, 0] = True
    while len(rows):
        entry = order[best[rows], place[rows]]
        going = apart[best[rows], place[rows]] <= 4 * least[rows]
        rows, entry = rows[going], entry[going]
        place[rows] += 1
        new = ~seen[rows, entry]
        at, met = rows[new], entry[new]
        seen[at, met] = True
        found = distance(at, met)
        better = (found < least[at]) | ((found == least[at]) & (met < best[at]))
        at, met = at[better], met[better]
        best[at], least[at], place[at] = met, found[better], 0
        rows = rows[place[rows] < len(entries)]
    return best, least


class Codebooks:
    """The entries of every part position as integers, with their neighbour lists."""

    def __init__(self, entries: list[np.ndarray]):
        self.entries = entries
        self.lists = [neighbour_lists(e) for e in entries]

    def codes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances of whole vectors, a column for each part."""
        found = []
        for part, (entries, lists) in enumerate(zip(self.entries, self.lists)):
            width = entries.shape[1]
            own = vectors[:, part * width : (part + 1) * width]
            pieces = [nearest(own[k : k + BATCH], entries, *lists) for k in range(0, len(own), BATCH)]
            found.append(tuple(map(np.concatenate, zip(*pieces))))
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and position."""
        return sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()


def _sums(books: Codebooks):
    """Function of batches that gives, for each part and entry, the count and sums of its vectors in the task."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = books.entries[0].shape
        counts, sums = np.zeros((PARTS, shape[0]), np.int64), np.zeros((PARTS, *shape), np.int64)
        for batch in batches:
            vectors = integer_matrix(batch.column(0), SCALE)
            codes, _ = books.codes(vectors)
            for part in range(PARTS):
                counts[part] += np.bincount(codes[:, part], minlength=shape[0])
                np.add.at(sums[part], codes[:, part], vectors[:, part * shape[1] : (part + 1) * shape[1]])
        part, entry = np.nonzero(counts)
        yield pa.record_batch({"part": part, "entry": entry, "n": counts[part, entry], "sums": pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))})

    return of_task


def fit(rows: DataFrame, first: list[tuple], rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that start as the vectors of first and are fitted to all rows (embedding).

    A round brings the driver at most one row for each entry.
    """
    start = integer_matrix(pa.array(first, pa.list_(pa.float64())), SCALE)
    books = Codebooks(np.split(start, PARTS, axis=1))
    width = books.entries[0].shape[1]
    for _ in range(rounds):
        sums = rows.select("embedding").mapInArrow(_sums(books), "part long, entry long, n long, sums array<long>")
        totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(width))).alias("sums"))
        entries = [e.copy() for e in books.entries]
        for r in totals.collect():
            entries[r.part][r.entry] = np.array(r.sums, np.int64) // r.n
        books = Codebooks(entries)
    return books


def compressed(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, code, error, label_error, codebooks_sha256), one per usable vector of (vec_id, embedding, label).

    See usable_vectors for the rows that are dropped.  Zeros fill the vectors up to a multiple of
    PARTS.  Repeated rows stay.  Null labels are one label.  Other columns are not read; no usable
    rows give no rows.
    """
    rows, width = usable_vectors(vectors.select("vec_id", "embedding", "label"))
    if width % PARTS:
        rows = rows.withColumn("embedding", F.concat("embedding", F.array_repeat(F.lit(0.0).cast("float"), PARTS - width % PARTS)))
    first = [r[0] for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").collect()]
    schema = "code string, error long"
    if not first:
        coded = rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        digest = sha256(b"").hexdigest()
    else:
        books = fit(rows, first)
        digest = books.digest()

        @F.arrow_udf(schema)
        def coded_vector(batch: pa.Array) -> pa.Array:
            codes, errors = books.codes(integer_matrix(batch, SCALE))
            text = [c.tobytes().hex() for c in codes.astype(np.uint8)]
            return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(errors.sum(axis=1))], ["code", "error"])

        coded = rows.select("vec_id", "label", coded_vector("embedding").alias("c")).select("vec_id", "label", "c.*")
    coded = stored(coded, "vector_codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    joined = coded.join(totals, coded["label"].eqNullSafe(totals["label"]))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as four bytes, with the squared error of its code."""
    return compressed(table(spark, folder, "embeddings"))
