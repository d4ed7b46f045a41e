"""Shared helpers: reading tables, storing intermediate results, texts as bytes, vectors as integers, bounded samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.session import new_run_dir

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """df written once to the cluster's shared folder and read back.

    Later steps read the files, so a lost executor never repeats the work before this point,
    and every later pass sees the same rows.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [b or b"" for b in texts.cast(kind).to_pylist()]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about max_bytes in this text or binary column, one row at least."""
    kind = batch.column(column)
    sizes = np.array(pc.fill_null(pc.binary_length(kind), 0), np.int64)
    piece = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The rows of vectors (vec_id, embedding) whose embedding can be used, and the length of all these.

    Embeddings that are null, empty, or hold null or non-finite components are dropped, and so are
    those of another length than the one with the smallest vec_id.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.coalesce(F.size(vector) > 0, F.lit(False)) & finite)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), vector).select(F.size(vector)).first()
    return (rows.where(F.size(vector) == first[0]), first[0]) if first else (rows, 0)


def integer_matrix(vectors: pa.Array, scale: int, largest: int = 1 << 28) -> np.ndarray:
    """The vectors as rows of floor(scale * component), none beyond largest, so that products of rows fit 64 bits."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(scale * values), -largest, largest).astype(np.int64).reshape(len(vectors), -1)


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo parts (null ids count as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) drawn from the columns' hash: the same for the same values in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *columns), 11) / F.lit(float(1 << 53))


def class_sample(rows: DataFrame, label: str, per_class: int, max_classes: int = 256) -> tuple[DataFrame, dict]:
    """About per_class rows of each value of label (all of a smaller class), and the share drawn of each.

    Drawn by the hash of doc_id, so the same rows come in every run.  Only the max_classes most
    frequent values are sampled.  Only doc_id and label are read to count; null labels are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label).limit(max_classes).collect()
    shares = {r[0]: min(1.0, per_class / r[1]) for r in counts}
    share = F.coalesce(*(F.when(F.col(label) == value, F.lit(s)) for value, s in shares.items()), F.lit(0.0))
    return rows.where(unit_hash(F.col("doc_id")) < share), shares
