"""Hard negatives: for an anchor and a row of its label, the rows of other labels that score almost as high.

The search is Fagin's threshold algorithm.  A block of rows keeps, for every dimension, its values in
order.  An anchor reads each list from the end that its own sign favours.  Rows read are scored by
their integer inner product.  What is unread can't score above the threshold, the sum of the anchor's
products with the values that the lists have come to, so the search ends once that is strictly below
the worst score wanted of every window.  Anchors are searched for in batches that share their reads.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterstar.llm.common import integer_matrix, stored, table, usable_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of the positive's score.
LOW, HIGH = 50, 95
#: Rows and anchors of one task, rows read in a step, and anchors that share their reads.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 8192
STEP = 2048
SHARED = 512

_LOWEST = np.iinfo(np.int64).min


def _percent(score: np.ndarray, percent: int) -> np.ndarray:
    """floor(percent * score / 100), without leaving 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


class Lists:
    """A block of rows, its values in order for each dimension, and the order in which the lists reach the rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        by_value = np.argsort(rows, axis=0, kind="stable")
        rank = np.empty_like(by_value)
        np.put_along_axis(rank, by_value, np.arange(len(rows))[:, None], axis=0)
        depth = np.minimum(rank, len(rows) - 1 - rank).min(axis=1)
        reached = np.argsort(depth, kind="stable")
        self.values = np.take_along_axis(rows, by_value, axis=0)
        self.ids, self.labels, self.rows, self.depth = ids[reached], labels[reached], rows[reached], depth[reached]

    def threshold(self, anchors: np.ndarray, read: int) -> np.ndarray:
        """The most that any row but the first read ones can score."""
        depth = self.depth[read]
        return _products(np.maximum(anchors, 0), self.values[None, -1 - depth])[:, 0] + _products(np.minimum(anchors, 0), self.values[None, depth])[:, 0]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of rows, exact: as floating-point numbers where these are exact, which is faster."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(window: np.ndarray, score: np.ndarray, row_id: np.ndarray, most: int) -> np.ndarray:
    """Positions of the most best rows of each window: higher scores first, then smaller ids."""
    order = np.lexsort((row_id, -score, window))
    own = window[order]
    starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else own
    place = np.arange(len(own)) - np.repeat(starts, np.diff(np.r_[starts, len(own)]))
    return order[place < most]


def search(lists: Lists, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, most: int) -> tuple[np.ndarray, ...]:
    """The most best rows in each window: window number, row id and score.

    low and high hold the bounds of every anchor's windows, both included; windows are numbered
    anchor by anchor.  same picks rows of the anchor's label (not itself), else rows of other labels.
    """
    windows = low.shape[1]
    window, found, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    least, active, read = low.copy(), np.flatnonzero((low <= high).any(axis=1)), 0
    while len(active) and read < len(lists.ids):
        part = slice(read, read + STEP)
        scores = _products(anchors[active], lists.rows[part])
        fits = (labels[active, None] == lists.labels[None, part]) == same
        fits &= (ids[active, None] != lists.ids[None, part]) & (scores >= least[active].min(axis=1)[:, None]) & (scores <= high[active].max(axis=1)[:, None])
        anchor, row = np.nonzero(fits)
        reached = scores[anchor, row]
        anchor = active[anchor]
        for k in range(windows):
            inside = (reached >= least[anchor, k]) & (reached <= high[anchor, k])
            window = np.r_[window, anchor[inside] * windows + k]
            found, score = np.r_[found, lists.ids[part][row[inside]]], np.r_[score, reached[inside]]
        kept = _best(window, score, found, most)
        window, found, score = window[kept], found[kept], score[kept]
        full = np.flatnonzero(np.bincount(window, minlength=low.size) == most)
        last = np.searchsorted(window, full, side="right") - 1
        least.ravel()[full] = np.maximum(least.ravel()[full], score[last])
        read += STEP
        if read < len(lists.ids):
            done = (lists.threshold(anchors[active], read)[:, None] < least[active]) | (low[active] > high[active])
            active = active[~done.all(axis=1)]
    return window, found, score


def _in_blocks(rows: DataFrame, anchors: DataFrame, task, schema: str) -> DataFrame:
    """task(rows, anchors) of every block of rows with every block of anchors."""
    n_blocks, n_batches = (max(1, -(-df.count() // size)) for df, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    left = rows.withColumn("block", dealt(n_blocks)).withColumn("batch", every(n_batches))
    right = anchors.withColumn("batch", dealt(n_batches)).withColumn("block", every(n_blocks))
    return left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch")).applyInArrow(task, schema)


def _numbers(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table.column(c).to_numpy().astype(np.int64) for c in columns]


def _positives_of_block(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    out = [(np.empty(0, np.int64),) * 3]
    if len(rows) and len(anchors):
        lists = Lists(*_numbers(rows, "vec_id", "label"), integer_matrix(rows.column("embedding"), SCALE))
        for start in range(0, len(anchors), SHARED):
            part = anchors.slice(start, SHARED)
            ids, labels = _numbers(part, "vec_id", "label")
            low = np.full((len(part), 1), _LOWEST)
            window, found, score = search(lists, ids, labels, integer_matrix(part.column("embedding"), SCALE), low, ~low, True, POSITIVES)
            out.append((ids[window], found, score))
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*out)))))


def _negatives_of_block(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    out = [(np.empty(0, np.int64),) * 5]
    if len(rows) and len(anchors):
        lists = Lists(*_numbers(rows, "vec_id", "label"), integer_matrix(rows.column("embedding"), SCALE))
        for start in range(0, len(anchors), SHARED):
            part = anchors.slice(start, SHARED)
            ids, labels = _numbers(part, "vec_id", "label")
            positives = part.column("positives").to_pylist()
            # anchors with fewer positives get windows that nothing fits
            scores = np.array([[p["positive_score"] for p in ps] + [-1] * (POSITIVES - len(ps)) for ps in positives], np.int64)
            own = np.array([[p["positive_id"] for p in ps] + [0] * (POSITIVES - len(ps)) for ps in positives], np.int64)
            low, high = -_percent(-scores, LOW), _percent(scores, HIGH)
            window, found, score = search(lists, ids, labels, integer_matrix(part.column("embedding"), SCALE), low, high, False, NEGATIVES)
            out.append((ids[window // POSITIVES], own.ravel()[window], scores.ravel()[window], found, score))
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), map(np.concatenate, zip(*out)))))


def _ranked(rows: DataFrame, keys: list[str], row_id: str, score: str, most: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row_id))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    vectors has vec_id, label and embedding; is_anchor picks the anchors.  An anchor's positives are
    the POSITIVES best other rows of its label; each gets the NEGATIVES best rows of other labels that
    score from LOW to HIGH percent of it.  Rows without an id, a label or a usable vector (see
    usable_vectors) take no part.  Of rows with the same id, the one with the smallest label and
    vector counts.  Other columns are not read; no rows give no rows.
    """
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows, _ = usable_vectors(rows.where("vec_id is not null and label is not null"))
    first = F.min(F.struct("label", "embedding", "is_anchor")).alias("first")
    rows = stored(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first).select("vec_id", "first.*"), "hard_negatives")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    found = _in_blocks(rows, anchors, _positives_of_block, "anchor_id long, positive_id long, positive_score long")
    positives = _ranked(found, ["anchor_id"], "positive_id", "positive_score", POSITIVES)
    positives = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(positives, F.col("anchor_id") == F.col("vec_id")).drop("anchor_id"), "hard_negatives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _in_blocks(rows, anchors, _negatives_of_block, schema)
    ranked = _ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh carries the label after its own."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, folder, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)
