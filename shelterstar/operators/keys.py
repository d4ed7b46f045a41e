"""Keys: dense numbering in a given order, first-seen keys and serial keys.

A global ``row_number()`` over an unpartitioned window runs in a single task.  These
operators number rows in a distributed way instead: rows are cut into buckets of a long
ordering column, bucket sizes are counted (a small table), each bucket gets the number of
rows before it, and rows are numbered inside their bucket.  The bucket width is chosen from
the column's range so that the bucket table stays small, and since the ordering column is
unique within a group, no bucket holds more than ``width`` rows.  Nothing depends on how the
input is partitioned, so keys are the same under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_BASE = "__base"
_COUNT = "__n"
_PLACE = "__bucket_place"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", never_null: bool = False
) -> DataFrame:
    """Equi-join on the named columns where null matches null; keeps the left key columns.

    Keys that are never_null are compared by plain equality, so that a window over them after the
    join needs no shuffle of its own.
    """
    if not keys:
        raise ValueError("a join needs at least one key column")
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k] == renamed[f"__r_{k}"] if never_null else left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


_SUPER = "__super"
_SUPER_SIZE = 1 << 16


def _bucket_offsets(counts: DataFrame, partition_cols, prefix_cols, bucket: str, two_level: bool) -> DataFrame:
    """Rows before each bucket within its group.

    With two_level (integral buckets computed from the ordering values), buckets are grouped
    into super-buckets of 65,536 consecutive buckets; super-bucket totals are summed first (a
    table 65,536 times smaller), then buckets within each super-bucket, so no window task
    holds more than 65,536 bucket rows however sparse the ordering values are.  A bucket
    column chosen by the caller (pages, months) is summed in one level.
    """
    if not two_level:
        w = Window.partitionBy(*partition_cols).orderBy(*prefix_cols, bucket)
        return counts.withColumn(_BASE, F.sum(_COUNT).over(w) - F.col(_COUNT)).drop(_COUNT)
    with_super = counts.withColumn(_SUPER, F.floor(F.col(bucket) / F.lit(_SUPER_SIZE)).cast("bigint"))
    supers = with_super.groupBy(*partition_cols, *prefix_cols, _SUPER).agg(F.sum(_COUNT).alias("__sn"))
    w_super = Window.partitionBy(*partition_cols).orderBy(*prefix_cols, _SUPER)
    super_base = supers.withColumn("__sbase", F.sum("__sn").over(w_super) - F.col("__sn")).drop("__sn")
    w_bucket = Window.partitionBy(*partition_cols, *prefix_cols, _SUPER).orderBy(bucket)
    within = with_super.withColumn("__wbase", F.sum(_COUNT).over(w_bucket) - F.col(_COUNT))
    joined = null_safe_join(within, super_base, [*partition_cols, *prefix_cols, _SUPER])
    return joined.select(
        *partition_cols, *prefix_cols, bucket, (F.col("__sbase") + F.col("__wbase")).alias(_BASE)
    )


def number_rows(
    df: DataFrame,
    order_col: str,
    out_col: str,
    partition_cols: Sequence[str] = (),
    prefix_cols: Sequence[str] = (),
    tie_cols: Sequence[str] = (),
    bucket_col: str | None = None,
    width: int | None = None,
    target_buckets: int = 1 << 16,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add out_col: 1-based position of each row ordered by
    (prefix_cols, bucket_col, order_col, tie_cols) within each partition_cols group, no gaps.

    Without bucket_col, order_col must be integral and rows are cut into buckets of equal
    width: a given ``width`` (right for dense positions such as source row numbers, where a
    bucket then holds at most ``width`` rows), or else a width found by one small aggregate
    over the column's range so that there are at most target_buckets buckets.  With
    bucket_col (for example the page a record came from), that column is the bucket.  Then
    one partial aggregate counts bucket sizes and one shuffle numbers rows within buckets.
    sizes_from, only with bucket_col, is a table with as many rows in every bucket as df: it is
    counted instead where df would have to be computed twice.
    """
    bucket = _BUCKET
    if bucket_col is not None:
        b, bucket = df, bucket_col
    elif width is not None:
        b = df.withColumn(_BUCKET, F.floor(F.col(order_col) / F.lit(int(width))).cast("bigint"))
    else:
        lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
        if lo is None:
            return df.withColumn(out_col, F.lit(None).cast("bigint"))
        width = max(1, -(-(int(hi) - int(lo) + 1) // target_buckets))
        b = df.withColumn(_BUCKET, ((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    keys = [*partition_cols, *prefix_cols, bucket]
    counts = (b if sizes_from is None else sizes_from).groupBy(*keys).agg(F.count(F.lit(1)).alias(_COUNT))
    offsets = _bucket_offsets(counts, partition_cols, prefix_cols, bucket, two_level=bucket_col is None)
    if bucket_col is None:
        joined, place = null_safe_join(b, offsets, keys), keys
    else:
        # A struct is never null and its null fields compare equal: join and window share one shuffle.
        struct, place = F.struct(*keys).alias(_PLACE), [_PLACE]
        joined = null_safe_join(b.select("*", struct), offsets.select(struct, _BASE), place, never_null=True)
    rw = Window.partitionBy(*place).orderBy(order_col, *tie_cols)
    numbered = joined.withColumn(out_col, (F.col(_BASE) + F.row_number().over(rw)).cast("bigint")).drop(_PLACE, _BASE)
    return numbered.drop(_BUCKET) if bucket == _BUCKET else numbered


def first_seen_keys(
    df: DataFrame,
    value_cols: Sequence[str],
    order_cols: Sequence[str],
    key_col: str,
    partition_cols: Sequence[str] = (),
    bucket_col: str | None = None,
) -> DataFrame:
    """Distinct value_cols rows per partition_cols group, numbered 1..n in order of first appearance.

    Appearance order is the lexicographic order of order_cols (unique per row within a
    group); nulls in value_cols compare equal.  bucket_col, if given, must be one of
    order_cols and is used as the numbering bucket (see number_rows).  The distinct step is a
    partial-then-final aggregate, so a hot value is combined map-side.
    """
    first = F.min(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_cols)])).alias("__first")
    distinct = df.groupBy(*partition_cols, *value_cols).agg(first)
    flat = distinct.select(
        *partition_cols, *value_cols, *[F.col(f"__first.__o{i}").alias(f"__o{i}") for i in range(len(order_cols))]
    )
    names = [f"__o{i}" for i in range(len(order_cols))]
    bucket = names[list(order_cols).index(bucket_col)] if bucket_col is not None else None
    prefix = [n for n in names[:-1] if n != bucket]
    numbered = number_rows(
        flat, names[-1], key_col, partition_cols=partition_cols, prefix_cols=prefix, bucket_col=bucket
    )
    return numbered.select(*partition_cols, key_col, *value_cols)
