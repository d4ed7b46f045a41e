"""Type 2 history of a status column.

A version starts at a key's first row and wherever the status differs from the previous
row's (null is a value of its own).  Comparing each row with its predecessor normally takes a
window over all rows of a key, which puts a hot key (such as a placeholder id holding a large
share of the rows) in one task.  Here the window runs within (key, hour) slices instead; the
last status of each slice is carried to the next slice through the slice-first rows, of
which a key has at most one per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterstar.operators.keys import number_rows


def status_changes(df: DataFrame, key: str, ts: str, tie: str, status: str) -> DataFrame:
    """Rows (key, ts, tie, status, slice) where a new version of status starts.

    One window pass per (key, hour) slice gives each row its predecessor's status and each
    slice its last status.  The first row of a slice compares with the last status of the
    key's previous slice, found by a window over the slice-first rows (one per slice).
    """
    rows = df.select(key, ts, tie, status).withColumn("__slice", F.unix_date(F.to_date(ts)) * 24 + F.hour(ts))
    w_slice = Window.partitionBy(key, "__slice").orderBy(ts, tie)
    whole_slice = w_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    value = F.struct(F.col(status).alias("v"))
    rows = rows.withColumns(
        {
            "__prev": F.lag(value).over(w_slice),
            "__rn": F.row_number().over(w_slice),
            "__last": F.last(value).over(whole_slice),
        }
    )
    firsts = rows.where(F.col("__rn") == 1).withColumn(
        "__prev", F.lag("__last").over(Window.partitionBy(key).orderBy("__slice"))
    )
    others = rows.where(F.col("__rn") > 1)
    both = firsts.unionByName(others)
    is_start = F.col("__prev").isNull() | ~F.col("__prev.v").eqNullSafe(F.col(status))
    return both.where(is_start).select(key, ts, tie, status, "__slice")


def scd2_history(df: DataFrame, key: str, ts: str, tie: str, status: str) -> DataFrame:
    """Versions of status per key: version, status, valid_from, valid_to, is_current."""
    starts = status_changes(df, key, ts, tie, status)
    numbered = number_rows(starts, ts, "version", partition_cols=[key], tie_cols=[tie], bucket_col="__slice")
    nxt = numbered.select(
        F.col(key).alias("__k"), (F.col("version") - 1).alias("__v"), F.col(ts).alias("valid_to")
    )
    joined = numbered.join(
        nxt, (numbered[key].eqNullSafe(nxt["__k"])) & (numbered["version"] == nxt["__v"]), "left"
    )
    return joined.select(
        key,
        F.col("version").cast("int").alias("version"),
        status,
        F.col(ts).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
