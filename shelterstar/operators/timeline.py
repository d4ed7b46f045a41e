"""Looking ahead in the events of a key without gathering all of a key's events in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterstar.operators.keys import null_safe_join


def next_value(events: DataFrame, key: str, ts: str, tie: str, value: Column, out: str) -> DataFrame:
    """Add out: the nearest non-null value among the later events of the same key, or null.

    Events are ordered by (ts, tie).  The search runs within each (key, day) first; what a day
    does not hold comes from the key's later days, one row a day.  Events that are unique per
    (key, ts, tie) therefore never put more than a day's seconds into one window.
    """
    rows = events.withColumns({"__day": F.to_date(ts), "__value": value})
    first = F.min(F.when(F.col("__value").isNotNull(), F.struct(ts, tie, F.col("__value").alias("v"))))
    days = rows.groupBy(key, "__day").agg(first["v"].alias("__first"))
    # descending order makes "later" the preceding rows, a frame that grows row by row
    later_days = Window.partitionBy(key).orderBy(F.desc("__day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "__day", F.last("__first", ignorenulls=True).over(later_days).alias("__later"))
    same_day = Window.partitionBy(key, "__day").orderBy(F.desc(ts), F.desc(tie)).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__same_day", F.last("__value", ignorenulls=True).over(same_day))
    joined = null_safe_join(rows, days, [key, "__day"])
    return joined.select(*events.columns, F.coalesce("__same_day", "__later").alias(out))
