"""Streaming weekly outcome counts with a 28-day watermark, too-late rows counted apart.

Rows arrive grouped by export date (the date in the export file name), in ascending order.
Before the rows of an export date, the watermark is the largest outcome time among all
earlier export dates minus 28 days; a row older than its watermark is late.  Each week
(starting Monday) gets the count of rows on time and the count of late rows.

The state is two small tables rewritten by every micro-batch: the largest outcome time per
export date seen so far, and the weekly counts.  A micro-batch may hold several export dates
or part of one; the watermark of each export date is computed from the export dates before
it, so the result does not depend on how the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelterstar.plans.star import clean_outcomes
from shelterstar.session import new_run_dir
from shelterstar.streaming.state import read_latest, table_stream, write_batch

DELAY_DAYS = 28
EXPORT_MAX_SCHEMA = T.StructType(
    [T.StructField("export_date", T.DateType()), T.StructField("max_ts", T.TimestampNTZType())]
)
WEEKS_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("ct", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)


def export_date(export_file) -> F.Column:
    """The date in an export file name such as site00_outcomes_2014-01-06.csv."""
    return F.to_date(F.regexp_extract(export_file, r"(\d{4}-\d{2}-\d{2})\.csv$", 1))


def weekly_batch(batch: DataFrame, batch_id: int, target: str, delay_days: int = DELAY_DAYS) -> None:
    spark = batch.sparkSession
    rows = clean_outcomes(batch, keep=("export_file",)).select(
        "ts", export_date(F.col("raw_export_file")).alias("export_date")
    )
    seen = read_latest(spark, f"{target}/export_max", EXPORT_MAX_SCHEMA, batch_id)
    batch_max = rows.groupBy("export_date").agg(F.max("ts").alias("max_ts"))
    maxima = seen.unionByName(batch_max).groupBy("export_date").agg(F.max("max_ts").alias("max_ts"))
    earlier = Window.orderBy("export_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per export date
    marks = maxima.select(
        "export_date", (F.max("max_ts").over(earlier) - F.expr(f"INTERVAL {int(delay_days)} DAYS")).alias("__wm")
    )
    flagged = rows.join(F.broadcast(marks), "export_date").withColumn(
        "__late", F.coalesce(F.col("ts") < F.col("__wm"), F.lit(False))
    )
    delta = flagged.groupBy(F.to_date(F.date_trunc("week", "ts")).alias("week_start")).agg(
        F.count_if(~F.col("__late")).alias("ct"), F.count_if("__late").alias("late_rows")
    )
    weeks = read_latest(spark, f"{target}/weeks", WEEKS_SCHEMA, batch_id)
    merged = weeks.unionByName(delta).groupBy("week_start").agg(
        F.sum("ct").cast("bigint").alias("ct"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )
    write_batch(merged, f"{target}/weeks", batch_id)
    write_batch(maxima, f"{target}/export_max", batch_id)


def start_weekly_counts(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda df, bid: weekly_batch(df, bid, target))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_weeks(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, f"{target}/weeks", WEEKS_SCHEMA)


def stream_weekly_counts_watermarked(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the outcome rows of the data folder through the weekly counts; return them."""
    target = target or new_run_dir(spark, "stream_weekly_counts")
    query = start_weekly_counts(table_stream(spark, root, "outcome_rows"), target, f"{target}/_checkpoint")
    query.awaitTermination()
    return read_weeks(spark, target)
