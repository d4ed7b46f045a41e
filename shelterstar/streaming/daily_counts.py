"""Streaming daily outcome counts per outcome type over deduplicated records.

A stateful stream: good rows are deduplicated on the digest of their twelve record fields by
Spark's streaming deduplication (state kept in the checkpoint, so a record seen once is never
counted again, however late its copy arrives), then counted per (date, outcome type).
The counts table is small (days x types), so every micro-batch writes it whole (complete
output mode) as a new version; readers take the last version.

The state store holds 32 bytes for every distinct record.  A watermark would bound it, but would also drop
records that arrive late for the first time, so there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelterstar.plans.star import with_star_fields
from shelterstar.session import new_run_dir
from shelterstar.streaming.export_ingest import RECORD, record_digest
from shelterstar.streaming.state import read_latest, table_stream, write_batch

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("outcome_type_id", T.IntegerType()),
        T.StructField("ct", T.LongType()),
    ]
)


def daily_counts_stream(stream: DataFrame) -> DataFrame:
    """Running counts per (date, outcome_type_id) of distinct good records."""
    good = with_star_fields(stream).where(F.col("reason").isNull())
    records = good.select(F.to_date("ts").alias("date"), "outcome_type_id", record_digest().alias(RECORD))
    return records.dropDuplicates([RECORD]).groupBy("date", "outcome_type_id").agg(F.count(F.lit(1)).alias("ct"))


def start_daily_counts(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return (
        daily_counts_stream(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: write_batch(df, f"{target}/counts", bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, f"{target}/counts", COUNTS_SCHEMA)


def stream_daily_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the outcome rows of the data folder through the daily counts; return the counts."""
    target = target or new_run_dir(spark, "stream_daily_counts")
    query = start_daily_counts(table_stream(spark, root, "outcome_rows"), target, f"{target}/_checkpoint")
    query.awaitTermination()
    return read_counts(spark, target)
