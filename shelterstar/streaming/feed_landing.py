"""Streaming landing of feed page responses.

Responses arrive in fetch order.  Each micro-batch stores its successful pages (partitioned
by run date and batch) with their number of records, then finds for the run dates it touched
the highest attempt of each feed whose pages are complete, the later fetch of a page winning.
A snapshot is replaced (dynamic partition overwrite) only if a page of the batch is among those
that count for it, so a date keeps its snapshot until a higher attempt completes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelterstar.session import new_run_dir
from shelterstar.sources.feed import (
    SNAPSHOT_SCHEMA,
    attempt_status,
    judged_pages,
    page_requests,
    read_snapshot,
    served_records,
    write_snapshot,
)
from shelterstar.sources.tables import FEED_PAGES_SCHEMA, read_if_exists, staged
from shelterstar.streaming.state import BATCH, table_stream

PAGE_SCHEMA = T.StructType(
    [
        *FEED_PAGES_SCHEMA.fields,
        T.StructField("served", T.BooleanType()),
        T.StructField("n_records", T.IntegerType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def landing_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    spark = batch.sparkSession
    counted = page_requests(batch.select("*", F.lit(batch_id).cast("bigint").alias(BATCH)), "body", "http_status", BATCH)
    (
        counted.where("served")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", BATCH)
        .parquet(f"{target}/pages")
    )
    stored = read_if_exists(spark, f"{target}/pages", PAGE_SCHEMA)
    arrived = stored.where(F.col(BATCH) == batch_id)
    dates = [r[0] for r in arrived.select("run_date").distinct().collect()]  # run dates of one micro-batch
    if not dates:
        return
    pages = stored.where(F.col("run_date").isin(*dates) & (F.col(BATCH) <= batch_id))
    judged = staged(judged_pages(pages), "stream_feed_landing")
    runs = attempt_status(judged).where("complete").groupBy("feed", "run_date").agg(F.max("attempt").alias("attempt"))
    new = judged.join(arrived.select(F.col("fetch_id").alias("__new")), F.col("response.fetch_id") == F.col("__new"), "left_semi")
    changed = runs.join(new, ["feed", "run_date", "attempt"], "left_semi")
    write_snapshot(served_records(pages, judged, changed), f"{target}/snapshot")


def start_feed_landing(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda df, bid: landing_batch(df, bid, target))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    if read_if_exists(spark, f"{target}/snapshot") is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return read_snapshot(spark, f"{target}/snapshot")


def stream_feed_landing(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the feed pages of the data folder through the landing; return the snapshot."""
    target = target or new_run_dir(spark, "stream_feed_landing")
    query = start_feed_landing(table_stream(spark, root, "feed_pages"), target, f"{target}/_checkpoint")
    query.awaitTermination()
    return read_landed(spark, target)
