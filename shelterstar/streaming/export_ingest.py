"""Streaming ingest of export rows into a cleaned outcome table without exact repeats.

Two good rows are the same record when their twelve record fields are equal as exported
(nulls equal), which their SHA-256 digest stands for.  Each micro-batch keeps, per record, its
row with the smallest src_row, drops records already stored by earlier batches (an anti join that
reads only the 32-byte digests of the stored table) and appends the rest; bad rows go to a
quarantine table.  Rows arrive in ascending src_row, so the stored row of a record is its first
occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelterstar.codes import RECORD_FIELDS
from shelterstar.plans.star import CLEAN_COLUMNS, QUARANTINE_SCHEMA, _clean_projection, with_star_fields
from shelterstar.session import new_run_dir
from shelterstar.streaming.state import read_before, table_stream, write_batch

RECORD = "record_digest"


def record_digest() -> Column:
    """SHA-256 of the record fields as a JSON object, which differs whenever a field does."""
    fields = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(fields, 256))


def _records_schema(spark: SparkSession) -> T.StructType:
    clean = T.StructType(
        [
            T.StructField("src_row", T.LongType()),
            T.StructField("animal_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("dob", T.DateType()),
            T.StructField("sex", T.StringType()),
            T.StructField("is_fixed", T.BooleanType()),
            T.StructField("animal_type", T.StringType()),
            T.StructField("breed", T.StringType()),
            T.StructField("color", T.StringType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("date_id", T.StringType()),
            T.StructField("time", T.StringType()),
            T.StructField("outcome_type_id", T.IntegerType()),
            T.StructField("outcome_subtype", T.StringType()),
        ]
    )
    return T.StructType([*clean.fields, T.StructField(RECORD, T.BinaryType())])


def ingest_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Process one micro-batch of raw outcome rows into target/records and target/quarantine."""
    spark = batch.sparkSession
    staged = with_star_fields(batch)
    bad = staged.where(F.col("reason").isNotNull()).select(F.col("src_row").cast("bigint"), "reason")
    write_batch(bad, f"{target}/quarantine", batch_id)
    good = _clean_projection(staged.where(F.col("reason").isNull()).withColumn(RECORD, record_digest()), (RECORD,))
    first = good.groupBy(f"raw_{RECORD}").agg(F.min_by(F.struct(*CLEAN_COLUMNS), "src_row").alias("__f"))
    firsts = first.select("__f.*", F.col(f"raw_{RECORD}").alias(RECORD))
    stored = read_before(spark, f"{target}/records", _records_schema(spark), batch_id).select(RECORD)
    new = firsts.join(stored, RECORD, "left_anti")
    write_batch(new, f"{target}/records", batch_id)


def start_export_ingest(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the ingest of a stream of raw outcome rows (trigger defaults to available-now)."""
    trigger = trigger or {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, target))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_records(spark: SparkSession, target: str) -> DataFrame:
    return read_before(spark, f"{target}/records", _records_schema(spark)).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return read_before(spark, f"{target}/quarantine", QUARANTINE_SCHEMA)


def stream_export_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the outcome rows of the data folder through the ingest; return the records table."""
    target = target or new_run_dir(spark, "stream_ingest")
    query = start_export_ingest(table_stream(spark, root, "outcome_rows"), target, f"{target}/_checkpoint")
    query.awaitTermination()
    return read_records(spark, target)
