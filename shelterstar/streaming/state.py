"""Tables maintained by micro-batches, one partition per batch id.

A replayed batch overwrites its own partition; readers of "state before batch k" take the
partitions below k, so a half-written batch never leaks into its replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.sources.tables import read_if_exists

BATCH = "batch_id"


def with_batch(schema: T.StructType) -> T.StructType:
    """The schema with the batch id as last column, if it has none yet."""
    return schema if BATCH in schema.names else T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write df as the partition of batch_id, replacing what a failed attempt left there."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """Rows written by batches before batch_id (all batches when None)."""
    stored = read_if_exists(spark, path, with_batch(schema))
    if stored is None:
        return spark.createDataFrame([], schema)
    if batch_id is not None:
        stored = stored.where(F.col(BATCH) < batch_id)
    return stored.select(*schema.fieldNames())


def read_latest(spark: SparkSession, path: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """The partition of the last batch before batch_id (for tables rewritten whole per batch)."""
    stored = read_if_exists(spark, path, with_batch(schema))
    if stored is None:
        return spark.createDataFrame([], schema)
    if batch_id is not None:
        stored = stored.where(F.col(BATCH) < batch_id)
    last = stored.agg(F.max(BATCH)).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return stored.where(F.col(BATCH) == last).select(*schema.fieldNames())


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table of the data folder read as a file stream (declared schema from the table).

    The path is given as a glob so that a table stored as a single file streams too.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[t]")
