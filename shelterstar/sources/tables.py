"""Stored tables: reading the input tables and writing Parquet tables.

Input tables are Parquet datasets named ``<root>/<name>.parquet``.  Output tables are
Parquet folders; writers take the target path from the caller.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from shelterstar.session import new_run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the data folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


OUTCOME_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("src_row", T.LongType()),
        T.StructField("export_file", T.StringType()),
        *[
            T.StructField(c, T.StringType())
            for c in (
                "animal_id", "name", "datetime", "monthyear", "date_of_birth", "outcome_type",
                "outcome_subtype", "animal_type", "sex_upon_outcome", "age_upon_outcome", "breed", "color",
            )
        ],
    ]
)
FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_declared(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """An input table read with its declared schema (no schema inference)."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_outcome_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw outcome rows, one per data line of a weekly export file."""
    return read_declared(spark, root, "outcome_rows", OUTCOME_ROWS_SCHEMA)


def read_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page responses of the daily JSON outcome feed."""
    return read_declared(spark, root, "feed_pages", FEED_PAGES_SCHEMA)


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines of raw CSV export files."""
    return read_declared(spark, root, "export_lines", EXPORT_LINES_SCHEMA)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at path, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path raises here
        return df
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_define(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty typed table at path if absent; return the table as stored."""
    existing = read_if_exists(spark, path, schema)
    if existing is not None:
        return existing
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast df's columns to a declared schema, in its order."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_append(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Append rows to the table at path, creating it if absent."""
    out = conform(df, schema) if schema is not None else df
    out.write.mode("append").parquet(path)


def table_replace(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Replace the whole table at path with df's rows."""
    out = conform(df, schema) if schema is not None else df
    out.write.mode("overwrite").parquet(path)


def staged(df: DataFrame, job: str) -> DataFrame:
    """df as written to a new table of the shared folder: computed once, whoever reads it and how often."""
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
