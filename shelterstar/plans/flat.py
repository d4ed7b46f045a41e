"""The flat job: one cleaned CSV per export.

Month and year are split out of the month field, the sex label 'Unknown' becomes null, the
two source columns are dropped, and the rows are written as CSV with their source position
as the leading column.  Missing-value tokens are read as null.  Text is written exactly:
blanks are not trimmed, and quoting keeps commas and quotes inside fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.codes import RECORD_FIELDS
from shelterstar.functions import missing_to_null, word
from shelterstar.session import new_run_dir
from shelterstar.sources.tables import read_outcome_rows

KEPT = tuple(c for c in RECORD_FIELDS if c not in ("monthyear", "sex_upon_outcome"))
FLAT_SCHEMA = T.StructType(
    [
        T.StructField("src_row", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in KEPT],
        T.StructField("month", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def clean_flat_from(raw: DataFrame) -> DataFrame:
    """Cleaned flat rows: record fields without month field and sex label, plus month, year, sex."""
    text = {c: missing_to_null(F.col(c)) for c in RECORD_FIELDS}
    return raw.select(
        F.col("src_row").cast("bigint").alias("src_row"),
        *[text[c].alias(c) for c in KEPT],
        word(text["monthyear"], 0).alias("month"),
        word(text["monthyear"], 1).alias("year"),
        F.nullif(text["sex_upon_outcome"], F.lit("Unknown")).alias("sex"),
    )


def write_flat_csv(df: DataFrame, path: str) -> None:
    """Write flat rows as CSV files with a header (one folder, one file per task)."""
    df.select(*FLAT_SCHEMA.fieldNames()).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read flat CSV output back with its declared schema."""
    return spark.read.schema(FLAT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def flat_clean_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the outcome rows of the data folder into a flat CSV under target; return it as read back."""
    target = target or new_run_dir(spark, "flat")
    write_flat_csv(clean_flat_from(read_outcome_rows(spark, root)), f"{target}/outcomes_csv")
    return read_flat_csv(spark, f"{target}/outcomes_csv")
