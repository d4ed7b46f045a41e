"""Raw CSV export files, as stored lines (``export_lines``) or as files in storage.

Records are parsed in parallel with ``from_csv`` against a declared schema (never inferred):
fields may be quoted, with doubled quotes inside, and blanks inside quotes are kept.  A
byte-order mark that starts a file, carriage returns at line ends and empty lines are
tolerated.  Each file's first line is its header; its names (lower case, blanks to ``_``) say
which field is which, so files may order their columns as they like.  A field that the header
does not name is missing.  A record is quarantined, with its file and line, when it does not
have exactly twelve fields, when its outcome time is not a real 'MM/dd/yyyy hh:mm:ss AM|PM'
time, or when a birth date is present and not a real 'MM/dd/yyyy' date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.codes import RECORD_FIELDS
from shelterstar.functions import missing_to_null, sqltext
from shelterstar.operators.keys import number_rows

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
_QUOTED = r'"[^"]*"'  # a doubled quote ends one match and begins the next


def normalize_header(c: Column) -> Column:
    """Header text as column names: lower case, each blank replaced by '_'."""
    return F.regexp_replace(F.lower(c), " ", "_")


def _text(line: Column, line_no: Column) -> Column:
    """The line without a trailing carriage return and, in line 1, a byte-order mark."""
    line = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted fields not counted."""
    return F.size(F.split(F.regexp_replace(text, _QUOTED, ""), ",", -1))


def _csv_fields(text: Column, n: int = len(RECORD_FIELDS)) -> Column:
    """The first n fields of a line as a struct f0, f1, ..."""
    return F.from_csv(text, ", ".join(f"f{i} STRING" for i in range(n)), CSV_OPTIONS)


def text_records(lines: DataFrame) -> DataFrame:
    """Every record of the lines as text: the columns of lines, n_fields and the record fields.

    Missing fields are null.  Only files whose header is not the usual one need their records
    joined with the header; whether there are any is asked first, since normally there are none.
    """
    own = [c for c in lines.columns if c != "line"]
    staged = lines.select(*own, _text(F.col("line"), F.col("line_no")).alias("__text"))
    usual = ",".join(RECORD_FIELDS)
    headers = staged.where((F.col("line_no") == 1) & (normalize_header(F.col("__text")) != usual))
    records = staged.where("line_no > 1 AND __text <> ''").select(
        *own,
        field_count(F.col("__text")).cast("int").alias("n_fields"),
        # a generator, so that later filters do not parse the line again for every field they use
        F.inline(F.array(_csv_fields(F.col("__text")))),
    )
    fields = {f: F.col(f"f{i}") for i, f in enumerate(RECORD_FIELDS)}
    if not headers.isEmpty():
        in_order = F.array(*fields.values())
        names = F.inline(F.array(_csv_fields(normalize_header(F.col("__text")))))
        named = headers.select("file_name", names).select("file_name", in_order.alias("__names"))
        records = records.join(named, "file_name", "left")
        fields = {
            f: F.when(F.col("__names").isNull(), usual_place).otherwise(
                F.get(in_order, F.array_position("__names", F.lit(f)).cast("int") - 1)
            )
            for f, usual_place in fields.items()
        }
    return records.select(*own, "n_fields", *[missing_to_null(c).alias(f) for f, c in fields.items()])


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed good records, quarantined records with file_name, line_no and reason)."""
    typed = text_records(lines.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line")).withColumns(
        {"__dt": F.expr(sqltext.us_time("datetime")), "__dob": F.expr(sqltext.us_date("date_of_birth"))}
    )
    reason = (
        F.when(F.col("n_fields") != len(RECORD_FIELDS), F.lit("wrong_field_count"))
        .when(F.col("__dt").isNull(), F.lit("bad_datetime"))
        .when(F.col("date_of_birth").isNotNull() & F.col("__dob").isNull(), F.lit("bad_birth_date"))
    )
    typed = typed.withColumn("reason", reason)
    values = {"datetime": F.col("__dt"), "date_of_birth": F.col("__dob")}
    good = typed.where("reason IS NULL").select(
        "file_name", "line_no", *[values.get(f, F.col(f)).alias(f) for f in RECORD_FIELDS]
    )
    return good, typed.where("reason IS NOT NULL").select("file_name", "line_no", "reason")


def read_export_files(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """The lines of CSV files in storage, shaped like the stored lines: line_id, file_name, line_no, line.

    Files are in order of their paths, and line_id counts through them.  Lines are numbered by
    their place in the file's blocks, which the scan knows, so files can be split; they are
    first written to staging with that place, as numbering reads them more than once.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    placed = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__place"),
        F.col("value").alias("line"),
    )
    placed.write.parquet(staging)
    lines = spark.read.schema(placed.schema).parquet(staging)
    lines = number_rows(lines, "__place", "line_no", partition_cols=["file_name"], bucket_col="__block")
    lines = number_rows(lines, "__place", "line_id", prefix_cols=["file_name"], bucket_col="__block")
    return lines.select("line_id", "file_name", F.col("line_no").cast("int").alias("line_no"), "line")
