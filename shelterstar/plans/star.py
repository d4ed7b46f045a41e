"""The star model: cleaned outcome rows, the animal, day and outcome-type dimensions and the
outcome fact.

Cleaning is a single projection (no shuffle).  A row is quarantined instead of cleaned when
its outcome time is not a real time in one of the accepted export forms, or when it carries
an outcome label outside the code list.  Dimensions are distinct projections of the cleaned
rows; the fact is a projection numbered by source position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.codes import OUTCOME_TYPE_IDS
from shelterstar.functions import date_key, sqltext
from shelterstar.operators.keys import number_rows
from shelterstar.sources.tables import read_outcome_rows

CLEAN_COLUMNS = (
    "src_row",
    "animal_id",
    "name",
    "dob",
    "sex",
    "is_fixed",
    "animal_type",
    "breed",
    "color",
    "ts",
    "date_id",
    "time",
    "outcome_type_id",
    "outcome_subtype",
)

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("src_row", T.LongType()), T.StructField("reason", T.StringType())]
)

DIM_ANIMALS_SCHEMA = T.StructType(
    [
        T.StructField("animal_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("sex", T.StringType()),
        T.StructField("animal_type", T.StringType(), False),
        T.StructField("breed", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)
DIM_DATES_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("year", T.ShortType(), False),
        T.StructField("month", T.ShortType(), False),
        T.StructField("day", T.ShortType(), False),
    ]
)
DIM_OUTCOME_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("outcome_type_id", T.IntegerType(), False),
        T.StructField("outcome_type", T.StringType(), False),
    ]
)
FCT_OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("outcome_id", T.LongType(), False),
        T.StructField("animal_id", T.StringType(), False),
        T.StructField("date_id", T.StringType(), False),
        T.StructField("time", T.StringType(), False),
        T.StructField("outcome_type_id", T.IntegerType(), False),
        T.StructField("outcome_subtype", T.StringType()),
        T.StructField("is_fixed", T.BooleanType()),
    ]
)


def with_star_fields(raw: DataFrame) -> DataFrame:
    """Raw outcome rows with the cleaned star columns and a quarantine ``reason`` (null if good).

    The raw record fields stay available, so callers can compare rows as exported.  The
    projection is built as SQL text (see ``functions.sqltext``) in two steps: the outcome
    time and the two labels first, then everything derived from them.
    """
    q = sqltext
    staged = raw.selectExpr(
        "*",
        f"{q.outcome_time(q.name('datetime'))} AS __ts",
        f"{q.missing_to_null(q.name('outcome_type'))} AS __otype",
        f"{q.missing_to_null(q.name('sex_upon_outcome'))} AS __sex_label",
    )
    text = {c: q.missing_to_null(q.name(c)) for c in ("animal_id", "name", "animal_type", "breed", "color", "outcome_subtype")}
    return staged.selectExpr(
        *[q.name(c) for c in raw.columns],
        "CASE WHEN __ts IS NULL THEN 'bad_datetime' "
        f"WHEN __otype IS NOT NULL AND NOT ({q.is_outcome_label('__otype')}) THEN 'bad_outcome_type' END AS reason",
        "__ts AS ts",
        f"{text['animal_id']} AS c_animal_id",
        f"{q.strip_marker(text['name'])} AS c_name",
        f"{q.us_date(q.missing_to_null(q.name('date_of_birth')))} AS dob",
        f"{q.sex_code('__sex_label')} AS sex",
        f"{q.fixed_status('__sex_label')} AS is_fixed",
        f"{text['animal_type']} AS c_animal_type",
        f"{text['breed']} AS c_breed",
        f"{text['color']} AS c_color",
        "format_string('%04d%02d%02d', year(__ts), month(__ts), day(__ts)) AS date_id",
        "format_string('%02d:%02d:%02d', hour(__ts), minute(__ts), second(__ts)) AS time",
        f"{q.outcome_type_id('__otype')} AS outcome_type_id",
        f"{text['outcome_subtype']} AS c_outcome_subtype",
    )


def _clean_projection(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        F.col("src_row").cast("bigint").alias("src_row"),
        F.col("c_animal_id").alias("animal_id"),
        F.col("c_name").alias("name"),
        "dob",
        "sex",
        "is_fixed",
        F.col("c_animal_type").alias("animal_type"),
        F.col("c_breed").alias("breed"),
        F.col("c_color").alias("color"),
        "ts",
        "date_id",
        "time",
        "outcome_type_id",
        F.col("c_outcome_subtype").alias("outcome_subtype"),
        *[F.col(c).alias(f"raw_{c}") for c in keep],
    )


def clean_outcomes(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good rows of raw outcome rows, cleaned for the star model (one row per good row).

    ``keep`` names raw columns to carry along as ``raw_<name>`` (for example the record
    fields as exported, or export_file).
    """
    good = with_star_fields(raw).where(F.col("reason").isNull())
    return _clean_projection(good, keep)


def quarantined_outcomes(raw: DataFrame) -> DataFrame:
    """src_row and reason of every raw row that cleaning rejects."""
    staged = with_star_fields(raw)
    return staged.where(F.col("reason").isNotNull()).select(
        F.col("src_row").cast("bigint").alias("src_row"), "reason"
    )


def dim_animals_from(clean: DataFrame) -> DataFrame:
    """Distinct animal attribute rows; nulls compare equal."""
    return clean.select(*DIM_ANIMALS_SCHEMA.fieldNames()).distinct()


def dim_dates_from(clean: DataFrame) -> DataFrame:
    """One row per calendar day with at least one outcome."""
    days = clean.select(F.to_date("ts").alias("date")).distinct()
    return days.select(
        date_key(F.col("date")).alias("date_id"),
        "date",
        F.year("date").cast("smallint").alias("year"),
        F.month("date").cast("smallint").alias("month"),
        F.dayofmonth("date").cast("smallint").alias("day"),
    )


def dim_outcome_types(spark: SparkSession) -> DataFrame:
    """The whole outcome-type code list as a table, whatever the input holds."""
    values = ", ".join(f"({i}, {sqltext.quote(label)})" for label, i in OUTCOME_TYPE_IDS.items())
    return spark.sql(
        f"SELECT CAST(outcome_type_id AS INT) AS outcome_type_id, outcome_type "
        f"FROM VALUES {values} AS t(outcome_type_id, outcome_type)"
    )


# Source positions are dense, so buckets of this many positions hold at most this many rows.
SOURCE_BUCKET_WIDTH = 1 << 20


def fct_outcomes_from(clean: DataFrame) -> DataFrame:
    """One fact per cleaned row, keyed by its 1-based rank in source order."""
    numbered = number_rows(clean, "src_row", "outcome_id", width=SOURCE_BUCKET_WIDTH)
    return numbered.select(*FCT_OUTCOMES_SCHEMA.fieldNames())


def fct_rows_from(clean: DataFrame) -> DataFrame:
    """Fact rows without their serial key, for checks that do not need it."""
    return clean.select(*[c for c in FCT_OUTCOMES_SCHEMA.fieldNames() if c != "outcome_id"])


def clean_star_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned and recoded outcome rows of the data folder root (good rows only)."""
    return clean_outcomes(read_outcome_rows(spark, root))


def dim_animals(spark: SparkSession, root: str) -> DataFrame:
    """Animal dimension of the star model."""
    return dim_animals_from(clean_star_rows(spark, root))


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Day dimension of the star model."""
    return dim_dates_from(clean_star_rows(spark, root))


def fct_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome fact of the star model."""
    return fct_outcomes_from(clean_star_rows(spark, root))
