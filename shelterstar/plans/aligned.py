"""The aligned model: a wide outcomes table and a star whose tables all have one row per
kept input row, joined by source position.

Rows with any missing record field are dropped first (so rows lacking a name or subtype
go), then rows whose outcome time is not a real 'MM/dd/yyyy hh:mm:ss AM|PM' time are
quarantined.  Keys are the source position plus one, so they keep the gaps left by dropped
rows and need no numbering pass: every table of the model is a projection of one frame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.codes import RECORD_FIELDS
from shelterstar.functions import sqltext
from shelterstar.functions import (
    age_band,
    completed_years,
    month_name_padded,
    word,
    years_at,
)
from shelterstar.session import new_run_dir
from shelterstar.sources.export_csv import text_records
from shelterstar.sources.tables import conform, read_export_lines, read_outcome_rows
from shelterstar.sources.targets import ParquetTarget

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.LongType(), False),
        T.StructField("animal_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("date_of_birth", T.StringType()),
        T.StructField("outcome_type", T.StringType()),
        T.StructField("outcome_subtype", T.StringType()),
        T.StructField("animal_type", T.StringType()),
        T.StructField("age_upon_outcome", T.StringType()),
        T.StructField("breed", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)
DIM_ANIMAL_SCHEMA = T.StructType(
    [
        T.StructField("animal_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("animal_type", T.StringType()),
        T.StructField("breed", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)
DIM_TIME_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.LongType(), False),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)
DIM_OUTCOMETYPE_SCHEMA = T.StructType(
    [
        T.StructField("outcome_id", T.LongType(), False),
        T.StructField("outcome_type", T.StringType()),
        T.StructField("outcome_subtype", T.StringType()),
    ]
)
FCT_ANIMAL_SCHEMA = T.StructType(
    [
        T.StructField("breed_id", T.LongType(), False),
        T.StructField("animal_id", T.StringType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("outcome_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("outcome_type", T.StringType()),
    ]
)


def _complete(raw: DataFrame) -> DataFrame:
    present = " AND ".join(f"({sqltext.missing_to_null(sqltext.name(c))}) IS NOT NULL" for c in RECORD_FIELDS)
    return raw.where(F.expr(present))


def _with_time(raw: DataFrame) -> DataFrame:
    return _complete(raw).selectExpr("*", f"{sqltext.us_time(sqltext.name('datetime'))} AS __dt")


def aligned_rows_from(raw: DataFrame) -> DataFrame:
    """The wide outcomes table: complete rows with a real outcome time."""
    good = _with_time(raw).where(F.col("__dt").isNotNull())
    return good.select(
        (F.col("src_row") + 1).cast("bigint").alias("row_key"),
        "animal_id",
        "name",
        F.col("__dt").alias("datetime"),
        "date_of_birth",
        "outcome_type",
        "outcome_subtype",
        "animal_type",
        "age_upon_outcome",
        "breed",
        "color",
        word(F.col("monthyear"), 0).alias("month"),
        word(F.col("monthyear"), 1).alias("year"),
        F.nullif(F.col("sex_upon_outcome"), F.lit("Unknown")).alias("sex"),
    )


def aligned_quarantine_from(raw: DataFrame) -> DataFrame:
    """Complete rows whose outcome time is not a real time: src_row and reason."""
    staged = _with_time(raw).where(F.col("__dt").isNull())
    return staged.select(F.col("src_row").cast("bigint").alias("src_row"), F.lit("bad_datetime").alias("reason"))


def aligned_star_from(wide: DataFrame) -> dict[str, DataFrame]:
    """The row-aligned star: three dimensions and a fact, all keyed by row_key."""
    return {
        "dim_animal": wide.select(
            "animal_id",
            "name",
            F.expr(sqltext.us_date("date_of_birth")).alias("date_of_birth"),
            "animal_type",
            "breed",
            "color",
        ),
        "dim_time": wide.select(
            F.col("row_key").alias("date_id"), "datetime", "month", F.col("year").try_cast("int").alias("year")
        ),
        "dim_outcometype": wide.select(F.col("row_key").alias("outcome_id"), "outcome_type", "outcome_subtype"),
        "fct_animal": aligned_fct_animal_from(wide),
    }


def aligned_fct_animal_from(wide: DataFrame) -> DataFrame:
    return wide.select(
        F.col("row_key").alias("breed_id"),
        "animal_id",
        F.col("row_key").alias("date_id"),
        F.col("row_key").alias("outcome_id"),
        "month",
        F.col("year").try_cast("int").alias("year"),
        "outcome_type",
    )


ALIGNED_SCHEMAS = {
    "outcomes": WIDE_SCHEMA,
    "dim_animal": DIM_ANIMAL_SCHEMA,
    "dim_time": DIM_TIME_SCHEMA,
    "dim_outcometype": DIM_OUTCOMETYPE_SCHEMA,
    "fct_animal": FCT_ANIMAL_SCHEMA,
}


def load_aligned(raw: DataFrame, target, quarantine: DataFrame | None = None) -> dict[str, int]:
    """Append the wide table and the aligned star to target (tables are created if absent).

    target is a folder or a ``ParquetTarget`` / ``JdbcTarget``.  The cleaned rows of this run
    are kept (memory and disk) while the five tables are appended, so the input is parsed once;
    lost cached blocks are recomputed from the input.  Bad rows, or the ones given, go to the
    table ``quarantine``.  Returns the rows written per table.
    """
    target = ParquetTarget(target) if isinstance(target, str) else target
    target.append(aligned_quarantine_from(raw) if quarantine is None else quarantine, "quarantine")
    wide = aligned_rows_from(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {}
        tables = {"outcomes": wide, **aligned_star_from(wide)}
        for name in ("outcomes", "dim_animal", "dim_time", "dim_outcometype", "fct_animal"):
            observed = Observation(name)
            rows = conform(tables[name], ALIGNED_SCHEMAS[name]).observe(observed, F.count(F.lit(1)).alias("rows"))
            target.append(rows, name)
            counts[name] = observed.get["rows"]
        return counts
    finally:
        wide.unpersist()


def load_aligned_from_csv(lines: DataFrame, target) -> dict[str, int]:
    """Run the aligned job over lines of CSV exports; bad records are kept with file, line and reason."""
    records = text_records(lines).withColumnRenamed("line_id", "src_row")
    whole = records.where(F.col("n_fields") == len(RECORD_FIELDS))
    place = ("file_name", "line_no")
    short = records.where(F.col("n_fields") != len(RECORD_FIELDS)).select(*place, F.lit("wrong_field_count").alias("reason"))
    untimed = _with_time(whole).where("__dt IS NULL").select(*place, F.lit("bad_datetime").alias("reason"))
    return load_aligned(whole, target, quarantine=short.unionByName(untimed))


def read_joined_aligned(spark: SparkSession, target) -> DataFrame:
    """The stored facts with the time and outcome they point to."""
    target = ParquetTarget(target) if isinstance(target, str) else target
    fact = target.read(spark, "fct_animal").select("breed_id", "animal_id", "date_id", "outcome_id")
    joined = fact.join(target.read(spark, "dim_time"), "date_id").join(target.read(spark, "dim_outcometype"), "outcome_id")
    return joined.select(
        "breed_id", "animal_id", "date_id", "outcome_id", "datetime", "month", "year", "outcome_type", "outcome_subtype"
    )


# -- reports ---------------------------------------------------------------------------------

def registered_animals_by_type_from(wide: DataFrame) -> DataFrame:
    return wide.groupBy("animal_type").agg(F.count_distinct("animal_id").alias("number_of_animals"))


def approx_registered_animals_by_type_from(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    return wide.groupBy("animal_type").agg(
        F.approx_count_distinct("animal_id", rsd).cast("bigint").alias("number_of_animals")
    )


def repeat_count_from_fact_from(fact: DataFrame) -> DataFrame:
    repeats = fact.groupBy("animal_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return repeats.agg(F.count(F.lit(1)).alias("number_of_animals_with_more_than_one_outcome"))


def top_month_names_from(dim_time: DataFrame, k: int = 5) -> DataFrame:
    counts = dim_time.groupBy(
        month_name_padded(F.col("datetime")).alias("calendar_month"), F.month("datetime").alias("__m")
    ).agg(F.count(F.lit(1)).alias("outcome_count"))
    return counts.orderBy(F.desc("outcome_count"), F.asc("__m")).limit(k).select("calendar_month", "outcome_count")


def _percent(n: str, over: Window) -> F.Column:
    return (F.col(n) * 100.0 / F.sum(n).over(over)).cast("double")


def cat_adoption_percent_from(wide: DataFrame) -> DataFrame:
    cats = wide.where((F.col("animal_type") == "Cat") & (F.col("outcome_type") == "Adoption"))
    years = years_at(F.to_date("datetime"), F.expr(sqltext.us_date("date_of_birth")))
    counts = cats.groupBy(age_band(years, None).alias("category")).agg(F.count(F.lit(1)).alias("__n"))
    return counts.select("category", _percent("__n", Window.partitionBy()).alias("percentage"))


def adopted_cats_by_current_age_from(wide: DataFrame, as_of: str = "2024-01-10") -> DataFrame:
    """Cat rows of animals with any adoption, banded by completed years on as_of.

    Cat rows are counted per (animal, band) before the semi join with adopted animals, so an
    animal with very many rows reaches the join as at most four rows.
    """
    adopted_ids = wide.where(F.col("outcome_type") == "Adoption").select("animal_id").distinct()
    years = completed_years(F.expr(sqltext.us_date("date_of_birth")), F.lit(as_of).cast("date"))
    cats = wide.where(F.col("animal_type") == "Cat").groupBy(
        "animal_id", age_band(years, "Unknown").alias("age_category")
    ).agg(F.count(F.lit(1)).alias("__n"))
    kept = cats.join(adopted_ids, "animal_id", "left_semi")
    counts = kept.groupBy("age_category").agg(F.sum("__n").cast("bigint").alias("count"))
    return counts.select("age_category", "count", _percent("count", Window.partitionBy()).alias("percentage"))


def cumulative_by_outcome_type_from(wide: DataFrame) -> DataFrame:
    """Running count per outcome type over time, one row per input row, ties sharing a total.

    Rows are first counted per (type, time); running sums are taken within (type, day)
    slices and offset by the totals of earlier days (a table of types x days), so no window
    holds all rows of a type.  The per-time totals are joined back to the rows.
    """
    rows = wide.select("datetime", "outcome_type")
    per_time = rows.groupBy("outcome_type", "datetime").agg(F.count(F.lit(1)).alias("__n")).withColumn(
        "__day", F.to_date("datetime")
    )
    per_day = per_time.groupBy("outcome_type", "__day").agg(F.sum("__n").alias("__dn"))
    day_base = per_day.withColumn(
        "__base", F.sum("__dn").over(Window.partitionBy("outcome_type").orderBy("__day")) - F.col("__dn")
    ).drop("__dn")
    within = per_time.withColumn(
        "__run", F.sum("__n").over(Window.partitionBy("outcome_type", "__day").orderBy("datetime"))
    )
    totals = within.join(day_base, ["outcome_type", "__day"]).select(
        "outcome_type", "datetime", (F.col("__base") + F.col("__run")).cast("bigint").alias("cumulative_total")
    )
    return (
        rows.join(totals, ["outcome_type", "datetime"])
        .select("datetime", "outcome_type", "cumulative_total")
        .orderBy("datetime", "outcome_type")
    )


# -- entry points of (session, data folder) ---------------------------------------------------

def aligned_rows(spark: SparkSession, root: str) -> DataFrame:
    """The aligned wide outcome rows of the data folder, without writing anything."""
    return aligned_rows_from(read_outcome_rows(spark, root))


def aligned_outcomes_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the aligned job into target (a fresh folder by default); return the wide table written."""
    target = target or new_run_dir(spark, "aligned")
    load_aligned(read_outcome_rows(spark, root), target)
    return spark.read.parquet(f"{target}/outcomes")


def csv_aligned_star_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the aligned job over the CSV lines of the data folder; return the written star, joined."""
    target = target or new_run_dir(spark, "csv_aligned")
    load_aligned_from_csv(read_export_lines(spark, root), target)
    return read_joined_aligned(spark, target)


def aligned_fct_animal(spark: SparkSession, root: str) -> DataFrame:
    """Fact of the aligned star."""
    return aligned_fct_animal_from(aligned_rows(spark, root))


def registered_animals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct animals per type in the aligned animal dimension."""
    return registered_animals_by_type_from(aligned_rows(spark, root))


def approx_registered_animals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct animals per type in the aligned animal dimension."""
    return approx_registered_animals_by_type_from(aligned_rows(spark, root))


def repeat_count_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Number of animals with more than one row in the aligned fact."""
    return repeat_count_from_fact_from(aligned_fct_animal(spark, root))


def top_month_names(spark: SparkSession, root: str) -> DataFrame:
    """Five busiest month names in the aligned time dimension."""
    return top_month_names_from(aligned_star_from(aligned_rows(spark, root))["dim_time"])


def cat_adoption_percent(spark: SparkSession, root: str) -> DataFrame:
    """Each age band's percentage of cat adoption events."""
    return cat_adoption_percent_from(aligned_rows(spark, root))


def adopted_cats_by_current_age(spark: SparkSession, root: str, as_of: str = "2024-01-10") -> DataFrame:
    """Rows of cats ever adopted, banded by age on as_of."""
    return adopted_cats_by_current_age_from(aligned_rows(spark, root), as_of)


def cumulative_by_outcome_type(spark: SparkSession, root: str) -> DataFrame:
    """Running count per outcome type, one row per aligned row, in time order."""
    return cumulative_by_outcome_type_from(aligned_rows(spark, root))
