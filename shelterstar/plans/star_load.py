"""Star job: clean, build the four star tables, validate them all, then publish.

Nothing is written to the target tables unless every table passes its checks; dimensions
are written before the fact.  The typed target tables are created empty when absent, so
readers always find the declared schema.  Bad input rows go to a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.codes import RECORD_FIELDS, STAR_WIDTHS
from shelterstar.plans.star import (
    DIM_ANIMALS_SCHEMA,
    DIM_DATES_SCHEMA,
    DIM_OUTCOME_TYPES_SCHEMA,
    FCT_OUTCOMES_SCHEMA,
    clean_outcomes,
    fct_outcomes_from,
    quarantined_outcomes,
    with_star_fields,
)
from shelterstar.plans.star_quality import dim_animals_latest_from, star_tables
from shelterstar.session import new_run_dir
from shelterstar.sources.export_csv import text_records
from shelterstar.sources.tables import conform, read_export_lines, read_outcome_rows, table_define
from shelterstar.sources.targets import ParquetTarget

STAR_SCHEMAS = {
    "dim_animals": DIM_ANIMALS_SCHEMA,
    "dim_dates": DIM_DATES_SCHEMA,
    "dim_outcome_types": DIM_OUTCOME_TYPES_SCHEMA,
    "fct_outcomes": FCT_OUTCOMES_SCHEMA,
}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("published", T.BooleanType(), False),
    ]
)


def _animal_violations(dim: DataFrame) -> DataFrame:
    """One row (rows, bad): id null, repeated or too long, or animal_type null.

    Rows are counted per id first, so the check is one aggregate with no join.
    """
    per_id = dim.groupBy("animal_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("animal_type").isNull()).alias("n_type_null")
    )
    id_bad = F.col("animal_id").isNull() | (F.col("n") > 1) | (F.length("animal_id") > 7)
    return per_id.agg(
        F.sum("n").alias("rows"), F.sum(F.when(id_bad, F.col("n")).otherwise(F.col("n_type_null"))).alias("bad")
    )


def _key_violations(dim: DataFrame, key: str) -> DataFrame:
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col(key).isNull() | (F.col("n") > 1)
    return per_key.agg(F.sum("n").alias("rows"), F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("bad"))


def _fact_violations(fact: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with a required value missing, a key absent from its dimension or a long id.

    Fact rows are first counted per (animal_id, date_id, outcome_type_id, time missing), a
    partial aggregate, so a hot animal id reaches the joins as a few rows instead of all its
    facts; then the key combinations are checked against the dimensions.
    """
    per_keys = fact.groupBy(
        "animal_id", "date_id", "outcome_type_id", F.col("time").isNull().alias("__time_null")
    ).agg(F.count(F.lit(1)).alias("__n"))
    animals = tables["dim_animals"].select(F.col("animal_id").alias("__a")).distinct()
    dates = tables["dim_dates"].select(F.col("date_id").alias("__d")).distinct()
    types = tables["dim_outcome_types"].select(F.col("outcome_type_id").alias("__t")).distinct()
    flagged = (
        per_keys.join(animals, per_keys["animal_id"] == animals["__a"], "left")
        .join(dates, F.col("date_id") == dates["__d"], "left")
        .join(F.broadcast(types), F.col("outcome_type_id") == types["__t"], "left")
    )
    bad = (
        F.col("animal_id").isNull()
        | F.col("date_id").isNull()
        | F.col("__time_null")
        | F.col("outcome_type_id").isNull()
        | F.col("__a").isNull()
        | F.col("__d").isNull()
        | F.col("__t").isNull()
        | (F.length("animal_id") > 7)
    )
    return flagged.agg(F.sum("__n").alias("rows"), F.sum(F.when(bad, F.col("__n")).otherwise(0)).alias("bad"))


def validate_star(tables: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """(rows, violations) per star table, computed as one Spark job."""
    checks = {
        "dim_animals": _animal_violations(tables["dim_animals"]),
        "dim_dates": _key_violations(tables["dim_dates"], "date_id"),
        "dim_outcome_types": _key_violations(tables["dim_outcome_types"], "outcome_type_id"),
        "fct_outcomes": _fact_violations(tables["fct_outcomes"], tables),
    }
    parts = [df.select(F.lit(name).alias("table_name"), "rows", "bad") for name, df in checks.items()]
    result = {r["table_name"]: (int(r["rows"] or 0), int(r["bad"] or 0)) for r in reduce(DataFrame.unionByName, parts).collect()}
    return {name: result[name] for name in checks}


def _as_target(spark: SparkSession, target):
    """A target of tables; in a folder, the typed star tables exist from the start."""
    if not isinstance(target, str):
        return target
    for name, schema in STAR_SCHEMAS.items():
        table_define(spark, f"{target}/{name}", schema)
    return ParquetTarget(target)


def publish_star(spark: SparkSession, clean: DataFrame, target, one_row_per_animal: bool = False) -> DataFrame:
    """Validate the star of cleaned rows and publish it if every table passes; one report row per table.

    Facts are numbered only when they are published, since no check looks at their ids.
    """
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = star_tables(spark, clean, numbered=False)
        if one_row_per_animal:
            tables["dim_animals"] = dim_animals_latest_from(clean).drop("n_outcomes")
        checked = validate_star(tables)
        publish = all(bad == 0 for _, bad in checked.values())
        if publish:
            tables["fct_outcomes"] = fct_outcomes_from(clean)
            for name in ("dim_animals", "dim_dates", "dim_outcome_types", "fct_outcomes"):
                observed = Observation(name)
                out = conform(tables[name], STAR_SCHEMAS[name]).observe(observed, F.count(F.lit(1)).alias("rows"))
                target.replace(out, name)
                checked[name] = (observed.get["rows"], checked[name][1])
    finally:
        clean.unpersist()
    rows = [(name, rows, bad, publish) for name, (rows, bad) in checked.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def build_and_publish_star(spark: SparkSession, raw: DataFrame, target) -> DataFrame:
    """Run the star job over raw outcome rows; return one report row per table.

    target is a folder (Parquet tables, created typed and empty when absent) or a
    ``ParquetTarget`` / ``JdbcTarget``; bad rows go to its table ``quarantine``.
    """
    target = _as_target(spark, target)
    target.replace(quarantined_outcomes(raw), "quarantine")
    return publish_star(spark, clean_outcomes(raw), target)


def publish_star_from_csv(spark: SparkSession, lines: DataFrame, target) -> DataFrame:
    """Run the star job over lines of CSV exports, with one row per animal; return the report.

    Bad records go to the target's table ``quarantine`` with their file, line and reason.
    """
    target = _as_target(spark, target)
    records = text_records(lines).withColumnRenamed("line_id", "src_row")
    rule = (
        F.when(F.col("n_fields") != len(RECORD_FIELDS), F.lit("wrong_field_count"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("animal_id").isNull() | (F.length("animal_id") > STAR_WIDTHS["dim_animals", "animal_id"]), F.lit("bad_animal_id"))
        .when(F.col("animal_type").isNull(), F.lit("no_animal_type"))
    )
    judged = with_star_fields(records).withColumn("__rule", rule)
    target.replace(judged.where("__rule IS NOT NULL").select("file_name", "line_no", F.col("__rule").alias("reason")), "quarantine")
    good = judged.where("__rule IS NULL").select(*records.columns)
    return publish_star(spark, clean_outcomes(good), target, one_row_per_animal=True)


def read_joined_star(spark: SparkSession, target) -> DataFrame:
    """The published facts with the columns of their dimensions."""
    target = _as_target(spark, target)
    fact, animals, dates, types = (
        target.read(spark, name) for name in ("fct_outcomes", "dim_animals", "dim_dates", "dim_outcome_types")
    )
    joined = fact.join(animals, "animal_id").join(dates, "date_id").join(types, "outcome_type_id")
    return joined.select(
        "outcome_id", "animal_id", "name", "dob", "sex", "animal_type", "breed", "color",
        "date", "year", "month", "day", "time", "outcome_type", "outcome_subtype", "is_fixed",
    )


def star_build_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Star job over the outcome rows of the data folder, publishing under target."""
    target = target or new_run_dir(spark, "star")
    return build_and_publish_star(spark, read_outcome_rows(spark, root), target)


def csv_star_publish(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Star job over the CSV lines of the data folder; returns the published star, joined."""
    target = target or new_run_dir(spark, "csv_star")
    publish_star_from_csv(spark, read_export_lines(spark, root), target)
    return read_joined_star(spark, target)
