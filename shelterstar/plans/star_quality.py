"""Data-quality views of the star model: key conflicts, latest attributes, fixed-status
history, dependency and code-list checks, row validation and integrity checks of the built
star tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.codes import OUTCOME_LABELS, RECORD_FIELDS, SEX_LABELS, STAR_WIDTHS
from shelterstar.functions import sqltext
from shelterstar.operators.checks import (
    dependency_violations,
    null_counts,
    outside_code_list,
    over_width,
    rows_with_keys,
    rule_violations,
    unique_key_violations,
    unknown_keys,
)
from shelterstar.operators.history import scd2_history
from shelterstar.plans.star import (
    CLEAN_COLUMNS,
    clean_star_rows,
    dim_animals_from,
    dim_dates_from,
    dim_outcome_types,
    fct_outcomes_from,
    fct_rows_from,
)
from shelterstar.session import new_run_dir
from shelterstar.sources.tables import read_outcome_rows, staged, table_replace

ANIMAL_ATTRS = ("name", "dob", "sex", "animal_type", "breed", "color")

# Required (not null) columns of the star tables.
STAR_REQUIRED = (
    ("dim_animals", "animal_id"),
    ("dim_animals", "animal_type"),
    ("dim_outcome_types", "outcome_type_id"),
    ("dim_outcome_types", "outcome_type"),
    ("dim_dates", "date_id"),
    ("dim_dates", "date"),
    ("dim_dates", "year"),
    ("dim_dates", "month"),
    ("dim_dates", "day"),
    ("fct_outcomes", "animal_id"),
    ("fct_outcomes", "date_id"),
    ("fct_outcomes", "time"),
    ("fct_outcomes", "outcome_type_id"),
)

# Fact key column -> (dimension, dimension key column).
STAR_REFERENCES = {
    "animal_id": ("dim_animals", "animal_id"),
    "date_id": ("dim_dates", "date_id"),
    "outcome_type_id": ("dim_outcome_types", "outcome_type_id"),
}


def star_tables(spark: SparkSession, clean: DataFrame, numbered: bool = True) -> dict[str, DataFrame]:
    """The four star tables built from cleaned rows, dimensions first.

    With numbered=False the fact has no outcome_id (for checks that do not look at it).
    """
    return {
        "dim_animals": dim_animals_from(clean),
        "dim_dates": dim_dates_from(clean),
        "dim_outcome_types": dim_outcome_types(spark),
        "fct_outcomes": fct_outcomes_from(clean) if numbered else fct_rows_from(clean),
    }


# -- one row per animal and key conflicts ----------------------------------------------------

def dim_animals_latest_from(clean: DataFrame) -> DataFrame:
    """Attributes of each animal's latest row (ts, then src_row), taken together; n_outcomes."""
    latest = F.max_by(F.struct(*ANIMAL_ATTRS), F.struct("ts", "src_row")).alias("__a")
    agg = clean.groupBy("animal_id").agg(latest, F.count(F.lit(1)).alias("n_outcomes"))
    return agg.select("animal_id", *[F.col(f"__a.{c}").alias(c) for c in ANIMAL_ATTRS], "n_outcomes")


def outcome_key_conflicts_from(clean: DataFrame) -> DataFrame:
    """(animal_id, ts) held by several rows: row count, distinct versions, first src_row."""
    version = F.struct(*[c for c in CLEAN_COLUMNS if c not in ("src_row", "animal_id", "ts")])
    agg = clean.groupBy("animal_id", "ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(version).alias("n_versions"),
        F.min("src_row").alias("first_src_row"),
    )
    return agg.where(F.col("n_rows") > 1)


def dim_animal_history_from(clean: DataFrame) -> DataFrame:
    return scd2_history(clean, "animal_id", "ts", "src_row", "is_fixed")


# -- checks of raw and cleaned rows ----------------------------------------------------------

def raw_rule_conditions(raw: DataFrame) -> dict:
    """Conditions of the row validation rules over raw outcome rows (built as SQL text)."""
    q = sqltext
    ts = q.outcome_time(q.name("datetime"))
    otype = q.missing_to_null(q.name("outcome_type"))
    sex = q.missing_to_null(q.name("sex_upon_outcome"))
    dob_text = q.missing_to_null(q.name("date_of_birth"))
    dob = q.us_date(dob_text)
    rules = {
        "bad_datetime": f"({ts}) IS NULL",
        "bad_outcome_type": f"({otype}) IS NOT NULL AND NOT (({otype}) IN {q.in_list(OUTCOME_LABELS)})",
        "bad_sex": f"({sex}) IS NOT NULL AND NOT (({sex}) IN {q.in_list(SEX_LABELS)})",
        "long_animal_id": f"coalesce(char_length({q.name('animal_id')}) > 7, false)",
        "bad_birth_date": f"({dob_text}) IS NOT NULL AND ({dob}) IS NULL",
        "birth_after_outcome": f"coalesce(({dob}) > to_date({ts}), false)",
    }
    return {name: F.expr(text) for name, text in rules.items()}


def outcome_row_validation_from(raw: DataFrame) -> DataFrame:
    """(src_row, reason) for every rule each raw row breaks."""
    return rule_violations(raw, "src_row", raw_rule_conditions(raw))


def check_code_lists_from(raw: DataFrame) -> DataFrame:
    return outside_code_list(raw, "outcome_type", OUTCOME_LABELS).unionByName(
        outside_code_list(raw, "sex_upon_outcome", SEX_LABELS)
    )


def repeated_export_lines_from(raw: DataFrame) -> DataFrame:
    """Groups of word-for-word copies among raw rows (record fields only, nulls equal)."""
    agg = raw.groupBy(*RECORD_FIELDS).agg(
        F.min("src_row").alias("first_src_row"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("export_file").alias("n_files"),
    )
    return agg.where(F.col("n_rows") > 1).select("first_src_row", "n_rows", "n_files")


# -- integrity checks of the star tables -----------------------------------------------------

def check_unique_key_from(tables: dict[str, DataFrame]) -> DataFrame:
    return unique_key_violations(tables["dim_animals"], ["animal_id"])


def check_foreign_key_from(clean: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Facts of the cleaned rows whose keys the given dimensions lack.

    The facts are numbered only if there are such keys.
    """
    references = {column: (dimensions[dim], key) for column, (dim, key) in STAR_REFERENCES.items()}
    unknown = staged(unknown_keys(fct_rows_from(clean), references), "check_foreign_key")
    return rows_with_keys(fct_outcomes_from(clean), "outcome_id", unknown)


def check_not_null_from(tables: dict[str, DataFrame]) -> DataFrame:
    return null_counts(tables, STAR_REQUIRED)


def check_max_length_from(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [over_width(tables[t], t, c, w) for (t, c), w in STAR_WIDTHS.items()]
    return reduce(DataFrame.unionByName, parts)


# -- entry points of (session, data folder) ---------------------------------------------------

def dim_animals_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per animal id with the attributes of its latest outcome."""
    return dim_animals_latest_from(clean_star_rows(spark, root))


def outcome_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Natural outcome keys held by more than one cleaned row."""
    return outcome_key_conflicts_from(clean_star_rows(spark, root))


def dim_animal_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of each animal's fixed status."""
    return dim_animal_history_from(clean_star_rows(spark, root))


def check_subtype_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Outcome subtypes seen with more than one outcome type."""
    return dependency_violations(clean_star_rows(spark, root), "outcome_subtype", "outcome_type_id")


def check_breed_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Breeds seen with more than one animal type."""
    return dependency_violations(clean_star_rows(spark, root), "breed", "animal_type")


def check_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Outcome-type and sex values outside their code lists."""
    return check_code_lists_from(read_outcome_rows(spark, root))


def repeated_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that occur more than once word for word."""
    return repeated_export_lines_from(read_outcome_rows(spark, root))


def outcome_row_validation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quarantine report: every rule each raw row breaks, written to a quarantine table.

    The report is written to ``target`` (a fresh folder under the shared checkpoint folder
    by default) and returned as read back from there.
    """
    target = target or f"{new_run_dir(spark, 'outcome_row_validation')}/quarantine"
    table_replace(outcome_row_validation_from(read_outcome_rows(spark, root)), target)
    return spark.read.parquet(target)


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Animal ids that break the star animal dimension's key."""
    return check_unique_key_from({"dim_animals": dim_animals_from(clean_star_rows(spark, root))})


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys without a row in their dimension."""
    clean = clean_star_rows(spark, root)
    return check_foreign_key_from(clean, star_tables(spark, clean, numbered=False))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the star model's required columns."""
    return check_not_null_from(star_tables(spark, clean_star_rows(spark, root), numbered=False))


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    """Star values longer than their declared width."""
    return check_max_length_from(star_tables(spark, clean_star_rows(spark, root), numbered=False))
