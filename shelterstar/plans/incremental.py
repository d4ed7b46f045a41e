"""Incremental loads over weekly export files: appending to the star, and a merged
one-row-per-animal dimension.

A load takes every export file not yet loaded, in one pass over the input however many files
there are.  The tables are the same as after loading the files one at a time in name order:
fact ids follow (export_file, src_row), dimension rows are compared with everything loaded
before, and the merge keeps the latest row per animal.

Restarts: every load writes its rows into a partition named by its load id (replacing that
partition if a previous attempt died half way) and then records its files in a load log.
The log is the commit point: a restart skips logged files and redoes an unlogged load,
which overwrites its own partition, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.operators.keys import null_safe_join, number_rows
from shelterstar.plans.star import (
    DIM_ANIMALS_SCHEMA,
    DIM_DATES_SCHEMA,
    FCT_OUTCOMES_SCHEMA,
    SOURCE_BUCKET_WIDTH,
    clean_outcomes,
    dim_animals_from,
    dim_dates_from,
)
from shelterstar.plans.star_quality import ANIMAL_ATTRS
from shelterstar.session import new_run_dir
from shelterstar.sources.tables import read_if_exists, read_outcome_rows, table_replace

LOG_SCHEMA = T.StructType([T.StructField("export_file", T.StringType()), T.StructField("load_id", T.IntegerType())])
UPSERT_SCHEMA = T.StructType(
    [*DIM_ANIMALS_SCHEMA.fields, T.StructField("last_ts", T.TimestampNTZType()), T.StructField("last_src_row", T.LongType())]
)


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("load_id", T.IntegerType())])


def _write_partition(df: DataFrame, path: str, load_id: int) -> None:
    (
        df.withColumn("load_id", F.lit(load_id).cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(path)
    )


def _before(spark: SparkSession, path: str, schema: T.StructType, load_id: int) -> DataFrame:
    """Rows of loads before load_id (an empty typed frame when nothing is stored yet)."""
    stored = read_if_exists(spark, path, _with_load(schema))
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.where(F.col("load_id") < load_id).drop("load_id")


def _pending(spark: SparkSession, raw: DataFrame, log_path: str) -> tuple[int, DataFrame, DataFrame] | None:
    """(load id, names of the files not yet logged, their rows), or None when all are.

    The names are written before they are used, so that rows and log speak of the same files.
    """
    log = read_if_exists(spark, log_path, LOG_SCHEMA)
    names = raw.select("export_file").distinct()
    if log is not None:
        names = null_safe_join(names, log.select("export_file"), ["export_file"], "left_anti")
    table_replace(names, f"{log_path}_next")
    names = spark.read.schema("export_file string").parquet(f"{log_path}_next")
    if names.isEmpty():
        return None
    load_id = 1 if log is None else (log.agg(F.max("load_id")).first()[0] or 0) + 1
    return load_id, names, null_safe_join(raw, names, ["export_file"], "left_semi")


def _log(names: DataFrame, log_path: str, load_id: int) -> None:
    names.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(log_path)


# -- appending to the star -----------------------------------------------------------------------

def append_exports(spark: SparkSession, raw: DataFrame, target: str) -> bool:
    """Append the export files of raw not yet loaded to the star under target; False if there are none."""
    pending = _pending(spark, raw, f"{target}/loaded_files")
    if pending is None:
        return False
    load_id, names, rows = pending
    _append_rows(spark, rows, target, load_id)
    _log(names, f"{target}/loaded_files", load_id)
    return True


def _append_rows(spark: SparkSession, rows: DataFrame, target: str, load_id: int) -> None:
    clean = clean_outcomes(rows, keep=("export_file",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact_before = _before(spark, f"{target}/fct_outcomes", FCT_OUTCOMES_SCHEMA, load_id)
        start = fact_before.agg(F.max("outcome_id")).first()[0] or 0
        numbered = number_rows(clean, "src_row", "outcome_id", prefix_cols=["raw_export_file"], width=SOURCE_BUCKET_WIDTH)
        fact = numbered.withColumn("outcome_id", F.col("outcome_id") + F.lit(start)).select(
            *FCT_OUTCOMES_SCHEMA.fieldNames()
        )
        for name, new_rows, schema in (
            ("dim_animals", dim_animals_from(clean), DIM_ANIMALS_SCHEMA),
            ("dim_dates", dim_dates_from(clean), DIM_DATES_SCHEMA),
        ):
            existing = _before(spark, f"{target}/{name}", schema, load_id)
            added = null_safe_join(new_rows, existing, schema.fieldNames(), "left_anti")
            _write_partition(added, f"{target}/{name}", load_id)
        _write_partition(fact, f"{target}/fct_outcomes", load_id)
    finally:
        clean.unpersist()


def read_loaded(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A star table as of the last load (empty and typed when nothing was loaded)."""
    schema = {"fct_outcomes": FCT_OUTCOMES_SCHEMA, "dim_animals": DIM_ANIMALS_SCHEMA, "dim_dates": DIM_DATES_SCHEMA}[name]
    stored = read_if_exists(spark, f"{target}/{name}", _with_load(schema))
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.fieldNames())


# -- merging into one row per animal -------------------------------------------------------------

def upsert_exports(spark: SparkSession, raw: DataFrame, target: str) -> bool:
    """Merge the export files of raw not yet merged into the animal dimension under target; False if none.

    Each merge writes a new version of the dimension (copy on write) in its own partition;
    the current dimension is the partition of the last logged merge.
    """
    pending = _pending(spark, raw, f"{target}/merged_files")
    if pending is None:
        return False
    load_id, names, rows = pending
    merged = _merge(_current_dim(spark, target, load_id - 1), _latest_per_animal(clean_outcomes(rows)))
    _write_partition(merged, f"{target}/dim_animal", load_id)
    _log(names, f"{target}/merged_files", load_id)
    return True


def _latest_per_animal(clean: DataFrame) -> DataFrame:
    pick = F.max_by(F.struct(*ANIMAL_ATTRS, "ts", "src_row"), F.struct("ts", "src_row")).alias("__r")
    agg = clean.groupBy("animal_id").agg(pick)
    return agg.select(
        "animal_id", *[F.col(f"__r.{c}").alias(c) for c in ANIMAL_ATTRS],
        F.col("__r.ts").alias("last_ts"), F.col("__r.src_row").alias("last_src_row"),
    )


def _merge(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full outer merge by animal_id keeping the row with the later (ts, src_row)."""
    cols = [c for c in UPSERT_SCHEMA.fieldNames() if c != "animal_id"]
    a = current.select(F.col("animal_id").alias("__id"), F.struct(*cols).alias("__old"))
    b = incoming.select(F.col("animal_id").alias("__id2"), F.struct(*cols).alias("__new"))
    joined = a.join(b, a["__id"].eqNullSafe(b["__id2"]), "full_outer")
    newer = F.col("__old").isNull() | (
        F.col("__new").isNotNull()
        & (F.struct("__new.last_ts", "__new.last_src_row") > F.struct("__old.last_ts", "__old.last_src_row"))
    )
    chosen = F.when(newer, F.col("__new")).otherwise(F.col("__old"))
    return joined.select(
        F.when(F.col("__id2").isNotNull() | F.col("__id").isNull(), F.col("__id2")).otherwise(F.col("__id")).alias("animal_id"),
        *[chosen[c].alias(c) for c in cols],
    )


def _current_dim(spark: SparkSession, target: str, load_id: int) -> DataFrame:
    stored = read_if_exists(spark, f"{target}/dim_animal", _with_load(UPSERT_SCHEMA))
    if stored is None or load_id < 1:
        return spark.createDataFrame([], UPSERT_SCHEMA)
    return stored.where(F.col("load_id") == load_id).drop("load_id")


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    log = read_if_exists(spark, f"{target}/merged_files", LOG_SCHEMA)
    last = 0 if log is None else (log.agg(F.max("load_id")).first()[0] or 0)
    return _current_dim(spark, target, last).drop("last_src_row")


# -- entry points of (session, data folder) ---------------------------------------------------

def star_append_exports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every export file into the star incrementally; return the fact after the last load."""
    target = target or new_run_dir(spark, "star_append")
    append_exports(spark, read_outcome_rows(spark, root), target)
    return read_loaded(spark, target, "fct_outcomes")


def animal_dim_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every export file into the one-row-per-animal dimension; return it."""
    target = target or new_run_dir(spark, "animal_upsert")
    upsert_exports(spark, read_outcome_rows(spark, root), target)
    return read_merged(spark, target)
