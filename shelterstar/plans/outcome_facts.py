"""One fact per outcome: repeated export lines vanish and corrections replace what they correct.

An outcome is an animal at a time.  Lines equal in all record fields are one version of it,
placed at the version's first line; the outcome shows its last version.  A late repeat of an
old line therefore never undoes a correction.

The stored fact is merged month by month.  A merge rewrites only the months that its files
touch, into partitions named by the merge, and then logs its files and months in one write.
That write is the commit point: readers follow the log, so a merge that died leaves nothing
visible and its files are merged again by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.codes import ADOPTION_ID, RECORD_FIELDS
from shelterstar.operators.keys import null_safe_join
from shelterstar.plans.star import clean_outcomes, quarantined_outcomes
from shelterstar.session import new_run_dir
from shelterstar.sources.tables import read_if_exists, read_outcome_rows

FACT_SCHEMA = T.StructType(
    [
        T.StructField("animal_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("src_row", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("sex", T.StringType()),
        T.StructField("is_fixed", T.BooleanType()),
        T.StructField("animal_type", T.StringType()),
        T.StructField("breed", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("outcome_type_id", T.IntegerType()),
        T.StructField("outcome_subtype", T.StringType()),
        T.StructField("n_versions", T.LongType()),
        T.StructField("n_lines", T.LongType()),
    ]
)
VERSION_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in RECORD_FIELDS],
        T.StructField("src_row", T.LongType()),
        T.StructField("n_lines", T.LongType()),
    ]
)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("merge_no", T.IntegerType()),
        T.StructField("merge", T.StringType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)
PARTITIONS = (T.StructField("merge", T.StringType()), T.StructField("month", T.StringType()))


def versions_from(rows: DataFrame) -> DataFrame:
    """Distinct records with their first src_row and their number of lines."""
    return rows.groupBy(*RECORD_FIELDS).agg(
        F.min("src_row").cast("bigint").alias("src_row"), F.count(F.lit(1)).alias("n_lines")
    )


def facts_from(versions: DataFrame) -> DataFrame:
    """One row per (animal_id, ts) of the good versions, taken whole from the last version."""
    clean = clean_outcomes(versions, keep=("n_lines",))
    taken = [c for c in FACT_SCHEMA.fieldNames() if c not in ("animal_id", "ts", "n_versions", "n_lines")]
    facts = clean.groupBy("animal_id", "ts").agg(
        F.max_by(F.struct(*taken), "src_row").alias("__v"),
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("raw_n_lines").alias("n_lines"),
    )
    return facts.select("animal_id", "ts", *[F.col(f"__v.{c}").alias(c) for c in taken], "n_versions", "n_lines")


def _current(spark: SparkSession, target: str, table: str, schema: T.StructType, log: DataFrame | None) -> DataFrame:
    """The rows of a stored table in the last logged merge of each month, month included.

    The list of months is as long as the calendar, and prunes the partitions read.
    """
    months = [] if log is None else (
        log.where("month IS NOT NULL").groupBy("month").agg(F.max_by("merge", "merge_no").alias("merge")).collect()
    )
    if not months:
        return spark.createDataFrame([], T.StructType([*schema.fields, PARTITIONS[1]]))
    stored = spark.read.schema(T.StructType([*schema.fields, *PARTITIONS])).parquet(f"{target}/{table}")
    current = F.concat_ws("/", "merge", "month").isin([f"{m.merge}/{m.month}" for m in months])
    return stored.where(current).drop("merge")


def _write(df: DataFrame, target: str, table: str, merge: str) -> None:
    """Append the rows of a merge, a month's rows together unless they are many."""
    (
        df.withColumn("merge", F.lit(merge)).hint("rebalance", "month")
        .write.mode("append").partitionBy("merge", "month").parquet(f"{target}/{table}")
    )


def merge_outcomes(spark: SparkSession, raw: DataFrame, target: str) -> bool:
    """Merge the export files of raw that are not yet in the fact under target; False if there are none.

    Bad rows go to ``target/quarantine`` with their src_row and reason.
    """
    log = read_if_exists(spark, f"{target}/merged_files", LOG_SCHEMA)
    merge = uuid.uuid4().hex
    files = raw.select("export_file").distinct()
    if log is not None:
        files = null_safe_join(files, log.where("month IS NULL").select("export_file"), ["export_file"], "left_anti")
    # the names are written first, so that rows and log speak of the same files
    files.write.parquet(f"{target}/new_files/{merge}")
    files = spark.read.schema("export_file string").parquet(f"{target}/new_files/{merge}")
    if files.isEmpty():
        return False
    rows = null_safe_join(raw, files, ["export_file"], "left_semi")
    quarantined_outcomes(rows).withColumn("merge", F.lit(merge)).write.mode("append").partitionBy("merge").parquet(
        f"{target}/quarantine"
    )
    good = clean_outcomes(versions_from(rows), keep=(*RECORD_FIELDS, "n_lines"))
    good = good.select(
        *[F.col(f"raw_{c}").alias(c) for c in RECORD_FIELDS], "src_row", F.col("raw_n_lines").alias("n_lines"),
        F.substring("date_id", 1, 6).alias("month"),
    )
    _write(good, target, "new_versions", merge)
    schema = T.StructType([*VERSION_SCHEMA.fields, *PARTITIONS])
    new = read_if_exists(spark, f"{target}/new_versions", schema).where(F.col("merge") == merge).drop("merge")
    months = new.select("month").distinct()
    before = _current(spark, target, "versions", VERSION_SCHEMA, log).join(F.broadcast(months), "month", "left_semi")
    merged = before.unionByName(new).groupBy("month", *RECORD_FIELDS).agg(
        F.min("src_row").alias("src_row"), F.sum("n_lines").alias("n_lines")
    )
    _write(merged, target, "versions", merge)
    written = read_if_exists(spark, f"{target}/versions", schema).where(F.col("merge") == merge)
    facts = facts_from(written).withColumn("month", F.expr("format_string('%04d%02d', year(ts), month(ts))"))
    _write(facts, target, "facts", merge)
    merge_no = 1 if log is None else log.agg(F.max("merge_no")).first()[0] + 1
    entries = files.unionByName(months, allowMissingColumns=True)
    entries.select(F.lit(merge_no).alias("merge_no"), F.lit(merge).alias("merge"), "export_file", "month").coalesce(1).write.mode(
        "append"
    ).parquet(f"{target}/merged_files")
    return True


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    """The fact as of the last finished merge (empty if there is none)."""
    log = read_if_exists(spark, f"{target}/merged_files", LOG_SCHEMA)
    return _current(spark, target, "facts", FACT_SCHEMA, log).select(*FACT_SCHEMA.fieldNames())


def time_to_adoption_from(facts: DataFrame) -> DataFrame:
    """Days from an animal's first outcome to its first adoption, summed up per animal type."""
    adopted = F.col("outcome_type_id") == ADOPTION_ID
    animals = facts.groupBy("animal_id").agg(
        F.min("ts").alias("first_ts"), F.min(F.when(adopted, F.struct("ts", "animal_type"))).alias("adoption")
    ).where("adoption IS NOT NULL")
    days = animals.select(
        F.col("adoption.animal_type").alias("animal_type"),
        (F.col("adoption.ts") == F.col("first_ts")).alias("at_once"),
        F.date_diff(F.to_date("adoption.ts"), F.to_date("first_ts")).alias("days"),
    )
    return days.groupBy("animal_type").agg(
        F.count(F.lit(1)).alias("animals"),
        F.count_if("at_once").alias("adopted_first"),
        F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"),
        F.max("days").alias("max_days"),
    )


# -- entry points of (session, data folder) ---------------------------------------------------

def outcome_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per outcome of the data folder, computed at once and not stored."""
    return facts_from(versions_from(read_outcome_rows(spark, root)))


def outcome_fact_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every export file of the data folder into the stored fact; return it."""
    target = target or new_run_dir(spark, "outcome_facts")
    merge_outcomes(spark, read_outcome_rows(spark, root), target)
    return read_facts(spark, target)


def adoption_time_to_outcome(spark: SparkSession, root: str) -> DataFrame:
    """How long animals took from their first outcome to an adoption, per animal type."""
    return time_to_adoption_from(outcome_facts(spark, root))
