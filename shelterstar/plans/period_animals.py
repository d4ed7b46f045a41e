"""How many different animals had outcomes in any range of months, from stored monthly summaries.

A month's summary is a HyperLogLog sketch of its animal ids.  Sketches of several months merge into one that
counts an animal of all of them once, so a period never needs the outcomes again.  New export files are
sketched by themselves and merged into the stored summaries, 16 KB a month at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterstar.operators.keys import null_safe_join
from shelterstar.plans.star import clean_outcomes
from shelterstar.session import new_run_dir
from shelterstar.sources.tables import read_if_exists, read_outcome_rows

#: The sketches have 2 to this power of cells: a standard error of 0.8 percent.
CELLS_LOG2 = 14
SUMMARY_SCHEMA = "month date, sketch binary, load string"
LOG_SCHEMA = "load_no int, load string, export_file string"


def monthly_sketches_from(clean: DataFrame) -> DataFrame:
    """Rows (month, sketch) of cleaned outcomes."""
    month = F.trunc(F.to_date("ts"), "month").alias("month")
    return clean.groupBy(month).agg(F.hll_sketch_agg("animal_id", CELLS_LOG2).alias("sketch"))


def read_summaries(spark: SparkSession, target: str) -> DataFrame:
    """The stored summaries (month, sketch) as of the last finished load."""
    log = read_if_exists(spark, f"{target}/loads", spark.createDataFrame([], LOG_SCHEMA).schema)
    last = log.agg(F.max_by("load", "load_no")).first()[0] if log is not None else None
    if last is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA).drop("load")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{target}/summaries").where(F.col("load") == last).drop("load")


def add_exports(spark: SparkSession, raw: DataFrame, target: str) -> bool:
    """Add the export files of raw that are not yet in the summaries under target; False if there are none.

    A load writes all summaries anew beside the old ones and then logs itself and its files in one
    write.  One that died before that leaves nothing visible, and its files are added by the next.
    """
    log = read_if_exists(spark, f"{target}/loads", spark.createDataFrame([], LOG_SCHEMA).schema)
    load = uuid.uuid4().hex
    files = raw.select("export_file").distinct()
    if log is not None:
        files = null_safe_join(files, log.select("export_file"), ["export_file"], "left_anti")
    # the names are written first, so that sketches and log speak of the same files
    files.write.parquet(f"{target}/new_files/{load}")
    files = spark.read.schema("export_file string").parquet(f"{target}/new_files/{load}")
    if files.isEmpty():
        return False
    new = monthly_sketches_from(clean_outcomes(null_safe_join(raw, files, ["export_file"], "left_semi")))
    merged = read_summaries(spark, target).unionByName(new).groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))
    merged.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").partitionBy("load").parquet(f"{target}/summaries")
    _finish(files.select(F.lit(1 if log is None else log.agg(F.max("load_no")).first()[0] + 1).alias("load_no"), F.lit(load).alias("load"), "export_file"), target)
    return True


def _finish(entries: DataFrame, target: str) -> None:
    """Log a load: from now on its summaries are the ones that count."""
    entries.coalesce(1).write.mode("append").parquet(f"{target}/loads")


def animals_by_period_from(summaries: DataFrame) -> DataFrame:
    """Different animals from each month to every later one and itself.

    For each first month the sketches are merged month after month, so each period costs one merge.
    The list of months is as long as the calendar.
    """
    months = F.array(*(F.lit(r.month) for r in summaries.select("month").collect())).cast("array<date>")
    starts = F.filter(months, lambda m: m <= F.col("month"))
    periods = summaries.select(F.explode(starts).alias("from_month"), F.col("month").alias("to_month"), "sketch")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("n_animals"))


# -- entry points of (session, data folder) ---------------------------------------------------

def distinct_animals_any_period(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bring the summaries under target up to date; return the different animals of every range of months."""
    target = target or new_run_dir(spark, "period_animals")
    add_exports(spark, read_outcome_rows(spark, root), target)
    return animals_by_period_from(read_summaries(spark, target))
