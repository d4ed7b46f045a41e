"""Reports on how outcome rows arrive in the weekly exports.

Rows reach the exports late: most in the week after the outcome, some weeks or a year
later.  ``export_arrival_lag`` shows how many rows arrive how many whole weeks after their
outcome, with the running share of rows that have arrived by then -- the evidence for the
delay of a streaming watermark.  ``outcomes_by_site_and_week`` counts outcomes per site
(from the export file name) and outcome week, with the rows that missed the next week's
export (the regular one) and arrived later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterstar.plans.star import clean_outcomes
from shelterstar.sources.tables import read_outcome_rows
from shelterstar.streaming.weekly_counts import export_date


def _with_export(raw: DataFrame) -> DataFrame:
    clean = clean_outcomes(raw, keep=("export_file",))
    return clean.select(
        "ts",
        export_date(F.col("raw_export_file")).alias("export_date"),
        F.regexp_extract(F.col("raw_export_file"), r"^(site\d+)_", 1).alias("site"),
    )


def export_arrival_lag_from(raw: DataFrame) -> DataFrame:
    """Rows per whole weeks between outcome date and export date, with the running share."""
    rows = _with_export(raw)
    lag = F.floor(F.datediff("export_date", F.to_date("ts")) / F.lit(7)).cast("int")
    counts = rows.groupBy(lag.alias("lag_weeks")).agg(F.count(F.lit(1)).alias("n_rows"))
    upto = Window.orderBy("lag_weeks").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per lag
    return counts.select(
        "lag_weeks",
        "n_rows",
        (F.sum("n_rows").over(upto) / F.sum("n_rows").over(Window.partitionBy())).alias("share_arrived"),
    ).orderBy("lag_weeks")


def outcomes_by_site_and_week_from(raw: DataFrame) -> DataFrame:
    """Outcomes per (site, outcome week), and how many arrived after the next week's export."""
    rows = _with_export(raw).withColumn("week_start", F.to_date(F.date_trunc("week", "ts")))
    late = F.col("export_date") > F.date_add(F.col("week_start"), 13)
    return rows.groupBy("site", "week_start").agg(
        F.count(F.lit(1)).alias("ct"), F.count_if(late).alias("arrived_later")
    )


def export_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How many weeks after their outcome good rows reach an export."""
    return export_arrival_lag_from(read_outcome_rows(spark, root))


def outcomes_by_site_and_week(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per site and week, with rows that came in a later export."""
    return outcomes_by_site_and_week_from(read_outcome_rows(spark, root))
