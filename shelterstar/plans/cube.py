"""Outcome counts for every combination of site, animal type, outcome type and year, totals included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.plans.star import clean_outcomes
from shelterstar.sources.tables import read_outcome_rows

DIMENSIONS = ("site", "animal_type", "outcome_type_id", "year")


def outcome_cube_from(raw: DataFrame) -> DataFrame:
    """Good rows counted by each of the 16 subsets of DIMENSIONS.

    totalled has a bit for each dimension, site's the highest, that is 1 where the row sums over all
    its values; a null dimension whose bit is 0 is a missing value.  Rows are counted at the finest
    level first, so only these counts are multiplied by the 16 subsets.  No rows give no rows.
    """
    site = F.regexp_extract("raw_export_file", r"^(site\d+)_", 1).alias("site")
    year = F.year("ts").cast("smallint").alias("year")
    finest = clean_outcomes(raw, keep=("export_file",)).groupBy(site, "animal_type", "outcome_type_id", year)
    counts = finest.agg(F.count(F.lit(1)).alias("n"))
    return counts.cube(*DIMENSIONS).agg(F.grouping_id().alias("totalled"), F.sum("n").alias("ct"))


def outcome_cube(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts at every level of detail, from one site's year down to the grand total."""
    return outcome_cube_from(read_outcome_rows(spark, root))
