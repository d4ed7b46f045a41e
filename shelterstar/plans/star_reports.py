"""Reports over the cleaned star rows.

Every report reads the cleaned good rows (``clean_star_rows``) and counts rows: the facts
carry no numeric measure.  All of them aggregate with partial (map-side) aggregation before
any shuffle, so a hot key such as the placeholder wildlife id is combined locally first.
Windows only ever run over already-aggregated tables whose size is bounded by the calendar
(days, months) or by the handful of age bands, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterstar.codes import ADOPTION_ID
from shelterstar.functions import age_band, weekday_name, years_at
from shelterstar.plans.star import clean_outcomes, clean_star_rows
from shelterstar.sources.tables import read_outcome_rows


def band_at_outcome() -> Column:
    """Age band at the outcome date; a missing birth date counts as Adult."""
    return age_band(F.when(F.col("dob").isNotNull(), years_at(F.to_date("ts"), F.col("dob"))), "Adult")


def _is_adoption() -> Column:
    return F.col("outcome_type_id") == F.lit(ADOPTION_ID)


def _rate(adopted: str, ttl: str) -> Column:
    return (F.col(adopted).cast("double") / F.col(ttl)).alias("pct_adopted")


# -- distinct and repeat animals ------------------------------------------------------------

def animals_by_type_from(clean: DataFrame) -> DataFrame:
    return clean.groupBy("animal_type").agg(F.count_distinct("animal_id").alias("n_animals"))


def approx_animals_by_type_from(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct animals per type (fixed memory per group)."""
    return clean.groupBy("animal_type").agg(
        F.approx_count_distinct("animal_id", rsd).cast("bigint").alias("n_animals")
    )


def repeat_animals_from(clean: DataFrame) -> DataFrame:
    return clean.groupBy("animal_id").agg(F.count(F.lit(1)).alias("ct")).where(F.col("ct") > 1)


def repeat_animal_count_from(clean: DataFrame) -> DataFrame:
    return repeat_animals_from(clean).agg(F.count(F.lit(1)).alias("n_animals"))


def repeat_animals_by_type_from(clean: DataFrame) -> DataFrame:
    repeats = repeat_animals_from(clean).select("animal_id")
    typed = clean.select("animal_id", "animal_type").distinct()
    return (
        typed.join(repeats, typed["animal_id"].eqNullSafe(repeats["animal_id"]), "left_semi")
        .groupBy("animal_type")
        .agg(F.count_distinct("animal_id").alias("n_animals"))
    )


# -- time --------------------------------------------------------------------------------------

def top_months_from(clean: DataFrame, k: int = 5) -> DataFrame:
    counts = clean.groupBy(F.month("ts").cast("smallint").alias("month")).agg(
        F.count(F.lit(1)).alias("ct")
    )
    return counts.orderBy(F.desc("ct"), F.asc("month")).limit(k)


def cumulative_outcomes_from(clean: DataFrame) -> DataFrame:
    """Running total by date: count per date first, then a window over the (small) date table."""
    per_day = clean.groupBy(F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("date", F.sum("n").over(w).cast("bigint").alias("cumulative_total")).orderBy(
        "date"
    )


def outcomes_by_weekday_from(clean: DataFrame) -> DataFrame:
    return clean.groupBy(weekday_name(F.col("ts")).alias("weekday")).agg(F.count(F.lit(1)).alias("ct"))


def outcomes_by_month_and_type_from(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        F.year("ts").cast("smallint").alias("year"),
        F.month("ts").cast("smallint").alias("month"),
        "outcome_type_id",
    ).agg(F.count(F.lit(1)).alias("ct"))


def adoption_rate_by_month_from(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy(
        F.year("ts").cast("smallint").alias("year"), F.month("ts").cast("smallint").alias("month")
    ).agg(F.count(F.lit(1)).alias("ttl"), F.count_if(_is_adoption()).alias("adopted"))
    return counts.select("year", "month", "ttl", "adopted", _rate("adopted", "ttl"))


# -- age bands ---------------------------------------------------------------------------------

def adoptions_by_age_from(clean: DataFrame) -> DataFrame:
    adopted = clean.where(_is_adoption())
    return adopted.groupBy(band_at_outcome().alias("age")).agg(
        F.count(F.lit(1)).alias("ct_adopted")
    )


def adoption_rate_by_age_from(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy(band_at_outcome().alias("age")).agg(
        F.count(F.lit(1)).alias("ttl"), F.count_if(_is_adoption()).alias("adopted")
    )
    return counts.where(F.col("adopted") > 0).select("age", "ttl", "adopted", _rate("adopted", "ttl"))


def adoption_share_by_age_from(clean: DataFrame) -> DataFrame:
    per_band = adoptions_by_age_from(clean).withColumnRenamed("ct_adopted", "age_ct")
    w = Window.partitionBy()  # at most three band rows
    return per_band.select(
        "age",
        "age_ct",
        F.sum("age_ct").over(w).cast("bigint").alias("ttl"),
        (F.col("age_ct") / F.sum("age_ct").over(w)).alias("age_pct"),
    )


def adoption_rate_by_type_and_age_from(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("animal_type", band_at_outcome().alias("age")).agg(
        F.count(F.lit(1)).alias("ttl"), F.count_if(_is_adoption()).alias("adopted")
    )
    return counts.select("animal_type", "age", "ttl", "adopted", _rate("adopted", "ttl"))


def outcome_type_shares_from(clean: DataFrame, labels: DataFrame) -> DataFrame:
    counts = clean.groupBy("outcome_type_id").agg(F.count(F.lit(1)).alias("ct"))
    w = Window.partitionBy()  # at most eleven outcome-type rows
    shares = counts.withColumn("share", F.col("ct") / F.sum("ct").over(w))
    return shares.join(F.broadcast(labels), "outcome_type_id", "left").select(
        "outcome_type_id", "outcome_type", "ct", "share"
    )


# -- entry points of (session, data folder) ---------------------------------------------------

def animals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct animals with at least one outcome, per animal type."""
    return animals_by_type_from(clean_star_rows(spark, root))


def approx_animals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct animals per type, within about 1% relative error."""
    return approx_animals_by_type_from(clean_star_rows(spark, root))


def repeat_animals(spark: SparkSession, root: str) -> DataFrame:
    """Animals with more than one outcome and their outcome counts."""
    return repeat_animals_from(clean_star_rows(spark, root))


def repeat_animal_count(spark: SparkSession, root: str) -> DataFrame:
    """How many animals have more than one outcome (one row, 0 on empty input)."""
    return repeat_animal_count_from(clean_star_rows(spark, root))


def repeat_animals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Repeat animals per animal type their rows carry."""
    return repeat_animals_by_type_from(clean_star_rows(spark, root))


def top_months(spark: SparkSession, root: str) -> DataFrame:
    """Five busiest month numbers, all years pooled; ties go to the lower month."""
    return top_months_from(clean_star_rows(spark, root))


def cumulative_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Running total of outcomes by date, in date order."""
    return cumulative_outcomes_from(clean_star_rows(spark, root))


def outcomes_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes per day of the week."""
    return outcomes_by_weekday_from(clean_star_rows(spark, root))


def outcomes_by_month_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes per (year, month, outcome type)."""
    return outcomes_by_month_and_type_from(clean_star_rows(spark, root))


def adoption_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of outcomes that are adoptions."""
    return adoption_rate_by_month_from(clean_star_rows(spark, root))


def adoptions_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Adoption events per age band at the outcome date."""
    return adoptions_by_age_from(clean_star_rows(spark, root))


def adoption_rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Share of each band's outcomes that are adoptions; bands without adoptions are left out."""
    return adoption_rate_by_age_from(clean_star_rows(spark, root))


def cat_adoption_rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Adoption rate per age band for cats only.

    The type filter is applied to the raw rows ('Cat' is not a missing-value token, so this
    is the same rows), which lets it reach the Parquet scan.
    """
    raw = read_outcome_rows(spark, root).where(F.col("animal_type") == F.lit("Cat"))
    return adoption_rate_by_age_from(clean_outcomes(raw))


def adoption_share_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Each band's share of all adoptions."""
    return adoption_share_by_age_from(clean_star_rows(spark, root))


def adoption_rate_by_type_and_age(spark: SparkSession, root: str) -> DataFrame:
    """Adoption rate per (animal type, age band), bands without adoptions included."""
    return adoption_rate_by_type_and_age_from(clean_star_rows(spark, root))


def outcome_type_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each outcome type's count and share of all outcomes."""
    from shelterstar.plans.star import dim_outcome_types

    return outcome_type_shares_from(clean_star_rows(spark, root), dim_outcome_types(spark))

