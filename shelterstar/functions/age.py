"""Age expressions and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelterstar.codes import ADULT, KITTEN, KITTEN_BELOW_YEARS, SENIOR, SENIOR_ABOVE_YEARS


def years_at(day: Column, dob: Column) -> Column:
    """Whole 365-day periods from dob to day, truncated toward zero (negative when born later)."""
    return (F.datediff(day, dob) / F.lit(365)).cast("int")


def completed_years(dob: Column, as_of: Column) -> Column:
    """Completed calendar years from dob to as_of; a 29 February birthday completes on 1 March."""
    return F.timestamp_diff("YEAR", dob.cast("timestamp_ntz"), as_of.cast("timestamp_ntz"))


def age_band(years: Column, null_label: str | None) -> Column:
    """Kitten below one year, Senior above ten, else Adult; null_label when years is null."""
    band = (
        F.when(years < KITTEN_BELOW_YEARS, F.lit(KITTEN))
        .when(years > SENIOR_ABOVE_YEARS, F.lit(SENIOR))
        .otherwise(F.lit(ADULT))
    )
    return F.when(years.isNull(), F.lit(null_label)).otherwise(band)
