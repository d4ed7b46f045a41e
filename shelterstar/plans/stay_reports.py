"""Reports on stays that also count the animals still waiting: survival in the shelter, daily census.

A stay without an outcome ends, as far as anyone saw it, when the animal arrives again.  Without that
it is still open on the last day, the latest date of any arrival or outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterstar.plans.outcome_facts import outcome_facts
from shelterstar.plans.stays import INTAKES_SCHEMA, arrivals_from, followed_events_from
from shelterstar.sources.tables import read_declared, staged


def stay_spans_from(events: DataFrame) -> DataFrame:
    """Every stay as dates: site, animal_type, first_day, end_day (null if open), has_outcome and the last_day of all.

    events are those of followed_events_from, read twice, so they should be a stored table.
    """
    last_day = events.agg(F.max(F.to_date("ts"))).first()[0]
    return events.where("is_outcome = 0").select(
        "site",
        "animal_type",
        F.to_date("ts").alias("first_day"),
        F.to_date("following.ts").alias("end_day"),
        F.coalesce(F.col("following.is_outcome") == 1, F.lit(False)).alias("has_outcome"),
        F.lit(last_day).cast("date").alias("last_day"),
    )


def stay_survival_from(spans: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate per animal type: the share of stays that last longer than so many days.

    Stays are first counted by type and length; the windows run over these counts, a row a day at most.
    """
    days = F.date_diff(F.coalesce("end_day", "last_day"), "first_day").alias("days")
    counts = spans.groupBy("animal_type", days).agg(F.count(F.lit(1)).alias("stays"), F.count_if("has_outcome").alias("ended"))
    at_least = Window.partitionBy("animal_type").orderBy(F.desc("days"))
    so_far = Window.partitionBy("animal_type").orderBy("days")
    counts = counts.withColumn("at_risk", F.sum("stays").over(at_least))
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far)
    return counts.withColumn("share_staying", share).where("ended > 0").select("animal_type", "days", "at_risk", "ended", "share_staying")


def occupancy_from(spans: DataFrame) -> DataFrame:
    """Arrivals, departures and animals present per site and calendar day, from the site's first arrival on.

    Stays count +1 on their first day and -1 on their last; the days between are never written out.
    Days without events come in as zeros, and the running sum goes over one row per site and day.
    """
    one, none = F.lit(1), F.lit(0)
    comes = F.struct(F.col("first_day").alias("day"), one.alias("arrivals"), none.alias("departures"))
    goes = F.struct(F.col("end_day").alias("day"), none.alias("arrivals"), one.alias("departures"))
    events = spans.select("site", F.inline(F.array(comes, goes))).where("day is not null")
    calendar = spans.groupBy("site").agg(F.explode(F.sequence(F.min("first_day"), F.max("last_day"))).alias("day"))
    daily = events.union(calendar.select("site", "day", none, none)).groupBy("site", "day")
    daily = daily.agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
    present = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy("site").orderBy("day"))
    return daily.select("site", "day", "arrivals", "departures", present.alias("present"))


# -- entry points of (session, data folder) ---------------------------------------------------

def _spans(spark: SparkSession, root: str) -> DataFrame:
    events = followed_events_from(arrivals_from(read_declared(spark, root, "intakes", INTAKES_SCHEMA)), outcome_facts(spark, root))
    return stay_spans_from(staged(events.select("ts", "is_outcome", "site", "animal_type", "following"), "stay_events"))


def stay_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of animals still in the shelter after each number of days, per animal type."""
    return stay_survival_from(_spans(spark, root))


def shelter_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Animals that came, left and were present at each site on every day."""
    return occupancy_from(_spans(spark, root))
