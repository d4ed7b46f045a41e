"""Stays in the shelter: arrivals matched with the outcomes that ended them, and adopted animals
that came back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.codes import ADOPTION_ID
from shelterstar.functions import missing_to_null, sqltext
from shelterstar.operators.timeline import next_value
from shelterstar.plans.outcome_facts import outcome_facts
from shelterstar.session import new_run_dir
from shelterstar.sources.tables import read_declared, table_replace

INTAKES_SCHEMA = T.StructType(
    [
        T.StructField("intake_id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in ("site", "animal_id", "intake_datetime", "intake_type", "animal_type")],
    ]
)
_TS = sqltext.outcome_time("intake_datetime")


_ABOUT = ("site", "intake_type", "animal_type")


def timed_intakes_from(intakes: DataFrame) -> DataFrame:
    """Intakes with a real time (intake_ts), missing-value tokens as null."""
    timed = intakes.withColumn("intake_ts", F.expr(_TS)).where("intake_ts IS NOT NULL")
    return timed.select("intake_id", "animal_id", "intake_ts", *[missing_to_null(F.col(c)).alias(c) for c in _ABOUT])


def first_intakes_from(timed: DataFrame) -> DataFrame:
    """One row per (animal_id, intake_ts), described by its first record."""
    first = F.min_by(F.struct(*_ABOUT), "intake_id").alias("__a")
    return timed.groupBy("animal_id", "intake_ts").agg(first).select("animal_id", "intake_ts", "__a.*")


def arrivals_from(intakes: DataFrame) -> DataFrame:
    """One row per (animal_id, intake_ts) with a real time, described by its first record."""
    return first_intakes_from(timed_intakes_from(intakes))


def intake_quarantine_from(intakes: DataFrame) -> DataFrame:
    """Intakes whose time text is not a real time."""
    return intakes.where(F.expr(f"({_TS}) IS NULL")).select("intake_id", F.lit("bad_datetime").alias("reason"))


def _timeline(arrivals: DataFrame, facts: DataFrame) -> DataFrame:
    """Arrivals and outcomes as events; at equal times the arrival comes first."""
    ins = arrivals.select("animal_id", F.col("intake_ts").alias("ts"), F.lit(0).alias("is_outcome"), "site", "intake_type", "animal_type")
    outs = facts.select("animal_id", "ts", F.lit(1).alias("is_outcome"), "outcome_type_id")
    return ins.unionByName(outs, allowMissingColumns=True)


def followed_events_from(arrivals: DataFrame, facts: DataFrame) -> DataFrame:
    """Every arrival and outcome with the event that comes next for its animal (following, or null)."""
    event = F.struct("ts", "is_outcome", "outcome_type_id")
    return next_value(_timeline(arrivals, facts), "animal_id", "ts", "is_outcome", event, "following")


def stays_from(arrivals: DataFrame, facts: DataFrame) -> DataFrame:
    """Each arrival with the outcome that follows it, unless another arrival comes before."""
    stays = followed_events_from(arrivals, facts).where("is_outcome = 0")
    ended = F.col("following.is_outcome") == 1
    outcome_ts = F.when(ended, F.col("following.ts"))
    return stays.select(
        "animal_id",
        F.col("ts").alias("intake_ts"),
        "site",
        "intake_type",
        "animal_type",
        outcome_ts.alias("outcome_ts"),
        F.when(ended, F.col("following.outcome_type_id")).alias("outcome_type_id"),
        F.date_diff(F.to_date(outcome_ts), F.to_date("ts")).alias("days"),
    )


def returns_from(arrivals: DataFrame, facts: DataFrame) -> DataFrame:
    """Adoptions counted by their month and the month of the animal's next arrival, if any."""
    arrival = F.when(F.col("is_outcome") == 0, F.col("ts"))
    events = next_value(_timeline(arrivals, facts), "animal_id", "ts", "is_outcome", arrival, "returned_ts")
    adoptions = events.where((F.col("is_outcome") == 1) & (F.col("outcome_type_id") == ADOPTION_ID))
    return adoptions.groupBy(
        F.trunc(F.to_date("ts"), "month").alias("adopted_month"), F.trunc(F.to_date("returned_ts"), "month").alias("returned_month")
    ).agg(F.count(F.lit(1)).alias("adoptions"))


# -- entry points of (session, data folder) ---------------------------------------------------

def animal_stays(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every stay of the data folder; intakes with a bad time go to a quarantine under target."""
    target = target or new_run_dir(spark, "stays")
    intakes = read_declared(spark, root, "intakes", INTAKES_SCHEMA)
    table_replace(intake_quarantine_from(intakes), f"{target}/quarantine")
    return stays_from(arrivals_from(intakes), outcome_facts(spark, root))


def adoption_returns(spark: SparkSession, root: str) -> DataFrame:
    """Adopted animals that came back to a shelter, by month."""
    intakes = read_declared(spark, root, "intakes", INTAKES_SCHEMA)
    return returns_from(arrivals_from(intakes), outcome_facts(spark, root))
