"""The snapshot star: a daily full refresh from the JSON feed.

Each run date's landed snapshot is cleaned (month and year from the month field, names
filled, sex split into reproductive status and gender, dates typed) and cut into three
dimensions with dense keys by first appearance in record order, plus a fact that looks the
keys up with null matching null.  Keys restart for each snapshot date.

Record order is (feed, page_offset, position).  Numbering uses the page as its bucket: a
page holds at most one page size of records, so no numbering task ever holds more than a
page, and the table of pages is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.functions import word
from shelterstar.operators.keys import first_seen_keys, null_safe_join, number_rows
from shelterstar.session import new_run_dir
from shelterstar.sources.feed import (
    FEED_FIELDS,
    judged_pages,
    land_feed,
    latest_runs,
    page_requests,
    read_snapshot,
    run_audit,
    served_records,
    snapshot_rows,
)
from shelterstar.sources.paged_feed import Request, fetch_run
from shelterstar.sources.tables import FEED_PAGES_SCHEMA, read_feed_pages, staged, table_replace
from shelterstar.sources.targets import JdbcTarget, ParquetTarget

RECORD_KEY = ("snapshot_date", "feed", "page_offset", "position")
ANIMAL_VERSION_COLS = (
    "animal_id",
    "name",
    "date_of_birth",
    "reprod",
    "gender",
    "animal_type",
    "breed",
    "color",
    "datetime",
)
PUBLISHED = {
    "animaldimension": "dim_animal_versions",
    "datedimension": "dim_months",
    "outcomedimension": "dim_observed_outcomes",
    "outcomesfact": "fct_keyed",
}
REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def clean_snapshot_from(snapshot: DataFrame) -> DataFrame:
    """Cleaned snapshot records, one per landed record, same key."""
    month_start = F.col("monthyear").try_cast("timestamp_ntz")
    return snapshot.select(
        *RECORD_KEY,
        "animal_id",
        F.coalesce(F.col("name"), F.lit("Name_less")).alias("name"),
        F.col("datetime").try_cast("timestamp_ntz").alias("datetime"),
        F.to_date(F.col("date_of_birth").try_cast("timestamp_ntz")).alias("date_of_birth"),
        "outcome_type",
        "animal_type",
        "breed",
        "color",
        F.month(month_start).cast("smallint").alias("month_recorded"),
        F.year(month_start).cast("smallint").alias("year_recorded"),
        word(F.col("sex_upon_outcome"), 0).alias("reprod"),
        word(F.col("sex_upon_outcome"), 1).alias("gender"),
    )


_ORDER = ("feed", "page_offset", "position")


def dim_animal_versions_from(clean: DataFrame) -> DataFrame:
    keyed = first_seen_keys(
        clean, ANIMAL_VERSION_COLS, _ORDER, "animal_key", partition_cols=["snapshot_date"], bucket_col="page_offset",
    )
    return keyed.select("snapshot_date", "animal_key", *ANIMAL_VERSION_COLS)


def dim_months_from(clean: DataFrame) -> DataFrame:
    keyed = first_seen_keys(
        clean, ["year_recorded", "month_recorded"], _ORDER, "date_key", partition_cols=["snapshot_date"], bucket_col="page_offset",
    )
    return keyed.select("snapshot_date", "date_key", "year_recorded", "month_recorded")


def dim_observed_outcomes_from(clean: DataFrame) -> DataFrame:
    keyed = first_seen_keys(
        clean, ["outcome_type"], _ORDER, "outcome_type_key", partition_cols=["snapshot_date"], bucket_col="page_offset",
    )
    return keyed.select("snapshot_date", "outcome_type_key", "outcome_type")


def fct_keyed_from(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each record with its three dimension keys (null-safe lookups on all columns).

    Records are numbered last, when their keys stand for their values and little is left to shuffle.
    """
    facts = null_safe_join(clean, dims["dim_months"], ["snapshot_date", "year_recorded", "month_recorded"])
    facts = null_safe_join(facts, dims["dim_observed_outcomes"], ["snapshot_date", "outcome_type"])
    facts = null_safe_join(facts, dims["dim_animal_versions"], ["snapshot_date", *ANIMAL_VERSION_COLS])
    facts = number_rows(
        facts.select(*RECORD_KEY, "animal_key", "date_key", "outcome_type_key"), "position", "outcome_id",
        partition_cols=["snapshot_date"], prefix_cols=["feed"], bucket_col="page_offset", sizes_from=clean,
    )
    return facts.select("snapshot_date", "outcome_id", "animal_key", "date_key", "outcome_type_key")


def snapshot_dimensions_from(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_animal_versions": dim_animal_versions_from(clean),
        "dim_months": dim_months_from(clean),
        "dim_observed_outcomes": dim_observed_outcomes_from(clean),
    }


def snapshot_changes_from(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Records whose number of copies differs from the feed's snapshot before.

    landed names every (feed, snapshot_date) that landed, empty snapshots included.  A record's
    copies count as added on their own date and as removed on the feed's next one, so equal
    numbers cancel out and no snapshot is joined with another.
    """
    following = F.lead("snapshot_date").over(Window.partitionBy("feed").orderBy("snapshot_date"))
    dates = landed.select("feed", "snapshot_date", following.alias("__next"))
    copies = rows.groupBy("feed", "snapshot_date", *FEED_FIELDS).agg(F.count(F.lit(1)).alias("__n"))
    change = F.inline(
        F.array(
            F.struct(F.col("snapshot_date").alias("__date"), F.col("__n").alias("__change")),
            F.struct(F.col("__next").alias("__date"), (-F.col("__n")).alias("__change")),
        )
    )
    steps = copies.join(dates, ["feed", "snapshot_date"]).select("feed", *FEED_FIELDS, change).where("__date IS NOT NULL")
    changes = steps.groupBy(F.col("__date").alias("snapshot_date"), "feed", *FEED_FIELDS).agg(
        F.sum("__change").alias("copies_change")
    )
    return changes.where("copies_change <> 0")


def _landed_rows(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = snapshot_rows(read_feed_pages(spark, root))
    return rows


_DIM_KEYS = {"dim_animal_versions": "animal_key", "dim_months": "date_key", "dim_observed_outcomes": "outcome_type_key"}


def _star_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """Dimension keys repeated within a date, and fact keys null or missing from a dimension, with their numbers.

    The fact is read in one pass, joined to the counted keys of all three dimensions.
    """
    flagged = tables["fct_keyed"]
    parts = []
    for dim, key in _DIM_KEYS.items():
        held = tables[dim].groupBy("snapshot_date", key).agg(F.count(F.lit(1)).alias(f"__{key}_rows"))
        repeated = held.agg(F.count_if(F.col(f"__{key}_rows") > 1).alias("n"))
        parts.append(repeated.select(F.lit(f"{dim}.{key} repeated").alias("problem"), "n"))
        flagged = flagged.join(held, ["snapshot_date", key], "left")
    missing = flagged.agg(*[F.count_if(F.col(f"__{k}_rows").isNull()).alias(k) for k in _DIM_KEYS.values()])
    problems = [F.struct(F.lit(f"fct_keyed.{k} null or missing from its dimension").alias("problem"), F.col(k).alias("n")) for k in _DIM_KEYS.values()]
    parts.append(missing.select(F.inline(F.array(*problems))))
    return reduce(DataFrame.unionByName, parts).where(F.col("n") > 0)


def _check_star(tables: dict[str, DataFrame]) -> list[str]:
    """The problems found, in one Spark job."""
    return [r["problem"] for r in _star_problems(tables).collect()]


def refresh_snapshot_star(
    spark: SparkSession, pages: DataFrame, run_dates: date | Sequence[date], base: str, target: ParquetTarget | JdbcTarget | None = None
) -> list[tuple]:
    """Daily full refresh for one run date, or for several that are to be caught up with.

    Lands the dates' feeds under ``base/snapshot`` (replacing these dates), reads back only them,
    stages the four tables under ``base/staging``, checks them and replaces the published tables in
    target, a folder or a database (``base/published`` unless given), dimensions before the fact.
    Several dates are worked on together and leave what one run after the other would: the tables of
    the latest.  Returns (run_date, table, rows) per table of every date.  A date on which the run of any
    feed failed, or none took place, gives nothing and publishes nothing; one whose feeds are all
    complete but without records publishes empty tables.
    """
    target = target or ParquetTarget(f"{base}/published")
    wanted = [run_dates] if isinstance(run_dates, date) else list(run_dates)
    landed = land_feed(pages.where(F.col("run_date").isin(wanted)), f"{base}/snapshot", f"{base}/failed_runs")
    dates = sorted(d for d, complete in landed.items() if complete)
    if not dates:
        return []

    def stage(df: DataFrame, name: str) -> DataFrame:
        table_replace(df, f"{base}/staging/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/staging/{name}")

    clean = stage(clean_snapshot_from(read_snapshot(spark, f"{base}/snapshot").where(F.col("snapshot_date").isin(dates))), "clean_rows")
    tables = {name: stage(df, name) for name, df in snapshot_dimensions_from(clean).items()}
    tables["fct_keyed"] = stage(fct_keyed_from(clean, tables), "fct_keyed")
    problems = _check_star(tables)
    if problems:
        raise ValueError(f"snapshot star for {dates} failed its checks: {problems}")
    for published, name in PUBLISHED.items():
        target.replace(tables[name].where(F.col("snapshot_date") == F.lit(dates[-1])), published)
    counts = [tables[name].groupBy("snapshot_date").count().select("snapshot_date", F.lit(published).alias("t"), "count") for published, name in PUBLISHED.items()]
    rows = {(r[0], r[1]): r[2] for r in reduce(DataFrame.unionByName, counts).collect()}
    return [(d, published, rows.get((d, published), 0)) for d in dates for published in PUBLISHED]


def refresh_from_live_feed(
    spark: SparkSession, request: Request, feeds: Sequence[str], run_date, base: str,
    target: ParquetTarget | JdbcTarget | None = None, **paging,
) -> list[tuple]:
    """The daily refresh from feeds that are requested now, page by page, as the run of run_date.

    The responses are stored under ``base/responses`` first, so everything after works on one
    answer per page.  See ``fetch_run`` for request and the paging options.
    """
    responses = f"{base}/responses/{run_date}"
    table_replace(fetch_run(spark, request, feeds, run_date, **paging), responses)
    return refresh_snapshot_star(spark, spark.read.schema(FEED_PAGES_SCHEMA).parquet(responses), run_date, base, target)


def read_snapshot_star(spark: SparkSession, target: ParquetTarget | JdbcTarget) -> DataFrame:
    """The published facts with the values that their keys stand for, one row per record."""
    fact = target.read(spark, "outcomesfact")
    for dimension, key in (("animaldimension", "animal_key"), ("datedimension", "date_key"), ("outcomedimension", "outcome_type_key")):
        fact = fact.join(target.read(spark, dimension).drop("snapshot_date"), key)
    keys = ("snapshot_date", "outcome_id", "animal_key", "date_key", "outcome_type_key")
    return fact.select(*keys, *ANIMAL_VERSION_COLS, "year_recorded", "month_recorded", "outcome_type")


# -- entry points of (session, data folder) ---------------------------------------------------

def feed_snapshot_land(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land every complete feed run as a dated snapshot under target; return the snapshot."""
    target = target or new_run_dir(spark, "feed")
    land_feed(read_feed_pages(spark, root), f"{target}/snapshot", f"{target}/failed_runs")
    return read_snapshot(spark, f"{target}/snapshot")


def feed_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per feed run attempt."""
    return run_audit(read_feed_pages(spark, root))


def clean_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned snapshot records of every complete run."""
    return clean_snapshot_from(_landed_rows(spark, root))


def dim_animal_versions(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot animal dimension, per snapshot date."""
    return dim_animal_versions_from(clean_snapshot_rows(spark, root))


def dim_months(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot month dimension, per snapshot date."""
    return dim_months_from(clean_snapshot_rows(spark, root))


def dim_observed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot outcome dimension, per snapshot date."""
    return dim_observed_outcomes_from(clean_snapshot_rows(spark, root))


def fct_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot fact with dimension keys, per snapshot date."""
    clean = staged(clean_snapshot_rows(spark, root), "fct_keyed")
    return fct_keyed_from(clean, {name: staged(df, "fct_keyed") for name, df in snapshot_dimensions_from(clean).items()})


def _run_dates(pages: DataFrame) -> list[date]:
    return [r[0] for r in pages.select("run_date").distinct().collect()]


def snapshot_star_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The daily refresh for every run date of the feed: the tables of each date and their rows."""
    pages = read_feed_pages(spark, root)
    rows = refresh_snapshot_star(spark, pages, _run_dates(pages), target or new_run_dir(spark, "snapshot_refresh"))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def live_feed_star_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The star that the daily job leaves once it has run for every run date of the feed, joined."""
    base, pages = target or new_run_dir(spark, "live_feed"), read_feed_pages(spark, root)
    if not refresh_snapshot_star(spark, pages, _run_dates(pages), base):
        raise ValueError("no run date has complete feeds, so nothing was published")
    return read_snapshot_star(spark, ParquetTarget(f"{base}/published"))


def snapshot_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each day's snapshot of a feed adds to and removes from the one before."""
    pages = read_feed_pages(spark, root)
    judged = staged(judged_pages(page_requests(pages)), "snapshot_changes")
    complete = latest_runs(judged).where("complete")
    landed = complete.select("feed", F.col("run_date").alias("snapshot_date"))
    return snapshot_changes_from(served_records(pages, judged, complete), landed)
