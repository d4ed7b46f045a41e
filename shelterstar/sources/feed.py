"""The paged JSON outcome feed: decoding responses, judging run attempts, landing snapshots.

The feed is fetched page by page ($limit, $offset) once a day per site; every successful run
returns the whole data set as of that day.  Responses are stored one row per request
(``feed_pages``).  Here they are judged and decoded on the executors:

* only the highest attempt of each (feed, run_date) counts;
* only status-200 pages count, and of a page fetched twice the later fetch wins;
* an attempt is complete when its pages cover offsets 0, L, 2L, ... without a gap and its
  last page holds fewer than L records (L is its page size);
* each record of a complete attempt becomes one snapshot row, dated by its run date.

Responses are judged from narrow columns and the number of records counted in the scan, one row
per page.  The responses that count are then picked out by ``fetch_id`` and decoded where they are
read, so their bodies, which hold nearly all the data, are never shuffled.

Snapshots are written partitioned by ``snapshot_date`` and ``feed`` with dynamic partition
overwrite, so a rerun replaces that feed's date only.  A run that failed or served no records leaves
a row without a position in its place, which retires the rows of an earlier run; readers skip such rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterstar.codes import FEED_ZONE
from shelterstar.functions import local_date
from shelterstar.sources.tables import staged

# Keys of a feed record, in feed order; there is no subtype key.
FEED_FIELDS: tuple[str, ...] = (
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
)
RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])
PAGE_SCHEMA = T.ArrayType(RECORD_SCHEMA)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("feed", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("position", T.IntegerType()),
        *RECORD_SCHEMA.fields,
    ]
)
ATTEMPT = ("feed", "run_date", "attempt")

# Most pages whose ids are sent to every task (about 30 MB there); more are joined by a shuffle.
MAX_LISTED_PAGES = 1_000_000


def page_requests(pages: DataFrame, *others: str) -> DataFrame:
    """Every request without its body (unless named in others): n_records is null unless the answer is a JSON array."""
    served = F.col("http_status").eqNullSafe(200)
    return pages.select(
        "fetch_id", *ATTEMPT, "page_offset", "page_limit", "fetched_at", served.alias("served"),
        F.when(served, F.json_array_length("body")).alias("n_records"), *others,
    )


def judged_pages(requests: DataFrame) -> DataFrame:
    """One row per page of an attempt: its requests and the response that counts (null if none)."""
    fetched = F.when(F.col("served"), F.struct("fetched_at", "fetch_id"))
    return requests.groupBy(*ATTEMPT, "page_offset").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("served")).alias("failed"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max_by(F.struct("fetch_id", "page_limit", "n_records"), fetched).alias("response"),
    )


def attempt_status(judged: DataFrame) -> DataFrame:
    """Per attempt: its requests, the records served and whether its pages form a complete run."""
    pages = judged.select(
        *ATTEMPT, "requests", "failed", "first_fetch", "last_fetch", "response.page_limit", "response.n_records",
        F.when(F.col("response").isNotNull(), F.col("page_offset")).alias("__at"),
    )
    agg = pages.groupBy(*ATTEMPT).agg(
        F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("records"),
        F.count("__at").alias("__pages"),
        F.min("__at").alias("__lo"),
        F.max("__at").alias("__hi"),
        F.max("page_limit").alias("__L"),
        F.min("page_limit").alias("__Lmin"),
        F.count_if(F.try_mod("__at", "page_limit") != 0).alias("__misaligned"),
        F.count_if(F.col("__at").isNotNull() & F.col("n_records").isNull()).alias("__undecoded"),
        F.max_by("n_records", "__at").alias("__last_n"),
    )
    complete: Column = (
        (F.col("__lo") == 0)
        & (F.col("__L") == F.col("__Lmin"))
        & (F.col("__L") > 0)
        & (F.col("__misaligned") == 0)
        & (F.col("__undecoded") == 0)
        & (F.col("__pages") == F.try_divide("__hi", "__L") + 1)
        & (F.col("__last_n") < F.col("__L"))
    )
    return agg.withColumn("complete", F.coalesce(complete, F.lit(False))).drop(*[c for c in agg.columns if c.startswith("__")])


def latest_runs(judged: DataFrame) -> DataFrame:
    """The highest attempt of each (feed, run_date), whether it is complete and how many records it served."""
    latest = F.max_by(F.struct("attempt", "complete", "records"), "attempt").alias("__run")
    return attempt_status(judged).groupBy("feed", "run_date").agg(latest).select("feed", "run_date", "__run.*")


def served_records(pages: DataFrame, judged: DataFrame, attempts: DataFrame) -> DataFrame:
    """The records of the given attempts, each with its date, feed and place.

    judged is read twice, so it should be a stored table.
    """
    counting = judged.where("response IS NOT NULL").join(attempts.select(*ATTEMPT), list(ATTEMPT), "left_semi")
    chosen = counting.select("response.fetch_id")
    if judged.count() <= MAX_LISTED_PAGES:
        chosen = F.broadcast(chosen)
    records = pages.join(chosen, "fetch_id", "left_semi").select(
        F.col("run_date").alias("snapshot_date"),
        "feed",
        F.col("page_offset").cast("bigint").alias("page_offset"),
        F.posexplode(F.from_json("body", PAGE_SCHEMA)).alias("position", "__r"),
    )
    return records.select("snapshot_date", "feed", "page_offset", "position", "__r.*")


def snapshot_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of complete latest attempts, failed (feed, run_date, attempt) rows)."""
    judged = staged(judged_pages(page_requests(pages)), "feed_pages_judged")
    runs = latest_runs(judged)
    return served_records(pages, judged, runs.where("complete")), runs.where("NOT complete").select(*ATTEMPT)


def write_snapshot(rows: DataFrame, path: str) -> None:
    """Write snapshot rows partitioned by date and feed; only those present are replaced.

    Rows are written by the tasks that decoded them (no extra shuffle): a date holds a whole
    data set, so gathering a date into one task would not scale.
    """
    (
        rows.select(*SNAPSHOT_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date", "feed")
        .parquet(path)
    )


def read_snapshot(spark: SparkSession, path: str, snapshot_date=None) -> DataFrame:
    """The landed snapshot (one date when given; the filter prunes the other partitions)."""
    df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select(*SNAPSHOT_SCHEMA.fieldNames()).where("position is not null")
    if snapshot_date is not None:
        df = df.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    return df


def land_feed(pages: DataFrame, path: str, failed_path: str | None = None) -> dict[date, bool]:
    """Land complete runs under path and, if failed_path is given, record failed run attempts.

    Returns every run date of pages and whether the runs of all its feeds were complete.  A run
    without records replaces the feed's earlier rows of that date too.
    """
    judged = staged(judged_pages(page_requests(pages)), "feed_pages_judged")
    runs = latest_runs(judged)
    rows = served_records(pages, judged, runs.where("complete"))
    retired = runs.where("NOT complete OR records = 0").select(F.col("run_date").alias("snapshot_date"), "feed")
    write_snapshot(rows.unionByName(retired, allowMissingColumns=True), path)
    if failed_path is not None:
        runs.where("NOT complete").select(*ATTEMPT).write.mode("append").parquet(failed_path)
    return dict(map(tuple, runs.groupBy("run_date").agg(F.every("complete")).collect()))


def run_audit(pages: DataFrame) -> DataFrame:
    """One row per run attempt: requests, failures, records, completeness, local fetch dates."""
    first = local_date(F.col("first_fetch"), FEED_ZONE)
    last = local_date(F.col("last_fetch"), FEED_ZONE)
    return attempt_status(judged_pages(page_requests(pages))).select(
        *ATTEMPT,
        "requests",
        "failed",
        "records",
        "complete",
        first.alias("first_local_date"),
        last.alias("last_local_date"),
        (first != last).alias("crosses_midnight"),
    )
