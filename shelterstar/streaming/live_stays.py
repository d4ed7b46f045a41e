"""A register of stays kept current while arrivals and outcomes stream in.

Both inputs run in one streaming query, whose checkpoint holds the progress of both.  A micro-batch adds its
arrivals and outcome versions to two narrow tables, works out the stays of the animals it touches from all
that is known of them, and appends the stays that are new or changed to the register; the latest entry of a
stay counts.  No event is ever too late, so nothing is forgotten: that is why the events are tables and not
state with a timeout, and why an animal with very many events is still spread over tasks, day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelterstar.plans.star import clean_outcomes, quarantined_outcomes
from shelterstar.plans.stays import first_intakes_from, intake_quarantine_from, stays_from, timed_intakes_from
from shelterstar.session import new_run_dir
from shelterstar.streaming.export_ingest import RECORD, record_digest
from shelterstar.streaming.state import BATCH, read_before, table_stream, with_batch, write_batch


def _schema(columns: str) -> T.StructType:
    """The schema of columns written as "name type, name type"."""
    schema = T.StructType()
    for column in columns.split(", "):
        schema.add(*column.split())
    return schema


ARRIVALS = _schema("intake_id long, animal_id string, intake_ts timestamp_ntz, site string, intake_type string, animal_type string")
VERSIONS = _schema(f"{RECORD} binary, animal_id string, ts timestamp_ntz, outcome_type_id integer, src_row long")
STAYS = _schema(
    "animal_id string, intake_ts timestamp_ntz, site string, intake_type string, animal_type string,"
    " outcome_ts timestamp_ntz, outcome_type_id integer, days integer"
)
QUARANTINE = _schema("table_name string, row_id long, reason string")
_KEY = ("animal_id", "intake_ts")


def both_streams(intakes: DataFrame, outcome_rows: DataFrame) -> DataFrame:
    """Raw intakes and outcome rows as one stream of (intake, outcome), one of them null."""
    rows = intakes.select(F.struct("*").alias("intake"))
    return rows.unionByName(outcome_rows.select(F.struct("*").alias("outcome")), allowMissingColumns=True)


def outcomes_from(versions: DataFrame) -> DataFrame:
    """One row per (animal_id, ts) with the type of its last version; a version stands where it came first."""
    firsts = versions.groupBy(RECORD, "animal_id", "ts", "outcome_type_id").agg(F.min("src_row").alias("src_row"))
    return firsts.groupBy("animal_id", "ts").agg(F.max_by("outcome_type_id", "src_row").alias("outcome_type_id"))


def register_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Bring the register under target up to date with one micro-batch."""
    spark = batch.sparkSession
    intakes = batch.where("intake IS NOT NULL").select("intake.*")
    outcomes = batch.where("outcome IS NOT NULL").select("outcome.*")
    bad = intake_quarantine_from(intakes).select(F.lit("intakes"), "intake_id", "reason")
    bad = bad.union(quarantined_outcomes(outcomes).select(F.lit("outcome_rows"), "src_row", "reason"))
    write_batch(bad.toDF(*QUARANTINE.fieldNames()), f"{target}/quarantine", batch_id)
    write_batch(timed_intakes_from(intakes), f"{target}/arrivals", batch_id)
    clean = clean_outcomes(outcomes.withColumn(RECORD, record_digest()), keep=(RECORD,)).withColumnRenamed(f"raw_{RECORD}", RECORD)
    first = clean.groupBy(RECORD, "animal_id", "ts", "outcome_type_id").agg(F.min("src_row").alias("src_row"))
    write_batch(first, f"{target}/versions", batch_id)

    known = {name: read_before(spark, f"{target}/{name}", with_batch(schema), batch_id + 1) for name, schema in (("arrivals", ARRIVALS), ("versions", VERSIONS))}
    touched = known["arrivals"].select("animal_id", BATCH).union(known["versions"].select("animal_id", BATCH))
    touched = touched.where(F.col(BATCH) == batch_id).select("animal_id").distinct()
    arrivals, versions = (df.join(touched, "animal_id", "left_semi") for df in known.values())
    stays = stays_from(first_intakes_from(arrivals), outcomes_from(versions))
    write_batch(stays.exceptAll(read_register(spark, target, batch_id)), f"{target}/register", batch_id)


def read_register(spark: SparkSession, target: str, batch_id: int | None = None) -> DataFrame:
    """Every stay as last registered (by batches before batch_id, if given)."""
    entries = read_before(spark, f"{target}/register", with_batch(STAYS), batch_id)
    rest = [c for c in STAYS.fieldNames() if c not in _KEY]
    latest = entries.groupBy(*_KEY).agg(F.max_by(F.struct(*rest), BATCH).alias("__s"))
    return latest.select(*_KEY, *[f"__s.{c}" for c in rest])


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Intakes and outcome rows that no stay can use, with the reason."""
    return read_before(spark, f"{target}/quarantine", QUARANTINE)


def start_register(stream: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start keeping the register from a stream of both_streams (trigger defaults to available-now)."""
    trigger = trigger or {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda df, bid: register_batch(df, bid, target))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def stream_stays(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the intakes and outcome rows of the data folder into the register; return it."""
    target = target or new_run_dir(spark, "stream_stays")
    stream = both_streams(table_stream(spark, root, "intakes"), table_stream(spark, root, "outcome_rows"))
    start_register(stream, target, f"{target}/_checkpoint").awaitTermination()
    return read_register(spark, target)
