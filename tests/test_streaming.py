"""Streaming jobs over inputs cut into several files: stop, restart from the checkpoint and
compare the final tables with plain SQL over the whole input."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shelterstar.plans import snapshot_sql, star_sql
from shelterstar.streaming import daily_counts, export_ingest, feed_landing, weekly_counts
from tests.conftest import canon, duck


def _split(src: str, order: str, parts: int) -> list:
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // parts)
    return [table.slice(i, step) for i in range(0, table.num_rows, step)]


def _run_in_two_goes(spark, pieces, start, target):
    """Stream the first half of the files, stop, add the rest, restart from the checkpoint."""
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = f"{target}/_checkpoint"
    schema = None
    half = len(pieces) // 2
    for go, chunk in ((0, pieces[:half]), (1, pieces[half:])):
        for i, piece in enumerate(chunk):
            pq.write_table(piece, os.path.join(landing, f"part-{go}-{i:03d}.parquet"))
        schema = schema or spark.read.parquet(landing).schema
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, target, checkpoint).awaitTermination()


@pytest.mark.parametrize("folder", ["odd"])
def test_export_ingest_restart(spark, request, folder):
    root = request.getfixturevalue(folder)
    target = tempfile.mkdtemp(prefix="ingest-")
    _run_in_two_goes(spark, _split(f"{root}/outcome_rows.parquet", "src_row", 6), export_ingest.start_export_ingest, target)
    got = export_ingest.read_records(spark, target)
    assert canon(got.collect()) == canon(duck(root).sql(star_sql.STREAM_EXPORT_INGEST_SQL).fetchall())
    assert export_ingest.read_quarantine(spark, target).count() > 0


def test_daily_counts_restart(spark, odd):
    target = tempfile.mkdtemp(prefix="daily-")
    _run_in_two_goes(spark, _split(f"{odd}/outcome_rows.parquet", "src_row", 5), daily_counts.start_daily_counts, target)
    got = daily_counts.read_counts(spark, target)
    assert canon(got.collect()) == canon(duck(odd).sql(star_sql.STREAM_DAILY_COUNTS_SQL).fetchall())


def test_weekly_counts_restart(spark, odd):
    target = tempfile.mkdtemp(prefix="weekly-")
    _run_in_two_goes(spark, _split(f"{odd}/outcome_rows.parquet", "src_row", 7), weekly_counts.start_weekly_counts, target)
    got = weekly_counts.read_weeks(spark, target)
    expected = canon(duck(odd).sql(star_sql.STREAM_WEEKLY_COUNTS_WATERMARKED_SQL).fetchall())
    assert canon(got.collect()) == expected
    assert sum(r[2] for r in expected) > 0  # some rows are late


def test_feed_landing_restart(spark, odd):
    target = tempfile.mkdtemp(prefix="feedstream-")
    _run_in_two_goes(spark, _split(f"{odd}/feed_pages.parquet", "fetch_id", 8), feed_landing.start_feed_landing, target)
    got = feed_landing.read_landed(spark, target)
    assert canon(got.collect()) == canon(duck(odd).sql(snapshot_sql.STREAM_FEED_LANDING_SQL).fetchall())
