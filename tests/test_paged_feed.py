"""Fetching feeds page by page from a stand-in that answers from memory."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest

from shelterstar.plans import snapshot
from shelterstar.sources import feed
from shelterstar.sources.paged_feed import fetch_run, page_url
from shelterstar.sources.targets import ParquetTarget

DAY = dt.date(2024, 1, 4)


def _records(n, name):
    """Made-up records for the test."""
    return [{"animal_id": f"{name}{i}", "monthyear": "2024-01-01T00:00:00.000", "outcome_type": "Adoption"} for i in range(n)]


def _endpoint(held, broken=(), fails_once=None):
    """Answers requests from lists of records; some pages fail always, others only when first asked for."""

    def request(name, offset, limit):
        if (name, offset) in broken:
            return 503, "made up for the test"
        if fails_once and offset % 4 == 0:
            asked = Path(fails_once, f"{name}-{offset}")
            if not asked.exists():
                asked.touch()
                raise ConnectionResetError("made up for the test")
        return 200, json.dumps(held[name][offset : offset + limit])

    return request


@pytest.mark.parametrize("limit,readers", [(2, 3), (3, 1), (7, 4), (50, 2)])
def test_every_record_is_fetched_whatever_the_paging(spark, limit, readers):
    held = {"a": _records(14, "A"), "b": _records(5, "B"), "c": []}
    request = _endpoint(held, fails_once=tempfile.mkdtemp(prefix="asked-"))
    path = tempfile.mkdtemp(prefix="pages-") + "/pages"
    fetch_run(spark, request, list(held), DAY, limit=limit, readers=readers, wait=0.01).write.parquet(path)
    pages = spark.read.parquet(path)
    assert pages.select("fetch_id").distinct().count() == pages.count()
    rows, failed = feed.snapshot_rows(pages)
    got = [r.animal_id for r in rows.orderBy("feed", "page_offset", "position").collect()]
    assert got == [r["animal_id"] for name in held for r in held[name]]
    assert failed.count() == 0


def test_a_feed_that_keeps_failing_leaves_the_published_tables(spark):
    base = tempfile.mkdtemp(prefix="live-")
    target = ParquetTarget(tempfile.mkdtemp(prefix="published-"))
    held = {"a": _records(5, "A"), "b": _records(3, "B")}
    paging = {"limit": 2, "readers": 2, "tries": 2, "wait": 0.01}
    written = snapshot.refresh_from_live_feed(spark, _endpoint(held), list(held), DAY, base, target, **paging)
    assert [(name, rows) for _, name, rows in written] == [
        ("animaldimension", 8), ("datedimension", 1), ("outcomedimension", 1), ("outcomesfact", 8)]
    broken = _endpoint(held, broken={("b", 2)})
    assert snapshot.refresh_from_live_feed(spark, broken, list(held), DAY + dt.timedelta(1), base, target, **paging) == []
    star = snapshot.read_snapshot_star(spark, target).orderBy("outcome_id").collect()
    assert [(r.snapshot_date, r.outcome_id, r.animal_id) for r in star] == [
        (DAY, i + 1, r["animal_id"]) for i, r in enumerate(held["a"] + held["b"])]


def test_page_url():
    assert page_url("http://host/data?a=1", "animal_id,datetime", 100, 50) == (
        "http://host/data?a=1&%24limit=50&%24offset=100&%24order=animal_id%2Cdatetime")
