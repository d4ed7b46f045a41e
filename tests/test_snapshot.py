"""Feed landing, run audit and the snapshot star against plain SQL; reruns and refreshes."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from shelterstar.operators import keys
from shelterstar.plans import snapshot as P, snapshot_sql as S
from shelterstar.sources import feed
from shelterstar.sources.tables import read_feed_pages
from tests.conftest import canon, duck

CASES = [
    (P.feed_snapshot_land, S.FEED_SNAPSHOT_LAND_SQL),
    (P.feed_run_audit, S.FEED_RUN_AUDIT_SQL),
    (P.clean_snapshot_rows, S.CLEAN_SNAPSHOT_ROWS_SQL),
    (P.dim_animal_versions, S.DIM_ANIMAL_VERSIONS_SQL),
    (P.dim_months, S.DIM_MONTHS_SQL),
    (P.dim_observed_outcomes, S.DIM_OBSERVED_OUTCOMES_SQL),
    (P.fct_keyed, S.FCT_KEYED_SQL),
    (P.snapshot_star_refresh, S.SNAPSHOT_STAR_REFRESH_SQL),
    (P.live_feed_star_load, S.LIVE_FEED_STAR_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert canon(query(spark, root).collect()) == canon(duck(root).sql(sql).fetchall())


def _pages(spark, rows):
    return spark.createDataFrame(
        rows,
        "fetch_id bigint, feed string, run_date date, attempt int, page_offset bigint, page_limit int, "
        "fetched_at timestamp, http_status int, body string",
    )


def _page(fetch_id, offset, records, attempt=1, status=200, day=dt.date(2024, 1, 4), at=None):
    body = json.dumps(records) if status == 200 else json.dumps({"error": "made up for the test"})
    at = at or dt.datetime(2024, 1, 5, 6, 0) + dt.timedelta(minutes=fetch_id)
    return (fetch_id, "site00", day, attempt, offset, 2, at, status, body)


def test_pages_missing_keys_extra_keys_and_short_last_page(spark):
    rec = [{"animal_id": "A1", "region_code": "x"}, {"animal_id": "A2", "name": "Bo"}]
    pages = _pages(spark, [
        _page(0, 0, rec), _page(1, 2, [], status=429), _page(2, 2, rec), _page(3, 4, [{"animal_id": "A3"}]),
    ])
    rows, failed = feed.snapshot_rows(pages)
    got = sorted((r.page_offset, r.position, r.animal_id, r.name) for r in rows.collect())
    assert got == [(0, 0, "A1", None), (0, 1, "A2", "Bo"), (2, 0, "A1", None), (2, 1, "A2", "Bo"), (4, 0, "A3", None)]
    assert failed.count() == 0


def test_incomplete_attempt_fails_the_run_date(spark):
    rec = [{"animal_id": "A1"}, {"animal_id": "A2"}]
    pages = _pages(spark, [_page(0, 0, rec), _page(1, 2, rec, status=500)])
    rows, failed = feed.snapshot_rows(pages)
    assert rows.count() == 0 and failed.count() == 1
    # a complete second attempt replaces the failed first one
    pages2 = pages.unionByName(_pages(spark, [_page(2, 0, rec, attempt=2), _page(3, 2, [], attempt=2)]))
    rows2, failed2 = feed.snapshot_rows(pages2)
    assert rows2.count() == 2 and failed2.count() == 0


def test_rerun_replaces_only_its_date(spark):
    path = tempfile.mkdtemp(prefix="snapshot-") + "/snap"
    rec = [{"animal_id": "A1"}]
    day1, day2 = dt.date(2024, 1, 4), dt.date(2024, 1, 5)
    feed.land_feed(_pages(spark, [_page(0, 0, rec, day=day1), _page(1, 0, rec, day=day2)]), path)
    feed.land_feed(_pages(spark, [_page(2, 0, [{"animal_id": "B1"}], day=day2)]), path)
    got = sorted((r.snapshot_date, r.animal_id) for r in feed.read_snapshot(spark, path).collect())
    assert got == [(day1, "A1"), (day2, "B1")]


def test_refresh_publishes_last_run_date(spark, sf001):
    base = tempfile.mkdtemp(prefix="refresh-")
    pages = read_feed_pages(spark, sf001)
    dates = [r[0] for r in pages.select("run_date").distinct().orderBy("run_date").collect()]
    out = []
    for d in dates:
        out.extend(P.refresh_snapshot_star(spark, pages, d, base))
    last = dates[-1]
    fact = P.fct_keyed(spark, sf001).where(F.col("snapshot_date") == F.lit(last))
    assert spark.read.parquet(f"{base}/published/outcomesfact").count() == fact.count()
    assert {(r[1]) for r in out if r[0] == last} == set(P.PUBLISHED)
    # rerunning the same date leaves the same tables
    again = P.refresh_snapshot_star(spark, pages, last, base)
    assert sorted(again) == sorted(r for r in out if r[0] == last)


def test_audit_local_dates_follow_daylight_saving(spark):
    utc = dt.timezone.utc
    rec = [{"animal_id": "A1"}, {"animal_id": "A2"}]
    rows = [
        # winter (UTC-7): 06:59 UTC is 23:59 the day before, 07:01 UTC is 00:01
        _page(0, 0, rec, day=dt.date(2024, 1, 4), at=dt.datetime(2024, 1, 5, 6, 59, tzinfo=utc)),
        _page(1, 2, [], day=dt.date(2024, 1, 4), at=dt.datetime(2024, 1, 5, 7, 1, tzinfo=utc)),
        # summer (UTC-6): 05:59 UTC is 23:59 the day before, 06:01 UTC is 00:01
        _page(2, 0, rec, day=dt.date(2024, 7, 1), at=dt.datetime(2024, 7, 2, 5, 59, tzinfo=utc)),
        _page(3, 2, [], day=dt.date(2024, 7, 1), at=dt.datetime(2024, 7, 2, 5, 30, tzinfo=utc)),
    ]
    audit = {r.run_date: r for r in feed.run_audit(_pages(spark, rows)).collect()}
    winter, summer = audit[dt.date(2024, 1, 4)], audit[dt.date(2024, 7, 1)]
    assert (winter.first_local_date, winter.last_local_date, winter.crosses_midnight) == (
        dt.date(2024, 1, 4), dt.date(2024, 1, 5), True)
    assert (summer.first_local_date, summer.last_local_date, summer.crosses_midnight) == (
        dt.date(2024, 7, 1), dt.date(2024, 7, 1), False)
    assert winter.complete and summer.complete and winter.records == 2


def test_refresh_checks_find_injected_violations(spark):
    dims = {
        "dim_animal_versions": spark.createDataFrame([(1,), (1,)], "animal_key bigint"),
        "dim_months": spark.createDataFrame([(1,)], "date_key bigint"),
        "dim_observed_outcomes": spark.createDataFrame([(1,)], "outcome_type_key bigint"),
    }
    fact = spark.createDataFrame([(1, 1, 1, 1), (2, 1, 2, None)], "outcome_id bigint, animal_key bigint, date_key bigint, outcome_type_key bigint")
    day = F.lit(dt.date(2024, 1, 4))
    dims, fact = {name: d.withColumn("snapshot_date", day) for name, d in dims.items()}, fact.withColumn("snapshot_date", day)
    problems = P._check_star({**dims, "fct_keyed": fact})
    assert "dim_animal_versions.animal_key repeated" in problems
    assert any(p.startswith("fct_keyed.date_key") for p in problems)
    assert any(p.startswith("fct_keyed.outcome_type_key") for p in problems)
    assert not any(p.startswith("fct_keyed.animal_key") for p in problems)


def test_refresh_checks_read_the_fact_once(spark, tmp_path):
    names = {"dim_animal_versions": ["animal_key"], "dim_months": ["date_key"], "dim_observed_outcomes": ["outcome_type_key"]}
    names["fct_keyed"] = [key for (key,) in names.values()]
    tables = {}
    for name, columns in names.items():
        row = spark.range(1).select(F.lit(dt.date(2024, 1, 4)).alias("snapshot_date"), *[F.lit(1).alias(c) for c in columns])
        row.write.parquet(f"{tmp_path}/{name}")
        tables[name] = spark.read.parquet(f"{tmp_path}/{name}")
    problems = P._star_problems(tables)
    assert problems.collect() == []
    # the fact once, each dimension for its repeated keys and for the join
    assert problems._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1 + 2 * 3


def test_facts_are_numbered_without_their_values(spark, monkeypatch):
    numbered = []

    def number_rows(df, *args, **kwargs):
        numbered.append(set(df.columns))
        return keys.number_rows(df, *args, **kwargs)

    monkeypatch.setattr(P, "number_rows", number_rows)
    # records made up for the test: one comes back on the next page, one has no values at all
    bo = {"animal_id": "A2", "name": "Bo", "monthyear": "2024-01-03T00:00:00", "outcome_type": "Adoption"}
    rows, _ = feed.snapshot_rows(_pages(spark, [_page(0, 0, [bo, {}]), _page(1, 2, [{"animal_id": "A1"}, bo]), _page(2, 4, [{}])]))
    clean = P.clean_snapshot_from(rows).cache()
    got = sorted(tuple(r)[1:] for r in P.fct_keyed_from(clean, P.snapshot_dimensions_from(clean)).collect())
    assert got == [(1, 1, 1, 1), (2, 2, 2, 2), (3, 3, 2, 2), (4, 1, 1, 1), (5, 2, 2, 2)]
    assert len(numbered) == 1 and not numbered[0] & set(P.ANIMAL_VERSION_COLS)


def test_failed_rerun_retires_its_own_rows_only(spark):
    path, rec = tempfile.mkdtemp(prefix="snapshot-") + "/snap", [{"animal_id": "A1"}]
    other = tuple("site01" if v == "site00" else v for v in _page(9, 0, [{"animal_id": "C1"}]))
    good = _pages(spark, [_page(0, 0, rec), other])
    feed.land_feed(good, path)
    feed.land_feed(_pages(spark, [_page(0, 0, rec), _page(1, 0, rec * 2, attempt=2), _page(2, 2, [], attempt=2, status=500)]), path)
    assert [(r.feed, r.animal_id) for r in feed.read_snapshot(spark, path).collect()] == [("site01", "C1")]


def test_failed_rerun_publishes_nothing(spark):
    base, day, rec = tempfile.mkdtemp(prefix="refresh-"), dt.date(2024, 1, 4), [{"animal_id": "A1"}]
    good = _pages(spark, [_page(0, 0, rec)])
    assert len(P.refresh_snapshot_star(spark, good, day, base)) == 4
    rerun = good.unionByName(_pages(spark, [_page(1, 0, rec * 2, attempt=2)]))
    assert P.refresh_snapshot_star(spark, rerun, day, base) == []


def test_a_complete_day_without_records_publishes_empty_tables(spark):
    base, day, next_day = tempfile.mkdtemp(prefix="refresh-"), dt.date(2024, 1, 4), dt.date(2024, 1, 5)
    P.refresh_snapshot_star(spark, _pages(spark, [_page(0, 0, [{"animal_id": "A1"}])]), day, base)
    empty = P.refresh_snapshot_star(spark, _pages(spark, [_page(1, 0, [], day=next_day)]), next_day, base)
    assert empty == [(next_day, name, 0) for name in P.PUBLISHED]
    assert [spark.read.parquet(f"{base}/published/{name}").count() for name in P.PUBLISHED] == [0] * 4
    # a rerun that finds no records any more replaces the rows of the same date
    P.refresh_snapshot_star(spark, _pages(spark, [_page(2, 0, [], attempt=2)]), day, base)
    assert feed.read_snapshot(spark, f"{base}/snapshot").count() == 0


def test_dates_caught_up_with_together_leave_what_single_runs_leave(spark):
    days, rec = [dt.date(2024, 1, d) for d in (4, 5, 6)], [{"animal_id": "A1"}]
    pages = _pages(spark, [_page(0, 0, rec, day=days[0]), _page(1, 0, [{"animal_id": "B1"}], day=days[1]), _page(2, 0, rec * 2, day=days[2])])
    one, all_at_once = tempfile.mkdtemp(prefix="refresh-"), tempfile.mkdtemp(prefix="refresh-")
    single = [row for d in days for row in P.refresh_snapshot_star(spark, pages, d, one)]
    assert P.refresh_snapshot_star(spark, pages, days, all_at_once) == single
    assert {d for d, _, _ in single} == set(days[:2])  # the run of the last day broke off
    for name in P.PUBLISHED:
        stars = [canon(spark.read.parquet(f"{base}/published/{name}").collect()) for base in (one, all_at_once)]
        assert stars[0] == stars[1] and {r[0] for r in stars[0]} == {days[1]}


def test_local_date_in_a_session_zone_with_daylight_saving(spark):
    from shelterstar.functions import local_date

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.sql("select timestamp'2024-11-03 06:30:00 UTC' as a, timestamp'2024-11-03 05:30:00 UTC' as b")
        got = instants.select(local_date(F.col("a"), "US/Mountain"), local_date(F.col("b"), "US/Mountain")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (dt.date(2024, 11, 3), dt.date(2024, 11, 2))


def test_daily_changes_add_up_to_each_snapshot(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 4, 5)]  # the run of the 3rd failed, that of the 4th was empty
    held = {days[0]: ["a", "a", "b", None], days[1]: ["a", "b", "c", None], days[2]: [], days[3]: ["c"]}
    rows = spark.createDataFrame(
        [(d, "f", *[v] * len(feed.FEED_FIELDS)) for d, values in held.items() for v in values],
        "snapshot_date date, feed string, " + ", ".join(f"{c} string" for c in feed.FEED_FIELDS),
    )
    landed = spark.createDataFrame([("f", d) for d in days], "feed string, snapshot_date date")
    got = {(r.snapshot_date.day, r.animal_id): r.copies_change for r in P.snapshot_changes_from(rows, landed).collect()}
    assert got == {
        (1, "a"): 2, (1, "b"): 1, (1, None): 1, (2, "a"): -1, (2, "c"): 1,
        (4, "a"): -1, (4, "b"): -1, (4, "c"): -1, (4, None): -1, (5, "c"): 1,
    }
