"""Survival and census against a walk through every stay and day."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from shelterstar.plans import outcome_facts as O, stay_reports as R, stays as S
from shelterstar.sources.tables import read_declared
from tests.conftest import canon

DAY = dt.timedelta(days=1)


def brute_spans(arrivals: list, facts: list) -> tuple[list, dt.date]:
    """(site, type, first day, end day, has outcome) of every stay, and the last day."""
    ins, outs = defaultdict(list), defaultdict(list)
    for r in arrivals:
        ins[r.animal_id].append(r.intake_ts)
    for r in facts:
        outs[r.animal_id].append(r.ts)
    spans = []
    for r in arrivals:
        back = min((t for t in ins[r.animal_id] if t > r.intake_ts), default=None)
        out = min((t for t in outs[r.animal_id] if t >= r.intake_ts and (back is None or t < back)), default=None)
        end = out or back
        spans.append((r.site, r.animal_type, r.intake_ts.date(), end and end.date(), out is not None))
    return spans, max(t.date() for times in (*ins.values(), *outs.values()) for t in times)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    arrivals = S.arrivals_from(read_declared(spark, root, "intakes", S.INTAKES_SCHEMA)).collect()
    spans, last = brute_spans(arrivals, O.outcome_facts(spark, root).collect())
    lengths = defaultdict(list)
    for _, kind, first, end, has_outcome in spans:
        lengths[kind].append((((end or last) - first).days, has_outcome))
    survival = []
    for kind, stays in lengths.items():
        share = 1.0
        for days in sorted({d for d, has_outcome in stays if has_outcome}):
            at_risk, ended = sum(d >= days for d, _ in stays), stays.count((days, True))
            share *= 1 - ended / at_risk
            survival.append((kind, days, at_risk, ended, share))
    assert canon(R.stay_survival(spark, root).collect()) == canon(survival)
    census = []
    for site in {s[0] for s in spans}:
        own = [s for s in spans if s[0] == site]
        comes, goes = Counter(s[2] for s in own), Counter(s[3] for s in own if s[3])
        day, present = min(comes), 0
        while day <= last:
            present += comes[day] - goes[day]
            census.append((site, day, comes[day], goes[day], present))
            day += DAY
    assert canon(R.shelter_occupancy(spark, root).collect()) == canon(census)


def test_open_and_same_day_stays(spark):
    t = dt.datetime(2020, 1, 1, 9)
    arrivals = spark.createDataFrame(
        [("A1", t, "s", None, "Dog"), ("A2", t, "s", None, "Dog"), ("A2", t + 3 * DAY, "r", None, "Dog")],
        "animal_id string, intake_ts timestamp_ntz, site string, intake_type string, animal_type string",
    )
    facts = spark.createDataFrame([("A1", t, 2), ("B9", t + 4 * DAY, 4)], "animal_id string, ts timestamp_ntz, outcome_type_id int")
    spans = R.stay_spans_from(S.followed_events_from(arrivals, facts))
    assert [tuple(r) for r in R.stay_survival_from(spans).collect()] == [("Dog", 0, 3, 1, pytest.approx(2 / 3))]
    census = {(r.site, r.day.day): (r.arrivals, r.departures, r.present) for r in R.occupancy_from(spans).collect()}
    assert census == {
        ("s", 1): (2, 1, 1), ("s", 2): (0, 0, 1), ("s", 3): (0, 0, 1), ("s", 4): (0, 1, 0), ("s", 5): (0, 0, 0),
        ("r", 4): (1, 0, 1), ("r", 5): (0, 0, 1),
    }


def test_no_stays(spark):
    events = spark.createDataFrame([], "ts timestamp_ntz, is_outcome int, site string, animal_type string, following struct<ts: timestamp_ntz, is_outcome: int>")
    spans = R.stay_spans_from(events)
    assert R.stay_survival_from(spans).collect() == R.occupancy_from(spans).collect() == []
