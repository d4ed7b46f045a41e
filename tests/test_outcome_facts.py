"""One fact per outcome, stays and returns against brute force; merges in any order and after a stop."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelterstar.codes import RECORD_FIELDS
from shelterstar.plans import outcome_facts as O, stays as S
from shelterstar.plans.star import clean_outcomes
from shelterstar.sources.tables import OUTCOME_ROWS_SCHEMA, read_declared, read_outcome_rows
from tests.conftest import canon

COLUMNS = [c for c in O.FACT_SCHEMA.fieldNames() if c not in ("n_versions", "n_lines")]


def brute_facts(raw):
    """(animal, time) -> fact, from the cleaned rows collected one by one."""
    outcomes = defaultdict(lambda: defaultdict(list))
    for r in clean_outcomes(raw, keep=RECORD_FIELDS).collect():
        outcomes[r.animal_id, r.ts][tuple(r[f"raw_{c}"] for c in RECORD_FIELDS)].append(r)
    facts = {}
    for key, versions in outcomes.items():
        firsts = [min(lines, key=lambda r: r.src_row) for lines in versions.values()]
        last = max(firsts, key=lambda r: r.src_row)
        facts[key] = (*[last[c] for c in COLUMNS], len(versions), sum(map(len, versions.values())))
    return facts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_merges_in_any_order_give_the_brute_force_facts(spark, root, tmp_path):
    raw = read_outcome_rows(spark, root)
    files = sorted(r[0] for r in raw.select("export_file").distinct().collect())
    target = str(tmp_path / "facts")
    assert O.merge_outcomes(spark, raw.where(F.col("export_file").isin(files[1::2])), target)
    assert O.merge_outcomes(spark, raw, target)
    assert not O.merge_outcomes(spark, raw, target)
    expected = canon(brute_facts(raw).values())
    assert canon(O.read_facts(spark, target).collect()) == expected
    assert canon(O.outcome_facts(spark, root).collect()) == expected


def test_a_merge_that_dies_before_its_log_entry_leaves_nothing(spark, tmp_path, monkeypatch, data_dir):
    raw = read_outcome_rows(spark, f"{data_dir}/sf0.001")
    files = sorted(r[0] for r in raw.select("export_file").distinct().collect())
    target = str(tmp_path / "facts")
    O.merge_outcomes(spark, raw.where(F.col("export_file").isin(files[:100])), target)
    before = canon(O.read_facts(spark, target).collect())
    write = O._write

    def dies(df, target, table, merge):
        write(df, target, table, merge)
        if table == "facts":
            raise RuntimeError("stopped")

    monkeypatch.setattr(O, "_write", dies)
    with pytest.raises(RuntimeError, match="stopped"):
        O.merge_outcomes(spark, raw, target)
    monkeypatch.undo()
    assert canon(O.read_facts(spark, target).collect()) == before
    O.merge_outcomes(spark, raw, target)
    assert canon(O.read_facts(spark, target).collect()) == canon(brute_facts(raw).values())


def test_a_late_repeat_does_not_undo_a_correction(spark):
    def line(n, color):
        return (n, "f", "A1", "Bo", "01/05/2014 09:52:09 AM", "Jan 2014", None, "Adoption", None, "Dog", None, None, "Mix", color)

    raw = spark.createDataFrame([line(1, "Red"), line(2, "Black"), line(3, "Red")], OUTCOME_ROWS_SCHEMA)
    fact = O.facts_from(O.versions_from(raw)).first()
    assert (fact.color, fact.src_row, fact.n_versions, fact.n_lines) == ("Black", 2, 2, 3)


def _events(spark, root):
    intakes = read_declared(spark, root, "intakes", S.INTAKES_SCHEMA)
    facts = O.outcome_facts(spark, root)
    arrivals = S.arrivals_from(intakes)
    ins, outs = defaultdict(list), defaultdict(list)
    for r in arrivals.collect():
        ins[r.animal_id].append(r.intake_ts)
    for r in facts.collect():
        outs[r.animal_id].append((r.ts, r.outcome_type_id))
    return arrivals, facts, ins, outs


def test_stays_and_returns_match_brute_force(spark, root):
    arrivals, facts, ins, outs = _events(spark, root)
    stays, returns = [], defaultdict(int)
    for animal, times in ins.items():
        for t in times:
            end = min((o for o in outs[animal] if o[0] >= t), default=None)
            if end and any(t < u <= end[0] for u in times):
                end = None
            stays.append((animal, t, *(end or (None, None)), (end[0].date() - t.date()).days if end else None))
    for animal, ends in outs.items():
        for t, kind in ends:
            if kind == 2:
                back = min((u for u in ins[animal] if u > t), default=None)
                returns[t.date().replace(day=1), back and back.date().replace(day=1)] += 1
    got = S.stays_from(arrivals, facts).select("animal_id", "intake_ts", "outcome_ts", "outcome_type_id", "days")
    assert canon(got.collect()) == canon(stays)
    assert canon(S.returns_from(arrivals, facts).collect()) == canon((*k, n) for k, n in returns.items())


def test_time_to_adoption_matches_brute_force(spark, root):
    facts = O.outcome_facts(spark, root)
    animals, days = defaultdict(list), defaultdict(list)
    for r in facts.collect():
        animals[r.animal_id].append((r.ts, r.outcome_type_id, r.animal_type))
    for ends in animals.values():
        adoptions = [e for e in ends if e[1] == 2]
        if adoptions:
            ts, _, kind = min(adoptions)
            first = min(ends)[0]
            days[kind].append(((ts.date() - first.date()).days, ts == first))
    expected = [
        (k, len(v), sum(f for _, f in v), statistics.fmean(d for d, _ in v), float(statistics.median(d for d, _ in v)), max(v)[0])
        for k, v in days.items()
    ]
    assert canon(O.time_to_adoption_from(facts).collect()) == canon(expected)


def test_an_intake_at_the_time_of_an_outcome_is_ended_by_it(spark):
    t = dt.datetime(2020, 1, 1, 23, 0)
    arrivals = spark.createDataFrame(
        [("A1", t, "s", None, "Dog"), ("A1", t + dt.timedelta(days=40), "s", None, "Dog")],
        "animal_id string, intake_ts timestamp_ntz, site string, intake_type string, animal_type string",
    )
    facts = spark.createDataFrame([("A1", t, 2)], "animal_id string, ts timestamp_ntz, outcome_type_id int")
    got = sorted((r.intake_ts, r.outcome_ts, r.days) for r in S.stays_from(arrivals, facts).collect())
    assert got == [(t, t, 0), (t + dt.timedelta(days=40), None, None)]
    assert [r.returned_month for r in S.returns_from(arrivals, facts).collect()] == [dt.date(2020, 2, 1)]
