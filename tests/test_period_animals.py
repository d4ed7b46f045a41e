"""Animals per range of months against exact counts, however the export files come."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelterstar.plans import period_animals as P
from shelterstar.plans.star import clean_outcomes
from shelterstar.sources.tables import read_outcome_rows


def exact(raw) -> dict[tuple, int]:
    months = defaultdict(set)
    for r in clean_outcomes(raw).select("animal_id", "ts").collect():
        months[r.ts.date().replace(day=1)].add(r.animal_id)
    counts = {}
    for first in months:
        seen = set()
        for last in sorted(m for m in months if m >= first):
            seen |= months[last]
            counts[first, last] = len(seen)
    return counts


def check(rows, want: dict[tuple, int]) -> None:
    got = {(r.from_month, r.to_month): r.n_animals for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    assert all(abs(got[k] - n) <= (5 if n <= 100 else 0.05 * n) for k, n in want.items())


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_period_is_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    check(P.distinct_animals_any_period(spark, root).collect(), exact(read_outcome_rows(spark, root)))


def test_files_in_parts_and_after_a_stop(spark, data_dir, tmp_path, monkeypatch):
    raw, target = read_outcome_rows(spark, f"{data_dir}/sf0.001"), str(tmp_path / "summaries")
    files = sorted(r[0] for r in raw.select("export_file").distinct().collect())
    some = raw.where(F.col("export_file").isin(files[::2]))
    assert P.add_exports(spark, some, target)
    before = {r.month: bytes(r.sketch) for r in P.read_summaries(spark, target).collect()}
    with monkeypatch.context() as m:
        m.delattr(P, "_finish")  # the load dies after its summaries are written
        with pytest.raises(NameError):
            P.add_exports(spark, raw, target)
    assert {r.month: bytes(r.sketch) for r in P.read_summaries(spark, target).collect()} == before
    assert P.add_exports(spark, raw, target)
    assert not P.add_exports(spark, raw, target)
    check(P.animals_by_period_from(P.read_summaries(spark, target)).collect(), exact(raw))


def test_no_exports(spark, tmp_path):
    assert P.animals_by_period_from(P.read_summaries(spark, str(tmp_path))).collect() == []
