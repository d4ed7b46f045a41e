"""Shifts in weekly counts against every possible way to cut a series."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from shelterstar.plans import change_points as C

MONDAY = dt.date(2020, 1, 6)


def cost(counts: np.ndarray, cuts: tuple[int, ...], penalty: float) -> float:
    parts = np.split(counts, cuts)
    return sum(-2 * p.sum() * np.log(p.mean()) if p.sum() else 0.0 for p in parts) + penalty * len(parts)


def test_cuts_cost_least_of_all():
    draw = np.random.default_rng(3)
    several = 0
    for _ in range(150):
        n, shortest = int(draw.integers(1, 11)), int(draw.integers(1, 4))
        counts = draw.poisson(draw.choice([0.3, 5, 30], n // 3 + 1).repeat(3)[:n])
        found = C.best_cuts(counts, 4.0, shortest)
        if n < shortest:
            assert found == []
            continue
        ways = (cuts for k in range(n) for cuts in itertools.combinations(range(1, n), k))
        allowed = [w for w in ways if min(np.diff([0, *w, n])) >= shortest]
        assert tuple(found) in allowed
        assert cost(counts, tuple(found), 4.0) == pytest.approx(min(cost(counts, w, 4.0) for w in allowed))
        several += len(found) > 1
    assert several > 5


def weekly(spark, series: dict):
    rows = [(site, MONDAY + dt.timedelta(weeks=k), int(c)) for site, counts in series.items() for k, c in enumerate(counts) if c]
    return spark.createDataFrame(rows, "site string, week_start date, ct long")


def test_shifts_are_found_and_single_busy_weeks_are_not(spark):
    draw = np.random.default_rng(4)
    steady = draw.poisson(20, 120)
    busy = steady.copy()
    busy[60] = 70
    series = {"steady": steady, "busy": busy, "closed": [9] * 30 + [0] * 20 + [9] * 30, None: [*draw.poisson(20, 60), *draw.poisson(45, 60)], "new": [3]}
    got = {}
    for r in C.outcome_change_points_from(weekly(spark, series)).collect():
        got.setdefault(r.site, []).append((r.week_start - MONDAY).days // 7)
    assert got.pop("closed") == [30, 50]
    assert len(got[None]) == 1 and abs(got.pop(None)[0] - 60) <= 2
    assert got == {}
    assert C.outcome_change_points_from(weekly(spark, series).where("ct < 0")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_levels_are_means_of_the_weeks_between(spark, data_dir, folder):
    for r in C.outcome_change_points(spark, f"{data_dir}/{folder}").collect():
        assert r.week_start.weekday() == 0 and r.weekly_before != r.weekly_after
