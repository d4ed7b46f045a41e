"""Counts at every level of detail, against SQL and their own sums."""

from __future__ import annotations

from collections import Counter

import pytest

from shelterstar.plans import cube, star_sql
from shelterstar.sources.tables import read_outcome_rows
from tests.conftest import canon, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cube_matches_sql_and_every_level_has_all_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = cube.outcome_cube(spark, root).collect()
    assert canon(rows) == canon(duck(root).sql(star_sql.OUTCOME_CUBE_SQL).fetchall())
    levels = Counter()
    for r in rows:
        levels[r.totalled] += r.ct
    assert len(levels) == 16 and set(levels.values()) == {levels[15]}


def test_no_rows(spark, sf001):
    assert cube.outcome_cube_from(read_outcome_rows(spark, sf001).where("src_row < -1")).collect() == []
