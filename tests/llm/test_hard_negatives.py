"""Hard negatives against all scores, and the search's early end."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelterstar.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, block int"


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    ints = {r[0]: (r[2], [int(np.floor(256 * float(np.float32(x)))) for x in r[1]]) for r in rows}
    out = []
    for a, (label, x) in ints.items():
        if a % every:
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y)), b) for b, (_, y) in ints.items() if b != a)
        for positive, b in [s for s in scores if ints[s[1]][0] == label][:5]:
            fits = [s for s in scores if ints[s[1]][0] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            out += [(a, b, k + 1, c, -positive, -negative) for k, (negative, c) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("dims", [2, 16])
def test_negatives_match_brute_force(spark, monkeypatch, dims):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 20)
    draw = np.random.default_rng(dims)
    rows = [(k, draw.normal(0, 0.3, dims).round(1).tolist(), int(draw.integers(0, 4))) for k in range(500)]
    rows += [(1000 + k, rows[10][1], rows[10][2]) for k in range(40)] + [(2000 + k, rows[10][1], 9) for k in range(40)]
    rows += [(5000, [0.0] * dims, 1), (5010, [9e4] * dims, 2), (5020, [-9e4] * dims, 77)]
    odd = [(6000, None, 1), (6010, [None] * dims, 1), (6020, [float("nan")] * dims, 1), (6030, [0.1] * dims, None), (None, [0.1] * dims, 1), (6040, [0.1], 1), rows[10]]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    got = hn.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_the_search_ends_before_it_has_read_all_rows(monkeypatch):
    monkeypatch.setattr(hn, "STEP", 16)
    draw = np.random.default_rng(3)
    rows = draw.integers(-1000, 1000, (4000, 2))
    lists = hn.Lists(np.arange(4000), np.zeros(4000, int), rows)
    scored = []
    products = hn._products
    monkeypatch.setattr(hn, "_products", lambda a, b: scored.append(len(b)) or products(a, b))
    anchor = np.array([[30, -20]])
    low = np.full((1, 1), hn._LOWEST)
    _, found, score = hn.search(lists, np.array([-1]), np.array([0]), anchor, low, ~low, True, 5)
    every = rows @ anchor[0]
    best = np.lexsort((np.arange(4000), -every))[:5]
    assert found.tolist() == best.tolist() and score.tolist() == every[best].tolist()
    assert sum(scored) < 1000


def test_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0).collect() == []
