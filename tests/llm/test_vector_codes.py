"""Vector codes: the search against all distances, and whole results against a plain version."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from shelterstar.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


@pytest.mark.parametrize("spread", [1, 4, 1000])
def test_orchard_search_finds_the_first_nearest_entry(spread):
    draw = np.random.default_rng(spread)
    entries = draw.integers(-spread, spread + 1, (200, 4))
    vectors = draw.integers(-2 * spread, 2 * spread + 1, (3000, 4))
    entry, distance = vc.nearest(vectors, entries, *vc.neighbour_lists(entries))
    every = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all()
    assert (distance == every.min(axis=1)).all()


def plain(rows: list[tuple]) -> tuple[list[tuple], str]:
    """The rounds as stated: all distances, floored means, unused entries stay."""
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    x = np.floor(1024 * np.array([r[1] for r in ordered], np.float32).astype(float)).astype(int)
    codes, errors, text = [], [], []
    for part in np.split(x, 4, axis=1):
        book = part[:256].copy()
        for left in range(4, -1, -1):
            apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            code = apart.argmin(axis=1)
            for k in set(code.tolist()) if left else ():
                book[k] = part[code == k].sum(axis=0) // (code == k).sum()
        codes.append(code)
        errors.append(apart.min(axis=1))
        text += book.ravel().tolist()
    total = np.sum(errors, axis=0).tolist()
    labels = {r[2]: sum(t for t, q in zip(total, ordered) if q[2] == r[2]) for r in ordered}
    out = [(r[0], "".join(f"{c[k]:02x}" for c in codes), total[k], labels[r[2]]) for k, r in enumerate(ordered)]
    return out, sha256(",".join(map(str, text)).encode()).hexdigest()


def test_codes_match_the_plain_version(spark):
    draw = np.random.default_rng(12)
    rows = [(k, draw.normal(0, 0.2, 8).astype(np.float32).tolist(), k % 3 or None) for k in range(900, 0, -1)]
    rows += [(2000 + k, rows[5][1], 7) for k in range(50)] + [rows[3], (None, [0.5] * 8, 1)]
    bad = [(5000, None, 1), (5001, [], 1), (5002, [None] + [0.0] * 7, 1), (5003, [float("nan")] * 8, 1), (5004, [float("inf")] * 8, 1), (-1, None, 1), (5005, [0.1] * 4, 1)]
    df = spark.createDataFrame([(*r, "x", 3) for r in rows + bad], SCHEMA).repartition(5)
    want, digest = plain(rows)
    got = vc.compressed(df).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r)[:4] for r in got), key=key) == sorted(want, key=key)
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_few_odd_and_no_vectors(spark):
    one = vc.compressed(spark.createDataFrame([(3, [1.0, 2.0, 3.0], None, None, None)], SCHEMA)).collect()
    assert [(r.code, r.error) for r in one] == [("00000000", 0)]
    huge = vc.compressed(spark.createDataFrame([(k, [3e38, -3e38, 0.0, k * 1.0], 1, None, None) for k in range(3)], SCHEMA)).collect()
    assert [r.error for r in huge] == [0, 0, 0]
    assert vc.compressed(spark.createDataFrame([(1, None, 1, None, None)], SCHEMA)).collect() == []
