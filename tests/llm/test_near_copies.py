"""Near-copy groups against brute force over all pairs, with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash

from shelterstar.llm import near_copies as nc

SCHEMA = "doc_id long, text string, fp string, component_id string"


def brute_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(fps: dict[int, int], bits: int = 3) -> dict[int, int]:
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                low = min(group[a], group[b])
                if (fps[a] ^ fps[b]).bit_count() <= bits and (group[a], group[b]) != (low, low):
                    group[a] = group[b] = low
                    changed = True
    return group


def texts() -> list[str | None]:
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    out: list[str | None] = [None, "", " \n\t", "One", "one two", "ONE TWO", "Ärger mit Übermut und", "x " * 30000]
    for _ in range(12):
        words = draw.choices(vocabulary, k=400)
        out += [" ".join(words)] * 2
        for _ in range(4):
            words = list(words)
            words[draw.randrange(400)] = "changed"
            out.append(" ".join(words))
    return out


def test_groups_equal_those_of_all_pairs(spark):
    rows = [(k, t, "clash", None) for k, t in enumerate(texts())]
    got = {r.doc_id: r for r in nc.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    fps = {k: brute_fingerprint(t) for k, t, *_ in rows}
    assert {k: r.fp % (1 << 64) for k, r in got.items()} == fps
    assert {k: r.component_id for k, r in got.items()} == brute_groups(fps)


def test_null_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "only this one here")]
    got = nc.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert nc.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_buckets_larger_than_a_tile_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(nc, "TILE", 8)
    draw = np.random.default_rng(3)
    base = [0b1011 << 40, 0x5555_0000_FFFF_1234]
    fps = sorted({b ^ sum(1 << int(x) for x in draw.integers(0, 10, 3)) for b in base for _ in range(80)})
    edges = nc._links_in_buckets  # the tiles are set when the tasks are planned, so run the steps here
    keys = np.zeros(len(fps), np.int64)
    found = pa.Table.from_batches(edges(iter([pa.record_batch({"k": keys, "part": keys, "fp": np.array(fps, np.int64)})]), 3)).to_pylist()
    tiles = [r["members"] for r in found if r["members"]]
    assert len(tiles) == -(-len(fps) // 8)
    pairs = pa.record_batch({"x": [a for k, a in enumerate(tiles) for _ in tiles[k + 1 :]], "y": [b for k in range(len(tiles)) for b in tiles[k + 1 :]]})
    across = [r for batch in nc._links_of_tiles(iter([pairs]), 3) for r in batch.to_pylist()]
    got = {f: f for f in fps}
    changed = True
    while changed:
        changed = False
        for r in [*(r for r in found if r["a"] is not None), *across]:
            low = min(got[r["a"]], got[r["b"]])
            if (got[r["a"]], got[r["b"]]) != (low, low):
                got[r["a"]] = got[r["b"]] = low
                changed = True
    assert got == brute_groups({f: f for f in fps})


def test_large_buckets_leave_tiles_wherever_batches_end(monkeypatch):
    monkeypatch.setattr(nc, "TILE", 8)
    sizes = [3, 20, 8, 9, 1, 40, 17]
    parts = np.repeat(np.arange(len(sizes)), sizes)
    fps = np.arange(len(parts), dtype=np.int64)
    for rows in (len(parts), 50, 13, 5, 1):
        batches = (pa.record_batch({"k": parts[s : s + rows] * 0, "part": parts[s : s + rows], "fp": fps[s : s + rows]}) for s in range(0, len(parts), rows))
        found = [r for r in pa.Table.from_batches(nc._links_in_buckets(batches, 3)).to_pylist() if r["members"]]
        got = {(r["part"], r["tile"]): np.frombuffer(r["members"], np.int64).tolist() for r in found}
        want = {(p, t): fps[parts == p][8 * t : 8 * t + 8].tolist() for p, n in enumerate(sizes) if n > 8 for t in range(-(-n // 8))}
        assert got == want and len(found) == len(want)
