"""The source mix: targets by repeated sharing, exact totals, and an even schedule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelterstar.llm import source_mix as sm

SCHEMA = "doc_id long, text string, source string, size string"


def shared(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight; cap, and share the excess again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: sm.WEIGHTS[k % 3] for k, s in enumerate(order)}
    full: set[str | None] = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        out = {s: 2.0 * sizes[s] for s in full} | {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if out[s] > 2 * sizes[s]}
        if not over:
            return out
        full |= over


def documents() -> list[tuple]:
    draw = random.Random(4)
    rows = [(k, " ".join("w" * draw.randrange(1, 1500)), draw.choice(["a", "a", "a", "b", "c", "é", None]), "x") for k in range(300)]
    return rows + [(900, None, "a", None), (901, "", "empty source", None), (None, "no id here", "b", None), (902, "two\tx\x0by", "b", None), (902, "two\tx\x0by", "b", None)]


def test_targets_and_words_taken(spark):
    rows = documents()
    got = sm.words_taken(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes: dict[str | None, int] = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets, taken = shared(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    again = sm.words_taken(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_every_stretch_of_the_schedule_has_all_sources(spark):
    mixed, _ = sm.mix(spark.createDataFrame(documents(), SCHEMA))
    slots = mixed.select("slot", F.coalesce("source", F.lit("-")).alias("source")).distinct().orderBy("slot").collect()
    assert len({r.slot for r in slots}) == len(slots)
    names, half = [r.source for r in slots], len(slots) // 2
    for source in set(names):
        assert abs(names[:half].count(source) - names[half:].count(source)) <= 6
    spans = mixed.groupBy("slot").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("n"))
    assert spans.where(F.col("n") > sm.BLOCK_WORDS).count() == 0


def test_no_words(spark):
    assert sm.words_taken(spark.createDataFrame([], SCHEMA)).count() == 0
    row = sm.words_taken(spark.createDataFrame([(1, None, None, None)], SCHEMA)).first()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0.0, 0)
