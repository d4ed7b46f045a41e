"""Generic operators against brute-force Python on small rows built here (odd rows included)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelterstar.operators import checks
from shelterstar.operators.history import scd2_history, status_changes
from shelterstar.operators.keys import first_seen_keys, null_safe_join, number_rows


def _rows(seed, n=300):
    rng = random.Random(seed)
    groups = ["a", "b", None]
    out = []
    used = set()
    for _ in range(n):
        g = rng.choice(groups)
        o = rng.randrange(0, 10_000)
        while (g, o) in used:
            o = rng.randrange(0, 10_000)
        used.add((g, o))
        out.append((g, o, rng.choice(["x", "y", None]), rng.choice([1, 2, None])))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width,buckets", [(None, 7), (64, None), (None, 1 << 16)])
def test_number_rows_is_rank_within_group(spark, seed, width, buckets):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, o bigint, v string, w int").repartition(5)
    kwargs = {"width": width} if width else {"target_buckets": buckets}
    got = {(r.g, r.o): r.n for r in number_rows(df, "o", "n", partition_cols=["g"], **kwargs).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for i, o in enumerate(sorted(r[1] for r in rows if r[0] == g), start=1):
            expected[(g, o)] = i
    assert got == expected


def test_number_rows_with_prefix_and_bucket_column(spark):
    rows = [("f2", 0, 1), ("f1", 100, 0), ("f1", 0, 1), ("f1", 0, 0), ("f2", 0, 0), ("f1", 100, 1)]
    df = spark.createDataFrame(rows, "feed string, page bigint, pos int")
    got = sorted((r.feed, r.page, r.pos, r.n) for r in number_rows(df, "pos", "n", prefix_cols=["feed"], bucket_col="page").collect())
    assert [r[3] for r in got] == [1, 2, 3, 4, 5, 6]


def test_number_rows_with_null_keys_and_repeated_rows(spark):
    rows = [(g, f, p, o) for g in ("a", None) for f in ("f1", None) for p in (0, 100, None) for o in (0, 1, 1, None)]
    df = spark.createDataFrame(rows, "g string, feed string, page bigint, pos int").repartition(5)
    numbered = number_rows(df, "pos", "n", partition_cols=["g"], prefix_cols=["feed"], bucket_col="page").collect()

    def nulls_first(row):
        return [(v is not None, v or 0) for v in (row.page, row.pos)]

    for g in ("a", None):
        got = sorted((r for r in numbered if r.g == g), key=lambda r: r.n)
        assert [r.n for r in got] == list(range(1, 25))
        assert got == sorted(got, key=lambda r: (r.feed is not None, nulls_first(r)))


def test_number_rows_shuffles_the_rows_once(spark, tmp_path):
    spark.createDataFrame([("f1", 0, 0, "x")], "feed string, page bigint, pos int, v string").write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_rows(stored, "pos", "n", partition_cols=["feed"], bucket_col="page")
        plan = numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    # two shuffles count the pages and sum them up; one brings the sums and one the rows to the join
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 4


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "o bigint")
    assert number_rows(df, "o", "n").count() == 0


def test_first_seen_keys_follow_first_appearance_and_nulls_match(spark):
    rows = [(5, "b"), (1, "a"), (3, None), (2, "b"), (9, "a"), (4, None)]
    df = spark.createDataFrame(rows, "o bigint, v string").repartition(3)
    got = sorted((r.k, r.v) for r in first_seen_keys(df, ["v"], ["o"], "k").collect())
    assert got == [(1, "a"), (2, "b"), (3, None)]


def test_null_safe_join_matches_nulls(spark):
    left = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "id int, k string")
    right = spark.createDataFrame([(None, 10), ("x", 20)], "k string, val int")
    got = sorted((r.id, r.val) for r in null_safe_join(left, right, ["k"]).collect())
    assert got == [(1, 10), (2, 20)]
    anti = sorted(r.id for r in null_safe_join(left, right, ["k"], "left_anti").collect())
    assert anti == [3]


def test_checks_find_injected_violations(spark):
    dim = spark.createDataFrame([("A1", "Dog"), ("A1", "Cat"), (None, "Dog"), ("A1234567", None)], "animal_id string, animal_type string")
    fact = spark.createDataFrame([(1, "A1"), (2, "A9"), (3, None)], "outcome_id int, animal_id string")
    dup = {(r.animal_id, r.n_rows) for r in checks.unique_key_violations(dim, ["animal_id"]).collect()}
    assert dup == {(None, 1), ("A1", 2)}
    unknown = checks.unknown_keys(fact, {"animal_id": (dim, "animal_id")})
    assert [tuple(r) for r in checks.rows_with_keys(fact, "outcome_id", unknown).collect()] == [(2, "animal_id", "A9")]
    nulls = {(r.table_name, r.column_name): r.null_rows for r in checks.null_counts({"d": dim}, [("d", "animal_id"), ("d", "animal_type")]).collect()}
    assert nulls == {("d", "animal_id"): 1, ("d", "animal_type"): 1}
    wide = [(r.value, r.length) for r in checks.over_width(dim, "d", "animal_id", 7).collect()]
    assert wide == [("A1234567", 8)]
    deps = [(r.animal_id, r.n_types) for r in checks.dependency_violations(dim, "animal_id", "animal_type").collect()]
    assert deps == [("A1", 2)]
    flagged = checks.rule_violations(fact, "outcome_id", {"no_id": F.col("animal_id").isNull(), "odd": F.col("outcome_id") % 2 == 1})
    assert sorted((r.outcome_id, r.reason) for r in flagged.collect()) == [(1, "odd"), (3, "no_id"), (3, "odd")]


def test_number_rows_with_more_buckets_than_one_super_bucket(spark):
    # sparse values, one bucket per row: the offsets span two super-buckets
    df = spark.range(70_000).select((F.col("id") * 1000).alias("o"), F.col("id"))
    numbered = number_rows(df.repartition(7), "o", "n", width=1)
    assert numbered.where(F.col("n") != F.col("id") + 1).count() == 0
    assert numbered.count() == 70_000


def test_history_of_a_key_that_holds_most_rows(spark):
    # one key with 20,000 rows in a month, its status changing now and then, beside small keys
    hot = F.when(F.col("id") % 10 < 9, F.lit("A000000")).otherwise(F.concat(F.lit("B"), F.col("id") % 700))
    rows = spark.range(22_000).select(
        hot.alias("k"), F.col("id").alias("tie"),
        F.expr("timestamp_ntz'2024-03-09 00:00:00' + make_interval(0, 0, 0, 0, 0, id * 37 % 40000, 0)").alias("ts"),
        F.expr("CASE WHEN id * 37 % 40000 DIV 700 % 3 < 2 THEN id * 37 % 40000 DIV 700 % 3 = 0 END").alias("status"),
    )
    expected, last = [], {}
    for r in sorted(rows.collect(), key=lambda r: (r.k, r.ts, r.tie)):
        if r.k not in last or last[r.k] is not r.status:
            expected.append((r.k, r.ts, r.status))
        last[r.k] = r.status
    got = scd2_history(rows, "k", "ts", "tie", "status").orderBy("k", "version").collect()
    assert [(r.k, r.valid_from, r.status) for r in got] == expected
    slices = status_changes(rows, "k", "ts", "tie", "status").where("k = 'A000000'").select("__slice").distinct()
    assert slices.count() > 20
