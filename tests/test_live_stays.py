"""The live register equals the stays of all rows read so far, at any pace and after a restart."""

from __future__ import annotations

import pyarrow.parquet as pq

from shelterstar.plans.stays import animal_stays
from shelterstar.streaming import live_stays as L
from tests.conftest import canon


def test_register_is_current_after_every_stop(spark, data_dir, tmp_path):
    tables = {"intakes": "intake_id", "outcome_rows": "src_row"}
    rows = {name: pq.read_table(f"{data_dir}/sf0.001/{name}.parquet").sort_by(key) for name, key in tables.items()}
    target, landing = str(tmp_path / "register"), tmp_path / "landing"
    done = dict.fromkeys(tables, 0)
    # outcomes first run behind, then ahead
    for go, upto in enumerate(({"intakes": 0.5, "outcome_rows": 0.1}, {"intakes": 0.6, "outcome_rows": 0.9}, {"intakes": 1, "outcome_rows": 1})):
        for name, table in rows.items():
            (landing / name).mkdir(parents=True, exist_ok=True)
            end, middle = int(len(table) * upto[name]), (done[name] + int(len(table) * upto[name])) // 2
            for k, (a, b) in enumerate(((done[name], middle), (middle, end))):
                pq.write_table(table.slice(a, b - a), landing / name / f"part-{go}-{k}.parquet")
            done[name] = end
        streams = [
            spark.readStream.schema(spark.read.parquet(f"{landing}/{name}").schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/{name}") for name in tables
        ]
        L.start_register(L.both_streams(*streams), target, f"{target}/_checkpoint").awaitTermination()
        so_far = tmp_path / f"so_far{go}"
        so_far.mkdir()
        for name in tables:
            pq.write_table(rows[name].slice(0, done[name]), so_far / f"{name}.parquet")
        got = L.read_register(spark, target)
        want = animal_stays(spark, str(so_far))
        assert got.dtypes == want.dtypes
        assert canon(got.collect()) == canon(want.collect())
    bad = {r.table_name for r in L.read_quarantine(spark, target).collect()}
    assert bad <= set(tables)


def test_whole_tables_with_odd_rows(spark, odd):
    assert canon(L.stream_stays(spark, odd).collect()) == canon(animal_stays(spark, odd).collect())


def test_no_rows(spark, data_dir, tmp_path):
    for name in ("intakes", "outcome_rows"):
        pq.write_table(pq.read_table(f"{data_dir}/sf0.001/{name}.parquet").slice(0, 0), tmp_path / f"{name}.parquet")
    assert L.stream_stays(spark, str(tmp_path)).collect() == []
