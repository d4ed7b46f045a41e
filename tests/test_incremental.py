"""Incremental star appends and animal merges: same tables as a batch build, safe restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shelterstar.plans import incremental as I, star, star_quality
from shelterstar.plans.star_sql import ANIMAL_DIM_UPSERT_SQL, STAR_APPEND_EXPORTS_SQL
from shelterstar.sources.tables import read_outcome_rows
from tests.conftest import canon, duck


def _sf0001(data_dir):
    return f"{data_dir}/sf0.001"


def _files(raw):
    return sorted(r[0] for r in raw.select("export_file").distinct().collect())


def _arrived(raw, files):
    return raw.where(F.col("export_file").isin(files))


def test_append_with_restart_equals_batch_build(spark, data_dir):
    root = _sf0001(data_dir)
    raw = read_outcome_rows(spark, root)
    target = tempfile.mkdtemp(prefix="append-")
    files = _files(raw)
    assert I.append_exports(spark, _arrived(raw, files[:1]), target)
    assert I.append_exports(spark, _arrived(raw, files[:180]), target)  # the first file is not loaded again
    assert I.append_exports(spark, raw, target)
    assert not I.append_exports(spark, raw, target)  # nothing left
    fact = I.read_loaded(spark, target, "fct_outcomes")
    assert canon(fact.collect()) == canon(duck(root).sql(STAR_APPEND_EXPORTS_SQL).fetchall())
    clean = star.clean_star_rows(spark, root)
    assert canon(I.read_loaded(spark, target, "dim_animals").collect()) == canon(star.dim_animals_from(clean).collect())
    assert canon(I.read_loaded(spark, target, "dim_dates").collect()) == canon(star.dim_dates_from(clean).collect())


def test_redone_load_does_not_double_rows(spark, data_dir):
    root = _sf0001(data_dir)
    raw = read_outcome_rows(spark, root)
    target = tempfile.mkdtemp(prefix="append-")
    # a load that wrote its rows but died before logging its files is redone on restart
    I._append_rows(spark, _arrived(raw, _files(raw)[:40]), target, 1)
    I.append_exports(spark, raw, target)
    fact = I.read_loaded(spark, target, "fct_outcomes")
    assert fact.count() == star.clean_star_rows(spark, root).count()
    assert fact.select("outcome_id").distinct().count() == fact.count()


def test_empty_input_gives_empty_tables(spark, data_dir):
    raw = read_outcome_rows(spark, _sf0001(data_dir)).limit(0)
    target = tempfile.mkdtemp(prefix="append-")
    assert not I.append_exports(spark, raw, target) and not I.upsert_exports(spark, raw, target)
    assert I.read_loaded(spark, target, "fct_outcomes").count() == 0
    assert I.read_merged(spark, target).count() == 0


def test_upsert_one_file_at_a_time_with_restart(spark, data_dir):
    root = _sf0001(data_dir)
    raw = read_outcome_rows(spark, root)
    files = _files(raw)[:12]
    target = tempfile.mkdtemp(prefix="upsert-")
    for n in range(1, 13):
        assert I.upsert_exports(spark, _arrived(raw, files[:n]), target)
    part = _arrived(raw, files)
    assert not I.upsert_exports(spark, part, target)
    expected = star_quality.dim_animals_latest_from(star.clean_outcomes(part)).drop("n_outcomes")
    got = I.read_merged(spark, target).drop("last_ts")
    assert canon(got.collect()) == canon(expected.collect())


def test_upsert_matches_sql(spark, data_dir):
    root = _sf0001(data_dir)
    target = tempfile.mkdtemp(prefix="upsert-")
    got = I.animal_dim_upsert(spark, root, target)
    assert canon(got.collect()) == canon(duck(root).sql(ANIMAL_DIM_UPSERT_SQL).fetchall())
