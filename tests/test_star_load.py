"""The star job validates before publishing and writes nothing when a check fails."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shelterstar.codes import OUTCOME_TYPE_IDS
from shelterstar.plans import star_sql as S
from shelterstar.plans.star import clean_outcomes
from shelterstar.plans.star_load import build_and_publish_star, csv_star_publish, publish_star_from_csv, read_joined_star
from shelterstar.plans.star_quality import dim_animals_latest_from
from shelterstar.sources.export_csv import text_records
from shelterstar.sources.tables import read_export_lines, read_outcome_rows
from tests.conftest import canon, duck


def test_report_matches_sql_and_nothing_is_published(spark, sf001):
    target = tempfile.mkdtemp(prefix="star-")
    report = build_and_publish_star(spark, read_outcome_rows(spark, sf001), target)
    assert canon(report.collect()) == canon(duck(sf001).sql(S.STAR_BUILD_LOAD_SQL).fetchall())
    assert not report.first().published
    for name in ("dim_animals", "dim_dates", "dim_outcome_types", "fct_outcomes"):
        assert spark.read.parquet(f"{target}/{name}").count() == 0  # typed, empty tables exist
    assert spark.read.parquet(f"{target}/quarantine").count() > 0


def test_clean_input_is_published_with_dimensions_and_fact(spark, sf001):
    raw = read_outcome_rows(spark, sf001)
    # keep one row per well-formed animal id, so every check passes
    one_per_id = raw.where(F.length("animal_id") == 7).groupBy("animal_id").agg(F.min("src_row").alias("src_row"))
    clean_input = raw.join(one_per_id, ["animal_id", "src_row"], "left_semi")
    target = tempfile.mkdtemp(prefix="star-")
    report = {r.table_name: r for r in build_and_publish_star(spark, clean_input, target).collect()}
    assert all(r.published and r.violations == 0 for r in report.values())
    for name, r in report.items():
        assert spark.read.parquet(f"{target}/{name}").count() == r.rows


def test_publish_to_an_in_process_jdbc_database(spark, sf001):
    from shelterstar.sources.targets import JdbcTarget

    raw = read_outcome_rows(spark, sf001)
    one_per_id = raw.where(F.length("animal_id") == 7).groupBy("animal_id").agg(F.min("src_row").alias("src_row"))
    clean_input = raw.join(one_per_id, ["animal_id", "src_row"], "left_semi")
    # an embedded in-memory database of this process only; no server is started
    target = JdbcTarget("jdbc:derby:memory:shelterstar_star;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    report = {r.table_name: r for r in build_and_publish_star(spark, clean_input, target).collect()}
    assert all(r.published for r in report.values())
    for name, r in report.items():
        assert target.read(spark, name).count() == r.rows
    # publishing again replaces the rows instead of adding to them
    build_and_publish_star(spark, clean_input, target)
    assert target.read(spark, "fct_outcomes").count() == report["fct_outcomes"].rows


HEADER = "Animal ID,Name,DateTime,MonthYear,Date of Birth,Outcome Type,Outcome Subtype,Animal Type,Sex upon Outcome,Age upon Outcome,Breed,Color"


def test_star_from_csv_equals_the_star_of_the_same_records(spark, sf001):
    target = tempfile.mkdtemp(prefix="csv-star-")
    got = csv_star_publish(spark, sf001, target)
    lines = read_export_lines(spark, sf001)
    raw = text_records(lines).where("n_fields = 12").withColumnRenamed("line_id", "src_row")
    clean = clean_outcomes(raw).where("length(animal_id) <= 7 AND animal_type IS NOT NULL")
    animals = {r.animal_id: r for r in dim_animals_latest_from(clean).collect()}
    labels = {v: k for k, v in OUTCOME_TYPE_IDS.items()}
    expected = []
    for n, r in enumerate(sorted(clean.collect(), key=lambda r: r.src_row), 1):
        a = animals[r.animal_id]
        expected.append((n, r.animal_id, a.name, a.dob, a.sex, a.animal_type, a.breed, a.color, r.ts.date(), r.ts.year, r.ts.month,
                         r.ts.day, r.time, labels[r.outcome_type_id], r.outcome_subtype, r.is_fixed))
    assert canon(got.collect()) == canon(expected) and len(expected) > 100
    n_records = lines.where("line_no > 1 AND trim(BOTH '\r' FROM line) <> ''").count()
    assert spark.read.parquet(f"{target}/quarantine").count() == n_records - len(expected)


def test_bad_csv_records_are_quarantined_with_file_line_and_reason(spark):
    tail = ",Jan 2014,,Adoption,,{},Intact Male,1 year,Mix,Black"
    texts = [
        HEADER,
        "A000001,Bo,01/05/2014 09:52:09 AM" + tail.format("Dog"),
        "A000002,Bo,31/05/2014 09:52:09 AM" + tail.format("Dog"),
        "A0000003,Bo,01/05/2014 09:52:09 AM" + tail.format("Dog"),
        "A000004,Bo,01/05/2014 09:52:09 AM" + tail.format("NULL"),
        "A000005,Bo",
    ]
    lines = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(texts, 1)], "line_id long, file_name string, line_no int, line string")
    target = tempfile.mkdtemp(prefix="csv-star-")
    assert all(r.published for r in publish_star_from_csv(spark, lines, target).collect())
    assert [r.animal_id for r in read_joined_star(spark, target).collect()] == ["A000001"]
    assert canon(spark.read.parquet(f"{target}/quarantine").collect()) == [
        ("f", 3, "bad_datetime"), ("f", 4, "bad_animal_id"), ("f", 5, "no_animal_type"), ("f", 6, "wrong_field_count")
    ]
