"""The aligned model and its reports against plain SQL; the load appends and quarantines."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from shelterstar.plans import aligned as A, aligned_sql as S, star_reports
from shelterstar.sources.export_csv import text_records
from shelterstar.sources.tables import read_export_lines, read_outcome_rows
from shelterstar.sources.targets import JdbcTarget
from tests.conftest import canon, duck

CASES = [
    (A.aligned_rows, S.ALIGNED_OUTCOMES_LOAD_SQL),
    (A.aligned_fct_animal, S.ALIGNED_FCT_ANIMAL_SQL),
    (A.registered_animals_by_type, S.REGISTERED_ANIMALS_BY_TYPE_SQL),
    (A.repeat_count_from_fact, S.REPEAT_COUNT_FROM_FACT_SQL),
    (A.top_month_names, S.TOP_MONTH_NAMES_SQL),
    (A.cat_adoption_percent, S.CAT_ADOPTION_PERCENT_SQL),
    (A.adopted_cats_by_current_age, S.ADOPTED_CATS_BY_CURRENT_AGE_SQL),
    (A.cumulative_by_outcome_type, S.CUMULATIVE_BY_OUTCOME_TYPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert canon(query(spark, root).collect()) == canon(duck(root).sql(sql).fetchall())


def test_load_creates_then_appends(spark, sf001):
    target = tempfile.mkdtemp(prefix="aligned-")
    raw = read_outcome_rows(spark, sf001)
    first = A.load_aligned(raw, target)
    second = A.load_aligned(raw, target)
    assert second == first
    for name in ("outcomes", "dim_animal", "dim_time", "dim_outcometype", "fct_animal"):
        assert spark.read.parquet(f"{target}/{name}").count() == 2 * first["outcomes"]
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.count() > 0 and set(r[0] for r in quarantine.select("reason").distinct().collect()) == {"bad_datetime"}


def test_running_count_ties_share_a_total(spark):
    t = dt.datetime(2020, 1, 1, 10, 0)
    wide = spark.createDataFrame(
        [(t, "Adoption"), (t, "Adoption"), (t + dt.timedelta(seconds=1), "Adoption"), (t, "Transfer")],
        "datetime timestamp_ntz, outcome_type string",
    )
    got = sorted((r.outcome_type, r.cumulative_total) for r in A.cumulative_by_outcome_type_from(wide).collect())
    assert got == [("Adoption", 2), ("Adoption", 2), ("Adoption", 3), ("Transfer", 1)]


def test_leap_day_birthday_completes_on_first_of_march(spark):
    def wide(dob):
        return spark.createDataFrame(
            [("A1", dt.datetime(2021, 1, 1), dob, "Adoption", "Cat")],
            "animal_id string, datetime timestamp_ntz, date_of_birth string, outcome_type string, animal_type string",
        )

    before = A.adopted_cats_by_current_age_from(wide("02/29/2020"), as_of="2021-02-28").collect()
    after = A.adopted_cats_by_current_age_from(wide("02/29/2020"), as_of="2021-03-01").collect()
    assert before[0].age_category == "Kitten" and after[0].age_category == "Adult"


def test_aligned_star_from_csv_in_a_folder_and_in_a_database(spark, sf001):
    target = tempfile.mkdtemp(prefix="aligned-")
    got = canon(A.csv_aligned_star_load(spark, sf001, target).collect())
    raw = text_records(read_export_lines(spark, sf001)).where("n_fields = 12").withColumnRenamed("line_id", "src_row")
    expected = [
        (r.row_key, r.animal_id, r.row_key, r.row_key, r.datetime, r.month, int(r.year), r.outcome_type, r.outcome_subtype)
        for r in A.aligned_rows_from(raw).collect()
    ]
    assert got == canon(expected) and got
    # an embedded in-memory database of this process only; no server is started
    database = JdbcTarget("jdbc:derby:memory:shelterstar_aligned;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    A.load_aligned_from_csv(read_export_lines(spark, sf001), database)
    assert canon(A.read_joined_aligned(spark, database).collect()) == got


def test_approximate_counts_are_close_to_the_exact_ones(spark, sf001):
    for approximate, exact in (
        (A.approx_registered_animals_by_type, A.registered_animals_by_type),
        (star_reports.approx_animals_by_type, star_reports.animals_by_type),
    ):
        got, expected = dict(approximate(spark, sf001).collect()), dict(exact(spark, sf001).collect())
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in expected.items())
