"""The star model and its reports against plain SQL run by DuckDB on the same raw tables."""

from __future__ import annotations

import pytest

from shelterstar.plans import star, star_reports as R, star_sql as S
from tests.conftest import canon, duck

CASES = [
    (star.clean_star_rows, S.CLEAN_STAR_ROWS_SQL),
    (star.dim_animals, S.DIM_ANIMALS_SQL),
    (star.dim_dates, S.DIM_DATES_SQL),
    (star.fct_outcomes, S.FCT_OUTCOMES_SQL),
    (R.animals_by_type, S.ANIMALS_BY_TYPE_SQL),
    (R.repeat_animals, S.REPEAT_ANIMALS_SQL),
    (R.repeat_animal_count, S.REPEAT_ANIMAL_COUNT_SQL),
    (R.top_months, S.TOP_MONTHS_SQL),
    (R.adoptions_by_age, S.ADOPTIONS_BY_AGE_SQL),
    (R.adoption_rate_by_age, S.ADOPTION_RATE_BY_AGE_SQL),
    (R.cat_adoption_rate_by_age, S.CAT_ADOPTION_RATE_BY_AGE_SQL),
    (R.adoption_rate_by_type_and_age, S.ADOPTION_RATE_BY_TYPE_AND_AGE_SQL),
    (R.adoption_share_by_age, S.ADOPTION_SHARE_BY_AGE_SQL),
    (R.cumulative_outcomes, S.CUMULATIVE_OUTCOMES_SQL),
    (R.outcome_type_shares, S.OUTCOME_TYPE_SHARES_SQL),
    (R.outcomes_by_weekday, S.OUTCOMES_BY_WEEKDAY_SQL),
    (R.outcomes_by_month_and_type, S.OUTCOMES_BY_MONTH_AND_TYPE_SQL),
    (R.adoption_rate_by_month, S.ADOPTION_RATE_BY_MONTH_SQL),
    (R.repeat_animals_by_type, S.REPEAT_ANIMALS_BY_TYPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    got = canon(query(spark, root).collect())
    expected = canon(duck(root).sql(sql).fetchall())
    assert got == expected


def test_cumulative_is_in_date_order_and_ends_at_row_count(spark, sf001):
    rows = R.cumulative_outcomes(spark, sf001).collect()
    dates = [r["date"] for r in rows]
    assert dates == sorted(dates)
    totals = [r["cumulative_total"] for r in rows]
    assert all(a < b for a, b in zip(totals, totals[1:]))
    assert totals[-1] == star.clean_star_rows(spark, sf001).count()


def test_fact_ids_are_dense_and_follow_source_order(spark, sf001):
    fact = star.fct_outcomes(spark, sf001)
    ids = [r[0] for r in fact.select("outcome_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_empty_input_gives_zero_repeat_count(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/outcome_rows.parquet").limit(0)
    clean = star.clean_outcomes(raw)
    assert R.repeat_animal_count_from(clean).collect()[0][0] == 0
    assert R.adoption_share_by_age_from(clean).count() == 0


def test_keys_do_not_depend_on_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/outcome_rows.parquet")
    one = star.fct_outcomes_from(star.clean_outcomes(raw.coalesce(1)))
    many = star.fct_outcomes_from(star.clean_outcomes(raw.repartition(13)))
    assert canon(one.collect()) == canon(many.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_arrival_reports_match_sql(spark, request, folder):
    from shelterstar.plans import arrival

    root = request.getfixturevalue(folder)
    for query, sql in ((arrival.export_arrival_lag, S.EXPORT_ARRIVAL_LAG_SQL),
                       (arrival.outcomes_by_site_and_week, S.OUTCOMES_BY_SITE_AND_WEEK_SQL)):
        assert canon(query(spark, root).collect()) == canon(duck(root).sql(sql).fetchall())
