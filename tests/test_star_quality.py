"""Quality views and checks of the star model against plain SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from shelterstar.plans import star, star_quality as Q, star_sql as S
from tests.conftest import canon, duck

CASES = [
    (Q.dim_animals_latest, S.DIM_ANIMALS_LATEST_SQL),
    (Q.outcome_key_conflicts, S.OUTCOME_KEY_CONFLICTS_SQL),
    (Q.dim_animal_history, S.DIM_ANIMAL_HISTORY_SQL),
    (Q.check_subtype_dependency, S.CHECK_SUBTYPE_DEPENDENCY_SQL),
    (Q.check_breed_dependency, S.CHECK_BREED_DEPENDENCY_SQL),
    (Q.check_code_lists, S.CHECK_CODE_LISTS_SQL),
    (Q.repeated_export_lines, S.REPEATED_EXPORT_LINES_SQL),
    (Q.outcome_row_validation, S.OUTCOME_ROW_VALIDATION_SQL),
    (Q.check_unique_key, S.CHECK_UNIQUE_KEY_SQL),
    (Q.check_foreign_key, S.CHECK_FOREIGN_KEY_SQL),
    (Q.check_not_null, S.CHECK_NOT_NULL_SQL),
    (Q.check_max_length, S.CHECK_MAX_LENGTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert canon(query(spark, root).collect()) == canon(duck(root).sql(sql).fetchall())


def _raw(spark, rows):
    cols = "src_row bigint, export_file string, animal_id string, name string, datetime string, " \
        "monthyear string, date_of_birth string, outcome_type string, outcome_subtype string, " \
        "animal_type string, sex_upon_outcome string, age_upon_outcome string, breed string, color string"
    return spark.createDataFrame(rows, cols)


def _row(src, animal="A000001", when="01/05/2014 09:52:09 AM", sex="Intact Male", otype="Adoption",
         name="Bo", dob="01/01/2010", color="Black"):
    return (src, "site00_outcomes_2014-01-06.csv", animal, name, when, "Jan 2014", dob, otype, None,
            "Dog", sex, "4 years", "Mix", color)


def test_history_versions_and_repeats(spark):
    raw = _raw(spark, [
        _row(1, when="01/05/2014 09:00:00 AM", sex="Intact Male"),
        _row(2, when="01/05/2014 09:00:00 AM", sex="Intact Male"),  # exact repeat: no version
        _row(3, when="03/05/2014 09:00:00 AM", sex="Neutered Male"),
        _row(4, when="05/05/2015 09:00:00 AM", sex="Unknown"),
        _row(5, when="06/05/2015 09:00:00 AM", sex="Unknown"),
    ])
    hist = Q.dim_animal_history_from(star.clean_outcomes(raw)).orderBy("version").collect()
    assert [(r.version, r.is_fixed, r.is_current) for r in hist] == [(1, False, False), (2, True, False), (3, None, True)]
    assert hist[0].valid_to == hist[1].valid_from == dt.datetime(2014, 3, 5, 9, 0)
    assert hist[2].valid_to is None


def test_clean_edge_cases(spark):
    raw = _raw(spark, [
        _row(1, name="*Bo"), _row(2, name="B*o*"), _row(3, name="*"), _row(4, name=None),
        _row(5, when="02/30/2014 01:00:00 AM"), _row(6, when="12/01/2014 12:20:00 AM"),
        _row(7, when="12/01/2014 12:20:00 PM"), _row(8, otype="adoption"), _row(9, otype="NULL"),
        _row(10, when="2014-04-18 13:36"), _row(11, sex="Unknown"),
    ])
    clean = {r.src_row: r for r in star.clean_outcomes(raw).collect()}
    assert [clean[i].name for i in (1, 2, 3, 4)] == ["Bo", "Bo", "", None]
    assert 5 not in clean and 8 not in clean
    assert clean[6].ts == dt.datetime(2014, 12, 1, 0, 20) and clean[7].ts == dt.datetime(2014, 12, 1, 12, 20)
    assert clean[9].outcome_type_id == 10
    assert clean[10].ts == dt.datetime(2014, 4, 18, 13, 36)
    assert clean[11].sex is None and clean[11].is_fixed is None
    bad = {(r.src_row, r.reason) for r in star.quarantined_outcomes(raw).collect()}
    assert bad == {(5, "bad_datetime"), (8, "bad_outcome_type")}


def test_age_band_boundaries(spark):
    from shelterstar.plans.star_reports import adoption_rate_by_age_from

    base = dt.date(2014, 1, 5)
    rows = []
    for i, days in enumerate([-400, 364, 365, 4014, 4015]):
        dob = (base - dt.timedelta(days=days)).strftime("%m/%d/%Y")
        rows.append(_row(i, dob=dob))
    got = {r.age: r.ttl for r in adoption_rate_by_age_from(star.clean_outcomes(_raw(spark, rows))).collect()}
    assert got == {"Kitten": 2, "Adult": 2, "Senior": 1}


def test_wall_clock_fields_do_not_depend_on_the_session_zone(spark):
    raw = _raw(spark, [_row(1, when="03/09/2014 02:30:00 AM")])  # a time that does not exist in US zones
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        r = star.clean_outcomes(raw).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.date_id, r.time) == ("20140309", "02:30:00")


def test_facts_with_keys_from_other_input_are_found(spark):
    known = star.clean_outcomes(_raw(spark, [_row(1), _row(2, animal="A000002")]))
    dimensions = Q.star_tables(spark, known, numbered=False)
    dimensions["dim_outcome_types"] = dimensions["dim_outcome_types"].where("outcome_type <> 'Transfer'")
    facts = star.clean_outcomes(_raw(spark, [
        _row(1), _row(2, animal="A000003"), _row(3, when="01/06/2014 09:00:00 AM"), _row(4, animal="A000003", otype="Transfer"),
    ]))
    transfer = star.clean_outcomes(_raw(spark, [_row(1, otype="Transfer")])).first().outcome_type_id
    got = sorted(tuple(r) for r in Q.check_foreign_key_from(facts, dimensions).collect())
    assert got == [(2, "animal_id", "A000003"), (3, "date_id", "20140106"), (4, "animal_id", "A000003"),
                   (4, "outcome_type_id", str(transfer))]
