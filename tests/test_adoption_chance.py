"""Adoption chances: better than the plain share, blind to what comes later, stored for later arrivals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelterstar.plans import adoption_chance as A
from shelterstar.plans.stays import animal_stays

SCHEMA = "animal_id string, intake_ts timestamp_ntz, site string, intake_type string, animal_type string, outcome_ts timestamp_ntz, outcome_type_id int, days int"


def test_predictions_beat_the_share_of_adoptions(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = A.adoption_prediction(spark, root).collect()
    stays = animal_stays(spark, root)
    before = stays.where(F.col("outcome_ts") < F.lit(A.FROM_DATE)).agg(F.avg((F.col("outcome_type_id") == 2).cast("int"))).first()[0]
    assert len(rows) == stays.where(F.col("intake_ts") >= F.lit(A.FROM_DATE)).count()
    known = [(r.p_adoption, r.adopted) for r in rows if r.adopted is not None]
    error = lambda p: sum((p(q) - adopted) ** 2 for q, adopted in known) / len(known)
    assert len(known) > 1000 and error(lambda q: q) < 0.99 * error(lambda q: before)


@pytest.fixture(scope="module")
def stays(spark):
    """Made-up stays: strays are mostly adopted, wild animals never."""
    t = dt.datetime(2022, 1, 1, 9)
    rows = [(f"A{k}", t + dt.timedelta(days=k), "s", kind, "Dog", t + dt.timedelta(days=k + 5), 2 if kind == "Stray" and k % 5 else 4, 5)
            for k in range(400) for kind in ("Stray", "Wildlife")]
    return spark.createDataFrame(rows, SCHEMA)


def test_later_outcomes_change_nothing(spark, stays, tmp_path):
    before = dt.date(2022, 9, 1)
    later = F.col("outcome_ts") >= F.lit(before)
    changed = stays.where(~later).unionByName(stays.where(later).withColumn("outcome_type_id", F.lit(2)).withColumn("outcome_ts", F.lit(None).cast("timestamp_ntz")))
    arrivals = stays.where(F.col("intake_ts") >= F.lit(before)).select("animal_id", "intake_ts", "site", "intake_type", "animal_type")
    found = []
    for k, known in enumerate((stays, changed.repartition(7))):
        assert A.learn(known, before, f"{tmp_path}/{k}")
        found.append(sorted(map(tuple, A.predicted(arrivals, f"{tmp_path}/{k}").collect())))
    assert found[0] == found[1]
    chances = {r[3]: r[5] for r in found[0]}
    assert chances["Stray"] > 0.6 and chances["Wildlife"] < 0.1


def test_unknown_and_missing_values_get_a_prediction(spark, stays, tmp_path):
    assert A.learn(stays, dt.date(2030, 1, 1), f"{tmp_path}/model")
    t = dt.datetime(2031, 5, 1)
    new = spark.createDataFrame([("B1", t, "new", "Gift", "Dragon"), ("B2", t, None, None, None)], "animal_id string, intake_ts timestamp_ntz, site string, intake_type string, animal_type string")
    assert all(0 < r.p_adoption < 1 for r in A.predicted(new, f"{tmp_path}/model").collect())


def test_nothing_to_learn_from(spark, stays, tmp_path, data_dir):
    assert not A.learn(stays, dt.date(2000, 1, 1), f"{tmp_path}/model")
    rows = A.adoption_prediction(spark, f"{data_dir}/sf0.001", dt.date(1999, 1, 1)).collect()
    assert rows and {r.p_adoption for r in rows} == {None}
