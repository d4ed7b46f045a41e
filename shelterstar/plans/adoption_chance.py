"""How likely an arriving animal's stay ends in adoption, learnt from stays that ended earlier.

The model is a logistic regression on what is known at the door.  It learns from counts: stays are first
summed up by these features, so fitting costs the same however many stays there are.  The fitted model is
stored, and later arrivals are scored with it without learning again.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.codes import ADOPTION_ID
from shelterstar.plans.outcome_facts import outcome_facts
from shelterstar.plans.stays import INTAKES_SCHEMA, arrivals_from, stays_from
from shelterstar.session import new_run_dir
from shelterstar.sources.tables import read_declared, staged

FROM_DATE = date(2023, 1, 1)
FEATURES = ("site", "intake_type", "animal_type", "kind", "month", "part_of_day")
REGULARISATION = 1e-4
#: Decimals of a prediction; what is beyond them depends on the order in which tasks add up.
DECIMALS = 6


def with_features(arrivals: DataFrame) -> DataFrame:
    """Arrivals with their features as text, prefixed by f_; a missing value is a value of its own."""
    text = {
        "site": F.col("site"),
        "intake_type": F.col("intake_type"),
        "animal_type": F.col("animal_type"),
        "kind": F.concat_ws("|", F.coalesce("intake_type", F.lit("?")), F.coalesce("animal_type", F.lit("?"))),
        "month": F.month("intake_ts").cast("string"),
        "part_of_day": F.floor(F.hour("intake_ts") / 6).cast("string"),
    }
    return arrivals.withColumns({f"f_{name}": F.coalesce(text[name], F.lit("?")) for name in FEATURES})


def learn(stays: DataFrame, before: date, path: str) -> bool:
    """Fit the model to the stays that ended before a date and store it; False if there are none."""
    adopted = (F.col("outcome_type_id") == ADOPTION_ID).cast("double").alias("label")
    ended = with_features(stays.where(F.col("outcome_ts") < F.lit(before)))
    names = [f"f_{name}" for name in FEATURES]
    counts = staged(ended.groupBy(*names, adopted).agg(F.count(F.lit(1)).cast("double").alias("stays")), "adoption_counts")
    if counts.isEmpty():
        return False
    numbers, vectors = [f"{n}_no" for n in names], [f"{n}_vec" for n in names]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=names, outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=numbers, outputCols=vectors, handleInvalid="keep", dropLast=False),
            VectorAssembler(inputCols=vectors, outputCol="features"),
            LogisticRegression(weightCol="stays", regParam=REGULARISATION),
        ]
    ).fit(counts)
    model.write().overwrite().save(path)
    return True


def predicted(arrivals: DataFrame, path: str) -> DataFrame:
    """Arrivals with p_adoption by the stored model; values that it never saw say nothing."""
    scored = PipelineModel.load(path).transform(with_features(arrivals))
    return scored.select(*arrivals.columns, F.round(vector_to_array("probability")[1], DECIMALS).alias("p_adoption"))


# -- entry points of (session, data folder) ---------------------------------------------------

def adoption_prediction(spark: SparkSession, root: str, from_date: date = FROM_DATE, target: str | None = None) -> DataFrame:
    """The chance of adoption for every arrival since from_date, and whether the animal was adopted.

    The model learns from stays that ended before from_date and is stored under target.  Without any such
    stay p_adoption is null.
    """
    model = f"{target or new_run_dir(spark, 'adoption_model')}/model"
    intakes = read_declared(spark, root, "intakes", INTAKES_SCHEMA)
    stays = staged(stays_from(arrivals_from(intakes), outcome_facts(spark, root)), "adoption_stays")
    learnt = learn(stays, from_date, model)
    arrivals = stays.where(F.col("intake_ts") >= F.lit(from_date))
    scored = predicted(arrivals, model) if learnt else arrivals.withColumn("p_adoption", F.lit(None).cast("double"))
    return scored.select("animal_id", "intake_ts", "p_adoption", (F.col("outcome_type_id") == ADOPTION_ID).alias("adopted"))
