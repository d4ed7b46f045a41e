"""Animals recorded under several ids, found by comparing what the records say about them.

Two records agree, agree partly or differ in each attribute; a missing value says nothing.  How much an
agreement is worth is learnt from the data without labels (the Fellegi-Sunter model): chance agreement is
counted over random pairs, and expectation-maximisation over the candidate pairs estimates how often true
pairs agree and how rare they are.  Candidates share the exact values of one of several sets of attributes,
so animals are never all compared with each other.
"""

from __future__ import annotations

from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.plans.star_quality import dim_animals_latest
from shelterstar.sources.tables import staged

ATTRIBUTES = ("name", "dob", "sex", "animal_type", "breed", "color")
#: Attributes that tell single animals apart; a pair must agree, at least partly, in two of them.
TELLING = ("name", "dob", "breed", "color")
MIN_PROBABILITY = 0.9
#: Animals of one random group, whose pairs show how often different animals agree.
GROUP = 50
ROUNDS = 100
#: True pairs agree this often before any evidence, which counts as much as this many pairs.
PRIOR = {2: 0.9, 1: 0.05, 0: 0.05}
PRIOR_PAIRS = 10


def _bare(text: Column) -> Column:
    """The text without case, white space and invisible characters; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(text), r"[\s\p{Z}\p{Cf}]+", ""), F.lit(""))


def _profiles(animals: DataFrame) -> DataFrame:
    """Animals with comparable attributes and the keys by which they meet candidates."""
    bare = {c: _bare(F.col(c)) for c in ATTRIBUTES if c != "dob"}
    rows = animals.select("animal_id", F.date_format("dob", "yyyyMMdd").alias("dob"), *(v.alias(c) for c, v in bare.items()))
    together = lambda *parts: reduce(lambda a, b: F.concat(a, F.lit("|"), b), map(lambda p: F.col(p) if isinstance(p, str) else p, parts))
    keys = [
        together("dob", "breed"),
        together("dob", "color"),
        together("dob", F.soundex("name")),
        together("name", "breed"),
        together("name", "color"),
        together("breed", "color", F.substring("dob", 1, 4)),
    ]
    return rows.withColumn("keys", F.array(*keys)).withColumn("values_hash", F.xxhash64(*ATTRIBUTES))


def _agreement(attribute: str) -> Column:
    """2 if both values of a pair are equal, 1 if they nearly are, 0 if they differ, null if one is missing."""
    a, b = F.col(f"a.{attribute}"), F.col(f"b.{attribute}")
    if attribute == "dob":  # one wrong digit, or month and day swapped
        swapped = F.concat(F.substring(b, 1, 4), F.substring(b, 7, 2), F.substring(b, 5, 2))
        near = (F.levenshtein(a, b) == 1) | (a == swapped)
    elif attribute in TELLING:  # one letter in four may be wrong, two at most
        near = F.levenshtein(a, b) <= F.least(F.lit(2), F.floor(F.least(F.length(a), F.length(b)) / 4))
    else:
        near = F.lit(False)
    return F.when(a.isNull() | b.isNull(), None).when(a == b, 2).when(near, 1).otherwise(0).cast("tinyint").alias(attribute)


def _compared(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a.animal_id").alias("animal_id_a"), F.col("b.animal_id").alias("animal_id_b"), *map(_agreement, ATTRIBUTES))


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Every pair that shares a key and agrees in two telling attributes, once, with its agreements."""
    keyed = profiles.select("*", F.posexplode("keys").alias("key_no", "key")).where("key is not null")
    same = (F.col("a.key_no") == F.col("b.key_no")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.animal_id") < F.col("b.animal_id"))
    pairs = keyed.alias("a").join(keyed.alias("b"), same)
    # a pair counts where it meets first
    first = F.array_position(F.zip_with("a.keys", "b.keys", lambda x, y: F.coalesce(x == y, F.lit(False))), True) - 1
    agreeing = sum(F.when(F.col(c) > 0, 1).otherwise(0) for c in TELLING)
    return _compared(pairs.where(first == F.col("a.key_no"))).where(agreeing >= 2)


def chance_agreement(profiles: DataFrame, animals: int) -> dict[str, dict[int, float]]:
    """How often two different animals agree in each attribute, from all pairs within random groups."""
    dealt = profiles.withColumn("group", F.pmod("values_hash", F.lit(max(1, animals // GROUP))))
    apart = (F.col("a.group") == F.col("b.group")) & (F.col("a.values_hash") < F.col("b.values_hash"))
    pairs = _compared(dealt.alias("a").join(dealt.alias("b"), apart))
    counts = pairs.agg(*(F.count_if(F.col(c) == level).alias(f"{c}{level}") for c in ATTRIBUTES for level in (0, 1, 2))).first()
    return {c: {k: (counts[f"{c}{k}"] + 0.5) / (sum(counts[f"{c}{x}"] for x in (0, 1, 2)) + 1.5) for k in (0, 1, 2)} for c in ATTRIBUTES}


def match_probabilities(patterns: dict[tuple, int], chance: dict[str, dict[int, float]], all_pairs: int) -> dict[tuple, float]:
    """The probability that a pair is one animal, for each pattern of agreements and its number of pairs."""
    match = {c: dict(PRIOR) for c in ATTRIBUTES}
    share = 1 / max(all_pairs, 2)
    for _ in range(ROUNDS):
        odds = {p: share / (1 - share) * prod(match[c][k] / chance[c][k] for c, k in zip(ATTRIBUTES, p) if k is not None) for p in patterns}
        probability = {p: o / (1 + o) for p, o in odds.items()}
        for n, c in enumerate(ATTRIBUTES):
            expected = {k: sum(probability[p] * count for p, count in patterns.items() if p[n] == k) for k in PRIOR}
            match[c] = {k: (expected[k] + PRIOR[k] * PRIOR_PAIRS) / (sum(expected.values()) + PRIOR_PAIRS) for k in PRIOR}
        share = min(0.5, (1 + sum(probability[p] * count for p, count in patterns.items())) / max(all_pairs, 2))
    return probability


def same_animals_from(animals: DataFrame) -> DataFrame:
    """Pairs of animals (animal_id and ATTRIBUTES) that are the same one with MIN_PROBABILITY or more.

    A pair with all attributes present and equal is always listed.  The ids only name the animals.  What
    reaches the driver is a count for each pattern of agreements, 4096 at most.
    """
    profiles = staged(_profiles(animals), "same_animal")
    n = profiles.count()
    pairs = staged(candidate_pairs(profiles), "same_animal")
    patterns = {tuple(r[c] for c in ATTRIBUTES): r["count"] for r in pairs.groupBy(*ATTRIBUTES).count().collect()}
    found = match_probabilities(patterns, chance_agreement(profiles, n), n * (n - 1) // 2) if patterns else {}
    equal = (2,) * len(ATTRIBUTES)
    listed = [(*p, max(q, MIN_PROBABILITY) if p == equal else q) for p, q in found.items() if q >= MIN_PROBABILITY or p == equal]
    table = animals.sparkSession.createDataFrame(listed, ", ".join(f"{c} tinyint" for c in ATTRIBUTES) + ", probability double")
    same = reduce(lambda x, y: x & y, (pairs[c].eqNullSafe(table[c]) for c in ATTRIBUTES))
    return pairs.join(F.broadcast(table), same).select("animal_id_a", "animal_id_b", "probability")


def probable_same_animal(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of ids of the data folder that probably are one animal."""
    return same_animals_from(dim_animals_latest(spark, root))
