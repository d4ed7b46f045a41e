"""Record linkage on made-up animals: what must be listed, what never is, and candidates against all pairs."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from shelterstar.plans import same_animal as S

SCHEMA = "animal_id string, name string, dob date, sex string, animal_type string, breed string, color string, n_outcomes long"


def made_up(n: int, seed: int = 0) -> list[tuple]:
    draw = random.Random(seed)
    word = lambda size: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=size)).title()
    names, breeds, colors = [word(7) for _ in range(400)], [word(9) for _ in range(40)], [word(8) for _ in range(60)]
    day = lambda: dt.date(2010, 1, 1) + dt.timedelta(draw.randrange(4000))
    return [
        (f"A{k:06}", draw.choice([None, *names]), day(), draw.choice("MF"), draw.choice(["Dog", "Cat"]), draw.choice(breeds), draw.choice(colors), 1)
        for k in range(n)
    ]


def pairs(spark, rows, rename=lambda i: i):
    found = S.same_animals_from(spark.createDataFrame([(rename(r[0]), *r[1:]) for r in rows], SCHEMA)).collect()
    assert all(r.animal_id_a < r.animal_id_b and S.MIN_PROBABILITY <= r.probability <= 1 for r in found)
    return {frozenset((r.animal_id_a, r.animal_id_b)) for r in found}


def test_copies_are_found_whatever_their_ids_and_spelling(spark):
    rows = made_up(1500)
    named = [r for r in rows if r[1]][:60]
    copies = [(f"B{r[0][1:]}", f" {r[1].upper()}​", *r[2:5], r[5].lower(), r[6], 1) for r in named[:20]]
    copies += [(f"B{r[0][1:]}", r[1][:3] + "q" + r[1][3:], *r[2:]) for r in named[20:40]]
    copies += [(f"B{r[0][1:]}", None, *r[2:]) for r in named[40:]]
    want = {frozenset((r[0], f"B{r[0][1:]}")) for r in named}
    found = pairs(spark, rows + copies)
    assert want <= found and len(found) <= len(want) + 2
    back = lambda i: i[::-1]
    assert pairs(spark, rows + copies, back) == {frozenset(map(back, p)) for p in found}


def test_equal_pairs_with_common_values_are_listed_and_weak_ones_are_not(spark):
    day = dt.date(2015, 5, 5)
    same = [(f"C{k}", "Bella", day, "F", "Cat", "Mix", "Black", 1) for k in range(30)]
    weak = [(f"D{k}", None, None, "F", "Cat", None, "Black", 1) for k in range(30)] + [("E", None, None, None, None, None, None, 1)] * 2
    assert pairs(spark, same + weak) == {frozenset(p) for p in combinations([r[0] for r in same], 2)}


def test_candidates_are_the_pairs_with_a_common_key(spark):
    rows = [(*r[:5], r[5][:1], r[6][:1], 1) for r in made_up(150, 3)]
    profiles = S._profiles(spark.createDataFrame(rows, SCHEMA))
    keys = {r.animal_id: r["keys"] for r in profiles.collect()}
    meet = {(a, b) for a, b in combinations(sorted(keys), 2) if any(x == y and x is not None for x, y in zip(keys[a], keys[b]))}
    got = [(r.animal_id_a, r.animal_id_b) for r in S.candidate_pairs(profiles).collect()]
    assert len(got) == len(set(got)) and set(got) <= meet
    about = {r[0]: r for r in rows}
    equal = lambda a, b: sum(about[a][k] is not None and about[a][k] == about[b][k] for k in (1, 2, 5, 6))
    assert {p for p in meet if equal(*p) >= 2} <= set(got)


def test_most_pairs_of_real_records_are_ids_written_differently(spark, data_dir):
    found = S.probable_same_animal(spark, f"{data_dir}/sf0.1").collect()
    same = sum(r.animal_id_a.strip().upper() == r.animal_id_b.strip().upper() for r in found)
    assert len(found) >= 20 and same >= 0.75 * len(found)


@pytest.mark.parametrize("rows", [[], made_up(1)])
def test_no_pairs(spark, rows):
    assert pairs(spark, rows) == set()
