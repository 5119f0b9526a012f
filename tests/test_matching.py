"""Names matched by edit distance, against a comparison of every pair."""

import random
from collections import defaultdict

from meterflow.operators import matching
from tests.helpers import rows_of


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fold(name):
    return " ".join(filter(None, name.lower().strip(" ").split(" ")))


def test_matches_equal_comparing_every_pair(spark):
    rng = random.Random(9)
    letters = "abé室 "
    registered = {"".join(rng.choice(letters) for _ in range(rng.randrange(0, 9))) for _ in range(60)} | {"Kitchen Fridge 01", "KITCHEN  fridge 01", "x"}
    typed = {"".join(rng.choice(letters) for _ in range(rng.randrange(0, 11))) for _ in range(80)} | {"kitchn frigde 01", "Kitchen Fridge", " X ", "室" * 9}
    want = []
    for t in typed:
        near = defaultdict(list)
        for r in registered:
            near[distance(fold(t), fold(r))].append(r)
        least = min(near)
        want.append((t, least, sorted(near[least])) if least <= 2 else (t, None, []))
    frame = [spark.createDataFrame([(n,) for n in names], "name string") for names in (sorted(typed) + ["室" * 9], sorted(registered))]
    got = rows_of(matching.match_names(*frame))
    assert sorted(got, key=str) == sorted(want, key=str) and sum(w[1] is None for w in want) > 1
    assert {r[1] for r in rows_of(matching.match_names(frame[0], frame[1].where("false")))} == {None}


def test_only_unregistered_names_are_matched(spark):
    readouts = spark.createDataFrame([("Lamp 1",), ("lamp 1",), ("lamp 1",), ("Lam 2",), ("stove",)], "appliance_name string")
    appliances = spark.createDataFrame([("Lamp 1",), ("Lamp 2",)], "appliance_name string")
    got = rows_of(matching.match_typed_names(readouts, appliances))
    assert got == [("Lam 2", 1, 1, ["Lamp 2"]), ("lamp 1", 2, 0, ["Lamp 1"]), ("stove", 1, None, [])]


def test_shortened_forms_are_never_broadcast(spark):
    names = spark.sql("SELECT * FROM VALUES ('Lamp 1'), ('Lamp 2') AS t(name)")
    plan = matching.match_names(names, names)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_form" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
