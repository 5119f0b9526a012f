"""Continuous-usage semantics on hand-worked readings."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meterflow.operators import continuity as C
from tests.helpers import readings_df, rows_of, ts

# Hand-made readings covering the crediting rules.
ROWS = [
    (1, "steady", 300, "2024-01-10 10:00:00"),
    (2, "steady", 301, "2024-01-10 10:05:00"),
    (3, "steady", 299, "2024-01-10 10:10:00"),
    (4, "steady", 300, "2024-01-10 11:00:00"),
    (5, "steady", 300, "2024-01-10 11:05:00"),
    (6, "edge", 100, "2024-01-10 10:00:00"),
    (7, "edge", 100, "2024-01-10 10:06:00"),
    (8, "edge", 100, "2024-01-10 10:12:00.000001"),
    (9, "lone", 100, "2024-01-10 10:00:00"),
    (10, "twin", 100, "2024-01-10 10:00:00"),
    (11, "twin", 100, "2024-01-10 10:00:00"),
    (12, "rollover", 2100, "2023-12-31 23:58:00"),
    (13, "rollover", 2100, "2024-01-01 00:03:00"),
    (14, "retired", 1000, "2023-12-05 07:00:00"),
    (15, "retired", 1000, "2023-12-05 07:01:00"),
    (16, "idle", 0, "2024-01-10 10:00:00"),
    (17, "idle", 0, "2024-01-10 10:05:00"),
]

EXPECTED = [
    ("edge", "2024-01", 5),
    ("idle", "2024-01", 5),
    ("lone", "2024-01", None),
    ("retired", "2023-12", 5),
    ("rollover", "2023-12", None),
    ("rollover", "2024-01", 5),
    ("steady", "2024-01", 15),
    ("twin", "2024-01", 5),
]


@pytest.mark.parametrize("slot_minutes", [1, 5, 60, 1440])
def test_monthly_usage_rules(spark, slot_minutes):
    usage = C.monthly_continuous_usage(readings_df(spark, ROWS), slot_minutes=slot_minutes)
    assert [tuple(r) for r in C.order_usage(usage).collect()] == EXPECTED


def test_empty_input(spark):
    usage = C.monthly_continuous_usage(readings_df(spark, []))
    assert usage.count() == 0
    assert C.latest_month_usage(usage).count() == 0
    assert [tuple(r) for r in C.latest_month(usage).collect()] == [(None,)]


def test_latest_month_report(spark):
    usage = C.monthly_continuous_usage(readings_df(spark, ROWS))
    assert [tuple(r) for r in C.latest_month(usage).collect()] == [("2024-01",)]
    report = rows_of(C.latest_month_usage(usage))
    assert report == [r for r in EXPECTED if r[1] == "2024-01"]


def test_previous_timestamp_crosses_slots_and_long_gaps(spark):
    rows = [
        (1, "a", 1, "2024-01-01 00:00:00"),
        (2, "a", 1, "2024-01-03 05:00:00"),
        (3, "a", 1, "2024-01-03 05:00:00"),
        (4, "a", 1, "2024-01-03 05:59:59"),
        (5, "a", 1, "2024-01-03 06:00:01"),
    ]
    out = C.flag_continuous(readings_df(spark, rows), slot_minutes=60)
    got = {r["id"]: (r["previous_timestamp"], r["is_continuous"]) for r in out.collect()}
    assert got[1] == (None, None)
    assert got[2] == (ts("2024-01-01 00:00:00"), False)
    assert got[3] == (ts("2024-01-03 05:00:00"), True)
    assert got[4] == (ts("2024-01-03 05:00:00"), False)
    assert got[5] == (ts("2024-01-03 05:59:59"), True)


def _brute_force_previous(rows):
    by_name = {}
    for i, n, w, t in rows:
        by_name.setdefault(n, []).append((ts(t), i))
    prev = {}
    for items in by_name.values():
        items.sort()
        for k, (t, i) in enumerate(items):
            prev[i] = items[k - 1][0] if k else None
    return prev


def test_previous_matches_brute_force_on_odd_gaps(spark):
    import random

    rnd = random.Random(7)
    rows, t0, i = [], ts("2023-12-31 20:00:00"), 0
    for name in ["x", "y", "Kitchen Fridge"]:
        t = t0
        for _ in range(300):
            t = t + timedelta(seconds=rnd.choice([0, 299, 300, 301, 360, 361, 600, 4000, 90000]))
            i += 1
            rows.append((i, name, 5, t.isoformat(sep=" ")))
    expected = _brute_force_previous(rows)
    for slot in (1, 60, 1440):
        out = C.with_previous_timestamp(readings_df(spark, rows), slot_minutes=slot)
        got = {r["id"]: r["previous_timestamp"] for r in out.collect()}
        assert got == expected


def test_runs_and_gap_classes(spark):
    df = readings_df(spark, ROWS)
    runs = rows_of(C.usage_runs(df), "appliance_name", "run_start", "readings", "credited_minutes")
    steady = [r for r in runs if r[0] == "steady"]
    assert [(r[2], r[3]) for r in steady] == [(3, 10), (2, 5)]
    twin = [r for r in runs if r[0] == "twin"]
    assert [(r[2], r[3]) for r in twin] == [(2, 5)]
    gaps = {(r[0], r[1]): tuple(r[2:]) for r in C.gap_classes_by_month(df).collect()}
    assert gaps[("steady", "2024-01")] == (5, 1, 3, 0, 1, 0)
    assert gaps[("edge", "2024-01")] == (3, 1, 1, 1, 0, 0)
    total = sum(r["credited_minutes"] for r in C.usage_runs(df).collect())
    usage = C.monthly_continuous_usage(df).agg(F.sum("continuous_usage")).first()[0]
    assert total == usage
