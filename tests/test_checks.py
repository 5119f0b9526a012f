"""Rated-power bands and operating hours."""

from datetime import date

import pytest

from meterflow import schema
from meterflow.operators import checks
from tests.helpers import readings_df

# Ratings and in/out watt values worked out by hand for the rounded 5% band.
BANDS = [
    ("fridge", 300, [285, 315], [284, 316]),
    ("portable_ac", 2100, [1995, 2205], [1994, 2206]),
    ("wall_ac", 3500, [3325, 3675], [3324, 3676]),
    ("washer", 1000, [950, 1050], [949, 1051]),
    ("lamp", 30, [28, 32], [27, 33]),
]


def test_rating_bands(spark):
    ratings = spark.createDataFrame([(n, w) for n, w, _, _ in BANDS], schema.RATINGS)
    rows, want, i = [], {}, 0
    for name, _, inside, outside in BANDS:
        for w, flag in [(x, True) for x in inside] + [(x, False) for x in outside] + [(0, False), (-3, False)]:
            i += 1
            rows.append((i, name, w, "2024-01-01 10:00:00"))
            want[i] = flag
    i += 1
    rows.append((i, "unrated", 300, "2024-01-01 10:00:00"))
    want[i] = None
    out = checks.check_rated_power(readings_df(spark, rows), ratings).collect()
    assert {r["id"]: r["within_rating"] for r in out} == want


# Widest schedules per appliance with hours inside and outside.
HOURS = [
    ("fridge", 0, 23, [0, 12, 23], []),
    ("portable_ac", 16, 12, [16, 23, 0, 12], [13, 15]),
    ("wall_ac", 18, 10, [18, 23, 0, 10], [11, 17]),
    ("washer", 6, 9, [6, 9], [5, 10]),
]


@pytest.mark.parametrize("second", ["00:00", "59:59.999999"])
def test_operating_hours(spark, second):
    sched = spark.createDataFrame([(n, None, s, e) for n, s, e, _, _ in HOURS], schema.SCHEDULES)
    rows, want, i = [], {}, 0
    for name, _, _, inside, outside in HOURS:
        for h, flag in [(x, True) for x in inside] + [(x, False) for x in outside]:
            i += 1
            rows.append((i, name, 1, f"2024-01-01 {h:02d}:{second}"))
            want[i] = flag
    i += 1
    rows.append((i, "unscheduled", 1, "2024-01-01 10:00:00"))
    want[i] = None
    out = checks.check_operating_hours(readings_df(spark, rows), sched).collect()
    assert {r["id"]: r["within_hours"] for r in out} == want


def test_dated_schedule_wins_over_standing(spark):
    sched = spark.createDataFrame(
        [("washer", None, 6, 9), ("washer", date(2024, 1, 2), 20, 21), ("washer", date(2024, 1, 2), 20, 21)],
        schema.SCHEDULES,
    )
    rows = [(1, "washer", 1, "2024-01-01 07:00:00"), (2, "washer", 1, "2024-01-02 07:00:00"),
            (3, "washer", 1, "2024-01-02 20:30:00")]
    out = {r["id"]: (r["start_hour"], r["within_hours"]) for r in checks.check_operating_hours(readings_df(spark, rows), sched).collect()}
    assert out == {1: (6, True), 2: (20, False), 3: (20, True)}
