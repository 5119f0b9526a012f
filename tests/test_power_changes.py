"""Periods of steady draw, against trying every way to cut."""

import random
from itertools import combinations

from meterflow.operators import power_changes
from tests.helpers import day, readings_df, rows_of


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2]


def by_hand(levels, min_days):
    best = None
    for n in range(len(levels) // min_days + 1):
        for cuts in combinations(range(1, len(levels)), n):
            edges = [0, *cuts, len(levels)]
            spans = list(zip(edges, edges[1:]))
            if cuts and min(b - a for a, b in spans) < min_days:
                continue
            cost = sum(2 * abs(x - lower_median(levels[a:b])) for a, b in spans for x in levels[a:b]) + n * abs(lower_median(levels))
            if best is None or (cost, n, cuts) < best[:3]:
                best = (cost, n, cuts, [(a, b, lower_median(levels[a:b])) for a, b in spans])
    return best[3]


def test_cuts_equal_trying_all():
    rng = random.Random(2)
    for n in [1, 2, 5, 6, 7, 11, 12] * 12:
        levels = [rng.choice([-3, 0, 10, 11, 20]) for _ in range(n)]
        assert power_changes.cut_periods(levels, 3) == by_hand(levels, 3), levels


def test_shift_is_dated_to_the_day(spark):
    rows = [(k, "old", 100 if k < 10 else 130, f"2024-01-{k + 1:02} 10:00:00") for k in range(20)]
    rows += [(99, "old", 900, "2024-01-04 10:00:00"), (100, "steady", 5, "2024-01-04 10:00:00")]
    got = rows_of(power_changes.lasting_power_changes(readings_df(spark, rows)))
    assert got == [
        ("old", day("2024-01-01"), day("2024-01-10"), 10, 100), ("old", day("2024-01-11"), day("2024-01-20"), 10, 130),
        ("steady", day("2024-01-04"), day("2024-01-04"), 1, 5),
    ]
    assert power_changes.lasting_power_changes(readings_df(spark, [])).count() == 0
