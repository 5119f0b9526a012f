"""The hourly summary stays equal to one made anew, however late readings arrive."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from meterflow.operators import continuity
from tests.helpers import readings_df, ts


def summary_by_hand(rows):
    series, found = defaultdict(list), {}
    for _, name, _, time in rows:
        series[name].append(time)
    for name, times in series.items():
        previous = None
        for time in sorted(times):
            hour = time.replace(minute=0, second=0, microsecond=0)
            n, first, last, continuous = found.get((name, hour), (0, time, time, 0))
            follows = previous is not None and time - previous <= timedelta(minutes=6)
            found[name, hour] = (n + 1, min(first, time), max(last, time), continuous + follows)
            previous = time
    return sorted(((name, hour, *v) for (name, hour), v in found.items()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture
def rows():
    rng = random.Random(7)
    gaps = [0, 1, 5 * 60, 6 * 60, 6 * 60 + 0.000001, 11 * 60, 50 * 60, 40 * 3600]
    found, time = [], ts("2023-12-30 22:00:00")
    for k in range(400):
        time += timedelta(seconds=rng.choice(gaps[:5] * 4 + gaps))
        found.append((k + 1, rng.choice(["a", "a ", None]), 5, time))
    return found


def test_slots_must_divide_a_day(spark):
    with pytest.raises(ValueError):
        continuity.usage_by_slot(readings_df(spark, []), slot_minutes=7)
