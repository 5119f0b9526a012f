"""Lasting changes in an appliance's draw, dated to the day.

Each date of an appliance is reduced to its median watts. Its dates are then
cut into periods so that the daily levels lie close to their period's median.
Every cut has a price, half the appliance's usual draw, so that noise and
single odd days cause none.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import reading_date
from meterflow.operators.profiles import lower_median
from meterflow.schema import NAME, TS

MIN_DAYS = 7
PERIODS = f"{NAME} string, from_date date, to_date date, days bigint, level_watts int"


def _spreads(levels: list[int]) -> Iterator[tuple[int, int]]:
    """For each beginning of ``levels``, its lower median and the sum of distances to it."""
    low: list[int] = []  # the smaller half, negated, so that its greatest comes first
    high: list[int] = []
    sum_low = sum_high = 0
    for x in levels:
        heappush(low, -x)
        moved = -heappop(low)
        heappush(high, moved)
        sum_low, sum_high = sum_low + x - moved, sum_high + moved
        if len(high) > len(low):
            moved = heappop(high)
            heappush(low, -moved)
            sum_low, sum_high = sum_low + moved, sum_high - moved
        median = -low[0]
        yield median, median * (len(low) - len(high)) - sum_low + sum_high


def cut_periods(levels: list[int], min_days: int = MIN_DAYS) -> list[tuple[int, int, int]]:
    """(first, end, level) of the periods with the least cost; of equals, those with fewer and then earlier cuts."""
    n = len(levels)
    usual = [median for median, _ in _spreads(levels)][-1]
    # Costs are doubled to stay whole. best[i]: cost, cuts, end and level of the first period from day i on.
    best: list[tuple[int, int, int, int] | None] = [None] * n + [(0, 0, n, 0)]
    for i in range(n - 1, -1, -1):
        for days, (level, spread) in enumerate(_spreads(levels[i:]), 1):
            end = i + days
            rest = best[end]
            if rest is None or (days < min_days and (i, end) != (0, n)):
                continue
            cut = end < n
            found = (2 * spread + cut * abs(usual) + rest[0], rest[1] + cut, end, level)
            if best[i] is None or found[:2] < best[i][:2]:
                best[i] = found
    periods, i = [], 0
    while i < n:
        _, _, end, level = best[i]
        periods.append((i, end, level))
        i = end
    return periods


def lasting_power_changes(readings: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Periods of steady draw per appliance: from_date, to_date, days with readings, and the median of their daily medians.

    Periods hold at least ``min_days`` dates with readings; an appliance with
    fewer than twice as many has one period. What is gathered per appliance is
    one number a date, combined in every task before the shuffle.
    """
    daily = readings.groupBy(NAME, reading_date(TS).alias("day")).agg(lower_median().cast("int").alias("level"))
    series = daily.groupBy(NAME).agg(F.array_sort(F.collect_list(F.struct("day", "level"))).alias("days"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, days in zip(batch[NAME].to_pylist(), batch["days"].to_pylist()):
                periods = cut_periods([d["level"] for d in days], min_days)
                rows += [(name, days[a]["day"], days[b - 1]["day"], b - a, level) for a, b, level in periods]
            kinds = (pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], [c.split()[0] for c in PERIODS.split(", ")]
            )

    return series.mapInArrow(cut, PERIODS)
