"""Per-appliance profiles: activity, power levels, timing and silence.

All of these are grouped aggregations with map-side partial aggregation, so
a hot appliance name is combined in every task before the shuffle. Medians
are exact: watts are SMALLINT, so the counts each group keeps are bounded by
65,536 distinct values whatever the group's size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.ratings import within_band
from meterflow.functions.time import elapsed_seconds, year_month
from meterflow.schema import ID, NAME, TS, WATTS

# Relative standard error of the distinct-count sketch used for estimates.
DISTINCT_RSD = 0.01
# Accuracy parameter of approximate percentiles (relative rank error 1/accuracy).
PERCENTILE_ACCURACY = 10000


def appliance_activity_summary(readings: DataFrame) -> DataFrame:
    """Readings, first and last time, months active and watt range per appliance."""
    return readings.groupBy(NAME).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(TS).alias("first_reading"),
        F.max(TS).alias("last_reading"),
        F.countDistinct(year_month(TS)).alias("active_months"),
        F.min(WATTS).alias("min_watts"),
        F.max(WATTS).alias("max_watts"),
    )


def average_power_by_month(readings: DataFrame) -> DataFrame:
    """Mean, least and greatest watts per appliance and month."""
    return readings.groupBy(NAME, year_month(TS).alias("year_month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col(WATTS).cast("double")).alias("avg_watts"),
        F.min(WATTS).alias("min_watts"),
        F.max(WATTS).alias("max_watts"),
    )


def latest_reading_per_appliance(readings: DataFrame) -> DataFrame:
    """Each appliance's newest reading; at one instant the one with the greatest id."""
    latest = F.max(F.struct(F.col(TS), F.col(ID), F.col(WATTS))).alias("_r")
    return readings.groupBy(NAME).agg(latest).select(
        NAME, F.col("_r")[ID].alias(ID), F.col("_r")[TS].alias(TS), F.col("_r")[WATTS].alias(WATTS)
    )


def silent_appliances(readings: DataFrame, silence: timedelta = timedelta(hours=24)) -> DataFrame:
    """Appliances whose newest reading is over ``silence`` before the table's newest."""
    as_of = readings.select(F.max(TS)).scalar()
    return (
        readings.groupBy(NAME)
        .agg(F.max(TS).alias("last_reading"))
        .where((F.lit(as_of) - F.col("last_reading")) > F.lit(silence))
        .withColumn("hours_silent", F.floor(elapsed_seconds(as_of, "last_reading") / 3600).cast("bigint"))
    )


def infer_operating_hours(readings: DataFrame) -> DataFrame:
    """Tightest daily window of whole hours, possibly overnight, covering all readings.

    Each appliance keeps the set of hours it was seen in (24 values at
    most). The window leaves out the longest circular gap between those
    hours; among equally short windows the least start hour wins.
    """
    hours = readings.groupBy(NAME).agg(F.array_sort(F.collect_set(F.hour(TS))).alias("_h"))
    best = F.expr(
        """array_max(transform(sequence(0, size(_h) - 1), i -> named_struct(
            'gap', IF(i = size(_h) - 1, _h[0] + 24 - _h[i], _h[i + 1] - _h[i]),
            'neg_start', -_h[(i + 1) % size(_h)],
            'start', _h[(i + 1) % size(_h)],
            'end', _h[i])))"""
    )
    return hours.select(
        NAME,
        best["start"].alias("start_hour"),
        best["end"].alias("end_hour"),
        (F.lit(25) - best["gap"]).alias("hours_covered"),
    )


def lower_median(col: str = WATTS):
    """Value at position ceil(n/2) in ascending order (exact)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def infer_rated_watts(readings: DataFrame) -> DataFrame:
    """Nominal power estimated as the lower median of an appliance's readings."""
    return readings.groupBy(NAME).agg(
        F.count(F.lit(1)).alias("readings"), lower_median().cast("smallint").alias("median_watts")
    )


def rating_drift(readings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated appliances whose median reading is compared with their rating band."""
    medians = infer_rated_watts(readings).select(NAME, "median_watts")
    return (
        medians.join(ratings.select(NAME, "rated_watts"), NAME, "inner")
        .withColumn("within_band", within_band("median_watts", "rated_watts"))
        .select(NAME, "rated_watts", "median_watts", "within_band")
    )


def approx_watts_quantiles(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 95th and 99th percentile of watts per appliance, from a sketch."""
    q = F.percentile_approx(F.col(WATTS), [0.5, 0.95, 0.99], accuracy)
    return readings.groupBy(NAME).agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        NAME,
        "readings",
        F.col("_q")[0].cast("smallint").alias("p50"),
        F.col("_q")[1].cast("smallint").alias("p95"),
        F.col("_q")[2].cast("smallint").alias("p99"),
    )


def approx_active_appliances_per_month(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Readings and an estimate of distinct appliances per month (HyperLogLog++)."""
    return readings.groupBy(year_month(TS).alias("year_month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(NAME, rsd).cast("double").alias("active_appliances"),
    )


def approx_heavy_appliances(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Names holding more than ``share`` of all readings, with their counts.

    Counts come from one grouped count with map-side combining, whose
    shuffle carries one row per name and task; the estimates are exact. The
    total is a scalar subquery over the same scan.
    """
    total = readings.select(F.count(F.lit(1))).scalar()
    return (
        readings.groupBy(NAME)
        .agg(F.count(F.lit(1)).alias("est_readings"))
        .withColumn("total_readings", total)
        .where(F.col("est_readings") > F.col("total_readings") * F.lit(share))
    )
