"""Checks of readings against appliance ratings and operating hours.

Ratings and schedules are dimension tables keyed by appliance (schedules also
by date). They join the readings with plain equi-joins; adaptive execution
turns a join into a broadcast when the dimension proves small at run time and
splits a skewed partition of a hot appliance otherwise. Where a result is
grouped, readings are pre-aggregated before joining whenever the check allows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.hours import allowed_minutes, within_hours
from meterflow.functions.ratings import DEFAULT_TOLERANCE, band_high, band_low
from meterflow.functions.time import reading_date, year_month
from meterflow.operators.continuity import CREDIT_MINUTES, flag_continuous
from meterflow.schema import ID, NAME, TS, WATTS


def with_rating(readings: DataFrame, ratings: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Add ``rated_watts`` and ``within_rating`` by exact name; NULL when unrated.

    ``within_rating`` holds when the watts lie in the band rated * (1 -/+
    tolerance), each end rounded half to even and included. Of several
    ratings of a name the lowest counts.
    """
    rated = ratings.groupBy(NAME).agg(F.min("rated_watts").alias("rated_watts"))
    watts = F.col(WATTS)
    return readings.join(rated, NAME, "left").withColumn(
        "within_rating",
        watts.between(band_low("rated_watts", tolerance), band_high("rated_watts", tolerance)),
    )


def check_rated_power(readings: DataFrame, ratings: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """One row per reading with its rating and whether the watts lie in its band."""
    return with_rating(readings, ratings, tolerance).select(
        ID, NAME, WATTS, TS, "rated_watts", "within_rating"
    )


def with_schedule(readings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add the reading's ``start_hour``, ``end_hour`` and ``within_hours``.

    The schedule is the row for the appliance and the reading's own date,
    else the appliance's standing row (NULL date), else none, which leaves
    all three NULL. Copies of a schedule row count once.
    """
    sched = schedules.select(NAME, "schedule_date", "start_hour", "end_hour").dropDuplicates(
        [NAME, "schedule_date"]
    )
    dated = sched.where(F.col("schedule_date").isNotNull()).select(
        NAME,
        F.col("schedule_date").alias("_date"),
        F.col("start_hour").alias("_d_start"),
        F.col("end_hour").alias("_d_end"),
        F.lit(True).alias("_dated"),
    )
    standing = sched.where(F.col("schedule_date").isNull()).select(
        NAME, F.col("start_hour").alias("_s_start"), F.col("end_hour").alias("_s_end")
    )
    out = (
        readings.withColumn("_date", reading_date(TS))
        .join(dated, [NAME, "_date"], "left")
        .join(standing, NAME, "left")
    )
    start = F.when(F.col("_dated"), F.col("_d_start")).otherwise(F.col("_s_start"))
    end = F.when(F.col("_dated"), F.col("_d_end")).otherwise(F.col("_s_end"))
    return (
        out.withColumn("start_hour", start)
        .withColumn("end_hour", end)
        .withColumn("within_hours", within_hours(F.hour(TS), F.col("start_hour"), F.col("end_hour")))
        .drop("_date", "_d_start", "_d_end", "_dated", "_s_start", "_s_end")
    )


def check_operating_hours(readings: DataFrame, schedules: DataFrame) -> DataFrame:
    """One row per reading with its day's hour window and whether it falls inside."""
    return with_schedule(readings, schedules).select(
        ID, NAME, TS, "start_hour", "end_hour", "within_hours"
    )


def rating_violations_by_month(readings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Readings inside and outside the rating band per appliance and month.

    Readings are first counted per appliance, month and watt value, so the
    join to ratings sees at most one row per distinct watt value and month.
    """
    per_value = readings.groupBy(NAME, year_month(TS).alias("year_month"), WATTS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    judged = with_rating(per_value, ratings)
    rated = F.col("rated_watts").isNotNull()
    return judged.groupBy(NAME, "year_month").agg(
        F.sum("_n").alias("readings"),
        F.first("rated_watts", ignorenulls=True).alias("rated_watts"),
        F.when(F.max(rated.cast("int")) == 1, F.sum(F.when(F.col("within_rating"), F.col("_n")).otherwise(0)))
        .cast("bigint")
        .alias("within_count"),
        F.when(F.max(rated.cast("int")) == 1, F.sum(F.when(~F.col("within_rating"), F.col("_n")).otherwise(0)))
        .cast("bigint")
        .alias("outside_count"),
    )


def watts_quality_by_month(readings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Standby, faulty, in-band and out-of-band readings per appliance and month.

    Zero watts are standby, negative watts a sensor fault; readings above
    zero are judged against the rating band, NULL counts when unrated.
    """
    per_value = readings.groupBy(NAME, year_month(TS).alias("year_month"), WATTS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    judged = with_rating(per_value, ratings)
    w, n = F.col(WATTS), F.col("_n")
    rated = F.max(F.col("rated_watts").isNotNull().cast("int")) == 1
    return judged.groupBy(NAME, "year_month").agg(
        F.sum(n).alias("readings"),
        F.sum(F.when(w == 0, n).otherwise(0)).cast("bigint").alias("zero_watts"),
        F.sum(F.when(w < 0, n).otherwise(0)).cast("bigint").alias("negative_watts"),
        F.first("rated_watts", ignorenulls=True).alias("rated_watts"),
        F.when(rated, F.sum(F.when((w > 0) & F.col("within_rating"), n).otherwise(0)))
        .cast("bigint")
        .alias("within_rating"),
        F.when(rated, F.sum(F.when((w > 0) & ~F.col("within_rating"), n).otherwise(0)))
        .cast("bigint")
        .alias("outside_rating"),
        F.min(w).alias("min_watts"),
        F.max(w).alias("max_watts"),
    )


def off_hours_readings_by_month(readings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Readings inside, outside and without operating hours per appliance and month.

    Readings are counted per appliance, date and hour first: the schedule
    decision depends on nothing else, so the joins see one row per hour.
    """
    per_hour = readings.groupBy(
        NAME, reading_date(TS).alias("_day"), F.hour(TS).alias("_hour")
    ).agg(F.count(F.lit(1)).alias("_n"))
    # Rebuild a representative time in that hour so the schedule join applies as for a reading.
    rep = per_hour.withColumn(
        TS, F.make_timestamp_ntz(F.year("_day"), F.month("_day"), F.dayofmonth("_day"), F.col("_hour"), F.lit(0), F.lit(0))
    )
    judged = with_schedule(rep, schedules)
    n = F.col("_n")
    return judged.groupBy(NAME, year_month(TS).alias("year_month")).agg(
        F.sum(n).alias("readings"),
        F.sum(F.when(F.col("within_hours"), n).otherwise(0)).cast("bigint").alias("within_hours"),
        F.sum(F.when(~F.col("within_hours"), n).otherwise(0)).cast("bigint").alias("off_hours"),
        F.sum(F.when(F.col("within_hours").isNull(), n).otherwise(0)).cast("bigint").alias("unscheduled"),
    )


def _counted(readings: DataFrame, *values: str) -> DataFrame:
    """Flagged readings counted per appliance, hour and ``values``: ``n`` in all, ``continuous`` of them.

    Ratings and schedules judge nothing finer, so joins see these counts and
    an appliance with a large share of the readings brings few rows.
    """
    flagged = flag_continuous(readings)
    hour = F.make_timestamp_ntz(F.year(TS), F.month(TS), F.dayofmonth(TS), F.hour(TS), F.lit(0), F.lit(0))
    return flagged.groupBy(NAME, "year_month", hour.alias(TS), *values).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_continuous"), 1)).alias("continuous")
    )


def monthly_usage_with_checks(readings: DataFrame, ratings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Monthly continuous usage with counts of readings outside rating and hours."""
    judged = with_schedule(with_rating(_counted(readings, WATTS), ratings), schedules)
    n, continuous = F.col("n"), F.sum("continuous")
    return judged.groupBy(NAME, "year_month").agg(
        F.when(continuous > 0, continuous * CREDIT_MINUTES).cast("bigint").alias("continuous_usage"),
        F.sum(F.when(~F.col("within_rating"), n).otherwise(0)).cast("bigint").alias("out_of_rating"),
        F.sum(F.when(~F.col("within_hours"), n).otherwise(0)).cast("bigint").alias("off_hours"),
    )


def usage_outside_hours_by_month(
    readings: DataFrame, schedules: DataFrame, credit_minutes: int = CREDIT_MINUTES
) -> DataFrame:
    """Monthly minutes of continuous use earned inside, outside and without operating hours."""
    judged = with_schedule(_counted(readings), schedules)
    inside = F.col("within_hours")

    def minutes(cond):
        return (F.sum(F.when(cond, F.col("continuous")).otherwise(0)) * credit_minutes).cast("bigint")

    return judged.groupBy(NAME, "year_month").agg(
        minutes(inside).alias("within_minutes"),
        minutes(~inside).alias("outside_minutes"),
        minutes(inside.isNull()).alias("unscheduled_minutes"),
    )


def schedule_utilisation_daily(
    readings: DataFrame, schedules: DataFrame, credit_minutes: int = CREDIT_MINUTES
) -> DataFrame:
    """Share of the allowed running time an appliance actually ran, per scheduled day.

    ``within_minutes`` credits continuous readings inside the day's window;
    repeated rows count each time, so utilisation may exceed 1.
    """
    judged = with_schedule(_counted(readings), schedules).where(F.col("start_hour").isNotNull())
    return (
        judged.groupBy(NAME, reading_date(TS).alias("reading_date"))
        .agg(
            F.first("start_hour").alias("start_hour"),
            F.first("end_hour").alias("end_hour"),
            (F.sum(F.when(F.col("within_hours"), F.col("continuous")).otherwise(0)) * credit_minutes)
            .cast("bigint")
            .alias("within_minutes"),
        )
        .withColumn("allowed_minutes", allowed_minutes("start_hour", "end_hour"))
        .withColumn("utilisation", F.col("within_minutes") / F.col("allowed_minutes"))
        .select(NAME, "reading_date", "start_hour", "end_hour", "allowed_minutes", "within_minutes", "utilisation")
    )
