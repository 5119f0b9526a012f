"""Rollups over the appliance register: households and appliance kinds.

Readings are reduced per appliance (and month, hour or slot) before they
meet the register, so the join carries aggregates rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import elapsed_micros, reading_date, slot_index, year_month
from meterflow.operators.continuity import CREDIT_MINUTES, credited, flag_continuous, monthly_continuous_usage, usage_runs
from meterflow.operators.trends import hourly_prices
from meterflow.schema import NAME, TS, WATTS


def _households(appliances: DataFrame) -> DataFrame:
    return appliances.select(NAME, "household_id").where(F.col("household_id").isNotNull())


def _kinds(appliances: DataFrame) -> DataFrame:
    return appliances.select(NAME, "kind")


def household_monthly_usage(readings: DataFrame, appliances: DataFrame) -> DataFrame:
    """Minutes of continuous use per household and month over registered appliances."""
    usage = monthly_continuous_usage(readings)
    return (
        usage.join(_households(appliances), NAME, "inner")
        .groupBy("household_id", "year_month")
        .agg(
            F.countDistinct(NAME).alias("appliances"),
            F.sum(F.coalesce("continuous_usage", F.lit(0))).cast("bigint").alias("usage_minutes"),
        )
    )


def usage_by_room_month(readings: DataFrame, appliances: DataFrame) -> DataFrame:
    """Minutes of continuous use per household, room and month; appliances without a room form one group."""
    rooms = appliances.where(F.col("household_id").isNotNull()).select(NAME, "household_id", "room")
    return (
        monthly_continuous_usage(readings).join(rooms, NAME)
        .groupBy("household_id", "room", "year_month")
        .agg(
            F.countDistinct(NAME).alias("appliances"),
            F.sum(F.coalesce("continuous_usage", F.lit(0))).cast("bigint").alias("usage_minutes"),
        )
    )


def household_monthly_statement(readings: DataFrame, appliances: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Minutes, energy, cost and the appliance that used most, per household and month.

    Months whose readings earn no credit have 0 minutes and energy and no top
    appliance. ``cost`` covers the hours that have a price, NULL if none has.
    """
    watts = F.sum(F.when(F.col("is_continuous"), F.col(WATTS).cast("bigint")))
    per_hour = flag_continuous(readings).groupBy(NAME, "year_month", F.hour(TS).alias("_hour")).agg(
        F.count(F.when(F.col("is_continuous"), 1)).alias("_n"), watts.alias("_watts")
    )
    wh = CREDIT_MINUTES / 60
    per_name = per_hour.join(hourly_prices(tariffs), ["year_month", "_hour"], "left").groupBy(NAME, "year_month").agg(
        F.sum("_n").alias("_n"), F.sum("_watts").alias("_watts"),
        F.sum(F.col("_watts") * wh / 1000 * F.col("price")).alias("_cost"),
    )
    # The most watts come first, then the first name.
    most = F.min(F.when(F.col("_n") > 0, F.struct((-F.col("_watts")).alias("w"), F.col(NAME).alias("name"))))
    return per_name.join(_households(appliances), NAME).groupBy("household_id", "year_month").agg(
        (F.sum("_n") * CREDIT_MINUTES).alias("usage_minutes"),
        F.coalesce(F.sum("_watts") * wh, F.lit(0.0)).alias("energy_wh"),
        F.sum("_cost").alias("cost"),
        most["name"].alias("top_appliance"),
    )


def household_usage_shares(readings: DataFrame, appliances: DataFrame) -> DataFrame:
    """Each appliance's rank and share of its household's monthly minutes.

    The window is partitioned by household and month, so a task holds one
    household's appliances for one month.
    """
    usage = monthly_continuous_usage(readings).join(_households(appliances), NAME, "inner")
    home = Window.partitionBy("household_id", "year_month")
    ranked = home.orderBy(F.desc("usage_minutes"), F.asc(NAME))
    return (
        usage.withColumn("usage_minutes", F.coalesce("continuous_usage", F.lit(0)).cast("bigint"))
        .withColumn("household_minutes", F.sum("usage_minutes").over(home).cast("bigint"))
        .withColumn(
            "share",
            F.when(F.col("household_minutes") != 0, F.col("usage_minutes") / F.col("household_minutes")),
        )
        .withColumn("rank", F.row_number().over(ranked))
        .select("household_id", "year_month", NAME, "usage_minutes", "household_minutes", "share", "rank")
    )


def household_daily_peak_load(readings: DataFrame, appliances: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Each household's greatest combined draw per day over fixed time slots.

    An appliance's draw in a slot is its greatest reading there; the
    household's load is the sum over its appliances. The peak slot is the
    earliest reaching the peak. Repeated rows change nothing.
    """
    slot = slot_index(TS, slot_minutes)
    draws = (
        readings.groupBy(NAME, slot.alias("_slot"))
        .agg(F.max(WATTS).alias("_draw"), F.min(TS).alias("_any"))
        .join(_households(appliances), NAME, "inner")
        .withColumn("reading_date", reading_date("_any"))
    )
    start = F.make_timestamp_ntz(
        F.year("_any"), F.month("_any"), F.dayofmonth("_any"), F.hour("_any"),
        F.floor(F.minute("_any") / slot_minutes) * slot_minutes, F.lit(0),
    )
    loads = draws.groupBy("household_id", "reading_date", "_slot").agg(
        F.sum(F.col("_draw").cast("bigint")).alias("_load"), F.min(start).alias("_start")
    )
    peaks = loads.groupBy("household_id", "reading_date").agg(
        F.max(F.struct(F.col("_load"), -F.col("_slot"), F.col("_start"))).alias("_p")
    )
    names = draws.groupBy("household_id", "reading_date").agg(F.countDistinct(NAME).alias("appliances"))
    return peaks.join(names, ["household_id", "reading_date"]).select(
        "household_id",
        "reading_date",
        F.col("_p._load").alias("peak_watts"),
        F.col("_p._start").alias("peak_slot"),
        "appliances",
    )


def usage_by_kind_month(readings: DataFrame, appliances: DataFrame) -> DataFrame:
    """Readings, appliances and minutes of continuous use per kind and month.

    Unregistered names and unlabelled kinds form one group with kind NULL.
    """
    per_name = (
        flag_continuous(readings)
        .groupBy(NAME, "year_month")
        .agg(
            F.count(F.lit(1)).alias("_readings"),
            F.sum(credited()).cast("bigint").alias("_usage"),
        )
    )
    return (
        per_name.join(_kinds(appliances), NAME, "left")
        .groupBy("kind", "year_month")
        .agg(
            F.countDistinct(NAME).alias("appliances"),
            F.sum("_readings").alias("readings"),
            F.sum(F.coalesce("_usage", F.lit(0))).cast("bigint").alias("usage_minutes"),
        )
    )


def hourly_load_profile(readings: DataFrame, appliances: DataFrame) -> DataFrame:
    """Typical draw by hour of day for each appliance kind."""
    per_name = readings.groupBy(NAME, F.hour(TS).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(WATTS).cast("bigint")).alias("_w")
    )
    return (
        per_name.join(_kinds(appliances), NAME, "left")
        .groupBy("kind", "hour_of_day")
        .agg(
            F.sum("_n").alias("readings"),
            F.countDistinct(NAME).alias("appliances"),
            (F.sum("_w") / F.sum("_n")).cast("double").alias("avg_watts"),
        )
    )


def concurrent_appliance_use(readings: DataFrame, appliances: DataFrame) -> DataFrame:
    """Minutes that two appliances of a household ran at the same time, per month.

    An appliance runs from the first to the last reading of each of its usage
    runs. Runs are cut at midnight and meet only runs of their own household and
    date, so months of uninterrupted use are spread over many tasks. Pairs that
    never overlap for longer than an instant have no row.
    """
    day = F.explode(F.sequence(F.to_date("run_start"), F.to_date("run_end"))).alias("day")
    ran = usage_runs(readings).where("run_end > run_start").join(_households(appliances).distinct(), NAME)
    pieces = ran.select("household_id", NAME, day, "run_start", "run_end").select(
        "household_id", "day", F.col(NAME).alias("name"),
        F.greatest("run_start", F.col("day").cast("timestamp_ntz")).alias("begins"),
        F.least("run_end", F.date_add("day", 1).cast("timestamp_ntz")).alias("ends"),
    )
    a, b = pieces.alias("a"), pieces.alias("b")
    met = (F.col("a.household_id") == F.col("b.household_id")) & (F.col("a.day") == F.col("b.day"))
    overlap = (F.col("a.name") < F.col("b.name")) & (F.col("a.begins") < F.col("b.ends")) & (F.col("b.begins") < F.col("a.ends"))
    together = elapsed_micros(F.least("a.ends", "b.ends"), F.greatest("a.begins", "b.begins"))
    return a.join(b, met & overlap).groupBy(
        F.col("a.household_id").alias("household_id"), year_month("a.day").alias("year_month"),
        F.col("a.name").alias("appliance_a"), F.col("b.name").alias("appliance_b"),
    ).agg((F.sum(together) / 60_000_000).alias("overlap_minutes"))
