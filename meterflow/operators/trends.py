"""Month-to-month and day-to-day views of continuous usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.hours import within_hours
from meterflow.functions.time import month_start
from meterflow.operators.checks import with_schedule
from meterflow.operators.continuity import (
    CREDIT_MINUTES,
    DEFAULT_MAX_GAP,
    daily_continuous_usage,
    flag_continuous,
    monthly_continuous_usage,
)
from meterflow.schema import NAME, TS, WATTS


def _month_start(ym):
    return F.to_date(F.concat(ym, F.lit("-01")))


def _label(d):
    return F.date_format(d, "yyyy-MM")


def month_over_month_usage_change(usage: DataFrame) -> DataFrame:
    """Change in an appliance's minutes from the calendar month before.

    A missing previous month counts as 0. The window per appliance holds one
    row per month of the span, however many readings the appliance has.
    """
    by_month = Window.partitionBy(NAME).orderBy("year_month")
    prev_label = _label(F.add_months(_month_start(F.col("year_month")), -1))
    return (
        usage.withColumn("usage_minutes", F.coalesce("continuous_usage", F.lit(0)).cast("bigint"))
        .withColumn("_prev_ym", F.lag("year_month").over(by_month))
        .withColumn("_prev_use", F.lag("usage_minutes").over(by_month))
        .withColumn(
            "previous_minutes",
            F.when(F.col("_prev_ym") == prev_label, F.col("_prev_use")).otherwise(F.lit(0)).cast("bigint"),
        )
        .withColumn("change_minutes", F.col("usage_minutes") - F.col("previous_minutes"))
        .withColumn(
            "change_ratio",
            F.when(F.col("previous_minutes") != 0, F.col("change_minutes") / F.col("previous_minutes")),
        )
        .select(NAME, "year_month", "usage_minutes", "previous_minutes", "change_minutes", "change_ratio")
    )


def top_appliances_by_usage(usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` appliances with the most minutes in each month, ties by name.

    Filtering on ``row_number() <= k`` lets Spark keep only the top ``k`` of
    each month in every task before the shuffle, so a month's final ranking
    sees a few rows per task rather than all appliances.
    """
    ranked = Window.partitionBy("year_month").orderBy(F.desc("continuous_usage"), F.asc(NAME))
    return (
        usage.where(F.col("continuous_usage").isNotNull())
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("year_month", "rank", NAME, "continuous_usage")
    )


def usage_anomaly_days(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose minutes lie over ``threshold`` standard deviations from the appliance's daily mean."""
    daily = daily_continuous_usage(readings).withColumn(
        "usage_minutes", F.coalesce("usage_minutes", F.lit(0)).cast("bigint")
    )
    stats = daily.groupBy(NAME).agg(
        F.avg(F.col("usage_minutes").cast("double")).alias("mean_minutes"),
        F.stddev_pop(F.col("usage_minutes").cast("double")).alias("std_minutes"),
    )
    return (
        daily.join(stats, NAME)
        .where(
            (F.col("std_minutes") > 0)
            & (F.abs(F.col("usage_minutes") - F.col("mean_minutes")) > F.lit(threshold) * F.col("std_minutes"))
        )
        .withColumn("z_score", (F.col("usage_minutes") - F.col("mean_minutes")) / F.col("std_minutes"))
        .select(NAME, "reading_date", "usage_minutes", "mean_minutes", "std_minutes", "z_score")
    )


def forecast_monthly_usage(usage: DataFrame) -> DataFrame:
    """Forecast of each appliance's minutes of continuous use for the next calendar month.

    Months between an appliance's first and last month without readings
    count as 0 minutes. With two or more months, a least-squares line over
    the month index is extended one month ahead; with one month, that month
    is carried forward. Forecasts are clipped at 0.
    """
    months = usage.select(
        NAME,
        "year_month",
        F.coalesce("continuous_usage", F.lit(0)).cast("double").alias("_y"),
        (F.year(_month_start(F.col("year_month"))) * 12 + F.month(_month_start(F.col("year_month")))).alias("_m"),
    )
    # All forecasts are for the month after the newest one in the table.
    newest = months.agg(F.max("_m")).first()[0]
    span = months.groupBy(NAME).agg(F.min("_m").alias("_first")).withColumn("_last", F.lit(newest).cast("int"))
    # Fill missing months with 0 from each appliance's first month to the newest of all.
    filled = (
        span.select(NAME, F.explode(F.sequence("_first", "_last")).alias("_m"))
        .join(months.select(NAME, "_m", "_y"), [NAME, "_m"], "left")
        .withColumn("_y", F.coalesce("_y", F.lit(0.0)))
    )
    fit = filled.groupBy(NAME).agg(
        F.count(F.lit(1)).alias("months_used"),
        F.regr_slope("_y", "_m").alias("trend_per_month"),
        F.regr_intercept("_y", "_m").alias("_b"),
        F.max("_m").alias("_last"),
        F.max_by("_y", "_m").alias("_last_y"),
    )
    nxt = F.col("_last") + 1
    linear = F.col("trend_per_month") * nxt + F.col("_b")
    point = F.when(F.col("months_used") >= 2, F.coalesce(linear, F.col("_last_y"))).otherwise(F.col("_last_y"))
    next_label = F.concat(
        F.floor((nxt - 1) / 12).cast("string"), F.lit("-"), F.lpad(((nxt - 1) % 12 + 1).cast("string"), 2, "0")
    )
    return fit.select(
        NAME,
        next_label.alias("forecast_month"),
        F.greatest(point, F.lit(0.0)).alias("forecast_minutes"),
        "months_used",
        F.coalesce("trend_per_month", F.lit(0.0)).alias("trend_per_month"),
        F.when(F.col("months_used") >= 2, F.lit("linear_trend")).otherwise(F.lit("last_month")).alias("method"),
    )


def hourly_prices(tariffs: DataFrame) -> DataFrame:
    """The lowest price of each month and hour of the day that a tariff covers."""
    start, end = F.col("start_hour"), F.col("end_hour")
    overnight = F.concat(F.sequence(start, F.lit(23)), F.sequence(F.lit(0), end))
    hours = F.when(start <= end, F.sequence(start, F.greatest(start, end))).otherwise(overnight)
    return (
        tariffs.select(F.col("month").alias("year_month"), F.explode(hours).alias("_hour"), "price_per_kwh")
        .groupBy("year_month", "_hour").agg(F.min("price_per_kwh").alias("price"))
    )


def estimated_cost_by_month(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Estimated energy cost per appliance and month, and the watt-hours that no tariff prices.

    Credited watts are summed per hour of the day before they meet the prices.
    """
    per_hour = flag_continuous(readings).groupBy(NAME, "year_month", F.hour(TS).alias("_hour")).agg(
        F.sum(F.when(F.col("is_continuous"), F.col(WATTS).cast("bigint"))).alias("_watts")
    )
    wh = F.col("_watts") * CREDIT_MINUTES / 60
    return per_hour.join(hourly_prices(tariffs), ["year_month", "_hour"], "left").groupBy(NAME, "year_month").agg(
        F.sum(wh / 1000 * F.col("price")).alias("cost"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), wh)), F.lit(0.0)).alias("unpriced_wh"),
    )


def cost_at_cheapest_hours(readings: DataFrame, schedules: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Monthly energy cost per appliance, and the cost had it run in the cheapest hours its schedule allows.

    Readings in hours without a price are left out. An appliance without a
    schedule may run at any hour; one whose allowed hours have no price keeps
    the price it paid.
    """
    hour = F.make_timestamp_ntz(F.year(TS), F.month(TS), F.dayofmonth(TS), F.hour(TS), F.lit(0), F.lit(0))
    per_hour = flag_continuous(readings).where("is_continuous").groupBy(NAME, "year_month", hour.alias(TS)).agg(
        F.sum(F.col(WATTS).cast("bigint")).alias("_watts")
    )
    per_window = with_schedule(per_hour, schedules).groupBy(
        NAME, "year_month", F.hour(TS).alias("_hour"), "start_hour", "end_hour"
    ).agg(F.sum("_watts").alias("_watts"))
    # At most 24 prices a month.
    prices = hourly_prices(tariffs).groupBy("year_month").agg(
        F.map_from_entries(F.collect_list(F.struct("_hour", "price"))).alias("_prices")
    )
    allowed = F.map_filter(
        "_prices", lambda h, _: F.coalesce(within_hours(h, F.col("start_hour"), F.col("end_hour")), F.lit(True))
    )
    kwh = F.col("_watts") * CREDIT_MINUTES / 60 / 1000
    return (
        per_window.join(prices, "year_month")
        .withColumn("_own", F.try_element_at("_prices", F.col("_hour")))
        .where(F.col("_own").isNotNull())
        .withColumn("_lowest", F.coalesce(F.array_min(F.map_values(allowed)), "_own"))
        .groupBy(NAME, "year_month")
        .agg(F.sum(kwh * F.col("_own")).alias("actual_cost"), F.sum(kwh * F.col("_lowest")).alias("lowest_cost"))
    )


def monthly_usage_for(usage: DataFrame, name: str) -> DataFrame:
    """One appliance's monthly usage history, by exact name."""
    return usage.where(F.col(NAME) == F.lit(name))


def monthly_usage_between(readings: DataFrame, first: str, last: str) -> DataFrame:
    """Monthly usage for months ``first`` to ``last`` inclusive.

    Only readings of those months are scanned, and those of the last six
    minutes before them: a reading early in the first month whose predecessor
    lies in the month before is still credited.
    """
    month = F.col(TS)
    wanted = (month >= F.lit(month_start(first) - DEFAULT_MAX_GAP)) & (month < F.lit(month_start(last, 1)))
    usage = monthly_continuous_usage(readings.where(wanted))
    return usage.where(F.col("year_month").between(F.lit(first), F.lit(last)))


__all__ = [
    "forecast_monthly_usage",
    "month_over_month_usage_change",
    "monthly_continuous_usage",
    "monthly_usage_between",
    "monthly_usage_for",
    "top_appliances_by_usage",
    "usage_anomaly_days",
]
