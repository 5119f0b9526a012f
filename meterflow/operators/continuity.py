"""Continuous use inferred from the gaps between an appliance's readings.

A meter sends a reading about every five minutes while its appliance runs and
nothing while it is off. A reading that follows the previous reading of the
same appliance within ``max_gap`` (six minutes, inclusive) is *continuous*
and earns five minutes of use in its own month.

The previous reading is looked up over all history without ever putting one
appliance in a single task. Readings are partitioned by appliance and a
fixed-width time slot (an hour by default). Inside a slot a ``lag`` window
finds each reading's predecessor. The first reading of a slot takes the last
time of the appliance's previous non-empty slot. That comes from a small
per-slot aggregate whose window holds at most one row per slot of the time
span, so even a name that carries a third of all rows is split into
span/slot groups of modest size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterflow.functions.time import elapsed_seconds, reading_date, slot_index, year_month
from meterflow.schema import ID, NAME, TS

# Longest gap after which a reading still continues the previous one.
DEFAULT_MAX_GAP = timedelta(minutes=6)
# Minutes of use credited to each continuous reading.
CREDIT_MINUTES = 5
# Width of the time slots that split an appliance's history across tasks.
DEFAULT_SLOT_MINUTES = 60

_SLOT = "_slot"
# Stands for a missing name while series are joined with their own slots; no text column can hold it.
_NO_NAME = "\x00"


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _order(df: DataFrame) -> list[str]:
    # Readings at one instant are ordered by id, so repeated runs agree.
    return [TS, ID] if ID in df.columns else [TS]


def _without_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows without a name are a series too, but a plain join would lose them."""
    return df.withColumns({k: F.coalesce(k, F.lit(_NO_NAME)) for k in keys if df.schema[k].dataType == StringType()})


def _with_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumns({k: F.nullif(k, F.lit(_NO_NAME)) for k in keys if df.schema[k].dataType == StringType()})


def _with_previous_and_slot(
    readings: DataFrame, key=NAME, slot_minutes: int = DEFAULT_SLOT_MINUTES
) -> DataFrame:
    keys = _keys(key)
    base = _without_null_keys(readings, keys).withColumn(_SLOT, slot_index(TS, slot_minutes))
    in_slot = Window.partitionBy(*keys, _SLOT).orderBy(*_order(readings))
    lagged = base.withColumn("_prev_in_slot", F.lag(TS).over(in_slot))
    # One row per appliance and non-empty slot: its last reading time, and
    # the last time of the slot before it, which the slot's first reading needs.
    carry = (
        base.groupBy(*keys, _SLOT)
        .agg(F.max(TS).alias("_slot_last"))
        .withColumn(
            "_carry", F.lag("_slot_last").over(Window.partitionBy(*keys).orderBy(_SLOT))
        )
        .drop("_slot_last")
    )
    return _with_null_keys(
        lagged.join(carry, [*keys, _SLOT], "left")
        .withColumn("previous_timestamp", F.coalesce("_prev_in_slot", "_carry"))
        .drop("_prev_in_slot", "_carry"),
        keys,
    )


def with_previous_value(
    df: DataFrame,
    value: str,
    key=NAME,
    order: list[str] | None = None,
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """Add ``previous_<value>``: ``value`` of the row just before in each series.

    Rows of one ``key`` are ordered by ``order`` (time first, then tie
    breakers); the first row of a series gets NULL. Works like
    :func:`with_previous_timestamp`, split across time slots.
    """
    keys = _keys(key)
    order = order or [TS]
    out = f"previous_{value}"
    base = _without_null_keys(df, keys).withColumn(_SLOT, slot_index(TS, slot_minutes))
    in_slot = Window.partitionBy(*keys, _SLOT).orderBy(*order)
    lagged = base.withColumn("_first", F.lag(TS).over(in_slot).isNull()).withColumn(
        "_prev_in_slot", F.lag(value).over(in_slot)
    )
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    carry = (
        base.groupBy(*keys, _SLOT)
        .agg(last.alias("_slot_last"))
        .withColumn("_carry", F.lag("_slot_last").over(Window.partitionBy(*keys).orderBy(_SLOT)))
        .select(*keys, _SLOT, F.col("_carry._v").alias("_carry"))
    )
    return _with_null_keys(
        lagged.join(carry, [*keys, _SLOT], "left")
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_in_slot")))
        .drop("_first", "_prev_in_slot", "_carry", _SLOT),
        keys,
    )


def continuity(previous: Column, max_gap: timedelta = DEFAULT_MAX_GAP) -> Column:
    """Whether a reading continues its predecessor: NULL when there is none.

    The comparison is between intervals, exact to the microsecond, so a gap
    of exactly ``max_gap`` counts and one microsecond more does not.
    """
    return (F.col(TS) - previous) <= F.lit(max_gap)


def with_previous_timestamp(
    readings: DataFrame, key=NAME, slot_minutes: int = DEFAULT_SLOT_MINUTES
) -> DataFrame:
    """Add ``previous_timestamp``: the time of the same appliance's reading just before.

    Readings are ordered by time over all history, then by id; the first
    reading of an appliance gets NULL. Of two readings at one instant the
    later in that order gets an equal previous time. ``key`` names the
    column(s) that identify one series, ``appliance_name`` by default.
    """
    return _with_previous_and_slot(readings, key, slot_minutes).drop(_SLOT)


def flag_continuous(
    readings: DataFrame,
    max_gap: timedelta = DEFAULT_MAX_GAP,
    key=NAME,
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """Add ``previous_timestamp``, ``is_continuous`` and the reading's ``year_month``."""
    return (
        with_previous_timestamp(readings, key, slot_minutes)
        .withColumn("is_continuous", continuity(F.col("previous_timestamp"), max_gap))
        .withColumn("year_month", year_month(TS))
    )


def credited(flag: Column | None = None, minutes: int = CREDIT_MINUTES) -> Column:
    """Minutes a reading earns: ``minutes`` when continuous, otherwise NULL.

    ``flag`` defaults to the ``is_continuous`` column. Summed over a group
    this gives NULL, not 0, when no reading continues.
    """
    return F.when(F.col("is_continuous") if flag is None else flag, F.lit(minutes))


def usage_by_slot(
    readings: DataFrame, max_gap: timedelta = DEFAULT_MAX_GAP, key=NAME, slot_minutes: int = DEFAULT_SLOT_MINUTES
) -> DataFrame:
    """Readings of each appliance summed up per time slot, with those that continue their predecessor.

    One row per series and non-empty slot: readings, first_reading,
    last_reading and continuous_readings. Only the first reading of a slot has
    its predecessor in another slot, and that is the last reading of the slot
    before. So readings are shuffled once, by series and slot, and the rest
    works on one row a slot. Readings without a time belong to no slot.
    ``slot_minutes`` must divide a day.
    """
    if 1440 % slot_minutes:
        raise ValueError("slot_minutes must divide a day")
    keys = _keys(key)
    in_slot = Window.partitionBy(*keys, _SLOT).orderBy(TS)
    earlier = Window.partitionBy(*keys).orderBy(_SLOT)
    slots = (
        readings.where(F.col(TS).isNotNull()).select(*keys, TS, slot_index(TS, slot_minutes).alias(_SLOT))
        .withColumn("_continues", continuity(F.lag(TS).over(in_slot), max_gap))
        .groupBy(*keys, _SLOT)
        .agg(
            F.count(F.lit(1)).alias("readings"), F.min(TS).alias("first_reading"), F.max(TS).alias("last_reading"),
            F.count_if("_continues").alias("_inside"),
        )
    )
    joined = (F.col("first_reading") - F.lag("last_reading").over(earlier)) <= F.lit(max_gap)
    return slots.withColumn("continuous_readings", F.col("_inside") + F.when(joined, 1).otherwise(0)).drop(_SLOT, "_inside")


def credited_minutes(credit_minutes: int = CREDIT_MINUTES) -> Column:
    """Minutes earned by a group of slots: NULL, not 0, when no reading continues."""
    return F.nullif(F.sum("continuous_readings"), F.lit(0)) * credit_minutes


def monthly_continuous_usage(
    readings: DataFrame,
    max_gap: timedelta = DEFAULT_MAX_GAP,
    credit_minutes: int = CREDIT_MINUTES,
    key=NAME,
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """Minutes of continuous use per appliance and month: the silver usage table.

    One row per appliance and 'YYYY-MM' month holding a reading.
    ``continuous_usage`` is ``credit_minutes`` times the month's continuous
    readings, NULL when none continues. Watts play no part, and every stored
    row counts, repeated rows included.
    """
    slots = usage_by_slot(readings, max_gap, key, slot_minutes)
    return slots.groupBy(*_keys(key), year_month("first_reading").alias("year_month")).agg(
        credited_minutes(credit_minutes).cast("bigint").alias("continuous_usage")
    )


def daily_continuous_usage(
    readings: DataFrame,
    max_gap: timedelta = DEFAULT_MAX_GAP,
    credit_minutes: int = CREDIT_MINUTES,
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """Minutes of continuous use per appliance and calendar day of the reading."""
    slots = usage_by_slot(readings, max_gap, slot_minutes=slot_minutes)
    return slots.groupBy(NAME, reading_date("first_reading").alias("reading_date")).agg(
        credited_minutes(credit_minutes).cast("bigint").alias("usage_minutes")
    )


def latest_month(usage: DataFrame) -> DataFrame:
    """One row, ``latest_month``: the greatest month label compared as text.

    NULL for empty input. Labels pad only the month, so text order is time
    order for four-digit years.
    """
    return usage.agg(F.max("year_month").alias("latest_month"))


def latest_month_usage(usage: DataFrame) -> DataFrame:
    """Usage rows of the latest month in the whole table.

    Appliances without readings in that month drop out, even if they have
    usage earlier. The month is found by an uncorrelated scalar subquery,
    which Spark runs once before the filtered scan.
    """
    latest = usage.select(F.max("year_month")).scalar()
    return usage.where(F.col("year_month") == latest)


def order_usage(usage: DataFrame) -> DataFrame:
    """Usage sorted by appliance, then month, both ascending in binary order."""
    return usage.orderBy(NAME, "year_month")


def gap_classes_by_month(readings: DataFrame, slot_minutes: int = DEFAULT_SLOT_MINUTES) -> DataFrame:
    """Readings per appliance and month counted by the gap to their predecessor.

    Classes: no predecessor; continuous (at most 6 minutes); a missed round
    (over 6, at most 15); a short break (over 15, at most 60); switched off
    (over 60 minutes). The five counts add up to the month's readings.
    """
    gap = F.col(TS) - F.col("previous_timestamp")
    prev = F.col("previous_timestamp")

    def count_where(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return (
        flag_continuous(readings, slot_minutes=slot_minutes)
        .groupBy(NAME, "year_month")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            count_where(prev.isNull()).alias("no_predecessor"),
            count_where(gap <= F.lit(timedelta(minutes=6))).alias("continuous"),
            count_where(
                (gap > F.lit(timedelta(minutes=6))) & (gap <= F.lit(timedelta(minutes=15)))
            ).alias("missed_round"),
            count_where(
                (gap > F.lit(timedelta(minutes=15))) & (gap <= F.lit(timedelta(minutes=60)))
            ).alias("short_break"),
            count_where(gap > F.lit(timedelta(minutes=60))).alias("switched_off"),
        )
    )


def estimated_energy_by_month(
    readings: DataFrame, credit_minutes: int = CREDIT_MINUTES, slot_minutes: int = DEFAULT_SLOT_MINUTES
) -> DataFrame:
    """Watt-hours per appliance and month from continuous readings.

    Each continuous reading contributes its watts over the minutes it is
    credited (watts * 5/60 Wh); ``energy_wh`` is NULL when none continues.
    """
    hours = credit_minutes / 60.0
    return (
        flag_continuous(readings, slot_minutes=slot_minutes)
        .groupBy(NAME, "year_month")
        .agg(
            F.count(F.when(F.col("is_continuous"), 1)).alias("continuous_readings"),
            F.sum(
                F.when(F.col("is_continuous"), F.col("power_consumption_val").cast("double") * hours)
            ).alias("energy_wh"),
        )
    )


def cross_month_credits(readings: DataFrame, slot_minutes: int = DEFAULT_SLOT_MINUTES) -> DataFrame:
    """Continuous readings whose predecessor lies in an earlier month, per appliance and month."""
    return (
        flag_continuous(readings, slot_minutes=slot_minutes)
        .where(F.col("is_continuous") & (year_month("previous_timestamp") != F.col("year_month")))
        .groupBy(NAME, "year_month")
        .agg(F.count(F.lit(1)).alias("credits"))
    )


def off_periods(
    readings: DataFrame,
    min_gap: timedelta = timedelta(minutes=60),
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """Periods longer than ``min_gap`` in which an appliance sent nothing.

    One row per pair of consecutive distinct reading times further apart than
    ``min_gap``. Readings at one instant have a zero gap and open no period.
    """
    prev = F.col("previous_timestamp")
    return (
        with_previous_timestamp(readings.select(NAME, TS), slot_minutes=slot_minutes)
        .where((F.col(TS) - prev) > F.lit(min_gap))
        .select(
            NAME,
            prev.alias("gap_start"),
            F.col(TS).alias("gap_end"),
            F.floor(elapsed_seconds(TS, prev) / 60).cast("bigint").alias("gap_minutes"),
        )
    )


def usage_runs(
    readings: DataFrame,
    max_gap: timedelta = DEFAULT_MAX_GAP,
    credit_minutes: int = CREDIT_MINUTES,
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """Runs of back-to-back readings per appliance.

    A reading starts a new run unless it continues its predecessor. Each
    reading is labelled with the start time of its run: inside a slot by a
    running maximum of start times, and for readings before the slot's first
    start by the last start of earlier slots, taken from the per-slot
    aggregate. Runs then group by (appliance, run start) with partial
    aggregation, so an always-on appliance's months-long run is summed in
    pieces rather than gathered in one task.
    """
    columns = [NAME, TS, *([ID] if ID in readings.columns else [])]
    flagged = _without_null_keys(_with_previous_and_slot(readings.select(*columns), slot_minutes=slot_minutes), [NAME]).withColumn(
        "_start", F.when(~F.coalesce(continuity(F.col("previous_timestamp"), max_gap), F.lit(False)), F.col(TS))
    )
    upto_here = (
        Window.partitionBy(NAME, _SLOT)
        .orderBy(*_order(readings))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier_slots = Window.partitionBy(NAME).orderBy(_SLOT).rowsBetween(Window.unboundedPreceding, -1)
    slot_starts = (
        flagged.groupBy(NAME, _SLOT)
        .agg(F.max("_start").alias("_slot_start"))
        .withColumn("_carry_start", F.last("_slot_start", ignorenulls=True).over(earlier_slots))
        .drop("_slot_start")
    )
    labelled = (
        flagged.withColumn("_start_in_slot", F.max("_start").over(upto_here))
        .join(slot_starts, [NAME, _SLOT], "left")
        .withColumn("run_start", F.coalesce("_start_in_slot", "_carry_start"))
    )
    return (
        _with_null_keys(labelled, [NAME]).groupBy(NAME, "run_start")
        .agg(F.max(TS).alias("run_end"), F.count(F.lit(1)).alias("readings"))
        .withColumn("credited_minutes", (F.col("readings") - 1) * credit_minutes)
        .select(NAME, "run_start", "run_end", "readings", "credited_minutes")
    )
