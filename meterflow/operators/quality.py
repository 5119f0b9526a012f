"""Data-quality reports over stored readings and their reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.names import fold_name
from meterflow.functions.ratings import band_high
from meterflow.functions.time import year_month
from meterflow.operators.continuity import CREDIT_MINUTES, credited, flag_continuous
from meterflow.schema import ID, MAX_NAME_LENGTH, NAME, TS, WATTS

# A reading's identity: copies agree on all three.
READING_IDENTITY = [NAME, TS, WATTS]
# Largest value a SMALLINT watts column holds.
SMALLINT_MAX = 32767


def resent_readings(readings: DataFrame, credit_minutes: int = CREDIT_MINUTES) -> DataFrame:
    """Readings stored more than once, under the same id or new ids.

    Each copy after the first is credited as a continuous reading, so
    ``extra_minutes`` is the usage the copies add.
    """
    return (
        readings.groupBy(*READING_IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(ID).alias("distinct_ids"),
            F.min(ID).alias("first_id"),
        )
        .where(F.col("copies") >= 2)
        .withColumn("extra_minutes", (F.col("copies") - 1) * credit_minutes)
        .select(NAME, TS, WATTS, "copies", "distinct_ids", "first_id", "extra_minutes")
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """One row per reading identity (name, time, watts), keeping its least id.

    Readings of one appliance at one instant with different watts are all
    kept. Running it on its own output changes nothing.
    """
    return readings.groupBy(*READING_IDENTITY).agg(F.min(ID).alias(ID)).select(ID, NAME, WATTS, TS)


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Appliance instants carrying two or more different watt values."""
    return (
        readings.groupBy(NAME, TS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(WATTS).alias("distinct_watts"),
            F.min(WATTS).alias("min_watts"),
            F.max(WATTS).alias("max_watts"),
        )
        .where(F.col("distinct_watts") >= 2)
    )


def find_key_violations(readings: DataFrame, key: str = ID) -> DataFrame:
    """Key values carried by two or more rows, plus one row for a NULL key."""
    return (
        readings.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col(key).isNull() | (F.col("row_count") > 1))
    )


def audit_stored_readings(readings: DataFrame) -> DataFrame:
    """Six checks of the declared bronze constraints, with failing row counts."""
    repeated = (
        find_key_violations(readings).where(F.col(ID).isNotNull()).agg(F.sum("row_count"))
    )
    counts = readings.agg(
        F.count(F.when(F.col(ID).isNull(), 1)).alias("id_null"),
        F.count(F.when(F.col(NAME).isNull(), 1)).alias("name_null"),
        F.count(F.when(F.length(NAME) > MAX_NAME_LENGTH, 1)).alias("name_too_long"),
        F.count(F.when(F.col(WATTS).isNull(), 1)).alias("watts_null"),
        F.count(F.when(F.col(TS).isNull(), 1)).alias("time_null"),
    ).withColumn("id_repeated", F.coalesce(repeated.scalar(), F.lit(0)).cast("bigint"))
    checks = ["id_null", "id_repeated", "name_null", "name_too_long", "watts_null", "time_null"]
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failing_rows")) for c in checks]))
    )
    return stacked.withColumn("passed", F.col("failing_rows") == 0)


def name_variant_groups(readings: DataFrame) -> DataFrame:
    """Raw names that fold to one form (case, outer and doubled blanks ignored).

    Readings are reduced to one row per raw name before folding, so only the
    distinct spellings of a folded form are ever gathered together.
    """
    per_name = readings.groupBy(NAME).agg(
        F.count(F.lit(1)).alias("_n"), F.min(TS).alias("_first"), F.max(TS).alias("_last")
    )
    return (
        per_name.withColumn("folded_name", fold_name(NAME))
        .groupBy("folded_name")
        .agg(
            F.array_sort(F.collect_set(NAME)).alias("variants"),
            F.sum("_n").alias("readings"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .where(F.size("variants") >= 2)
    )


def usage_by_folded_name(readings: DataFrame) -> DataFrame:
    """Monthly continuous usage with name spellings differing in case or blanks merged.

    All spellings of a folded name form one series, so a reading continues
    the previous reading of any spelling.
    """
    folded = readings.withColumn("folded_name", fold_name(NAME))
    return (
        flag_continuous(folded, key="folded_name")
        .groupBy("folded_name", "year_month")
        .agg(
            F.countDistinct(NAME).alias("spellings"),
            F.sum(credited()).cast("bigint").alias("continuous_usage"),
        )
    )


def monthly_usage_without_copies(readings: DataFrame) -> DataFrame:
    """Monthly continuous usage after replayed and resent copies are removed."""
    from meterflow.operators.continuity import monthly_continuous_usage

    return monthly_continuous_usage(deduplicate_readings(readings))


def appliances_missing_reference_data(
    readings: DataFrame, ratings: DataFrame, schedules: DataFrame, appliances: DataFrame
) -> DataFrame:
    """Names in readings lacking a rating, a schedule or a register entry."""
    per_name = readings.groupBy(NAME).agg(F.count(F.lit(1)).alias("readings"))

    def present(df: DataFrame, flag: str) -> DataFrame:
        return df.select(NAME).distinct().withColumn(flag, F.lit(True))

    out = (
        per_name.join(present(ratings, "has_rating"), NAME, "left")
        .join(present(schedules, "has_schedule"), NAME, "left")
        .join(present(appliances, "registered"), NAME, "left")
    )
    flags = ["has_rating", "has_schedule", "registered"]
    for f in flags:
        out = out.withColumn(f, F.coalesce(F.col(f), F.lit(False)))
    return out.where(~(F.col("has_rating") & F.col("has_schedule") & F.col("registered"))).select(
        NAME, "readings", *flags
    )


def check_reference_tables(ratings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Impossible values and repeated keys in ratings and schedules, one row per problem."""
    rated = F.col("rated_watts")
    rating_rows = ratings.select(
        F.lit("ratings").alias("source"),
        NAME,
        F.lit(None).cast("date").alias("schedule_date"),
        F.when(rated.isNull() | (rated <= 0), F.lit("rating_not_positive"))
        .when(band_high(rated) > SMALLINT_MAX, F.lit("rating_too_high"))
        .alias("problem"),
    )
    start, end = F.col("start_hour"), F.col("end_hour")
    bad_hour = (
        start.isNull() | end.isNull() | ~start.between(0, 23) | ~end.between(0, 23)
    )
    schedule_rows = schedules.select(
        F.lit("schedules").alias("source"),
        NAME,
        "schedule_date",
        F.when(bad_hour, F.lit("hour_out_of_range")).alias("problem"),
    )
    repeated_ratings = (
        ratings.groupBy(NAME).count().where(F.col("count") > 1).select(
            F.lit("ratings").alias("source"), NAME,
            F.lit(None).cast("date").alias("schedule_date"), F.lit("repeated_key").alias("problem"),
        )
    )
    repeated_schedules = (
        schedules.groupBy(NAME, "schedule_date").count().where(F.col("count") > 1).select(
            F.lit("schedules").alias("source"), NAME, "schedule_date", F.lit("repeated_key").alias("problem"),
        )
    )
    return (
        rating_rows.unionByName(schedule_rows)
        .where(F.col("problem").isNotNull())
        .unionByName(repeated_ratings)
        .unionByName(repeated_schedules)
        .distinct()
    )
