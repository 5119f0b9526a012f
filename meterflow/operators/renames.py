"""Usage of appliances under the name they had first, whatever they were renamed to since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import reading_date
from meterflow.operators.continuity import credited, flag_continuous
from meterflow.schema import NAME, TS
from meterflow.session import checkpoint_root


def _latest_before(changes: str, date: Column) -> Column:
    """The latest of a name's changes before ``date``; NULL if there is none."""
    return F.array_max(F.filter(changes, lambda c: c["from_date"] < date))


def first_names(renames: DataFrame) -> DataFrame:
    """One row per new name: its changes as (from_date, first_name), traced back over earlier renames.

    Each step back takes the latest change of the name before the date of the
    step before it. Dates only fall, so tracing ends even where names go round
    in a circle.
    """
    checkpoint_root(renames.sparkSession)
    steps = renames.groupBy(F.col("new_name").alias("name")).agg(
        F.collect_set(F.struct("from_date", "old_name")).alias("_changes")
    )
    traced = renames.select("new_name", "from_date", F.col("old_name").alias("name"), F.col("from_date").alias("before"))
    ended = None
    while True:
        step = traced.join(steps, "name", "left").withColumn("_step", _latest_before("_changes", F.col("before"))).checkpoint()
        done = step.where("_step is null").select("new_name", "from_date", F.col("name").alias("first_name"))
        ended = done if ended is None else ended.unionByName(done)
        traced = step.where("_step is not null").select(
            "new_name", "from_date", F.col("_step.old_name").alias("name"), F.col("_step.from_date").alias("before")
        )
        if traced.isEmpty():
            break
    return ended.groupBy("new_name").agg(F.collect_set(F.struct("from_date", "first_name")).alias("changes"))


def with_first_name(readings: DataFrame, renames: DataFrame, time: str | Column = TS) -> DataFrame:
    """Add ``first_name``: the name that a reading's own name had replaced by the reading's date."""
    names = first_names(renames).withColumnRenamed("new_name", NAME)
    change = _latest_before("changes", F.date_add(reading_date(time), 1))
    return readings.join(names, NAME, "left").withColumn("first_name", F.coalesce(change["first_name"], NAME)).drop("changes")


def usage_by_first_name(readings: DataFrame, renames: DataFrame) -> DataFrame:
    """Monthly usage with all spellings of an appliance as one series, under its first name.

    ``renamed_readings`` counts the readings stored under another name.
    """
    traced = (
        with_first_name(readings, renames)
        .withColumn("_renamed", (F.col("first_name") != F.col(NAME)).cast("int"))
        .drop(NAME).withColumnRenamed("first_name", NAME)
    )
    return flag_continuous(traced).groupBy(NAME, "year_month").agg(
        F.sum("_renamed").alias("renamed_readings"), F.sum(credited()).cast("bigint").alias("continuous_usage")
    )
