"""Which meters work: silent and retired ones, lost readings, and faulty deliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import reading_date
from meterflow.operators.continuity import CREDIT_MINUTES, flag_continuous
from meterflow.operators.contract import INCOMING_COLUMNS, distinct_deliveries
from meterflow.operators.matching import match_names
from meterflow.operators.renames import with_first_name
from meterflow.schema import ID, NAME, TS, WATTS


def meter_status(
    names: DataFrame, retirements: DataFrame, readings: DataFrame, renames: DataFrame, silence: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Whether each named meter reports, is silent, never reported or is retired.

    ``names`` lists appliance names, repeats allowed; retired ones are added.
    Readings count for the name that their appliance had first. A retirement
    holds from its date on, measured by the newest reading of all.
    """
    as_of = readings.select(F.max(TS)).scalar()
    retired = retirements.groupBy(NAME).agg(F.min("retired_on").alias("retired_on"))
    # Days, not readings, are traced back through the renames.
    days = readings.groupBy(NAME, reading_date(TS).alias("_day")).agg(F.max(TS).alias(TS))
    last = with_first_name(days, renames).groupBy(F.col("first_name").alias(NAME)).agg(F.max(TS).alias("last_reading"))
    every = names.select(NAME).union(retired.select(NAME)).where(F.col(NAME).isNotNull()).distinct()
    status = (
        F.when(reading_date("last_reading") > F.col("retired_on"), "reporting_after_retirement")
        .when(F.col("retired_on") <= reading_date(as_of), "retired")
        .when(F.col("last_reading").isNull(), "never_reported")
        .when(as_of - F.col("last_reading") > F.lit(silence), "silent")
        .otherwise("reporting")
    )
    return every.join(retired, NAME, "left").join(last, NAME, "left").select(NAME, "retired_on", "last_reading", status.alias("status"))


def reconcile_counter_readouts(
    readouts: DataFrame, readings: DataFrame, appliances: DataFrame, renames: DataFrame
) -> DataFrame:
    """Energy counted by an appliance's own counter beside that estimated from its readings.

    One row per appliance and pair of successive days with readouts. Misspelt
    names count if they can mean one appliance only. ``covered_share`` is low
    for meters that lose readings, and NULL where the counter did not advance.
    """
    noted = readouts.where("counter_kwh is not null")
    exact = noted.join(appliances.select(NAME), NAME, "left_semi")
    others = noted.join(appliances.select(NAME), NAME, "left_anti")
    meant = match_names(others.select(NAME), appliances.select(NAME)).where(F.size("matches") == 1)
    named = exact.select(NAME, "read_on", "counter_kwh").union(
        others.join(meant, NAME).select(F.col("matches")[0], "read_on", "counter_kwh")
    )
    states = named.groupBy(NAME, F.col("read_on").alias("to_date")).agg(F.max("counter_kwh").alias("_kwh"))
    before = Window.partitionBy(NAME).orderBy("to_date")
    spans = (
        states.withColumn("from_date", F.lag("to_date").over(before))
        .withColumn("counted_kwh", F.col("_kwh") - F.lag("_kwh").over(before))
        .where("from_date is not null").drop("_kwh")
    )

    series = with_first_name(readings.select(ID, NAME, WATTS, TS), renames).drop(NAME).withColumnRenamed("first_name", NAME)
    watts = F.when(F.col("is_continuous"), F.col(WATTS).cast("bigint"))
    daily = flag_continuous(series).groupBy(NAME, reading_date(TS).alias("_day")).agg(F.sum(watts).alias("_watts"))
    # Each day belongs to the first readout on or after it.
    readout_days = states.groupBy(NAME).agg(F.collect_set("to_date").alias("_days"))
    day_after = F.array_min(F.filter("_days", lambda d: d >= F.col("_day")))
    estimated = daily.join(readout_days, NAME).groupBy(NAME, day_after.alias("to_date")).agg(F.sum("_watts").alias("_watts"))
    kwh = F.coalesce(F.col("_watts"), F.lit(0)) * (CREDIT_MINUTES / 60 / 1000)
    return (
        spans.join(estimated, [NAME, "to_date"], "left").withColumn("estimated_kwh", kwh)
        .withColumn("covered_share", F.when(F.col("counted_kwh") > 0, F.col("estimated_kwh") / F.col("counted_kwh")))
        .select(NAME, "from_date", "to_date", "counted_kwh", "estimated_kwh", "covered_share")
    )


def trace_faulty_deliveries(deliveries: DataFrame, incoming: DataFrame) -> DataFrame:
    """Missing, short and invalid batches per gateway that sent them.

    ``deliveries`` holds what gateways announced. Batches without a known
    gateway form one group. Rows delivered twice count once.
    """
    arrived = distinct_deliveries(incoming.select(*INCOMING_COLUMNS)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("violation").alias("_invalid"),
        F.min(F.when(F.col("violation").isNotNull(), F.col("received_at"))).alias("_first"),
    )
    batches = deliveries.withColumn("_announced", F.lit(1)).join(arrived, "batch_id", "full")
    missing = F.col("_announced").isNotNull() & F.col("_rows").isNull()
    lost = F.when(F.col("_rows").isNotNull(), F.greatest(F.col("rows_sent") - F.col("_rows"), F.lit(0)))
    return batches.groupBy("gateway_id").agg(
        F.count("_announced").alias("announced_batches"), F.count_if(missing).alias("missing_batches"),
        F.coalesce(F.sum(F.when(F.col("_announced").isNotNull(), lost)), F.lit(0)).cast("bigint").alias("lost_rows"),
        F.count_if(F.col("_invalid") > 0).alias("rejected_batches"),
        F.coalesce(F.sum("_invalid"), F.lit(0)).cast("bigint").alias("invalid_rows"), F.min("_first").alias("first_invalid_at"),
    )
