"""Estimates for the whole fleet from small monthly summaries.

A summary holds a sketch of the appliance names seen in a month and one of its
watts. Sketches of several months merge into one of their union, so figures for
a year, or any other span of months, need no reading to be read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import year_month
from meterflow.schema import NAME, TS, WATTS

# 2**14 registers: a standard error of 0.8%, in 16 KB a month.
NAMES_LOG_SIZE = 14
# Ranks of quantiles are off by about 0.25%, in 45 KB a month.
WATTS_SIZE = 2000
SUMMARY_DDL = "year_month STRING, readings BIGINT, names BINARY, watts BINARY"


def monthly_summaries(readings: DataFrame) -> DataFrame:
    """One row per month: readings, and sketches of its appliance names and watts."""
    return readings.groupBy(year_month(TS).alias("year_month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_agg(NAME, NAMES_LOG_SIZE).alias("names"),
        F.kll_sketch_agg_bigint(F.col(WATTS).cast("bigint"), F.lit(WATTS_SIZE)).alias("watts"),
    )


def yearly_fleet_stats(summaries: DataFrame) -> DataFrame:
    """Readings, estimated active appliances, and median and 95th percentile of watts per year."""
    merged = summaries.groupBy(F.substring_index("year_month", "-", 1).cast("int").alias("year")).agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("names").alias("_names"), F.kll_merge_agg_bigint("watts").alias("_watts")
    )

    def quantile(q: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("_watts", F.lit(q)).cast("smallint")

    return merged.select(
        "year", "readings", F.hll_sketch_estimate("_names").cast("double").alias("active_appliances"),
        quantile(0.5).alias("p50_watts"), quantile(0.95).alias("p95_watts"),
    )
