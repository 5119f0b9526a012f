"""Jobs over a data folder that write a result table and return it read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import contract, fleet_stats, refresh
from meterflow.plans.ingest import write_deduplicated
from meterflow.sources import files


def deduplicate_readings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write a copy of readings without replayed and resent copies and return it.

    ``out_path`` defaults to a fresh folder under the session's checkpoint root.
    """
    from meterflow.session import new_work_dir

    path = out_path or f"{new_work_dir(spark, 'deduplicate_readings')}/readings"
    return write_deduplicated(files.readings(spark, data_dir), path)


def months_to_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appliance-months of silver usage that the accepted deliveries would change."""
    new = contract.accepted_readings(files.incoming(spark, data_dir))
    return refresh.months_to_refresh(files.readings(spark, data_dir), new)


def restated_usage_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage figures of reported months that the accepted deliveries change, old and new."""
    new = contract.accepted_readings(files.incoming(spark, data_dir))
    return refresh.restated_usage(files.readings(spark, data_dir), new)


def yearly_fleet_stats(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Store one summary per month and estimate each year's figures from the summaries alone.

    ``summaries`` defaults to a fresh folder under the session's checkpoint root.
    """
    from meterflow.session import new_work_dir

    path = summaries or f"{new_work_dir(spark, 'fleet_stats')}/summaries"
    fleet_stats.monthly_summaries(files.readings(spark, data_dir)).write.parquet(path)
    return fleet_stats.yearly_fleet_stats(spark.read.schema(fleet_stats.SUMMARY_DDL).parquet(path))
