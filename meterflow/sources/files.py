"""Read the pipeline's tables from a folder of Parquet files.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Each is read with its declared schema, so columns keep their bronze types and
Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import schema

DECLARED = {
    "readings": schema.READINGS,
    "incoming": schema.INCOMING,
    "ratings": schema.RATINGS,
    "schedules": schema.SCHEDULES,
    "appliances": schema.APPLIANCES,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder, with its declared schema when it has one."""
    reader = spark.read
    if table in DECLARED:
        reader = reader.schema(DECLARED[table])
    return reader.parquet(table_path(data_dir, table))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedules")


def appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appliances")
