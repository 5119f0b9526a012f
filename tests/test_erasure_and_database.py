"""Removing households for good, and rounds on a database that break off. Derby runs inside Spark's own JVM."""

import glob
import uuid

import pytest
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.operators import continuity
from meterflow.plans import erasure, ingest
from meterflow.sources import tables
from tests.helpers import day, readings_df, rows_of, ts

APPLIANCES = "appliance_name string, household_id long"
ROWS = [(1, "Fridge", 5, "2024-01-01 00:00:00"), (1, "Fridge", 5, "2024-01-01 00:00:00"), (2, "Cold", 5, "2024-02-02 00:00:00"),
        (3, "Cold", 5, "2024-01-30 00:00:00"), (4, "Lamp", 5, "2024-01-01 00:00:00"), (5, "stray", 5, "2024-01-01 00:00:00")]


def test_erased_rows_leave_table_files_and_usage(spark, scratch_dir):
    tag = scratch_dir.rpartition("-")[2].lower()
    readings, usage = f"bronze.er_{tag}", f"silver.eu_{tag}"
    tables.ensure_readings_table(spark, readings, f"{scratch_dir}/r")
    tables.append_readings(readings_df(spark, ROWS), readings)
    # The fridge took over the name Cold in February; it was the lamp owner's before.
    appliances = spark.createDataFrame([("Fridge", 1), ("Cold", 2), ("Lamp", 2), ("shared", None)], APPLIANCES)
    renames = spark.createDataFrame([("Fridge", "Cold", day("2024-02-01"))], "old_name string, new_name string, from_date date")
    asked = spark.createDataFrame([(1,), (1,), (None,)], "household_id long")
    for _ in range(2):
        erasure.erase_households(spark, asked, appliances, renames, readings, usage)
        assert [r[0] for r in rows_of(spark.table(readings))] == [3, 4, 5]
    files = spark.read.schema(schema.READINGS).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/r")
    assert {r[0] for r in files.collect()} == {3, 4, 5} and glob.glob(f"{scratch_dir}/r/*.parquet")
    assert rows_of(tables.scan_usage(spark, usage)) == rows_of(continuity.monthly_continuous_usage(spark.table(readings)))


def test_usage_is_worked_out_once_for_table_and_version(spark, scratch_dir, monkeypatch):
    tag = scratch_dir.rpartition("-")[2].lower()
    readings, usage, versions = f"bronze.or_{tag}", f"silver.ou_{tag}", f"silver.ov_{tag}"
    tables.ensure_readings_table(spark, readings, f"{scratch_dir}/r")
    tables.append_readings(readings_df(spark, ROWS), readings)
    tables.add_usage_version(continuity.monthly_continuous_usage(spark.table(readings)), versions, f"{scratch_dir}/v")
    work_out, runs = continuity.monthly_continuous_usage, []
    monkeypatch.setattr(continuity, "monthly_continuous_usage", lambda df: runs.append(1) or work_out(df))
    appliances = spark.createDataFrame([("Fridge", 1), ("Lamp", 2)], APPLIANCES)
    renames = spark.createDataFrame([], "old_name string, new_name string, from_date date")
    asked = spark.createDataFrame([(1,)], "household_id long")
    erasure.erase_households(spark, asked, appliances, renames, readings, usage, versions_table=versions)
    assert len(runs) == 1
    assert rows_of(tables.scan_usage_version(spark, versions)) == rows_of(work_out(spark.table(readings)))


def test_erasure_reaches_quarantine_versions_and_other_tables(spark, scratch_dir):
    tag = scratch_dir.rpartition("-")[2].lower()
    readings, usage, versions = f"bronze.fr_{tag}", f"silver.fu_{tag}", f"silver.fv_{tag}"
    quarantine, hourly = f"bronze.fq_{tag}", f"bronze.fh_{tag}"
    tables.ensure_readings_table(spark, readings, f"{scratch_dir}/r")
    ingest.ensure_ingest_tables(spark, f"bronze.fl_{tag}", quarantine, {"quarantine": f"{scratch_dir}/q"})
    tables.append_readings(readings_df(spark, ROWS), readings)
    spark.sql(f"CREATE TABLE {hourly} ({ingest.HOURLY_DDL}) USING parquet PARTITIONED BY (run) LOCATION '{scratch_dir}/h'")
    ingest.hourly_partials(spark.table(readings)).withColumn("run", F.lit("a")).write.insertInto(hourly)
    # Made up for the test: a name with blanks past its limit, times that are missing or no times, no name.
    longest = "x" * schema.MAX_NAME_LENGTH
    sent = [("Fridge", None), ("Cold", "2024-01-31 10:00:00"), ("Cold", "soon"), ("Lamp", "soon"), (None, None), (longest + "  ", None)]
    spark.createDataFrame(
        [(1, ts("2024-02-03 00:00:00"), name, 5, text, None, "a") for name, text in sent], ingest.QUARANTINE_DDL
    ).write.insertInto(quarantine)
    for only in ("appliance_name = 'Fridge'", "true"):
        tables.add_usage_version(continuity.monthly_continuous_usage(spark.table(readings).where(only)), versions, f"{scratch_dir}/v")

    appliances = spark.createDataFrame([("Fridge", 1), (longest, 1), ("Cold", 2), ("Lamp", 2)], APPLIANCES)
    renames = spark.createDataFrame([("Fridge", "Cold", day("2024-02-01"))], "old_name string, new_name string, from_date date")
    asked = spark.createDataFrame([(1,)], "household_id long")
    for _ in range(2):
        erasure.erase_households(
            spark, asked, appliances, renames, readings, usage, None, quarantine, versions, {hourly: "hour_start"}
        )
    assert rows_of(spark.table(quarantine), "appliance_name", "recorded_at_timestamp") == [
        ("Cold", "2024-01-31 10:00:00"), ("Lamp", "soon"), (None, None)
    ]
    assert rows_of(spark.table(hourly), "appliance_name", "run") == [("Cold", "a"), ("Lamp", "a"), ("stray", "a")]
    left = [("Cold", "2024-01"), ("Lamp", "2024-01"), ("stray", "2024-01")]
    assert tables.scan_usage_version(spark, versions, 1).count() == 0
    for version in (2, 3, 4):
        assert rows_of(tables.scan_usage_version(spark, versions, version), "appliance_name", "year_month") == left
    for folder, names in (("q", {"Cold", "Lamp", None}), ("v", {"Cold", "Lamp", "stray"}), ("h", {"Cold", "Lamp", "stray"})):
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/{folder}")
        assert {r["appliance_name"] for r in files.collect()} == names


@pytest.fixture
def derby(spark):
    url, props = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    columns = f"{schema.NAME.upper()} VARCHAR(50)"

    def insert(rows):
        # Derby knows unquoted names in upper case.
        df = readings_df(spark, rows)
        df.toDF(*map(str.upper, df.columns)).write.option("createTableColumnTypes", columns).jdbc(url, "readings", "append", props)

    return url, props, insert
