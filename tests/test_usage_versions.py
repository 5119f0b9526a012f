"""Versions of usage: complete ones stay readable, a failed write is never seen."""

import pytest
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.sources import tables
from tests.helpers import rows_of


def test_versions_appear_only_when_complete(spark, scratch_dir):
    table = f"silver.versions_{scratch_dir.rpartition('-')[2].lower()}"
    first = spark.createDataFrame([("a", "2024-01", 5), ("a", "2024-02", None)], schema.USAGE)
    second = spark.createDataFrame([("a", "2024-01", 10)], schema.USAGE)
    assert tables.add_usage_version(first, table, f"{scratch_dir}/v") == 1
    reader = tables.scan_usage_version(spark, table)
    assert tables.add_usage_version(second, table) == 2
    fails = F.when(F.col("year_month") == "2024-02", F.raise_error(F.lit("made to fail")).cast("string")).otherwise(F.col("year_month"))
    with pytest.raises(Exception, match="made to fail"):
        tables.add_usage_version(first.repartition(2, "year_month").withColumn("year_month", fails), table)
    assert rows_of(reader) == rows_of(first)
    assert rows_of(tables.scan_usage_version(spark, table)) == rows_of(second)
    assert spark.table(table).count() == 3 and tables.latest_usage_version(spark, table) == 2
    assert tables.add_usage_version(first.limit(0), table) == 3
    assert tables.scan_usage_version(spark, table).count() == 0 and tables.scan_usage_version(spark, table, 1).count() == 2
