"""The readings contract: validation, stamping, ids and key checks."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.operators import contract, quality
from tests.helpers import readings_df, ts

RECEIVED = datetime(2024, 3, 1, 0, 0, 5)
VALID = ("fridge", 300, "2024-03-01 00:00:00")


def _incoming(spark, rows):
    return spark.createDataFrame(
        [(b, RECEIVED, n, w, t) for b, (n, w, t) in enumerate(rows)], schema.INCOMING
    )


def _violations(spark, rows):
    out = contract.check_contract(_incoming(spark, rows)).orderBy("batch_id").collect()
    return [r["violation"] for r in out]


CASES = [
    (("", 300, VALID[2]), None),
    (("x" * 50, 300, VALID[2]), None),
    (("é" * 50, 300, VALID[2]), None),
    (("y" * 50 + "   ", 300, VALID[2]), None),
    ((None, 300, VALID[2]), "name_null"),
    (("z" * 51, 300, VALID[2]), "name_too_long"),
    (("fridge", -32768, VALID[2]), None),
    (("fridge", 0, VALID[2]), None),
    (("fridge", 32767, VALID[2]), None),
    (("fridge", None, VALID[2]), "watts_null"),
    (("fridge", -32769, VALID[2]), "watts_out_of_range"),
    (("fridge", 32768, VALID[2]), "watts_out_of_range"),
    (("fridge", 300, "2024-02-29 00:00:00"), None),
    (("fridge", 300, "2024-02-29T00:00:00.123456"), None),
    (("fridge", 300, None), None),
    (("fridge", 300, "2023-02-29 00:00:00"), "time_invalid"),
    (("fridge", 300, "2024-02-30 10:00:00"), "time_invalid"),
    (("fridge", 300, "2024-03-01 24:10:00"), "time_invalid"),
    (("fridge", 300, ""), "time_invalid"),
    (("fridge", 300, "03/01/2024 10:00:00"), "time_invalid"),
    (("fridge", 300, "unknown"), "time_invalid"),
    (("fridge", 300, "2024-03-01"), "time_invalid"),
    ((None, None, "garbage"), "name_null"),
]


def test_contract_cases(spark):
    got = _violations(spark, [row for row, _ in CASES])
    assert got == [want for _, want in CASES]


def test_stamp_ingest_time(spark):
    rows = [("a", 1, None), ("a", 1, "2024-02-28T23:59:59.5"), ("a", 1, "nope")]
    out = contract.stamp_ingest_time(_incoming(spark, rows)).orderBy("batch_id").collect()
    assert [r["recorded_at"] for r in out] == [RECEIVED, ts("2024-02-28 23:59:59.500000"), None]


def test_bronze_values_cut_blank_excess(spark):
    rows = [("y" * 50 + "  ", 7, VALID[2]), ("  pad  ", 7, VALID[2])]
    out = contract.to_bronze_values(_incoming(spark, rows)).orderBy("batch_id").collect()
    assert [r["appliance_name"] for r in out] == ["y" * 50, "  pad  "]
    assert out[0]["power_consumption_val"] == 7


@pytest.mark.parametrize("partitions", [1, 2, 3, 8])
def test_assign_ids_dense_and_repeatable(spark, partitions):
    rows = spark.createDataFrame(
        [(1, "b", 1, ts("2024-01-01 00:00:00")), (2, "a", 1, ts("2024-01-01 00:00:00")),
         (3, "a", 1, ts("2023-12-31 23:00:00"))],
        "batch_id bigint, appliance_name string, power_consumption_val smallint, recorded_at_timestamp timestamp_ntz",
    ).repartition(partitions)
    out = contract.assign_ids(rows, 17, partitions=partitions).collect()
    got = sorted((r["id"], r["batch_id"]) for r in out)
    assert got == [(18, 3), (19, 2), (20, 1)]


def test_assign_ids_many_rows(spark):
    rows = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("batch_id"),
        F.concat(F.lit("n"), (F.col("id") % 13).cast("string")).alias("appliance_name"),
        (F.col("id") % 5).cast("smallint").alias("power_consumption_val"),
        F.make_timestamp_ntz(F.lit(2024), F.lit(1), F.lit(1), F.lit(0), (F.col("id") % 60).cast("int"), F.lit(0)).alias("recorded_at_timestamp"),
    )
    out = contract.assign_ids(rows, 100, partitions=6).select("id").collect()
    assert sorted(r["id"] for r in out) == list(range(101, 5101))


def test_key_violations(spark):
    df = readings_df(spark, [(1, "a", 1, "2024-01-01 00:00:00"), (2, "a", 1, "2024-01-01 00:05:00"),
                             (2, "a", 1, "2024-01-01 00:05:00"), (None, "a", 1, "2024-01-01 00:10:00")])
    got = {r["id"]: r["row_count"] for r in quality.find_key_violations(df).collect()}
    assert got == {2: 2, None: 1}


def test_batches_rejected_whole_and_replays_count_once(spark):
    good, bad = ("a", 1, "2024-03-01 00:00:00"), ("b", 40000, "2024-03-01 00:00:00")
    df = spark.createDataFrame(
        [(1, RECEIVED, *good), (1, RECEIVED, *good), (2, RECEIVED, *good), (2, RECEIVED, *bad)], schema.INCOMING
    )
    audit = {r["batch_id"]: r for r in contract.batch_ingest_audit(df).collect()}
    assert (audit[1]["rows"], audit[1]["distinct_rows"], audit[1]["invalid_rows"], audit[1]["accepted"]) == (2, 1, 0, True)
    assert (audit[2]["rows"], audit[2]["distinct_rows"], audit[2]["invalid_rows"], audit[2]["accepted"]) == (2, 2, 1, False)
    accepted = contract.accepted_readings(df).collect()
    assert [(r["batch_id"], r["appliance_name"]) for r in accepted] == [(1, "a")]
    held = sorted((r["appliance_name"], r["violation"]) for r in contract.quarantine_rows(df).collect())
    assert held == [("a", None), ("b", "watts_out_of_range")]


def test_few_rows_are_numbered_in_few_partitions(spark):
    rows = _incoming(spark, [VALID] * 5)
    numbered, n = contract.number_rows(contract.to_bronze_values(rows), 3)
    assert n == 5 and sorted(r["id"] for r in numbered.collect()) == [4, 5, 6, 7, 8]
    assert numbered.rdd.getNumPartitions() == 1
