"""Repeated keys found by file ranges equal those found by counting every key."""

import random

import pytest

from meterflow.operators import keys, quality
from meterflow.plans import reports
from tests.helpers import readings_df, rows_of


@pytest.mark.parametrize("overlap", [0, 3])
def test_equals_counting_every_key(spark, scratch_dir, overlap):
    rng = random.Random(overlap)
    for part in range(6):
        ids = [rng.randrange(part * 100 - overlap, part * 100 + 90) for _ in range(50)] + [None] * (part % 2)
        rows = [(i, "a", 1, "2024-01-01 00:00:00") for i in ids]
        readings_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/r")
    readings_df(spark, [(None, "a", 1, "2024-01-01 00:00:00")]).write.mode("append").parquet(f"{scratch_dir}/r")
    readings = spark.read.parquet(f"{scratch_dir}/r")
    got = rows_of(keys.key_violations_by_file(readings))
    assert got == rows_of(quality.find_key_violations(readings)) and len(got) > 20
    assert keys.key_violations_by_file(readings.where("id < -99")).count() == 0


def test_only_pieces_that_meet_are_compared(spark):
    ranges = [(1, 0, 9), (2, 10, 20), (3, 20, 30), (4, 31, 99), (5, 40, 41), (6, 100, 100), (7, 101, 102), (8, 50, 60)]
    frame = spark.createDataFrame(ranges, "piece long, low long, high long")
    assert {r[0] for r in keys.overlapping_pieces(frame).collect()} == {2, 3, 4, 5, 8}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_counting_every_key(spark, data_root, folder):
    args = (spark, f"{data_root}/{folder}")
    assert rows_of(reports.key_violations_by_file(*args)) == rows_of(reports.find_key_violations(*args))
