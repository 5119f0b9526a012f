"""Readings are traced back over renames by date."""

from meterflow.operators.renames import usage_by_first_name
from tests.helpers import day, readings_df, rows_of

RENAMES = "old_name string, new_name string, from_date date"


def test_names_are_traced_back_by_date(spark):
    r = readings_df(spark, [
        (1, "a", 1, "2024-01-04 23:58:00"), (2, "c", 1, "2024-01-05 00:02:00"),  # a became b, then c
        (3, "c", 1, "2024-01-02 00:00:00"),  # before the change c was another appliance
        (4, "x", 1, "2024-01-09 00:00:00"),  # x and y swapped names on one day
    ])
    renames = spark.createDataFrame([
        ("a", "b", day("2024-01-03")), ("b", "c", day("2024-01-05")), ("x", "y", day("2024-01-06")),
        ("y", "x", day("2024-01-06")), ("z", "a", day("2024-01-20")),
    ], RENAMES)
    assert rows_of(usage_by_first_name(r, renames)) == [("a", "2024-01", 1, 5), ("c", "2024-01", 0, None), ("y", "2024-01", 1, None)]


def test_without_renames_names_stay(spark):
    r = readings_df(spark, [(1, "a", 1, "2024-01-01 00:00:00")])
    assert rows_of(usage_by_first_name(r, spark.createDataFrame([], RENAMES))) == [("a", "2024-01", 0, None)]
