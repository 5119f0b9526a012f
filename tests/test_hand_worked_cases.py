"""Small made-up cases with results worked out by hand."""

import pytest

from meterflow import schema
from meterflow.operators import continuity, contract, households, profiles, trends
from tests.helpers import readings_df, rows_of, ts


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_time_differences_ignore_clock_changes_of_the_session_zone(spark, zone):
    # New York skips 02:00 to 03:00 on 2024-03-10.
    sent = [(1, ts("2024-03-10 03:30:00"), "a", 5, "2024-03-10 01:50:00")]
    late = contract.late_incoming_readings(spark.createDataFrame(sent, schema.INCOMING))
    assert [r["lateness_seconds"] for r in late.collect()] == [6000]
    r = readings_df(spark, [(1, "a", 1, "2024-03-09 12:00:00"), (2, "a", 1, "2024-03-11 12:00:30"), (3, "b", 1, "2024-03-09 12:00:00")])
    assert rows_of(continuity.off_periods(r), "appliance_name", "gap_minutes") == [("a", 2880)]
    assert rows_of(profiles.silent_appliances(r), "appliance_name", "hours_silent") == [("b", 48)]


def test_readings_without_a_name_continue_each_other_across_hours(spark):
    r = readings_df(spark, [(1, None, 1, "2024-01-01 00:58:00"), (2, None, 1, "2024-01-01 01:03:00"), (3, "a", 1, "2024-01-01 01:01:00")])
    assert rows_of(continuity.monthly_continuous_usage(r)) == rows_of(
        spark.createDataFrame([("a", "2024-01", None), (None, "2024-01", 5)], schema.USAGE)
    )


def test_forecast_is_for_the_month_after_the_newest_of_all(spark):
    usage = spark.createDataFrame(
        [("gone", "2023-11", 100), ("up", "2023-12", 10), ("up", "2024-01", 20), ("up", "2024-02", 30), ("new", "2024-02", None)], schema.USAGE
    )
    got = {r["appliance_name"]: (r["forecast_month"], round(r["forecast_minutes"], 6), r["months_used"]) for r in trends.forecast_monthly_usage(usage).collect()}
    # gone: 100, 0, 0, 0 falls by 30 a month from 70, so it is clipped at 0.
    assert got == {"gone": ("2024-03", 0.0, 4), "up": ("2024-03", 40.0, 3), "new": ("2024-03", 0.0, 1)}


def test_cost_takes_the_lowest_price_of_the_hour(spark):
    r = readings_df(spark, [(k, "a", 1200, f"2024-01-01 {h}") for k, h in enumerate(["21:55:00", "22:00:00", "22:05:00", "23:00:00", "23:05:00", "12:00:00", "12:05:00"])])
    tariffs = spark.createDataFrame([("2024-01", 22, 5, 0.4), ("2024-01", 22, 22, 0.1), ("2024-02", 0, 23, 9.0)], "month string, start_hour int, end_hour int, price_per_kwh double")
    row = trends.estimated_cost_by_month(r, tariffs).first()
    # Two credits at 22 h for 0.1, one at 23 h for 0.4, one at 12 h without a price; 100 Wh each.
    assert (round(row["cost"], 9), row["unpriced_wh"]) == (0.06, 100.0)


def test_rooms_of_a_household(spark):
    r = readings_df(spark, [(k, n, 1, f"2024-01-01 00:0{m}:00") for k, (n, m) in enumerate([("a", 0), ("a", 5), ("b", 0), ("b", 5), ("c", 0), ("d", 0)])])
    register = spark.createDataFrame([("a", 1, None, "hall", None), ("b", 1, None, None, None), ("c", 1, None, None, None), ("d", None, None, "hall", None)], schema.APPLIANCES)
    assert rows_of(households.usage_by_room_month(r, register)) == [(1, "hall", "2024-01", 1, 5), (1, None, "2024-01", 2, 5)]
