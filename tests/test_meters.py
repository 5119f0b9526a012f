"""Counter readouts beside readings, estimates for the fleet, and small cases of the checks."""

import pytest

from meterflow.operators import checks, continuity, fleet_stats, meters, profiles
from meterflow.plans import outputs
from meterflow.sources import files
from tests.helpers import day, readings_df, rows_of, ts


def test_readouts_meet_the_readings_between_them(spark):
    # 60 W for five minutes are 0.005 kWh; the second name is what the lamp was renamed to.
    rows = [(1, "Lamp", 60, "2024-01-01 23:55:00"), (2, "Lamp", 60, "2024-01-02 00:00:00"), (3, "Lamp", 120, "2024-01-05 23:59:00"),
            (4, "Lamp 2", 120, "2024-01-06 00:04:00"), (5, "Lamp 2", 60, "2024-01-06 00:04:00"), (6, "Lamp 2", 60, "2024-01-09 00:00:00")]
    readouts = [(1, "Lamp", "2024-01-01", 10.0), (2, "Lmap", "2024-01-05", 10.01), (3, "lamp", "2024-01-05", 9.0), (4, "Lamp", "2024-01-08", 10.0),
                (5, "Lamp", "2024-01-07", None), (6, "Lxxx", "2024-01-06", 99.0), (7, "Stove", "2024-01-06", 1.0), (8, "Lamp", "2024-01-20", 10.01)]
    frame = spark.createDataFrame([(i, n, day(d), k) for i, n, d, k in readouts], "readout_id long, appliance_name string, read_on date, counter_kwh double")
    appliances = spark.createDataFrame([("Lamp",), ("Stove",)], "appliance_name string")
    renames = spark.createDataFrame([("Lamp", "Lamp 2", day("2024-01-06"))], "old_name string, new_name string, from_date date")
    got = rows_of(meters.reconcile_counter_readouts(frame, readings_df(spark, rows), appliances, renames))
    flat = [("Lamp", day("2024-01-01"), day("2024-01-05"), 0.01, 0.005, 0.5), ("Lamp", day("2024-01-05"), day("2024-01-08"), -0.01, 0.015, None),
            ("Lamp", day("2024-01-08"), day("2024-01-20"), 0.01, 0.0, 0.0)]
    assert [r[:3] for r in got] == [r[:3] for r in flat]
    for g, w in zip(got, flat):
        assert [x and pytest.approx(x) for x in w[3:]] == list(g[3:])


def test_misspelt_readouts_are_matched_without_broadcasting_forms(spark):
    readouts = spark.sql("SELECT 1L readout_id, 'Lmap' appliance_name, DATE'2024-01-05' read_on, 1D counter_kwh")
    appliances = spark.sql("SELECT 'Lamp' appliance_name")
    renames = spark.createDataFrame([], "old_name string, new_name string, from_date date")
    spans = meters.reconcile_counter_readouts(readouts, readings_df(spark, []), appliances, renames)
    joins = [line for line in spans._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "_form" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_estimates_lie_close(spark, data_root, folder):
    rows = files.readings(spark, f"{data_root}/{folder}").collect()
    for got in outputs.yearly_fleet_stats(spark, f"{data_root}/{folder}").collect():
        own = [r for r in rows if r["recorded_at_timestamp"].year == got["year"]]
        names, watts = {r["appliance_name"] for r in own}, sorted(r["power_consumption_val"] for r in own)
        assert got["readings"] == len(own) and abs(got["active_appliances"] - len(names)) <= 0.05 * len(names)
        for q, value in ((0.5, got["p50_watts"]), (0.95, got["p95_watts"])):
            first, last = watts.index(value), len(watts) - watts[::-1].index(value)
            assert first - 0.01 * len(own) <= q * len(own) <= last + 0.01 * len(own)


def test_yearly_figures_merge_months_without_readings(spark):
    readings = readings_df(spark, [(k, f"n{k % 3}", k, f"2023-{k % 12 + 1:02}-01 00:00:00") for k in range(24)])
    year = fleet_stats.yearly_fleet_stats(fleet_stats.monthly_summaries(readings)).first()
    assert (year["year"], year["readings"], round(year["active_appliances"]), year["p50_watts"]) == (2023, 24, 3, 11)


def test_repeated_ratings_keep_one_row_per_reading(spark):
    readings = readings_df(spark, [(1, "a", 100, "2024-01-01 00:00:00"), (2, "a", 200, "2024-01-01 00:05:00")])
    ratings = spark.createDataFrame([("a", 100), ("a", 100), ("a", 150)], "appliance_name string, rated_watts int")
    assert [r[-2:] for r in rows_of(checks.check_rated_power(readings, ratings))] == [(100, True), (100, False)]


def test_runs_of_readings_without_a_name_cross_hours(spark):
    readings = readings_df(spark, [(k, None, 1, f"2024-01-01 0{(50 + 5 * k) // 60}:{(50 + 5 * k) % 60:02}:00") for k in range(6)])
    assert rows_of(continuity.usage_runs(readings)) == [(None, ts("2024-01-01 00:50:00"), ts("2024-01-01 01:15:00"), 6, 25)]
    assert profiles.infer_rated_watts(readings).count() == 1
