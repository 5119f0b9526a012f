"""Read-only reports over a data folder.

Every job here takes ``(spark, data_dir)``, reads the whole tables it needs
from ``data_dir`` and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import checks, continuity, households, keys, learning, matching, meters, profiles, quality, renames, trends
from meterflow.operators import contract
from meterflow.sources import files

# Appliance shown on the single-appliance dashboard by default.
DASHBOARD_APPLIANCE = "Kitchen Fridge"
# Month range of the range report by default, inclusive.
REPORT_FIRST_MONTH, REPORT_LAST_MONTH = "2024-01", "2024-02"


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuity.monthly_continuous_usage(files.readings(spark, data_dir))


# Continuous usage and its variants.

def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of continuous use per appliance and month, sorted for display."""
    return continuity.order_usage(_usage(spark, data_dir))


def flag_continuous_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = files.readings(spark, data_dir)
    return continuity.flag_continuous(r).select(
        "id", "appliance_name", "power_consumption_val", "recorded_at_timestamp",
        "previous_timestamp", "is_continuous", "year_month",
    )


def latest_usage_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    from meterflow.functions.time import year_month

    r = files.readings(spark, data_dir)
    return r.agg(F.max(year_month("recorded_at_timestamp")).alias("latest_month"))


def latest_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuity.latest_month_usage(_usage(spark, data_dir))


def daily_continuous_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuity.daily_continuous_usage(files.readings(spark, data_dir))


def usage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuity.usage_runs(files.readings(spark, data_dir))


def usage_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appliance: usage totals against 5 minutes per reading beyond each run's first."""
    from pyspark.sql import functions as F

    r = files.readings(spark, data_dir)
    runs = continuity.usage_runs(r).groupBy("appliance_name").agg(
        F.sum("readings").alias("readings"), F.count(F.lit(1)).alias("runs")
    )
    usage = continuity.monthly_continuous_usage(r).groupBy("appliance_name").agg(
        F.sum(F.coalesce("continuous_usage", F.lit(0))).cast("bigint").alias("usage_minutes")
    )
    return runs.join(usage, "appliance_name").withColumn(
        "consistent",
        F.col("usage_minutes") == (F.col("readings") - F.col("runs")) * continuity.CREDIT_MINUTES,
    )


def gap_classes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuity.gap_classes_by_month(files.readings(spark, data_dir))


def estimated_energy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuity.estimated_energy_by_month(files.readings(spark, data_dir))


def cross_month_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuity.cross_month_credits(files.readings(spark, data_dir))


def off_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuity.off_periods(files.readings(spark, data_dir))


def month_over_month_usage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.month_over_month_usage_change(_usage(spark, data_dir))


def top_appliances_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_appliances_by_usage(_usage(spark, data_dir))


def usage_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.usage_anomaly_days(files.readings(spark, data_dir))


def forecast_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.forecast_monthly_usage(_usage(spark, data_dir))


def usage_for_appliance(spark: SparkSession, data_dir: str, name: str = DASHBOARD_APPLIANCE) -> DataFrame:
    return trends.monthly_usage_for(_usage(spark, data_dir), name)


def usage_for_months(
    spark: SparkSession, data_dir: str, first: str = REPORT_FIRST_MONTH, last: str = REPORT_LAST_MONTH
) -> DataFrame:
    return trends.monthly_usage_between(files.readings(spark, data_dir), first, last)


# Checks against ratings and schedules.

def check_rated_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_rated_power(files.readings(spark, data_dir), files.ratings(spark, data_dir))


def check_operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_operating_hours(files.readings(spark, data_dir), files.schedules(spark, data_dir))


def rating_violations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.rating_violations_by_month(files.readings(spark, data_dir), files.ratings(spark, data_dir))


def watts_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.watts_quality_by_month(files.readings(spark, data_dir), files.ratings(spark, data_dir))


def off_hours_readings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.off_hours_readings_by_month(files.readings(spark, data_dir), files.schedules(spark, data_dir))


def monthly_usage_with_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.monthly_usage_with_checks(
        files.readings(spark, data_dir), files.ratings(spark, data_dir), files.schedules(spark, data_dir)
    )


def usage_outside_hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.usage_outside_hours_by_month(files.readings(spark, data_dir), files.schedules(spark, data_dir))


def schedule_utilisation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.schedule_utilisation_daily(files.readings(spark, data_dir), files.schedules(spark, data_dir))


# Data quality.

def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_readings(files.readings(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_readings(files.readings(spark, data_dir))


def find_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_key_violations(files.readings(spark, data_dir))


def key_violations_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same as find_key_violations, shuffling only the keys of files whose ranges overlap."""
    return keys.key_violations_by_file(files.readings(spark, data_dir))


def audit_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_stored_readings(files.readings(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.name_variant_groups(files.readings(spark, data_dir))


def usage_by_folded_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.usage_by_folded_name(files.readings(spark, data_dir))


def monthly_usage_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.monthly_usage_without_copies(files.readings(spark, data_dir))


def appliances_missing_reference_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.appliances_missing_reference_data(
        files.readings(spark, data_dir), files.ratings(spark, data_dir),
        files.schedules(spark, data_dir), files.appliances(spark, data_dir),
    )


def check_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_reference_tables(files.ratings(spark, data_dir), files.schedules(spark, data_dir))


# Profiles.

def appliance_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.appliance_activity_summary(files.readings(spark, data_dir))


def average_power_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.average_power_by_month(files.readings(spark, data_dir))


def latest_reading_per_appliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.latest_reading_per_appliance(files.readings(spark, data_dir))


def silent_appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.silent_appliances(files.readings(spark, data_dir))


def infer_operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.infer_operating_hours(files.readings(spark, data_dir))


def infer_rated_watts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.infer_rated_watts(files.readings(spark, data_dir))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rating_drift(files.readings(spark, data_dir), files.ratings(spark, data_dir))


def approx_watts_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_watts_quantiles(files.readings(spark, data_dir))


def approx_active_appliances_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_active_appliances_per_month(files.readings(spark, data_dir))


def approx_heavy_appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_heavy_appliances(files.readings(spark, data_dir))


# Households and kinds.

def usage_by_room_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.usage_by_room_month(files.readings(spark, data_dir), files.appliances(spark, data_dir))


def estimated_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.estimated_cost_by_month(
        files.readings(spark, data_dir), files.read_table(spark, data_dir, "tariffs")
    )


def cost_at_cheapest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cost_at_cheapest_hours(
        files.readings(spark, data_dir), files.schedules(spark, data_dir), files.read_table(spark, data_dir, "tariffs")
    )


def usage_by_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return renames.usage_by_first_name(files.readings(spark, data_dir), files.read_table(spark, data_dir, "renames"))


def household_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_monthly_statement(
        files.readings(spark, data_dir), files.appliances(spark, data_dir), files.read_table(spark, data_dir, "tariffs")
    )


def household_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_monthly_usage(files.readings(spark, data_dir), files.appliances(spark, data_dir))


def household_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_usage_shares(files.readings(spark, data_dir), files.appliances(spark, data_dir))


def household_daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_daily_peak_load(files.readings(spark, data_dir), files.appliances(spark, data_dir))


def usage_by_kind_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.usage_by_kind_month(files.readings(spark, data_dir), files.appliances(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.hourly_load_profile(files.readings(spark, data_dir), files.appliances(spark, data_dir))


def concurrent_appliance_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.concurrent_appliance_use(files.readings(spark, data_dir), files.appliances(spark, data_dir))


# Meters.

def meter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every meter that has a rating, is registered or was retired."""
    names = files.ratings(spark, data_dir).select("appliance_name").union(files.appliances(spark, data_dir).select("appliance_name"))
    return meters.meter_status(
        names, files.read_table(spark, data_dir, "retirements"), files.readings(spark, data_dir), files.read_table(spark, data_dir, "renames")
    )


def reconcile_counter_readouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return meters.reconcile_counter_readouts(
        files.read_table(spark, data_dir, "readouts"), files.readings(spark, data_dir),
        files.appliances(spark, data_dir), files.read_table(spark, data_dir, "renames"),
    )


def trace_faulty_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return meters.trace_faulty_deliveries(files.read_table(spark, data_dir, "deliveries"), files.incoming(spark, data_dir))


def match_typed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_typed_names(files.read_table(spark, data_dir, "readouts"), files.appliances(spark, data_dir))


# Learned models.

def predict_appliance_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.predict_appliance_kind(files.readings(spark, data_dir), files.appliances(spark, data_dir))


def cluster_daily_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.cluster_daily_load_shapes(files.readings(spark, data_dir), files.appliances(spark, data_dir))


def detect_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.detect_reading_anomalies(
        files.readings(spark, data_dir), files.ratings(spark, data_dir), files.schedules(spark, data_dir)
    )


# Delivered rows before ingest.

def check_reading_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_contract(files.incoming(spark, data_dir))


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.stamp_ingest_time(files.incoming(spark, data_dir))


def batch_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.batch_ingest_audit(files.incoming(spark, data_dir))


def late_incoming_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.late_incoming_readings(files.incoming(spark, data_dir))


def assign_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.assign_reading_ids(files.incoming(spark, data_dir), files.readings(spark, data_dir))
