"""Declared schemas of the tables the pipeline reads and writes."""

from pyspark.sql import types as T

# Column names of the bronze readings table.
ID = "id"
NAME = "appliance_name"
WATTS = "power_consumption_val"
TS = "recorded_at_timestamp"

# Longest appliance name the bronze table accepts, in characters.
MAX_NAME_LENGTH = 50

READINGS = T.StructType(
    [
        T.StructField(ID, T.LongType()),
        T.StructField(NAME, T.StringType()),
        T.StructField(WATTS, T.ShortType()),
        T.StructField(TS, T.TimestampNTZType()),
    ]
)

INCOMING = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField(NAME, T.StringType()),
        T.StructField(WATTS, T.IntegerType()),
        T.StructField(TS, T.StringType()),
    ]
)

USAGE = T.StructType(
    [
        T.StructField(NAME, T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("continuous_usage", T.LongType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField(NAME, T.StringType()),
        T.StructField("rated_watts", T.IntegerType()),
    ]
)

SCHEDULES = T.StructType(
    [
        T.StructField(NAME, T.StringType()),
        T.StructField("schedule_date", T.DateType()),
        T.StructField("start_hour", T.IntegerType()),
        T.StructField("end_hour", T.IntegerType()),
    ]
)

APPLIANCES = T.StructType(
    [
        T.StructField(NAME, T.StringType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("room", T.StringType()),
        T.StructField("installed_on", T.DateType()),
    ]
)

# DDL of the bronze readings table, as the catalog declares it.
READINGS_DDL = (
    "id BIGINT, appliance_name STRING, power_consumption_val SMALLINT, "
    "recorded_at_timestamp TIMESTAMP_NTZ"
)

USAGE_DDL = "appliance_name STRING, year_month STRING, continuous_usage BIGINT"

HOURS_DDL = (
    "appliance_name STRING, hour_start TIMESTAMP_NTZ, readings BIGINT, first_reading TIMESTAMP_NTZ, "
    "last_reading TIMESTAMP_NTZ, continuous_readings BIGINT, hour_date DATE"
)

STATEMENT_DDL = (
    "household_id BIGINT, usage_minutes BIGINT, energy_wh DOUBLE, cost DOUBLE, top_appliance STRING, year_month STRING"
)
