"""Alerts for appliances that fall silent, raised while deliveries stream in.

An appliance's signs of life, at most ``silence`` apart, form a session. The
stream keeps one open session per appliance. When the newest delivery is more
than ``silence`` past a session's last sign, the session is closed and becomes
one alert; the next sign begins a new one. Spark's checkpoint holds the open
sessions, and the alert files are listed in the sink's own log, so a restart
neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.time import as_instant, as_wall_clock, reading_date
from meterflow.schema import NAME, TS

SIGNS = f"{NAME} STRING, received_at TIMESTAMP_NTZ"
SILENCE = "24 hours"
# Joins the sessions of one task before they are shuffled, so a busy name costs little.
LOCAL_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
# A stream keeps its state in as many partitions as the session shuffles into at its first start.
STATE_PARTITIONS = "spark.sql.shuffle.partitions"


def regular_appliances(readings: DataFrame, days: int = 28, least: int = 14) -> DataFrame:
    """Appliances with readings on at least ``least`` of the last ``days`` dates, and their latest reading time."""
    date = reading_date(TS)
    latest = readings.select(F.max(date)).scalar()
    seen = F.countDistinct(F.when(date > F.date_sub(latest, days), date))
    return readings.groupBy(NAME).agg(seen.alias("_dates"), F.max(TS).alias("received_at")).where(
        F.col("_dates") >= least
    ).select(NAME, "received_at")


def start_silence_alerts(
    deliveries: DataFrame,
    watched: str,
    alerts: str,
    checkpoint: str,
    silence: str = SILENCE,
    lateness: str = "0 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch a delivery stream for appliances that send nothing for longer than ``silence``.

    ``watched`` is a folder with the appliances to watch and their last known
    signs, as :func:`regular_appliances` gives them; write it once, before the
    first start. Every delivered row is a sign of its appliance, whether or not
    the ingest accepts it. Alerts (appliance_name, silent_since) go to the
    folder ``alerts``. ``lateness`` allows for deliveries that arrive out of
    order: signs older than that are ignored, and alerts wait as long.
    """
    spark = deliveries.sparkSession
    known = spark.read.schema(SIGNS).parquet(watched).select(F.col(NAME).alias("_name"))
    first = spark.readStream.schema(SIGNS).parquet(watched)
    # All rows move the clock, also those of other appliances or without a name.
    signs = first.union(deliveries.select(NAME, "received_at")).select(
        F.coalesce(NAME, F.lit("")).alias(NAME), as_instant("received_at").alias("sign")
    ).withWatermark("sign", lateness)
    sessions = (
        signs.join(known, F.col(NAME) == F.coalesce("_name", F.lit("")))
        .groupBy(NAME, F.session_window("sign", silence)).agg(F.max("sign").alias("last"))
        .select(NAME, as_wall_clock("last").alias("silent_since"))
    )
    # Each micro-batch opens and stores the state of every partition, however little
    # it holds: one session per appliance needs no more of them than a few per core.
    partitions = min(int(spark.conf.get(STATE_PARTITIONS)), 4 * spark.sparkContext.defaultParallelism)
    settings = {LOCAL_MERGE: "true", STATE_PARTITIONS: str(partitions)}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        writer = sessions.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "5 minutes"})).start(alerts)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def silence_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Alerts raised so far."""
    return spark.read.schema(f"{NAME} STRING, silent_since TIMESTAMP_NTZ").parquet(alerts)
