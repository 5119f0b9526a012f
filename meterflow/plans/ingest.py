"""Batch jobs over catalog tables: ingest deliveries, rebuild and refresh silver.

Ingest works in *runs*. A run has a key (a stream's micro-batch, or a named
batch load) and takes a set of deliveries. Two tables keep its books, and both
are only ever appended to:

- the ledger notes each accepted delivery twice: before the append, with the
  range of ids it will take, and as done after it. A delivery that is done is
  never appended again, under whatever run key;
- the quarantine holds the distinct rows of rejected deliveries, each with
  its violation.

Ids are planned above every id stored or handed out before. The row with the
greatest of them is appended first, alone and so in one step, and after it the
others. From then on any other writer numbers its rows above the range. The next
run that gets the deliveries of a broken-off run numbers them again, which gives
the same ids, and appends what is not stored yet; if not even the first row was
stored, they are simply new.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import hour_start, in_months, year_month
from meterflow.operators import checks, continuity, contract, hourly, refresh
from meterflow.schema import ID, NAME, TS, WATTS
from meterflow.session import checkpoint_root, pinned
from meterflow.sources import tables

LEDGER_TABLE = "bronze.ingest_ledger"
QUARANTINE_TABLE = "bronze.quarantine"
LEDGER_DDL = "batch_id BIGINT, first_id BIGINT, last_id BIGINT, rows BIGINT, start_id BIGINT, done BOOLEAN, run STRING"
QUARANTINE_DDL = (
    "batch_id BIGINT, received_at TIMESTAMP_NTZ, appliance_name STRING, power_consumption_val INT, "
    "recorded_at_timestamp STRING, violation STRING, run STRING"
)
ALERTS_DDL = (
    "batch_id BIGINT, appliance_name STRING, power_consumption_val SMALLINT, "
    "recorded_at_timestamp TIMESTAMP_NTZ, alert STRING, run STRING"
)
HOURLY_DDL = (
    "appliance_name STRING, hour_start TIMESTAMP_NTZ, readings BIGINT, watts_sum BIGINT, "
    "max_watts SMALLINT, run STRING"
)
CONFLICTS_DDL = "appliance_name STRING, recorded_at_timestamp TIMESTAMP_NTZ, watts ARRAY<SMALLINT>, run STRING"
QUARANTINE_COLUMNS = contract.INCOMING_COLUMNS + ["violation"]


def _create(spark: SparkSession, table: str, ddl: str, path: str | None, partitioned: bool = True) -> None:
    by_run = " PARTITIONED BY (run)" if partitioned else ""
    loc = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{by_run}{loc}")


def ensure_ingest_tables(
    spark: SparkSession,
    ledger: str = LEDGER_TABLE,
    quarantine: str = QUARANTINE_TABLE,
    paths: dict[str, str] | None = None,
) -> None:
    """Create the ledger and quarantine tables if absent."""
    paths = paths or {}
    tables.ensure_namespaces(spark)
    _create(spark, ledger, LEDGER_DDL, paths.get("ledger"), partitioned=False)
    _create(spark, quarantine, QUARANTINE_DDL, paths.get("quarantine"), partitioned=False)


def _overwrite_run(df: DataFrame, table: str) -> None:
    tables.overwrite_partitions(df, table)


LEDGER_COLUMNS = ["batch_id", "first_id", "last_id", "rows", "start_id", "done", "run"]
ROW = [ID, NAME, WATTS, TS]


def start_id(spark: SparkSession, readings_table: str, ledger: str) -> int:
    """The id after which new rows are numbered: the greatest one stored or handed out."""
    handed_out = int(spark.table(ledger).agg(F.max("last_id")).first()[0] or 0)
    # Only ids above the ledger's need looking at, which lets the scan skip older files.
    stored = spark.table(readings_table).where(F.col(ID) > handed_out).agg(F.max(ID)).first()[0]
    return max(handed_out, int(stored or 0))


def _numbered(accepted: DataFrame, start: int) -> tuple[DataFrame, int]:
    rows, n = contract.number_rows(contract.to_bronze_values(accepted), start, pin=pinned)
    return rows.select(ID, "batch_id", NAME, WATTS, TS), n


def _note(entries: DataFrame, done: bool, ledger: str) -> None:
    """Append entries to the ledger in one file, so that all of them or none show up."""
    entries.withColumn("done", F.lit(done)).select(*LEDGER_COLUMNS).repartition(1).write.insertInto(ledger)


def _append_greatest_first(rows: DataFrame, last: int, readings_table: str) -> None:
    tables.append_readings(rows.where(F.col(ID) == last).repartition(1), readings_table)
    tables.append_readings(rows.where(F.col(ID) < last), readings_table)


def _finish_append(numbered: DataFrame, first: int, last: int, readings_table: str) -> None:
    """Append the rows of an id range that are not stored yet."""
    spark = numbered.sparkSession
    spark.catalog.refreshTable(readings_table)
    stored = spark.table(readings_table).where(F.col(ID).between(first, last)).select(ID).checkpoint()
    if stored.isEmpty():
        _append_greatest_first(numbered, last, readings_table)
    else:
        tables.append_readings(numbered.join(stored, ID, "left_anti"), readings_table)


def _resume(accepted: DataFrame, entries: DataFrame, run: str, readings_table: str, ledger: str) -> list[DataFrame]:
    """Finish what earlier attempts left undone; returns the rows of those and of this run's own finished ones."""
    finished = entries.where("done").select("batch_id")
    open_ = entries.where("not done").join(finished, "batch_id", "left_anti")
    wanted = open_.union(entries.where(F.col("done") & (F.col("run") == run)))
    spark, found = entries.sparkSession, []
    for attempt in wanted.select("run", "start_id", "done").distinct().collect():
        own = spark.table(ledger).where(
            (F.col("run") == attempt["run"]) & (F.col("start_id") == attempt["start_id"]) & ~F.col("done")
        )
        size = own.agg(F.sum("rows"), F.max("last_id")).first()
        numbered, n = _numbered(accepted.join(own.select("batch_id"), "batch_id", "left_semi"), attempt["start_id"])
        whole = n == size[0]
        if attempt["done"]:
            found += [numbered] if whole else []
            continue
        last = spark.table(readings_table).where(F.col(ID) == size[1]).select(*ROW)
        if last.join(numbered.select(*ROW), ROW, "left_semi").isEmpty() and (whole or last.isEmpty()):
            continue  # nothing of it was stored: its deliveries are new
        if not whole:
            raise RuntimeError(f"run {attempt['run']!r} broke off; ingest all of its deliveries together to finish it")
        _finish_append(numbered, attempt["start_id"] + 1, size[1], readings_table)
        _note(own.checkpoint(), True, ledger)
        found.append(numbered)
    return found


def _append_deliveries(accepted: DataFrame, near, run: str, readings_table: str, ledger: str) -> DataFrame:
    """Append the rows of deliveries that are not done yet; returns this run's rows with ids and batch ids."""
    spark = accepted.sparkSession
    spark.catalog.refreshTable(ledger)
    entries = (
        spark.table(ledger).where(near).join(accepted.select("batch_id").distinct(), "batch_id", "left_semi")
        .groupBy("batch_id", "run", "start_id").agg(F.max("done").alias("done")).checkpoint()
    )
    resumed = _resume(accepted, entries, run, readings_table, ledger)
    fresh = accepted.join(entries.where("done").select("batch_id"), "batch_id", "left_anti")
    for rows in resumed:
        fresh = fresh.join(rows.select("batch_id").distinct(), "batch_id", "left_anti")
    start = start_id(spark, readings_table, ledger)
    numbered, n = _numbered(fresh, start)
    if n:
        planned = numbered.groupBy("batch_id").agg(
            F.min(ID).alias("first_id"), F.max(ID).alias("last_id"), F.count(F.lit(1)).alias("rows")
        ).withColumns({"start_id": F.lit(start).cast("bigint"), "run": F.lit(run)})
        _note(planned, False, ledger)
        _append_greatest_first(numbered, start + n, readings_table)
        _note(planned, True, ledger)
    for rows in resumed:
        numbered = numbered.unionByName(rows)
    return numbered


def quarantine_new_rows(rejected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rejected rows that are not among the quarantined ones yet (NULL fields compare equal)."""
    same = [rejected[c].eqNullSafe(stored[c]) for c in QUARANTINE_COLUMNS]
    return rejected.join(stored, same, "left_anti").select(*QUARANTINE_COLUMNS)


def ingest_run(
    incoming: DataFrame,
    run: str,
    readings_table: str = tables.READINGS_TABLE,
    ledger: str = LEDGER_TABLE,
    quarantine: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Ingest one run of deliveries; safe to redo with the same ``run`` key.

    Returns the run's rows with their ids and batch ids, pinned in the
    session's checkpoint folder (empty when nothing was accepted). A run key
    used again adds its new deliveries to those it had. Of the ledger and the
    quarantine only the range of batch ids at hand is read.
    """
    spark = incoming.sparkSession
    checkpoint_root(spark)
    # Pinned first: every step must judge the same rows.
    rows = pinned(contract.distinct_deliveries(incoming).drop("_copies"))
    first, last, invalid = rows.agg(F.min("batch_id"), F.max("batch_id"), F.count("violation")).first()
    near = F.col("batch_id").between(first, last) | F.col("batch_id").isNull()
    accepted, rejected = contract.split_judged(rows) if invalid else (rows, None)
    if rejected is not None:
        spark.catalog.refreshTable(quarantine)
        new = quarantine_new_rows(rejected, spark.table(quarantine).where(near))
        new.withColumn("run", F.lit(run)).write.insertInto(quarantine)
    return _append_deliveries(accepted, near, run, readings_table, ledger)


def release_quarantined(
    spark: SparkSession,
    run: str,
    path: str,
    readings_table: str = tables.READINGS_TABLE,
    ledger: str = LEDGER_TABLE,
    quarantine: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Append the valid rows of all quarantined deliveries and keep only the invalid ones in quarantine.

    The ledger notes the released deliveries as done, so a release that broke
    off is finished by the next one, and a further release appends nothing.
    The rest of the quarantine is written to the new folder ``path``, which the
    table is switched to. Returns the appended rows.
    """
    checkpoint_root(spark)
    spark.catalog.refreshTable(quarantine)
    valid = spark.table(quarantine).where("violation is null").select(*QUARANTINE_COLUMNS).distinct().checkpoint()
    released = _append_deliveries(valid, F.lit(True), run, readings_table, ledger).select(*ROW)
    tables.rewrite_table(spark.table(quarantine).where("violation is not null"), quarantine, path)
    return released


def ingest_deliveries(
    incoming: DataFrame,
    run: str,
    readings_table: str = tables.READINGS_TABLE,
    ledger: str = LEDGER_TABLE,
    quarantine: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Validate deliveries and append every fully valid one to bronze readings.

    ``run`` names this load; rerunning it, or loading the same deliveries
    under another key, appends nothing new. Returns the appended rows.
    """
    ensure_ingest_tables(incoming.sparkSession, ledger, quarantine)
    return ingest_run(incoming, run, readings_table, ledger, quarantine).select(ID, NAME, WATTS, TS)


def ingest_round(
    rows: DataFrame, at: datetime, readings_table: str = tables.READINGS_TABLE, ledger: str = LEDGER_TABLE
) -> DataFrame:
    """Append one round of readings that carry only a name and watts, all taken at ``at``.

    Each reading stands alone: invalid ones are left out and repeated ones
    kept. Returns the appended rows. They are appended in one write, so a
    failed round leaves nothing behind; a round given twice is stored twice.
    """
    spark = rows.sparkSession
    tables.ensure_namespaces(spark)
    _create(spark, ledger, LEDGER_DDL, None)
    taken = F.lit(at.isoformat(" ")).cast("timestamp_ntz")
    incoming = rows.select(
        F.lit(0).cast("bigint").alias("batch_id"), taken.alias("received_at"), NAME, WATTS, F.lit(None).cast("string").alias(TS)
    )
    numbered = contract.assign_ids(contract.valid_readings(incoming), start_id(spark, readings_table, ledger)).select(*ROW)
    tables.append_readings(numbered, readings_table)
    return numbered


def quarantined(spark: SparkSession, quarantine: str = QUARANTINE_TABLE) -> DataFrame:
    """Contents of the quarantine table."""
    return spark.table(quarantine).select(*QUARANTINE_COLUMNS)


def rows_above(spark: SparkSession, readings_table: str, after_id: int) -> DataFrame:
    """Stored readings with ids above ``after_id``: what loads since then appended."""
    return tables.scan_readings(spark, readings_table).where(F.col(ID) > F.lit(after_id))


def rebuild_monthly_usage(
    spark: SparkSession,
    readings_table: str = tables.READINGS_TABLE,
    usage_table: str = tables.USAGE_TABLE,
    usage_path: str | None = None,
    hours_table: str | None = None,
) -> DataFrame:
    """Replace the silver usage table with usage rebuilt from all stored readings.

    With ``hours_table`` the hourly summary is rebuilt first and usage is added up from it.
    """
    if hours_table:
        usage = hourly.monthly_usage_from_hours(rebuild_hourly_usage(spark, readings_table, hours_table))
    else:
        usage = continuity.monthly_continuous_usage(tables.scan_readings(spark, readings_table))
    tables.replace_usage(usage, usage_table, usage_path)
    return tables.scan_usage(spark, usage_table)


def rebuild_usage_version(
    spark: SparkSession,
    readings_table: str = tables.READINGS_TABLE,
    versions_table: str = tables.VERSIONS_TABLE,
    path: str | None = None,
) -> int:
    """Rebuild monthly usage as a new version, beside those that reports are reading; returns its number."""
    spark.catalog.refreshTable(readings_table)
    usage = continuity.monthly_continuous_usage(tables.scan_readings(spark, readings_table))
    return tables.add_usage_version(usage, versions_table, path)


def rebuild_hourly_usage(
    spark: SparkSession, readings_table: str = tables.READINGS_TABLE, hours_table: str = tables.HOURS_TABLE
) -> DataFrame:
    """Replace the hourly summary with one of all stored readings."""
    tables.replace_hours(hourly.hourly_usage(tables.scan_readings(spark, readings_table)), hours_table)
    return tables.scan_hours(spark, hours_table)


def refresh_hourly_usage(
    new_rows: DataFrame, readings_table: str = tables.READINGS_TABLE, hours_table: str = tables.HOURS_TABLE
) -> DataFrame:
    """Bring the hourly summary up to date with ``new_rows``, already stored; returns the hours they change.

    Only these hours are recomputed, from the readings of their days. Redoing it changes nothing.
    """
    spark = new_rows.sparkSession
    checkpoint_root(spark)
    hours = hourly.changed_hours(new_rows).checkpoint(eager=True)
    recomputed = hourly.summary_of_hours(tables.scan_readings(spark, readings_table), hours)
    dates = [r[0] for r in hours.select(F.to_date(hourly.HOUR)).distinct().collect()]
    kept = tables.scan_hours(spark, hours_table, dates).join(hours, [NAME, hourly.HOUR], "left_anti")
    merged = kept.select(*hourly.SUMMARY_COLUMNS).unionByName(recomputed)
    tables.write_hours(merged.checkpoint(eager=True), hours_table)
    return hours


def report_latest_month(spark: SparkSession, usage_table: str = tables.USAGE_TABLE) -> DataFrame:
    """Silver rows of the latest month label; the month filter prunes partitions."""
    return continuity.latest_month_usage(tables.scan_usage(spark, usage_table))


def refresh_usage(
    spark: SparkSession,
    new_rows: DataFrame,
    readings_table: str = tables.READINGS_TABLE,
    usage_table: str = tables.USAGE_TABLE,
    hours_table: str | None = None,
) -> DataFrame:
    """Upsert the silver months that ``new_rows`` (already stored) change.

    Affected appliance-months are merged with the untouched rows of their
    months, pinned in the checkpoint folder and written over just those month
    partitions. Redoing it changes nothing. With ``hours_table`` the hourly
    summary is brought up to date and months are added up from it, so a late
    reading costs a scan of its days; without, the whole months are read again.
    """
    if new_rows.isEmpty():
        return tables.scan_usage(spark, usage_table)
    checkpoint_root(spark)
    if hours_table:
        hours = refresh_hourly_usage(new_rows, readings_table, hours_table)
        months = hours.select(NAME, year_month(hourly.HOUR).alias("year_month")).distinct().checkpoint(eager=True)
        labels = [r[0] for r in months.select("year_month").distinct().collect()]
        summary = tables.scan_hours(spark, hours_table).where(in_months(F.col("hour_date").cast("timestamp_ntz"), labels))
        recomputed = hourly.monthly_usage_from_hours(summary).join(months, [NAME, "year_month"], "left_semi")
    else:
        months = refresh.changed_months(new_rows).checkpoint(eager=True)
        recomputed = refresh.usage_of_months(tables.scan_readings(spark, readings_table), months)
    merged = refresh.merge_usage(tables.scan_usage(spark, usage_table), recomputed, months)
    tables.write_usage_months(merged.checkpoint(eager=True), usage_table)
    return tables.scan_usage(spark, usage_table)


def ingest_and_refresh(
    incoming: DataFrame,
    run: str,
    readings_table: str = tables.READINGS_TABLE,
    usage_table: str = tables.USAGE_TABLE,
    ledger: str = LEDGER_TABLE,
    quarantine: str = QUARANTINE_TABLE,
    hours_table: str | None = None,
) -> DataFrame:
    """Ingest deliveries, then upsert only the silver months they change."""
    spark = incoming.sparkSession
    new_rows = ingest_deliveries(incoming, run, readings_table, ledger, quarantine)
    return refresh_usage(spark, new_rows, readings_table, usage_table, hours_table)


def ingest_rebuild_report(
    incoming: DataFrame,
    run: str,
    readings_table: str = tables.READINGS_TABLE,
    usage_table: str = tables.USAGE_TABLE,
    ledger: str = LEDGER_TABLE,
    quarantine: str = QUARANTINE_TABLE,
    usage_path: str | None = None,
) -> DataFrame:
    """One round end to end: ingest deliveries, rebuild silver, report the latest month."""
    spark = incoming.sparkSession
    ingest_deliveries(incoming, run, readings_table, ledger, quarantine)
    rebuild_monthly_usage(spark, readings_table, usage_table, usage_path)
    return report_latest_month(spark, usage_table)


def reading_alerts(rows: DataFrame, ratings: DataFrame, schedules: DataFrame) -> DataFrame:
    """One row per row and failed check: 'out_of_rating' or 'off_hours'."""
    judged = checks.with_schedule(checks.with_rating(rows, ratings), schedules)
    rating = judged.where(~F.col("within_rating")).withColumn("alert", F.lit("out_of_rating"))
    hours = judged.where(~F.col("within_hours")).withColumn("alert", F.lit("off_hours"))
    cols = ["batch_id", NAME, WATTS, TS, "alert"]
    return rating.select(*cols).unionByName(hours.select(*cols))


def conflicting_watts(rows: DataFrame, readings_table: str = tables.READINGS_TABLE) -> DataFrame:
    """The instants of ``rows``, already stored, at which a name has two or more watt values, and all these values.

    Only the times between the first and last of ``rows`` are scanned.
    """
    first, last = rows.agg(F.min(TS), F.max(TS)).first()
    stored = tables.scan_readings(rows.sparkSession, readings_table)
    return (
        stored.where(F.col(TS).between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
        .join(rows.select(NAME, TS).distinct(), [NAME, TS], "left_semi")
        .groupBy(NAME, TS).agg(F.collect_set(WATTS).alias("watts")).where(F.size("watts") > 1)
    )


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Readings, watt sum and greatest watts per appliance and hour of reading time."""
    return rows.groupBy(NAME, hour_start(TS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col(WATTS).cast("bigint")).alias("watts_sum"),
        F.max(WATTS).alias("max_watts"),
    )


def combine_hourly(partials: DataFrame) -> DataFrame:
    """Final hourly load from per-run partial aggregates."""
    return partials.groupBy(NAME, "hour_start").agg(
        F.sum("readings").alias("readings"),
        (F.sum("watts_sum") / F.sum("readings")).cast("double").alias("avg_watts"),
        F.max("max_watts").alias("max_watts"),
    )


def write_deduplicated(readings: DataFrame, path: str) -> DataFrame:
    """Write readings with replayed and resent copies removed; return what was written."""
    from meterflow.operators.quality import deduplicate_readings

    deduplicate_readings(readings).write.mode("errorifexists").parquet(path)
    return readings.sparkSession.read.schema(readings.schema).parquet(path).select(ID, NAME, WATTS, TS)
