"""Catalog tables of the pipeline: bronze readings and silver usage.

Tables are plain Parquet tables in the session catalog. Bronze readings are
only ever appended to; silver usage is partitioned by ``year_month`` so that
the latest-month report prunes to one partition and a refresh rewrites only
the months it changes.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.functions.time import year_month

BRONZE, SILVER = "bronze", "silver"
READINGS_TABLE = f"{BRONZE}.readings"
USAGE_TABLE = f"{SILVER}.monthly_usage"
HOURS_TABLE = f"{SILVER}.hourly_usage"
VERSIONS_TABLE = f"{SILVER}.monthly_usage_versions"
READING_COLUMNS = [f.name for f in schema.READINGS.fields]
USAGE_COLUMNS = [f.name for f in schema.USAGE.fields]
# Size of the files that compaction aims at.
COMPACT_FILE_BYTES = 64 << 20


@contextmanager
def partition_overwrite(spark: SparkSession, mode: str):
    """Run a write with ``spark.sql.sources.partitionOverwriteMode`` set to ``mode``.

    ``insertInto(overwrite=True)`` takes the mode from the session, not from
    a writer option, so it is set for the write and restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for."""
    with partition_overwrite(df.sparkSession, "dynamic"):
        df.write.insertInto(table, overwrite=True)


def _location(path: str | None) -> str:
    return f" LOCATION '{path}'" if path else ""


def ensure_namespaces(spark: SparkSession, *names: str) -> None:
    for name in names or (BRONZE, SILVER):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}")


def ensure_readings_table(spark: SparkSession, table: str = READINGS_TABLE, path: str | None = None) -> str:
    """Create the bronze readings table if absent; an existing one is kept as is.

    Also creates the bronze and silver namespaces. Safe to run any number
    of times. ``path`` places the table's files; rows already there are kept.
    """
    ensure_namespaces(spark, table.split(".")[0], SILVER)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema.READINGS_DDL}) USING parquet{_location(path)}")
    return table


def ensure_usage_table(spark: SparkSession, table: str = USAGE_TABLE, path: str | None = None) -> str:
    """Create the silver usage table, partitioned by month, if absent."""
    ensure_namespaces(spark, BRONZE, table.split(".")[0])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.USAGE_DDL}) USING parquet "
        f"PARTITIONED BY (year_month){_location(path)}"
    )
    return table


def scan(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """A table's rows; only ``columns`` are read when given."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def scan_readings(spark: SparkSession, table: str = READINGS_TABLE) -> DataFrame:
    return scan(spark, table, READING_COLUMNS)


def scan_usage(spark: SparkSession, table: str = USAGE_TABLE) -> DataFrame:
    return scan(spark, table, USAGE_COLUMNS)


def append_readings(df: DataFrame, table: str = READINGS_TABLE) -> None:
    """Append bronze-typed rows; the write becomes visible only when it commits."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.READINGS.fields])
    typed.write.insertInto(table)


def replace_usage(usage: DataFrame, table: str = USAGE_TABLE, path: str | None = None) -> None:
    """Replace the silver usage table in full with ``usage``.

    The table is created if absent, then every partition is overwritten in
    one write (static overwrite), so rerunning gives the same table. A
    failed write can leave the table partly rewritten; silver is rebuilt
    from bronze, so a rerun repairs it.
    """
    spark = usage.sparkSession
    ensure_usage_table(spark, table, path)
    with partition_overwrite(spark, "static"):
        _typed_usage(usage).write.insertInto(table, overwrite=True)


def _typed_usage(usage: DataFrame) -> DataFrame:
    # Partition column last, as the table stores it. Rows of a month are
    # gathered into few files; adaptive execution splits a large month over
    # several tasks.
    return usage.select(
        F.col(schema.NAME).cast("string"),
        F.col("continuous_usage").cast("bigint"),
        F.col("year_month").cast("string"),
    ).hint("rebalance", "year_month")


def write_usage_months(usage: DataFrame, table: str = USAGE_TABLE) -> None:
    """Overwrite the month partitions present in ``usage``; other months stay.

    Uses dynamic partition overwrite, set for this write only.
    """
    overwrite_partitions(_typed_usage(usage), table)


def ensure_hours_table(spark: SparkSession, table: str = HOURS_TABLE, path: str | None = None) -> str:
    """Create the hourly usage summary, partitioned by date, if absent."""
    ensure_namespaces(spark, BRONZE, table.split(".")[0])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.HOURS_DDL}) USING parquet PARTITIONED BY (hour_date){_location(path)}"
    )
    return table


def scan_hours(spark: SparkSession, table: str = HOURS_TABLE, dates: list | None = None) -> DataFrame:
    """The hourly summary, of some dates only when given."""
    hours = spark.table(table)
    return hours if dates is None else hours.where(F.col("hour_date").isin(dates))


def _dated_hours(hours: DataFrame) -> DataFrame:
    dated = hours.withColumn("hour_date", F.to_date("hour_start"))
    return dated.select(*[c.split()[0] for c in schema.HOURS_DDL.split(", ")]).hint("rebalance", "hour_date")


def replace_hours(hours: DataFrame, table: str = HOURS_TABLE) -> None:
    """Replace the hourly summary in full."""
    ensure_hours_table(hours.sparkSession, table)
    with partition_overwrite(hours.sparkSession, "static"):
        _dated_hours(hours).write.insertInto(table, overwrite=True)


def write_hours(hours: DataFrame, table: str = HOURS_TABLE) -> None:
    """Overwrite the summary of the dates present in ``hours``; other dates stay."""
    overwrite_partitions(_dated_hours(hours), table)


def table_location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]


def stored_bytes(spark: SparkSession, table: str) -> int:
    """Size of the files in a table's folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_location(spark, table))
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def add_usage_version(usage: DataFrame, table: str = VERSIONS_TABLE, path: str | None = None) -> int:
    """Store ``usage`` as a new version beside the earlier ones and return its number, counted from 1.

    A version is a partition that the catalog learns of only when its files are
    complete. Readers meanwhile see the versions before it, and what a failed
    write leaves behind is never seen. If two writers finish at once, the
    second one fails and can try again.
    """
    spark = usage.sparkSession
    ensure_namespaces(spark, table.split(".")[0])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.USAGE_DDL}, version INT) USING parquet PARTITIONED BY (version){_location(path)}"
    )
    folder = f"{table_location(spark, table)}/{uuid.uuid4().hex}"
    # Files of few months each let a report of one month skip the others.
    usage.select(*USAGE_COLUMNS).hint("rebalance", "year_month").write.parquet(folder)
    version = (latest_usage_version(spark, table) or 0) + 1
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (version = {version}) LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return version


def latest_usage_version(spark: SparkSession, table: str = VERSIONS_TABLE) -> int | None:
    """The newest complete version, from the catalog alone."""
    return max((int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()), default=None)


def scan_usage_version(spark: SparkSession, table: str = VERSIONS_TABLE, version: int | None = None) -> DataFrame:
    """Usage as of one version, by default the newest."""
    return scan(spark, table).where(F.col("version") == F.lit(version or latest_usage_version(spark, table))).select(*USAGE_COLUMNS)


def drop_from_usage_versions(figures: DataFrame, table: str = VERSIONS_TABLE) -> None:
    """Remove the figures of the given (appliance_name, year_month) from every stored version and its files.

    Versions without such figures are left alone.
    """
    spark = figures.sparkSession
    keys = [schema.NAME, "year_month"]
    spark.catalog.refreshTable(table)
    versions = spark.table(table)
    held = versions.join(figures, keys, "left_semi").select("version").distinct().collect()
    for (version,) in held:
        kept = versions.where(F.col("version") == version).join(figures, keys, "left_anti").select(schema.NAME, "year_month", "continuous_usage")
        # Pinned, since a version cannot be read and overwritten at once.
        spark.sql(
            f"INSERT OVERWRITE {table} PARTITION (version = {version}) ({', '.join(kept.columns)}) SELECT * FROM {{kept}}",
            kept=kept.checkpoint(),
        )
    spark.catalog.refreshTable(table)


def rewrite_table(rows: DataFrame, table: str, path: str) -> None:
    """Write ``rows`` to the new folder ``path`` and switch an unpartitioned table to it.

    The table is switched once the files are complete, so a failed run leaves
    it as it was, and readers of the old files can finish. The old files are
    left for the owner to remove. Files are about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` large.
    """
    rows.hint("rebalance").write.parquet(path)
    _switch(rows.sparkSession, table, path)


def _switch(spark: SparkSession, table: str, path: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def by_month_and_appliance() -> list[Column]:
    """A layout for readings: each month apart, and within it each appliance's readings side by side in time.

    Reports on one appliance read a few neighbouring row groups a month, and
    reports on some months the files of these months. A busy appliance is
    spread over several files.
    """
    return [year_month(schema.TS), F.col(schema.NAME), F.col(schema.TS)]


def compact_table(spark: SparkSession, table: str, path: str, layout: list[Column] | None = None) -> None:
    """Rewrite a table's rows into fewer, larger files in the new folder ``path``; see :func:`rewrite_table`.

    Each task reads some of the small files and writes them as one of about
    ``COMPACT_FILE_BYTES``, so no row is shuffled. With ``layout`` the rows are sorted by these columns across all files, so
    that scans which filter on them skip most of the table. If rows were added
    meanwhile the table is not switched and an error is raised; run it again
    then.
    """
    spark.catalog.refreshTable(table)
    rows = spark.table(table)
    if layout:
        rows = rows.repartitionByRange(*layout).sortWithinPartitions(*layout)
    else:
        rows = rows.coalesce(max(1, round(stored_bytes(spark, table) / COMPACT_FILE_BYTES)))
    rows.write.parquet(path)
    spark.catalog.refreshTable(table)
    if spark.table(table).count() != spark.read.parquet(path).count():
        raise RuntimeError(f"rows were added to {table} while it was compacted")
    _switch(spark, table, path)


def replace_statement(statement: DataFrame, table: str, path: str | None = None) -> None:
    """Replace the table of household statements, one partition per month, with ``statement``."""
    spark = statement.sparkSession
    ensure_namespaces(spark, table.split(".")[0])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema.STATEMENT_DDL}) USING parquet PARTITIONED BY (year_month){_location(path)}")
    with partition_overwrite(spark, "static"):
        statement.select(*spark.table(table).columns).hint("rebalance", "year_month").write.insertInto(table, overwrite=True)
