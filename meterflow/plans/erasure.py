"""Erasure of households from stored readings and what was derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.names import cut_blank_excess
from meterflow.functions.time import parse_reading_time, year_month
from meterflow.operators.renames import with_first_name
from meterflow.plans import ingest
from meterflow.schema import NAME, TS
from meterflow.session import checkpoint_root, new_work_dir
from meterflow.sources import tables


def names_of_households(households: DataFrame, appliances: DataFrame) -> DataFrame:
    """The registered appliances of the given households (household_id), as ``first_name``."""
    return appliances.join(households.select("household_id"), "household_id", "left_semi").select(F.col(NAME).alias("first_name"))


def readings_to_keep(
    readings: DataFrame, households: DataFrame, appliances: DataFrame, renames: DataFrame, time: str | Column = TS
) -> DataFrame:
    """All readings but those of the given households (household_id).

    A reading belongs to the appliance whose name its own name had replaced by
    its date, so a name taken over from another household counts for the old
    owner before the change and for the new one after it. Readings of unknown
    appliances belong to nobody and stay. Other rows with a name and a ``time``
    are judged in the same way.
    """
    erased = names_of_households(households, appliances)
    return with_first_name(readings, renames, time).join(erased, "first_name", "left_anti").select(*readings.columns)


def quarantined_to_keep(quarantined: DataFrame, households: DataFrame, appliances: DataFrame, renames: DataFrame) -> DataFrame:
    """All quarantined rows but those of the given households.

    Rows have the name and time that they would be stored with; one whose time
    is no valid text counts from when it was received.
    """
    stored = quarantined.withColumn("_sent_name", F.col(NAME)).withColumn(NAME, cut_blank_excess(NAME))
    taken = F.coalesce(parse_reading_time(TS), "received_at")
    kept = readings_to_keep(stored, households, appliances, renames, taken)
    return kept.withColumn(NAME, F.col("_sent_name")).select(*quarantined.columns)


def _keep_only(kept: DataFrame, table: str) -> None:
    """Replace a table's files with the rows to keep, which are written out in full first."""
    spark = kept.sparkSession
    folder = new_work_dir(spark, "kept-rows")
    kept.write.parquet(folder)
    try:
        with tables.partition_overwrite(spark, "static"):
            spark.read.schema(spark.table(table).schema).parquet(folder).write.insertInto(table, overwrite=True)
    except Exception as error:
        error.add_note(f"{table} may be incomplete; all rows to keep are in {folder}")
        raise
    spark.catalog.refreshTable(table)


def erase_households(
    spark: SparkSession,
    households: DataFrame,
    appliances: DataFrame,
    renames: DataFrame,
    readings_table: str = tables.READINGS_TABLE,
    usage_table: str = tables.USAGE_TABLE,
    hours_table: str | None = None,
    quarantine: str | None = None,
    versions_table: str | None = None,
    dated_tables: dict[str, str] | None = None,
) -> None:
    """Remove households' readings for good and rebuild monthly usage from what is left.

    The rows to keep are first written out in full, then put in place of the
    table's files, so that no removed row stays in an old file. Should the
    second step break off, the error names the folder that holds every row to
    keep. Running it again removes nothing more.

    What else holds data of appliances is cleaned where it is named:

    - ``quarantine``: rejected rows, which a release could bring back;
    - ``versions_table``: earlier versions of usage lose each figure that an
      erased reading counted in, and a new version of what is left follows;
    - ``dated_tables``: any other tables with appliance_name, each with its
      column of times, such as the alerts or the hourly load of a stream.

    Readings go last, so a run that broke off can simply be taken again.
    Folders that a compaction left behind are not touched; remove those as well.
    """
    checkpoint_root(spark)
    who = (households, appliances, renames)
    for table, time in (dated_tables or {}).items():
        spark.catalog.refreshTable(table)
        _keep_only(readings_to_keep(spark.table(table), *who, time), table)
    if quarantine:
        spark.catalog.refreshTable(quarantine)
        _keep_only(quarantined_to_keep(spark.table(quarantine), *who), quarantine)
    spark.catalog.refreshTable(readings_table)
    readings = tables.scan_readings(spark, readings_table)
    if versions_table:
        erased = with_first_name(readings, renames).join(names_of_households(households, appliances), "first_name", "left_semi")
        tables.drop_from_usage_versions(erased.select(NAME, year_month(TS).alias("year_month")).distinct().checkpoint(), versions_table)
    _keep_only(readings_to_keep(readings, *who), readings_table)
    usage = ingest.rebuild_monthly_usage(spark, readings_table, usage_table, hours_table=hours_table)
    if versions_table:
        tables.add_usage_version(usage, versions_table)
