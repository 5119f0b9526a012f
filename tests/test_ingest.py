"""Tables, batch ingest, refresh and streaming ingest round trips on the smallest tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.operators import continuity
from meterflow.plans import ingest
from meterflow.sources import files, tables
from tests.helpers import readings_df, rows_of, ts

DATA_COLS = ["appliance_name", "power_consumption_val", "recorded_at_timestamp"]


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def store(spark, data_dir, scratch_dir):
    """Bronze seeded from the stored readings, plus empty bookkeeping tables, under unique names."""
    tag = uuid.uuid4().hex[:8]
    names = {
        "readings": f"bronze.readings_{tag}",
        "usage": f"silver.usage_{tag}",
        "ledger": f"bronze.ledger_{tag}",
        "quarantine": f"bronze.quarantine_{tag}",
        "alerts": f"bronze.alerts_{tag}",
        "hourly": f"bronze.hourly_{tag}",
    }
    path = f"{scratch_dir}/readings"
    files.readings(spark, data_dir).write.parquet(path)
    tables.ensure_readings_table(spark, names["readings"], path)
    tables.ensure_usage_table(spark, names["usage"], f"{scratch_dir}/usage")
    ingest.ensure_ingest_tables(spark, names["ledger"], names["quarantine"])
    names["dir"] = scratch_dir
    return names


def test_ensure_tables_keeps_rows_and_is_repeatable(spark, data_dir, store):
    before = spark.table(store["readings"]).count()
    path = f"{store['dir']}/readings"
    for _ in range(3):
        tables.ensure_readings_table(spark, store["readings"], path)
    assert spark.table(store["readings"]).count() == before == files.readings(spark, data_dir).count()
    assert spark.table(store["readings"]).schema == schema.READINGS
    assert {r.namespace for r in spark.sql("SHOW NAMESPACES").collect()} >= {"bronze", "silver"}


def test_refresh_equals_full_rebuild(spark, data_dir, store):
    ingest.rebuild_monthly_usage(spark, store["readings"], store["usage"])
    ingest.ingest_and_refresh(
        files.incoming(spark, data_dir), "load-1", store["readings"], store["usage"], store["ledger"], store["quarantine"]
    )
    spark.catalog.refreshTable(store["readings"])
    refreshed = tables.scan_usage(spark, store["usage"])
    full = continuity.monthly_continuous_usage(tables.scan_readings(spark, store["readings"]))
    assert sorted(map(tuple, refreshed.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_rebuild_is_repeatable_and_report_follows_latest_month(spark, store):
    first = sorted(map(tuple, ingest.rebuild_monthly_usage(spark, store["readings"], store["usage"]).collect()), key=str)
    second = sorted(map(tuple, ingest.rebuild_monthly_usage(spark, store["readings"], store["usage"]).collect()), key=str)
    assert first == second
    latest = max(r[1] for r in first)
    report = ingest.report_latest_month(spark, store["usage"]).collect()
    assert sorted(map(tuple, report), key=str) == [r for r in first if r[1] == latest]


def test_round_without_times_is_stamped_and_numbered(spark, scratch_dir):
    tag = scratch_dir.rpartition("-")[2].lower()
    readings, ledger = f"bronze.round_{tag}", f"bronze.round_ledger_{tag}"
    tables.ensure_readings_table(spark, readings, f"{scratch_dir}/r")
    tables.append_readings(readings_df(spark, [(10, "old", 1, "2024-01-01 00:00:00")]), readings)
    rows = [("a", 5), ("a", 5), ("b" * 50 + "  ", 6), ("c" * 51, 7), ("d", 40000), (None, 8)]
    at = ts("2024-03-10 02:30:00")
    ingest.ingest_round(spark.createDataFrame(rows, "appliance_name string, power_consumption_val int"), at, readings, ledger)
    assert rows_of(spark.table(readings).where("id > 10")) == [(11, "a", 5, at), (12, "a", 5, at), (13, "b" * 50, 6, at)]


def test_compaction_keeps_every_row_in_fewer_files(spark, scratch_dir):
    table = f"bronze.compact_{scratch_dir.rpartition('-')[2].lower()}"
    tables.ensure_readings_table(spark, table, f"{scratch_dir}/small")
    for k in (1, 2, 2, 3):
        tables.append_readings(readings_df(spark, [(k, "a ", k, "2024-01-01 00:00:00")]), table)
    before, files_before = rows_of(spark.table(table)), len(spark.table(table).inputFiles())
    for k in (1, 2):
        tables.compact_table(spark, table, f"{scratch_dir}/large-{k}")
        assert rows_of(spark.table(table)) == before
    assert len(spark.table(table).inputFiles()) < files_before
    tables.append_readings(readings_df(spark, [(9, "b", 1, "2024-01-01 00:00:00")]), table)
    assert spark.table(table).count() == 5


def test_compaction_makes_as_many_files_as_the_size_needs(spark, scratch_dir):
    table = f"bronze.merged_{scratch_dir.rpartition('-')[2].lower()}"
    tables.ensure_readings_table(spark, table, f"{scratch_dir}/small")
    rows = readings_df(spark, [(k, "a", k, "2024-01-01 00:00:00") for k in range(400)])
    tables.append_readings(rows.repartition(9), table)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a shuffle would then leave several files
    try:
        tables.compact_table(spark, table, f"{scratch_dir}/large")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.table(table).inputFiles()) == 1
    assert rows_of(spark.table(table)) == rows_of(rows)


def test_conflicts_are_found_across_deliveries(spark, scratch_dir):
    table = f"bronze.conflict_{scratch_dir.rpartition('-')[2].lower()}"
    tables.ensure_readings_table(spark, table, f"{scratch_dir}/r")
    first = readings_df(spark, [(1, "a", 1, "2024-01-01 00:00:00"), (2, "b", 1, "2024-01-01 00:00:00")])
    later = readings_df(spark, [(3, "a", 4, "2024-01-01 00:00:00"), (4, "b", 1, "2024-01-01 00:00:00"), (5, "a", 9, "2024-01-01 00:00:01")])
    found = []
    for rows in (first, later, later.limit(0)):
        tables.append_readings(rows, table)
        found.append([(r[0], sorted(r[2])) for r in ingest.conflicting_watts(rows, table).collect()])
    assert found == [[], [("a", [1, 4])], []]


def test_layout_by_appliance_needs_fewer_files_for_a_report(spark, scratch_dir):
    table = f"bronze.layout_{scratch_dir.rpartition('-')[2].lower()}"
    tables.ensure_readings_table(spark, table, f"{scratch_dir}/mixed")
    rows = readings_df(spark, [(k, f"n{k * 7 % 40:02}", k % 50, f"2024-0{k % 2 + 1}-{k % 28 + 1:02} 00:00:00") for k in range(2000)])
    tables.append_readings(rows.repartition(8), table)

    def files_read():
        held = spark.table(table).groupBy(F.input_file_name()).agg(F.min("appliance_name").alias("a"), F.max("appliance_name").alias("b"))
        return held.where("a <= 'n17' and b >= 'n17'").count(), held.count()

    assert files_read() == (8, 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files although the table is small
    try:
        tables.compact_table(spark, table, f"{scratch_dir}/sorted", tables.by_month_and_appliance())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    read, every = files_read()
    assert every == 8 and read <= 4
    assert rows_of(spark.table(table)) == rows_of(rows)
