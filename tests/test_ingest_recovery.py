"""Ingest loses and doubles nothing when it is interrupted, repeated or joined by other writers."""

import pytest
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.plans import ingest
from meterflow.session import checkpoint_root
from meterflow.sources import tables
from tests.helpers import readings_df, ts


@pytest.fixture
def names(spark, scratch_dir):
    tag = scratch_dir.rpartition("-")[2].lower()
    found = {"readings_table": f"bronze.r_{tag}", "ledger": f"bronze.l_{tag}", "quarantine": f"bronze.q_{tag}"}
    tables.ensure_readings_table(spark, found["readings_table"], f"{scratch_dir}/r")
    tables.append_readings(readings_df(spark, [(10, "old", 1, "2024-01-01 00:00:00")]), found["readings_table"])
    return found


def delivery(spark, *batches, rows=3):
    """Made-up deliveries of three readings each."""
    return spark.createDataFrame(
        [(b, ts("2024-01-02 00:00:00"), f"a{b}", k, f"2024-01-01 0{k}:00:00") for b in batches for k in range(rows)],
        schema.INCOMING,
    )


def stored(spark, names):
    spark.catalog.refreshTable(names["readings_table"])
    rows = [tuple(r) for r in spark.table(names["readings_table"]).orderBy("id").collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return rows


def counts(rows):
    return {n: sum(r[1] == n for r in rows) for n in {r[1] for r in rows}}


def test_rows_appended_by_others_do_not_hide_new_deliveries(spark, names):
    ingest.ingest_deliveries(delivery(spark, 1), "one", **names)
    tables.append_readings(readings_df(spark, [(14, "other", 1, "2024-01-01 00:00:00")]), names["readings_table"])
    ingest.ingest_deliveries(delivery(spark, 2, rows=1), "two", **names)
    rows = stored(spark, names)
    assert counts(rows) == {"old": 1, "a1": 3, "other": 1, "a2": 1} and rows[-1][1] == "a2"


def test_run_key_used_again_adds_its_new_delivery(spark, names):
    first = ingest.ingest_deliveries(delivery(spark, 1), "day", **names)
    assert first.count() == 3
    ingest.ingest_deliveries(delivery(spark, 1, 2), "day", **names)
    ingest.ingest_deliveries(delivery(spark, 3), "day", **names)
    assert counts(stored(spark, names)) == {"old": 1, "a1": 3, "a2": 3, "a3": 3}
    assert spark.table(names["ledger"]).where("done").count() == 3


@pytest.mark.parametrize("after", [0, 1, 2])
@pytest.mark.parametrize("next_run", ["load", "another"])
def test_broken_off_append_is_finished(spark, names, monkeypatch, after, next_run):
    append, calls = tables.append_readings, []

    def breaks_off(df, table):
        calls.append(table)
        if len(calls) <= after:
            append(df, table)
            if len(calls) < after or after == 1:
                return
        elif after == 1:
            append(df.where("id % 2 = 0"), table)  # half of the rows become visible
        raise InterruptedError

    monkeypatch.setattr(tables, "append_readings", breaks_off)
    with pytest.raises(InterruptedError):
        ingest.ingest_deliveries(delivery(spark, 1, 2), "load", **names)
    monkeypatch.undo()
    top = max(r[0] for r in stored(spark, names))
    append(readings_df(spark, [(top + 1, "other", 1, "2024-01-01 00:00:00")]), names["readings_table"])
    if after:  # part of the deliveries cannot finish the run, and changes nothing
        before = stored(spark, names)
        with pytest.raises(RuntimeError):
            ingest.ingest_deliveries(delivery(spark, 1), next_run, **names)
        assert stored(spark, names) == before
    for _ in range(2):
        ingest.ingest_deliveries(delivery(spark, 1, 2, 3), next_run, **names)
    assert counts(stored(spark, names)) == {"old": 1, "other": 1, "a1": 3, "a2": 3, "a3": 3}
    done = spark.table(names["ledger"]).where("done").agg(F.sum("rows")).first()[0]
    assert done == 9


def test_release_takes_valid_rows_of_rejected_deliveries_once(spark, names, scratch_dir):
    bad = spark.createDataFrame([(7, ts("2024-01-02 00:00:00"), "a7", 99999, None)], schema.INCOMING)
    mixed = delivery(spark, 7).union(bad)
    assert ingest.ingest_deliveries(mixed.union(delivery(spark, 8)), "load", **names).count() == 3
    for k in range(3):
        released = ingest.release_quarantined(spark, f"release-{k}", f"{scratch_dir}/q{k}", **names)
        assert released.count() == (3 if k == 0 else 0)
        assert [r["power_consumption_val"] for r in ingest.quarantined(spark, names["quarantine"]).collect()] == [99999]
        ingest.ingest_deliveries(mixed, f"again-{k}", **names)
    assert counts(stored(spark, names)) == {"old": 1, "a7": 3, "a8": 3}


def test_release_that_broke_off_is_finished(spark, names, scratch_dir, monkeypatch):
    bad = spark.createDataFrame([(7, ts("2024-01-02 00:00:00"), None, 1, None)], schema.INCOMING)
    ingest.ingest_deliveries(delivery(spark, 7).union(bad), "load", **names)
    append, calls = tables.append_readings, []

    def breaks_off(df, table):
        calls.append(table)
        append(df, table)
        raise InterruptedError

    monkeypatch.setattr(tables, "append_readings", breaks_off)
    with pytest.raises(InterruptedError):
        ingest.release_quarantined(spark, "release", f"{scratch_dir}/q1", **names)
    monkeypatch.undo()
    ingest.release_quarantined(spark, "next", f"{scratch_dir}/q2", **names)
    assert counts(stored(spark, names)) == {"old": 1, "a7": 3}


def test_an_ingest_stores_its_pinned_rows_compressed(spark, names):
    def stored_bytes():
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_root(spark))
        return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(root).getLength()

    before, n = stored_bytes(), 20_000
    assert ingest.ingest_deliveries(delivery(spark, *range(n // 10), rows=10), "load", **names).count() == n
    assert stored_bytes() - before < 60 * n
