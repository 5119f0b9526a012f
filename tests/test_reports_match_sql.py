"""Each read-only report equals its DuckDB reference SQL on the shared test tables."""

import pytest

from meterflow.plans import reports
from meterflow.plans.sql import reference_names, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

NAMES = [n for n in reference_names() if hasattr(reports, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job = getattr(reports, name)
    cols, rows = duckdb_rows(data_dir, reference_sql(name))
    assert_same_rows(job(spark, data_dir), cols, rows)
