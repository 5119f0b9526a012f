"""DuckDB reference SQL stating what each report returns, one file per report.

The statements read views named after the tables (readings, incoming,
ratings, schedules, appliances) and are used to test the Spark jobs.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all reports with reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
