"""Compare a Spark result with a DuckDB result as unordered multisets of rows."""

import datetime
import decimal
import math

TABLES = ["readings", "incoming", "ratings", "schedules", "appliances", "tariffs", "renames", "deliveries", "retirements", "readouts"]


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(spark_df, duck_cols, duck_rows, rel=1e-9):
    cols = list(spark_df.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), (c, g, w)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, g, w)
            else:
                assert a == b, (c, g, w)
