"""Small builders for test DataFrames."""

from datetime import date, datetime

from meterflow import schema


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def readings_df(spark, rows):
    """Readings from (id, name, watts, time text) tuples."""
    return spark.createDataFrame(
        [(i, n, w, ts(t) if isinstance(t, str) else t) for i, n, w, t in rows], schema.READINGS
    )


def rows_of(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted(
        (tuple(r[c] for c in cols) for r in df.collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )
