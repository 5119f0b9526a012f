"""Time expressions over zone-less (TIMESTAMP_NTZ) reading times.

Everything here works on wall-clock values and never passes through the
session time zone, so results are the same on every cluster.
"""

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid reading time text: date, a space or 'T', time, optional fraction.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(ts) -> Column:
    """Month label 'YYYY-MM': the year as is, the month padded to two digits."""
    ts = _col(ts)
    return F.concat(
        F.year(ts).cast("string"), F.lit("-"), F.lpad(F.month(ts).cast("string"), 2, "0")
    )


def reading_date(ts) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def hour_start(ts) -> Column:
    """A wall-clock time floored to the hour."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def slot_index(ts, slot_minutes: int) -> Column:
    """Integer index of the fixed-width time slot holding a wall-clock time.

    Slot boundaries are multiples of ``slot_minutes`` from midnight, so the
    index grows with time and never depends on a time zone.
    """
    ts = _col(ts)
    minute_of_epoch = (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 1440
        + F.hour(ts) * 60
        + F.minute(ts)
    )
    return F.floor(minute_of_epoch / F.lit(slot_minutes)).cast("long")


def parse_reading_time(text) -> Column:
    """Reading time text as TIMESTAMP_NTZ, or NULL when it is not a valid time.

    Accepts 'YYYY-MM-DD HH:MM:SS' with an optional fraction and a space or
    'T' between date and time. Impossible dates (2023-02-29), hour 24, empty
    text and any other layout give NULL.
    """
    text = _col(text)
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_seconds(later, earlier) -> Column:
    """Whole seconds from one wall-clock time to a later one, whatever the session's time zone."""
    gap = _col(later) - _col(earlier)
    parts = [F.extract(F.lit(unit), gap) * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60))]
    return (reduce(lambda a, b: a + b, parts) + F.floor(F.extract(F.lit("SECOND"), gap))).cast("bigint")


def elapsed_micros(later, earlier) -> Column:
    """Microseconds from one wall-clock time to a later one, whatever the session's time zone."""
    gap = _col(later) - _col(earlier)
    parts = [F.extract(F.lit(unit), gap).cast("bigint") * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60))]
    return reduce(lambda a, b: a + b, parts) * 1_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("bigint")


def as_instant(ts) -> Column:
    """A wall-clock time as if it were UTC, for operators that take only instants; see :func:`as_wall_clock`."""
    return F.timestamp_micros(elapsed_micros(ts, F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")))


def as_wall_clock(instant) -> Column:
    """The wall-clock time that :func:`as_instant` made an instant of, whatever the session's time zone."""
    seconds = (F.unix_micros(_col(instant)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def month_start(label: str, months_on: int = 0) -> datetime:
    """When a month begins, or the one ``months_on`` after it."""
    year, month = map(int, label.split("-"))
    year, month = divmod(year * 12 + month - 1 + months_on, 12)
    return datetime(year, month + 1, 1)


def in_months(ts, labels: list[str], lead: timedelta = timedelta(0)) -> Column:
    """Whether a time lies in one of the months, or up to ``lead`` before it.

    The bounds are literals, so a scan skips files and row groups outside them.
    """
    return _in_spans(ts, [(month_start(m), month_start(m, 1)) for m in sorted(set(labels))], lead)


def in_dates(ts, dates: list[date], lead: timedelta = timedelta(0)) -> Column:
    """Whether a time lies on one of the dates, or up to ``lead`` before it; neighbouring dates make one range."""
    spans: list[tuple[datetime, datetime]] = []
    for day in sorted(set(dates)):
        begins = datetime.combine(day, time())
        if spans and spans[-1][1] == begins:
            begins = spans.pop()[0]
        spans.append((begins, datetime.combine(day, time()) + timedelta(days=1)))
    return _in_spans(ts, spans, lead)


def _in_spans(ts, spans: list[tuple[datetime, datetime]], lead: timedelta) -> Column:
    ts = _col(ts)
    return reduce(lambda a, b: a | b, [(ts >= F.lit(a - lead)) & (ts < F.lit(b)) for a, b in spans], F.lit(False))
