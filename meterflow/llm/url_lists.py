"""URL filters by dated lists: was an address on a list when it was fetched?

Each dated entry holds until the same list's next word on the same address, so
entries become validity intervals. A captured URL is looked up under its host,
every parent domain and every leading part of its path, and meets the interval
that holds at its fetch time. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCHEME = r"^(?:[a-z][a-z0-9+.\-]*:)?//"


def normalized(address: Column) -> Column:
    """Host and path in comparable form: no scheme, user, port, query, fragment or closing slash; the host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(address), f"(?i){SCHEME}", ""), "(?s)[?#].*", "")
    host = F.substring_index(F.lower(F.substring_index(bare, "/", 1)), "@", -1)
    path = F.rtrim(F.substr(bare, F.length(F.substring_index(bare, "/", 1)) + 1), F.lit("/"))
    return F.concat(F.regexp_replace(host, r"\.?(:\d*)?$", ""), path)


def _labels(address: Column) -> Column:
    return F.split(F.substring_index(address, "/", 1), r"\.")


def lookups(address: Column, most_parts: int, most_labels: int) -> Column:
    """All entries that may cover a normalized address: the host with each leading part of its path, and each parent domain.

    No entry has more than ``most_parts`` parts between slashes or
    ``most_labels`` labels in its host, so longer ones are not built, however
    long the address.
    """
    parts = F.split(address, "/", most_parts + 1)
    paths = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(most_parts))), lambda i: F.array_join(F.slice(parts, 1, i), "/")
    )
    labels = _labels(address)
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))), lambda i: F.array_join(F.slice(labels, -i, i), ".")
    )
    return F.array_distinct(F.concat(paths, domains))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, address, blocked, valid_from, valid_to): each entry until the list's next one for the address.

    ``entries`` has list, address, dated and blocked. Of several on one date a
    blocking one counts. Entries without address or date say nothing. The last
    interval is open: valid_to is null.
    """
    days = (
        entries.select("list", normalized(F.col("address")).alias("address"), F.to_date("dated").alias("valid_from"), "blocked")
        .where("address <> '' and valid_from is not null")
        .groupBy("list", "address", "valid_from").agg(F.coalesce(F.max("blocked"), F.lit(False)).alias("blocked"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("list", "address").orderBy("valid_from"))
    return days.withColumn("valid_to", following)


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture (page_id, url, fetched_at) with the verdict of the lists at its fetch time.

    Adds blocked, and the entry that decides: list, address and listed_on. The
    longest address decides; between lists that disagree on it, a blocking one
    does. An entry holds from its own date on. Captures that no entry covers,
    or without url or time, are not blocked and have no deciding entry.
    Repeated captures each keep their row. Other columns are ignored.

    Intervals are joined by address and calendar year. Lists are dated by the
    day, so one address of one list offers at most 367 intervals to a capture,
    and equal captures are looked up once.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    listed = validity_intervals(entries)
    parts, labels = listed.agg(F.max(F.size(F.split("address", "/"))), F.max(F.size(_labels(F.col("address"))))).first()
    distinct = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    wanted = distinct.withColumn("address", F.explode(lookups(normalized(F.col("url")), parts or 1, labels or 1))).withColumn(
        "year", F.year("fetched_at")
    )
    latest = distinct.agg(F.max(F.year("fetched_at"))).first()[0] or 0
    last_year = F.least(F.coalesce(F.year(F.date_sub("valid_to", 1)), F.lit(latest)), F.lit(latest))
    intervals = listed.where(F.year("valid_from") <= latest).withColumn(
        "year", F.explode(F.sequence(F.year("valid_from"), last_year))
    )
    day = F.to_date("fetched_at")
    holds = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    decided = (
        wanted.join(intervals, ["address", "year"]).where(holds)
        .groupBy("url", "fetched_at")
        .agg(F.max(F.struct(F.length("address").alias("n"), "blocked", "address", "list", "valid_from")).alias("m"))
    )
    return captures.join(decided, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.coalesce("m.blocked", F.lit(False)).alias("blocked"),
        F.col("m.list").alias("list"), F.col("m.address").alias("address"), F.col("m.valid_from").alias("listed_on"),
    )
