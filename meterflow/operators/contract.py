"""The readings contract: validating, stamping and numbering delivered rows.

Delivered (incoming) rows carry raw values: a name that may be too long,
watts as INT, and the reading time as text. The contract of the bronze table
is a name of at most 50 characters (an excess of blanks is cut, as a
VARCHAR(50) column does), watts that fit a SMALLINT, and a valid zone-less
time. A delivery (``batch_id``) is accepted only when every row is valid, and
identical rows within one delivery are a replay and count once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.names import cut_blank_excess, excess_is_blank
from meterflow.functions.time import elapsed_seconds, parse_reading_time
from meterflow.schema import ID, MAX_NAME_LENGTH, NAME, TS, WATTS

BATCH = "batch_id"
RECEIVED = "received_at"
INCOMING_COLUMNS = [BATCH, RECEIVED, NAME, WATTS, TS]

# Contract checks in the order a row is judged; the first that fails is reported.
VIOLATIONS = ["name_null", "name_too_long", "watts_null", "watts_out_of_range", "time_invalid"]
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# Order in which new ids are handed out.
ID_ORDER = [TS, NAME, WATTS, BATCH]


def violation() -> Column:
    """The first contract check a delivered row breaks, NULL for a valid row."""
    name, watts, text = F.col(NAME), F.col(WATTS), F.col(TS)
    return (
        F.when(name.isNull(), F.lit("name_null"))
        .when(~excess_is_blank(name, MAX_NAME_LENGTH), F.lit("name_too_long"))
        .when(watts.isNull(), F.lit("watts_null"))
        .when(~watts.between(SMALLINT_MIN, SMALLINT_MAX), F.lit("watts_out_of_range"))
        .when(text.isNotNull() & parse_reading_time(text).isNull(), F.lit("time_invalid"))
    )


def check_contract(incoming: DataFrame) -> DataFrame:
    """Every delivered row, unchanged, plus ``violation``."""
    return incoming.select(*INCOMING_COLUMNS, violation().alias("violation"))


def stamp_ingest_time(incoming: DataFrame) -> DataFrame:
    """Add ``recorded_at``: the device time when sent, else the time of receipt.

    A NULL time text takes ``received_at``; a valid text is read exactly; any
    other text gives NULL. No clock of the job is read, so reruns agree.
    """
    text = F.col(TS)
    recorded = F.when(text.isNull(), F.col(RECEIVED)).otherwise(parse_reading_time(text))
    return incoming.select(BATCH, RECEIVED, NAME, WATTS, recorded.alias("recorded_at"))


def to_bronze_values(incoming: DataFrame) -> DataFrame:
    """Delivered rows in bronze types: name cut, SMALLINT watts, stamped time.

    Apply to valid rows only; the batch id is kept for bookkeeping.
    """
    text = F.col(TS)
    recorded = F.when(text.isNull(), F.col(RECEIVED)).otherwise(parse_reading_time(text))
    return incoming.select(
        BATCH,
        cut_blank_excess(NAME).alias(NAME),
        F.col(WATTS).cast("smallint").alias(WATTS),
        recorded.alias(TS),
    )


def distinct_deliveries(incoming: DataFrame) -> DataFrame:
    """Distinct delivered rows with their multiplicity ``_copies`` and ``violation``.

    NULLs compare equal, so a replayed delivery collapses onto the original.
    """
    return (
        incoming.groupBy(*INCOMING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("violation", violation())
    )


def batch_ingest_audit(incoming: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct rows, invalid distinct rows, acceptance, receipt span."""
    return (
        distinct_deliveries(incoming)
        .groupBy(BATCH)
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count("violation").alias("invalid_rows"),
            F.min(RECEIVED).alias("first_received"),
            F.max(RECEIVED).alias("last_received"),
        )
        .withColumn("accepted", F.col("invalid_rows") == 0)
        .select(BATCH, "rows", "distinct_rows", "invalid_rows", "accepted", "first_received", "last_received")
    )


def split_deliveries(incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows of accepted deliveries, and distinct rows of rejected ones.

    Both keep the raw columns and ``violation``. A delivery is rejected whole
    when any of its rows breaks the contract.
    """
    return split_judged(distinct_deliveries(incoming).drop("_copies"))


def split_judged(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with their ``violation``, parted into those of accepted and of rejected deliveries."""
    # Rejected ids come from a grouped aggregate (combined in every task), and
    # the rows are split by semi and anti joins, which adaptive execution can
    # split when one delivery holds a large share of the rows.
    rejected_ids = rows.where(F.col("violation").isNotNull()).select(BATCH).distinct()
    accepted = rows.join(rejected_ids, BATCH, "left_anti")
    rejected = rows.join(rejected_ids, BATCH, "left_semi")
    return accepted, rejected


def accepted_readings(incoming: DataFrame) -> DataFrame:
    """Bronze-typed rows of accepted deliveries, one per distinct delivered row."""
    accepted, _ = split_deliveries(incoming)
    return to_bronze_values(accepted)


def quarantine_rows(incoming: DataFrame) -> DataFrame:
    """Distinct rows of rejected deliveries with the reason each invalid row fails."""
    _, rejected = split_deliveries(incoming)
    return rejected.select(*INCOMING_COLUMNS, "violation")


def valid_readings(incoming: DataFrame) -> DataFrame:
    """Every valid delivered row, repeats kept, in bronze types."""
    return to_bronze_values(incoming.where(violation().isNull()))


def late_incoming_readings(incoming: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Valid rows with a sent time that arrived over ``lateness_seconds`` after it."""
    valid = incoming.where(violation().isNull() & F.col(TS).isNotNull())
    recorded = parse_reading_time(F.col(TS))
    late = elapsed_seconds(RECEIVED, recorded)
    return (
        valid.select(BATCH, NAME, recorded.alias(TS), RECEIVED, late.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > lateness_seconds)
    )


def max_stored_id(readings: DataFrame) -> Column:
    """Greatest stored id as a scalar subquery, 0 for an empty table."""
    return F.coalesce(readings.select(F.max(ID)).scalar(), F.lit(0)).cast("bigint")


def number_rows(
    rows: DataFrame, start: int, order=None, partitions: int | None = None, pin: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, int]:
    """``rows`` with ids ``start + 1 .. start + n`` in ascending ``order``, and n.

    The rows are range-partitioned on the order and sorted within each
    partition, then stored in the session's shared checkpoint folder, as a checkpoint
    or by ``pin``, so that every partition's content and order are fixed. The number of rows
    per partition gives each partition its offset, and a row's id is ``start``
    + offset + its position in the partition. No task ever holds more than one
    partition of rows, and the same input gives the same ids whatever its
    partitioning. Rows equal in every order column take interchangeable ids.
    """
    from meterflow.session import checkpoint_root

    spark = rows.sparkSession
    checkpoint_root(spark)
    order = order or ID_ORDER
    # Without a given number, adaptive execution makes few partitions of few rows.
    ranged = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    placed = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    pinned = pin(placed) if pin else placed.checkpoint(eager=True)
    # One number per partition, whatever the number of rows.
    sizes = dict(pinned.groupBy("_part").agg(F.count(F.lit(1))).collect())
    offsets = list(accumulate((sizes.get(k, 0) for k in range(max(sizes, default=0))), initial=start + 1))
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col("_part") + 1)
    return pinned.withColumn(ID, offset + position).drop("_part", "_pos"), sum(sizes.values())


def assign_ids(rows: DataFrame, start: int, order=None, partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` in ascending ``order``, with no gaps; see :func:`number_rows`."""
    return number_rows(rows, start, order, partitions)[0]


def assign_reading_ids(incoming: DataFrame, readings: DataFrame) -> DataFrame:
    """Valid delivered rows numbered above the greatest stored id.

    Repeated rows are kept; ids follow time, name, watts and batch id.
    """
    rows = valid_readings(incoming)
    start = readings.select(F.coalesce(F.max(ID), F.lit(0)).cast("bigint").alias("s")).first()["s"]
    return assign_ids(rows, start).select(ID, BATCH, NAME, WATTS, TS)
