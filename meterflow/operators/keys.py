"""Repeated keys of a large table, found without shuffling all of it.

Ids are handed out in ascending order, so most files hold a range of ids of
their own. A key can stand in two files only where their ranges overlap. Each
task looks for repeats within the pieces of files it reads and reports their
ranges; only the keys of overlapping pieces are then shuffled and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.schema import ID
from meterflow.session import checkpoint_root

FOUND = "piece bigint, low bigint, high bigint, key bigint, row_count bigint"
# Numbers of pieces that are handed to every task; more of them are joined by shuffle.
BROADCAST_PIECES = 1_000_000


def _repeats_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece a row with its range of keys and its number of nulls, and a row for each key it repeats."""
    held: dict[int, list[pa.Array]] = {}
    for batch in batches:
        pieces = batch["piece"].to_numpy()
        for piece in np.unique(pieces).tolist():
            held.setdefault(piece, []).append(batch["key"].filter(pa.array(pieces == piece)))
    for piece, parts in held.items():
        keys = pa.chunked_array(parts)
        found, counts = np.unique(keys.drop_null().to_numpy(), return_counts=True)
        many = counts > 1
        n = int(many.sum()) + 1
        low, high = (found[0], found[-1]) if len(found) else (None, None)
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array([piece] * n, pa.int64()), "low": pa.array([low] * n, pa.int64()), "high": pa.array([high] * n, pa.int64()),
            "key": pa.array([None, *found[many].tolist()], pa.int64()),
            "row_count": pa.array([keys.null_count, *counts[many].tolist()], pa.int64()),
        })


def overlapping_pieces(ranges: DataFrame) -> DataFrame:
    """Pieces (piece, low, high) whose range of keys meets that of another one."""
    by_low = Window.orderBy("low", "high", "piece")
    before = F.max("high").over(by_low.rowsBetween(Window.unboundedPreceding, -1))
    return ranges.withColumn("_before", before).withColumn("_next", F.lead("low").over(by_low)).where(
        (F.col("_before") >= F.col("low")) | (F.col("_next") <= F.col("high"))
    ).select("piece")


def key_violations_by_file(readings: DataFrame, key: str = ID) -> DataFrame:
    """Key values carried by two or more rows, plus one row for a NULL key, with their numbers of rows.

    ``readings`` must come straight from files, with a whole-number key. One
    row per piece of a file is gathered to compare their ranges.
    """
    checkpoint_root(readings.sparkSession)
    place = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    keys = readings.select(place.alias("piece"), F.col(key).cast("long").alias("key"))
    found = keys.mapInArrow(_repeats_within, FOUND).checkpoint()
    crossing = overlapping_pieces(found.where("key is null and low is not null").select("piece", "low", "high")).checkpoint()
    if crossing.count() <= BROADCAST_PIECES:
        crossing = F.broadcast(crossing)
    shared = keys.where("key is not null").join(crossing, "piece", "left_semi").groupBy("key").agg(F.count(F.lit(1)).alias("row_count"))
    alone = found.where("key is not null").join(crossing, "piece", "left_anti").select("key", "row_count")
    missing = found.where("key is null").agg(F.sum("row_count").alias("row_count")).select(F.lit(None).cast("long").alias("key"), "row_count")
    return shared.where("row_count > 1").union(alone).union(missing.where("row_count > 0")).select(F.col("key").alias(key), "row_count")
