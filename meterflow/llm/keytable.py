"""A bit table of fixed size that tells tasks which keys are worth emitting.

Each 64-bit key sets the bit that its leading bits name. A key whose bit is
clear is certainly absent; a set bit may also come from another key, so what
passes is always joined exactly afterwards. The table has the same size for
any number of keys, which makes it safe to hand to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def key_table(keys: DataFrame, column: str = "key") -> np.ndarray:
    """The table of a long column; at most one row per 64 bits reaches the driver."""
    place = F.shiftrightunsigned(column, 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - BITS}) & 63 as int))")
    words = keys.groupBy(F.shiftright(place, 6).alias("k")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[words["k"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned key, whether its bit is set."""
    place = keys >> np.uint64(64 - BITS)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
