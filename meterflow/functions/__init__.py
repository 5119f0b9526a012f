"""Column expressions shared by the operators."""
from meterflow.functions.names import cut_blank_excess, fold_name
from meterflow.functions.time import (
    parse_reading_time,
    reading_date,
    slot_index,
    year_month,
)

__all__ = [
    "cut_blank_excess",
    "fold_name",
    "parse_reading_time",
    "reading_date",
    "slot_index",
    "year_month",
]
