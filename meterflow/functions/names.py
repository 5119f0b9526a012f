"""Appliance name expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.schema import MAX_NAME_LENGTH


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def excess_is_blank(name, limit: int = MAX_NAME_LENGTH) -> Column:
    """True when every character past ``limit`` is a blank (also when there is none)."""
    name = _col(name)
    return (F.length(name) <= limit) | F.substring(name, limit + 1, 1 << 30).rlike(r"^ +\z")


def cut_blank_excess(name, limit: int = MAX_NAME_LENGTH) -> Column:
    """Cut a name to ``limit`` characters when only blanks lie beyond it.

    Mirrors a VARCHAR(n) column, which drops trailing blanks past its length
    and rejects anything else that is too long. Other names pass unchanged.
    """
    name = _col(name)
    return F.when(
        (F.length(name) > limit) & excess_is_blank(name, limit), F.substring(name, 1, limit)
    ).otherwise(name)


def fold_name(name) -> Column:
    """Lower case, outer blanks removed, inner runs of blanks made one space."""
    return F.regexp_replace(F.trim(F.lower(_col(name))), " +", " ")
