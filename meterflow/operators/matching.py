"""Registered appliances behind hand-typed, perhaps misspelt names.

Names are compared in folded form by edit distance. Two names within two edits
of each other become equal when up to two characters are deleted from each. So
every name is shortened in all these ways and names meet over the shortened
forms. Names that only share common words do not meet, however many there are,
and what a name costs does not depend on the number of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.names import fold_name
from meterflow.schema import NAME

MAX_EDITS = 2


def shortened(name: Column, most: int) -> Column:
    """All strings that deleting up to ``most`` characters from a name can give."""

    def one_less(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    found = shorter = F.array(name)
    for _ in range(most):
        shorter = F.array_distinct(F.flatten(F.transform(shorter, one_less)))
        found = F.concat(found, shorter)
    return found


def match_names(typed: DataFrame, registered: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For every typed name, the registered names nearest to it.

    Takes distinct rows of the only column of each table. Adds ``distance``, the
    least number of characters to insert, delete or replace, or NULL if over
    ``max_edits``, and ``matches``, all registered names at that distance in
    order, empty if there are none. Case, outer blanks and doubled inner ones
    do not count.
    """
    typed = typed.toDF("typed").distinct().withColumn("_typed", fold_name("typed"))
    known = (
        registered.toDF("name").where("name is not null").groupBy(fold_name("name").alias("_known"))
        .agg(F.collect_set("name").alias("_names"))
    )

    def forms(names: DataFrame, column: str) -> DataFrame:
        # Names are few bytes but much work, so they are spread over all cores first.
        spread = names.repartition(names.sparkSession.sparkContext.defaultParallelism, column)
        return spread.select(column, F.explode(shortened(F.col(column), max_edits)).alias("_text")).select(
            column, F.xxhash64("_text").alias("_form")
        )

    wanted = forms(typed.select("_typed").where("_typed is not null").distinct(), "_typed")
    # Merged, since the shortened forms take hundreds of times the room of the names: too much to broadcast.
    near = (
        wanted.join(forms(known, "_known").hint("merge"), "_form").select("_typed", "_known").distinct()
        .withColumn("distance", F.levenshtein("_typed", "_known", max_edits)).where("distance >= 0")
        .join(known, "_known")
    )
    nearest = near.groupBy("_typed", "distance").agg(F.array_sort(F.flatten(F.collect_list("_names"))).alias("matches")).groupBy(
        "_typed"
    ).agg(F.min_by(F.struct("distance", "matches"), "distance").alias("_m"))
    return typed.join(nearest, "_typed", "left").select(
        F.col("typed").alias(NAME), "_m.distance", F.coalesce("_m.matches", F.array().cast("array<string>")).alias("matches")
    )


def match_typed_names(readouts: DataFrame, appliances: DataFrame) -> DataFrame:
    """Names in ``readouts`` that are not registered exactly, their number of rows, and what they may mean."""
    counts = readouts.groupBy(NAME).agg(F.count(F.lit(1)).alias("readouts")).join(appliances.select(NAME), NAME, "left_anti")
    return counts.join(match_names(counts.select(NAME), appliances.select(NAME)), NAME).select(NAME, "readouts", "distance", "matches")
