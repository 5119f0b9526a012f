"""Mix sources to target weights by Sainte-Laguë apportionment.

The corpus is cut into blocks of equally many words. Blocks go to sources by
highest quotient (target over 1, 3, 5, ...), and each source's blocks go to
its shards the same way, so every shard gets a whole number of blocks. Within
a shard the documents form a line in an order drawn from a seed, and the
shard's blocks are taken from the start of that line, which begins again when
it ends.

Only DataFrame operations are used. A source of any size is spread over shards
of bounded size, and its shards are ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.text_stats import count_words
from meterflow.operators.contract import number_rows
from meterflow.session import checkpoint_root

SHARD_WORDS = 1 << 20
BLOCK_WORDS = 32
MAX_REPEATS = 3
BROADCAST_SOURCES = 100_000


def _key(source: str) -> Column:
    """A key without nulls, so that documents without a source join and group like others."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _with_sums(rows: DataFrame, within: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """Add sums over each group, taken in every task before they are shuffled."""
    columns = [c.alias(name) for name, c in sums.items()]
    if within:
        return rows.join(rows.groupBy(*within).agg(*columns), list(within))
    total = rows.agg(*columns).first()
    return rows.withColumns({name: F.lit(total[name]).cast("double") for name in sums})


def apportion(rows: DataFrame, votes: str, seats: str, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``won``: how many of ``seats`` each row gets, in proportion to ``votes``, per group ``within``.

    With n rows and s seats, a row's result lies between its ideal share times
    (1 - n/s) and times (1 + n/s), rounded. Seats below that range are certain,
    so only the quotients inside it are listed and ranked: about five a row.
    They are numbered over range partitions, so a group of any size is ranked
    by many tasks. Ties go by ``key``. A group without votes gets no seats.
    """
    columns = rows.columns
    ideal = F.coalesce(F.try_divide(F.col(seats) * F.col(votes), F.col("_all")), F.lit(0.0))
    slack = F.coalesce(F.try_divide(F.col("_n"), F.col(seats)), F.lit(0.0))
    ranged = (
        _with_sums(rows.checkpoint(), within, {"_all": F.sum(F.col(votes).cast("double")), "_n": F.count(F.lit(1))})
        .withColumn("_sure", F.greatest(F.floor(ideal * (1 - slack)) - 1, F.lit(0)))
        .withColumn("_most", F.ceil(ideal * (1 + slack)) + 1)
    )
    quotients = _with_sums(ranged, within, {"_certain": F.sum("_sure")}).withColumn(
        "_k", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most")))
    ).withColumn("_quotient", F.col(votes) / (2 * F.col("_k") - 1))
    ranked, _ = number_rows(quotients, 0, [*within, F.col("_quotient").desc(), key, "_k"])
    rank = F.col("id") - F.col("_first") + 1
    won = F.when((F.col("_all") > 0) & (F.col("_quotient") > 0) & (rank <= F.col(seats) - F.col("_certain")), 1).otherwise(0)
    return (
        _with_sums(ranked, within, {"_first": F.min("id")}).withColumn("_won", won)
        .groupBy(*within, key)
        .agg(*[F.first(c).alias(c) for c in columns if c not in (*within, key)], (F.first("_sure") + F.sum("_won")).alias("won"))
    )


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source_size, weight): shares of all words by weight, none above ``max_repeats`` times its size.

    Excess goes to the other sources by weight. With sources ordered by how
    soon they hit their limit, the level the rest can share is a running
    quotient; the greatest one is where no source is left above its limit.
    """
    everything = Window.partitionBy()
    limit = F.col("source_size") * max_repeats
    before = Window.orderBy(limit / F.col("weight"), "_source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sources.withColumn("_level", left / weight_left)
        .withColumn("target", F.least(limit.cast("double"), F.max("_level").over(everything) * F.col("weight")))
        .drop("_level")
    )


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Add ``weight``: 1, 2, 3 and again, over sources in code-point order with the null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % 3 + 1)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | None = None,
    keep: Sequence[str] = ("doc_id",),
    seed: int = 17,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``weights`` has (source, weight), one positive weight for every source;
    by default sources weigh 1, 2, 3 in turn. Returns the ``keep`` columns and
    size (words), source_size, target (words of the source the mix wants) and
    taken (words of the document the mix takes; over size if it repeats, never
    over ``max_repeats`` times size). ``keep`` must not use those four names.

    Null and empty texts have size 0 and nothing is taken from them. Rows that
    repeat are separate documents. A null source is a source of its own. The
    result depends on the rows and the seed only. No document rows, no result
    rows.
    """
    checkpoint_root(documents.sparkSession)
    # Documents without an id are placed by their texts.
    text_place = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))

    def measured(columns: Sequence[str]) -> DataFrame:
        return documents.select(
            F.struct(*[F.col(c) for c in columns]).alias("_row"), F.col("source"), _key("source").alias("_source"),
            F.xxhash64(F.lit(seed), "doc_id", text_place).alias("_place"), count_words(F.col("text")).alias("size"),
        )

    sizes = measured(["doc_id"]).checkpoint()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # Sources of several shards: at most one row for every ``shard_words`` words of the corpus.
    large = sizes.groupBy("_source").agg(F.ceil(F.sum("size") / shard_words).alias("_shards")).where("_shards > 1").checkpoint()
    # Handed to every task while they are few, so that rows of a large source stay spread.
    if large.count() <= BROADCAST_SOURCES:
        large = F.broadcast(large)

    def sharded(rows: DataFrame) -> DataFrame:
        # Hashing again keeps the shard apart from the order within it.
        shard = F.pmod(F.xxhash64("_place"), F.coalesce("_shards", F.lit(1)))
        return rows.join(large, "_source", "left").withColumn("_shard", shard).drop("_shards")

    shards = sharded(sizes).groupBy("_source", "_shard").agg(
        F.first("source").alias("source"), F.sum("size").alias("shard_size")
    )
    sources = shards.groupBy("_source").agg(F.first("source").alias("source"), F.sum("shard_size").alias("source_size"))
    if weights is None:
        weighted = cycled_weights(sources)
    else:
        weighted = sources.join(weights.select(_key("source").alias("_source"), "weight"), "_source")
    targets = source_targets(weighted, max_repeats).withColumn("_blocks", F.lit(round(total / block_words)))
    shares = apportion(targets, "target", "_blocks", "_source").select(
        "_source", "source_size", "target", F.col("won").alias("_blocks")
    )
    quotas = apportion(
        shards.select("_source", "_shard", "shard_size").join(shares, "_source"),
        "shard_size", "_blocks", "_shard", ["_source"],
    ).withColumn("_words", F.least(F.col("won") * block_words, F.col("shard_size") * max_repeats))

    line = Window.partitionBy("_source", "_shard").orderBy("_place", "size").rowsBetween(Window.unboundedPreceding, -1)
    lines = sizes if list(keep) == ["doc_id"] else measured(keep)
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("_words") / F.col("shard_size"))).otherwise(0)
    return (
        sharded(lines)
        .join(quotas.select("_source", "_shard", "shard_size", "source_size", "target", "_words"), ["_source", "_shard"])
        .withColumn("_before", F.coalesce(F.sum("size").over(line), F.lit(0)))
        .withColumn("_rest", F.col("_words") - rounds * F.col("shard_size") - F.col("_before"))
        .select(
            "_row.*", "size", "source_size", "target",
            (rounds * F.col("size") + F.greatest(F.least(F.col("_rest"), F.col("size")), F.lit(0))).cast("long").alias("taken"),
        )
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, rounded to whole documents.

    Columns are those of ``documents``. At most one document a shard is taken
    in part, so rounding moves a source by less than a document a shard.
    """
    columns = documents.columns
    packed = documents.select("doc_id", "text", "source", F.struct(*columns).alias("document"))
    mixed = mix_sources(packed, keep=["document"], **options)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).select("document.*")
