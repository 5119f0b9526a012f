"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves of trees, a tree per value of one column, and the trees' roots
are leaves of a last tree. Whoever holds a row and its proof can compute the
root again and so check that the row is unchanged, without the other rows.

Every node is labelled with the interval of leaf ranks it covers. A node's
ancestors are the nodes whose intervals contain its own, and its siblings are
what its parent's interval leaves when its own is taken away. Levels are
handled in buckets: nodes are gathered under the ancestor that covers them at
the top of the bucket, at most ``BUCKET_NODES`` at a time, and a tree of any
size takes a few such steps, each on a far smaller table than the one before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.contract import assign_ids
from meterflow.session import checkpoint_root

FANOUT = 2
BUCKET_NODES = 1024
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each written with its length so that no two rows read alike; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _height(size: int, fanout: int) -> int:
    """Levels between the leaves of a tree and its root."""
    levels = 0
    while size > 1:
        size, levels = -(-size // fanout), levels + 1
    return levels


def _climb(digests: list[str], levels: int, fanout: int) -> tuple[str, pa.Array]:
    """The node ``levels`` above some neighbouring nodes, and each node's proof up to it."""
    n, before, after, places = len(digests), [], [], []
    rank = np.arange(n)
    for _ in range(levels):
        places.append(rank + len(before))
        parents = []
        for k in range(0, len(digests), fanout):
            run = digests[k : k + fanout]
            parents.append(hashlib.sha256("".join(run).encode()).hexdigest())
            before += ["".join(run[:i]) for i in range(len(run))]
            after += ["".join(run[i + 1 :]) for i in range(len(run))]
        digests, rank = parents, rank // fanout
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    order = np.stack(places, axis=1).ravel() if places else np.zeros(0, np.int64)
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * levels)
    return digests[0], pa.ListArray.from_arrays(offsets, steps.take(pa.array(order)))


def _last_tree(subroots: DataFrame, fanout: int) -> DataFrame:
    """Ancestors of the trees' roots: leaves, in the order of the trees' values, of a tree of their own."""
    subroots = subroots.select("tree", "first", "digest", F.struct("tree", "row").alias("row"))
    numbered = assign_ids(subroots, -1, ["tree"]).checkpoint()
    n = numbered.count()
    leaves = numbered.select(F.lit(0).alias("tree"), F.lit(n).cast("long").alias("size"), F.col("id").alias("first"), "digest", "row")
    return _with_ancestors(leaves, n, fanout, last=True).select(
        "row.tree", F.lit(0).cast("long").alias("first"), "digest", "row.row", F.col("digest").alias("subroot"), "root", "proof"
    )


def _with_ancestors(nodes: DataFrame, largest: int, fanout: int, last: bool = False) -> DataFrame:
    """Add subroot, root and proof to the nodes of many trees.

    ``nodes`` has tree, size (of its tree), first (the node's rank, from 0),
    digest and row, which is passed on; ``largest`` is the greatest size.
    """
    if largest <= 1:
        if not last:
            return _last_tree(nodes, fanout)
        root = F.col("digest")
        return nodes.select("tree", "first", "digest", "row", root.alias("subroot"), root.alias("root"), F.array().cast(PROOF).alias("proof"))
    levels = max(1, _height(BUCKET_NODES + 1, fanout) - 1)
    width = fanout**levels
    kinds = {c: nodes.schema[c].dataType.simpleString() for c in ("tree", "row")}
    runs = (
        nodes.groupBy("tree", "size", F.floor(F.col("first") / width).alias("first"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("first").alias("rank"), "digest", "row"))).alias("nodes"))
        .checkpoint()
    )

    def climbed(batch: pa.RecordBatch):
        for k, size in enumerate(batch["size"].to_pylist()):
            run = batch["nodes"].slice(k, 1).flatten()
            yield k, run, *_climb(run.field("digest").to_pylist(), min(levels, _height(size, fanout)), fanout)

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "tree": batch["tree"], "size": pa.array(-(-batch["size"].to_numpy() // width)), "first": batch["first"],
                "digest": pa.array([top for _, _, top, _ in climbed(batch)], pa.string()),
            })

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, run, _, proof in climbed(batch):
                times = pa.array(np.full(len(run), k))
                yield pa.RecordBatch.from_pydict({
                    "tree": batch["tree"].take(times), "first": run.field("rank"), "digest": run.field("digest"),
                    "row": run.field("row"), "own": proof, **{c: batch[c].take(times) for c in ("subroot", "root", "further")},
                })

    parents = runs.mapInArrow(tops, f"tree {kinds['tree']}, size bigint, first bigint, digest string")
    # Each run has one ancestor at the top of the bucket, whose interval is the run's.
    above = _with_ancestors(parents.withColumn("row", F.lit(0)), -(-largest // width), fanout, last).select(
        F.col("tree").alias("_tree"), F.col("first").alias("_first"), "subroot", "root", F.col("proof").alias("further")
    )
    contained = runs["tree"].eqNullSafe(above["_tree"]) & (runs["first"] == above["_first"])
    return runs.join(above, contained).select("tree", "size", "nodes", "subroot", "root", "further").mapInArrow(
        proofs,
        f"tree {kinds['tree']}, first bigint, digest string, row {kinds['row']}, own {PROOF}, subroot string, root string, further {PROOF}",
    ).select("tree", "first", "digest", "row", "subroot", "root", F.concat("own", "further").alias("proof"))


def dataset_manifest(
    documents: DataFrame,
    columns: Sequence[str] = COLUMNS,
    tree: str = "lang",
    order: str = "doc_id",
    keep: Sequence[str] = (),
    fanout: int = FANOUT,
) -> DataFrame:
    """Leaf, subroot, root and proof of every row.

    A leaf is the digest of a row's ``columns``. The leaves of each value of
    ``tree`` are ordered by ``order``; every ``fanout`` neighbours are hashed
    together, level by level, until one node remains: the subroot. Subroots,
    ordered by their value, are joined to the root the same way. A proof lists
    for each level the siblings before and after the row's own node. Returns
    ``order``, the ``keep`` columns, leaf, subroot, root and proof.

    Null is a value like others and comes first. Rows that tie in ``order`` are
    placed by their leaves, so repeated rows have one each and the root depends
    on the rows alone. No rows, no result.
    """
    if fanout < 2:
        raise ValueError("fanout must be 2 or more")
    checkpoint_root(documents.sparkSession)
    kept = [order, *keep]
    leaves = documents.select(
        F.col(tree).alias("tree"), F.col(order).alias("order"), row_digest(columns).alias("digest"),
        F.struct(*[F.col(c).alias(f"c{k}") for k, c in enumerate(kept)]).alias("row"),
    ).checkpoint()
    ranked = assign_ids(leaves, -1, ["tree", "order", "digest"])
    trees = ranked.groupBy(F.col("tree").alias("_tree")).agg(F.min("id").alias("start"), F.count(F.lit(1)).alias("size")).checkpoint()
    nodes = ranked.join(trees, ranked["tree"].eqNullSafe(trees["_tree"])).select(
        "tree", "size", (F.col("id") - F.col("start")).alias("first"), "digest", "row"
    )
    largest = trees.agg(F.max("size")).first()[0] or 0
    return _with_ancestors(nodes, largest, fanout).select(
        *[F.col(f"row.c{k}").alias(c) for k, c in enumerate(kept)], F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )
