"""Hard negatives for contrastive training, mined from labelled vectors.

A hard negative lies almost as close to an anchor as one of its positives, but
carries another label. Every anchor is scored against all rows, in blocks of
bounded size: each block of anchors meets each block of rows as two matrices.

What leaves a block is shuffled by anchor and sorted by falling score within
each partition. One pass over the sorted rows then finds all negatives: a
positive opens a window that reaches down to a share of its score, and the
rows that follow fall into the windows still open. No anchor's rows are ever
held together. Only the first few rows of a window can be reported, so a block
sends on no more than that for each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root

POSITIVES = 5
NEGATIVES = 5
#: A negative's score lies between these percentages of the positive's.
WINDOW = (80, 100)
SCALE = 256
BLOCK_ROWS = 2048
#: Anchors scored at a time within a block.
ANCHOR_ROWS = 256
FOUND = "anchor bigint, score bigint, id bigint"
MINED = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
)


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-numbered vectors of a block's rows."""
    vectors = rows.field("vector")
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return (
        rows.field("id").to_numpy(), rows.field("label").to_numpy(),
        np.floor(flat.astype(float) * SCALE).reshape(len(rows), -1),
    )


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All products of the rows of ``a`` and ``b``, exact for results below 2**63."""
    most = a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    if most < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _score_blocks(batches: Iterator[pa.RecordBatch], pick) -> Iterator[pa.RecordBatch]:
    """Hand each anchor, with the rows of a block by falling score, to ``pick`` and gather what it returns."""
    for batch in batches:
        for k in range(len(batch)):
            ids, labels, vectors = _matrix(batch["rows"].slice(k, 1).flatten())
            order = np.argsort(ids, kind="stable")
            ids, labels, vectors = ids[order], labels[order], vectors[order]
            anchors = batch["anchors"].slice(k, 1).flatten()
            own_ids, own_labels, own = _matrix(anchors)
            owners, scores, found = [], [], []
            for a in range(0, len(own), ANCHOR_ROWS):
                products = inner_products(own[a : a + ANCHOR_ROWS], vectors)
                # Ties keep the order of ids.
                falling = np.argsort(-products, axis=1, kind="stable")
                for i, (row, at) in enumerate(zip(products, falling), a):
                    chosen = pick(anchors, i, own_ids[i], own_labels[i], row[at], ids[at], labels[at])
                    owners.append(np.full(len(chosen), own_ids[i]))
                    scores.append(row[at][chosen])
                    found.append(ids[at][chosen])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64)) for c in (owners, scores, found)], ["anchor", "score", "id"]
            )


def _nearest_positives(most: int):
    def pick(_, i, anchor, label, scores, ids, labels):
        return np.flatnonzero((labels == label) & (ids != anchor))[:most]

    return pick


def _first_in_windows(most: int, window: tuple[int, int]):
    low, high = window

    def pick(anchors, i, anchor, label, scores, ids, labels):
        others = np.flatnonzero(labels != label)
        falling = scores[others]
        chosen = set()
        for positive in anchors.field("positives")[i].values.to_numpy():
            begins = np.searchsorted(-100 * falling, -high * positive)
            for k in others[begins : begins + most].tolist():
                if 100 * scores[k] >= low * positive:
                    chosen.add(k)
        return np.array(sorted(chosen), np.int64)

    return pick


def _open_windows(batches: Iterator[pa.RecordBatch], most: int, window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Negatives of rows that come sorted by anchor, falling score, positives first, and id."""
    low, high = window
    current, open_ = None, []
    for batch in batches:
        out = []
        for anchor, score, negative, row in zip(*(batch[c].to_pylist() for c in ("anchor", "score", "negative", "id"))):
            if anchor != current:
                current, open_ = anchor, []
            if not negative:
                open_.append([row, score, 0])
                continue
            # Scores fall, so a window left once is left for good.
            open_ = [w for w in open_ if w[2] < most and 100 * score >= low * w[1]]
            for w in open_:
                if 100 * score <= high * w[1]:
                    w[2] += 1
                    out.append((anchor, w[0], w[2], row, w[1], score))
        if out:
            columns = [pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(zip(*out))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in MINED.split(", ")])


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The hardest negatives of each anchor's nearest positives.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` chooses the
    anchors among them. A score is the inner product of two vectors whose
    components were multiplied by 256 and rounded down: whole numbers, so that
    every machine gives the same order. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each of
    them the result lists, from rank 1, the first ``negatives`` rows of other
    labels whose score lies within ``window`` percent of the positive's.
    Smaller ids come first where scores are equal. ``window`` ends at 100 or less.

    Rows without id or label, and vectors that are null, empty or hold a null
    or non-finite component, take no part. Of rows that share an id the one
    with the smallest label and vector counts. Vectors of different lengths do
    not meet. Anchors without positives, and positives without a negative in
    reach, have no rows. Other columns are ignored.
    """
    if not 0 <= window[0] <= window[1] <= 100:
        raise ValueError("window must lie between 0 and 100 percent")
    checkpoint_root(vectors.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(
            F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
            F.col("embedding").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
        .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("id", "row.*").withColumn("size", F.size("vector")).checkpoint()
    )
    total, anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    n_blocks, anchor_blocks = -(-total // block_rows) or 1, -(-anchors // block_rows) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    row = F.struct("id", "label", "vector")
    blocks = rows.groupBy("size", block(n_blocks).alias("block")).agg(F.collect_list(row).alias("rows")).checkpoint()

    def scored(anchors: DataFrame, columns: Column, pick) -> DataFrame:
        """What ``pick`` chooses from every meeting of a block of anchors with a block of rows."""
        grouped = anchors.groupBy("size", block(anchor_blocks).alias("part")).agg(F.collect_list(columns).alias("anchors"))
        everywhere = grouped.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).drop("part")
        # A few blocks make little data but much work, so they are spread by number, not by bytes.
        spread = (min(4 * n_blocks, 1 << 15), "size", "block")
        return everywhere.repartition(*spread).join(blocks.repartition(*spread), ["size", "block"]).select(
            "anchors", "rows"
        ).mapInArrow(lambda batches: _score_blocks(batches, pick), FOUND)

    chosen = rows.where("is_anchor")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.col("score").desc(), "id"))
    nearest = (
        scored(chosen, row, _nearest_positives(positives))
        .withColumn("place", place).where(F.col("place") <= positives).drop("place").checkpoint()
    )
    reach = nearest.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("positives"))
    near = scored(chosen.join(reach, "id"), F.struct("id", "label", "vector", "positives"), _first_in_windows(negatives, window))
    both = nearest.withColumn("negative", F.lit(False)).union(near.withColumn("negative", F.lit(True)))
    return (
        both.repartition("anchor").sortWithinPartitions("anchor", F.col("score").desc(), "negative", "id")
        .mapInArrow(lambda batches: _open_windows(batches, negatives, window), MINED)
    )
