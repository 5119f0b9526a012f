"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Fingerprints link when they differ in few bits. Pairs to look at come from
shared parts: with the 64 bits in six blocks, fingerprints that differ in up
to three bits agree on at least three whole blocks, so they meet in one of 20
tables keyed by three blocks. Among those that meet, distances to a set of
reference fingerprints are looked up. By the triangle inequality two
fingerprints are at least as far apart as their distances to any reference
differ, which discards most pairs before the bits themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import slices
from meterflow.llm.components import connected_components
from meterflow.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 16
BLOCKS = 6
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is 1 if it is set in over half the hashes of its word shingles.

    ASCII letters are lower-cased; words are parted by ASCII white space.
    Fewer words than a shingle make one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for a in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[a : a + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": pa.array(found.view(np.int64))})


def _pivots() -> np.ndarray:
    """Reference fingerprints spread over the space: consecutive hashes."""
    return np.array([xxhash.xxh64_intdigest(k.to_bytes(8, "little")) for k in range(PIVOTS)], np.uint64)


def _near_links(prints: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that join all fingerprints reachable from each other in steps of ``max_bits``.

    Each fingerprint is compared with those not reached yet, so a dense group
    yields one link a member, not all its pairs.
    """
    from_, to = [], []
    left = np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.arange(len(left))
            for distances in table:
                near = near[np.abs(distances[left[near]] - distances[x]) <= max_bits]
            near = near[np.bitwise_count(prints[left[near]] ^ prints[x]) <= max_bits]
            reached = left[near].tolist()
            from_ += [x] * len(reached)
            to += reached
            queue += reached
            left = np.delete(left, near)
    return from_, to


def _bucket_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with equal keys; rows come sorted by key."""
    pivots, held = _pivots(), None

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        part, key, prints, nodes = rows
        ends = np.flatnonzero((np.diff(key) != 0) | (np.diff(part) != 0)) + 1
        starts, ends = np.concatenate([[0], ends]), np.concatenate([ends, [len(key)]])
        shared = np.flatnonzero(ends - starts > 1)
        a, b = [], []
        for i, j in zip(starts[shared].tolist(), ends[shared].tolist()):
            own = prints[i:j]
            table = np.bitwise_count(own[None, :] ^ pivots[:, None]).astype(np.int8)
            x, y = _near_links(own, table, max_bits)
            a += nodes[i:j][x].tolist()
            b += nodes[i:j][y].tolist()
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    for batch in batches:
        rows = [batch[c].to_numpy(zero_copy_only=False) for c in ("part", "key", "fingerprint", "node")]
        rows[2] = rows[2].view(np.uint64)
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        if not len(rows[0]):
            continue
        # The last run may go on in the next batch.
        last = np.flatnonzero((rows[1] != rows[1][-1]) | (rows[0] != rows[0][-1]))
        cut = int(last[-1]) + 1 if len(last) else 0
        held = [x[cut:] for x in rows]
        if cut:
            yield links([x[:cut] for x in rows])
    if held is not None and len(held[0]):
        yield links(held)


def _block_keys(max_bits: int) -> list[int]:
    """Masks of the blocks that two fingerprints within ``max_bits`` must share, one for each choice of blocks."""
    edges = [round(64 * k / BLOCKS) for k in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits
    (up to 5); component_id is the smallest doc_id reachable over links, the
    document's own included. Equal fingerprints are one node, so copies cost
    one row each. Texts without words share fingerprint 0 and link like
    others. Rows without a doc_id have a fingerprint but a null component
    unless another document with their fingerprint names it. Repeated rows
    each keep their row; other columns are ignored.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must lie between 0 and {BLOCKS - 1}")
    checkpoint_root(documents.sparkSession)
    prints = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _fingerprints(batches, shingle_words), "doc_id bigint, fingerprint bigint"
    ).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()

    masks = F.array(*[F.lit(m).cast("long") for m in _block_keys(max_bits)])
    keyed = nodes.select("fingerprint", "node", F.posexplode(masks).alias("part", "mask")).select(
        "part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint", "node"
    )
    links = (
        keyed.repartition("part", "key").sortWithinPartitions("part", "key")
        .mapInArrow(lambda batches: _bucket_links(batches, max_bits), "a bigint, b bigint")
    )
    named = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
