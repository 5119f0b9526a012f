"""Removal of long byte strings that occur more than once in a corpus.

A window is a string of ``length`` bytes; it repeats if an equal one starts
anywhere else. Writing down every window would multiply the corpus, so windows
are told apart in groups:

1. Each window is assigned to an anchor: the 100-byte string inside it with the
   least hash. Equal windows have equal anchors at equal distances. Neighbouring
   windows mostly share an anchor and form a run.
2. Runs are counted by anchor, and by anchor and whole content. An anchor seen
   once has no repeating window. A content seen twice repeats as a whole.
3. Only what is left undecided, runs with equal anchors but unequal contents, is
   cut into stretches of eight windows and then into single windows, each
   counted the same way. One place stands for all copies of a content, and is
   joined to its own document.

Every step is a count by hash, combined before it is shuffled, so a passage
that a third of all documents share is no burden to any one task. Texts are
stored once, bucketed by row, so that what is found out about a document comes
to its text and not the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import ranges, slices
from meterflow.llm.keytable import key_table, may_contain
from meterflow.session import checkpoint_root, new_work_dir

LENGTH = 400
ANCHOR = 100
STRETCH = 8
LEVELS = 3
#: What tells rows apart: a hash of their id and text, and the size of the text.
ROW = ["row", "n_bytes"]
BUCKET_BYTES = 128 << 20
#: Longer texts are read in overlapping parts of this many windows.
PART = 1 << 20
BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(30))


_powers: list[np.ndarray] = []


def powers() -> list[np.ndarray]:
    """A random odd number per byte value, and powers of the base and of its inverse, modulo 2**64; made once a task."""
    if not _powers:
        _powers.append(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1))
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(PART + 5 * LENGTH + 1, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


class _Text:
    """Hashes of any substring of a byte string, from running sums."""

    def __init__(self, data: np.ndarray):
        values, steps, self.inverse = powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * steps[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def _runs(text: _Text, n: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each run, and its anchor's place."""
    at = np.arange(n - ANCHOR + 1)
    width = length - ANCHOR + 1
    low = np.uint64((1 << 21) - 1)
    # The place breaks ties towards the left, alike in equal windows.
    keys = (text.hashes(at, at + ANCHOR) & ~low) | at.astype(np.uint64)
    padded = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - length + 1
    least = np.minimum(from_right[:windows], from_left[width - 1 : width - 1 + windows])
    anchors = (least & low).astype(np.int64)
    cuts = np.flatnonzero(np.diff(anchors)) + 1
    first = np.concatenate([[0], cuts])
    return first, np.concatenate([cuts - 1, [windows - 1]]), anchors[first]


def _levels(data: np.ndarray, row: int, length: int, undecided: list[np.ndarray], last_only: bool):
    """(group, content, place, first, last) of the stretches of each level.

    Level 0 has every run. Each further level cuts up those stretches of the
    level before whose places are listed as ``undecided``. With ``last_only``
    only the deepest level is given.
    """
    text = _Text(data)
    first, last, anchor = _runs(text, len(data), length)
    for level in range(len(undecided) + 1):
        if level == 0:
            group = text.hashes(anchor, anchor + ANCHOR)
        else:
            chosen = np.isin(place, undecided[level - 1])
            if not chosen.any():
                return
            first, last, anchor = first[chosen], last[chosen], anchor[chosen]
            size = STRETCH if level == 1 else 1
            # Borders lie at fixed distances from the anchor, so they agree between texts.
            low, high = (anchor - last) // size, (anchor - first) // size
            owner = np.repeat(np.arange(len(first)), high - low + 1)
            near = ranges(low, high - low + 1) * size
            anchor = anchor[owner]
            first, last = np.maximum(first[owner], anchor - near - size + 1), np.minimum(last[owner], anchor - near)
            # What all windows of the stretch have in common; single windows are told apart by their content.
            core = (anchor - near, anchor - near - size + 1 + length) if size > 1 else (anchor, anchor + ANCHOR)
            group = text.hashes(*core)
        shape = (anchor - first).astype(np.uint64) * np.uint64(BASE) + (last - first).astype(np.uint64)
        content = mix(text.hashes(first, last + length) ^ mix(shape + np.uint64(level + 1)))
        place = mix(np.uint64(row) ^ mix(first.astype(np.uint64) + np.uint64(1 + level)))
        if not last_only or level == len(undecided):
            yield group + np.uint64(level), content, place, first, last


def _parts(batches: Iterator[pa.RecordBatch], length: int):
    """(row hash, row number, offset, bytes) of each part of each text with a window, by batch."""
    for batch in slices(batches, "text"):
        found = []
        rows = batch["row"].to_numpy(zero_copy_only=False).view(np.uint64)
        for k, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            data = np.frombuffer(text or b"", np.uint8)
            for a in range(0, len(data) - length + 1, PART):
                found.append((int(mix(rows[k : k + 1] + np.uint64(a))[0]), k, a, data[a : a + PART + length - 1]))
        yield batch, found


def _undecided(batch: pa.RecordBatch, k: int, levels: int) -> list[np.ndarray]:
    """Places in a document that are still undecided, per level."""
    lists = (batch[f"undecided_{level}"][k].values for level in range(levels))
    return [np.zeros(0, np.uint64) if x is None else x.to_numpy().view(np.uint64) for x in lists]


def _stretches(batches: Iterator[pa.RecordBatch], length: int, level: int) -> Iterator[pa.RecordBatch]:
    """group, content and place of every stretch of a level, with the row it lies in."""
    for batch, found in _parts(batches, length):
        out, rows = [], []
        for row, k, _, data in found:
            for group, content, place, _, _ in _levels(data, row, length, _undecided(batch, k, level), True):
                out.append((group, content, place))
                rows.append(np.full(len(group), k))
        if out:
            rows = pa.array(np.concatenate(rows))
            columns = [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays(
                [*columns, batch["row"].take(rows), batch["n_bytes"].take(rows)], ["group", "content", "place", "row", "n_bytes"]
            )


def _repeats(batches: Iterator[pa.RecordBatch], length: int, repeated) -> Iterator[pa.RecordBatch]:
    """Stretches of all levels whose content may repeat, with the bytes they cover."""
    for batch, found in _parts(batches, length):
        out = []
        for row, k, offset, data in found:
            for group, content, _, first, last in _levels(data, row, length, _undecided(batch, k, LEVELS - 1), False):
                hit = may_contain(repeated.value, content)
                n = int(hit.sum())
                out.append((np.full(n, k), group[hit], content[hit], first[hit] + offset, last[hit] + offset + length))
        if out:
            k, group, content, start, end = map(np.concatenate, zip(*out))
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"].take(pa.array(k)), "n_bytes": batch["n_bytes"].take(pa.array(k)),
                "group": pa.array(group.view(np.int64)), "content": pa.array(content.view(np.int64)),
                "start": pa.array(start), "end": pa.array(end),
            })


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        kept, spans = [], []
        covered = batch["covered"]
        for k, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            text, found = text or b"", covered[k].values
            if found is None or not len(found):
                kept.append(text)
                spans.append([])
                continue
            start, end = (found.field(c).to_numpy() for c in ("start", "end"))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(start[1:] > reach[:-1]) + 1
            runs = list(zip(start[[0, *new]].tolist(), reach[[*(new - 1), -1]].tolist()))
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in runs])
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()),
        })


def _stored_by_row(texts: DataFrame) -> DataFrame:
    """The texts as stored once in buckets by row, which joins on ``ROW`` read without moving them again."""
    spark = texts.sparkSession
    folder = new_work_dir(spark, "texts-by-row")
    size = texts.agg(F.sum("n_bytes")).first()[0] or 0
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(most, max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES))
    name = f"texts_by_row_{folder.rpartition('/')[2]}"
    texts.repartition(buckets, *ROW).write.bucketBy(buckets, *ROW).option("path", folder).saveAsTable(name)
    stored = spark.table(name)
    # The frame keeps the buckets in mind; the catalog need not keep the name, and the files stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes that lie in a repeated string of ``length`` bytes.

    Returns doc_id, n_bytes, removed (array of start and end, maximal runs in
    order) and kept (the remaining bytes; a cut may fall inside a character).
    Strings are judged on the input: every copy of a repeated passage goes,
    the first included. Matches never cross documents and may overlap. A null
    text counts as empty. Texts shorter than ``length`` stay whole. Repeated
    rows are copies of each other. Other columns are ignored. ``length`` must
    be over 200 and at most 2000.
    """
    if not 2 * ANCHOR < length <= 5 * LENGTH:
        raise ValueError("length must be over 200 and at most 2000")
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = _stored_by_row(documents.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    ))
    read = texts.where(F.col("n_bytes") >= length).select("text", *ROW)
    undecided, repeated = None, None
    for level in range(LEVELS):
        # From the second level on only documents with something undecided are read.
        source = read if level == 0 else read.join(
            undecided.where(F.col(f"undecided_{level - 1}").isNotNull()).hint("shuffle_hash"), ROW
        )
        stretches = source.mapInArrow(
            lambda batches, level=level: _stretches(batches, length, level), "group bigint, content bigint, place bigint, row bigint, n_bytes bigint"
        )
        contents = stretches.groupBy("group", "content").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("place", *ROW)).alias("at")
        ).checkpoint()
        twice = contents.where("n > 1").select("group", "content")
        repeated = twice if repeated is None else repeated.union(twice)
        if level < LEVELS - 1:
            mixed = contents.groupBy("group").agg(
                F.count(F.lit(1)).alias("k"), F.min("n").alias("least")
            ).where("k > 1 and least = 1").select("group")
            places = contents.join(mixed, "group").select("at.*").groupBy(*ROW).agg(F.collect_list("place").alias(f"undecided_{level}"))
            undecided = (places if undecided is None else undecided.join(places, ROW, "left")).checkpoint()

    # The table spares rows that cannot repeat; were it full, each run would send one.
    seen = spark.sparkContext.broadcast(key_table(repeated, "content"))
    covered = (
        read.join(undecided.hint("shuffle_hash"), ROW, "left")
        .mapInArrow(
            lambda batches: _repeats(batches, length, seen),
            "row bigint, n_bytes bigint, group bigint, content bigint, start bigint, end bigint",
        )
        .join(repeated, ["group", "content"], "left_semi")
        .groupBy(*ROW).agg(F.collect_set(F.struct("start", "end")).alias("covered"))
    )
    return texts.join(covered.hint("shuffle_hash"), ROW, "left").select("doc_id", "text", "n_bytes", "covered").mapInArrow(
        _cut,
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, "
        "removed array<struct<start: bigint, end: bigint>>, kept binary",
    )
