"""Benchmark decontamination with spaced seeds.

A mask looks at some of the words in a window and ignores the others, so two
passages still meet when the words that differ fall on ignored places. The
masks below together find every stretch of eight words or more that begins and
ends with equal words and has up to a fifth of its words substituted. Hashes of
masked benchmark windows are joined with those of the documents. Around each meeting point the two texts are laid side by side, and
a match counts only where enough of the aligned words are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import slices, word_hashes
from meterflow.llm.keytable import key_table, may_contain
from meterflow.session import checkpoint_root

MASKS = (
    (0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7), (0, 2, 3, 4, 7), (0, 4, 5, 6, 7), (0, 1, 2, 4, 5, 7), (0, 2, 3, 5, 6, 7),
)
SPAN = 8
MIN_WORDS = 13
MIN_EQUAL = 0.8
ODD = np.uint64(0x9E3779B97F4A7C15)


def masked_hashes(words: np.ndarray, mask: tuple[int, ...], number: int, span: int = SPAN) -> np.ndarray:
    """One hash for each window of ``span`` words, of the words that the mask looks at."""
    n = len(words) - span + 1
    h = np.full(max(n, 0), number + 1, np.uint64)
    for place in mask:
        h = (h ^ words[place : place + len(h)]) * ODD
        h ^= h >> np.uint64(29)
    return h


def _windows(words: np.ndarray, ends: np.ndarray, span: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """For each window start over all texts: its text's number, and whether the window stays within it."""
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    n = max(len(words) - span + 1, 0)
    return text[:n], text[:n] == text[span - 1 :][:n]


def _patterns(short: Iterable[int]) -> list[tuple[tuple[int, ...], int, int]]:
    """(mask, number, window size) of all masks, and of whole windows as long as the ``short`` items."""
    masks = [(mask, number, SPAN) for number, mask in enumerate(MASKS)]
    return masks + [(tuple(range(n)), len(MASKS) + n, n) for n in short]


def _item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ends = word_hashes(batch["text"])
        sizes = np.diff(ends, prepend=0)
        starts = ends - sizes
        for mask, number, span in _patterns(range(1, SPAN)):
            text, inside = _windows(words, ends, span)
            if span < SPAN:
                inside = inside & (sizes[text] == span)
            keys, at = masked_hashes(words, mask, number, span)[inside], np.flatnonzero(inside)
            yield pa.RecordBatch.from_pydict({
                "item": batch["item"].take(pa.array(text[at])),
                "item_at": pa.array((at - starts[text[at]]).astype(np.int32)),
                "span": pa.array(np.full(len(at), span, np.int32)),
                "key": pa.array(keys.view(np.int64)),
            })


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ends = word_hashes(batch["text"])
        parts = np.split(words, ends[:-1]) if len(ends) else []
        yield pa.RecordBatch.from_pydict(
            {"item": batch["item"], "item_words": pa.array([p.tobytes() for p in parts], pa.binary())}
        )


def _document_hits(batches: Iterator[pa.RecordBatch], seen, short: list[int], reach: int) -> Iterator[pa.RecordBatch]:
    """Stretches of documents around windows whose hash may be a benchmark's.

    ``reach`` is the length of the longest item, so a stretch holds all that can
    be aligned with one. Windows with no more than twice as many words between
    them share a stretch.
    """
    for batch in slices(batches, "text"):
        words, ends = word_hashes(batch["text"])
        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        at, keys = [], []
        for mask, number, span in _patterns(short):
            h, (_, inside) = masked_hashes(words, mask, number, span), _windows(words, ends, span)
            hit = np.flatnonzero(inside & may_contain(seen.value, h))
            at.append(hit)
            keys.append(h[hit])
        at, keys = np.concatenate(at), np.concatenate(keys)
        if not len(at):
            continue
        order = np.argsort(at, kind="stable")
        at, keys = at[order], keys[order]
        new = np.flatnonzero((np.diff(at) > 2 * reach) | (np.diff(text[at]) > 0)) + 1
        starts = np.concatenate([[0], ends[:-1]])
        out: dict[str, list] = {k: [] for k in ("row", "start", "words", "keys", "at")}
        for a, b in zip([0, *new.tolist()], [*new.tolist(), len(at)]):
            row = text[at[a]]
            first = max(starts[row], at[a] - reach)
            out["row"].append(row)
            out["start"].append(first - starts[row])
            out["words"].append(words[first : min(ends[row], at[b - 1] + SPAN + reach)].tobytes())
            out["keys"].append(keys[a:b].view(np.int64))
            out["at"].append((at[a:b] - first).astype(np.int32))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"].take(pa.array(out["row"])),
            "start": pa.array(out["start"], pa.int64()),
            "words": pa.array(out["words"], pa.binary()),
            "keys": pa.array(out["keys"], pa.list_(pa.int64())),
            "at": pa.array(out["at"], pa.list_(pa.int32())),
        })


def best_overlap(equal: np.ndarray, min_equal: float = MIN_EQUAL) -> tuple[int, int]:
    """(start, end) of the longest stretch that begins and ends with equal words and has ``min_equal`` of them equal."""
    score = np.concatenate([[0.0], np.cumsum(equal - min_equal)]) + 1e-9 * np.arange(len(equal) + 1)
    # A stretch from i to j holds enough equal words if score[j] >= score[i]: pair the lowest
    # scores so far with the highest still to come. Only equal words may begin or end it.
    lowest = np.minimum.accumulate(np.where(np.append(equal, False), score, np.inf))
    highest = np.maximum.accumulate(np.where(np.append(False, equal), score, -np.inf)[::-1])[::-1]
    best, i, j = (0, 0), 0, 0
    while j < len(score) and i < len(score):
        if highest[j] >= lowest[i]:
            if j - i > best[1] - best[0]:
                best = (i, j)
            j += 1
        else:
            i += 1
            j = max(i, j)
    return best


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep, start, length, same = [], [], [], []
        for k, (words, item, offset, begins) in enumerate(
            zip(*(batch[c].to_pylist() for c in ("words", "item_words", "shift", "start")))
        ):
            a, b = np.frombuffer(words, np.uint64), np.frombuffer(item, np.uint64)
            lo, hi = max(0, offset), min(len(a), len(b) + offset)
            equal = a[lo:hi] == b[lo - offset : hi - offset]
            i, j = best_overlap(equal)
            if j - i >= min(MIN_WORDS, len(b)):
                keep.append(k)
                start.append(begins + lo + i)
                length.append(j - i)
                same.append(int(equal[i:j].sum()))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"].take(pa.array(keep, pa.int64())),
            "item": batch["item"].take(pa.array(keep, pa.int64())),
            "start_word": pa.array(start, pa.int64()),
            "n_words": pa.array(length, pa.int64()),
            "n_equal": pa.array(same, pa.int64()),
        })


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, item_column: str = "item_id"
) -> DataFrame:
    """Passages that documents share with benchmark items.

    Words are compared in lower case without punctuation. A stretch counts from
    13 words, or the whole item if that is shorter, with at least 80 percent of
    the aligned words equal. Items under eight words count where they stand
    word for word. Of each item the longest such stretch is taken.

    One row per document and passage: doc_id, start_word, n_words, n_equal,
    n_items (items that share just this passage, say a common preamble) and
    item, the smallest of them.

    Null and empty texts overlap nothing. Rows that repeat a doc_id are
    reported together. Other columns are ignored.

    The benchmark's hashes reach the tasks as a bit table of fixed size (8 MB);
    windows that pass it are joined exactly.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    items = benchmark.select(F.col(item_column).alias("item"), "text").where("item is not null and text is not null")
    kind = items.schema["item"].dataType.simpleString()
    doc = documents.schema["doc_id"].dataType.simpleString()
    keys = items.mapInArrow(_item_keys, f"item {kind}, item_at int, span int, key bigint").checkpoint()
    reach = (keys.agg(F.max("item_at")).first()[0] or 0) + SPAN
    short = sorted(r[0] for r in keys.where(F.col("span") < SPAN).select("span").distinct().collect())
    seen = spark.sparkContext.broadcast(key_table(keys))

    hits = documents.select("doc_id", "text").mapInArrow(
        lambda batches: _document_hits(batches, seen, short, reach),
        f"doc_id {doc}, start bigint, words binary, keys array<bigint>, at array<int>",
    ).checkpoint().withColumn("stretch", F.monotonically_increasing_id())
    pairs = (
        hits.select("stretch", F.explode(F.arrays_zip("keys", "at")).alias("k"))
        .select("stretch", F.col("k.keys").alias("key"), F.col("k.at").alias("at"))
        .join(keys, "key")
        .select("stretch", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    words = items.mapInArrow(_item_words, f"item {kind}, item_words binary")
    aligned = pairs.join(hits.select("stretch", "doc_id", "start", "words"), "stretch").join(words, "item")
    found = aligned.select("doc_id", "item", "start", "words", "item_words", "shift").mapInArrow(
        _verified, f"doc_id {doc}, item {kind}, start_word bigint, n_words bigint, n_equal bigint"
    )
    longest = F.max(F.struct("n_words", "n_equal", (-F.col("start_word")).alias("before"))).alias("m")
    return (
        found.groupBy("doc_id", "item").agg(longest)
        .groupBy("doc_id", (-F.col("m.before")).alias("start_word"), "m.n_words")
        .agg(F.max("m.n_equal").alias("n_equal"), F.count(F.lit(1)).alias("n_items"), F.min("item").alias("item"))
    )
