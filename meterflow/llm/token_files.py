"""Token ids of a corpus in compact binary files with access to single documents.

Ids are 32-bit little-endian integers. Each document is a zstandard frame of
its own, compressed with a dictionary trained on id arrays of the corpus, so a
short document can be read alone and still compresses well. A file holds:

    frames, one after the other
    index: Arrow stream of doc_id, offset (of the frame), n_tokens
    24 bytes: place of the index, dictionary hash (each 8 bytes), b"TOKENS01"

The dictionary lies beside the files, named by its hash. ``files.parquet`` in
the same folder lists the files in document order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.batches import slices
from meterflow.llm.storage import new_file, open_file, open_store
from meterflow.llm.tokenizer import ENCODED_BYTES, encoder

MAGIC = b"TOKENS01"
FOOTER = "<QQ8s"
FOOTER_BYTES = struct.calcsize(FOOTER)
SAMPLE_DOCUMENTS = 1000
SAMPLE_IDS = 4096
DICTIONARY_BYTES = 64 << 10
LISTED = "file string, first_id {id}, n_documents bigint, n_tokens bigint"


def _id_arrays(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, most: int | None = None):
    """(batch, serialized ids per text) with the end id appended."""
    encode = encoder(tokenizer).encode
    for batch in slices(batches, "text", ENCODED_BYTES):
        ids, counts = encode(batch["text"])
        ends = np.cumsum(counts)
        yield batch, [
            np.append(ids[a:b] if most is None else ids[a : min(b, a + most)], np.uint32(end_id)).astype("<u4").tobytes()
            for a, b in zip((ends - counts).tolist(), ends.tolist())
        ]


def _train(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> str:
    """Train the shared dictionary on a bounded sample of documents; returns its file name."""
    rows = documents.count()
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rows // SAMPLE_DOCUMENTS))) == 0)

    def serialized(batches):
        for _, found in _id_arrays(batches, tokenizer, end_id, SAMPLE_IDS):
            yield pa.RecordBatch.from_pydict({"ids": pa.array(found, pa.binary())})

    samples = [r["ids"] for r in sample.select("text").mapInArrow(serialized, "ids binary").limit(2 * SAMPLE_DOCUMENTS).collect()]
    try:
        data = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        # Too few documents to train on: their ids themselves serve as dictionary.
        data = b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)
    name = f"{folder}/{xxhash.xxh64_hexdigest(data)}.dictionary"
    store, path = open_store(name)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as f:
        f.write(data)
    return name


def _dictionary(name: str) -> zstandard.ZstdCompressionDict:
    with open_file(name) as f:
        data = f.read()
    if xxhash.xxh64_hexdigest(data) != name.rpartition("/")[2].partition(".")[0]:
        raise ValueError(f"{name} does not match its hash")
    return zstandard.ZstdCompressionDict(data)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text and write its ids to ``folder`` in ascending doc_id order; returns the list of files.

    ``end_id`` is appended to each document. A null text counts as empty and
    has the end id alone. Rows without doc_id come first; repeated ids stay
    side by side. An empty table gives no file. Columns other than doc_id and
    text are ignored.
    """
    documents = documents.select("doc_id", "text")
    dictionary = _train(documents, folder, tokenizer, end_id)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f, index, place, total = None, [], 0, 0
        for batch, found in _id_arrays(batches, tokenizer, end_id):
            if f is None:
                f, name = new_file(folder, ".tokens")
                pack = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(dictionary), write_content_size=True).compress
            frames = [pack(x) for x in found]
            sizes = np.fromiter(map(len, frames), np.int64, len(frames))
            counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
            f.write(b"".join(frames))
            index.append(pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "offset": pa.array(place + np.cumsum(sizes) - sizes), "n_tokens": pa.array(counts)
            }))
            place += int(sizes.sum())
            total += int(counts.sum())
        if f is None:
            return
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index[0].schema) as out:
            for part in index:
                out.write_batch(part)
        f.write(sink.getvalue())
        f.write(struct.pack(FOOTER, place, int(dictionary.rpartition("/")[2].partition(".")[0], 16), MAGIC))
        f.close()
        yield pa.RecordBatch.from_pydict({
            "file": [name], "first_id": index[0]["doc_id"].slice(0, 1),
            "n_documents": [sum(map(len, index))], "n_tokens": [total],
        })

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, LISTED.format(id=kind)).write.parquet(f"{folder}/files.parquet")
    return documents.sparkSession.read.parquet(f"{folder}/files.parquet")


def read_index(f) -> tuple[pa.Table, int, str]:
    """(index, where it begins, dictionary hash) of an open token file."""
    f.seek(f.size() - FOOTER_BYTES)
    place, key, magic = struct.unpack(FOOTER, f.read(FOOTER_BYTES))
    if magic != MAGIC:
        raise ValueError("not a token file")
    f.seek(place)
    return pa.ipc.open_stream(f.read(f.size() - FOOTER_BYTES - place)).read_all(), place, f"{key:016x}"


def read_document(name: str, doc_id) -> np.ndarray:
    """The ids of one document of a file, reading its index and its frame only."""
    with open_file(name) as f:
        index, end, key = read_index(f)
        k = index["doc_id"].to_pylist().index(doc_id)
        offsets = [*index["offset"].to_pylist(), end]
        f.seek(offsets[k])
        frame = f.read(offsets[k + 1] - offsets[k])
    unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(f"{name.rpartition('/')[0]}/{key}.dictionary"))
    return np.frombuffer(unpack.decompress(frame), "<u4")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (binary) of every document in a folder."""
    files = spark.read.parquet(f"{folder}/files.parquet")
    # One row per file: few enough to order in one place.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with open_file(name) as f:
                    index, end, key = read_index(f)
                    unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(f"{folder}/{key}.dictionary")).decompress
                    offsets = np.append(index["offset"].to_numpy(), end)
                    f.seek(0)
                    a = 0
                    while a < len(index):
                        # About eight megabytes of frames at a time.
                        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + (8 << 20), "right")) - 1)
                        data = f.read(int(offsets[b] - offsets[a]))
                        cuts = (offsets[a : b + 1] - offsets[a]).tolist()
                        counts = index["n_tokens"][a:b].to_numpy()
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": index["doc_id"][a:b].combine_chunks(),
                            "start": pa.array(start + np.cumsum(counts) - counts),
                            "n_tokens": pa.array(counts),
                            "ids": pa.array([unpack(data[x:y]) for x, y in zip(cuts, cuts[1:])], pa.binary()),
                        })
                        start += int(counts.sum())
                        a = b

    kind = files.schema["first_id"].dataType.simpleString()
    return placed.select("file", "start").repartition(max(1, placed.count()), "file").mapInArrow(
        read, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary"
    )
