"""WARC archives of web pages, written and read in parallel.

Records are gzip members of their own, as crawlers write them. A large archive
is read in ranges, and a range does not know where its first record begins:
the bytes that open a gzip member can also lie inside a payload. So tasks list
every place in their range that could begin a record, and follow from each the
chain of records to where it leaves the range. Starting from the beginning of
the file, pointer jumping over these chains finds which entries are reached.
Only records on that path are real.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.batches import slices
from meterflow.llm.storage import new_file, open_file
from meterflow.session import checkpoint_root

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
CHUNK = 1 << 18
CAPTURED = "2024-01-01T00:00:00Z"
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def _header(value: str) -> str:
    """A value that cannot end its header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(page_id, url: str | None, payload: bytes, refers_to, date: str = CAPTURED) -> bytes:
    """One WARC record as a gzip member: a response with its payload, or a revisit that names an earlier response."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header(url)}")
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    f, size, n = None, 0, 0
    for batch in slices(batches, "html"):
        if f is None:
            f, name = new_file(folder, ".warc.gz")
        for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
            data = record(row[0], row[1], (row[2] or "").encode(), row[3])
            f.write(data)
            size += len(data)
            n += 1
    if f is not None:
        f.close()
        yield pa.RecordBatch.from_pydict({"file": [name], "n_bytes": [size], "n_records": [n]})


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page to archives in ``folder``; returns file, n_bytes and n_records of each.

    Among pages with equal payloads of at least ``min_revisit_bytes`` bytes
    the one with the smallest page_id is stored whole and the others as
    revisits of it; smaller payloads are all stored. A null html is an empty
    payload, a null url is left out. Pages without an id are stored whole.
    Rows that repeat a page_id with the same payload are all stored whole.
    Other columns are ignored.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"))
    big = F.coalesce(F.octet_length("html"), F.lit(0)) >= min_revisit_bytes
    # Only payloads found more than once need to be looked up.
    copies = (
        rows.where(big).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first")
    )
    refers = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    files = rows.join(copies, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to")).mapInArrow(
        lambda batches: _write(batches, folder), "file string, n_bytes bigint, n_records bigint"
    )
    files.write.parquet(f"{folder}/files.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/files.parquet")


def member(f, offset: int) -> tuple[bytes, int] | None:
    """(content, end) of the gzip member at ``offset`` if it is whole and opens like a WARC record, else None."""
    unpack, parts, place = zlib.decompressobj(31), [], offset
    f.seek(offset)
    while not unpack.eof:
        data = f.read(CHUNK)
        if not data:
            return None
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
            return None
        place += len(data)
    return b"".join(parts), place - len(unpack.unused_data)


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file, offset, next): where the chain that starts at each candidate of a range leaves the range."""
    for batch in batches:
        for name, begin, end in zip(*(batch[c].to_pylist() for c in ("file", "begin", "end"))):
            with open_file(name) as f:
                f.seek(begin)
                data = f.read(end - begin + len(MAGIC) - 1)
                candidates, at = [], data.find(MAGIC)
                while at >= 0:
                    candidates.append(begin + at)
                    at = data.find(MAGIC, at + 1)
                leaves: dict[int, int] = {}
                for offset in reversed(candidates):
                    found = member(f, offset)
                    if found:
                        leaves[offset] = leaves.get(found[1], found[1])
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([name] * len(leaves), pa.string()),
                "offset": pa.array(list(leaves), pa.int64()), "next": pa.array(list(leaves.values()), pa.int64()),
            })


def _parse(content: bytes) -> tuple:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^Content-Length: *(\d+)", http)
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest not in (None, found):
            raise ValueError(f"payload of {fields.get('WARC-Record-ID')} does not match its digest")
        size, digest = len(payload), found
    else:
        size, payload = int(length[1]) if length else None, None
    return (
        fields.get("WARC-Record-ID", "").strip("<>"), fields["WARC-Type"], fields.get("WARC-Target-URI"),
        fields.get("WARC-Refers-To", "").strip("<>") or None, size, digest, payload,
    )


def _records(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, offset, end in zip(*(batch[c].to_pylist() for c in ("file", "offset", "end"))):
            with open_file(name) as f:
                rows, size = [], 0
                while offset < end:
                    found = member(f, offset)
                    if found is None:
                        raise ValueError(f"{name}: no record at byte {offset}")
                    content, offset = found
                    rows.append(_parse(content))
                    size += len(content)
                    if size > 8 << 20 or offset >= end:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0


def read_warc(spark: SparkSession, files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives that ``files`` lists (file, n_bytes).

    Returns record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest and payload (null for revisits; the first two of these are
    those of the full payload). Files are read in ranges of ``range_bytes``.
    A damaged archive raises an error rather than losing what follows. Empty
    files have no records.
    """
    checkpoint_root(spark)
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.where("n_bytes > 0").select("file", "n_bytes", begins.alias("begin")).select(
        "file", "begin", F.least(F.col("begin") + range_bytes, "n_bytes").alias("end")
    ).checkpoint()
    spread = ranges.repartition(max(1, ranges.count()), "file", "begin")
    # Chains number as many as records, but Spark sizes them like the list of files: the hints keep it from broadcasting them.
    chains = spread.mapInArrow(_chains, "file string, offset bigint, next bigint").checkpoint()

    reached = ranges.where("begin = 0").select("file", F.lit(0).cast("long").alias("offset"))
    begin = F.col("offset") - F.col("offset") % range_bytes
    jumps, n = chains, reached.count()
    while True:
        further = reached.join(jumps.hint("merge"), ["file", "offset"]).select("file", F.col("next").alias("offset"))
        # Every place before the end of its file counts, so that reading fails where no record begins.
        further = further.withColumn("begin", begin).join(ranges.select("file", "begin").hint("merge"), ["file", "begin"])
        reached = reached.union(further.select("file", "offset")).distinct().checkpoint()
        now = reached.count()
        if now == n:
            break
        n = now
        ahead = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
        jumps = jumps.join(ahead.hint("merge"), ["file", "next"]).select("file", "offset", F.col("after").alias("next")).checkpoint()

    entries = reached.withColumn("begin", begin).join(ranges, ["file", "begin"])
    schema = pa.schema([(c.split()[0], {"bigint": pa.int64(), "binary": pa.binary()}.get(c.split()[1], pa.string())) for c in RECORD.split(", ")])
    return entries.select("file", "offset", "end").repartition(max(1, n), "file", "offset").mapInArrow(
        lambda batches: _records(batches, schema), RECORD
    )
