"""Token counts of the sections of documents.

Encoding sections one by one gives other tokens than the document has, since
words merge across their borders. Here each document is encoded once, every
token is mapped back to its characters, and tokens are joined with sections by
position. A token over a border belongs to the section of its first character,
or of its last if asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import slices
from meterflow.llm.tokenizer import ENCODED_BYTES, encoder


def line_sections(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) in characters of the lines of a text given as code points; a line feed ends its own line."""
    cuts = np.flatnonzero(text == 10) + 1
    cuts = cuts[cuts < len(text)]
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [len(text)]])


def count_section_tokens(
    documents: DataFrame, tokenizer: str, sections: str | None = None, border: str = "first"
) -> DataFrame:
    """One row per section: doc_id, section (its number), start, end (characters) and n_tokens.

    ``sections`` names an array column of (start, end) in character order
    without overlaps; by default each line is a section. Tokens outside all
    sections are counted in a row whose section, start and end are null.
    ``border`` is "first" or "last": the character that decides where a token
    belongs. Counts of a document add up to its tokens. Null and empty texts
    have one empty line with no token. ``tokenizer`` is the path of a
    byte-level tokenizer file. Repeated rows are counted each by itself.
    """
    if border not in ("first", "last"):
        raise ValueError("border must be 'first' or 'last'")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        sizes = encode.byte_lengths()
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, counts = encode.encode(batch["text"])
            ends = np.cumsum(counts)
            given = batch["sections"].to_pylist()
            out: list[tuple] = []
            for k, text in enumerate(batch["text"].to_pylist()):
                text = text or ""
                stops = np.cumsum(sizes[ids[ends[k] - counts[k] : ends[k]]])
                places = stops - 1 if border == "last" else np.concatenate([[0], stops[:-1]]) if len(stops) else stops
                if not text.isascii():
                    # From bytes to characters: count the bytes that begin one.
                    begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
                    places = np.cumsum(begins)[places] - 1
                if given[k] is None:
                    first, last = line_sections(np.frombuffer(text.encode("utf-32-le"), np.uint32))
                else:
                    first, last = (np.array([s[c] for s in given[k]], np.int64) for c in ("start", "end"))
                section = np.searchsorted(first, places, "right") - 1
                inside = section >= 0
                inside[inside] = places[inside] < last[section[inside]]
                found = np.bincount(section[inside], minlength=len(first))
                number = np.arange(len(first))
                out.append((np.full(len(first), k), number, first, last, found))
                if not inside.all():
                    out.append((np.array([k]), *[np.array([-1])] * 3, np.array([len(places) - int(inside.sum())])))
            row, number, first, last, found = map(np.concatenate, zip(*out))
            outside = number < 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(row)),
                "section": pa.array(number, mask=outside), "start": pa.array(first, mask=outside),
                "end": pa.array(last, mask=outside), "n_tokens": pa.array(found),
            })

    spans = F.col(sections) if sections else F.lit(None).cast("array<struct<start: bigint, end: bigint>>")
    return documents.select("doc_id", "text", spans.alias("sections")).mapInArrow(
        count,
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
        "section bigint, start bigint, end bigint, n_tokens bigint",
    )
