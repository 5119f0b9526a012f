import base64
import hashlib
import zlib

import pytest

from meterflow.llm import warc
from tests.llm.texts import with_clashing_columns


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_with_revisits(spark, scratch_dir):
    # Made-up pages; one url tries to add a header line of its own.
    pages = [(5, "http://a/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (9, None, None), (7, "http://c/ x\r\nWARC-Type: revisit", ""),
             (1, "http://d/", "é" * 5000), (3, "http://e/", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")]
    df = with_clashing_columns(spark.createDataFrame(pages, "page_id long, url string, html string"), "digest", "first")
    for least, revisits in ((0, {5: 2, 9: 7}), (1, {5: 2})):
        files = warc.write_warc(df, f"{scratch_dir}/w{least}", least)
        rows = {int(r["record_id"].split(":")[2]): r for r in warc.read_warc(spark, files).collect()}
        assert set(rows) == {p[0] for p in pages}
        for page, _, html in pages:
            r = rows[page]
            assert (r["payload_bytes"], r["payload_digest"]) == (len((html or "").encode()), digest(html))
            assert r["refers_to"] == (f"urn:page:{revisits[page]}" if page in revisits else None)
            assert r["payload"] == (None if page in revisits else (html or "").encode())
    assert warc.read_warc(spark, warc.write_warc(df.where("false"), f"{scratch_dir}/none")).count() == 0


def test_records_inside_payloads_are_not_taken_for_records(spark, scratch_dir):
    # Payloads that hold whole stored records, made up to look real at any offset.
    inner = warc.record(999, "http://planted/", b"planted", None)

    def stored(page_id):
        plain = zlib.decompress(warc.record(page_id, None, inner * 3 + bytes([page_id]) * 100, None), 31)
        pack = zlib.compressobj(0, zlib.DEFLATED, 31)
        return pack.compress(plain) + pack.flush()

    data = b"".join(stored(k) for k in range(40))
    with open(f"{scratch_dir}/made.warc.gz", "wb") as f:
        f.write(data)
    files = spark.createDataFrame([(f"{scratch_dir}/made.warc.gz", len(data))], "file string, n_bytes long")
    for size in (200, 3000, 1 << 20):
        got = sorted(int(r["record_id"].split(":")[2]) for r in warc.read_warc(spark, files, size).collect())
        assert got == list(range(40)), size


def test_damaged_first_record_of_a_later_range_raises_an_error(spark, scratch_dir):
    # Made-up pages; the start of one record is overwritten on purpose.
    records = [warc.record(k, None, b"page %d" % k, None) for k in range(6)]
    at = sum(map(len, records[:3]))
    records[3] = bytes(12) + records[3][12:]
    data = b"".join(records)
    with open(f"{scratch_dir}/bad.warc.gz", "wb") as f:
        f.write(data)
    files = spark.createDataFrame([(f"{scratch_dir}/bad.warc.gz", len(data))], "file string, n_bytes long")
    with pytest.raises(Exception, match=f"no record at byte {at}"):
        warc.read_warc(spark, files, at).collect()
