"""The ready-made queries over a small made-up data folder with missing ids and texts, and repeated rows."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterflow.llm import queries
from tests.llm.test_repeated_passages import by_hand as without_repeats
from tests.llm.test_simhash import components_by_hand, print_by_hand
from tests.llm.texts import documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    long = sentence(rng, 120)
    texts = [f"{sentence(rng, rng.randrange(1, 60))}\n{sentence(rng, 12)}" for _ in range(30)]
    texts += [long, f"{long} tail", f"{sentence(rng, 20)} {long}", "#*$ " * 40, "same line\nsame line\n\n\n", "", None, " \t\n", "é" * 3]
    found = [(k * 3, t) for k, t in enumerate(texts)]
    return found + [(3, texts[1]), (None, "no id here"), (None, None)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    sources = [(None, "b", "a")[k % 3] for k in range(len(rows))]
    documents(spark, rows, sources).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k * 3, k % 2, 0) for k in range(20)] + [(6, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(rows[30][1].split()[40:60]))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(5, "u", "<p>same</p>"), (2, None, "<p>same</p>"), (None, "u", "<p>same</p>"), (None, "u", "alone"), (7, "u", None), (9, "u", ""), (1, "u", "é")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def test_sizes_and_targets_of_the_mix(spark, folder, rows):
    got = queries.mixed_sources(spark, folder).collect()
    sizes = [len(WORD.findall(t or "")) for _, t in rows]
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, n) for (i, _), n in zip(rows, sizes))
    by_source = defaultdict(int)
    for k, n in enumerate(sizes):
        by_source[(None, "b", "a")[k % 3]] += n
    total = sum(sizes)
    targets = {source: total * weight / 6 for source, weight in (("a", 1), ("b", 2), (None, 3))}
    assert {(r["source_size"], round(r["target"], 6)) for r in got} == {(by_source[s], round(t, 6)) for s, t in targets.items()}
    assert abs(sum(r["taken"] for r in got) - total) < 200 and all(r["taken"] <= 3 * r["size"] for r in got)


def test_scores_cover_every_document(spark, folder, rows):
    got = queries.quality_scores(spark, folder).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _ in rows)
    for r in got:
        held_out = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1
        assert (r["held_out"], r["predicted"]) == (held_out, int(r["score"] >= 0.5)) and 0 <= r["score"] <= 1


def test_groups_of_near_duplicates(spark, folder, rows):
    got = Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_groups(spark, folder).collect())
    prints = {i: print_by_hand(t) for i, t in rows if i is not None}
    names = components_by_hand(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    by_print = {prints[i]: n for i, n in names.items()}
    assert got == Counter((i, f"{print_by_hand(t):016x}", by_print.get(print_by_hand(t))) for i, t in rows)


def test_token_files_hold_every_document(spark, folder, rows):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(queries.tokenizer_path()).encode
    ids = [(i, encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows]
    want = Counter((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    got = queries.token_file_contents(spark, folder).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == want
    place = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == place
        place += r["n_tokens"]
    order = [r["doc_id"] for r in sorted(got, key=lambda r: r["start"])]
    assert order == sorted(order, key=lambda i: (i is not None, i))
    lines = Counter()
    for r in queries.line_token_counts(spark, folder).collect():
        lines[r["doc_id"]] += r["n_tokens"]
    assert +lines == +Counter({i: sum(len(x) - 1 for j, x in ids if j == i) for i, _ in ids})


def test_documents_without_repeats(spark, folder, rows):
    got = Counter(tuple(r) for r in queries.documents_without_repeats(spark, folder).collect())
    want = Counter()
    for (i, n, spans, kept), times in without_repeats(rows, 400).items():
        want[i, n, sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest()] += times
    assert got == want and any(k[3] for k in want)


def test_statistics_and_verdicts(spark, folder, rows):
    want = Counter()
    for i, text in rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = queries.quality_verdicts(spark, folder).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_archived_pages_also_without_an_id(spark, folder):
    def row(page, html, first=None):
        payload = (html or "").encode()
        return page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if first is not None else "response", first

    want = [row(5, "<p>same</p>", 2), row(2, "<p>same</p>"), row(None, "<p>same</p>"), row(None, "alone"), row(7, None), row(9, "", 7), row(1, "é")]
    assert Counter(tuple(r) for r in queries.archived_pages(spark, folder).collect()) == Counter(want)


def test_leaks_and_main_texts(spark, folder):
    assert {r["doc_id"] for r in queries.benchmark_leaks(spark, folder).collect()} == {90, 93, 96}
    texts = Counter((r["page_id"], r["text"], r["n_chars"]) for r in queries.main_texts(spark, folder).collect())
    assert texts == Counter([(5, "same", 4), (2, "same", 4), (None, "same", 4), (None, "alone", 5), (7, "", 0), (9, "", 0), (1, "é", 1)])
