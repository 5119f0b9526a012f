import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterflow.llm import token_counts, token_files
from meterflow.llm.tokenizer import PieceEncoder
from tests.llm.texts import ODD, documents, sentence, with_clashing_columns


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def whole(path, texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    return t.encode_batch([x or "" for x in texts], add_special_tokens=False)


def odd_texts(n):
    rng = random.Random(9)
    parts = [" ", " ", "  ", "\n", "\t", "a", "Bc", "é", "ß1", "12", ".", "'s", "'", "!!", "\x00", "\x1c", "​", "日本", "😀", "\r\n", "<|endoftext|>", " "]
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(n)]


def test_ids_equal_those_of_whole_texts(path):
    texts = odd_texts(5000) + [None, "", "one\ntwo three\n"]
    ids, counts = PieceEncoder(path).encode(pa.array(texts, pa.string()))
    want = whole(path, texts)
    assert counts.tolist() == [len(e.ids) for e in want]
    assert ids.tolist() == [i for e in want for i in e.ids]


def test_special_tokens_in_texts_are_recognised(path):
    # Made-up texts that write the token out.
    ids, counts = PieceEncoder(path).encode(pa.array(["<|endoftext|>", "one <|endoftext|>\ntwo"]))
    assert counts[0] == 1 and ids.tolist().count(ids[0]) == 2


@pytest.mark.parametrize("border", ["first", "last"])
def test_section_counts_equal_offsets_of_whole_texts(spark, path, border):
    texts = odd_texts(300) + ["\n\nx", "a\n\n\nb"]
    docs = with_clashing_columns(documents(spark, texts), "section", "n_tokens")
    got = Counter({(r["doc_id"], r["start"], r["end"]): r["n_tokens"] for r in token_counts.count_section_tokens(docs, path, border=border).collect()})
    want = Counter()
    for k, (text, e) in enumerate(zip(texts, whole(path, texts))):
        lines, at = [], 0
        for line in text.split("\n"):
            lines.append((at, min(at + len(line) + 1, len(text))))
            at += len(line) + 1
        lines = [x for x in lines if x[0] < x[1]] or [(0, 0)]
        for a, b in e.offsets:
            place = a if border == "first" else b - 1
            want[k, *next(x for x in lines if x[0] <= place < x[1])] += 1
    assert +got == want


def test_given_sections_and_tokens_outside_them(spark, path):
    docs = documents(spark, ["one two three four", None]).withColumn(
        "parts", F.when(F.col("doc_id") == 0, F.expr("array(named_struct('start', 3L, 'end', 7L), named_struct('start', 13L, 'end', 18L))")).otherwise(F.expr("array()"))
    )
    rows = token_counts.count_section_tokens(docs, path, "parts").collect()
    assert [(r["section"], r["n_tokens"]) for r in rows if r["doc_id"] == 0] == [(0, 1), (1, 1), (None, 2)]
    assert token_counts.count_section_tokens(docs.where("false"), path).count() == 0


def test_token_files_round_trip(spark, path, scratch_dir):
    rng = random.Random(10)
    rows = [(k * 7 % 300, sentence(rng, rng.randrange(80))) for k in range(300)] + [(301, sentence(rng, 20_000)), *ODD]
    docs = with_clashing_columns(documents(spark, rows), "ids", "start").repartition(4)
    files = token_files.write_token_files(docs, f"{scratch_dir}/ids", path, 2)
    got = token_files.read_token_files(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    want = Counter((i, tuple(e.ids + [2])) for (i, _), e in zip(rows, whole(path, [t for _, t in rows])))
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == want
    order = [(-1 if r["doc_id"] is None else r["doc_id"]) for r in got]
    assert order == sorted(order)
    starts = np.cumsum([0] + [r["n_tokens"] for r in got])
    assert [r["start"] for r in got] == starts[:-1].tolist() and starts[-1] == files.agg(F.sum("n_tokens")).first()[0]
    name = files.where("first_id is null or first_id <= 5").orderBy(F.desc("first_id")).first()["file"]
    assert token_files.read_document(name, 5).tolist() == list(next(ids for i, ids in want if i == 5))


def test_token_files_of_empty_table(spark, path, scratch_dir):
    docs = documents(spark, ["a"]).where("false")
    assert token_files.write_token_files(docs, f"{scratch_dir}/none", path, 2).count() == 0
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
