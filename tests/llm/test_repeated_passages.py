import random
from collections import Counter

import pytest

from meterflow.llm import keytable
from meterflow.llm import repeated_passages as rp
from tests.llm.texts import ODD, documents, with_clashing_columns


def by_hand(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    found = Counter(b[k : k + length] for _, b in data for k in range(len(b) - length + 1))
    out = []
    for i, b in data:
        covered = set()
        for k in range(len(b) - length + 1):
            if found[b[k : k + length]] > 1:
                covered.update(range(k, k + length))
        edges = [k for k in range(len(b) + 1) if (k in covered) != (k - 1 in covered)]
        out.append((i, len(b), tuple(zip(edges[::2], edges[1::2])), bytes(x for k, x in enumerate(b) if k not in covered)))
    return Counter(out)


@pytest.mark.parametrize("part", [rp.PART, 700])
def test_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(rp, "PART", part)  # long texts are read in parts
    rp._powers.clear()
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(200)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    passages = [text(110) for _ in range(4)]
    rows = []
    for k in range(50):
        t = text(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            a = rng.randint(0, 150)
            t += rng.choice(passages)[a : a + rng.randint(330, 460)] + text(rng.randint(0, 30))
        rows.append((k, t))
    rows += [(100, "ab " * 300), (101, "x" * 399), (102, "x" * 400), (103, "y" * 401), (104, passages[0]), (104, passages[0]), *ODD]
    docs = with_clashing_columns(documents(spark, rows), "row", "n_bytes", "covered")
    got = Counter(
        (r["doc_id"], r["n_bytes"], tuple(map(tuple, r["removed"])), bytes(r["kept"]))
        for r in rp.remove_repeated_passages(docs).collect()
    )
    assert got == by_hand(rows, 400)
    rp._powers.clear()


def test_empty_table_and_bad_length(spark):
    docs = documents(spark, ["a"])
    assert rp.remove_repeated_passages(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        rp.remove_repeated_passages(docs, length=100)


def test_full_key_table_cuts_up_no_more_than_before(spark, monkeypatch):
    # With 64 bits for all keys, every content may be among the repeated ones.
    rng = random.Random(3)
    shared = "".join(rng.choices("abcdefgh ", k=600))
    rows = [(k, "".join(rng.choices("abcdefgh ", k=900)) + shared[k % 3 * 50 :]) for k in range(30)]
    def run():
        cut = rp.remove_repeated_passages(documents(spark, rows)).collect()
        return Counter((r["doc_id"], r["n_bytes"], tuple(map(tuple, r["removed"])), bytes(r["kept"])) for r in cut)

    assert run() == by_hand(rows, 400)
    monkeypatch.setattr(keytable, "BITS", 6)
    assert run() == by_hand(rows, 400)


def test_texts_are_moved_once(spark):
    cut = rp.remove_repeated_passages(documents(spark, ["a" * 500, "b" * 500]))
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan or "SelectedBucketsCount" in plan
