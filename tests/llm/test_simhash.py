import random

import numpy as np
import xxhash

from meterflow.llm import simhash
from meterflow.llm.components import connected_components
from tests.llm.texts import ODD, documents, sentence, with_clashing_columns


def print_by_hand(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(nodes, linked):
    names = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and names[a] != names[b]:
                    names[a] = names[b] = min(names[a], names[b])
                    changed = True
    return names


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    base = [sentence(rng, 150) for _ in range(12)]
    texts = [t for t in base for _ in range(2)] + [t.upper() for t in base[:3]]
    for t in base:
        for _ in range(6):  # near copies: a word or two replaced
            words = t.split()
            for _ in range(rng.randrange(1, 3)):
                words[rng.randrange(len(words))] = "other"
            texts.append(" ".join(words))
    docs = with_clashing_columns(documents(spark, texts + [r for r in ODD if r[0] is not None]), "fingerprint", "node")
    rows = simhash.near_duplicates(docs).collect()
    prints = {r["doc_id"]: print_by_hand(r["text"]) for r in docs.collect()}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {k: f"{v:016x}" for k, v in prints.items()}
    want = components_by_hand(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert len(rows) == docs.count() and len(set(want.values())) < len(want)


def test_missing_ids_and_empty_table(spark):
    docs = documents(spark, [(None, "a b c d"), (5, "a b c d"), (None, "something else entirely")])
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(None, 5), (5, 5), (None, None)}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_every_pair_within_the_distance_shares_a_key():
    rng = random.Random(5)
    masks = [m % (1 << 64) for m in simhash._block_keys(3)]
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3):
            b ^= 1 << bit
        assert any(a & m == b & m for m in masks)


def test_dense_group_needs_one_link_a_member():
    prints = np.array([1 << k for k in range(64)], np.uint64)
    table = np.bitwise_count(prints[None, :] ^ simhash._pivots()[:, None]).astype(np.int8)
    a, b = simhash._near_links(prints, table, 3)
    assert len(a) == 63 and sorted(b) == list(range(1, 64))


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(20, 60)] + [(3, 3), (None, 4), (1, 2), (2, 1)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(20, 60)]} | {1: 1, 2: 1}
    assert got == want
