import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterflow.llm import manifest
from tests.llm.texts import ODD, documents, with_clashing_columns


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(row):
    values = [None if row[c] is None else str(row[c]) for c in manifest.COLUMNS]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree_by_hand(nodes, fanout):
    """The root, and for each leaf (before, after) of every level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(places):
            first = place // fanout * fanout
            run = nodes[first : first + fanout]
            proofs[k].append(("".join(run[: place - first]), "".join(run[place - first + 1 :])))
            places[k] = place // fanout
        nodes = [digest(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, bucket", [(2, 1024), (2, 4), (3, 9), (5, 2)])
def test_equals_brute_force(spark, monkeypatch, fanout, bucket):
    monkeypatch.setattr(manifest, "BUCKET_NODES", bucket)
    texts = [(k, f"text {k % 9} é") for k in range(0, 90, 2)]
    df = documents(spark, texts + ODD)
    # One language has a single row; some rows have none.
    lang = F.when(F.col("doc_id") == 8, "zz").when(F.col("doc_id") % 3 > 0, F.concat(F.lit("l"), F.col("doc_id") % 3))
    df = with_clashing_columns(df.withColumn("lang", lang), "tree", "size", "first", "root", "digest", "id")
    rows, trees = df.collect(), defaultdict(list)
    for r in rows:
        trees[r["lang"]].append(((r["doc_id"] is not None, r["doc_id"] or 0, leaf_by_hand(r)), leaf_by_hand(r)))
    names = sorted(trees, key=lambda n: (n is not None, n))
    built = [tree_by_hand([leaf for _, leaf in sorted(trees[n])], fanout) for n in names]
    root, further = tree_by_hand([b[0] for b in built], fanout)
    want = []
    for name, (subroot, proofs), above in zip(names, built, further):
        want += [(k[1] if k[0] else None, leaf, subroot, root, p + above) for (k, leaf), p in zip(sorted(trees[name]), proofs)]
    result = manifest.dataset_manifest(df, fanout=fanout, keep=["root"])
    checked = result.select("*", manifest.folded(F.col("leaf"), F.col("proof")).alias("folded"), manifest.proof_digest(F.col("proof")).alias("siblings"))
    got = [(r["doc_id"], r["leaf"], r["subroot"], r[4], [tuple(s) for s in r["proof"]]) for r in checked.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r["folded"] == root and r["siblings"] == digest(*[b + a for b, a in r["proof"]]) for r in checked.collect())


def test_single_row_and_empty_table(spark):
    one = documents(spark, ["alone"])
    row = manifest.dataset_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf_by_hand(one.first()) and row["proof"] == []
    assert manifest.dataset_manifest(one.where("false")).count() == 0
