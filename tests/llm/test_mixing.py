from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meterflow.llm import mixing
from tests.llm.texts import ODD, documents, with_clashing_columns


def highest_quotients(votes, seats):
    """Seats dealt one at a time to the highest quotient; ties to the smaller key."""
    won = dict.fromkeys(votes, 0)
    for _ in range(seats if sum(votes.values()) else 0):
        key = min(votes, key=lambda k: (-Fraction(votes[k], 2 * won[k] + 1), k))
        won[key] += 1
    return won


@pytest.mark.parametrize("votes, seats", [
    ({"a": 53, "b": 24, "c": 23}, 7), ({"a": 1, "b": 1, "c": 1}, 2), ({"a": 5}, 9), ({"a": 0, "b": 7}, 3),
    ({"a": 0, "b": 0}, 4), ({"a": 10, "b": 3}, 0), ({f"k{i:02}": i * i + 1 for i in range(40)}, 25),
    ({f"k{i:02}": 1000 // (i + 1) for i in range(30)}, 333),
])
def test_apportionment_equals_dealing_one_seat_at_a_time(spark, votes, seats):
    rows = spark.createDataFrame([(k, v, seats) for k, v in votes.items()], "key string, votes long, seats long")
    got = {r["key"]: r["won"] for r in mixing.apportion(rows, "votes", "seats", "key").collect()}
    assert got == highest_quotients(votes, seats)


def water_levels(sizes, weights, most=3):
    """Targets by repeated resharing of what lies above a source's limit."""
    targets, open_, left = {}, set(sizes), sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def corpus(spark):
    sizes = {"a": [900, 40, 3], "b": [5, 5], "c": [700, 80, 20, 9], "é": [1] * 30, None: [12, 300], "": [60]}
    rows = [("word " * n, s) for s, docs in sizes.items() for n in docs]
    return {s: sum(d) for s, d in sizes.items()}, documents(spark, [t for t, _ in rows], [s for _, s in rows])


def test_targets_limits_and_reruns(spark):
    sizes, docs = corpus(spark)
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = water_levels(sizes, {s: k % 3 + 1 for k, s in enumerate(order)})
    for shard_words in (1 << 20, 200):
        mix = mixing.mix_sources(docs, keep=["doc_id", "source"], shard_words=shard_words)
        rows = mix.collect()
        assert sorted(rows, key=str) == sorted(
            mixing.mix_sources(docs.repartition(5), keep=["doc_id", "source"], shard_words=shard_words).collect(), key=str
        )
        assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
        for source, size in sizes.items():
            own = [r for r in rows if r["source"] == source]
            assert {r["source_size"] for r in own} == {size}
            assert own[0]["target"] == pytest.approx(want[source])
            assert abs(sum(r["taken"] for r in own) - want[source]) <= 2 * mixing.BLOCK_WORDS


def test_small_source_of_short_texts_meets_its_target_beside_a_large_one(spark):
    texts = ["word " * 5] * 200 + ["word " * 100] * 1000
    docs = documents(spark, texts, ["a"] * 200 + ["b"] * 1000)
    rows = mixing.mix_sources(docs, keep=["source"], shard_words=1000).where("source = 'a'").collect()
    assert rows[0]["target"] == 3000
    assert abs(sum(r["taken"] for r in rows) - 3000) <= 2 * mixing.BLOCK_WORDS


def test_odd_rows_and_own_weights(spark):
    docs = with_clashing_columns(documents(spark, ODD + [(1, "a b c " * 50)]), "_row", "weight", "taken")
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(ODD) + 1 and all(r["taken"] == 0 for r in rows if r["size"] == 0)
    assert mixing.mix_sources(docs.where("false")).count() == 0
    _, docs = corpus(spark)
    weights = spark.createDataFrame([("a", 1.0), ("c", 3.0)], "source string, weight double")
    two = docs.where("source in ('a', 'c')")
    taken = {r[0]: r[1] for r in mixing.mix_sources(two, weights, keep=["source"]).groupBy("source").agg(F.sum("taken")).collect()}
    assert taken["c"] / taken["a"] == pytest.approx(3, rel=0.1)


def test_mixed_corpus_repeats_whole_documents(spark):
    _, docs = corpus(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.join(docs, docs.columns[:2], "left_anti").count() == 0
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
