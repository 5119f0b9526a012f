import itertools
import random

import numpy as np

from meterflow.llm import decontamination as dc
from tests.llm.texts import ODD, documents, sentence, with_clashing_columns


def test_masks_find_thirteen_words_with_two_substitutions():
    for bad in itertools.combinations(range(dc.MIN_WORDS), 2):
        starts = range(dc.MIN_WORDS - dc.SPAN + 1)
        assert any(all(s + p not in bad for p in mask) for mask in dc.MASKS for s in starts), bad


def test_masks_find_stretches_of_any_length_with_a_fifth_substituted():
    masks = [sum(1 << p for p in mask) for mask in dc.MASKS]
    # Fewest substitutions that hide a stretch from every mask, by which of its last eight words are substituted.
    fewest = {0: 0}
    for n in range(2, 200):
        longer = {}
        for last, count in fewest.items():
            for bad in (0, 1):
                now = last >> 1 | bad << dc.SPAN - 1
                if n < dc.SPAN or all(now & mask for mask in masks):
                    longer[now] = min(count + bad, longer.get(now, n))
        fewest = longer
        hidden = min(count for last, count in fewest.items() if not last >> dc.SPAN - 1)
        assert n < dc.SPAN or hidden > n * (1 - dc.MIN_EQUAL) + 1e-9, n


def test_short_items_with_substituted_words_are_found(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (15, 8, 10)]
    altered = [item.split() for item in items]
    for words, places in zip(altered, ((3, 7, 11), (1,), (2, 7))):
        for k in places:
            words[k] = "changed"
    docs = documents(spark, [f"{sentence(rng, 30)} {' '.join(words)} {sentence(rng, 30)}" for words in altered])
    rows = dc.benchmark_overlaps(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item"], r["n_words"], r["n_equal"]) for r in rows} == {(0, 0, 15, 12), (1, 1, 8, 7), (2, 2, 10, 8)}


def test_best_overlap_equals_brute_force():
    rng = np.random.default_rng(6)
    for _ in range(300):
        equal = rng.random(rng.integers(1, 40)) < rng.choice([0.5, 0.8, 0.95])
        i, j = dc.best_overlap(equal)
        good = [
            b - a for a in range(len(equal)) for b in range(a + 1, len(equal) + 1)
            if equal[a] and equal[b - 1] and equal[a:b].mean() >= dc.MIN_EQUAL - 1e-9
        ]
        assert j - i == max(good, default=0)


def test_exact_and_altered_passages_are_found_and_clean_ones_left(spark):
    rng = random.Random(7)
    items = [sentence(rng, n) for n in (40, 30, 12, 25)] + ["too short to search", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    clean = [sentence(rng, 80) for _ in range(20)]

    def around(passage):
        return f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}"

    altered = items[0].split()
    for k in range(4, 40, 7):
        altered[k] = "changed"
    leaks = [
        around(items[0].upper().replace(" ", ", ")), around(" ".join(altered)), around(items[2]),
        around(" ".join(items[3].split()[:14])), items[1], f"{around(items[1])} {around(items[0])}",
    ]
    part = around(" ".join(items[3].split()[:10]))  # ten words of 25 are no leak
    docs = with_clashing_columns(documents(spark, leaks + [part] + clean + ODD), "item", "key", "start")
    rows = dc.benchmark_overlaps(docs, benchmark).collect()
    assert {(r["doc_id"], r["item"]) for r in rows} == {(0, 0), (1, 0), (2, 2), (3, 3), (4, 1), (5, 0), (5, 1)}
    first = next(r for r in rows if r["doc_id"] == 0)
    # The made-up words "w12é" count as one word each.
    assert (first["start_word"], first["n_words"], first["n_equal"]) == (30, 40, 40)
    assert dc.benchmark_overlaps(docs.where("false"), benchmark).count() == 0
    assert dc.benchmark_overlaps(docs, benchmark.where("false")).count() == 0


def by_hand(docs, items):
    """Longest stretch for every document and item, from all ways to lay one beside the other."""
    found = {}
    for d, text in docs:
        for i, item in items:
            a, b = text.lower().split(), item.lower().split()
            best = 0
            for shift in range(1 - len(b), len(a)):
                equal = [0 <= k + shift < len(a) and a[k + shift] == w for k, w in enumerate(b)]
                best = max([best] + [
                    y - x for x in range(len(b)) for y in range(x + 1, len(b) + 1)
                    if equal[x] and equal[y - 1] and sum(equal[x:y]) >= 0.8 * (y - x) - 1e-9 and 0 <= x + shift and y + shift <= len(a)
                ])
            if best >= min(dc.MIN_WORDS, len(b)) and (len(b) >= dc.SPAN or f" {' '.join(b)} " in f" {' '.join(a)} "):
                found[d, i] = best
    return found


def test_operator_equals_comparing_everything(spark):
    rng = random.Random(10)
    items = [(k, sentence(rng, n, 60)) for k, n in enumerate((20, 16, 13, 9, 5, 2, 45))]
    docs = []
    for k in range(60):
        words = rng.choice(items)[1].split()
        a = rng.randrange(0, max(1, len(words) - 12))
        words = words[a : a + rng.randrange(10, 46)]
        for _ in range(rng.randrange(0, 5)):
            words[rng.randrange(len(words))] = "other"
        docs.append((k, " ".join([sentence(rng, rng.randrange(0, 9), 60), *words, sentence(rng, rng.randrange(0, 9), 60)])))
    want = by_hand(docs, items)
    # One item at a time, so that none is hidden behind another with the same passage.
    for item in items:
        rows = dc.benchmark_overlaps(documents(spark, docs), spark.createDataFrame([item], "item_id long, text string")).collect()
        assert {(r["doc_id"], r["item"]): r["n_words"] for r in rows} == {k: n for k, n in want.items() if k[1] == item[0]}


def test_long_overlaps_are_reported_whole(spark):
    rng = random.Random(1)
    words = sentence(rng, 371).split()
    item = " ".join(words)
    for k in range(2, 368, 5):
        words[k] = "changed"
    docs = documents(spark, [f"{sentence(rng, 90)} {' '.join(words)} {sentence(rng, 90)}"])
    row = dc.benchmark_overlaps(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).first()
    assert (row["start_word"], row["n_words"], row["n_equal"]) == (90, 371, 371 - len(range(2, 368, 5)))


def test_shared_preamble_gives_one_row_a_document(spark):
    rng = random.Random(2)
    preamble = sentence(rng, 15)
    items = [(k, f"{preamble} x{k} {sentence(rng, 20)}") for k in range(40)]
    docs = documents(spark, [f"{sentence(rng, 20)} y {preamble} z {sentence(rng, 20)}" for _ in range(40)])
    rows = dc.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == 40 and {(r["n_words"], r["n_items"], r["item"]) for r in rows} == {(15, 40, 0)}
