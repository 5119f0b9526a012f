import random

import pytest
from pyspark.sql import functions as F

from meterflow.llm.hard_negatives import inner_products, mine_hard_negatives
from tests.llm.texts import with_clashing_columns

SCHEMA = "vec_id long, label int, embedding array<float>"


def by_hand(rows, is_anchor, positives=5, negatives=5, low=80):
    rows = [(i, label, [int(256 * x // 1) for x in v]) for i, label, v in rows]
    found = set()
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        ranked = sorted((-sum(a * b for a, b in zip(anchor[2], r[2])), r[0], r[1]) for r in rows if r[0] != anchor[0])
        near = [(-s, i) for s, i, label in ranked if label == anchor[1]][:positives]
        for score, positive in near:
            fit = [(i, -s) for s, i, label in ranked if label != anchor[1] and low * score <= -100 * s <= 100 * score]
            found |= {(anchor[0], positive, n, i, score, s) for n, (i, s) in enumerate(fit[:negatives], 1)}
    return found


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_equals_brute_force(spark, block_rows):
    rng = random.Random(3)
    # Few distinct vectors, so that many scores tie; some scores are zero or negative.
    pool = [[rng.choice((-0.5, 0.0, 0.25, 0.5, 0.501)) for _ in range(4)] for _ in range(25)]
    rows = [(k, rng.randrange(3), rng.choice(pool)) for k in range(120)]
    odd = [(200, None, pool[0]), (201, 1, None), (202, 1, [0.5, None, 0.5, 0.5]), (203, 1, [float("nan")] * 4), (204, 1, [float("inf")] * 4),
           (None, 1, pool[0]), (205, 1, []), (206, 1, [0.5, 0.5]), rows[3], rows[3]]
    vectors = with_clashing_columns(spark.createDataFrame(rows + odd, SCHEMA), "rows", "anchor", "score")
    got = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 10 == 3, block_rows=block_rows).collect()]
    want = by_hand(rows, lambda i: i % 10 == 3)
    assert len(got) == len(want) > 50 and set(got) == want


def test_without_anchors_or_partners(spark):
    rows = spark.createDataFrame([(1, 0, [1.0]), (2, 1, [1.0])], SCHEMA)
    assert mine_hard_negatives(rows, F.lit(False)).count() == 0
    assert mine_hard_negatives(rows, F.lit(True)).count() == 0  # no anchor has a positive
    assert mine_hard_negatives(rows.where("false"), F.lit(True)).count() == 0


def test_products_too_large_for_doubles_stay_exact():
    import numpy as np

    a, b = np.array([[2.0**30 + 1, 1.0]]), np.array([[2.0**30 + 3, 1.0]])
    assert inner_products(a, b)[0, 0] == (2**30 + 1) * (2**30 + 3) + 1
