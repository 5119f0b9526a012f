from pyspark.sql import functions as F

from meterflow.llm import classifier
from tests.llm.test_rules_and_stats import labelled
from tests.llm.texts import ODD, documents, with_clashing_columns


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    seen = F.col("doc_id") % 5 > 0
    scores = classifier.score_quality(with_clashing_columns(docs, "score", "good"), labels.where(seen))
    held = scores.join(labels.where(~seen), "doc_id").select("score", "quality").collect()
    assert len(held) == 120
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in held) / len(held) >= 0.98
    poor = max(r["score"] for r in held if r["quality"] == 0)
    assert sum(r["score"] > poor for r in held if r["quality"] == 1) > 60


def test_odd_texts_and_missing_labels(spark):
    docs, labels = labelled(spark)
    rows = classifier.score_quality(docs.union(documents(spark, ODD)), labels).collect()
    assert len(rows) == 600 + len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in classifier.score_quality(docs, labels.where("quality = 1")).collect()} == {0.5}
    assert classifier.score_quality(docs.where("false"), labels).count() == 0
