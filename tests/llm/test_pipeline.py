import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, sentence


def test_stages_judge_each_row_by_itself(spark, scratch_dir):
    rng = random.Random(12)
    item = sentence(rng, 30)
    good = [sentence(rng, 200) for _ in range(9)]
    leak = [f"{sentence(rng, 100)} {item} {sentence(rng, 100)}" for _ in range(2)]
    rows = [
        (0, good[0]), (0, good[0]), (1, good[1]), (None, good[1]), (None, good[2]), (None, good[2]), (None, good[3]),
        (5, "too short"), (5, good[4]), (None, "short too"), (6, leak[0]), (6, good[5]), (None, leak[1]), (7, good[6]), (7, good[7]),
    ]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/stage{k}")
        docs = spark.read.parquet(f"{scratch_dir}/stage{k}")
        kept.append(Counter((r["doc_id"], r["text"]) for r in docs.collect()))
    long = [r for r in rows if len(r[1]) > 20]
    once = set(long) - {(None, good[1])}
    assert kept == [Counter(long), Counter(once), Counter(r for r in once if r[1] not in leak)]


def test_stages_take_effect(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(11)
    item = sentence(rng, 30)
    texts = [sentence(rng, 200) for _ in range(30)]
    texts[1], texts[2], texts[3] = texts[0], "too short", f"{texts[3]} {item} {sentence(rng, 50)}"
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(5, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.columns
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/stage{k}")
        docs = spark.read.parquet(f"{scratch_dir}/stage{k}")
        kept.append({r[0] for r in docs.select("doc_id").collect()})
        assert k == 4 or docs.columns == before
    every = set(range(30))
    assert kept[:3] == [every - {2}, every - {1, 2}, every - {1, 2, 3}]
    assert kept[3] == kept[4] == kept[2]
    assert corpus_pipeline.run(spark, scratch_dir).agg(F.sum("n_tokens")).first() == docs.agg(F.sum("n_tokens")).first()
