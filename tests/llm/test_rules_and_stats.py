import re
from collections import Counter

from pyspark.sql import functions as F

from meterflow.llm import rules, text_stats
from tests.llm.texts import ODD, documents, sentence, with_clashing_columns


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if found[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark):
    import random

    rng = random.Random(1)
    phrase = sentence(rng, 9)
    texts = [
        sentence(rng, 40), f"{phrase} x {phrase}", "a " * 30, "same line\nsame line\n\n \nother | # line",
        f"{phrase}\n{phrase}\v{sentence(rng, 5)}", "😀 été ici * <b>", sentence(rng, 20_000, 50),
        *[" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)],
    ]
    docs = with_clashing_columns(documents(spark, texts + ODD), "n_words", "_words", "kept")
    cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter((r[0], *r[1:]) for r in text_stats.document_statistics(docs).select("doc_id", *cols).collect())
    assert got == Counter((r["doc_id"], *by_hand(r["text"])) for r in docs.select("doc_id", "text").collect())


def labelled(spark):
    """Good and poor documents made up so that symbols, or else capitals, mark the poor ones."""
    import random

    rng = random.Random(2)
    texts, quality = [], []
    for k in range(600):
        text = sentence(rng, 60)
        if k % 6 == 0:
            text = text.replace(" ", " ### ")
        elif k % 6 == 1:
            text = text.upper() + " TAIL"
        texts.append(text)
        quality.append((k, int(k % 6 > 1)))
    return documents(spark, texts), spark.createDataFrame(quality, "doc_id long, quality int")


def test_rules_find_both_kinds_of_poor_documents(spark):
    docs, labels = labelled(spark)
    found = rules.judge_documents(docs, labels).join(labels, "doc_id")
    assert found.where("kept <> (quality = 1)").count() == 0
    stats = text_stats.document_statistics(docs).join(labels, "doc_id").withColumn("good", F.col("quality") == 1)
    learned = rules.learn_rules(stats)
    assert len(learned) == 2 and all(len(r.thresholds) == 1 for r in learned)


def test_every_kind_of_poor_document_gets_a_rule(spark):
    kinds = [f"f{k}" for k in range(11)]
    # Every second row is good; each of the others stands out in one of eleven statistics.
    rows = [(n, n % 2 == 0, *[float(n % 2 and n // 2 % 11 == k) for k in range(11)]) for n in range(1320)]
    table = spark.createDataFrame(rows, f"doc_id long, good boolean, {', '.join(f'{k} double' for k in kinds)}")
    learned = rules.learn_rules(table, tuple(kinds))
    assert {r.thresholds[0].feature for r in learned} == set(kinds)
    assert table.where(rules.keep_expression(learned) != table["good"]).count() == 0


def test_base_rules_alone_without_labels_or_rows(spark):
    docs, labels = labelled(spark)
    none = labels.where("false")
    assert rules.judge_documents(docs, none).where("not kept").count() == 0
    odd = rules.judge_documents(documents(spark, ODD), none).select("base_failed", "kept").collect()
    assert len(odd) == len(ODD) and all(r["base_failed"] and not r["kept"] for r in odd)
    assert rules.judge_documents(docs.where("false"), labels).count() == 0


def test_rules_grow_as_long_as_they_gain(spark):
    # Poor are only rows that are high in all five measures.
    names = tuple("abcde")
    rows = [(k, (k // 40) % 32 != 31, *[float(k // 40 >> b & 1) for b in range(5)]) for k in range(40 * 32)]
    labelled = spark.createDataFrame(rows, "doc_id long, good boolean, " + ", ".join(f"{n} double" for n in names))
    found = rules.learn_rules(labelled, names)
    assert [sorted(t.feature for t in rule.thresholds) for rule in found] == [list(names)]
