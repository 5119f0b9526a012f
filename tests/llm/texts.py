"""Small made-up texts for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(words))


def documents(spark, texts, sources=None):
    """A documents table from texts, numbered from 0, or from (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
    sources = sources or ["a"] * len(rows)
    return spark.createDataFrame([(i, t, None, s, len(t or "")) for (i, t), s in zip(rows, sources)], SCHEMA)


# Null, empty, blank and very short texts, one of them twice under one id.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "two words"), (904, "two words"), (None, "no id")]


def with_clashing_columns(df, *names):
    """The table with further columns under names that operators use themselves."""
    for name in names:
        df = df.selectExpr("*", f"'x' as `{name}`")
    return df
