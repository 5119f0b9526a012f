"""Document statistics as Spark SQL expressions.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Everything here runs inside the JVM; no
expression compares words pairwise, so long texts cost in proportion to their
length (times a logarithm where their windows are sorted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    inner = F.btrim(text, F.lit(SEPARATORS))
    return F.when(F.length(inner) > 0, F.split(inner, f"[{SEPARATORS}]+")).otherwise(F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def count_matching(text: Column, others: str) -> Column:
    """How many code points are left of ``text`` without the runs that the pattern ``others`` matches."""
    return F.length(F.regexp_replace(text, others, ""))


def _joined_hashes(column: str, distance: int) -> Column:
    """Each hash combined with the one ``distance`` places on."""
    return F.transform(column, lambda h, i: F.xxhash64(h, F.get(column, i + distance)))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows of eight words found twice or more.

    Window hashes (64 bits, compared within one text only) are built by
    doubling: two words, four, eight. They are then sorted with their
    positions, so equal windows become neighbours. Texts without a repeated
    window, nearly all of them, skip the sort.
    """
    df = df.withColumn("_h1", F.transform("_words", lambda w: F.xxhash64(w)))
    for n in (1, 2, 4):
        df = df.withColumn(f"_h{2 * n}", _joined_hashes(f"_h{n}", n))
    df = df.withColumn("_windows", F.slice("_h8", 1, F.greatest(F.size("_h8") - (WINDOW - 1), F.lit(0))))
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeated = F.filter(
        "_sorted",
        lambda w, k: (w["h"] == F.get("_sorted", k - 1)["h"]) | (w["h"] == F.get("_sorted", k + 1)["h"]),
    )
    # A null neighbour (first or last window) makes the comparison null unless the other side is equal.
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end")
        ),
        lambda acc: acc["n"],
    )
    return df.withColumn("n_repeat_words", F.when(F.col("_sorted").isNull(), 0).otherwise(covered).cast("long"))


def document_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the statistics that the quality rules read.

    Counts (long): n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words. Shares (double, 0 for texts without words): symbols,
    upper-case letters per word character, ``!`` per word, repeated
    lines and words, distinct words, and the mean word length.

    A null text counts as empty. Repeated rows and ids each keep their row.
    Other columns of ``documents`` are ignored, whatever their names.
    """
    df = documents.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text")
    ).withColumn("_words", words(F.col("_text")))
    df = _with_repeated_words(df)
    has_word = f"[^{SEPARATORS}]"
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(has_word)))
    counts = df.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count_matching(F.col("_text"), f"[^{SYMBOLS}]+").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("_lines").alias("_n_lines"),
        F.size(F.array_distinct("_h1")).alias("_n_distinct"),
        count_matching(F.col("_text"), r"\P{Lu}+").alias("_n_upper"),
        count_matching(F.col("_text"), "[^!]+").alias("_n_exclaims"),
    )

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_n_upper", "word_chars").alias("upper_share"),
        share("_n_exclaims", "n_words").alias("exclaims_per_word"),
        share("n_dup_lines", "_n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_word_share"),
        share("_n_distinct", "n_words").alias("distinct_word_share"),
        share("word_chars", "n_words").alias("mean_word_chars"),
    )
