"""The operators of this package applied to the tables of a data folder.

Each function takes a session and a folder of ``<table>.parquet`` and returns
its operator's result over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    classifier, decontamination, main_text, mixing, repeated_passages, rules, simhash, token_counts, token_files, warc,
)
from meterflow.session import new_work_dir
from meterflow.sources.files import read_table

END_OF_DOCUMENT = 2


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per document and item."""
    return decontamination.benchmark_overlaps(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    ).withColumnRenamed("item", "item_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weights 1, 2, 3 takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a hash of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out third."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    scores = classifier.score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return token_counts.count_section_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, as read back from token files."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path(), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after passages of 400 bytes that occur twice are removed."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the base rules and the learned rules keep it."""
    return rules.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from WARC archives, copies stored as revisits."""
    files = warc.write_warc(read_table(spark, data_dir, "pages"), new_work_dir(spark, "warc"))

    def page(column: str) -> Column:
        return F.try_element_at(F.split(column, ":"), F.lit(3)).try_cast("long")

    return warc.read_warc(spark, files).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
