"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and works on what the one before it
kept; its result is written as Parquet and read again before the next. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontamination, mixing, rules, simhash, token_files
from meterflow.llm.queries import END_OF_DOCUMENT, tokenizer_path
from meterflow.session import new_work_dir
from meterflow.sources.files import read_table


def document_key() -> Column:
    """A hash of the text, with the doc_id: an id alone may be missing or name several documents."""
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return F.concat_ws(" ", digest, F.col("doc_id").cast("string"))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is not in the only column of ``keys``."""
    return docs.join(keys.distinct(), document_key() == keys[keys.columns[0]], "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    keyed = docs.select("doc_id", "text", document_key().alias("document_key"))
    verdicts = rules.judge_documents(keyed, read_table(spark, data_dir, "labels"), keep=["document_key"])
    return without(docs, verdicts.where("not kept").select("document_key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest doc_id, if any has one.

    Rows are numbered, as an id may be missing or stand in several rows. The
    numbers are stored with the rows, since another scan could number them
    differently.
    """
    folder = new_work_dir(spark, "numbered-documents")
    number = F.monotonically_increasing_id()
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash"), number.alias("row"))
    docs.select(place.alias("place"), F.struct(*docs.columns).alias("document")).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("row", F.col("place.row"))
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    first = (
        groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "place"), "row")
        .groupBy("component_id").agg(F.min("place").alias("place")).select("place.row")
    )
    return rows.join(first, "row", "left_semi").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    keyed = docs.select(document_key().alias("doc_id"), "text")
    leaks = decontamination.benchmark_overlaps(keyed, read_table(spark, data_dir, "benchmark"))
    return without(docs, leaks.select(F.col("doc_id").alias("document_key")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files; returns where each document lies and a checksum of its ids."""
    folder = new_work_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, folder, tokenizer_path(), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
