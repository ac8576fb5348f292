"""From raw documents to token ids: five stages, each written as a table and read by the next.

Every stage takes (spark, docs, folder), where `folder` holds the labels and benchmark tables, and
works on all documents that the stages before it kept. All stages but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import decontamination, parity_join, piece_encoding, quality_rules, repeated_spans
from stockflow.sources.store import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules don't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality_rules.fit(docs, labels) >= quality_rules.GOOD_FROM)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that near copies link, the one with the least id."""
    copies = parity_join.near_duplicates(docs).where("component_id < doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less the passages that earlier ones have; those of which nothing is left go."""
    left = repeated_spans.without_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items, less long runs of them."""
    clean = decontamination.decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's SentencePiece ids with begin and end, as little-endian 32-bit numbers."""
    ids = piece_encoding.encoded(docs.select("doc_id", "lang", "source", "text"), piece_encoding.default_model())
    return ids.withColumnRenamed("ids", "token_ids").withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_test_items),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder."""
    folder = folder.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
