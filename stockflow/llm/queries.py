"""Queries over the text tables: each takes (spark, folder) and returns a DataFrame.

They run an operator of this package over a whole table with its production settings and derive
compact columns, such as digests, from what it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    decontamination, feistel_shards, host_reputation, parity_join, piece_encoding, quality_rules,
    repeated_spans, secret_scan, source_divergence, token_alignment, token_counts,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item, and those items."""
    match = decontamination.item_matches(F.col("text"), _table(spark, folder, "benchmark"))
    found = _table(spark, folder, "documents").select("doc_id", match.alias("m"))
    return found.select(
        "doc_id", "m.n_words", decontamination.n_hit(F.col("m")).alias("n_hit"),
        F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("m")).alias("contaminated"))


def token_counts_by_document(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of `limit`."""
    text = F.coalesce("text", F.lit(""))
    return (_table(spark, folder, "documents")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_counts.token_count(text, token_counts.default_tokenizer()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids and the text that they decode to, as digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ids = piece_encoding.encoded(docs, piece_encoding.default_model(), decode=True)
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out of the fit."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_rules.scored(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= quality_rules.GOOD_FROM).cast("int").alias("predicted"))


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of each document; shards differ by one document at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = feistel_shards.shuffled(rows, ["doc_id", "size", "text_crc32"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = [host_reputation.Rule("allow", "com", "/"), host_reputation.Rule("block", "example.com", "/en/"),
             host_reputation.Rule("allow", "www.example.com", "/en/"), host_reputation.Rule("block", "net", "/es/"),
             host_reputation.Rule("block", "net", "/fr/")]
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&"))


def _same_text(text: Column) -> Column:
    """A key of 128 bits that whole texts share if they differ in white space only."""
    letters = F.regexp_replace(text, r"\s+", "")
    return F.struct(F.xxhash64(letters), F.xxhash64(F.lit(1), letters))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on each page's url, by rules or by the quality of labelled texts on its host.

    A page's article leads to the labelled documents with the same text; their mean quality is the
    page's outcome. Only keys of texts are joined, and pages are counted by host and key before.
    """
    pages = _table(spark, folder, "pages")
    article = F.regexp_replace(F.regexp_extract("html", "(?s)</h1>(.*)</article>", 1), "<[^>]*>", "")
    for entity, character in ENTITIES:
        article = F.replace(article, F.lit(entity), F.lit(character))
    quality = (_table(spark, folder, "documents").select("doc_id", _same_text(F.col("text")).alias("key"))
               .join(_table(spark, folder, "labels"), "doc_id").groupBy("key").agg(F.avg("quality").alias("good")))
    shown = pages.groupBy(host_reputation.host_of(F.col("url")).alias("host"), _same_text(article).alias("key")).agg(
        F.count("*").alias("pages"))
    outcomes = shown.join(quality, "key").select("host", "good", "pages")
    return host_reputation.judged(pages.select("page_id", "url"), outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and the least doc_id that near copies lead to."""
    return parity_join.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    left = repeated_spans.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document: tokens, groups and links between them, and how common
    the links' pairs of ids are among all documents."""
    found = token_alignment.aligned(_table(spark, folder, "documents").select("doc_id", "text"),
                                    *token_alignment.default_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.with_strength(found.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by kind, all spans, and a digest of those without checksum."""
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    base = secret_scan.KINDS[:3]
    counts = [secret_scan.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(F.col("found"), base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("found")).alias("spans"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return source_divergence.divergence(_table(spark, folder, "documents").select("lang", "source", "text"))
