"""Training-data jobs over a folder of tables: each takes (spark, folder) and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphdocs.llm import byte_bpe, chats, context_trees, decontamination, lines, neighbours, phrases, secrets, simhash, toxicity, warc, word_bpe


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render logged conversations, leaving out those that longer ones begin with."""
    return chats.formatted(table(spark, folder, "conversations"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and group those whose fingerprints are close."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find passwords, access keys and long hexadecimal strings in documents."""
    return secrets.report(table(spark, folder, "documents"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark passages that stand in documents."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score how well the corpus predicts each document."""
    return context_trees.scores(table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    return byte_bpe.token_digests(table(spark, folder, "documents"), byte_bpe.read_vocabulary())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled documents and score every document."""
    return toxicity.predictions(table(spark, folder, "documents"), table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each line of the documents once, near copies included."""
    return lines.without_repeated_lines(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into web archives, read these back, and return what each record says."""
    records = warc.archived(table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the lower-case vocabulary, decode it again, and return digests of both."""
    return word_bpe.token_digests(table(spark, folder, "documents"), word_bpe.read_vocabulary())


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fixed phrases of each language."""
    return phrases.phrases(table(spark, folder, "documents"))
