"""Runnable corpus jobs over a data folder: each takes ``(spark, base)`` and returns a DataFrame.

``base`` holds ``documents``, ``pages``, ``embeddings``, ``labels`` and
``benchmark`` as ``{name}.parquet``.  Every job covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.llm import (centroid_clusters, decontamination, embedding_dedup, fill_in_middle, html_text, jaccard_join,
                           language_id, license_scan, secret_scan, source_mixing, substring_dedup, token_files)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part that a document belongs to when labelled rows are split for learning and testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = table(spark, base, "documents")
    found = language_id.identify(docs, language_id.fit(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def license_mentions(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan(table(spark, base, "documents"))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document, with the number that look live; a source is an owner."""
    return secret_scan.scan(table(spark, base, "documents"), F.col("source"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contained_items(table(spark, base, "documents"), table(spark, base, "benchmark"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes of every document."""
    return source_mixing.mix(table(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(table(spark, base, "pages"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with the same label."""
    return embedding_dedup.near_duplicates(table(spark, base, "embeddings"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return jaccard_join.classes(table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that repeat in the corpus."""
    return substring_dedup.without_repeats(table(spark, base, "documents")).drop("kept_text")


def token_checksums(spark: SparkSession, base: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files they were written to.

    The vocabulary comes from the folder that TOKENIZER_DIR names; id 2 ends a document.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_files.read(token_files.write(table(spark, base, "documents"), vocabulary, end_id=2))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 components, after ten rounds."""
    found = centroid_clusters.clusters(table(spark, base, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(centroid, 256).alias("centroid_sha256"))


def fill_in_middle_examples(spark: SparkSession, base: str) -> DataFrame:
    """Fill-in-the-middle example of every document, by checksum, with the checksum of the text restored from it."""
    found = fill_in_middle.fill_in_middle(table(spark, base, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
