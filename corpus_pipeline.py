"""From raw documents to a training mix, one operator a stage.

Every stage reads what the one before it kept.  ``run`` writes the result of
each stage as Parquet into the shared job folder and reads it again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.llm import decontamination, jaccard_join, language_id, secret_scan, source_mixing
from probelake.llm.tables import saved, without


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language cannot be told."""
    found = language_id.identify(docs, language_id.fit(docs))
    return without(docs, found.where("NOT accepted").select("doc_id"), "unknown-language")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return jaccard_join.one_per_group(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; items of fewer than five words occur by chance."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.contained_items(docs, items, least_words=decontamination.WORDS)
    return without(docs, found.select("doc_id"), "contaminated")


def no_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live; all documents stay."""
    return secret_scan.mask(docs, F.col("source"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight; ``words_taken`` says how much of each, repeats included."""
    return source_mixing.mixed(docs)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", distinct_texts),
    ("benchmark decontamination", no_benchmark_items),
    ("secret scans", no_live_secrets),
    ("source mixing", weighted_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-').lower()}")
    return docs
