"""Corpus jobs over a folder of tables, each ``(spark, root) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmart.llm import (byte_repeats, decontaminate, mixing, neighbours, passages, secret_scan, sharding, simhash,
                            tokens, toxicity, wrappers)
from seriesmart.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    return decontaminate.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has passwords, keys and tokens."""
    return secret_scan.scan_secrets(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that occur in several documents, and which document keeps them."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, and its place there."""
    return sharding.assign_shards(_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return wrappers.page_texts(_table(spark, root, "pages"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens every document has, with the tokenizer in the folder TOKENIZER_DIR."""
    return tokens.token_counts(_table(spark, root, "documents"), tokens.read_model())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, and the examples it rests on."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix_plan(_table(spark, root, "documents"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document already stands in earlier text, and the hash of what is left."""
    return byte_repeats.repeats_report(_table(spark, root, "documents"))
