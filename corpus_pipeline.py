"""From raw documents to shards of training text.

Each stage takes the documents that the one before kept and returns those it keeps, with
the same columns; the last adds their shard. Between stages the documents are written to
the shared folder, so a lost machine costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmart.llm import decontaminate, mixing, sharding, simhash, toxicity
from seriesmart.session import stored
from seriesmart.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by the nearest labelled examples."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints of 4-word shingles link at 4 bits or fewer."""
    return simhash.one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources keep to their weights."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
