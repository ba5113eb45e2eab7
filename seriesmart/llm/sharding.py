"""Shard documents by jump consistent hashing.

A shard depends on the key and the number of shards alone. Appending a shard moves
``1 / (n + 1)`` of the rows, all of them into the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
# Rows that one task numbers at a time.
ROWS_PER_BIN = 20_000


def jump_shards(key: Column, shards: int) -> Column:
    """A struct of the key's ``shard`` among ``shards`` and ``grown``, its shard among one more.

    The key seeds a row of draws. From bucket ``b`` a draw ``r`` in (0, 1] jumps to
    bucket ``floor((b + 1) / r)``; the last bucket below the number of shards is the
    shard. One walk serves both numbers, since it doesn't depend on them. Null is a key.
    """
    def jump(state: Column, step: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        return F.when(at > shards, state).otherwise(F.struct(
            F.when(at < shards, at).otherwise(state["shard"]).alias("shard"), at.alias("grown"),
            F.floor((at + 1) / draw).cast("long").alias("next")))

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("shard"), zero.alias("grown"), zero.alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` per row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus 16 for the record around it; a null text
    counts as empty. ``law`` names the promise kept: ``key``, a row's shard follows from
    its id and the number of shards. ``grown_shard`` is the shard after one more is
    appended. ``slot`` numbers the rows of a shard from 0 without gaps. Rows are numbered
    in bins, and each bin starts where the ones before it end, so no task holds a whole
    shard. Rows with the same id share a shard; a null id is an id like any other.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.withColumn("_jump", jump_shards(F.col("doc_id"), shards)).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.col("_jump.shard").cast("int").alias("shard"), F.col("_jump.grown").cast("int").alias("grown_shard"))

    bins = max(1, math.ceil(docs.select("doc_id").count() / shards / ROWS_PER_BIN))
    bin_of = F.pmod(F.xxhash64("doc_id", F.lit("bin")), F.lit(bins))
    starts = (docs.select("doc_id", jump_shards(F.col("doc_id"), shards)["shard"].cast("int").alias("shard"))
              .groupBy("shard", bin_of.alias("bin")).agg(F.count("*").alias("rows"))
              .withColumn("start", F.sum("rows").over(
                  Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)))
              .select("shard", "bin", F.coalesce("start", F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "bin").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("bin", bin_of).withColumn("row", F.row_number().over(within))
            .join(starts, ["shard", "bin"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("row") - 1).cast("long").alias("slot"), "grown_shard"))


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The rows of ``docs`` with their ``shard``; a column of that name is replaced."""
    return docs.withColumn("shard", jump_shards(F.col("doc_id"), shards)["shard"].cast("int"))
