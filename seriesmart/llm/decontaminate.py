"""Find short benchmark items inside documents of any length.

Containment is one-sided: a document of 20,000 words holds a 40-word item whole while
their overall similarity is near zero, so comparing equal-sized signatures would miss
it. Here only the items have signatures. An item's MinHash signature is its smallest
shingle hashes, as many as its size class needs so that a document holding the wanted
share of the item cannot avoid all of them. Documents that meet a signature are
candidates, and their shingles are then compared with the item's exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.session import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Items of up to so many shingles share a signature length; the last class takes all longer ones exactly.
SIZE_CLASSES = (8, 16, 24, 32, 48, 64, 96, 128, 256)


def _words(text: str) -> Column:
    """Lower-case words: runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{M}\p{N}]+"), "")


def _each_shingle(build) -> Column:
    """``build`` applied to the words of every shingle in the column ``words``."""
    words = F.col("words")
    starts = F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: build(
        first, *[F.get(words, i + n) for n in range(1, SHINGLE_WORDS)]))


def item_shingles(items: DataFrame) -> DataFrame:
    """``(item_id, shingle, hash, n_shingles)``: the distinct shingles of every item."""
    shingles = (items.select("item_id", _words("text").alias("words"))
                .select("item_id", F.explode(_each_shingle(lambda *w: F.concat_ws(" ", *w))).alias("shingle"))
                .distinct())
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    return (shingles.join(sizes, "item_id")
            .withColumn("hash", F.xxhash64(*[F.get(F.split("shingle", " "), n) for n in range(SHINGLE_WORDS)])))


def signatures(shingles: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(hash, item_id)``: each item's smallest hashes, enough for its size class.

    A document with at least ``c`` of an item's ``n`` shingles lacks at most ``n - c``,
    so ``n - c + 1`` hashes always include one that it has.
    """
    bound = F.col("n_shingles")
    for top in reversed(SIZE_CLASSES):
        bound = F.when(F.col("n_shingles") <= top, top).otherwise(bound)
    needed = bound - F.ceil(bound * F.lit(containment) - 1e-9) + 1
    smallest = shingles.groupBy("item_id").agg(F.array_sort(F.collect_set("hash")).alias("hashes"),
                                               F.first("n_shingles").alias("n_shingles"))
    return smallest.select("item_id", F.explode(F.slice("hashes", F.lit(1), needed.cast("int"))).alias("hash"))


def benchmark_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item of which a document holds the wanted share.

    ``docs(doc_id, text)`` are searched whole; ``containment`` is the share of the item's
    distinct five-word shingles that occur in the document. Case, punctuation and
    spacing don't matter. Rows without an id or text and items of fewer than five words
    match nothing; rows that share a ``doc_id`` count as one document.
    """
    shingles = stored(item_shingles(items.select("item_id", "text").filter("item_id is not null")), "items")
    wanted = stored(signatures(shingles, containment), "signatures")
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    words = docs.select("doc_id", _words("text").alias("words"))
    met = (words.select("doc_id", F.explode(_each_shingle(F.xxhash64)).alias("hash"))
           .join(wanted, "hash").select("doc_id", "item_id").distinct())
    candidates = stored(met, "candidates")

    found = (docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
             .select("doc_id", _words("text").alias("words"))
             .select("doc_id", F.explode(F.array_distinct(
                 _each_shingle(lambda *w: F.concat_ws(" ", *w)))).alias("shingle"))
             .join(shingles.select("item_id", "shingle", "n_shingles"), "shingle"))
    return (found.join(candidates, ["doc_id", "item_id"], "left_semi")
            .groupBy("doc_id", "item_id", "n_shingles").agg(F.count_distinct("shingle").alias("shared"))
            .select("doc_id", "item_id", (F.col("shared") / F.col("n_shingles")).alias("containment"))
            .filter(F.col("containment") >= containment - 1e-9))


def without_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    leaked = stored(benchmark_leaks(docs, items, containment).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
