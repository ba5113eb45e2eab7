"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two fingerprints that differ in at most ``k`` bits agree
in at least ``8 - k`` of their 8 bytes. An inverted index over byte positions finds
the pairs: its keys are small groups of (position, byte), chosen so that every such
pair meets under at least one key. A pair that meets has its shared bytes counted,
must reach the guaranteed minimum, and is then compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart.llm.components import connected_components
from seriesmart.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Above this many fingerprints under one key, links are found without comparing pairs.
DENSE_KEY = 256

# A-Z to lower case; every other byte stays, so characters beyond ASCII are kept as they are.
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLOCK = 65536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text, as an unsigned 64-bit number.

    Words are runs of anything but ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words, or null, has fingerprint 0. A bit is
    set when more than half of the shingles, repeats included, have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _BLOCK):
        part = words[at:min(at + _BLOCK, total) + shingle_words - 1]
        grams = (zip(*(part[i:] for i in range(shingle_words)))
                 if len(part) >= shingle_words else [part])
        digests = b"".join([xxhash.xxh64_digest(b" ".join(gram), HASH_SEED) for gram in grams])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` per row of ``docs``; ``bits`` holds the fingerprint as a signed long."""
    def batches(rows):
        for batch in rows:
            found = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "bits"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("bits", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def _byte(bits: Column, position: int) -> Column:
    return F.shiftrightunsigned(bits, 8 * position).bitwiseAND(F.lit(255))


def _index_keys(max_bits: int) -> list[tuple[int, ...]]:
    """Groups of byte positions under which each fingerprint is filed.

    With ``m = 8 - max_bits`` bytes certain to agree, any ``max_bits + g`` positions hold
    at least ``g`` of them, so all groups of ``g`` among that many positions suffice.
    """
    group = min(3, 8 - max_bits)
    return list(combinations(range(max_bits + group), group))


def _index(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(key, bits)``: the positions of a group as a bit mask, then its bytes."""
    keys = []
    for group in _index_keys(max_bits):
        key = F.lit(sum(1 << p for p in group)).cast("long")
        for position in group:
            key = F.shiftleft(key, 8).bitwiseOR(_byte(F.col("bits"), position))
        keys.append(key)
    return prints.select("bits", F.explode(F.array(*keys)).alias("key"))


def _linked(max_bits: int) -> Column:
    """Whether rows ``x`` and ``y`` under one key are a pair to keep, each pair under one key only."""
    differing = F.col("x.bits").bitwiseXOR(F.col("y.bits"))
    groups = _index_keys(max_bits)
    width = len(groups[0])
    same = [F.when(_byte(differing, p) == 0, 1).otherwise(0) for p in range(8)]
    shared = sum(same[1:], same[0])
    rest = F.lit(0)
    for position in range(groups[-1][-1] + 1):
        rest = rest.bitwiseOR(same[position] * (1 << position))
    lowest = F.lit(0)
    for _ in range(width):  # the lowest positions that agree name the one key that reports the pair
        bit = rest.bitwiseAND(-rest)
        lowest, rest = lowest.bitwiseOR(bit), rest.bitwiseXOR(bit)
    return ((F.col("x.bits") < F.col("y.bits")) & (shared >= 8 - max_bits)
            & (F.bit_count(differing) <= max_bits)
            & (lowest == F.shiftrightunsigned(F.col("x.key"), 8 * width)))


def _dense_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among crowded fingerprints, in number proportional to the fingerprints.

    Two fingerprints are within ``k`` bits exactly if some third value lies within
    ``k // 2`` bits of one and ``k - k // 2`` of the other. Each fingerprint names all
    values near it, and those that name the same value are hung on the smallest.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(sum(1 << b for b in bits), n) for n in range(far + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(int(np.uint64(m).astype(np.int64))) for m, _ in flips])
    around = prints.select("bits", F.explode(masks).alias("mask")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("middle"),
        (F.bit_count("mask") <= near).alias("close"))
    centres = (around.groupBy("middle")
               .agg(F.min(F.when(F.col("close"), F.col("bits"))).alias("centre"), F.count("*").alias("n"))
               .filter("n > 1 and centre is not null"))
    return (around.join(centres.hint("merge"), "middle").filter("bits <> centre")
            .select(F.col("centre").alias("a"), F.col("bits").alias("b")))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, dense_key: int = DENSE_KEY) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``bits`` within ``max_bits`` of each other.

    Every pair under a key is compared, except where a key holds more than ``dense_key``
    fingerprints: those are linked through shared neighbours, which gives the same
    components. No pair is lost: one that meets only under crowded keys has both ends there.
    Joins ask for a merge: Spark takes the rows made by ``explode`` to be as few as the
    fingerprints, and would send all of them to every machine.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("the byte index needs max_bits from 0 to 7")
    index = _index(prints, max_bits)
    crowded = stored(index.groupBy("key").count().filter(F.col("count") > dense_key).select("key"), "keys")
    dense = bool(crowded.take(1))
    sparse = index.join(crowded, "key", "left_anti") if dense else index
    links = (sparse.alias("x").join(sparse.alias("y").hint("merge"), (F.col("x.key") == F.col("y.key")) & _linked(max_bits))
             .select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b")))
    if dense:
        among = index.join(crowded, "key", "left_semi").select("bits").distinct()
        links = links.unionByName(_dense_links(among, max_bits))
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    dense_key: int = DENSE_KEY) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 hexadecimal digits. Documents link when their fingerprints
    differ in at most ``max_bits`` bits; ``component_id`` is the smallest ``doc_id``
    reachable over links, the document's own included. Texts without words share
    fingerprint 0 and so belong together. A row without ``doc_id`` takes part and gets
    its group's id, null if the group has none. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_bits, dense_key))
    grouped = stored(distinct.join(roots.withColumnRenamed("node", "bits").hint("merge"), "bits", "left")
                     .select("bits", "first_id", F.coalesce("root", "bits").alias("root")), "groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest.hint("merge"), "root").select("bits", "component_id")
    return (prints.join(found.hint("merge"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, less near duplicates: a group keeps its smallest ``doc_id``.

    An id stands for one document, so a row repeated under its id stays once. Rows without
    an id can't be told apart and all stay.
    """
    groups = stored(near_duplicates(docs, shingle_words, max_bits), "near-duplicates")
    dropped = stored(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    repeated = stored(groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1")
                      .select("doc_id"), "repeated")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated.take(1):
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
    return kept
