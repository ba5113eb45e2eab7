"""Passages that repeat across documents, found by content-defined chunks and exact to the word.

A passage repeats where ``min_words`` words in a row, a window, also stand in another
document. To compare every window of every text would cost a row per word, so two steps
are taken. First a gear hash rolls over the words of each text and cuts it where the hash is
smallest among its neighbours. Cuts depend on the nearest words alone, so an insertion moves
none but those beside it, and equal windows hold equal chunks. A window with a chunk that
no other document has can't repeat. The other windows are then compared one by one, which
gives passages their exact extent. They travel together, by a chunk that they share, and are
joined to runs where they are compared: a row per window would fill the disks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 51      # a repeat counts from so many words on
CROWDED = 1000      # a chunk that more documents have is too frequent to gather windows by,
SHARES = 64         # and windows of nothing else are dealt over so many tasks
_BLOCK = 1 << 16    # words hashed at a time, and about the rows of a batch

# One random 64-bit number per byte value; the fixed seed keeps hashes equal on all machines.
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)), dtype=np.uint64)
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _range_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:stop]`` for each pair, which doesn't depend on where the range stands."""
    powers, inverses = _powers_to(1 << max(16, len(values).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(values * powers[:len(values)], dtype=np.uint64))
    found = (sums[stops] - sums[starts]) * inverses[starts]
    for factor in (0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD):
        found = (found ^ (found >> np.uint64(32))) * np.uint64(factor)
    return found ^ (found >> np.uint64(32))


def split_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and hash of every word of ``data``."""
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(codes > 32, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    hashes = [np.zeros(0, np.uint64)]
    for at in range(0, len(starts), _BLOCK):
        some, ends = starts[at:at + _BLOCK], stops[at:at + _BLOCK]
        hashes.append(_range_hashes(_BYTES[codes[some[0]:ends[-1]]], some - some[0], ends - some[0]))
    return starts, stops, np.concatenate(hashes)


def _gear(min_words: int) -> tuple[int, int]:
    """Words that the rolling hash remembers, and hashes among which a cut has the smallest.

    The hashes that depend on nothing outside ``min_words`` words fill two such stretches, so
    those words hold two cuts at least, and with them a whole chunk.
    """
    memory = next(size for size in (16, 8, 4, 2, 1) if size <= max(1, min_words // 3))
    return memory, (min_words - memory + 1) // 2


def chunks(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests of the chunks of hashed ``words``, and the first and the next chunk after those of each window.

    A digest also covers the words by which the chunk's first cut was found, so that
    even a chunk of one word is telling.
    """
    memory, span = _gear(min_words)
    if len(words) < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    count = len(words) - memory + 1
    rolled = np.zeros(count, np.uint64)
    for age in range(memory):  # each further word shifts the older ones, until they drop out
        rolled += words[memory - 1 - age:][:count] << np.uint64(64 // memory * age)
    least = np.lib.stride_tricks.sliding_window_view(rolled, span).argmin(axis=1)
    cuts, cut = np.unique(least + np.arange(len(least)), return_inverse=True)
    windows = len(words) - min_words + 1
    return _range_hashes(words, cuts[:-1], cuts[1:] + memory), cut[:windows], cut[len(cut) - windows:]


def _known(digests: np.ndarray, halves: pa.Scalar) -> np.ndarray:
    """Whether each digest is among those whose upper ``halves`` are given."""
    return np.isin(digests.view(np.int64) >> 32, halves.values.to_numpy(zero_copy_only=False))


def _by_text(docs: DataFrame, fields: list[T.StructField], rows_of: Callable[..., list[pa.Array]]) -> DataFrame:
    """``doc_id`` and ``fields`` for the rows that ``rows_of`` makes of the other columns of each row."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(f.name for f in fields)]
        for part in parts:
            made, count = [], 0
            for at in range(part.num_rows):
                columns = rows_of(*(column[at] for column in part.columns[1:]))
                if len(columns[0]):
                    made.append([pa.repeat(part.column(0)[at], len(columns[0])), *columns])
                    count += len(columns[0])
                if made and (count >= _BLOCK or at == part.num_rows - 1):
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*made)], names=names)
                    made, count = [], 0
            if made:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*made)], names=names)

    return docs.mapInArrow(batches, T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *fields]))


def _chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, digest)``: every different chunk of every text."""
    def rows_of(text: pa.Scalar) -> list[pa.Array]:
        return [pa.array(np.unique(chunks(split_words((text.as_py() or "").encode())[2], min_words)[0]).view(np.int64))]

    return _by_text(docs.select("doc_id", "text"), [T.StructField("digest", T.LongType())], rows_of)


def _windows(docs: DataFrame, min_words: int, crowded: bool) -> DataFrame:
    """``(doc_id, digest, word, window, start, stop)``: the windows of each text whose chunks are all ``shared``.

    Neighbouring windows go by the ``digest`` of the first chunk in them that isn't frequent, in one
    row: the number of the first one's first ``word``, and for each its own digest and its bytes.
    Windows without such a chunk are ``crowded``. They are asked for apart and have a row and digest each.
    """
    def rows_of(text: pa.Scalar, shared: pa.Scalar, frequent: pa.Scalar) -> list[pa.Array]:
        if crowded and not len(frequent.values):
            return [pa.nulls(0)]
        starts, stops, words = split_words((text.as_py() or "").encode())
        digests, first, after = chunks(words, min_words)
        lacking = np.append(0, np.cumsum(~_known(digests, shared)))
        at = np.flatnonzero(lacking[after] == lacking[first])
        rare = np.flatnonzero(~_known(digests, frequent))
        key = np.append(rare, len(digests))[np.searchsorted(rare, first[at])]
        wanted = (key >= after[at]) == crowded
        at, key = at[wanted], key[wanted]
        windows = _range_hashes(words, at, at + min_words)
        begins = np.flatnonzero(crowded | (np.diff(at, prepend=-2) > 1) | (np.diff(key, prepend=-1) != 0))
        row = pa.array(np.append(begins, len(at)), pa.int32())
        return [pa.array((windows[begins] if crowded else digests[key[begins]]).view(np.int64)), pa.array(at[begins], pa.int32()),
                pa.ListArray.from_arrays(row, pa.array(windows.view(np.int64))),
                pa.ListArray.from_arrays(row, pa.array(starts[at], pa.int32())),
                pa.ListArray.from_arrays(row, pa.array(stops[at + min_words - 1], pa.int32()))]

    return _by_text(docs.select("doc_id", "text", "shared", "crowded"),
                    [T.StructField("digest", T.LongType()), T.StructField("word", T.IntegerType()),
                     T.StructField("window", T.ArrayType(T.LongType())), T.StructField("start", T.ArrayType(T.IntegerType())),
                     T.StructField("stop", T.ArrayType(T.IntegerType()))], rows_of)


def _one_by_one(windows: DataFrame) -> DataFrame:
    """A row per window: ``word`` and ``last_word`` are the same until windows are joined to runs."""
    word = F.col("word") + F.col("nth")
    return (windows.select("doc_id", "digest", "word", F.posexplode(F.arrays_zip("window", "start", "stop")).alias("nth", "at"))
            .select("doc_id", "digest", word.alias("word"), word.alias("last_word"), "at.*"))


def _repeated(windows: DataFrame) -> DataFrame:
    """The windows that two documents have, each with the ``other`` document that it is held against.

    The first document's own copy is held against the last one that has it, all others against
    the first. So the smaller of a row's two ids is the first.
    """
    own = F.col("doc_id") == F.col("first")
    return windows.filter("first < last").select("digest", "doc_id", F.when(own, F.col("last")).otherwise(F.col("first")).alias("other"),
                                                 "word", "last_word", "start", "stop")


def _runs(parts: DataFrame, *place: str) -> DataFrame:
    """Neighbouring or overlapping parts of a ``place`` that are held against the same document, as one."""
    order = Window.partitionBy(*place).orderBy("word", "last_word")
    goes_on = (F.col("word") - F.lag("last_word").over(order) <= 1) & (F.lag("other").over(order) == F.col("other"))
    return (parts.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("begins").over(order))
            .groupBy(*place, "run")
            .agg(F.min("other").alias("other"), F.min("word").alias("word"), F.max("last_word").alias("last_word"),
                 F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, start, stop, n_words, first_doc_id, is_first)`` per repeated passage of ``docs(doc_id, text)``.

    A passage is a longest run of at least ``min_words`` words that one other document has
    too; ``start`` and ``stop`` are its byte offsets. ``first_doc_id`` is the smallest id
    that has those words, and that document's own copy has ``is_first`` and is the one to
    keep. Where an earlier document has only a part of a longer repeat, that part is a
    passage of its own, and neighbouring passages overlap by less than ``min_words`` words.
    So every ``min_words`` repeated words are first in exactly one document. Words are
    compared without the white space between them. Null and empty texts have no passages.
    Rows without an id are left out, and rows that share an id count as one document.
    ``min_words`` is 2 at least.
    """
    if min_words < 2:
        raise ValueError("a passage has two words at least")
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    # Chunks are cut once to count them and once to join: so Spark can sum up and split frequent ones.
    found = _chunks(docs, min_words)
    shared = (found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("rows"))
              .filter("first < last").select("digest", (F.col("rows") > CROWDED).alias("crowded")))
    # Half a digest is enough to tell the chunks of one text apart.
    half = F.shiftright("digest", 32).cast("int")
    shared = found.join(shared, "digest").groupBy("doc_id").agg(
        F.collect_set(half).alias("shared"), F.collect_set(F.when(F.col("crowded"), half)).alias("crowded"))
    # The texts are the large side: they stream past the chunks and needn't be sorted.
    texts = docs.join(shared.hint("shuffle_hash"), "doc_id")
    # Equal windows go by the same chunk, so one shuffle by chunks brings them together, and neighbours with them.
    same = Window.partitionBy("digest", "window")
    windows = (_one_by_one(_windows(texts, min_words, crowded=False).repartition("digest"))
               .withColumn("first", F.min("doc_id").over(same)).withColumn("last", F.max("doc_id").over(same)))
    # Windows that very many documents may have are summed up first, and dealt over several tasks to be joined.
    crowded = _one_by_one(_windows(texts, min_words, crowded=True)).withColumn("share", F.pmod(F.hash("doc_id"), F.lit(SHARES)))
    ends = (crowded.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.collect_set("share").alias("shares"))
            .select("digest", "first", "last", F.explode("shares").alias("share")))
    parts = (_runs(_repeated(windows), "digest", "doc_id")
             .unionByName(_repeated(crowded.join(ends, ["digest", "share"]))).drop("digest"))
    first = F.least("doc_id", "other")
    return _runs(parts, "doc_id").select(
        "doc_id", F.col("start").cast("long").alias("start"), F.col("stop").cast("long").alias("stop"),
        (F.col("last_word") - F.col("word") + min_words).cast("long").alias("n_words"), first.alias("first_doc_id"),
        (F.col("doc_id") == first).alias("is_first"))
