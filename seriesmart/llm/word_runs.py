"""Periodic runs of words: stretches in which the same few words repeat over and over.

Every group of 1, 2, 4, 8, ... words in a row gets a number, the same for equal groups. A
group of twice the length is the pair of its halves' numbers, so no text is compared. In a
run with period ``p`` each group of at least ``p`` words stands again just ``p`` words on.
So for each length, places whose group returns at one and the same distance follow each
other along the whole run, and show its period and both its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 24      # a run has at least so many words
MIN_TURNS = 3       # and at least so many periods
_BLOCK = 1 << 18    # texts are taken together up to so many words

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_turns: int = MIN_TURNS) -> np.ndarray:
    """``(start, length, period)`` rows of all runs among numbered ``words``, by start, then period.

    A run's period is its smallest, and no neighbouring word continues it. ``min_turns``
    must be 3 or more: shorter runs may hold no group that returns.
    """
    size, found = 1, [np.zeros((0, 3), np.int64)]
    names, places = words.astype(np.int64), np.arange(len(words))
    while len(places):
        # Equal groups side by side, each kind in the order of its places.
        order = np.argsort(names, kind="stable")
        names, places = names[order], places[order]
        again = names[1:] == names[:-1]
        gaps = np.diff(places)
        near = np.flatnonzero(again & (gaps <= size) & (2 * gaps > size))
        near = near[np.argsort(places[near])]
        starts, periods = places[near], gaps[near]
        begins = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(periods, prepend=0) != 0))
        lengths = np.diff(np.append(begins, len(starts))) - 1 + periods[begins] + size
        long = lengths >= np.maximum(min_words, min_turns * periods[begins])
        found.append(np.stack([starts[begins], lengths, periods[begins]], axis=1)[long])
        # A group that occurs once is in no longer group that occurs twice.
        twice = np.append(again, False) | np.append(False, again)
        numbers = np.full(len(words) + size, -1, np.int64)
        numbers[places[twice]] = np.cumsum(np.append(True, ~again))[twice]
        places = np.flatnonzero((numbers[:-size] >= 0) & (numbers[size:] >= 0))
        names = numbers[places] * (len(words) + 1) + numbers[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: list[list[int]]) -> str:
    """The words without all but the first period of each run, joined by spaces."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = bytes(length - period)
    return b" ".join([word for word, keep in zip(words, kept) if keep] if runs else words).decode()


def _of_texts(texts: list[list[bytes]], min_words: int, min_turns: int) -> Iterator[tuple[list[tuple], str]]:
    """Runs and collapsed text of split texts, whose runs are found together."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for text in texts for word in (*text, b" ")], np.int64)
    ends = np.cumsum([len(text) + 1 for text in texts])
    words[ends - 1] = len(numbers) + np.arange(len(texts))  # a word of its own ends each text
    runs = find_runs(words, min_words, min_turns)
    cuts = np.searchsorted(runs[:, 0], ends)
    for text, end, first, last in zip(texts, ends, np.append(0, cuts), cuts):
        mine = (runs[first:last] - [end - 1 - len(text), 0, 0]).tolist()
        yield [tuple(run) for run in mine], _collapsed(text, mine)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_turns: int = MIN_TURNS) -> DataFrame:
    """``(doc_id, runs, text)`` for every row of ``docs(doc_id, text)``.

    Words are what stands between ASCII white space, numbered from 0. A run is a longest
    stretch of at least ``min_words`` words and ``min_turns`` periods in which words one
    period apart are equal; ``runs`` lists all of them as ``(start, length, period)`` in that
    order. ``text`` holds the words left when each run keeps its first period only, joined
    by spaces. Null, empty and blank texts have no runs and an empty ``text``. Repeated ids
    give a row each; other columns are left out.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", RUNS), T.StructField("text", T.StringType())])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at, texts, count = 0, [], 0
            for row, text in enumerate(part.column(1), 1):
                texts.append((text.as_py() or "").encode().split())
                count += len(texts[-1]) + 1
                if count >= _BLOCK or row == part.num_rows:
                    runs, rest = zip(*_of_texts(texts, min_words, min_turns))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0)[at:row], pa.array(runs, _ARROW_RUNS), pa.array(rest, pa.string())], names=schema.names)
                    at, texts, count = row, [], 0

    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """How periodic every text of ``docs(doc_id, text)`` is, one row per row.

    ``n_runs`` counts the runs. ``start``, ``length``, ``period`` and ``exponent_milli`` (1000
    times length by period, rounded down) describe the run with most periods, of equal ones
    the first, then that of the shorter period; without a run they are null. ``runs_sha256``
    is the hash of all runs, a line ``start,length,period`` each, and ``collapsed_sha256`` that
    of the text that :func:`collapse_runs` leaves.
    """
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    # Runs come by start, then period, and sorting keeps the order of equal ones.
    most = F.array_sort("runs", lambda a, b: F.signum(b["length"] * a["period"] - a["length"] * b["period"]).cast("int"))
    found = collapse_runs(docs).withColumn("most", F.get(most, F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
