"""Removing every stretch of bytes that already stood earlier in the corpus.

A stretch of ``SIZE`` bytes is a window. Windows can't be compared one by one over a
large corpus, so they travel in pieces: of the cores in a window (groups of ``CORE`` bytes)
the one with the smallest hash is its anchor, and neighbouring windows with one anchor form a
piece. Equal windows have equal anchors, at the same place in them. Equal pieces are merged
first. Only where an anchor stands in pieces that differ are their surroundings sorted: what
follows the anchor, and what precedes it read backwards, as the suffixes and
prefixes of a suffix array. Windows are equal if both their parts are, and the sorted
order shows for every length which parts are.

Sorting is deep-shallow: multikey quicksort orders the texts by their first bytes, and what
still agrees then goes into a blind trie, which compares each text with one other only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart.session import stored

SIZE, CORE = 100, 32
SPARE = SIZE - CORE         # bytes of a window outside its anchor
_SHALLOW = 16               # bytes that quicksort orders, eight at a time
_BLOCK = 1 << 19            # windows of a text looked at together
_ROWS = 1 << 17             # rows handled together, about

# One random 64-bit number per byte value, and powers of an odd base and of its inverse, modulo 2 ** 64.
_BYTES = np.random.Generator(np.random.PCG64(12)).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = (np.cumprod(np.append(np.uint64(1), np.full(_BLOCK + SIZE, base, np.uint64)), dtype=np.uint64)
                      for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mixed(values: np.ndarray) -> np.ndarray:
    for factor in (0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(factor)
    return values ^ (values >> np.uint64(32))


def pieces(data: bytes) -> np.ndarray:
    """``(anchor, piece, start, before, windows)`` rows: hashes of the anchor and of the whole piece,
    its first byte, its bytes before the anchor and its number of windows."""
    found = [np.zeros((0, 5), np.int64)]
    for offset in range(0, len(data) - SIZE + 1, _BLOCK):
        codes = np.frombuffer(data, np.uint8, min(len(data) - offset, _BLOCK + SIZE - 1), offset)
        sums = np.append(np.uint64(0), np.cumsum(_BYTES[codes] * _POWERS[:len(codes)], dtype=np.uint64))
        cores = _mixed((sums[CORE:] - sums[:-CORE]) * _INVERSES[:len(sums) - CORE])
        # The smallest hash of each window with its place, the first of equal ones.
        least = cores & ~np.uint64((1 << 20) - 1) | np.arange(len(cores), dtype=np.uint64)
        span = 1
        while span <= SPARE:
            step = min(span, SPARE + 1 - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        stops = np.append(starts[1:], len(least))
        places = (least[starts] & np.uint64((1 << 20) - 1)).astype(np.int64)
        whole = _mixed((sums[stops - 1 + SIZE] - sums[starts]) * _INVERSES[starts] + (stops - starts).astype(np.uint64))
        found.append(np.stack([cores[places].view(np.int64), whole.view(np.int64), starts + offset, places - starts, stops - starts], axis=1))
    return np.concatenate(found)


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two texts share at their beginning."""
    size = min(len(a), len(b))
    apart = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (apart.bit_length() + 7) // 8


def _blind_trie(texts: list[bytes], items: list[int]) -> list[int]:
    """The items in the order of their texts.

    A node is ``(depth, branches)``, told apart by the byte at ``depth`` alone; a leaf lists the items
    of one text. A text first goes down blindly to some leaf. What it shares with that leaf's
    text tells where it branches off.
    """
    def byte(item: int, depth: int) -> int:
        return texts[item][depth] if depth < len(texts[item]) else -1

    root = [items[0]]
    for item in items[1:]:
        leaf = root
        while isinstance(leaf, tuple):
            depth, branches = leaf
            leaf = branches.get(byte(item, depth)) or next(iter(branches.values()))
        shared = _common(texts[item], texts[leaf[0]])
        if shared == len(texts[item]) == len(texts[leaf[0]]):
            leaf.append(item)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = node, node[1][byte(item, node[0])]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][byte(item, shared)] = [item]
            continue
        fork = (shared, {byte(leaf[0], shared): node, byte(item, shared): [item]})
        if above:
            above[1][byte(item, above[0])] = fork
        else:
            root = fork
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            todo += [branch for _, branch in sorted(node[1].items(), key=lambda pair: -pair[0])]
        else:
            order += node
    return order


def deep_shallow_order(texts: list[bytes], items: list[int]) -> list[int]:
    """The ``items``, which number ``texts``, in the order of their texts."""
    order, todo = [], [(items, 0)]
    while todo:
        items, depth = todo.pop()
        if len(items) < 2:
            order += items
        elif depth == _SHALLOW:
            order += _blind_trie(texts, items)
        else:
            # Texts that end here differ from those that go on with zeros, so the length counts too.
            heads = [(part := texts[item][depth:depth + 8]).ljust(8, b"\0") + bytes([len(part)]) for item in items]
            pivot = heads[len(heads) // 2]
            todo += [([i for i, head in zip(items, heads) if head > pivot], depth),
                     ([i for i, head in zip(items, heads) if head == pivot], depth + 8),
                     ([i for i, head in zip(items, heads) if head < pivot], depth)]
    return order


def _shared_parts(texts: list[bytes], groups: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All items in order, group after group, and what each shares with the one before (-1 in another group)."""
    orders, shared = [], []
    for group in groups:
        order = deep_shallow_order(texts, group)
        orders += order
        shared += [-1, *(_common(texts[a], texts[b]) for a, b in zip(order, order[1:]))]
    return np.array(orders, np.int64), np.array(shared, np.int64)


def repeated_windows(anchors: list, before: list[bytes], behind: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, how far before its anchor the first and last of its repeated windows begin (-1: none).

    Pieces with equal ``anchors`` stand together, earlier ones first. ``before`` is read backwards.
    All windows of a piece hold its anchor, so what the repeated ones cover is one stretch.
    """
    groups = [list(group) for _, group in groupby(range(len(anchors)), anchors.__getitem__)]
    first, last = np.full(len(anchors), -1), np.full(len(anchors), -1)
    sides = [(*_shared_parts(texts, groups), np.array([len(text) for text in texts])) for texts in (before, behind)]
    for ahead in range(SPARE + 1):
        has, equal = np.full(len(anchors), True), []
        for (order, shared, sizes), size in zip(sides, (ahead, SPARE - ahead)):
            kind = np.empty(len(anchors), np.int64)
            kind[order] = np.cumsum(shared < size)
            equal.append(kind)
            has &= sizes >= size
        rows = np.flatnonzero(has)
        again = np.full(len(rows), True)
        again[np.unique(equal[0][rows] * (len(anchors) + 1) + equal[1][rows], return_index=True)[1]] = False
        rows = rows[again]
        last[rows] = np.where(last[rows] < 0, ahead, last[rows])
        first[rows] = ahead
    return first, last


def _map(rows: DataFrame, function, schema: T.StructType) -> DataFrame:
    """``function`` makes Arrow columns of each batch of ``rows``."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for columns in function(part):
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(batches, schema)


def _long(*names: str) -> list[T.StructField]:
    return [T.StructField(name, T.LongType()) for name in names]


# A piece's place in its text is one number, so that rows stay small: its start, the bytes
# before the anchor and the number of windows.
def _packed(found: np.ndarray) -> np.ndarray:
    return found[:, 2] << 16 | found[:, 3] << 8 | found[:, 4]


def _unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return places >> 16, places >> 8 & 255, places & 255


def _pieces_of(part: pa.RecordBatch) -> Iterator[list[pa.Array]]:
    """``(doc_id, copy, anchor, piece, place, known)`` for texts in order.

    A piece that stands earlier in the batch is ``known`` to be repeated.
    """
    texts = list(zip(part["doc_id"].to_pylist(), part["copy"].to_pylist()))
    same = np.cumsum([True, *(a != b for a, b in zip(texts, texts[1:]))])   # equal rows count as one text
    made, rows, count = [], [], 0
    for row, text in enumerate(part["text"], 1):
        made.append(pieces(text.as_py().encode()))
        rows.append(np.full(len(made[-1]), row - 1))
        count += len(made[-1])
        if count >= _ROWS or row == part.num_rows:
            found, at = np.concatenate(made), np.concatenate(rows)
            place = _packed(found)
            order = np.lexsort((found[:, 1], found[:, 0]))
            begins = np.append(True, (found[order[1:], :2] != found[order[:-1], :2]).any(axis=1))[:len(order)]
            first = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
            known = np.zeros(len(found), bool)
            known[order] = (same[at[order]] != same[at[first]]) | (place[order] != place[first])
            # Known pieces needn't meet their like: small numbers spread them, and take less room than hashes.
            found[known, 0], found[known, 1] = np.flatnonzero(known), 0
            taken = pa.array(at)
            yield [part["doc_id"].take(taken), part["copy"].take(taken), *map(pa.array, (found[:, 0], found[:, 1], place, known))]
            made, rows, count = [], [], 0


def _surroundings_of(part: pa.RecordBatch) -> Iterator[list[pa.Array]]:
    """``(doc_id, copy, anchor, place, before, behind)`` of the pieces that a text has to compare."""
    for row, (text, compared) in enumerate(zip(part["text"], part["compared"])):
        if len(compared):
            data, fields = text.as_py().encode(), compared.values.flatten()
            places = fields[1].to_numpy()
            cores = [(start, start + before, start + windows - 1 + SIZE) for start, before, windows in zip(*(c.tolist() for c in _unpacked(places)))]
            at = pa.array(np.full(len(places), row))
            yield [part["doc_id"].take(at), part["copy"].take(at), *fields,
                   pa.array([data[start:core][::-1] for start, core, _ in cores], pa.binary()),
                   pa.array([data[core + CORE:stop] for _, core, stop in cores], pa.binary())]


def _spans_of(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, copy, start, stop)`` of what pieces have from earlier ones; rows come by anchor."""
    held: pa.Table | None = None

    def spans(rows: pa.Table) -> pa.RecordBatch:
        ids = list(zip(*(rows[name].to_pylist() for name in ("place", "copy", "anchor", "doc_id"))))
        rows = rows.filter(pa.array([True, *(a != b for a, b in zip(ids, ids[1:]))]))   # equal rows count as one text
        first, last = repeated_windows(*(rows[name].to_pylist() for name in ("anchor", "before", "behind")))
        start, before, _ = _unpacked(rows["place"].to_numpy())
        core, some = start + before, np.flatnonzero(first >= 0)
        at = pa.array(some)
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"].take(at).combine_chunks(), rows["copy"].take(at).combine_chunks(), pa.array((core - first)[some]),
             pa.array((core - last + SIZE)[some])], names=["doc_id", "copy", "start", "stop"])

    for part in parts:
        held = pa.concat_tables([held, pa.Table.from_batches([part])]) if held else pa.Table.from_batches([part])
        if held.num_rows >= _ROWS:   # all anchors but the last are complete
            anchors = held["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield spans(held.slice(0, whole))
                held = held.slice(whole)
    if held:
        yield spans(held)


def _kept_of(part: pa.RecordBatch) -> Iterator[list[pa.Array]]:
    """``(doc_id, n_bytes, removed, kept)`` of each text with its spans."""
    sizes, removed, kept = [], [], []
    for text, spans in zip(part["text"], part["spans"]):
        data, runs, at, rest = text.as_py().encode(), [], 0, []
        for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
            if runs and span[0] <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(runs[-1][1], span[1]))
            else:
                runs.append(span)
        for start, stop in runs:
            rest.append(data[at:start])
            at = stop
        sizes.append(len(data))
        removed.append(runs)
        kept.append(b"".join([*rest, data[at:]]))
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    yield [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs(doc_id, text)``.

    Texts are taken as UTF-8. A byte is removed if it lies in ``SIZE`` bytes that also begin earlier
    in the same text or stand in a document with a smaller id, whatever is removed there.
    ``removed`` lists the longest removed stretches as ``(start, stop)``, ``kept`` is the rest, which
    may break a character. Null texts count as empty. Different texts under one id count as
    documents in the order of their checksum; equal ones count as one, and each row gets
    its result. Rows without an id are taken as the first document. Other columns are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("copy", F.crc32("text"))
    key = [texts.schema["doc_id"], texts.schema["copy"]]
    found = _map(texts.sortWithinPartitions("doc_id", "copy"), _pieces_of, T.StructType([*key, *_long("anchor", "piece", "place"), T.StructField("known", T.BooleanType())]))
    alike = Window.partitionBy("anchor")
    order = F.struct("doc_id", "copy", "place")
    start = F.shiftright("place", 16)
    span = F.struct(start.alias("start"), (start + F.col("place").bitwiseAND(255) + SIZE - 1).alias("stop"))
    again = F.col("known") | (F.min(order).over(Window.partitionBy("anchor", "piece")) < order)
    marks = (found.withColumn("again", again).withColumn("differ", F.min("piece").over(alike) < F.max("piece").over(alike))
             .filter("again or differ").groupBy("doc_id", "copy")
             .agg(F.collect_list(F.when(F.col("again"), span)).alias("repeated"),
                  F.collect_list(F.when(~F.col("again"), F.struct("anchor", "place"))).alias("compared")))
    marks = stored(marks, "repeated-pieces")
    same = [F.col(f"texts.{c}").eqNullSafe(F.col(f"marks.{c}")) for c in ("doc_id", "copy")]

    def with_marks(found: DataFrame, how: str) -> DataFrame:
        return texts.alias("texts").join(found.alias("marks").hint("shuffle_hash"), same, how).select("texts.*", *found.columns[2:])

    compared = marks.select("doc_id", "copy", "compared").filter(F.size("compared") > 0)
    surroundings = _map(with_marks(compared, "inner"), _surroundings_of, T.StructType(
        [*key, *_long("anchor", "place"), *(T.StructField(n, T.BinaryType()) for n in ("before", "behind"))]))
    partly = (surroundings.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "copy", "place")
              .mapInArrow(_spans_of, T.StructType([*key, *_long("start", "stop")])))
    spans = (partly.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
             .unionByName(marks.select("doc_id", "copy", F.col("repeated").alias("spans")))
             .groupBy("doc_id", "copy").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    runs = T.ArrayType(T.StructType(_long("start", "stop")))
    return _map(with_marks(spans, "left"), _kept_of,
                T.StructType([key[0], *_long("n_bytes"), T.StructField("removed", runs), T.StructField("kept", T.BinaryType())]))


def repeats_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``: what :func:`remove_repeats` takes from each text."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return remove_repeats(docs).select("doc_id", "n_bytes", removed.alias("n_removed"),
                                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
