"""Removal of repeated bytes against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

from seriesmart.llm import byte_repeats


def plain_report(rows: list[tuple]) -> dict[tuple, tuple]:
    """By looking up every window of every text."""
    seen, found = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0, zlib.crc32((row[1] or "").encode()))):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(window)
        runs = sum(bool(run) for run in bytes(gone).split(b"\0"))
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        found[doc_id, text] = (doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return found


def test_order_equals_sorting():
    rng = random.Random(6)
    for letters in (b"ab", b"\0\1", bytes(range(256))):
        for _ in range(200):
            texts = [bytes(rng.choices(letters, k=rng.choice([0, 3, 8, 15, 17, 40]))) for _ in range(rng.randint(1, 40))]
            texts += [texts[0] + b"\0" * rng.randint(0, 20) for _ in range(9)]
            order = byte_repeats.deep_shallow_order(texts, list(range(len(texts))))
            assert sorted(order) == list(range(len(texts)))
            assert [texts[item] for item in order] == sorted(texts)


def test_repeats_equal_brute_force(spark):
    rng = random.Random(7)

    def prose(size: int) -> str:
        return "".join(rng.choices("etaoin é漢\n", k=size))

    line, page = prose(130), prose(900)
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 400, "ab. " * 700, page, page, page[:450] + "X" + page[451:], page[3:], page[:140], line]
    texts += [prose(rng.randint(0, 60)) + line[rng.randint(0, 9):rng.randint(99, 130)] + prose(rng.randint(0, 200)) for _ in range(60)]
    for _ in range(60):   # texts put together from earlier ones
        parts = [(old := rng.choice(texts) or "")[(at := rng.randint(0, len(old))):at + rng.randint(60, 300)] for _ in range(3)]
        texts.append(rng.choice(["", "-"]).join(parts))
    rows = list(enumerate(texts)) + [(5, "a" * 400), (7, "another " * 20), (7, page), (None, line), (None, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([("x", *row, 1) for row in rows], "anchor string, doc_id long, text string, copy int").repartition(4)
    expected = plain_report(rows)
    found = sorted((tuple(row) for row in byte_repeats.repeats_report(docs).collect()), key=str)
    assert found == sorted((expected[row] for row in rows), key=str)
    assert byte_repeats.repeats_report(docs.limit(0)).count() == 0
