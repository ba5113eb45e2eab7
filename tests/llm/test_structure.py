"""Conversation repair and periodic runs against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import numpy as np
import pytest

from seriesmart.llm import conversations, word_runs


def plain_runs(words: list, min_words: int, min_turns: int = 3) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every place."""
    found = []
    for period in range(1, len(words) // min_turns + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                length = at - start + period
                part = words[start:start + length]
                if at > start and length >= max(min_words, min_turns * period) and not any(
                        part[d:] == part[:-d] for d in range(1, period)):
                    found.append((start, length, period))
                start = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_words(rng: random.Random, size: int) -> list[int]:
    """Numbers with repeats of all kinds put in, made up for the test."""
    letters, words = rng.choice([1, 2, 3, 6]), []
    while len(words) < size:
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 12))]
        words += (part * 20)[:rng.randint(1, 50)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        words = periodic_words(rng, rng.randint(0, 120))
        assert [tuple(run) for run in word_runs.find_runs(np.array(words, int), 6).tolist()] == plain_runs(words, 6)


def test_run_summary(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "é " * 24, "a b " * 12, "a b " * 11 + "a", "ab " * 90_000, "x\vy z " * 30]
    texts += [" \n".join(map(str, periodic_words(rng, 150))) for _ in range(40)]
    docs = spark.createDataFrame([("t", i, t, 1) for i, t in enumerate(texts)] * 2, "runs string, doc_id long, text string, most int")
    rows = word_runs.run_summary(docs.repartition(3)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words, 24) if len(words) < 1000 else [(0, len(words), 1)]
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
    assert word_runs.run_summary(docs.limit(0)).count() == 0


def plain_repair(messages: list[tuple]) -> tuple:
    """Fault counts and the least of the cheapest edits, by trying all of them."""
    messages = sorted(((turn, role or "", text or "") for turn, role, text in messages),
                      key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    faults, seen = [], set()
    for _, role, text in messages:
        body = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(at: int, given: str, inserted: int) -> tuple:
        turn = "assistant" if given[-1:] == "u" else "user"
        ways = [(0, "", ())] if at == len(messages) and given[-1:] in ("", "a") else []
        if inserted < 3:
            cost, audit, lines = best(at, given[:1] + turn[0], inserted + 1)
            ways.append((cost + 3, "I" + audit, (turn + ":", *lines)))
        if at < len(messages):
            _, role, text = messages[at]
            cost, audit, lines = best(at + 1, given, 0)
            ways.append((cost + 4, "D" + audit, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                if role[:1] == turn[0] or (role[:1] == "s" and not given):
                    cost, audit, lines = best(at + 1, given[:1] + role[0], 0)
                    ways.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = best(at + 1, given[:1] + turn[0], 0)
                ways.append((cost + extra + 3, "R" + audit, (f"{turn}:{text}", *lines)))
        return min(ways, default=(10 ** 9, "", ()))

    turns = {turn for turn, _, _ in messages if turn is not None}
    cost, audit, lines = best(0, "", 0)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_brute_force(spark):
    rng = random.Random(5)  # chats made up for the test
    chats = {i: [(rng.choice([None, *range(12)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
                  rng.choice(["Yes.", "No!", "Why? ", "cut off", "", " \t", None, "é.", f"Text {rng.random()}."]))
                 for _ in range(rng.randint(1, 14))] for i in range(400)}
    chats[None] = [(0, "user", "Hello."), (1, "assistant", "Good day.")]
    rows = [(i, "x", *message, 1) for i, chat in chats.items() for message in chat]
    messages = spark.createDataFrame(rows, "conv_id long, edit string, turn long, role string, text string, cost int").repartition(5)
    found = conversations.structure_report(messages).collect()
    assert len(found) == len(chats)
    for row in found:
        assert tuple(row)[1:] == plain_repair(chats[row.conv_id]), chats[row.conv_id]
    assert conversations.structure_report(messages.limit(0)).count() == 0


@pytest.mark.parametrize("batch", [7, 10_000])
def test_long_conversation_over_several_batches(spark, batch):
    chat = [(t, "user" if t % 5 else "system", f"Question {t % 90}.") for t in range(150)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = spark.createDataFrame([(1, *m) for m in chat], "conv_id int, turn int, role string, text string")
        row = conversations.structure_report(rows).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert tuple(row)[1:] == plain_repair(chat)
