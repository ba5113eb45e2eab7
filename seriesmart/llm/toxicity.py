"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over terms that tell the labels
apart: words, and beginnings of words, which catch inflected and compound forms. The
examples lie in an inverted index cut into blocks. Each block knows the largest weight
it holds per term, so whole blocks that can't reach the nearest examples found so far
are passed over; the result is the same as comparing with every example. The examples'
votes, weighted by similarity, are calibrated to a probability.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart.llm.simhash import fingerprint

EXAMPLES = 6000        # labelled rows that the classifier is fitted on, at most
TERMS = 2000           # terms kept, the most telling first
NEIGHBOURS = 15
BLOCK = 64             # examples per block of the index
PREFIXES = (4, 5, 6)   # characters of a word's beginning that also count as a term
FOLDS = 5              # rows in fold 0 are held out of learning
COMMON = 3.0           # weight of one term that every text has: few telling terms among much else then count for less
_COPY_BITS = 6         # examples whose fingerprints are this close count as copies of one another
_WORD = re.compile(r"\w+")
_CACHE = 100_000


def fold(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def _terms_of(word: str) -> list[str]:
    return [word] + [f"{word[:n]}*" for n in PREFIXES if len(word) > n]


class _Terms(dict):
    """Word to the numbers of its terms in the vocabulary, filled as words occur."""

    def __init__(self, vocabulary: list[str]):
        super().__init__()
        self.number = {term: i for i, term in enumerate(vocabulary)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.number[t] for t in _terms_of(word) if t in self.number)
        if len(self) >= _CACHE:
            self.clear()
        self[word] = found
        return found

    def counts(self, text: str | None) -> dict[int, int]:
        """How often each term of the vocabulary occurs in a whole text."""
        found: Counter = Counter()
        for numbers in filter(None, map(self.__getitem__, _WORD.findall((text or "").lower()))):
            found.update(numbers)
        return found


def _digest(text: str | None) -> bytes:
    return hashlib.blake2b((text or "").encode(), digest_size=16).digest()


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors in a block-max inverted index."""

    ids: list
    texts: list[bytes]                                   # digests, to tell examples with a given text
    labels: np.ndarray
    postings: dict[int, tuple[np.ndarray, np.ndarray]]   # term: example numbers in order, weights
    limits: dict[int, np.ndarray] = field(init=False)    # term: largest weight per block

    def __post_init__(self):
        blocks = -(-len(self.labels) // BLOCK)
        self.limits = {}
        for term, (at, weight) in self.postings.items():
            limit = np.zeros(blocks)
            np.maximum.at(limit, at // BLOCK, weight)
            self.limits[term] = limit

    def nearest(self, query: dict[int, float], k: int) -> list[tuple[float, int]]:
        """The ``k`` nearest examples as (cosine, number); ties go to the smaller number."""
        terms = [t for t in query if t in self.postings]
        if not terms:
            return []
        bound = sum(query[t] * self.limits[t] for t in terms)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[block] < -best[-1][0] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for term in terms:
                at, weight = self.postings[term]
                low, high = np.searchsorted(at, (block * BLOCK, (block + 1) * BLOCK))
                scores[at[low:high] - block * BLOCK] += query[term] * weight[low:high]
            best = sorted(best + [(-round(float(scores[i]), 12), int(block * BLOCK + i))
                                  for i in np.flatnonzero(scores > 0)])[:k]
        return [(-score, i) for score, i in best]


@dataclass
class ToxicityModel:
    """An example index with its term weights and the curve from votes to probabilities."""

    vocabulary: list[str]
    idf: np.ndarray
    index: ExampleIndex
    slope: float = 1.0
    shift: float = 0.0
    seen: dict = field(default_factory=dict)   # neighbours of vectors met before

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        weights = {t: (1 + np.log(n)) * self.idf[t] for t, n in sorted(counts.items())}
        weights[len(self.vocabulary)] = COMMON
        norm = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def neighbours(self, counts: dict[int, int], text: str | None) -> list[tuple[float, int]]:
        """The nearest examples with other texts, so that equal texts get equal scores."""
        key = frozenset(counts.items())
        if key not in self.seen:
            if len(self.seen) >= _CACHE // 20:
                self.seen.clear()
            self.seen[key] = self.index.nearest(self.vector(counts), NEIGHBOURS + 1)
        own = _digest(text)
        return [(score, i) for score, i in self.seen[key] if self.index.texts[i] != own][:NEIGHBOURS]

    def vote(self, near: list[tuple[float, int]]) -> float:
        """The toxic share among the neighbours, each weighted by its similarity."""
        return sum(score * self.index.labels[i] for score, i in near) / sum(score for score, _ in near)

    def score(self, counts: dict[int, int], text: str | None) -> tuple[float, list]:
        near = self.neighbours(counts, text)
        if not near:
            return 0.0, []
        return (float(1 / (1 + np.exp(-self.slope * self.vote(near) - self.shift))),
                [self.index.ids[i] for _, i in near])


def choose_terms(texts: list[str], labels: np.ndarray, limit: int = TERMS) -> list[str]:
    """Terms whose presence depends on the label beyond what chance does to so many terms.

    The measure is the log-likelihood ratio of presence against label.
    """
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, labels):
        seen[label].update({t for word in set(_WORD.findall((text or "").lower())) for t in _terms_of(word)})
    terms = [t for t in seen[0].keys() | seen[1].keys() if seen[0][t] + seen[1][t] > 3]
    if not terms:
        return []
    total = np.array([(labels == 0).sum(), (labels == 1).sum()], float)
    have = np.array([(seen[0][t], seen[1][t]) for t in terms], float)
    ratio = np.zeros(len(terms))
    for part in (have, total - have):
        expected = part.sum(1, keepdims=True) * total / total.sum()
        ratio += 2 * (part * np.log(np.where(part > 0, part, 1) / np.where(expected > 0, expected, 1))).sum(1)
    level = 2 * np.log(len(seen[0].keys() | seen[1].keys())) + 4
    order = sorted((-r, t) for r, t in zip(ratio, terms) if r > level)
    return [t for _, t in order[:limit]]


def _without_copies(rows: list) -> list:
    """One of each group of near copies, so that a text copied often doesn't speak many times."""
    prints = np.array([fingerprint(row.text) for row in rows], np.uint64)
    kept: list[int] = []
    for i in range(len(rows)):
        if not kept or np.bitwise_count(prints[kept] ^ prints[i]).min() > _COPY_BITS:
            kept.append(i)
    return [rows[i] for i in kept]


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from votes to labels, with softened targets."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, theta = np.stack([votes, np.ones_like(votes)], 1), np.array([4.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ theta))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta += np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * (theta - [4.0, -2.0]))
    return float(theta[0]), float(theta[1])


def _document_counts(docs: DataFrame, vocabulary: list[str]) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and how many documents there are."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def batches(rows):
        terms, total = _Terms(shared.value), np.zeros(len(shared.value) + 1, np.int64)
        for batch in rows:
            total[-1] += batch.num_rows
            for text in batch.column(0):
                total[list(terms.counts(text.as_py()))] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["term", "n"])

    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for row in docs.select("text").mapInArrow(batches, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts[:-1], int(counts[-1])


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from at most ``examples`` rows of ``labels(doc_id, toxic)`` outside the held-out fold.

    The rows are chosen by a hash of their id. Term weights come from the counts over all
    of ``docs``.
    """
    chosen = (labels.filter("doc_id is not null and toxic in (0, 1)").filter(fold(F.col("doc_id")) != 0)
              .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(examples))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "label").collect())
    rows = _without_copies(sorted(rows, key=lambda r: (r.doc_id, r.label, r.text or "")))
    toxic = np.array([row.label for row in rows], int)
    vocabulary = choose_terms([row.text for row in rows], toxic) if rows else []
    having, total = _document_counts(docs, vocabulary)
    terms = _Terms(vocabulary)
    counts = [terms.counts(row.text) for row in rows]
    model = ToxicityModel(vocabulary, np.log((1 + total) / (1 + having)) + 1, ExampleIndex([], [], toxic, {}))

    def strongest(i: int) -> int:
        return max(counts[i], key=lambda t: (counts[i][t] * model.idf[t], -t), default=len(vocabulary))

    order = sorted(range(len(rows)), key=lambda i: (strongest(i), i))  # alike side by side makes blocks tell apart
    lists: dict[int, list[tuple[int, float]]] = {}
    for number, i in enumerate(order):
        for term, weight in model.vector(counts[i]).items():
            lists.setdefault(term, []).append((number, weight))
    model.index = ExampleIndex([rows[i].doc_id for i in order], [_digest(rows[i].text) for i in order], toxic[order],
                               {t: (np.array([n for n, _ in p]), np.array([w for _, w in p])) for t, p in lists.items()})
    near = [model.neighbours(counts[i], rows[i].text) for i in order]
    voted = [(model.vote(n), toxic[i]) for n, i in zip(near, order) if n]
    if voted:
        model.slope, model.shift = _calibrate(*map(np.array, zip(*voted)))
    model.seen.clear()
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``(doc_id, held_out, score, predicted, evidence)`` per row of ``docs(doc_id, text)``.

    ``score`` runs from 0 to 1, ``predicted`` is 1 from 0.5 on, and ``evidence`` lists the
    ids of the examples that voted, nearest first. Examples with a document's own text never vote on it. A text
    without telling terms, such as an empty or null one, is nearest to examples without them.
    Where there are no usable labels every score is 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, examples))

    def batches(rows):
        own = replace(model.value, seen={})  # what a task remembers goes with it
        terms = _Terms(own.vocabulary)
        for batch in rows:
            scored = [own.score(terms.counts(text), text) for text in (value.as_py() for value in batch.column(2))]
            scores = np.array([score for score, _ in scored])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                 pa.array((scores >= 0.5).astype(np.int32)),
                 pa.array([ids for _, ids in scored], pa.list_(batch.schema.field(0).type))],
                names=["doc_id", "held_out", "score", "predicted", "evidence"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("held_out", T.BooleanType()), T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType()),
                           T.StructField("evidence", T.ArrayType(docs.schema["doc_id"].dataType))])
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, "text").mapInArrow(batches, schema)


def without_toxic(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below 0.5."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, examples))
    text = docs.columns.index("text")

    def batches(rows):
        own = replace(model.value, seen={})  # what a task remembers goes with it
        terms = _Terms(own.vocabulary)
        for batch in rows:
            scores = [own.score(terms.counts(t), t)[0] for t in (value.as_py() for value in batch.column(text))]
            yield batch.filter(pa.array([score < 0.5 for score in scores], pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)
