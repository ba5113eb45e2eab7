"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The field tags every white-space separated token as outside, beginning or inside a
secret. It looks at a token's shape, the shapes of its neighbours and how much of the
whole text looks like settings or code. It is trained here on texts where the patterns
mark the secrets. Part of them is shown without the words around, so that it learns what
secrets look like and finds ones that no pattern names. Viterbi decoding gives the tags.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart.session import stored

EXAMPLES = 600          # texts with a marked secret, and as many without, that the field is trained on
KINDS = ("assign", "access", "hex", "tagged")

# Letters of the keywords count in either case, ASCII only.
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# The same patterns for choosing texts in Spark.
_ANY = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

_TOKEN = re.compile(r"\S+")
_KEYWORD = re.compile(r"passw|secret|token|api.?key|credential|bearer|authorization|private|pwd|login", re.IGNORECASE)
_EDGE = "\"'`.,;:!?()[]{}<>*#$%&|"
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
_CACHE = 100_000
_AROUND = (-2, -1, 0, 1)   # neighbours whose shapes count


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every match of the fixed patterns, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if max(map(len, text.split()), default=0) >= 24:
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _shape(token: str) -> tuple[int, ...]:
    """The features of one token, each 0 or 1."""
    core = token.strip(_EDGE)
    n = len(core)
    digits = sum(c.isdigit() for c in core)
    lower = any(c.islower() for c in core)
    upper = any(c.isupper() for c in core[1:])
    marks = any(not c.isalnum() for c in core)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(core, core[1:]))
    plain = core.isascii()
    return tuple(map(int, (
        n == 0, 1 <= n < 6, 6 <= n < 12, 12 <= n < 20, 20 <= n < 32, n >= 32,
        digits == 0, 0 < digits < n, digits == n > 0, lower and upper, not lower and upper, marks,
        changes >= 3, changes >= 6, plain, n >= 16 and len(set(core)) >= 10,
        n >= 16 and core.startswith("AKIA"), bool(_HEX.fullmatch(core)), "@" in core or "://" in core, core.count(".") >= 2,
        token in ("=", ":", ":=", "=>"), token.endswith(("=", ":")), bool(_KEYWORD.search(core)),
        token[:1] in "\"'`", "=" in core[1:-1])))


_WIDTH = len(_shape("x"))


# Letters and digits by kind: the shape of a short token without a keyword depends on no more.
_KINDS_OF = str.maketrans("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a" * 26 + "A" * 26 + "0" * 10)


class _Shapes(dict):
    """Token to the number of its shape; shapes are numbered as they occur."""

    def __init__(self):
        super().__init__()
        self.short: dict[str, int] = {}
        self.numbers: dict[tuple[int, ...], int] = {}
        self.rows: list[tuple[int, ...]] = []

    def __missing__(self, token: str) -> int:
        kinds = token.translate(_KINDS_OF) if len(token) < 16 and not _KEYWORD.search(token) else None
        number = self.short.get(kinds)
        if number is None:
            shape = _shape(token)
            number = self.numbers.setdefault(shape, len(self.rows))
            if number == len(self.rows):
                self.rows.append(shape)
            if kinds is not None and len(self.short) < _CACHE:
                self.short[kinds] = number
        if len(self) >= _CACHE:
            self.clear()
        self[token] = number
        return number

    def of(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))


def _text_features(shapes: np.ndarray) -> np.ndarray:
    """Features of a whole text: a constant, and how much of it has digits inside words or assigns values."""
    mixed, assigns = shapes[:, 7].mean(), (shapes[:, 20] | shapes[:, 21]).mean()
    return np.array([1.0, mixed > 0.02, mixed > 0.2, assigns > 0.02, assigns > 0.2])


@dataclass
class Field:
    """Weights of the conditional random field and its exact decoder."""

    around: np.ndarray        # neighbour x shape feature x tag
    text: np.ndarray          # text feature x tag
    steps: np.ndarray         # tag x next tag
    shapes: _Shapes = field(default_factory=_Shapes)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((len(_AROUND), 0, 3)))

    def potentials(self, tokens: list[str]) -> np.ndarray:
        """The score of every tag at every token, before the steps between tags."""
        numbers = self.shapes.of(tokens)
        rows = np.array(self.shapes.rows)
        if len(rows) > self.scores.shape[1]:
            self.scores = np.einsum("sf,aft->ast", rows, self.around)
        total = self.scores[_AROUND.index(0)][numbers] + _text_features(rows[numbers]) @ self.text
        for offset, score in zip(_AROUND, self.scores):
            if offset < 0:
                total[-offset:] += score[numbers[:offset]]
            elif offset > 0:
                total[:-offset] += score[numbers[offset:]]
        return total

    def tags(self, tokens: list[str]) -> np.ndarray:
        """The best tag sequence (Viterbi).

        A token whose score for outside leads by more than any two steps can make up is
        outside in the best sequence; only the stretches between such tokens are searched.
        """
        scores = self.potentials(tokens)
        lead = scores[:, OUTSIDE] - scores[:, 1:].max(1)
        unsure = np.flatnonzero(lead <= 2 * (self.steps.max() - self.steps.min()))
        tags = np.zeros(len(tokens), np.int8)
        if len(unsure):
            for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
                tags[run] = self._best(scores[run], run[0] > 0, run[-1] < len(tokens) - 1)
        return tags

    def _best(self, scores: np.ndarray, after_outside: bool, before_outside: bool) -> np.ndarray:
        value = scores[0] + (self.steps[OUTSIDE] if after_outside else 0)
        back = []
        for score in scores[1:]:
            ways = value[:, None] + self.steps
            back.append(ways.argmax(0))
            value = ways.max(0) + score
        if before_outside:
            value = value + self.steps[:, OUTSIDE]
        best = [int(value.argmax())]
        for came in reversed(back):
            best.append(int(came[best[-1]]))
        return np.array(best[::-1])

    def spans(self, text: str) -> list[tuple[int, int]]:
        """``(start, end)`` of the tagged secrets, without quotes and punctuation around."""
        tokens = text.split()
        tags = self.tags(tokens) if tokens else np.zeros(0, int)
        if not tags.any():
            return []
        found: list[list[int]] = []
        for i, match in enumerate(_TOKEN.finditer(text)):
            core = match[0].strip(_EDGE)
            if tags[i] == OUTSIDE or not core:
                continue
            start = match.start() + match[0].index(core)
            if tags[i] == INSIDE and i and tags[i - 1] != OUTSIDE and found:
                found[-1][1] = start + len(core)
            else:
                found.append([start, start + len(core)])
        return [(a, b) for a, b in found]


_OWN = _AROUND.index(0) * _WIDTH
_BLANK = ([i for i in range(len(_AROUND) * _WIDTH) if not _OWN <= i < _OWN + _WIDTH]
          + [_OWN + i for i in (4, 5, 9, 10, 16, 17)])


def _sequences(texts: list[str], width: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """Training windows: features (window x token x feature) and tags, from pattern matches.

    Every window is there twice. The second time the neighbours' features are blank, and so
    is what only marks the patterns' own secrets: alphabet, beginning and exact length.
    """
    shapes, inputs, targets = _Shapes(), [], []
    random = np.random.Generator(np.random.PCG64(1))
    for text in texts:
        matches = list(_TOKEN.finditer(text))
        if not matches:
            continue
        tags = np.zeros(len(matches), int)
        starts = np.array([m.start() for m in matches])
        for start, kind, end in pattern_spans(text):
            if kind == 0:
                start = end - len(_ASSIGN.match(text, start)[2])
            first, last = np.searchsorted(starts, (start, end - 1), "right") - 1
            tags[first], tags[first + 1:last + 1] = BEGIN, INSIDE
        numbers = shapes.of([m[0] for m in matches])
        rows = np.array(shapes.rows)[numbers]
        context = np.zeros((len(rows), len(_AROUND), _WIDTH))
        for k, offset in enumerate(_AROUND):
            low, high = max(0, -offset), len(rows) - max(0, offset)
            if low < high:
                context[low:high, k] = rows[low + offset:high + offset]
        flat = np.concatenate([context.reshape(len(rows), -1),
                               np.broadcast_to(_text_features(rows), (len(rows), 5))], 1)
        centres = list(np.flatnonzero(tags == BEGIN)[:4]) or [int(random.integers(len(rows)))]
        for centre in centres:
            low = max(0, min(centre - width // 2, len(rows) - width))
            window, tag = flat[low:low + width].astype(np.float32), tags[low:low + width]
            alone = window.copy()
            alone[:, _BLANK] = 0
            if len(window) == width:
                inputs += [window, alone]
                targets += [tag, tag]
    return (np.array(inputs), np.array(targets)) if inputs else (np.zeros((0, width, 1)), np.zeros((0, width), int))


def train(texts: list[str], rounds: int = 150) -> Field:
    """Fit the field to the pattern matches in ``texts`` by maximum conditional likelihood."""
    inputs, targets = _sequences(texts)
    weights = np.zeros((len(_AROUND) * _WIDTH + 5, 3))
    steps = np.zeros((3, 3))
    if len(inputs):
        count, width = targets.shape
        truth = np.eye(3)[targets]
        moves = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        square = [np.full_like(weights, 1e-3), np.full_like(steps, 1e-3)]
        for _ in range(rounds):
            score = inputs @ weights
            score -= score.max(2, keepdims=True)
            local, step = np.exp(score), np.exp(steps)
            ahead, behind = np.empty_like(local), np.ones_like(local)
            ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
            for t in range(1, width):
                ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
                ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
            expected = np.zeros((3, 3))
            for t in range(width - 2, -1, -1):
                after = local[:, t + 1] * behind[:, t + 1]
                behind[:, t] = after @ step.T
                behind[:, t] /= behind[:, t].sum(1, keepdims=True)
                pair = ahead[:, t, :, None] * step * after[:, None, :]
                expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            likely = ahead * behind
            likely /= likely.sum(2, keepdims=True)
            slopes = (np.tensordot(inputs, truth - likely, ((0, 1), (0, 1))) / count - 1e-3 * weights,
                      (moves - expected) / count - 1e-2 * steps)
            for value, slope, total in zip((weights, steps), slopes, square):
                total += slope ** 2
                value += 0.3 * slope / np.sqrt(total)
    else:
        weights[-5, OUTSIDE] = 10.0  # nothing to learn from: everything is outside
    return Field(weights[:-5].reshape(len(_AROUND), _WIDTH, 3), weights[-5:], steps)


def training_texts(docs: DataFrame, examples: int = EXAMPLES) -> list[str]:
    """At most ``examples`` texts that match a pattern and as many others, chosen by a hash of their id."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    marks = stored(docs.select("doc_id", F.col("text").rlike(_ANY).alias("marked")), "marks")
    chosen = [marks.filter(F.col("marked") == marked).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
              for marked in (True, False)]
    chosen = stored(chosen[0].unionByName(chosen[1]).select("doc_id").distinct(), "chosen")
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").collect()
    return [row.text for row in sorted(rows, key=lambda row: (row.doc_id, row.text))]


def scan_secrets(docs: DataFrame, model: Field | None = None) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_tagged)`` per row of ``docs(doc_id, text)``.

    The counts are of the fixed patterns' matches; ``base_sha256`` is the SHA-256 of those
    as ``kind:start:end``, joined by commas, offsets in code points. ``spans`` lists them
    together with the secrets that only the random field found (kind ``tagged``), and
    ``n_tagged`` counts the latter. A null text is an empty one, without secrets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train(training_texts(docs)))

    def written(spans) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def batches(rows):
        own = replace(shared.value, shapes=_Shapes(), scores=np.zeros((len(_AROUND), 0, 3)))  # remembers for one task
        for batch in rows:
            columns: list[list] = [[] for _ in range(6)]
            for value in batch.column(1):
                text = value.as_py() or ""
                base = pattern_spans(text)
                more = [(a, 3, b) for a, b in own.spans(text)
                        if not any(start < b and a < end for start, _, end in base)]
                kinds = [kind for _, kind, _ in base]
                row = (*(kinds.count(k) for k in range(3)), hashlib.sha256(written(base).encode()).hexdigest(),
                       written(sorted(base + more)), len(more))
                for column, item in zip(columns, row):
                    column.append(item)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names=schema.names)

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *[T.StructField(n, T.LongType()) for n in ("n_assign", "n_access", "n_hex")],
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType()),
                           T.StructField("n_tagged", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(batches, schema)
