"""Token counts of whole texts, the same as encoding each text in one piece.

Most texts are encoded as they are. A huge one is encoded in chunks that overlap. Two
neighbouring chunks are spliced at a place inside their overlap where both have a token
boundary that is proven stable: the vocabulary has no piece that runs from a character
into a following space, so no merge crosses it, whatever stands around. Where an overlap
has no such place it is widened, up to the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CHUNK_BYTES = 200_000
OVERLAP_BYTES = 2_000
SPACE = "▁"  # how a vocabulary writes a space


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def spaces_are_boundaries(model: bytes) -> bool:
    """Whether no piece of the vocabulary continues from another character into a space."""
    encoder = _encoder(model)
    return not any(SPACE in encoder.id_to_piece(i).lstrip(SPACE) for i in range(encoder.get_piece_size()))


def _begins(encoder, data: bytes, start: int, end: int) -> list[int]:
    """Where in ``data`` the tokens of ``data[start:end]`` begin."""
    return [start + piece.begin for piece in encoder.encode(data[start:end].decode(), return_type="proto").pieces]


def _character(data: bytes, at: int) -> int:
    """The start of the character at byte ``at``, or the end of the data."""
    if at >= len(data):
        return len(data)
    while data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _splice(data: bytes, before: list[int], after: list[int]) -> int | None:
    """The last place where both chunks begin a token with a space after a visible ASCII character.

    The start of the later chunk doesn't count: the encoder puts a space of its own before it.
    """
    return max((at for at in set(before) & set(after[1:])
                if at > after[0] and data[at] == 0x20 and 0x20 < data[at - 1] < 0x7F), default=None)


def count_tokens(text: str, model: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
    """The number of tokens of a whole text, encoded in overlapping chunks when longer than ``chunk``."""
    encoder, data = _encoder(model), text.encode()
    if len(data) <= chunk or not spaces_are_boundaries(model):
        return len(encoder.encode(text))
    counted, done = 0, 0  # tokens counted, and the place up to which they are
    start, end = 0, _character(data, chunk)
    begins = _begins(encoder, data, start, end)
    while end < len(data):
        reach, cut = overlap, None
        while cut is None:
            following = _character(data, max(start, end - reach))
            stop = _character(data, following + max(chunk, 2 * reach) + 4)
            next_begins = _begins(encoder, data, following, stop)
            if following == start:  # the chunk has no place to splice at: it was encoded anew with what follows
                cut = done
            else:
                cut = _splice(data, begins, next_begins)
                cut = cut if cut is not None and cut > done else None
            reach *= 4
        counted += sum(done <= at < cut for at in begins)
        done, start, end, begins = cut, following, stop, next_begins
    return counted + sum(at >= done for at in begins)


def token_counts(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` per row of ``docs(doc_id, text)``.

    ``model`` holds the tokenizer file. No begin or end tokens are added, and special
    strings in a text are ordinary text. A null text is an empty one, with 0 tokens.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows):
        for batch in rows:
            texts = [text.as_py() or "" for text in batch.column(1)]
            counts = [count_tokens(text, model.value) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(text.encode()) for text in texts], pa.int64()),
                 pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("over_limit", T.BooleanType())])
    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A tokenizer file of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
