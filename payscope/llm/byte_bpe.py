"""Byte-level byte-pair encoding with a model built straight from a vocabulary of ranks.

A rank file lists byte strings; the lower a string's rank, the earlier its two
parts are merged.  A sentencepiece model expresses the same thing: each byte is
mapped to a printable character, each byte string becomes a piece, and its score
is the negative rank.  No training takes place and the text is not normalised.

A text is split into words by a pattern first, and no merge reaches from one
word into the next.  Texts repeat their words, so each Python worker remembers
the ids of the stretches between white space that it has met, within a fixed
amount of memory.  What is new in a text is encoded in one call of the model,
its words held apart by a character that occurs in no piece.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from payscope.llm.common import pieces, texts

# Splits a text into words: English endings, letters, digits and signs with the space before them, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space as Unicode defines it.  No word of the pattern goes on from other characters into white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCHES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall

# The character of a byte is this number plus the byte.  The one after them all stands between words.
FIRST_CHAR = 0x100
BETWEEN = FIRST_CHAR + 256

REMEMBERED_BYTES = 160 << 20
ENTRY_BYTES = 200  # what a remembered stretch takes beside its characters and ids


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file (a base64 string and its rank on each line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def as_chars(raw: bytes) -> str:
    return (np.frombuffer(raw, np.uint8) + np.uint16(FIRST_CHAR)).tobytes().decode("utf-16-le")


def as_bytes(chars: str) -> bytes:
    return bytes(ord(char) - FIRST_CHAR for char in chars)


def serialized_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece model whose piece ids are the ranks, which must run from 0 without gaps."""
    in_order = sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in in_order] != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    model = ModelProto()
    for rank, token in enumerate(in_order):
        model.pieces.add(piece=as_chars(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = 2  # byte-pair encoding
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


class ByteEncoder:
    """Encodes texts to packed ids and packed ids to bytes.

    ``pattern`` splits a text into words.  Like the default, it must not let a
    word go on from other characters into white space.
    """

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.model = SentencePieceProcessor(model_proto=model)
        self.unknown = self.model.unk_id()
        self.split = regex.compile(pattern).findall
        self.strings = [as_bytes(self.model.id_to_piece(i)) for i in range(self.unknown)]
        self.whole = {token: i for i, token in enumerate(self.strings)}
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of words.  A word that is a token as it stands gets that token's id without any merge."""
        found = [self.whole.get(word) for word in words]
        apart = [word for word, token in zip(words, found) if token is None]
        merged = iter(())
        if apart:
            chars = np.frombuffer(b"\xff".join(apart), np.uint8) + np.uint16(FIRST_CHAR)  # UTF-8 has no such byte
            chars[chars == FIRST_CHAR + 0xFF] = BETWEEN
            ids = np.array(self.model.encode(chars.tobytes().decode("utf-16-le")), "<u4")
            ends = np.flatnonzero(ids == self.unknown).tolist()
            packed = ids.tobytes()
            merged = (packed[4 * a:4 * b] for a, b in zip([0, *(end + 1 for end in ends)], [*ends, len(ids)], strict=True))
        return [next(merged) if token is None else token.to_bytes(4, "little") for token in found]

    def _learn(self, stretches: list[str]) -> None:
        split = [self.split(stretch) for stretch in stretches]
        ids = iter(self._encode_words([word.encode() for words in split for word in words]))
        for stretch, words in zip(stretches, split):
            self.known[stretch] = packed = b"".join(islice(ids, len(words)))
            self.size += 4 * len(stretch) + len(packed) + ENTRY_BYTES

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        stretches = _STRETCHES(text)
        ids = list(map(self.known.get, stretches))
        if None in ids:
            self._learn(list({s for s, found in zip(stretches, ids) if found is None}))
            ids = map(self.known.__getitem__, stretches)
        return b"".join(ids)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(model: bytes, pattern: str) -> ByteEncoder:
    """One encoder for each model in a Python worker, so that remembered words outlive a task."""
    return ByteEncoder(model, pattern)


def encode_bytes(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text at the level of bytes.

    Returns a row per input row: ``doc_id``, ``ids`` (little-endian unsigned
    32-bit integers) and ``n_tokens``.  Null texts count as empty and have no
    ids; repeated rows and null ids are encoded like any other.
    """
    return _mapped(docs, ranks_path, pattern, id_col, text_col, "ids binary, n_tokens long",
                   lambda coder, text: (ids := coder.encode(text), len(ids) // 4))


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with packed ``ids``; null ids give an empty text.

    Bytes that are not UTF-8, as ids cut inside a character give, become
    replacement characters.
    """
    model = encoded.sparkSession.sparkContext.broadcast(serialized_model(read_ranks(ranks_path)))  # the vocabulary's size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model.value, SPLIT_PATTERN)
        for part in pieces(batches):
            found = [coder.decode(ids or b"").decode(errors="replace") for ids in part.column(1).to_pylist()]
            yield pa.record_batch([part.column(0), pa.array(found, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def byte_token_digests(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 digests of the ids and of the bytes that they decode to."""

    def row(coder: ByteEncoder, text: str) -> tuple:
        ids = coder.encode(text)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

    return _mapped(docs, ranks_path, pattern, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", row)


def _mapped(docs: DataFrame, path: str, pattern: str, id_col: str, text_col: str, columns: str, row) -> DataFrame:
    model = docs.sparkSession.sparkContext.broadcast(serialized_model(read_ranks(path)))  # the size of the vocabulary
    names = ["doc_id", *(c.split(" ")[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model.value, pattern)
        for part in pieces(batches):
            rows = [row(coder, text) for text in texts(part.column(1))]
            yield pa.record_batch([part.column(0), *map(pa.array, zip(*rows))], names)

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, {columns}")
