"""Chat formatting with token-level loss masks.

A conversation is rendered as one string, in which control strings mark where a
turn, its text and its end are.  Control strings inside roles and texts are
escaped, and reading back undoes that.  The whole string is encoded once, with
the place of each token in it; binary search in the sorted token places finds
the tokens of each assistant text, which are the ones to learn from.

The control strings are tokens of their own, so no token reaches over the
border of a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from payscope.llm.common import pieces

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNT_ROLE = "assistant"
BATCH_CHARS = 1_000_000
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_RENDERED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, so that no control string is left."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and where in it the assistant's texts are."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == LEARNT_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _RENDERED.findall(formatted)]


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # spaces belong to their tokens
    tokenizer.add_special_tokens([TURN, SAYS, END])
    return tokenizer


def masked(formatted: str, spans: list[tuple[int, int]], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, their places (start, end) and the loss mask."""
    encoded = tokenizer.encode(formatted, add_special_tokens=False)
    places = np.array(encoded.offsets, "<u4").reshape(-1, 2)
    mask = np.zeros(len(places), np.uint8)
    for start, end in spans:
        if start < end:
            mask[np.searchsorted(places[:, 1], start, "right"):np.searchsorted(places[:, 0], end, "left")] = 1
    return np.array(encoded.ids, "<u4"), places, mask


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple[str, str]]]]:
    """Conversations from rows that are sorted by conversation and turn, one at a time."""
    current, turns = None, []
    for part in pieces(batches, 4096):
        for conv, role, text in zip(*(part.column(i).to_pylist() for i in range(3))):
            if turns and conv != current:
                yield current, turns
                turns = []
            current = conv
            turns.append((role or "", text or ""))
    if turns:
        yield current, turns


def format_conversations(turns: DataFrame, tokenizer_path: str, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format every conversation, its rows in the order of their turns.

    Returns a row per conversation: ``conv_id``, ``formatted``, ``ids`` and
    ``places`` (little-endian unsigned 32-bit integers, two places a token) and
    ``loss_mask`` (a byte for each token).  Null roles and texts count as empty,
    null turns come first, rows with equal turns are sorted by role and text,
    repeated rows stay, and a null conversation id is one conversation.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = turns.sparkSession.sparkContext.broadcast(file.read())  # the size of the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        rows: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)],
                                   ["conv_id", "formatted", "ids", "places", "loss_mask"])

        for conv, said in _turns(batches):
            formatted, spans = render(said)
            rows.append((conv, formatted, *(x.tobytes() for x in masked(formatted, spans, tokenizer))))
            size += len(formatted)
            if size > BATCH_CHARS:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    source = turns.select(F.col(conv_col).alias("conv_id"), F.col(role_col).alias("role"), F.col(text_col).alias("text"),
                          F.col(turn_col).alias("turn"))
    kind = source.schema["conv_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    kinds = [id_type, pa.string(), pa.binary(), pa.binary(), pa.binary()]
    return (source.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, formatted string, ids binary, places binary, loss_mask binary"))


def learnt_text(formatted: str, places: np.ndarray, mask: np.ndarray) -> str:
    """The text under the loss mask, unescaped, without what lies between."""
    chosen = places[mask.astype(bool)]
    if not len(chosen):
        return ""
    # Tokens of one character share its place, so stretches are merged before they are cut out.
    new = np.r_[True, chosen[1:, 0] > np.maximum.accumulate(chosen[:, 1])[:-1]]
    starts = chosen[new, 0]
    ends = np.maximum.reduceat(chosen[:, 1], np.flatnonzero(new))
    return "".join(unescape(formatted[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: what they say and what is learnt from them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text, line feed by turn), ``loss_chars``, ``loss_sha256``, ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, 64):
            rows = []
            for text, places, mask in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                turns = read_turns(text)
                learnt = learnt_text(text, np.frombuffer(places, "<u4").reshape(-1, 2), np.frombuffer(mask, np.uint8))
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            yield pa.record_batch([part.column(0), *map(pa.array, zip(*rows))],
                                  ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "places", "loss_mask").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
