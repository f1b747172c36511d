"""Byte-pair encoding with a queue of merges over a linked list, and decoding.

The vocabulary, the merge ranks and the rules that split a text into words come
from a tokenizer file; the merging is done here.  A word starts as a linked list
of single symbols.  A heap holds the possible merges by rank and place; the best
one is taken, the list is relinked, and entries whose symbols have changed since
they were queued are skipped.

Words repeat far more often than texts do, so each Python worker remembers the
ids of the words it has met, within a fixed amount of memory.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payscope.llm.common import pieces, texts

REMEMBERED_BYTES = 80 << 20  # for each of the two memories of an encoder
ENTRY_BYTES = 200  # what a remembered word takes beside its characters and ids


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Memory(dict[str, bytes]):
    """Packed ids by word.  It starts anew when its entries take ``REMEMBERED_BYTES``."""

    size = 0

    def keep(self, word: str, ids: bytes) -> None:
        if self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        if len(word) < 64:
            self[word] = ids
            self.size += len(word) + len(ids) + ENTRY_BYTES


class BytePairEncoder:
    """Encodes and decodes as the tokenizer definition ``spec`` (JSON text) says.

    Truncation, padding and special tokens around a text are not applied.
    Special tokens that occur inside a text get their own ids.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        unused = ("dropout", "unk_token", "continuing_subword_prefix", "fuse_unk", "byte_fallback", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(key) for key in unused) or parsed["decoder"]:
            raise ValueError("only plain byte-pair vocabularies are supported")
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.vocab[left], self.vocab[right]] = rank, self.vocab[left + right]
        added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in parsed["added_tokens"]):
            raise ValueError("added tokens must match the text as it is")
        self.added = added
        longest_first = sorted(added, key=len, reverse=True)
        self.at_added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self.strings = {i: token for token, i in (self.vocab | added).items()}
        rules = Tokenizer.from_str(spec)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.in_ascii = self._ascii_pattern(parsed)
        self.known, self.known_words = Memory(), Memory()

    @staticmethod
    def _ascii_pattern(parsed: dict) -> re.Pattern | None:
        """The file's word pattern for printable ASCII in lower case, if its other rules leave that as it is."""
        normalizers = [n["type"] for n in (parsed["normalizer"] or {}).get("normalizers", [])]
        splitters = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [])
        if sorted(normalizers) != ["Lowercase", "NFC", "Replace"] or [s["type"] for s in splitters] != ["Split", "ByteLevel"]:
            return None
        pattern = splitters[0]["pattern"].get("Regex", "")
        return re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")) if pattern else None

    def merge(self, word: str) -> list[int]:
        """Ids of one word after all merges, the lowest rank first and the leftmost of equal ranks."""
        symbols = [*word[:-1], word[-1] + self.suffix]
        ids = [self.vocab[s] for s in symbols if s in self.vocab]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        merges = self.merges
        queue = [(*merges[pair], place, pair) for place, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        queue = [(rank, place, new, pair) for rank, new, place, pair in queue]
        heapify(queue)
        while queue:
            _, place, new, pair = heappop(queue)
            following = after[place]
            if following < 0 or (ids[place], ids[following]) != pair:
                continue  # one of the two has been merged meanwhile
            ids[place], ids[following] = new, -1
            after[place] = beyond = after[following]
            if beyond >= 0:
                before[beyond] = place
                if found := merges.get((new, ids[beyond])):
                    heappush(queue, (found[0], place, found[1], (new, ids[beyond])))
            if (previous := before[place]) >= 0 and (found := merges.get((ids[previous], new))):
                heappush(queue, (found[0], previous, found[1], (ids[previous], new)))
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> bytes:
        if (found := self.known_words.get(word)) is None:
            found = pack(self.merge(word))
            self.known_words.keep(word, found)
        return found

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of a part of a text that holds no space and no line feed."""
        if self.in_ascii and chunk.isascii() and chunk.isprintable() and not (self.at_added and self.at_added.search(chunk)):
            packed = b"".join(map(self._word, self.in_ascii.findall(chunk.lower())))
        else:
            found = []
            for k, part in enumerate(self.at_added.split(chunk) if self.at_added else [chunk]):
                if k % 2:
                    found.append(pack([self.added[part]]))
                elif part:
                    found += [self._word(word) for word, _ in self.split(self.normalize(part))]
            packed = b"".join(found)
        self.known.keep(chunk, packed)
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers.

        No rule of such a tokenizer looks across a space or a line feed, so the
        parts between them are encoded one by one.
        """
        known, encode = self.known, self._chunk
        return b"".join([known[c] if c in known else encode(c) for c in text.replace("\n", " ").split(" ") if c])

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings of packed ids, joined by single spaces as for a file without a decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(spec: str) -> BytePairEncoder:
    """One encoder for each definition in a Python worker, so that remembered words outlive a task."""
    return BytePairEncoder(spec)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns a row per input row: ``doc_id``, ``ids`` (little-endian unsigned
    32-bit integers), ``n_tokens``, ``decoded``.  Null texts count as empty and
    have no ids; repeated rows and null ids are encoded like any other.
    """
    return _mapped(docs, tokenizer_path, id_col, text_col, "ids binary, n_tokens long, decoded string",
                   lambda bpe, ids: (ids, len(ids) // 4, bpe.decode(ids)))


def token_ids(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` as ``encode_documents`` gives them, without decoding."""
    return _mapped(docs, tokenizer_path, id_col, text_col, "ids binary, n_tokens long", lambda bpe, ids: (ids, len(ids) // 4))


def token_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 digests of the ids and of the decoded text.

    The same rows as ``encode_documents`` gives, for comparing two corpora
    without storing either.
    """
    return _mapped(docs, tokenizer_path, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                   lambda bpe, ids: (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                     hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))


def _mapped(docs: DataFrame, path: str, id_col: str, text_col: str, columns: str, row) -> DataFrame:
    with open(path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())  # the size of the vocabulary
    names = ["doc_id", *(c.split(" ")[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(spec.value)
        for part in pieces(batches):
            rows = [row(bpe, bpe.encode(text)) for text in texts(part.column(1))]
            yield pa.record_batch([part.column(0), *map(pa.array, zip(*rows))], names)

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, {columns}")
