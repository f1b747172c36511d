"""Token ids on disk, compressed by a Re-Pair grammar in each shard.

Documents are encoded in ascending order of their ids and cut into shards of
about a million token ids.  In a shard, frequent pairs of neighbouring symbols
are replaced by new symbols, again and again.  A shard is one Parquet row:

    part, before       place: partition of the writer, ids of that partition before the shard
    n_tokens           ids in the shard
    doc_ids            the documents, in order
    starts             place of each document's first symbol, and the number of symbols
    rules              the two symbols that each new symbol stands for, in order of creation
    rounds             number of rules after each round; a rule uses symbols of earlier rounds only
    lengths            ids that each new symbol expands to
    symbols            the compressed sequence

``rules``, ``lengths`` and ``symbols`` are little-endian unsigned 32-bit
integers.  New symbols count up from ``FIRST_NEW``.  No symbol crosses the
border of two documents, so one document can be decoded without the others.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payscope.llm.common import pieces, texts

END_ID = 2
FIRST_NEW = 1 << 24
SHARD_TOKENS = 1_000_000
FREQUENT = 16  # a pair is replaced if it occurs so often in its shard
LEAST_GAIN = 0.02  # rounds go on while they shorten the sequence by this share
TABLE_BITS = 18
REMEMBERED_BYTES = 160 << 20
ENTRY_BYTES = 200  # what a remembered word takes beside its characters and ids
WORDS_AT_ONCE = 50
MARKS = ".,;:!?"
LAST_PLAIN = "\u00ff"  # up to here, letters have no other composed form and one lower-case form

SHARD = ("part int, before long, n_tokens long, doc_ids array<{id}>, starts array<long>, rules binary, "
         "rounds array<long>, lengths binary, symbols binary")


class TextEncoder:
    """Packed token ids of whole texts by the tokenizers library.

    The tokenizer's rules must not look across spaces and line feeds, and must
    part letters from the ``MARKS`` after them, as is so for word-based
    vocabularies that drop white space.  Then the parts between them can be
    encoded on their own, and those seen before need no new work.

    New words are encoded many at once.  Plain ones, of Latin letters only, are
    lower-cased here if the tokenizer does so, and skip its slow normalisation,
    which changes nothing else in them.  Their ids are told apart by the suffix
    that the vocabulary gives to the last piece of a word.  Between other words
    stands a special token, which the library cuts out before any other rule.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        rules = json.loads(spec)
        self.tokenizer, self.plain_tokenizer = Tokenizer.from_str(spec), Tokenizer.from_str(json.dumps(rules | {"normalizer": None}))
        for tokenizer in (self.tokenizer, self.plain_tokenizer):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        special = [t for t in rules["added_tokens"] if t["special"] and not (t["normalized"] or t["lstrip"] or t["rstrip"])]
        self.between, self.between_id = (special[0]["content"], special[0]["id"]) if special else (None, None)
        # A special token must not arise or end where two words meet, so words with its first or last sign stay apart.
        self.signs = {sign for t in rules["added_tokens"] for sign in (t["content"][0], t["content"][-1])}
        steps = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        suffix = rules["model"].get("end_of_word_suffix")
        self.lowers = "Lowercase" in steps
        self.has_plain = bool(suffix) and {"NFC", "Replace", "Lowercase"}.issuperset(steps) and not any(
            sign.isalpha() or sign in MARKS for sign in self.signs)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if suffix and piece.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0

    def _keep(self, words: list[str], packed: list[bytes]) -> None:
        self.known.update(zip(words, packed, strict=True))
        self.size += 4 * sum(map(len, words)) + sum(map(len, packed)) + ENTRY_BYTES * len(words)

    def _learn_plain(self, words: list[str]) -> None:
        groups = [" ".join(words[start:start + WORDS_AT_ONCE]) for start in range(0, len(words), WORDS_AT_ONCE)]
        found = self.plain_tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(f.ids for f in found)), "<u4")
        packed, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        self._keep(words, [packed[begin:end] for begin, end in zip([0, *ends], ends)])

    def _learn(self, words: list[str]) -> None:
        pack_ids = lambda ids: pack(f"<{len(ids)}I", *ids)
        joined = [w for w in words if self.between and self.signs.isdisjoint(w)]
        groups = [joined[start:start + WORDS_AT_ONCE] for start in range(0, len(joined), WORDS_AT_ONCE)]
        encode = self.tokenizer.encode_batch_fast
        for some, found in zip(groups, encode([self.between.join(some) for some in groups], add_special_tokens=False)):
            ids, begin, packed = found.ids, 0, []
            for _ in some[:-1]:
                end = ids.index(self.between_id, begin)
                packed.append(pack_ids(ids[begin:end]))
                begin = end + 1
            self._keep(some, [*packed, pack_ids(ids[begin:])])
        apart = list(set(words).difference(joined))
        self._keep(apart, [pack_ids(found.ids) for found in encode(apart, add_special_tokens=False)])

    def encode(self, batch: list[str]) -> list[bytes]:
        cut = [text.replace("\n", " ").split(" ") for text in batch]
        if self.size > REMEMBERED_BYTES:
            self._forget()
        known, plain, other = self.known, {}, set()
        words = list(chain.from_iterable(cut))
        packed = list(map(known.get, words))
        new = [at for at, ids in enumerate(packed) if ids is None]
        for word in {words[at] for at in new}:
            letters = word.rstrip(MARKS)
            if self.has_plain and letters.isalpha() and (letters.isascii() or max(letters) <= LAST_PLAIN):
                plain[word] = letters.lower() if self.lowers else letters
            else:
                other.add(word)
        other.update({word[len(letters):] for word, letters in plain.items()})
        self._learn(list(other.difference(known)))
        self._learn_plain(list(set(plain.values()).difference(known)))
        composed = [word for word, letters in plain.items() if word != letters]
        self._keep(composed, [known[plain[word]] + known[word[len(plain[word]):]] for word in composed])
        for at in new:
            packed[at] = known[words[at]]
        ends = list(accumulate(map(len, cut)))
        return [b"".join(packed[begin:end]) for begin, end in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def _encoder(spec: str) -> TextEncoder:
    return TextEncoder(spec)


def compress(ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Replace frequent pairs of ``ids``; ``last`` marks the last id of each document.

    Returns the symbols, their ``last`` marks, the rules (pairs) and the number
    of rules after each round.  Each round counts all pairs in a hash table in
    which the latest pair of a slot is counted exactly; pairs that lose their
    slot get another slot in the next round.  Of two overlapping pairs the more
    frequent one is replaced.
    """
    symbols, rules, rounds = ids.astype(np.uint64), [np.zeros((0, 2), np.uint64)], []
    size = 0
    while len(symbols) > 1:
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        slot = ((pairs * np.uint64(0x9E3779B97F4A7C15 + 2 * len(rounds))) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        table = np.zeros(1 << TABLE_BITS, np.uint64)
        table[slot] = pairs
        counted = (table[slot] == pairs) & ~last[:-1]
        times = np.bincount(slot[counted], minlength=1 << TABLE_BITS)
        # Pairs of equal frequency are told apart by their slots.
        weight = np.where(times < FREQUENT, 0, (times << TABLE_BITS) | np.arange(1 << TABLE_BITS))[slot] * counted
        rises = weight[1:] > weight[:-1]
        best = weight > 0
        best[1:] &= rises
        best[:-1] &= ~rises
        taken = np.flatnonzero(best)
        if len(taken) < LEAST_GAIN * len(symbols):
            break
        replaced = np.zeros(1 << TABLE_BITS, bool)
        replaced[slot[taken]] = True
        used = np.flatnonzero(replaced)
        number = np.zeros(1 << TABLE_BITS, np.uint64)
        number[used] = np.arange(size, size + len(used), dtype=np.uint64) + np.uint64(FIRST_NEW)
        rules.append(np.stack([table[used] >> np.uint64(32), table[used] & np.uint64(0xFFFFFFFF)], axis=1))
        size += len(used)
        rounds.append(size)
        symbols[taken] = number[slot[taken]]
        last[taken] = last[taken + 1]
        stays = np.ones(len(symbols), bool)
        stays[taken + 1] = False
        symbols, last = symbols[stays], last[stays]
    return symbols.astype("<u4"), last, np.concatenate(rules).astype("<u4"), rounds


class Grammar:
    """Expands symbols of a shard to token ids."""

    def __init__(self, rules: np.ndarray, rounds: list[int], lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int64)
        self.flat = np.zeros(self.starts[-1], "<u4")
        done = 0
        for upto in rounds:
            self.flat[self.starts[done]:self.starts[upto]] = self.expand(rules[done:upto].ravel())
            done = upto

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        sizes = np.ones(len(symbols), np.int64)
        new = symbols >= FIRST_NEW
        sizes[new] = self.lengths[symbols[new] - FIRST_NEW]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        sizes = self.sizes(symbols)
        ends = np.cumsum(sizes)
        new = symbols >= FIRST_NEW
        out = np.zeros(int(ends[-1]) if len(ends) else 0, "<u4")
        out[(ends - sizes)[~new]] = symbols[~new]
        long, at = sizes[new], (ends - sizes)[new]
        inside = np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long)
        out[np.repeat(at, long) + inside] = self.flat[np.repeat(self.starts[symbols[new] - FIRST_NEW], long) + inside]
        return out


def rule_lengths(rules: np.ndarray, rounds: list[int]) -> np.ndarray:
    lengths, done = np.zeros(len(rules), np.int64), 0
    for upto in rounds:
        own = rules[done:upto].astype(np.int64)
        new = own >= FIRST_NEW
        lengths[done:upto] = np.where(new, lengths[np.where(new, own - FIRST_NEW, 0)], 1).sum(axis=1)
        done = upto
    return lengths


def write_token_shards(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> None:
    """Encode all texts, end each with ``END_ID`` and write compressed shards to the new folder ``path``.

    Null texts count as empty; null ids come first; rows that repeat an id follow each other.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())  # the size of the vocabulary
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(spec.value), TaskContext.get().partitionId(), 0
        ids: list = []
        found: list[bytes] = []
        held = 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in found])
            last = np.zeros(int(ends[-1]), bool)
            last[ends - 1] = True
            symbols, last, rules, rounds = compress(np.frombuffer(b"".join(found), "<u4"), last)
            starts = [0, *(np.flatnonzero(last) + 1).tolist()]
            lengths = rule_lengths(rules, rounds).astype("<u4")
            row = [part, before, int(ends[-1]), ids, starts, rules.tobytes(), rounds, lengths.tobytes(), symbols.tobytes()]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.binary(),
                     pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], [c.split(" ")[0] for c in SHARD.split(", ")])

        for some in pieces(batches):
            encoded = [x + end for x in encoder.encode(texts(some.column(1)))]
            ids += some.column(0).to_pylist()
            found += encoded
            held += sum(map(len, encoded)) // 4
            if held >= SHARD_TOKENS:
                yield shard()
                before, held = before + held, 0
                ids, found = [], []
        if ids:
            yield shard()

    (source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, SHARD.format(id=kind)).write.parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document of a folder written by ``write_token_shards``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    # A row for each partition of the writer, whatever the number of documents.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    placed = shards.join(F.broadcast(offsets), "part").select(
        (F.col("offset") + F.col("before")).alias("start"), "doc_ids", "starts", "rules", "rounds", "lengths", "symbols")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in pieces(batches, 1):
            start, ids, starts, rules, rounds, lengths, symbols = (c[0] for c in one.columns)
            whole = np.frombuffer(symbols.as_py(), "<u4")
            grammar = Grammar(np.frombuffer(rules.as_py(), "<u4").reshape(-1, 2), rounds.as_py(),
                              np.frombuffer(lengths.as_py(), "<u4"))
            tokens, at = grammar.expand(whole), np.r_[0, np.cumsum(grammar.sizes(whole))][starts.as_py()]
            crcs = [zlib.crc32(tokens[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.record_batch([ids.values, pa.array(start.as_py() + at[:-1]), pa.array(np.diff(at)),
                                   pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
