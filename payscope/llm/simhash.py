"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within ``max_bits`` differing bits have a value in common that
is within half of that distance of both.  So every distinct fingerprint stands
for all values within half the distance, fingerprints that meet at a value are
compared, and the links form groups.

The shuffle goes by the leading bits of those values.  A fingerprint is sent
once for each variant of its leading bits, with the distance that is left, and
the receiving task fills in the variants of the remaining bits.  This finds the
same meetings as a row for every variant would, with a tenth of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import keep_places, pieces, placed, staged, utf8
from payscope.llm.components import connected_components

BITS = 64
SEED = 42
SHUFFLED_BITS = 20  # leading bits by which variants are dealt to tasks
EXPANDED_AT_ONCE = 2_000_000  # variants that a task holds at a time


def fingerprint(text: bytes, words: int = 4) -> bytes:
    """The SimHash of a UTF-8 text over its word shingles, as eight bytes.

    A-Z count as a-z; words are separated by ASCII white space; a text of fewer
    words is one shingle, and a text without words has fingerprint zero.
    """
    found = text.lower().split()
    if not found:
        return bytes(8)
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(words, len(found))
    spans = zip(starts[:len(found) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, np.int64)
    n = len(found) - width + 1
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    for start in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > n).tobytes()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            prints = b"".join(fingerprint(t, words) for t in utf8(part.column(1)))
            yield pa.record_batch([part.column(0), pa.array(np.frombuffer(prints, ">i8").astype(np.int64))],
                                  ["doc_id", "print"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, print long")


@cache
def _flips(bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All masks over ``bits`` bits with up to ``most`` ones, and their numbers of ones."""
    masks = [(sum(1 << i for i in chosen), n) for n in range(most + 1) for chosen in combinations(range(bits), n)]
    return np.array([m for m, _ in masks], np.uint64), np.array([n for _, n in masks], np.int64)


def _top(values: np.ndarray, bits: int) -> np.ndarray:
    return values >> np.uint64(BITS - bits)


def _meetings(keys: np.ndarray, prints: np.ndarray, fixed: int, radius: int, max_bits: int) -> Iterator[np.ndarray]:
    """Links between fingerprints that meet at a value, as rows of two fingerprints.

    ``keys`` holds the ``fixed`` leading bits of the values that each row still
    stands for; equal keys are adjacent.  Where many rows share their keys, the
    next bits are fixed first, so that memory stays bounded.
    """
    left = radius - np.bitwise_count(keys ^ _top(prints, fixed)).astype(np.int64)
    rest = BITS - fixed
    per_row = np.array([len(_flips(rest, r)[0]) for r in range(radius + 1)])[left]
    if per_row.sum() > EXPANDED_AT_ONCE and len(keys) > 1:
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        if len(edges) > 2:  # several keys: halve the rows between two keys
            middle = edges[np.clip(np.searchsorted(edges, len(keys) // 2), 1, len(edges) - 2)]
            yield from _meetings(keys[:middle], prints[:middle], fixed, radius, max_bits)
            yield from _meetings(keys[middle:], prints[middle:], fixed, radius, max_bits)
            return
        if rest:  # one key: fix its next bit either way
            own = _top(prints, fixed + 1) & np.uint64(1)
            for bit in (0, 1):
                near = (own == bit) | (left > 0)
                yield from _meetings((keys[near] << np.uint64(1)) | np.uint64(bit), prints[near], fixed + 1, radius,
                                     max_bits)
            return
    values, owners = [], []
    low = np.uint64((1 << rest) - 1)
    for r in range(radius + 1):
        at = left == r
        if at.any():
            masks = _flips(rest, r)[0]
            base = (keys[at] << np.uint64(rest)) | (prints[at] & low)
            values.append((base[:, None] ^ masks[None, :]).ravel())
            owners.append(np.repeat(prints[at], len(masks)))
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(value)
    value, owner = value[order], owner[order]
    same = value[1:] == value[:-1]
    if not same.any():
        return
    # All that meet at a value are within max_bits of each other: links to the first are enough.
    starts = np.flatnonzero(np.r_[True, ~same])
    first = np.repeat(owner[starts], np.diff(np.r_[starts, len(value)]))
    pairs = np.stack([first, owner], axis=1)[first != owner]
    pairs = pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= max_bits]
    if len(pairs):
        yield np.unique(pairs, axis=0)


def print_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``print`` values within ``max_bits`` bits.

    Fingerprints within the distance are always in one component of the links;
    a link never joins fingerprints further apart.
    """
    radius = (max_bits + 1) // 2

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks, _ = _flips(SHUFFLED_BITS, radius)
        for part in pieces(batches, 1000):
            own = part.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys = _top(own, SHUFFLED_BITS)[:, None] ^ masks[None, :]
            yield pa.record_batch([pa.array(keys.ravel().astype(np.int32)),
                                   pa.array(np.repeat(own, len(masks)).view(np.int64))], ["top", "print"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                new = np.stack([batch.column(0).to_numpy().astype(np.uint64), batch.column(1).to_numpy().view(np.uint64)])
                held = np.concatenate([held, new], axis=1)
                ready = int(np.searchsorted(held[0], held[0][-1]))  # the last key may go on
            else:
                ready = held.shape[1]
            if ready > 1:
                for pairs in _meetings(held[0, :ready], held[1, :ready], SHUFFLED_BITS, radius, max_bits):
                    yield pa.record_batch([pa.array(pairs[:, i].copy().view(np.int64)) for i in (0, 1)], ["a", "b"])
            held = held[:, ready:]

    return (prints.mapInArrow(spread, "top int, print long").repartition("top").sortWithinPartitions("top")
            .mapInArrow(meet, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                   max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_bits`` bits, directly or through others.

    Returns a row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id of the group).  Null and blank texts have
    fingerprint zero and are linked like any other.  Null ids never name a
    group unless it has no other; repeated rows are in one group.
    """
    known = staged(fingerprints(docs, id_col, text_col, words), "simhash-prints")
    smallest = staged(known.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(print_links(smallest.select("print"), max_bits)).toDF("print", "root")
    placed = staged(smallest.join(roots, "print", "left")
                    .select("print", "first_id", F.coalesce("root", "print").alias("root")), "simhash-placed")
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = placed.join(groups, "root").select("print", "component_id")
    return known.join(of_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """``docs`` with the first row of each group of near copies, all its columns kept."""
    docs = placed(docs, id_col)
    groups = simhash_groups(docs, "_place", text_col, words, max_bits)
    return keep_places(docs, groups.where("doc_id.row = component_id.row").select("doc_id"))
