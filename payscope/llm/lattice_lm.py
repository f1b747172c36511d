"""Probability of texts under a subword lattice.

A word can be spelt by the pieces of an existing subword vocabulary in many
ways.  Its probability is the sum over all of them, found by a forward
recursion over the word's characters in log space.  A word that occurs in the
training texts is also a piece of its own.  A text is its words and one end.

Training gathers word counts from all training texts.  The pieces' weights come
from the vocabulary's own segmentation of those words.  Words are counted by
class of text, such as its language; the counts of a class are backed by those
of all texts, and these by the lattice.  A text's probability is the mean over
all classes, so its own class need not be known.

Every distinct word is scored once, and the scores are brought back to the
documents: those of the most frequent words in memory, those of all others by a
join.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import pieces, staged, utf8

START = "▁"  # opens a word in the vocabulary
DISCOUNT = 0.75  # taken from each word's count, and given to the distribution behind it
CLASSES = 8  # most frequent classes with word counts of their own; all other texts share one
PIECE_PRIOR = 0.1  # added to every piece's count
FREQUENT_WORDS = 200_000  # at most so many words are looked up in memory
COUNTED_AT_ONCE = 300_000  # distinct words that a task counts before it passes them on


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def word_counts(docs: DataFrame, classes: int) -> DataFrame:
    """Distinct words of ``docs`` (columns ``kind``, ``trains``, ``text``).

    Returns ``word``, ``n`` in all, ``n_train``, and ``by_class``: the training
    count in each of the ``classes`` kinds.
    """

    def passed_on(counts: dict[tuple[int, bool], Counter]) -> Iterator[pa.RecordBatch]:
        for (kind, trains), found in counts.items():
            yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64()),
                                   pa.array([kind if trains else -1] * len(found), pa.int32())], ["word", "n", "kind"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, bool], Counter] = defaultdict(Counter)
        for part in pieces(batches, 64):
            for kind, trains, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), utf8(part.column(2))):
                counts[kind, trains].update(text.lower().split())  # A-Z and ASCII white space only, as these are bytes
            if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                yield from passed_on(counts)
                counts.clear()
        yield from passed_on(counts)

    found = docs.select("kind", "trains", "text").mapInArrow(run, "word binary, n long, kind int")
    own = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)) for k in range(classes)]
    return (found.groupBy("word").agg(F.sum("n").alias("n"), F.array(*own).alias("by_class"))
            .withColumn("n_train", F.aggregate("by_class", F.lit(0).cast("long"), lambda a, b: a + b)))


def piece_scores(words: DataFrame, model: bytes) -> dict[str, float]:
    """Log-probability of each piece of the vocabulary, from its segmentation of the training words."""
    shared = words.sparkSession.sparkContext.broadcast(model)  # the size of the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(shared.value)
        total = np.zeros(processor.get_piece_size(), np.int64)
        for part in pieces(batches, 4096):
            found = processor.encode([w.decode("utf-8", "replace") for w in utf8(part.column(0))])
            times = np.repeat(part.column(1).to_numpy(), [len(ids) for ids in found])
            np.add.at(total, np.array([i for ids in found for i in ids], np.int64), times)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["piece", "n"])

    counts = (words.where("n_train > 0").select("word", "n_train").mapInArrow(run, "piece long, n long")
              .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())  # at most a row for each piece
    processor = _processor(model)
    weights = np.full(processor.get_piece_size(), PIECE_PRIOR)
    weights[counts.piece.to_numpy(int)] += counts.n.to_numpy(float)
    scores = np.log(weights / weights.sum())
    return {processor.id_to_piece(i): float(scores[i]) for i in range(len(scores)) if not processor.is_control(i)}


class Lattice:
    """Marginal log-probability of words over all their segmentations into pieces."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))

    def unknown(self, char: str) -> float:
        """A character without a piece is spelt by the pieces of its bytes."""
        return sum(self.scores[f"<0x{byte:02X}>"] for byte in char.encode("utf-8", "replace"))

    def log_probability(self, word: str) -> float:
        chars, get, longest = START + word, self.scores.get, self.longest
        forward = [0.0]
        for end in range(1, len(chars) + 1):
            paths = [forward[start] + score for start in range(max(0, end - longest), end)
                     if (score := get(chars[start:end])) is not None]
            if chars[end - 1] not in self.scores:
                paths.append(forward[end - 1] + self.unknown(chars[end - 1]))
            best = max(paths)
            forward.append(best + log(sum(exp(path - best) for path in paths)) if len(paths) > 1 else best)
        return forward[-1]


def _discounted(counts: np.ndarray, total: float, types: float, behind: np.ndarray) -> np.ndarray:
    """Natural logarithms of discounted relative counts, with the rest spread like ``behind``."""
    if not total:
        return behind
    with np.errstate(divide="ignore"):
        own = np.log(np.maximum(counts - DISCOUNT, 0) / total)
    return np.logaddexp(own, np.log(DISCOUNT * types / total) + behind)


def word_scores(words: DataFrame, model: bytes, texts: list[int]) -> tuple[DataFrame, dict]:
    """Score every distinct word as the base model and as the classes of the lattice model do.

    ``texts`` has the number of training texts of each class.  Returns ``word``,
    ``n``, ``known``, ``base`` and ``scores`` (log10, one for each class), and
    what holds for all texts: the number of training tokens and the scores of an end.
    """
    kinds, ends = range(len(texts)), sum(texts)
    by_class = lambda k: F.get("by_class", F.lit(k))
    totals = words.select(
        *(F.coalesce(F.sum(by_class(k)), F.lit(0)) for k in kinds), *(F.count(F.when(by_class(k) > 0, 1)) for k in kinds),
        F.count(F.when(F.col("n_train") > 0, 1))).first()
    in_class, types, all_types = totals[:len(texts)], totals[len(texts):-1], totals[-1]
    all_words = sum(in_class)
    tokens = all_words + ends
    per_token = tokens + all_types + bool(ends) + 1
    end = np.array([(n + 1) / (total + n + 2) for n, total in zip(texts, in_class)])
    shared = words.sparkSession.sparkContext.broadcast(piece_scores(words, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for part in pieces(batches, 4096):
            n_train = part.column(2).to_numpy()
            counts = part.column(3).flatten().to_numpy().reshape(-1, len(texts))
            spelt = np.array([lattice.log_probability(w.decode("utf-8", "replace")) for w in utf8(part.column(0))])
            behind = _discounted(n_train, all_words, all_types, spelt)
            scores = np.stack([_discounted(counts[:, k], in_class[k], types[k], behind) for k in kinds], axis=1)
            scores = scores / log(10) + np.log10(1 - end)
            yield pa.record_batch([part.column(0), part.column(1), pa.array(n_train > 0),
                                   pa.array(np.log10((n_train + 1) / per_token)), pa.array(list(scores))],
                                  ["word", "n", "known", "base", "scores"])

    scored = words.select("word", "n", "n_train", "by_class").mapInArrow(
        run, "word binary, n long, known boolean, base double, scores array<double>")
    # The share of a class among the training texts and the end of a text count once.
    share = np.log10((np.array(texts) + 1) / (ends + len(texts)))
    return scored, {"train_tokens": tokens, "known": int(ends > 0), "base": log10((ends + 1) / per_token),
                    "scores": np.log10(end) + share}


def _frequent(scored: DataFrame) -> tuple[int, dict[bytes, int], np.ndarray]:
    """The most frequent words, at most FREQUENT_WORDS: the least count among them, places and scores."""
    by_count = scored.where("n >= 16").groupBy("n").count().orderBy(F.desc("n"))
    least, held = 1 << 62, 0
    for row in by_count.toLocalIterator():  # a row for each different count
        held += row["count"]
        if held > FREQUENT_WORDS:
            break
        least = row.n
    found = scored.where(F.col("n") >= least).select("word", "known", "base", "scores").toPandas()
    values = np.column_stack([found.known.to_numpy(float), found.base.to_numpy(float), np.stack(found.scores.to_list())]
                             ) if len(found) else np.zeros((0, 0))
    return least, {bytes(w): i for i, w in enumerate(found.word)}, values


def score_texts(docs: DataFrame, vocabulary_path: str, trains: Column, id_col: str = "doc_id",
                text_col: str = "text", class_col: str = "lang") -> DataFrame:
    """Score every text by a model of the texts for which ``trains`` holds.

    Returns a row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known``, ``train_tokens``, ``base_score`` (add-one word
    frequencies) and ``score``, both log10.  A-Z count as a-z.  Null texts count
    as empty: one end.  Where ``trains`` is null the row is held out.  The class
    is used in training only; rows without one are a class with all rare ones.
    Without training texts all pieces weigh the same.
    """
    with open(vocabulary_path, "rb") as file:
        model = file.read()
    named = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(trains, F.lit(False)).alias("trains"),
                        F.col(class_col).cast("string").alias("class"), F.col(text_col).alias("text"))
    most = [row["class"] for row in named.where(F.col("trains") & F.col("class").isNotNull()).groupBy("class").count()
            .orderBy(F.desc("count"), "class").limit(CLASSES).collect()]
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, most)), F.col("class")), F.lit(0)) if most else F.lit(0)
    source = named.select("doc_id", kind.cast("int").alias("kind"), "trains", "text")
    counted = {row.kind: row["count"] for row in source.where("trains").groupBy("kind").count().collect()}
    ends = [counted.get(k, 0) for k in range(len(most) + 1)]

    words = staged(word_counts(source, len(ends)), "lm-words")
    scored, end = word_scores(words, model, ends)
    scored = staged(scored, "lm-word-scores")
    least, places, values = _frequent(scored)
    shared = docs.sparkSession.sparkContext.broadcast((places, values))  # at most FREQUENT_WORDS words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = shared.value
        for part in pieces(batches, 64):
            rows = []
            for text in utf8(part.column(2)):
                words = text.lower().split()
                found = [places[w] for w in words if w in places]
                known, base, *scores = values[found].sum(axis=0).tolist() if found else [0.0] * (2 + len(ends))
                rows.append((len(words) + 1, int(known) + end["known"], base + end["base"],
                             (np.array(scores) + end["scores"]).tolist(), [w for w in words if w not in places]))
            yield pa.record_batch([part.column(0), part.column(1), *(pa.array(list(c), k) for c, k in zip(zip(*rows), kinds))],
                                  ["doc_id", "trains", "n_tokens", "n_known", "base", "scores", "rare"])

    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.binary())]
    id_type = source.schema["doc_id"].dataType.simpleString()
    partly = staged(source.select("doc_id", "trains", "text").mapInArrow(
        run, f"doc_id {id_type}, trains boolean, n_tokens long, n_known long, base double, scores array<double>, "
             "rare array<binary>").withColumn("row", F.monotonically_increasing_id()), "lm-partly")
    rare = (partly.select("row", F.explode("rare").alias("word"))
            .join(scored.where(F.col("n") < least), "word").groupBy("row")
            .agg(F.count(F.when(F.col("known"), 1)).alias("more_known"), F.sum("base").alias("more_base"),
                 F.array(*(F.sum(F.get("scores", F.lit(k))) for k in range(len(ends)))).alias("more_scores")))
    by_class = F.when(F.col("more_scores").isNull(), F.col("scores")).otherwise(
        F.zip_with("scores", "more_scores", lambda a, b: a + b))
    over_classes = F.array_max("by_class") + F.log10(F.aggregate(
        "by_class", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - F.array_max("by_class"))))
    return partly.drop("rare").join(rare, "row", "left").withColumn("by_class", by_class).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(end["train_tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), over_classes.alias("score"))
