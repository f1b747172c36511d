"""Grouping of spelling variants: words that differ by one character, and the common form behind them.

A word with an end mark is turned so that each of its characters stands last
once.  Words that replace one character of each other then share all but the
last character of one rotation, and a word that lacks a character is a whole
rotation equal to what the longer word has before its last character.  Sorting
the rotations without their last character therefore brings all words one edit
apart together, without comparing pairs of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.common import pieces, staged, texts

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
END = "\0"
COUNTED_AT_ONCE = 200_000

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def word_counts(docs: DataFrame, text_col: str = "text", pattern: str = WORD_PATTERN) -> DataFrame:
    """``word`` and ``n``: how often each match of ``pattern`` occurs in all texts, A-Z in lower case.

    Each task counts its own texts first, so a very common word costs one row
    for each task and not one for each place.  Null texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(pattern).findall, Counter()

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for part in pieces(batches):
            for text in texts(part.column(0)):
                counts.update(find(text.translate(_LOWER) if not text.isascii() else text.lower()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield batch()
                    counts.clear()
        yield batch()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with a near word: ``word``, ``n_near``, and ``form`` and ``form_n`` of its commonest near word.

    ``words`` has distinct values of ``word`` without the end mark, and ``n``.
    Words are near if one inserted, deleted or replaced character turns one
    into the other; of equally common near words, the first in code-point order
    counts.  The words that share a key differ in one place only, so a key has
    at most one more word than there are different characters.
    """
    size = F.length("word")
    turned = words.select("word", "n", F.posexplode(F.sequence(F.lit(0), size)).alias("at", "_"))
    twice = F.concat("word", F.lit(END), "word", F.lit(END))
    # Deleting any character of a run of equal ones gives the same word, so only the first of a run counts.
    begins = (F.col("at") == 0) | (twice.substr(F.col("at") + 1, F.lit(1)) != twice.substr(F.col("at"), F.lit(1)))
    whole = F.struct(twice.substr(F.col("at") + 1, size + 1).alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("begins"))
    without_last = F.struct(twice.substr(F.col("at") + 2, size).alias("key"), F.lit(False).alias("whole"), begins.alias("begins"))
    rows = (turned.select("word", "n", F.explode(F.array_compact(F.array(whole, F.when(F.col("at") < size, without_last)))).alias("r"))
            .select("word", "n", "r.*", F.struct((-F.col("n")).alias("minus_n"), "word").alias("rank")))

    # The words without a character more than the key come first, the commonest before the others.
    group = Window.partitionBy("key").orderBy("whole", "rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    over = lambda value: value.over(group)
    shorter = over(F.max(F.when(F.col("whole"), F.col("rank"))))
    scanned = rows.select(
        "word", "rank", "whole", "begins", shorter.alias("shorter"), over(F.count_if(~F.col("whole"))).alias("longer"),
        over(F.first(F.when(~F.col("whole"), F.col("rank")))).alias("best"),
        over(F.nth_value(F.when(~F.col("whole"), F.col("rank")), 2)).alias("second"),
        over(F.count_if("begins")).alias("extended"), over(F.min(F.when(F.col("begins"), F.col("rank")))).alias("best_extended"))
    other = F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best"))
    lacking = F.when(F.col("begins"), F.col("shorter"))
    near = scanned.select(
        "word", F.when(F.col("whole"), F.col("extended"))
        .otherwise(F.col("longer") - 1 + lacking.isNotNull().cast("int")).alias("n_near"),
        F.when(F.col("whole"), F.col("best_extended")).otherwise(F.least(other, lacking)).alias("best"))
    return (near.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.minus_n")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    ``forms`` has distinct values of ``word``, each with a ``form``; a form
    without a row of its own is an end.  Every round doubles the length of all
    jumps, so a chain of a thousand forms takes ten rounds.
    """
    jumps, moved = staged(forms.select("word", F.col("form").alias("root")), "spelling-forms"), True
    while moved:
        onward = jumps.toDF("root", "next")
        further = staged(jumps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"),
                         "spelling-forms")
        jumps, moved = further.select("word", "root"), not further.where("next IS NOT NULL").isEmpty()
    return jumps


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Group words with their spelling variants.

    ``words`` has distinct values of ``word`` and their counts ``n``.  A word's
    ``form`` is its commonest near word if that occurs at least ``times`` as
    often, else null; ``root`` is the last of the forms that follow from it, or
    the word itself.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near``
    and ``form_n``, a row for each word; no word is left out.  ``times`` must be
    above 1, so that forms cannot lead back to where they began.
    """
    if times <= 1:
        raise ValueError("a form must be more common than its variants")
    words = words.where("word IS NOT NULL")
    near = words.join(near_words(words), "word", "left")
    stands: Column = F.col("form_n") >= times * F.col("n")
    near = staged(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(stands, F.col("form")).alias("form"), F.when(stands, F.col("form_n")).alias("form_n")),
                  "spelling-words")
    roots = last_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def common_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The counted words of all texts that are long and frequent enough to be grouped."""
    counts = word_counts(docs)
    return staged(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "common-words")
