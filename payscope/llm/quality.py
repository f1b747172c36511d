"""Text quality by the perplexity of a character n-gram model of trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing,
one for each language.  N-grams are counted over the whole sample; the counts
are then sharded by language, and in each shard n-grams are joined with the
totals of their contexts and the probabilities of their endings.  A text that its language's model finds more surprising than
nearly all trusted texts is rejected.

Characters are used and not words, because a bounded sample then covers nearly
every n-gram of clean text, and an unknown word is still a plausible one.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import keep_rows, pieces, staged, texts

ORDER = 5
SYMBOL_BITS = 12  # 0: before the text, 1: rare characters, others: a language's most frequent ones, enough for Chinese
SYMBOLS = 1 << SYMBOL_BITS
TRUSTED_DOCS = 6000  # expected number of trusted documents that train a language's model; at most half of its own
CHARS_AT_ONCE = 4_000_000  # n-grams of so many characters are counted together
QUANTILE = 0.995
SEED = 7


def symbols(text: str, table: np.ndarray) -> np.ndarray:
    return table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def grams(found: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each character, as a number with the last character lowest."""
    padded = np.concatenate([np.zeros(order - 1, np.int64), found])
    codes = np.zeros(len(found), np.int64)
    for i in range(order):
        codes = (codes << SYMBOL_BITS) | padded[i:i + len(found)]
    return codes


def _tables(alphabet: dict[str, list[str]]) -> dict[str, np.ndarray]:
    tables = {}
    for lang, chars in alphabet.items():
        tables[lang] = np.ones(0x110000, np.uint16)
        tables[lang][[ord(c) for c in chars]] = np.arange(2, len(chars) + 2)
    return tables


def _alphabet(trusted: DataFrame) -> dict[str, list[str]]:
    """The most frequent characters of each language, at most SYMBOLS - 2."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, 100):
            by_lang = defaultdict(list)
            for lang, text in zip(part.column(0).to_pylist(), texts(part.column(1))):
                by_lang[lang].append(text)
            for lang, found in by_lang.items():
                codes, n = np.unique(np.frombuffer("".join(found).encode("utf-32-le", "replace"), np.uint32),
                                     return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int32)),
                                       pa.array(n)], ["lang", "code", "n"])

    counts = trusted.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    most = counts.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct(
        (-F.col("n")).alias("n"), "code"))), 1, SYMBOLS - 2).alias("chars"))
    return {row.lang: [chr(c.code) for c in row.chars] for row in most.collect()}


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of n-grams that occur once, twice and more often, from how many occur once to four times."""
    once, twice, thrice, four = ((n == i).sum() for i in (1, 2, 3, 4))
    rule = [(1, once, twice), (2, twice, thrice), (3, thrice, four)]
    y = once / max(1, once + 2 * twice)
    return np.array([np.clip(i - (i + 1) * y * more / few, 0.1, i - 0.1) if few else 0.7 * i for i, few, more in rule])


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def fit(codes: np.ndarray, n: np.ndarray) -> dict[int, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """Fit one language's model on its n-grams of the highest order, sorted, and their counts.

    Returns by order the n-grams with their log-probabilities (``p``) and the
    contexts with the log-weight that they leave to the next lower order (``left``).
    """
    counts = {ORDER: (codes, n)}
    for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters before an n-gram
        counts[order] = np.unique(counts[order + 1][0] % SYMBOLS ** order, return_counts=True)
    model, lower = {}, None
    for order in range(1, ORDER + 1):
        codes, n = counts[order]
        discount = _discounts(n)[np.minimum(n, 3) - 1]
        contexts, first, of = np.unique(codes >> SYMBOL_BITS, return_index=True, return_inverse=True)
        total = np.add.reduceat(n, first)
        left = np.add.reduceat(discount, first) / total
        behind = 1 / SYMBOLS if lower is None else lower[_found(counts[order - 1][0], codes % SYMBOLS ** (order - 1))[0]]
        lower = (n - discount) / total[of] + left[of] * behind
        model[order] = {"p": (codes, np.log(lower).astype(np.float32)), "left": (contexts, np.log(left).astype(np.float32))}
    return model


def train(trusted: DataFrame) -> tuple[dict[str, list[str]], dict[str, dict]]:
    """Fit a model for each language of ``trusted`` (columns ``lang``, ``text``), a bounded sample.

    Returns each language's characters and what ``fit`` returns for it.
    """
    alphabet = _alphabet(trusted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, by_lang, size = _tables(alphabet), defaultdict(list), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, found in by_lang.items():
                codes, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n)],
                                      ["lang", "code", "n"])

        for part in pieces(batches, 100):
            for lang, text in zip(part.column(0).to_pylist(), texts(part.column(1))):
                by_lang[lang].append(grams(symbols(text, tables[lang])))
                size += len(text)
                if size > CHARS_AT_ONCE:
                    yield from counted()
                    by_lang, size = defaultdict(list), 0
        yield from counted()

    def shard(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("code")
        return pa.table({"lang": counts["lang"][:1],
                         "model": [pickle.dumps(fit(counts["code"].to_numpy(), counts["n"].to_numpy()))]})

    counts = (trusted.mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    models = counts.groupBy("lang").applyInArrow(shard, "lang string, model binary")
    return alphabet, {row.lang: pickle.loads(bytes(row.model)) for row in models.toLocalIterator()}


def log_likelihood(text: str, table: np.ndarray, model: dict[int, dict]) -> float:
    """Sum of the log-probabilities of all characters of ``text``."""
    total, codes = 0.0, grams(symbols(text, table))
    for order in range(ORDER, 0, -1):
        at, hit = _found(model[order]["p"][0], codes)
        total += float(model[order]["p"][1][at[hit]].sum(dtype=np.float64))
        codes = codes[~hit]
        if not len(codes):
            return total
        at, hit = _found(model[order]["left"][0], codes >> SYMBOL_BITS)
        total += float(model[order]["left"][1][at[hit]].sum(dtype=np.float64))
        codes = codes & (SYMBOLS ** (order - 1) - 1)
    return total - len(codes) * float(np.log(SYMBOLS))


def perplexities(docs: DataFrame, shared: Broadcast, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Perplexity of every text by the broadcast result of ``train``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, known = shared.value
        tables = _tables(alphabet)
        for part in pieces(batches):
            scores = [float(np.exp(-log_likelihood(text, tables[lang], known[lang]) / len(text)))
                      if text and lang in known else None
                      for lang, text in zip(part.column(1).to_pylist(), texts(part.column(2)))]
            yield pa.record_batch([part.column(0), part.column(1), pa.array(scores, pa.float64())],
                                  ["doc_id", "lang", "perplexity"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                         F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, lang string, perplexity double")


def quality_scores(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", trusted_docs: int = TRUSTED_DOCS, quantile: float = QUANTILE) -> DataFrame:
    """Judge every document by the texts whose ids are in the one-column table ``trusted_ids``.

    Returns a row per input row: ``doc_id``, ``lang``, ``perplexity`` (by
    character), ``threshold`` and ``kept``.  The threshold is the ``quantile``
    of the perplexities of all trusted documents of the language that did not
    train its model.  About ``trusted_docs`` documents of each language train,
    chosen by a hash of their ids: one at least, and never all if there are
    several.  Empty texts, and texts of a language without trusted documents,
    have no perplexity and are kept, and so are all texts of a language with a
    single trusted document; a null language is one of its own.
    """
    ids = trusted_ids.toDF("doc_id").where("doc_id is not null").distinct()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                       F.col(text_col).alias("text"))
    known = staged(rows.where("text != ''").select("doc_id", "lang").join(ids, "doc_id", "left_semi").distinct()
                   .withColumn("place", F.xxhash64("doc_id", F.lit(SEED))), "quality-trusted")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"),
                                      F.max("place").alias("last"))
    share = F.least(F.lit(0.5), trusted_docs / F.col("n"))
    drawn = (F.pmod("place", F.lit(1_000_000)) < share * 1_000_000) & (F.col("place") != F.col("last"))
    split = known.join(F.broadcast(sizes), "lang").select(
        "doc_id", "lang", (drawn | (F.col("place") == F.col("first"))).alias("trains"))
    chosen = F.broadcast(split.where("trains"))  # about trusted_docs rows for each language
    sample = staged(rows.where("text != ''").join(chosen, ["doc_id", "lang"], "left_semi")
                    .select("lang", "text"), "quality-sample")
    model = docs.sparkSession.sparkContext.broadcast(train(sample))  # a bounded sample for each language
    scored = staged(perplexities(docs, model, id_col, text_col, lang_col), "quality-scores")
    model.unpersist()  # the scores are stored, so executors need the room for what comes next
    thresholds = (scored.join(split.where("not trains"), ["doc_id", "lang"], "left_semi").groupBy("lang")
                  .agg(F.percentile_approx("perplexity", quantile, 100_000).alias("threshold")))
    return (scored.join(thresholds, "lang", "left")
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
            .select("doc_id", "lang", "perplexity", "threshold", "kept"))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that ``quality_scores`` rejects, all columns kept."""
    kept = quality_scores(docs, trusted_ids, **options).where("kept").select("doc_id")
    return keep_rows(docs, kept, options.get("id_col", "doc_id"))


def trusted(labels: DataFrame) -> DataFrame:
    """Ids of the documents that are labelled as good and not as toxic."""
    return labels.where((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)).select("doc_id")
