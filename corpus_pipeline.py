"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables.  ``run`` writes each stage's result to the shared
folder, so a failed run can be looked into and a lost executor repeats little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.llm import bpe, exact_dedup, mixing, quality, simhash
from payscope.llm.common import staged
from payscope.llm.corpus_jobs import table, tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a model of the trusted ones finds surprising.

    Empty texts, and texts of a language without trusted documents, stay.
    """
    return quality.keep_good(docs, quality.trusted(table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of texts that are equal apart from white space: the longest, then the smallest id.

    Null and blank texts are copies of each other; so are repeated rows.
    """
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row, by id with null last, of each group of texts with similar fingerprints."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words.

    A null source is one of its own; a source without words is left out.
    """
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document; a null text has none."""
    return bpe.token_ids(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; the result has a row per document taken."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
