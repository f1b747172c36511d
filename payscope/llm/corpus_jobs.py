"""The operators applied to the corpus tables of a folder.

Each job reads whole tables (``<folder>/documents.parquet`` and so on) and
returns one row per document, vector or conversation.  Tokenizer files come
from the folder named by ``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import (bpe, byte_bpe, chat, chat_repair, embedding_dedup, exact_dedup, lattice_lm, mixing, pii, quality,
                          simhash, spelling, token_store)
from payscope.session import new_output_dir

HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal apart from white space, and which of them stays."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under its language's model of trusted text, and the verdict."""
    return quality.quality_scores(table(spark, folder, "documents"), quality.trusted(table(spark, folder, "labels")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.personal_data(table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    base = F.filter("spans", lambda s: s.kind.isin(*pii.BASE_KINDS))
    return found.select("doc_id", *(of(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
                        F.sha2(pii.listed(base), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def token_shards(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as compressed token shards and read every document's ids back."""
    path = new_output_dir(spark, "token-shards")
    token_store.write_token_shards(table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), path)
    return token_store.read_token_shards(spark, path)


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    return bpe.token_digests(table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_copies(table(spark, folder, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.embedding_groups(table(spark, folder, "embeddings"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups within four bits."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Log-probabilities of all documents; one fold in seven is held out of the training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    return lattice_lm.score_texts(table(spark, folder, "documents"), vocabulary or tokenizer_file("piece_bpe_32k.model"),
                                  trains=fold != HELD_OUT_FOLD)


def formatted_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format the conversations of ``turns`` for training and digest what can be read back."""
    return chat.conversation_digests(chat.format_conversations(turns, tokenizer or tokenizer_file("byte_bpe_50k.json")))


def byte_encoded_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes that they decode to."""
    return byte_bpe.byte_token_digests(table(spark, folder, "documents"), ranks or tokenizer_file("byte_bpe_50k.tiktoken"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` with at least five characters and three places, grouped with their spelling variants."""
    return spelling.spelling_variants(spelling.common_words(docs))


def repaired_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """What is wrong in each conversation of ``turns``, its cheapest repair and a digest of the result."""
    return chat_repair.repair_report(turns, expected)
