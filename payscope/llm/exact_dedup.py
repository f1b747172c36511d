"""Exact de-duplication by deterministic block naming.

A text without its white space is cut into blocks of fixed size.  Equal blocks
get equal integer names, by sorting the distinct blocks; then adjacent names
are paired and the distinct pairs are named in the same way, until every
document is down to one name.  Two documents have the same last name, at the
same number of rounds, exactly if their texts are equal.

Only distinct blocks travel with their text, once, and copies collapse before
the shuffle.  Everything after that moves integers and fixed-size digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import keep_places, placed, staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_CHARS = 4096


def without_white_space(text: Column) -> Column:
    """``text`` with null as empty and every ASCII white-space character deleted."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _blocks(text: Column, size: int) -> Column:
    return F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def _named(distinct: DataFrame, order: list[str], job: str) -> DataFrame:
    """Give each row of ``distinct`` an integer ``name`` that follows its sorted place."""
    return staged(distinct.sortWithinPartitions(*order)
                  .withColumn("name", F.monotonically_increasing_id()).drop("block"), job)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns a row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (of the text without white space).  The row with
    the longest original text stays, then the one with the smallest id (null
    last).  Null texts count as empty, and empty texts form one group.  Of rows
    that repeat id and text, one stays.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("raw"),
                       without_white_space(F.col(text_col)).alias("text"))
    cut = rows.select("doc_id", F.coalesce(F.length("raw"), F.lit(0)).alias("n_chars"),
                      F.sha2("text", 256).alias("text_sha256"), _blocks(F.col("text"), block_chars).alias("blocks"))
    known = staged(cut.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", "text_sha256",
        F.transform("blocks", lambda b: F.unhex(F.sha2(b, 256))).alias("digests")), "exact-documents")

    blocks = rows.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block")).distinct()
    names = _named(blocks.withColumn("digest", F.unhex(F.sha2("block", 256))), ["block"], "exact-blocks")
    clash = names.groupBy("digest").count().where("count > 1")
    if not clash.isEmpty():
        raise RuntimeError("two different blocks share a SHA-256 digest; choose another block size")

    level = 0
    symbols = staged(
        known.select("row", F.size("digests").alias("width"), F.posexplode("digests").alias("pos", "digest"))
        .join(names, "digest").select("row", "width", "pos", "name"), "exact-names")
    done = [symbols.where("width = 1").select("row", F.lit(level).alias("level"), "name")]
    symbols = symbols.where("width > 1")
    while not symbols.isEmpty():
        level += 1
        side = F.col("pos") % 2
        pairs = staged(
            symbols.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
            .agg(F.ceil(F.max("width") / 2).cast("int").alias("width"),
                 F.max(F.when(side == 0, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right")), "exact-pairs")
        names = _named(pairs.select("left", "right").distinct(), ["left", "right"], "exact-pair-names")
        symbols = staged(pairs.join(names, ["left", "right"]).select("row", "width", "pos", "name"), "exact-names")
        done.append(symbols.where("width = 1").select("row", F.lit(level).alias("level"), "name"))
        symbols = symbols.where("width > 1")

    identity = reduce(DataFrame.unionAll, done)
    members = known.drop("digests").join(identity, "row")
    first = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = members.groupBy("level", "name").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, ["level", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all its columns kept."""
    docs = placed(docs, id_col)
    return keep_places(docs, exact_groups(docs, "_place", text_col).where("kept").select("doc_id"))
