"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix as often as any other: the
source's target over its size.  Documents are lined up within their source, the
expected copies are summed along the line from one random offset, and a
document is emitted once for each whole number that the sum passes.  The line
runs by size, so each stretch of it takes its fair share of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.common import staged

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 20
_PART_BITS = 33  # monotonically_increasing_id keeps the partition's number above them


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the size of the whole corpus among sources by weight.

    ``sizes`` has a row per ``source`` with its ``source_size``.  Sources in the
    order of their names, null last, weigh as in ``WEIGHTS``, again and again.
    No target exceeds ``MOST_COPIES`` times the source's size; what is over is
    shared by weight among the others.  The windows hold a row per source.
    """
    cap, weight = F.col("cap"), F.col("weight")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    ranked = sizes.select(
        "source", "source_size", (F.col("source_size") * float(MOST_COPIES)).alias("cap"),
        F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)).cast("double").alias("weight"))
    shared = ranked.select(
        "*", F.sum(F.col("source_size").cast("double")).over(Window.partitionBy()).alias("total"),
        F.coalesce(F.sum(cap).over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("full"),
        F.sum(weight).over(full_first.rowsBetween(0, Window.unboundedFollowing)).alias("open"))
    # A source is full if its weight's share of what the fuller ones leave is over its cap.
    level = (F.col("total") - F.col("full")) / F.col("open")
    return (shared.withColumn("is_full", cap <= weight * level)
            .withColumn("level", F.max(F.when(~F.col("is_full"), level)).over(Window.partitionBy()))
            .select("source", "source_size", F.when(F.col("is_full"), cap).otherwise(weight * F.col("level")).alias("target")))


def mix_copies(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
               carried: list[str] | None = None, seed: int = SEED) -> DataFrame:
    """How often each document is in the mix.

    Returns a row per input row: ``row`` (a struct of the columns ``carried``,
    by default the id), ``source``, ``size``, ``source_size``, ``target``,
    ``copies``.  Null texts have no words, and a null source is a source.  A
    corpus without words has targets of zero and an empty mix.  The same input
    and seed give the same mix; rows equal in source, size and id may change
    places, which leaves the number of their copies as it is.
    """
    sized = docs.select(F.struct(*(F.col(c) for c in (carried or [id_col]))).alias("row"),
                        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    line = ["source", "size", "id"]
    lined = staged(sized.repartitionByRange(*line).sortWithinPartitions(*line)
                   .withColumn("place", F.monotonically_increasing_id()), "mix-line")
    part = F.shiftright("place", _PART_BITS)
    # A row per partition and source: where the source's documents of a partition begin.
    stretches = lined.groupBy(part.alias("part"), "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
    targets = source_targets(stretches.groupBy("source").agg(F.sum("words").alias("source_size")))
    shares = stretches.select("part", F.col("source").alias("of"), "before").join(
        targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("of", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    upto = F.floor(offset + (F.col("before") + F.col("place") + 1) * F.col("rate"))
    sofar = F.floor(offset + (F.col("before") + F.col("place")) * F.col("rate"))
    return (lined.join(shares.withColumn("rate", rate), (part == F.col("part")) & F.col("of").eqNullSafe(F.col("source")))
            .select("row", "source", "size", "source_size", "target", (upto - sofar).alias("copies")))


def mixed(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
          seed: int = SEED) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    plan = mix_copies(docs, source_col, text_col, id_col, docs.columns, seed).where("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
