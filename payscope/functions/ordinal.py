"""Positions of rows in a global order, computed without a single-partition step.

Spark's ``row_number()`` over an unpartitioned window pulls every row into one
task.  Here rows are range-partitioned and sorted in parallel, the sorted data
is checkpointed so that every later pass sees the same partitions, and each
partition's offset comes from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_in_order(df: DataFrame, order: list[Column], name: str = "position",
                  start: int = 1) -> DataFrame:
    """Add ``name``: start, start+1, ... following ``order`` over all rows.

    ``order`` must be a total order (end it with a unique key), so that the
    positions do not depend on partitioning.
    """
    spark = df.sparkSession
    from payscope.session import shared_root

    shared_root(spark)  # make sure a reliable checkpoint folder is configured
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    with_id = sorted_df.withColumn("_rid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_rid"), _PART_BITS)
    per_part = (with_id.groupBy(part.alias("_part"))
                .agg(F.count(F.lit(1)).alias("_rows"), F.min("_rid").alias("_first")))
    # One row per partition, so this unpartitioned window and the broadcast are bounded
    # by the partition count, not by the data.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    joined = with_id.join(F.broadcast(offsets), part == F.col("_part"))
    return (joined
            .withColumn(name, F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(start))
            .drop("_rid", "_part", "_rows", "_first", "_offset"))


def dense_number(df: DataFrame, key: str, name: str, start: int = 1,
                 bucket_rows: int = 1 << 22) -> DataFrame:
    """Number rows start, start+1, ... in ascending order of a unique integer ``key``.

    ``key`` values are unique non-negative integers (such as a first line
    number), so a bucket of ``bucket_rows`` consecutive key values holds at most
    that many rows.  Each bucket is numbered by a window of its own, and a
    bucket's offset is the row count of all lower buckets, taken from a table
    with one row per bucket.  One plan, no checkpoint, and no partition larger
    than a bucket.
    """
    bucket = F.floor(F.col(key) / F.lit(bucket_rows)).cast("long")
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    within = Window.partitionBy("_bucket").orderBy(key)
    return (with_bucket.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.row_number().over(within) - 1 + F.lit(start))
            .drop("_bucket", "_offset"))
