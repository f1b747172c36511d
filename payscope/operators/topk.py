"""Top-n of distinct payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_distinct(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` distinct rows of ``df`` in ``order``.

    Copies of a row collapse in partial aggregation before the shuffle, however
    many there are, and each partition passes on its first ``n`` rows only.
    """
    return df.distinct().orderBy(*order).limit(n)
