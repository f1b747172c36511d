"""Staging, whole-row filters and Arrow helpers that the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.session import new_output_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs a re-read and not the whole lineage, and values such as
    generated row numbers cannot change between two uses.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, kept_ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id occurs in the one-column table ``kept_ids``.

    A null id matches a null id.  Rows that share an id stay or go together.
    """
    ids = kept_ids.toDF("_kept_id")
    return docs.join(ids, F.col("_kept_id").eqNullSafe(docs[id_col]), "left_semi")


def placed(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs``, staged with a column ``_place`` that differs for every row and sorts by id, null last."""
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                     F.monotonically_increasing_id().alias("row"))
    return staged(docs.withColumn("_place", place), "placed-documents")


def keep_places(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of the result of ``placed`` whose place occurs in the one-column table ``kept``, without their places."""
    rows = kept.toDF("_kept").select(F.col("_kept.row").alias("_kept_row"))
    return docs.join(rows, F.col("_place.row") == F.col("_kept_row"), "left_semi").drop("_place")


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Short slices of each batch, so that few whole texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """Texts as strings, null as empty."""
    return [x or "" for x in column.to_pylist()]
