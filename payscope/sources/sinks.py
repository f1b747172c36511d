"""Writing stores: Parquet tables, month-partitioned and clustered layouts, JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (creating it if needed)."""
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_model_table(df: DataFrame, table: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Bulk sink for one model table: enforce its columns, then write.

    Fails when a column of the table is absent, keeps only the table's columns
    (cast to their types), and stores empty strings as NULL.  Returns the
    written table read back.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from payscope import schema as S

    target = S.SCHEMAS[table]
    absent = [f.name for f in target.fields if f.name not in df.columns]
    if absent:
        raise ValueError(f"{table} rows lack columns: {', '.join(absent)}")
    cols = []
    for f in target.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.nullif(c.cast("string"), F.lit(""))
        cols.append(c.cast(f.dataType).alias(f.name))
    return write_table(df.select(*cols), path, mode)
