"""Validated loads: write the rows that pass every check, parents before children."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import schema as S
from payscope.operators.quality import validate_rows
from payscope.sources import sinks
from payscope.sources.tables import Tables


def parents_of(table: str) -> list[str]:
    return [parent for _, child, _, parent, _ in S.RELATIONS if child == table]


def load_validated(spark: SparkSession, frames: dict, out_dir: str,
                   extra_rejected: DataFrame | None = None) -> DataFrame:
    """Validate and write each table of ``frames`` in load order.

    Every table is written to ``<out_dir>/<table>.parquet`` (a folder that
    ``load_tables`` reads back) only after its parents, and
    its reference checks read the parents *as written*, so a row whose parent
    was rejected is rejected too.  Rejected rows go to ``<out_dir>/rejected``
    as (table_name, row_key, reasons).  ``extra_rejected`` holds rows already
    turned away earlier in a pipeline, in the same shape.  A value of
    ``frames`` may also be a function of the tables written so far, for tables
    derived from their parents (alerts opened for written fraud payments).
    Returns one row per table: table_name, written, rejected (identical
    repeated rows count once).
    """
    written: dict[str, DataFrame] = {}
    rejected_path = f"{out_dir}/rejected"
    if extra_rejected is not None:
        extra_rejected.write.mode("append").parquet(rejected_path)
    counts = []
    for table in S.LOAD_ORDER:
        if table not in frames:
            continue
        parents = {p: written[p] for p in parents_of(table) if p in written}
        source = frames[table]
        if callable(source):
            source = source(dict(written))
        # Stored once in the shared folder for the kept rows, the rejected rows and the tally.
        checked = sinks.write_table(validate_rows(table, source, parents), f"{out_dir}/_checked/{table}")
        ok = F.size("reasons") == 0
        checked.where(ok).drop("reasons").write.parquet(f"{out_dir}/{table}.parquet")
        (checked.where(~ok)
         .select(F.lit(table).alias("table_name"), F.col(S.PRIMARY_KEYS[table]).cast("string").alias("row_key"),
                 "reasons")
         .write.mode("append").parquet(rejected_path))
        written[table] = spark.read.parquet(f"{out_dir}/{table}.parquet")
        tally = checked.agg(F.count_if(ok).alias("written"), F.count_if(~ok).alias("rejected")).first()
        counts.append((table, int(tally["written"]), int(tally["rejected"])))
    register_tables(spark, out_dir, list(written))
    return spark.createDataFrame(counts, "table_name string, written long, rejected long")


def catalog_name(out_dir: str) -> str:
    """The database under which the session's catalog knows the tables loaded into ``out_dir``."""
    folder = out_dir.rstrip("/")
    name = re.sub(r"\W+", "_", folder.rsplit("/", 1)[-1]).lower()
    return f"load_{name}_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"  # other folders may have the same name


def register_tables(spark: SparkSession, out_dir: str, tables: list[str]) -> None:
    """Make loaded tables known to the catalog, with statistics of their sizes and keys.

    Queries on these tables are planned with them; with ``spark.sql.cbo.enabled``
    Spark also estimates row counts and orders joins by them.
    """
    database = catalog_name(out_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out_dir}/_catalog'")
    for table in tables:
        keys = {S.PRIMARY_KEYS[table], *(fk for _, child, fk, _, _ in S.RELATIONS if child == table)}
        spark.sql(f"CREATE TABLE {database}.{table} USING parquet LOCATION '{out_dir}/{table}.parquet'")
        spark.sql(f"ANALYZE TABLE {database}.{table} COMPUTE STATISTICS FOR COLUMNS {', '.join(sorted(keys))}")


def load_typed_tables(db: Tables, out_dir: str) -> DataFrame:
    """Validate already-typed tables and write the rows that pass, parents before children."""
    frames = {t: db.table(t) for t in S.LOAD_ORDER}
    return load_validated(db.spark, frames, out_dir)
