"""Load the typed payment tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope import schema as S


class Tables:
    """The payment tables, loaded lazily by name from one folder.

    ``tables.card_txns`` reads ``<folder>/card_txns.parquet`` the first time it
    is used.  Any table can also be supplied directly, which is how tests and
    appends pass DataFrames built in memory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, distinct_txns: bool = False,
                 **frames: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        # True when card_txns already holds one row per transaction_id (a stored snapshot),
        # so jobs can skip the de-duplication shuffle.
        self.distinct_txns = distinct_txns
        self._frames: dict[str, DataFrame] = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not supplied")
            reader = self.spark.read
            if name in S.SCHEMAS:
                # The model's own schema: no footer-reading job to infer it.
                reader = reader.schema(S.SCHEMAS[name])
            self._frames[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def replace(self, distinct_txns: bool | None = None, **frames: DataFrame) -> "Tables":
        """A copy of the bundle with some tables swapped."""
        merged = dict(self._frames)
        merged.update(frames)
        flag = self.distinct_txns if distinct_txns is None else distinct_txns
        if "card_txns" in frames and distinct_txns is None:
            flag = False
        return Tables(self.spark, self.folder, flag, **merged)

    def snapshot(self) -> "Tables":
        """Bind every table now: each DataFrame keeps the file listing it was created with,
        so every job run on the returned bundle reads the same version of the tables."""
        import os

        for name in ("merchant_categories", "merchants", "cardholders", "cards", "card_txns",
                     "fraud_alerts", "alert_reviews"):
            supplied = name in self._frames
            local = self.folder is not None and "://" not in self.folder
            if supplied or not local or os.path.exists(f"{self.folder}/{name}.parquet"):
                self.table(name)
        return self


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def distinct_payments(txns: DataFrame) -> DataFrame:
    """One row per transaction_id.

    Replayed payment rows are exact copies of the first, so distinct rows are
    distinct payments, and a hash aggregate removes the copies without sorting.  Callers filter and project *before* this step, so that the
    shuffle on transaction_id carries only the rows and columns they need.
    """
    return txns.distinct()
