"""A live payment store by month, and the move of its old months to an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope import schema as S
from payscope.functions.arith import month_start, ntz
from payscope.operators.reports import payments
from payscope.sources.ledger import Ledger
from payscope.sources.tables import Tables

LIVE, ARCHIVE = "live", "archive"
TXN_COLUMNS = S.SCHEMAS[S.CARD_TXNS].fieldNames()
ALERT_COLUMNS = S.SCHEMAS[S.FRAUD_ALERTS].fieldNames()


def _write_months(ledger: Ledger, store: str, table: str, rows: DataFrame) -> list[tuple[str, str]]:
    """Write ``rows`` (with their payment's ``month``) and return a (table, folder) pair for each month."""
    name, key = f"{store}/{table}", "transaction_id"
    folder = ledger.new_folder(name)
    rows.repartitionByRange("month", key).sortWithinPartitions("month", key).write.partitionBy("month").parquet(f"{ledger.root}/{folder}")
    months = ledger.spark.read.schema(rows.schema).parquet(f"{ledger.root}/{folder}").select("month").distinct().collect()
    return [(name, f"{folder}/month={m.month or '__HIVE_DEFAULT_PARTITION__'}") for m in months]


def _month_of(folder: str) -> dt.date | None:
    text = folder.rsplit("month=", 1)[1]
    return None if text.startswith("__") else dt.date.fromisoformat(text)


def read_store(ledger: Ledger, store: str, table: str) -> DataFrame:
    """The committed rows of a table in the live store or in the archive, with the month that they are stored in."""
    return ledger.read(f"{store}/{table}", T.StructType([*S.SCHEMAS[table], T.StructField("month", T.DateType())]))


def open_live_store(db: Tables, root: str) -> Ledger:
    """Store distinct payments by month, and each alert in the month of its payment (or in none, without a payment)."""
    ledger = Ledger(db.spark, root)
    month = month_start("txn_timestamp").alias("month")
    months = payments(db, "txn_timestamp").select("transaction_id", month)
    paid = _write_months(ledger, LIVE, S.CARD_TXNS, payments(db, *TXN_COLUMNS[1:]).select(*TXN_COLUMNS, month))
    alerts = _write_months(ledger, LIVE, S.FRAUD_ALERTS, db.fraud_alerts.join(months, "transaction_id", "left").select(*ALERT_COLUMNS, "month"))
    ledger.commit(paid + alerts)
    return ledger


def archive_old_months(ledger: Ledger, keep_from: dt.datetime) -> int:
    """Move payments dated before ``keep_from``, with all their alerts, to the archive; returns how many moved.

    Payments with an alert that is still OPEN stay in the live store.  Only old
    months are read and rewritten.  The archive and what remains of the old
    months are written first; then one commit switches both, so at any time each
    payment is in exactly one store.  If nothing can move, nothing is written.
    """
    old = lambda table: [f for f in ledger.folders(f"{LIVE}/{table}") if (m := _month_of(f)) and dt.datetime.combine(m, dt.time()) < keep_from]
    folders = {table: old(table) for table in (S.CARD_TXNS, S.FRAUD_ALERTS)}
    part = {table: ledger.read(f"{LIVE}/{table}", S.SCHEMAS[table], found) for table, found in folders.items()}
    still_open = part[S.FRAUD_ALERTS].where(F.col("alert_status") == "OPEN").select("transaction_id").distinct()
    paid = (part[S.CARD_TXNS].join(still_open.withColumn("open", F.lit(True)), "transaction_id", "left")
            .select(*TXN_COLUMNS, month_start("txn_timestamp").alias("month"),
                    (F.col("open").isNull() & (F.col("txn_timestamp") < ntz(keep_from))).alias("moves")))
    moving = paid.where("moves").count()
    if not moving:
        return 0
    alerts = part[S.FRAUD_ALERTS].join(paid.select("transaction_id", "month", "moves"), "transaction_id").select(*ALERT_COLUMNS, "month", "moves")
    added = []
    for store, moves in ((ARCHIVE, F.col("moves")), (LIVE, ~F.col("moves"))):
        for table, rows in ((S.CARD_TXNS, paid), (S.FRAUD_ALERTS, alerts)):
            added += _write_months(ledger, store, table, rows.where(moves).drop("moves"))
    ledger.commit(added, folders[S.CARD_TXNS] + folders[S.FRAUD_ALERTS])
    return moving


def store_overview(ledger: Ledger) -> DataFrame:
    """Payments, their total and their alerts by month and store.  Alerts without a payment are not counted."""
    counted = None
    for store in (LIVE, ARCHIVE):
        paid = read_store(ledger, store, S.CARD_TXNS).select("month", F.lit(1).alias("payments"), "amount", F.lit(0).alias("alerts"))
        alerted = read_store(ledger, store, S.FRAUD_ALERTS).where("month IS NOT NULL").select(
            "month", F.lit(0).alias("payments"), F.lit(0).cast("decimal(12,2)").alias("amount"), F.lit(1).alias("alerts"))
        rows = paid.unionAll(alerted).withColumn("store", F.lit(store))
        counted = rows if counted is None else counted.unionAll(rows)
    return counted.groupBy("month", "store").agg(F.sum("payments").alias("payments"), F.sum("amount").alias("total_amount"),
                                                 F.sum("alerts").alias("alerts"))


# The same figures after payments before 2024 have moved.
ARCHIVE_OLD_MONTHS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, txn_timestamp, amount FROM card_txns),
a AS (SELECT transaction_id, count(*) AS n, count_if(alert_status = 'OPEN') AS open FROM fraud_alerts GROUP BY 1)
SELECT CAST(date_trunc('month', txn_timestamp) AS DATE) AS month,
       CASE WHEN txn_timestamp < TIMESTAMP '2024-01-01' AND coalesce(open, 0) = 0 THEN 'archive' ELSE 'live' END AS store,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, CAST(sum(coalesce(n, 0)) AS BIGINT) AS alerts
FROM p LEFT JOIN a USING (transaction_id) GROUP BY 1, 2
"""
