"""The dashboard's panels: headline figures, latest summary rows and the alert queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.arith import ratio_pct
from payscope.operators.reports import (MONTHLY_FRAUD_SUMMARY_SQL, alert_payments,
                                        monthly_fraud_summary, payments)
from payscope.sources.tables import Tables


def dashboard_kpis(db: Tables) -> DataFrame:
    """One row: payments, fraud, fraud % (1 place), net volume and open alerts.

    Payments and alerts are stacked into one input for a single global
    aggregate, so the panel is one scan of each table and needs no join.
    Empty tables give a row of zeros.
    """
    pay = payments(db, "amount", "is_fraud").select(
        F.lit(True).alias("_payment"), "amount", "is_fraud", F.lit(None).cast("boolean").alias("_open"))
    alerts = db.fraud_alerts.select(
        F.lit(False).alias("_payment"), F.lit(None).cast(T.DecimalType(12, 2)).alias("amount"),
        F.lit(None).cast("boolean").alias("is_fraud"), (F.col("alert_status") == "OPEN").alias("_open"))
    g = pay.unionByName(alerts).agg(
        F.count_if("_payment").alias("txns"), F.count_if("is_fraud").alias("fraud"),
        F.sum("amount").alias("volume"), F.count_if("_open").alias("open_alerts"))
    return g.select(
        "txns", "fraud",
        F.coalesce(ratio_pct("fraud", "txns", places=1, precision=4),
                   F.lit(0).cast(T.DecimalType(4, 1))).alias("fraud_pct"),
        F.coalesce(F.col("volume"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("volume"),
        "open_alerts")


DASHBOARD_KPIS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, amount, is_fraud FROM card_txns),
k AS (SELECT count(*) AS n, count_if(is_fraud) AS f, sum(amount) AS v FROM p)
SELECT CAST(n AS BIGINT) AS txns, CAST(f AS BIGINT) AS fraud,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((2 * 1000 * f + n) // (2 * n))::DECIMAL(38,0) * 0.1 END AS DECIMAL(4,1))
         AS fraud_pct,
       CAST(coalesce(v, 0) AS DECIMAL(22,2)) AS volume,
       (SELECT CAST(count(*) AS BIGINT) FROM fraud_alerts WHERE alert_status = 'OPEN') AS open_alerts
FROM k
"""


def latest_monthly_summary(db: Tables, n: int = 15, summary: DataFrame | None = None) -> DataFrame:
    """The first n summary rows: newest month, then busiest state, then state (NULL last)."""
    v = summary if summary is not None else monthly_fraud_summary(db)
    return v.orderBy(F.col("month").desc(), F.col("txn_count").desc(),
                     F.col("merchant_state").asc_nulls_last()).limit(n)


LATEST_MONTHLY_SUMMARY_SQL = f"""
WITH v AS ({MONTHLY_FRAUD_SUMMARY_SQL})
SELECT * FROM v ORDER BY month DESC, txn_count DESC, merchant_state ASC NULLS LAST LIMIT 15
"""


def _alert_details(db: Tables, alerts: DataFrame) -> DataFrame:
    """Alerts joined to payment, merchant, card and cardholder; missing links drop out."""
    pay = alert_payments(db, alerts, "card_id", "merchant_id", "txn_timestamp", "amount")
    merchants = db.merchants.select("merchant_id", "merchant_name", "merchant_state")
    cards = db.cards.select("card_id", "customer_id")
    return (alerts.join(pay, "transaction_id").join(merchants, "merchant_id").join(cards, "card_id"))


def alert_queue(db: Tables, n: int = 100) -> DataFrame:
    """Alerts of any status with payment, merchant and customer: open first, newest next."""
    alerts = db.fraud_alerts.select("alert_id", "transaction_id", "alert_status", "created_at")
    holders = db.cardholders.select("customer_id")
    d = _alert_details(db, alerts).join(holders, "customer_id")
    return (d.orderBy((F.col("alert_status") == "OPEN").desc(), F.col("created_at").desc(), F.col("alert_id"))
            .limit(n)
            .select("alert_id", "alert_status", "txn_timestamp", "amount", "merchant_name",
                    "merchant_state", "customer_id"))


ALERT_QUEUE_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, card_id, merchant_id, txn_timestamp, amount FROM card_txns)
SELECT a.alert_id, a.alert_status, p.txn_timestamp, p.amount, m.merchant_name, m.merchant_state, c.customer_id
FROM fraud_alerts a JOIN p USING (transaction_id) JOIN merchants m ON m.merchant_id = p.merchant_id
     JOIN cards c ON c.card_id = p.card_id JOIN cardholders h ON h.customer_id = c.customer_id
ORDER BY (a.alert_status = 'OPEN') DESC, a.created_at DESC, a.alert_id
LIMIT 100
"""


def open_alert_queue(db: Tables, n: int = 100) -> DataFrame:
    """Newest open alerts with amount, merchant name and the card's owner."""
    alerts = (db.fraud_alerts.where(F.col("alert_status") == "OPEN")
              .select("alert_id", "transaction_id", "created_at"))
    d = _alert_details(db, alerts)
    return (d.orderBy(F.col("created_at").desc(), F.col("alert_id")).limit(n)
            .select("alert_id", "created_at", "transaction_id", "amount", "merchant_name", "customer_id"))


OPEN_ALERT_QUEUE_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, card_id, merchant_id, amount FROM card_txns)
SELECT a.alert_id, a.created_at, a.transaction_id, p.amount, m.merchant_name, c.customer_id
FROM fraud_alerts a JOIN p USING (transaction_id) JOIN merchants m ON m.merchant_id = p.merchant_id
     JOIN cards c ON c.card_id = p.card_id
WHERE a.alert_status = 'OPEN'
ORDER BY a.created_at DESC, a.alert_id
LIMIT 100
"""
