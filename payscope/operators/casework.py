"""Questions of an investigation that reach over many cards: where data was stolen, and who a customer is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.arith import ratio_pct, sql_pct
from payscope.sources.tables import Tables


def common_compromise_points(db: Tables, days: int = 90) -> DataFrame:
    """Merchants where cards paid in the ``days`` before their first fraud.

    A card is exposed at a merchant if it paid there at least once in that time;
    the fraud itself is not part of it.  Merchants without an exposed card are
    left out.  Every figure asks only whether something happened, so replayed
    payments need no removal.  Payments shrink to a row per merchant and card
    before any count, and no two cards are ever compared.
    """
    paid = db.card_txns.select("merchant_id", "card_id", "txn_timestamp", "is_fraud")
    first_fraud = paid.where("is_fraud").groupBy("card_id").agg(F.min("txn_timestamp").alias("defrauded_at"))
    since = F.col("defrauded_at") - F.make_dt_interval(F.lit(days))
    exposed = (F.col("txn_timestamp") >= since) & (F.col("txn_timestamp") < F.col("defrauded_at"))
    per_card = (paid.join(first_fraud, "card_id", "left")
                .groupBy("merchant_id", "card_id").agg(F.max(F.coalesce(exposed, F.lit(False))).alias("exposed")))
    points = (per_card.groupBy("merchant_id").agg(F.count_if("exposed").alias("exposed_cards"), F.count(F.lit(1)).alias("all_cards"))
              .where("exposed_cards > 0"))
    return points.join(db.merchants.select("merchant_id", "merchant_name"), "merchant_id", "left").select(
        "merchant_id", "merchant_name", "exposed_cards", "all_cards", ratio_pct("exposed_cards", "all_cards").alias("exposed_pct"))


COMMON_COMPROMISE_POINTS_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, card_id, merchant_id, txn_timestamp, is_fraud FROM card_txns),
f AS (SELECT card_id, min(txn_timestamp) AS hit FROM p WHERE is_fraud GROUP BY 1),
e AS (SELECT merchant_id, count(DISTINCT card_id) AS n FROM p JOIN f USING (card_id)
      WHERE txn_timestamp >= hit - INTERVAL 90 DAY AND txn_timestamp < hit GROUP BY 1),
a AS (SELECT merchant_id, count(DISTINCT card_id) AS n FROM p GROUP BY 1)
SELECT merchant_id, merchant_name, e.n AS exposed_cards, a.n AS all_cards,
       CAST({sql_pct("e.n", "a.n")} AS DECIMAL(5,2)) AS exposed_pct
FROM e JOIN a USING (merchant_id) LEFT JOIN merchants USING (merchant_id)
"""


def customer_profile(db: Tables) -> DataFrame:
    """One line per cardholder over all their cards: payments, totals, fraud, open alerts, active period.

    Payments and their open alerts meet in one aggregate by transaction id, which
    removes replays and attaches alerts without a join, so a second alert on a
    payment counts as an alert and never repeats the payment.  Everything after
    it works on one row per card.
    """
    none = lambda kind: F.lit(None).cast(kind)
    paid = db.card_txns.select("transaction_id", "card_id", "txn_timestamp", "amount", "is_fraud", F.lit(0).alias("open"))
    alerts = db.fraud_alerts.where(F.col("alert_status") == "OPEN").select(
        "transaction_id", none("long").alias("card_id"), none("timestamp_ntz").alias("txn_timestamp"),
        none("decimal(12,2)").alias("amount"), none("boolean").alias("is_fraud"), F.lit(1).alias("open"))
    # Copies of a payment are equal, so any of them gives its values; alerts have none.
    payment = paid.unionAll(alerts).groupBy("transaction_id").agg(
        *(F.max(c).alias(c) for c in ("card_id", "txn_timestamp", "amount", "is_fraud")), F.sum("open").alias("open"))
    per_card = payment.where("card_id IS NOT NULL").groupBy("card_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("purchase_total"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("refund_total"), F.count_if("is_fraud").alias("fraud_payments"),
        F.sum("open").alias("open_alerts"), F.min("txn_timestamp").alias("first_payment"), F.max("txn_timestamp").alias("last_payment"))
    counts, totals = ("payments", "fraud_payments", "open_alerts"), ("purchase_total", "refund_total")
    per_customer = (db.cards.select("card_id", "customer_id").join(per_card, "card_id", "left").groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("cards"), *(F.sum(c).alias(c) for c in counts + totals),
                         F.min("first_payment").alias("first_payment"), F.max("last_payment").alias("last_payment")))
    known = lambda column, kind: F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)
    return db.cardholders.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id", known("cards", "long"), known("payments", "long"), *(known(c, "decimal(22,2)") for c in totals),
        known("fraud_payments", "long"), known("open_alerts", "long"), "first_payment", "last_payment")


CUSTOMER_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, card_id, txn_timestamp, amount, is_fraud FROM card_txns),
o AS (SELECT transaction_id, count(*) AS n FROM fraud_alerts WHERE alert_status = 'OPEN' GROUP BY 1),
t AS (SELECT c.customer_id, count(*) AS payments, sum(amount) FILTER (amount > 0) AS bought, sum(amount) FILTER (amount < 0) AS returned,
             count_if(is_fraud) AS fraud, sum(coalesce(o.n, 0)) AS open, min(txn_timestamp) AS a, max(txn_timestamp) AS b
      FROM p JOIN cards c USING (card_id) LEFT JOIN o USING (transaction_id) GROUP BY 1),
n AS (SELECT customer_id, count(*) AS cards FROM cards GROUP BY 1)
SELECT h.customer_id, CAST(coalesce(n.cards, 0) AS BIGINT) AS cards, CAST(coalesce(payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(bought, 0) AS DECIMAL(22,2)) AS purchase_total, CAST(coalesce(returned, 0) AS DECIMAL(22,2)) AS refund_total,
       CAST(coalesce(fraud, 0) AS BIGINT) AS fraud_payments, CAST(coalesce(open, 0) AS BIGINT) AS open_alerts,
       a AS first_payment, b AS last_payment
FROM cardholders h LEFT JOIN n USING (customer_id) LEFT JOIN t USING (customer_id)
"""
