"""Investigation lookups: card and merchant history, recent fraud, state report, profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.arith import ntz
from payscope.operators.reports import monthly_state_totals, payments
from payscope.operators.topk import top_distinct
from payscope.sources.tables import Tables

ACTIVITY_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, card_id, merchant_id, txn_timestamp FROM card_txns),
c AS (SELECT card_id FROM p GROUP BY card_id ORDER BY count(*) DESC, card_id LIMIT 1),
m AS (SELECT merchant_id FROM p GROUP BY merchant_id ORDER BY count(*) DESC, merchant_id LIMIT 1),
t AS (SELECT min(txn_timestamp) AS min_ts, max(txn_timestamp) AS max_ts FROM p)
SELECT c.card_id, m.merchant_id, t.min_ts, t.max_ts,
       greatest(t.min_ts, t.max_ts - INTERVAL 90 DAY) AS recent_start
FROM c, m, t
"""

def newest_first() -> list:
    """Newest payment first, ties by ascending transaction_id."""
    return [F.col("txn_timestamp").desc(), F.col("transaction_id").asc()]


def card_history(db: Tables, card_id: int, n: int = 100) -> DataFrame:
    """A card's newest distinct payments whose merchant exists, with merchant name and state.

    The card filter reaches the Parquet scan; only that card's rows are joined
    and ranked.
    """
    txns = (db.card_txns.where(F.col("card_id") == F.lit(card_id))
            .select("transaction_id", "merchant_id", "txn_timestamp", "amount", "is_fraud"))
    merchants = db.merchants.select("merchant_id", "merchant_name", "merchant_state")
    joined = txns.join(merchants, "merchant_id")
    return top_distinct(joined, newest_first(), n).select(
        "transaction_id", "txn_timestamp", "amount", "is_fraud", "merchant_name", "merchant_state")


CARD_HISTORY_SQL = f"""
WITH prof AS ({ACTIVITY_PROFILE_SQL}),
p AS (SELECT DISTINCT transaction_id, card_id, merchant_id, txn_timestamp, amount, is_fraud FROM card_txns)
SELECT p.transaction_id, p.txn_timestamp, p.amount, p.is_fraud, m.merchant_name, m.merchant_state
FROM p JOIN merchants m USING (merchant_id)
WHERE p.card_id = (SELECT card_id FROM prof)
ORDER BY p.txn_timestamp DESC, p.transaction_id LIMIT 100
"""


def merchant_history(db: Tables, merchant_id: int, n: int = 100) -> DataFrame:
    """A merchant's newest distinct payments.

    Even for the busiest merchant, each partition passes on only its own first
    n distinct payments before the final ranking.
    """
    txns = (db.card_txns.where(F.col("merchant_id") == F.lit(merchant_id))
            .select("transaction_id", "txn_timestamp", "amount", "is_fraud", "card_id"))
    return top_distinct(txns, newest_first(), n)


MERCHANT_HISTORY_SQL = f"""
WITH prof AS ({ACTIVITY_PROFILE_SQL})
SELECT DISTINCT transaction_id, txn_timestamp, amount, is_fraud, card_id FROM card_txns
WHERE merchant_id = (SELECT merchant_id FROM prof)
ORDER BY txn_timestamp DESC, transaction_id LIMIT 100
"""


def since_filter(txns: DataFrame, since: dt.datetime) -> F.Column:
    """``txn_timestamp >= since``, plus a month predicate when payments are stored by month.

    A time filter cannot prune a derived month partition column, so on the
    by-month store the month predicate is added to read only later months.
    """
    cond = F.col("txn_timestamp") >= ntz(since)
    if "month" in txns.columns:
        cond = cond & (F.col("month") >= F.lit(dt.date(since.year, since.month, 1)))
    return cond


def recent_fraud(db: Tables, since: dt.datetime, n: int = 100) -> DataFrame:
    """Newest distinct fraud payments at or after ``since`` with card owner and merchant."""
    txns = (db.card_txns.where(F.col("is_fraud") & since_filter(db.card_txns, since))
            .select("transaction_id", "card_id", "merchant_id", "txn_timestamp", "amount"))
    merchants = db.merchants.select("merchant_id", "merchant_name", "merchant_state")
    cards = db.cards.select("card_id", "customer_id")
    joined = txns.join(cards, "card_id").join(merchants, "merchant_id")
    return top_distinct(joined, newest_first(), n).select(
        "transaction_id", "txn_timestamp", "amount", "customer_id", "merchant_name", "merchant_state")


RECENT_FRAUD_SQL = f"""
WITH prof AS ({ACTIVITY_PROFILE_SQL}),
p AS (SELECT DISTINCT transaction_id, card_id, merchant_id, txn_timestamp, amount, is_fraud FROM card_txns)
SELECT p.transaction_id, p.txn_timestamp, p.amount, c.customer_id, m.merchant_name, m.merchant_state
FROM p JOIN cards c USING (card_id) JOIN merchants m ON m.merchant_id = p.merchant_id
WHERE p.is_fraud AND p.txn_timestamp >= (SELECT recent_start FROM prof)
ORDER BY p.txn_timestamp DESC, p.transaction_id LIMIT 100
"""


def monthly_state_report(db: Tables, since: dt.datetime) -> DataFrame:
    """Monthly counts, amounts and fraud per merchant state over payments since ``since``.

    The first month may be partial.  The time filter is pushed to the scan.
    """
    return monthly_state_totals(db, where=since_filter(db.card_txns, since))


MONTHLY_STATE_REPORT_SQL = f"""
WITH prof AS ({ACTIVITY_PROFILE_SQL}),
p AS (SELECT DISTINCT transaction_id, merchant_id, txn_timestamp, amount, is_fraud FROM card_txns
           WHERE txn_timestamp >= (SELECT recent_start FROM prof))
SELECT CAST(date_trunc('month', p.txn_timestamp) AS DATE) AS month, m.merchant_state,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(p.amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(count_if(p.is_fraud) AS BIGINT) AS fraud_count
FROM p JOIN merchants m USING (merchant_id) GROUP BY 1, 2
"""


def activity_profile(db: Tables, recent_days: int = 90) -> DataFrame:
    """One row: busiest card and merchant (lowest id on ties), time range, recent start.

    Copies of a payment cannot change the time range, so it comes straight from
    the stored rows.  Card and merchant counts are grouping sets over one
    de-duplicated input; partial aggregation absorbs hot cards and merchants.
    """
    counts = (payments(db, "card_id", "merchant_id")
              .groupingSets([["card_id"], ["merchant_id"]], "card_id", "merchant_id")
              .agg(F.grouping("merchant_id").alias("_of_card"), F.count(F.lit(1)).alias("_n")))
    of_card = F.col("_of_card") == 1
    score = lambda key: F.struct(F.col("_n"), -F.col(key))
    busiest = counts.agg(F.max_by("card_id", F.when(of_card, score("card_id"))).alias("card_id"),
                         F.max_by("merchant_id", F.when(~of_card, score("merchant_id"))).alias("merchant_id"))
    times = db.card_txns.agg(F.min("txn_timestamp").alias("min_ts"), F.max("txn_timestamp").alias("max_ts"))
    # Both sides are one row; stacking them needs no join.
    row = (busiest.unionByName(times, allowMissingColumns=True)
           .agg(*(F.max(c).alias(c) for c in ("card_id", "merchant_id", "min_ts", "max_ts"))))
    return row.select("card_id", "merchant_id", "min_ts", "max_ts",
                      F.greatest(F.col("min_ts"),
                                 F.col("max_ts") - F.make_dt_interval(F.lit(recent_days))).alias("recent_start"))


def profile_arguments(db: Tables) -> dict:
    """activity_profile as Python values: the arguments of the lookups above."""
    row = activity_profile(db).first()
    return row.asDict() if row else {}
