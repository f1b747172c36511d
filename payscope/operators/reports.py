"""The analytical reports: monthly fraud summary and the eight fraud reports.

Shared plan shape: payment rows are filtered and projected first, replays are
removed with one shuffle on transaction_id, and facts are then aggregated by
their foreign keys *before* dimensions are joined.  The joins therefore see one
row per key (or key and month) instead of one per payment, which keeps them
cheap even when a dimension is too large to broadcast, and partial aggregation
absorbs hot merchants and cards before any shuffle.

Each report has a DuckDB statement over the same tables (``*_SQL``) stating
what it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.arith import (cents, mean_money, month_start, ratio_pct,
                                      round_ratio, sql_mean_money, sql_pct, sql_round_ratio)
from payscope.functions.ordinal import rank_in_order
from payscope.sources.tables import Tables, distinct_payments

DEC22 = T.DecimalType(22, 2)


def payments(db: Tables, *columns: str, where=None) -> DataFrame:
    """Distinct payments restricted to ``where`` and projected to ``columns``.

    Filtering before de-duplication is exact because replays are identical
    copies; it keeps the shuffle on transaction_id as narrow as possible.
    """
    txns = db.card_txns
    if where is not None:
        txns = txns.where(where)
    cols = list(dict.fromkeys(["transaction_id", *columns]))
    if db.distinct_txns:
        return txns.select(*cols)
    return distinct_payments(txns.select(*cols))


def _summary_by_merchant_month(pay: DataFrame) -> DataFrame:
    return (pay.groupBy(month_start("txn_timestamp").alias("month"), "merchant_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("amount").alias("total"),
                 F.count_if("is_fraud").alias("fraud")))


def monthly_state_totals(db: Tables, where=None) -> DataFrame:
    """Per (month, merchant_state): payment count, net amount, fraud count."""
    pay = payments(db, "merchant_id", "txn_timestamp", "amount", "is_fraud", where=where)
    per_merchant = _summary_by_merchant_month(pay)
    merchants = db.merchants.select("merchant_id", "merchant_state")
    return (per_merchant.join(merchants, "merchant_id")
            .groupBy("month", "merchant_state")
            .agg(F.sum("n").cast("long").alias("txn_count"),
                 F.sum("total").cast(DEC22).alias("total_amount"),
                 F.sum("fraud").cast("long").alias("fraud_count")))


def monthly_fraud_summary(db: Tables) -> DataFrame:
    """Payments, net amount, fraud count and fraud % per month and merchant state.

    Only payments whose merchant exists are counted; a NULL state is a group of
    its own; fraud_pct is rounded half away from zero to 2 places.
    """
    totals = monthly_state_totals(db)
    return totals.select("month", "merchant_state", "txn_count", "total_amount", "fraud_count",
                         ratio_pct("fraud_count", "txn_count").alias("fraud_pct"))


MONTHLY_FRAUD_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, merchant_id, txn_timestamp, amount, is_fraud FROM card_txns),
g AS (
  SELECT CAST(date_trunc('month', p.txn_timestamp) AS DATE) AS month, m.merchant_state,
         count(*) AS n, sum(p.amount) AS total, count_if(p.is_fraud) AS f
  FROM p JOIN merchants m USING (merchant_id)
  GROUP BY 1, 2)
SELECT month, merchant_state, CAST(n AS BIGINT) AS txn_count, CAST(total AS DECIMAL(22,2)) AS total_amount,
       CAST(f AS BIGINT) AS fraud_count, CAST({sql_pct('f', 'n')} AS DECIMAL(5,2)) AS fraud_pct
FROM g
"""


def fraud_rate_trend(db: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Change of each state's rounded fraud % from its previous month with data.

    The summary has one row per month and state, so the window partitions are
    small; the NULL state forms its own series.
    """
    v = summary if summary is not None else monthly_fraud_summary(db)
    prev = F.lag("fraud_pct").over(Window.partitionBy("merchant_state").orderBy("month"))
    return v.select("month", "merchant_state", "txn_count", "fraud_pct",
                    (F.col("fraud_pct") - prev).cast(T.DecimalType(6, 2)).alias("fraud_pct_change"))


FRAUD_RATE_TREND_SQL = f"""
WITH v AS ({MONTHLY_FRAUD_SUMMARY_SQL})
SELECT month, merchant_state, txn_count, fraud_pct,
       CAST(fraud_pct - lag(fraud_pct) OVER (PARTITION BY merchant_state ORDER BY month) AS DECIMAL(6,2))
         AS fraud_pct_change
FROM v
"""


def top_fraud_merchants(db: Tables, k: int = 5) -> DataFrame:
    """Per month, the k merchants with the largest summed fraud amount.

    Ties go to the lower merchant_id; ranks have no gaps.  Only fraud rows
    enter the de-duplication shuffle, and the per-month ranking keeps at most
    k rows per month on each side of its shuffle.
    """
    fraud = payments(db, "merchant_id", "txn_timestamp", "amount", where=F.col("is_fraud"))
    per_merchant = (fraud.groupBy(month_start("txn_timestamp").alias("month"), "merchant_id")
                    .agg(F.count(F.lit(1)).alias("fraud_txn_count"),
                         F.sum("amount").cast(DEC22).alias("fraud_dollar_amount")))
    merchants = db.merchants.select("merchant_id", "merchant_name", "merchant_state")
    joined = per_merchant.join(merchants, "merchant_id")
    rank = F.row_number().over(Window.partitionBy("month")
                               .orderBy(F.col("fraud_dollar_amount").desc(), F.col("merchant_id")))
    return (joined.withColumn("fraud_rank", rank).where(F.col("fraud_rank") <= k)
            .select("month", "merchant_name", "merchant_state", "fraud_txn_count",
                    "fraud_dollar_amount", F.col("fraud_rank").cast("int")))


TOP_FRAUD_MERCHANTS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, merchant_id, txn_timestamp, amount FROM card_txns WHERE is_fraud),
g AS (
  SELECT CAST(date_trunc('month', p.txn_timestamp) AS DATE) AS month, m.merchant_id, m.merchant_name,
         m.merchant_state, count(*) AS c, sum(p.amount) AS s
  FROM p JOIN merchants m USING (merchant_id) GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY s DESC, merchant_id) AS rk FROM g)
SELECT month, merchant_name, merchant_state, CAST(c AS BIGINT) AS fraud_txn_count,
       CAST(s AS DECIMAL(22,2)) AS fraud_dollar_amount, CAST(rk AS INTEGER) AS fraud_rank
FROM r WHERE rk <= 5
"""


def spend_spikes(db: Tables, factor: int = 2) -> DataFrame:
    """Customer-months whose purchases exceed ``factor`` times the customer's mean month.

    Purchases are payments with a positive amount on a known card of a known
    cardholder.  The test ``spend * n > factor * total`` is exact decimal
    arithmetic, so no rounded mean decides a row.
    """
    buys = payments(db, "card_id", "txn_timestamp", "amount", where=F.col("amount") > 0)
    per_card = (buys.groupBy("card_id", month_start("txn_timestamp").alias("month"))
                .agg(F.sum("amount").alias("spend")))
    cards = db.cards.select("card_id", "customer_id")
    holders = db.cardholders.select("customer_id", "city", "state")
    per_customer = (per_card.join(cards, "card_id")
                    .groupBy("customer_id", "month")
                    .agg(F.sum("spend").cast(DEC22).alias("monthly_spend"))
                    .join(holders, "customer_id"))
    w = Window.partitionBy("customer_id")
    with_totals = (per_customer
                   .withColumn("_months", F.count(F.lit(1)).over(w))
                   .withColumn("_total", F.sum("monthly_spend").over(w)))
    spikes = with_totals.where(F.col("monthly_spend") * F.col("_months") > F.col("_total") * F.lit(factor))
    avg = round_ratio(cents("_total"), F.col("_months").cast("long") * 100, 6, 28)
    return spikes.select("customer_id", "city", "state", "month", "monthly_spend",
                         avg.alias("avg_monthly_spend"))


SPEND_SPIKES_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, card_id, txn_timestamp, amount FROM card_txns WHERE amount > 0),
cm AS (
  SELECT h.customer_id, h.city, h.state, CAST(date_trunc('month', p.txn_timestamp) AS DATE) AS month,
         sum(p.amount) AS spend
  FROM p JOIN cards c USING (card_id) JOIN cardholders h ON h.customer_id = c.customer_id
  GROUP BY 1, 2, 3, 4),
w AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
             sum(spend) OVER (PARTITION BY customer_id) AS total FROM cm)
SELECT customer_id, city, state, month, CAST(spend AS DECIMAL(22,2)) AS monthly_spend,
       CAST({sql_round_ratio('total * 100', 'n * 100', 6)} AS DECIMAL(28,6)) AS avg_monthly_spend
FROM w WHERE spend * n > 2 * total
"""


def refunds_by_category(db: Tables) -> DataFrame:
    """Refund and purchase counts and totals per category description with refunds.

    Facts are aggregated per merchant first, then rolled up through the merchant
    and category lookups; categories sharing a description form one group.
    """
    pay = payments(db, "merchant_id", "amount")
    neg, pos = F.col("amount") < 0, F.col("amount") > 0
    per_merchant = (pay.groupBy("merchant_id")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(neg).alias("ret"), F.count_if(pos).alias("buy"),
                         F.sum(F.when(neg, F.col("amount"))).alias("ret_amt"),
                         F.sum(F.when(pos, F.col("amount"))).alias("buy_amt")))
    merchants = db.merchants.select("merchant_id", "mcc")
    categories = db.merchant_categories.select("mcc", "category_description")
    grouped = (per_merchant.join(merchants, "merchant_id").join(categories, "mcc")
               .groupBy("category_description")
               .agg(F.sum("n").alias("n"), F.sum("ret").cast("long").alias("return_count"),
                    F.sum("buy").cast("long").alias("purchase_count"),
                    F.sum("ret_amt").cast(DEC22).alias("total_refund_amount"),
                    F.sum("buy_amt").cast(DEC22).alias("total_purchase_amount")))
    return (grouped.where(F.col("return_count") > 0)
            .select("category_description", "return_count", "purchase_count",
                    "total_refund_amount", "total_purchase_amount",
                    ratio_pct("return_count", "n").alias("return_rate_pct")))


REFUNDS_BY_CATEGORY_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, merchant_id, amount FROM card_txns),
g AS (
  SELECT k.category_description, count(*) AS n, count_if(p.amount < 0) AS r, count_if(p.amount > 0) AS b,
         sum(CASE WHEN p.amount < 0 THEN p.amount END) AS ra, sum(CASE WHEN p.amount > 0 THEN p.amount END) AS ba
  FROM p JOIN merchants m USING (merchant_id) JOIN merchant_categories k ON k.mcc = m.mcc
  GROUP BY 1)
SELECT category_description, CAST(r AS BIGINT) AS return_count, CAST(b AS BIGINT) AS purchase_count,
       CAST(ra AS DECIMAL(22,2)) AS total_refund_amount, CAST(ba AS DECIMAL(22,2)) AS total_purchase_amount,
       CAST({sql_pct('r', 'n')} AS DECIMAL(5,2)) AS return_rate_pct
FROM g WHERE r > 0
"""


def alert_payments(db: Tables, alerts: DataFrame, *columns: str) -> DataFrame:
    """Distinct payments that some alert in ``alerts`` points at.

    The semi-join on alert transaction ids runs before de-duplication, so only
    alerted payments (about one in a hundred) cross the shuffle.
    """
    keys = alerts.select("transaction_id").distinct()
    txns = db.card_txns.select("transaction_id", *columns).join(keys, "transaction_id", "left_semi")
    return txns if db.distinct_txns else distinct_payments(txns)


def alert_workflow_report(db: Tables, alerts: DataFrame | None = None) -> DataFrame:
    """Per alert status: counts, amounts, mean hours to review, alerts on errored payments."""
    alerts = alerts if alerts is not None else db.fraud_alerts
    a = alerts.select("transaction_id", "alert_status", "created_at", "reviewed_at")
    joined = a.join(alert_payments(db, a, "amount", "error_flag"), "transaction_id")
    reviewed = F.col("reviewed_at").isNotNull()
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("reviewed_at"))
    g = (joined.groupBy("alert_status")
         .agg(F.count(F.lit(1)).alias("alert_count"), F.sum("amount").alias("_sum"),
              F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
              F.sum(F.when(reviewed, micros)).alias("_micros"), F.count_if(reviewed).alias("_reviewed"),
              F.count_if("error_flag").alias("alerts_with_errors")))
    hours = round_ratio("_micros", F.col("_reviewed").cast("long") * 3_600_000_000, 2, 12)
    return g.select("alert_status", "alert_count",
                    mean_money("_sum", "alert_count").alias("avg_fraud_amount"),
                    "min_amount", "max_amount", hours.alias("avg_hours_to_review"),
                    "alerts_with_errors")


ALERT_WORKFLOW_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, amount, error_flag FROM card_txns),
j AS (SELECT a.*, p.amount, p.error_flag,
             CASE WHEN a.reviewed_at IS NOT NULL THEN date_diff('microsecond', a.created_at, a.reviewed_at) END AS us
      FROM fraud_alerts a JOIN p USING (transaction_id)),
g AS (SELECT alert_status, count(*) AS n, sum(amount) AS s, min(amount) AS mn, max(amount) AS mx,
             sum(us) AS us, count(us) AS nr, count_if(error_flag) AS e FROM j GROUP BY 1)
SELECT alert_status, CAST(n AS BIGINT) AS alert_count,
       CAST({sql_mean_money('s', 'n')} AS DECIMAL(14,2)) AS avg_fraud_amount,
       CAST(mn AS DECIMAL(12,2)) AS min_amount, CAST(mx AS DECIMAL(12,2)) AS max_amount,
       CASE WHEN nr > 0 THEN CAST({sql_round_ratio('us', 'nr * 3600000000', 2)} AS DECIMAL(12,2)) END
         AS avg_hours_to_review,
       CAST(e AS BIGINT) AS alerts_with_errors
FROM g
"""


def card_risk_profile(db: Tables) -> DataFrame:
    """Fraud rate and mean amounts per card type and entry method (plain two-key grouping)."""
    pay = payments(db, "card_id", "use_chip", "amount", "is_fraud")
    per_card = (pay.groupBy("card_id", "use_chip")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("f"),
                     F.sum("amount").alias("s"), F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fs")))
    cards = db.cards.select("card_id", "card_type")
    g = (per_card.join(cards, "card_id").groupBy("card_type", "use_chip")
         .agg(F.sum("n").cast("long").alias("total_txns"), F.sum("f").cast("long").alias("fraud_txns"),
              F.sum("s").alias("s"), F.sum("fs").alias("fs")))
    return g.select("card_type", "use_chip", "total_txns", "fraud_txns",
                    ratio_pct("fraud_txns", "total_txns").alias("fraud_rate_pct"),
                    mean_money("s", "total_txns").alias("avg_txn_amount"),
                    mean_money("fs", "fraud_txns").alias("avg_fraud_amount"))


CARD_RISK_PROFILE_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, card_id, use_chip, amount, is_fraud FROM card_txns),
g AS (SELECT c.card_type, p.use_chip, count(*) AS n, count_if(p.is_fraud) AS f, sum(p.amount) AS s,
             sum(CASE WHEN p.is_fraud THEN p.amount END) AS fs
      FROM p JOIN cards c USING (card_id) GROUP BY 1, 2)
SELECT card_type, use_chip, CAST(n AS BIGINT) AS total_txns, CAST(f AS BIGINT) AS fraud_txns,
       CAST({sql_pct('f', 'n')} AS DECIMAL(5,2)) AS fraud_rate_pct,
       CAST({sql_mean_money('s', 'n')} AS DECIMAL(14,2)) AS avg_txn_amount,
       CASE WHEN f > 0 THEN CAST({sql_mean_money('fs', 'f')} AS DECIMAL(14,2)) END AS avg_fraud_amount
FROM g
"""


def top_spend_to_income(db: Tables, fraction: int = 10) -> DataFrame:
    """The first 1/``fraction`` of customers by purchases divided by yearly income.

    NULL ratios (no purchases, or zero income) sort first, ties go to the
    lower customer_id, and ceil(n / fraction) of the n candidates are kept.
    Positions come from a parallel range sort, never from one task.
    """
    pay = payments(db, "card_id", "amount")
    per_card = (pay.groupBy("card_id")
                .agg(F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("spend")))
    per_customer = (per_card.join(db.cards.select("card_id", "customer_id"), "card_id")
                    .groupBy("customer_id").agg(F.sum("spend").cast(DEC22).alias("total_spend")))
    holders = (db.cardholders.where(F.col("yearly_income").isNotNull())
               .select("customer_id", "city", "state", "yearly_income"))
    cand = per_customer.join(holders, "customer_id")
    ratio = F.when(F.col("yearly_income") != 0, F.col("total_spend") / F.col("yearly_income"))
    order = [F.col("_ratio").desc_nulls_first(), F.col("customer_id").asc()]
    # The ranking is checkpointed, so counting it does not aggregate the facts again.
    ranked = rank_in_order(cand.withColumn("_ratio", ratio), order, name="_position")
    keep = -(-ranked.count() // fraction)
    return (ranked.where(F.col("_position") <= keep)
            .select("customer_id", "city", "state", "yearly_income", "total_spend",
                    round_ratio(cents("total_spend"), cents("yearly_income"), 4, 20).alias("spend_income_ratio"),
                    F.lit(1).cast("int").alias("decile")))


TOP_SPEND_TO_INCOME_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, card_id, amount FROM card_txns),
s AS (SELECT c.customer_id, sum(CASE WHEN p.amount > 0 THEN p.amount END) AS spend
      FROM p JOIN cards c USING (card_id) GROUP BY 1),
k AS (SELECT h.customer_id, h.city, h.state, h.yearly_income, s.spend,
             CASE WHEN h.yearly_income <> 0 THEN CAST(s.spend AS DOUBLE) / CAST(h.yearly_income AS DOUBLE) END AS r,
             {sql_round_ratio('s.spend * 100', 'h.yearly_income * 100', 4)} AS r4
      FROM s JOIN cardholders h USING (customer_id) WHERE h.yearly_income IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY r DESC NULLS FIRST, customer_id) AS pos, count(*) OVER () AS n FROM k)
SELECT customer_id, city, state, yearly_income, CAST(spend AS DECIMAL(22,2)) AS total_spend,
       CAST(r4 AS DECIMAL(20,4)) AS spend_income_ratio, 1 AS decile
FROM o WHERE pos <= (n + 9) // 10
"""


def cross_state_fraud(db: Tables, min_txns: int = 3) -> DataFrame:
    """Fraud rate per (home state, different merchant state) with >= min_txns payments.

    States compare as exact texts and both must be known.  Payments are first
    reduced to one row per (card, merchant), then joined to the three lookups.
    """
    pay = payments(db, "card_id", "merchant_id", "amount", "is_fraud")
    pairs = (pay.groupBy("card_id", "merchant_id")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("f"), F.sum("amount").alias("s")))
    merchants = db.merchants.select("merchant_id", "merchant_state").where(F.col("merchant_state").isNotNull())
    cards = db.cards.select("card_id", "customer_id")
    holders = (db.cardholders.where(F.col("state").isNotNull())
               .select("customer_id", F.col("state").alias("customer_home_state")))
    joined = (pairs.join(merchants, "merchant_id").join(cards, "card_id").join(holders, "customer_id")
              .where(F.col("customer_home_state") != F.col("merchant_state")))
    g = (joined.groupBy("customer_home_state", "merchant_state")
         .agg(F.sum("n").cast("long").alias("total_txns"), F.sum("f").cast("long").alias("fraud_txns"),
              F.sum("s").alias("s")))
    return (g.where(F.col("total_txns") >= min_txns)
            .select("customer_home_state", "merchant_state", "total_txns", "fraud_txns",
                    ratio_pct("fraud_txns", "total_txns").alias("fraud_rate_pct"),
                    mean_money("s", "total_txns").alias("avg_amount")))


CROSS_STATE_FRAUD_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, card_id, merchant_id, amount, is_fraud FROM card_txns),
g AS (SELECT h.state AS customer_home_state, m.merchant_state, count(*) AS n, count_if(p.is_fraud) AS f,
             sum(p.amount) AS s
      FROM p JOIN cards c USING (card_id) JOIN cardholders h ON h.customer_id = c.customer_id
             JOIN merchants m ON m.merchant_id = p.merchant_id
      WHERE h.state IS NOT NULL AND m.merchant_state IS NOT NULL AND h.state <> m.merchant_state
      GROUP BY 1, 2)
SELECT customer_home_state, merchant_state, CAST(n AS BIGINT) AS total_txns, CAST(f AS BIGINT) AS fraud_txns,
       CAST({sql_pct('f', 'n')} AS DECIMAL(5,2)) AS fraud_rate_pct,
       CAST({sql_mean_money('s', 'n')} AS DECIMAL(14,2)) AS avg_amount
FROM g WHERE n >= 3
"""
