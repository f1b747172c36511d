"""Growing the payment table: validated batch appends and time-shifted scaling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope import schema as S
from payscope.functions.arith import month_start, ntz
from payscope.functions.ordinal import rank_in_order
from payscope.operators.alerts import ALERT_COLUMNS, max_alert_id, new_alert_rows, number_alerts
from payscope.operators.quality import NOT_NULL, fill_defaults
from payscope.operators.reports import payments
from payscope.plans.storage import refresh_monthly_summary
from payscope.sources import sinks
from payscope.sources.ledger import Ledger
from payscope.sources.tables import Tables, distinct_payments

TXN_COLUMNS = S.SCHEMAS[S.CARD_TXNS].fieldNames()


def batch_status(stored: DataFrame, batch: DataFrame, cards: DataFrame, merchants: DataFrame) -> DataFrame:
    """Status of each distinct batch payment: the first rule it breaks, else ACCEPTED.

    Order: duplicate_key (id already stored), not_null, amount_nonzero,
    use_chip_enum, unknown_card, unknown_merchant.  Lookups against the stored
    payments and the card and merchant tables use key semi-joins only.
    """
    b = distinct_payments(batch.select(*TXN_COLUMNS))
    ids = b.select("transaction_id").where(F.col("transaction_id").isNotNull())
    dup = stored.select("transaction_id").join(ids, "transaction_id", "left_semi").distinct()
    known_cards = cards.select("card_id").join(b.select("card_id").distinct(), "card_id", "left_semi").distinct()
    known_merch = (merchants.select("merchant_id")
                   .join(b.select("merchant_id").distinct(), "merchant_id", "left_semi").distinct())
    j = (b.join(dup.withColumn("_dup", F.lit(True)), "transaction_id", "left")
         .join(known_cards.withColumn("_card", F.lit(True)), "card_id", "left")
         .join(known_merch.withColumn("_merch", F.lit(True)), "merchant_id", "left"))
    null_any = F.lit(False)
    for c in NOT_NULL[S.CARD_TXNS]:
        null_any = null_any | F.col(c).isNull()
    status = (F.when(F.col("_dup").isNotNull(), F.lit("duplicate_key"))
              .when(null_any, F.lit("not_null"))
              .when(F.col("amount") == 0, F.lit("amount_nonzero"))
              .when(~F.coalesce(F.col("use_chip").isin(*S.ENTRY_METHODS), F.lit(True)), F.lit("use_chip_enum"))
              .when(F.col("_card").isNull(), F.lit("unknown_card"))
              .when(F.col("_merch").isNull(), F.lit("unknown_merchant"))
              .otherwise(F.lit("ACCEPTED")))
    return j.select(*TXN_COLUMNS, status.alias("status"))


def _insert_batch(db: Tables, stored: DataFrame, batch: DataFrame, store: str) -> tuple[DataFrame, DataFrame, Ledger]:
    """Check a batch and append what is accepted; returns the checked rows, the new alerts and the store's new state.

    Payments and alerts become part of the store in one commit, so a batch that
    fails on the way can simply be sent again.  Each batch keeps its verdicts in
    a folder of its own under ``<store>/batches``.
    """
    ledger = Ledger(db.spark, store)
    known = stored.select("transaction_id").unionByName(ledger.read(S.CARD_TXNS, S.SCHEMAS[S.CARD_TXNS]).select("transaction_id"))
    batch = fill_defaults(batch, S.CARD_TXNS, dt.datetime.now())
    checked = sinks.write_table(batch_status(known, batch, db.cards, db.merchants), f"{store}/{ledger.new_folder('batches')}")
    is_accepted, is_copy = F.col("status") == "ACCEPTED", F.col("status") == "duplicate_key"
    counts = checked.agg(F.count(F.lit(1)).alias("received"), F.count_if(is_accepted).alias("accepted"), F.count_if(is_copy).alias("duplicates"),
                         F.count_if(is_accepted & F.col("is_fraud")).alias("alerts_opened")).first().asDict()
    newest = max(max_alert_id(db.fraud_alerts), ledger.figure("last_alert_id"))
    payments_folder, alerts_folder = ledger.new_folder(S.CARD_TXNS), ledger.new_folder(S.FRAUD_ALERTS)
    accepted = sinks.write_table(checked.where(is_accepted).select(*TXN_COLUMNS), f"{store}/{payments_folder}")
    alerts = sinks.write_table(number_alerts(new_alert_rows(accepted.where("is_fraud")), newest).select(*ALERT_COLUMNS),
                               f"{store}/{alerts_folder}")
    ledger.commit([(S.CARD_TXNS, payments_folder), (S.FRAUD_ALERTS, alerts_folder)], **counts,
                  last_alert_id=newest + counts["alerts_opened"],
                  stored_payments=ledger.figure("stored_payments") + counts["accepted"])
    return checked, alerts, ledger


def append_transaction_batch(db: Tables, stored: DataFrame, batch: DataFrame, store: str) -> DataFrame:
    """Insert a batch under the schema rules and open alerts for its accepted fraud rows.

    Accepted rows are appended to ``<store>/card_txns``, their alerts to
    ``<store>/fraud_alerts``; stored rows are never rewritten.  ``store`` may
    hold earlier batches: their payments count as stored, and alert ids go on
    from theirs.  Batches go into one store one after another; read them with
    ``sources.ledger.Ledger``, which leaves out what a failed batch wrote.
    Returns (transaction_id, status, alert_id).
    """
    checked, alerts, _ = _insert_batch(db, stored, batch, store)
    return (checked.select("transaction_id", "status").join(alerts.select("transaction_id", "alert_id"), "transaction_id", "left")
            .select("transaction_id", "status", "alert_id"))


BATCH_REPORT = ("batch_no long, quarter_start date, received long, accepted long, duplicates long, rejected long, "
                "alerts_opened long, last_alert_id long, stored_payments long")


def load_payment_batches(db: Tables, store: str) -> DataFrame:
    """Fill an empty store with the payments of one calendar quarter after the other, then send the last quarter again.

    Every batch is judged against what the store holds by then.  Returns one
    line per batch sent, from the figures that its commit recorded.
    """
    spark, quarter = db.spark, F.trunc(F.to_date("txn_timestamp"), "quarter")
    arriving = f"{store}/arriving"
    rows = db.card_txns.select(*TXN_COLUMNS, quarter.alias("quarter"))
    rows.repartitionByRange("quarter", "txn_timestamp", "transaction_id").write.partitionBy("quarter").parquet(arriving)
    sent = spark.read.schema(rows.schema).parquet(arriving)
    quarters = sorted(row.quarter for row in sent.select("quarter").distinct().collect())
    fresh = db.replace(fraud_alerts=spark.createDataFrame([], S.SCHEMAS[S.FRAUD_ALERTS]))
    nothing, report = spark.createDataFrame([], S.SCHEMAS[S.CARD_TXNS]), []
    for number, start in enumerate([*quarters, *quarters[-1:]], 1):
        _, _, ledger = _insert_batch(fresh, nothing, sent.where(F.col("quarter") == F.lit(start)).select(*TXN_COLUMNS), store)
        done = ledger.commits[-1].figures
        report.append((number, start, done["received"], done["accepted"], done["duplicates"],
                       done["received"] - done["accepted"] - done["duplicates"], done["alerts_opened"], done["last_alert_id"],
                       done["stored_payments"]))
    return spark.createDataFrame(report, BATCH_REPORT)


def split_by_time(txns: DataFrame, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(rows dated before ``at``, the rest): the stored part and the batch of a test split."""
    t = ntz(at)
    return txns.where(F.col("txn_timestamp") < t), txns.where(~(F.col("txn_timestamp") < t))


def append_and_refresh(db: Tables, stored: DataFrame, batch: DataFrame, store: str) -> DataFrame:
    """Append a batch, open its alerts, and refresh the stored summary for the months it touched.

    The summary lies in ``<store>/monthly_summary``.  Only the touched months
    are computed, over the stored payments and all batches in ``store``, and
    returned; other months of the summary stay as they are.
    """
    checked, _, ledger = _insert_batch(db, stored, batch, store)
    touched = [r.month for r in checked.where(F.col("status") == "ACCEPTED")
               .select(month_start("txn_timestamp").alias("month")).distinct().collect()]
    if not touched:
        return db.spark.createDataFrame([], S.SUMMARY_SCHEMA)
    appended = ledger.read(S.CARD_TXNS, S.SCHEMAS[S.CARD_TXNS])
    combined = db.replace(card_txns=stored.select(*TXN_COLUMNS).unionByName(appended))
    return refresh_monthly_summary(combined, f"{store}/monthly_summary", touched).where(F.col("month").isin(touched))


def scale_transactions(db: Tables, target: int) -> DataFrame:
    """Grow distinct payments to exactly ``target`` rows with time-shifted copies.

    New row number rn = (copy - 1) * current + rank (rank by transaction_id)
    gets id max_id + rn and its time shifted by rn mod 365 days plus rn mod
    1440 minutes.  Copies are generated per row with ``explode(sequence())``,
    so no join and no single task is involved.
    """
    source = payments(db, *TXN_COLUMNS[1:])
    # The ranking is checkpointed, so the size and largest id are read from it
    # rather than from a second de-duplication of the facts.
    ranked = rank_in_order(source, [F.col("transaction_id").asc()], name="_rank")
    stats = ranked.agg(F.count(F.lit(1)).alias("n"), F.max("transaction_id").alias("m")).first()
    current, max_id = int(stats["n"]), stats["m"]
    if current == 0:
        raise ValueError("cannot scale an empty payment table")
    if target <= current:
        return ranked.select(*TXN_COLUMNS)
    needed = target - current
    copies = -(-needed // current)
    grown = (ranked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
             .withColumn("_rn", (F.col("_copy") - 1) * F.lit(current) + F.col("_rank"))
             .where(F.col("_rn") <= needed))
    shifted = (F.col("txn_timestamp") + F.make_dt_interval(F.col("_rn") % 365, F.lit(0), F.col("_rn") % 1440))
    new_rows = grown.select((F.lit(max_id) + F.col("_rn")).cast("long").alias("transaction_id"),
                            *[shifted.alias(c) if c == "txn_timestamp" else F.col(c) for c in TXN_COLUMNS[1:]])
    return ranked.select(*TXN_COLUMNS).unionByName(new_rows)


def write_scaled(db: Tables, target: int, store: str) -> DataFrame:
    """Write the grown table and open alerts for its new fraud rows; returns the table read back."""
    spark = db.spark
    grown = scale_transactions(db, target)
    sinks.write_table(grown, f"{store}/card_txns")
    stored = spark.read.parquet(f"{store}/card_txns")
    newest = db.card_txns.agg(F.max("transaction_id")).first()[0]
    fraud = (stored.where(F.col("is_fraud") & (F.col("transaction_id") > newest))
             .join(db.fraud_alerts.select("transaction_id"), "transaction_id", "left_anti"))
    alerts = number_alerts(new_alert_rows(fraud), max_alert_id(db.fraud_alerts)).select(*ALERT_COLUMNS)
    sinks.append_rows(alerts, f"{store}/fraud_alerts")
    return stored.select(*TXN_COLUMNS)


_SPLIT_SQL = "TIMESTAMP '2025-07-01 00:00:00'"

APPEND_TRANSACTION_BATCH_SQL = f"""
WITH s AS (SELECT * FROM card_txns WHERE txn_timestamp < {_SPLIT_SQL}),
b AS (SELECT DISTINCT * FROM card_txns WHERE NOT (txn_timestamp < {_SPLIT_SQL})),
st AS (SELECT b.*, CASE
         WHEN EXISTS (SELECT 1 FROM s WHERE s.transaction_id = b.transaction_id) THEN 'duplicate_key'
         WHEN transaction_id IS NULL OR card_id IS NULL OR merchant_id IS NULL OR txn_timestamp IS NULL
              OR amount IS NULL OR is_fraud IS NULL OR error_flag IS NULL THEN 'not_null'
         WHEN amount = 0 THEN 'amount_nonzero'
         WHEN NOT coalesce(use_chip IN ('Swipe Transaction', 'Chip Transaction', 'Online Transaction'), true)
              THEN 'use_chip_enum'
         WHEN NOT EXISTS (SELECT 1 FROM cards c WHERE c.card_id = b.card_id) THEN 'unknown_card'
         WHEN NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = b.merchant_id) THEN 'unknown_merchant'
         ELSE 'ACCEPTED' END AS status FROM b),
a AS (SELECT transaction_id, CAST((SELECT coalesce(max(alert_id), 0) FROM fraud_alerts)
                                  + row_number() OVER (ORDER BY transaction_id) AS BIGINT) AS alert_id
      FROM st WHERE status = 'ACCEPTED' AND is_fraud)
SELECT st.transaction_id, st.status, a.alert_id FROM st LEFT JOIN a USING (transaction_id)
"""


_BATCH_RULES = APPEND_TRANSACTION_BATCH_SQL[APPEND_TRANSACTION_BATCH_SQL.index("WHEN transaction_id IS NULL"):
                                            APPEND_TRANSACTION_BATCH_SQL.index(" AS status FROM b")]

LOAD_PAYMENT_BATCHES_SQL = f"""
WITH b AS (SELECT DISTINCT *, CAST(date_trunc('quarter', txn_timestamp) AS DATE) AS quarter_start FROM card_txns),
st AS (SELECT quarter_start, is_fraud, CASE {_BATCH_RULES} AS status FROM b),
q AS (SELECT quarter_start, count(*) AS received, count_if(status = 'ACCEPTED') AS accepted,
             count_if(status = 'ACCEPTED' AND is_fraud) AS opened FROM st GROUP BY 1),
n AS (SELECT row_number() OVER (ORDER BY quarter_start) AS batch_no, *, sum(opened) OVER (ORDER BY quarter_start) AS last_id,
             sum(accepted) OVER (ORDER BY quarter_start) AS stored FROM q),
again AS (SELECT n.*, false AS again FROM n UNION ALL SELECT * FROM (SELECT *, true FROM n ORDER BY batch_no DESC LIMIT 1))
SELECT CAST(batch_no + again::INTEGER AS BIGINT) AS batch_no, quarter_start, CAST(received AS BIGINT) AS received,
       CAST(CASE WHEN again THEN 0 ELSE accepted END AS BIGINT) AS accepted,
       CAST(CASE WHEN again THEN accepted ELSE 0 END AS BIGINT) AS duplicates, CAST(received - accepted AS BIGINT) AS rejected,
       CAST(CASE WHEN again THEN 0 ELSE opened END AS BIGINT) AS alerts_opened, CAST(last_id AS BIGINT) AS last_alert_id,
       CAST(stored AS BIGINT) AS stored_payments
FROM again
"""


def _append_and_refresh_sql() -> str:
    from payscope.operators.reports import MONTHLY_FRAUD_SUMMARY_SQL

    body = APPEND_TRANSACTION_BATCH_SQL.split("a AS (SELECT transaction_id")[0].rstrip().rstrip(",")
    summary = MONTHLY_FRAUD_SUMMARY_SQL.replace("FROM card_txns", "FROM combined")
    return f"""{body},
combined AS (SELECT * FROM s UNION ALL SELECT transaction_id, card_id, merchant_id, txn_timestamp, amount,
                    use_chip, is_fraud, error_flag FROM st WHERE status = 'ACCEPTED'),
touched AS (SELECT DISTINCT CAST(date_trunc('month', txn_timestamp) AS DATE) AS month FROM st
            WHERE status = 'ACCEPTED'),
v AS ({summary})
SELECT v.* FROM v WHERE month IN (SELECT month FROM touched)
"""


APPEND_AND_REFRESH_SQL = _append_and_refresh_sql()

# The scaling job as registered: target = 2 x distinct payments + 1.
SCALE_TRANSACTIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM card_txns),
c AS (SELECT count(*) AS n, max(transaction_id) AS m FROM s),
p AS (SELECT n, m, n + 1 AS needed, (n + 1 + n - 1) // n AS copies FROM c),
r AS (SELECT s.*, row_number() OVER (ORDER BY transaction_id) AS rk FROM s),
g AS (SELECT r.*, (k - 1) * p.n + r.rk AS rn, p.m FROM r, p, unnest(generate_series(1, p.copies)) AS t(k)),
n AS (SELECT CAST(m + rn AS BIGINT) AS transaction_id, card_id, merchant_id,
             txn_timestamp + to_days(CAST(rn % 365 AS INTEGER)) + to_minutes(CAST(rn % 1440 AS BIGINT))
               AS txn_timestamp, amount, use_chip, is_fraud, error_flag
      FROM g WHERE rn <= (SELECT needed FROM p))
SELECT * FROM s UNION ALL SELECT * FROM n
"""
