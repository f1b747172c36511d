"""The alert workflow: open alerts for fraud payments, apply analyst reviews, reconcile.

Alerts are append-only: opening adds rows, and a review is a row in a review
log.  The current state of an alert is the stored row overlaid with its single
applied review, so nothing is ever updated in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope import schema as S
from payscope.functions.arith import ntz
from payscope.functions.ordinal import rank_in_order
from payscope.operators.reports import payments
from payscope.sources.tables import Tables, distinct_payments

INVALID_DECISION = "INVALID_DECISION"
NOT_FOUND_OR_REVIEWED = "NOT_FOUND_OR_REVIEWED"
MISSING_REVIEWER = "MISSING_REVIEWER"
APPLIED = "APPLIED"
ELIGIBLE = "ELIGIBLE"  # nothing stored speaks against the decision

ALERT_COLUMNS = ["alert_id", "transaction_id", "alert_status", "reviewed_by", "reviewed_at", "created_at"]


def max_alert_id(alerts: DataFrame) -> int:
    """Largest alert id in ``alerts`` (0 when empty): the base for new ids."""
    value = alerts.agg(F.max("alert_id")).first()[0]
    return int(value or 0)


def number_alerts(fresh: DataFrame, base: int) -> DataFrame:
    """Give new alerts ids base+1, base+2, ... in ascending transaction_id."""
    return rank_in_order(fresh, [F.col("transaction_id").asc()], name="alert_id", start=base + 1)


def new_alert_rows(fraud: DataFrame) -> DataFrame:
    """OPEN alert rows (without ids) for fraud payments, timed at the payment."""
    return fraud.select(
        "transaction_id", F.lit("OPEN").alias("alert_status"),
        F.lit(None).cast("string").alias("reviewed_by"),
        F.lit(None).cast("timestamp_ntz").alias("reviewed_at"),
        F.col("txn_timestamp").alias("created_at"))


def open_fraud_alerts(db: Tables, existing: DataFrame | None = None) -> DataFrame:
    """One new OPEN alert per distinct fraud payment that has no alert of any status.

    Rerunning with the returned rows added to the alerts yields nothing: the
    anti-join on existing alerts makes opening idempotent.
    """
    existing = existing if existing is not None else db.fraud_alerts
    fraud = payments(db, "txn_timestamp", where=F.col("is_fraud"))
    fresh = new_alert_rows(fraud.join(existing.select("transaction_id"), "transaction_id", "left_anti"))
    return number_alerts(fresh, max_alert_id(existing)).select(*ALERT_COLUMNS)


OPEN_FRAUD_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT transaction_id, txn_timestamp FROM card_txns WHERE is_fraud),
n AS (SELECT f.* FROM f WHERE transaction_id NOT IN (SELECT transaction_id FROM fraud_alerts))
SELECT CAST((SELECT coalesce(max(alert_id), 0) FROM fraud_alerts)
            + row_number() OVER (ORDER BY transaction_id) AS BIGINT) AS alert_id,
       transaction_id, 'OPEN' AS alert_status, CAST(NULL AS VARCHAR) AS reviewed_by,
       CAST(NULL AS TIMESTAMP) AS reviewed_at, txn_timestamp AS created_at
FROM n
"""


def _reviewer(reviews: DataFrame, default_reviewer: str | None) -> Column:
    r = F.col("reviewer")
    if default_reviewer is None:
        return r
    return F.when(r.isNull() | (r == ""), F.lit(default_reviewer)).otherwise(r)


def judge_decisions(reviews: DataFrame, alerts: DataFrame, default_reviewer: str | None = None) -> DataFrame:
    """Each decision with its ``standing``: what the stored alerts say about it, whatever other decisions there are.

    It is ``ELIGIBLE`` when its word is valid, its alert is stored as OPEN and it
    names a reviewer; else it has the outcome that explains why not.  Returns
    seq, alert_id, reviewer (after ``default_reviewer``), decision, decided_at, standing.
    """
    stored = alerts.select("alert_id", (F.col("alert_status") == "OPEN").alias("_open"))
    valid = F.coalesce(F.col("decision").isin(*S.REVIEW_DECISIONS), F.lit(False))
    standing = (F.when(~valid, F.lit(INVALID_DECISION))
                .when(~F.coalesce(F.col("_open"), F.lit(False)), F.lit(NOT_FOUND_OR_REVIEWED))
                .when(F.col("reviewer").isNull(), F.lit(MISSING_REVIEWER)).otherwise(F.lit(ELIGIBLE)))
    return (reviews.select("seq", "alert_id", _reviewer(reviews, default_reviewer).alias("reviewer"), "decision", "decided_at")
            .join(stored, "alert_id", "left").select("seq", "alert_id", "reviewer", "decision", "decided_at", standing.alias("standing")))


def settled_outcome(first_seq: str) -> Column:
    """The outcome of a judged decision, given the smallest eligible seq of its alert (null without one)."""
    later = F.col("standing").isin(ELIGIBLE, MISSING_REVIEWER) & F.coalesce(F.col("seq") > F.col(first_seq), F.lit(False))
    return (F.when(later, F.lit(NOT_FOUND_OR_REVIEWED)).when(F.col("standing") == ELIGIBLE, F.lit(APPLIED))
            .otherwise(F.col("standing")))


def review_outcomes(alerts: DataFrame, reviews: DataFrame, default_reviewer: str | None = None) -> DataFrame:
    """Outcome of every decision, as if applied one by one in ascending ``seq``.

    Set-based form of the sequential rule: the first eligible decision of an
    alert (smallest seq) is APPLIED; a later valid decision of that alert finds
    it closed.  Decisions are grouped per alert with partial aggregation, so an
    alert with very many decisions does not concentrate in one window.

    Returns seq, alert_id, outcome, reviewer_used (the reviewer an APPLIED
    decision stores), decision and decided_at.
    """
    judged = judge_decisions(reviews, alerts, default_reviewer)
    first = judged.where(F.col("standing") == ELIGIBLE).groupBy("alert_id").agg(F.min("seq").alias("_first"))
    decided = judged.join(first, "alert_id", "left").withColumn("outcome", settled_outcome("_first"))
    return decided.select("seq", "alert_id", "outcome",
                          F.when(F.col("outcome") == APPLIED, F.col("reviewer")).alias("reviewer_used"),
                          "decision", "decided_at")


def _review_outcomes_sql(reviewer_expr: str) -> str:
    return f"""
WITH d AS (SELECT r.seq, r.alert_id, {reviewer_expr} AS reviewer, r.decision,
                  coalesce(r.decision IN ('CONFIRMED', 'DISMISSED'), false) AS valid,
                  coalesce(a.alert_status = 'OPEN', false) AS is_open
           FROM alert_reviews r LEFT JOIN fraud_alerts a ON a.alert_id = r.alert_id),
f AS (SELECT alert_id, min(seq) AS first_seq FROM d WHERE valid AND is_open AND reviewer IS NOT NULL GROUP BY 1),
o AS (SELECT d.*, CASE WHEN NOT valid THEN 'INVALID_DECISION'
                       WHEN NOT is_open THEN 'NOT_FOUND_OR_REVIEWED'
                       WHEN f.first_seq IS NOT NULL AND d.seq > f.first_seq THEN 'NOT_FOUND_OR_REVIEWED'
                       WHEN reviewer IS NULL THEN 'MISSING_REVIEWER'
                       ELSE 'APPLIED' END AS outcome
      FROM d LEFT JOIN f USING (alert_id))"""


REVIEW_OUTCOMES_SQL = _review_outcomes_sql("r.reviewer") + """
SELECT seq, alert_id, outcome FROM o
"""

REVIEW_WITH_DEFAULT_REVIEWER_SQL = _review_outcomes_sql(
    "CASE WHEN r.reviewer IS NULL OR r.reviewer = '' THEN 'analyst' ELSE r.reviewer END") + """
SELECT seq, alert_id, outcome, CASE WHEN outcome = 'APPLIED' THEN reviewer END AS reviewer_used FROM o
"""


def applied_reviews(outcomes: DataFrame) -> DataFrame:
    """The review-log rows: one per APPLIED decision."""
    return (outcomes.where(F.col("outcome") == APPLIED)
            .select("seq", "alert_id", F.col("reviewer_used").alias("reviewer"), "decision", "decided_at"))


def alert_state(alerts: DataFrame, applied: DataFrame, now: dt.datetime) -> DataFrame:
    """Stored alerts overlaid with their applied review (at most one per alert).

    A review without its own time is stamped with ``now``; alerts without an
    applied review keep every stored value.
    """
    a = applied.select("alert_id", F.col("decision").alias("_decision"), F.col("reviewer").alias("_by"),
                       F.coalesce(F.col("decided_at"), ntz(now)).alias("_at"))
    j = alerts.join(a, "alert_id", "left")
    hit = F.col("_decision").isNotNull()
    return j.select("alert_id", "transaction_id",
                    F.when(hit, F.col("_decision")).otherwise(F.col("alert_status")).alias("alert_status"),
                    F.when(hit, F.col("_by")).otherwise(F.col("reviewed_by")).alias("reviewed_by"),
                    F.when(hit, F.col("_at")).otherwise(F.col("reviewed_at")).alias("reviewed_at"),
                    "created_at")


def latest_recorded_time(db: Tables) -> dt.datetime:
    """The newest alert or decision time in the tables: a reproducible 'now' for reviews."""
    a = db.fraud_alerts.select(F.greatest("created_at", "reviewed_at").alias("t"))
    r = db.alert_reviews.select(F.col("decided_at").alias("t"))
    value = a.unionByName(r).agg(F.max("t")).first()[0]
    return value or dt.datetime(1970, 1, 1)


def alert_state_after_reviews(db: Tables, now: dt.datetime) -> DataFrame:
    outcomes = review_outcomes(db.fraud_alerts, db.alert_reviews)
    return alert_state(db.fraud_alerts, applied_reviews(outcomes), now)


ALERT_STATE_AFTER_REVIEWS_NOW_SQL = """(SELECT max(t) FROM (
    SELECT greatest(created_at, reviewed_at) AS t FROM fraud_alerts UNION ALL SELECT decided_at FROM alert_reviews))"""


def alert_state_after_reviews_sql(now: str) -> str:
    return _review_outcomes_sql("r.reviewer") + f"""
SELECT a.alert_id, a.transaction_id, coalesce(o.decision, a.alert_status) AS alert_status,
       CASE WHEN o.seq IS NOT NULL THEN o.reviewer ELSE a.reviewed_by END AS reviewed_by,
       CASE WHEN o.seq IS NOT NULL THEN coalesce(r.decided_at, {now}) ELSE a.reviewed_at END
         AS reviewed_at,
       a.created_at
FROM fraud_alerts a LEFT JOIN (SELECT * FROM o WHERE outcome = 'APPLIED') o ON o.alert_id = a.alert_id
     LEFT JOIN alert_reviews r ON r.seq = o.seq
"""


def reconcile_frame(paid: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per transaction id of the payments or the alerts: ``_paid``, is_fraud, alert_count.

    ``paid`` has one row per transaction id with its is_fraud label.
    """
    counts = alerts.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("alert_count"))
    return (paid.withColumn("_paid", F.lit(True))
            .join(counts, "transaction_id", "full_outer")
            .withColumn("_paid", F.coalesce(F.col("_paid"), F.lit(False)))
            .withColumn("alert_count", F.coalesce(F.col("alert_count"), F.lit(0)).cast("long")))


def reconcile_problems() -> Column:
    """The problems of one ``reconcile_frame`` row, as an array of names."""
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False))
    legit = F.coalesce(~F.col("is_fraud"), F.lit(False))
    paid = F.col("_paid")
    return F.array_compact(F.array(
        F.when(paid & fraud & (F.col("alert_count") == 0), F.lit("fraud_without_alert")),
        F.when(paid & legit & (F.col("alert_count") >= 1), F.lit("alert_on_legit")),
        F.when(F.col("alert_count") >= 2, F.lit("multiple_alerts")),
        F.when(~paid, F.lit("alert_without_txn"))))


def reconcile_alerts(db: Tables) -> DataFrame:
    """Problems between fraud labels and alerts, one row per transaction and problem.

    fraud_without_alert, alert_on_legit, multiple_alerts, alert_without_txn.
    Payments are reduced to (transaction_id, is_fraud) before the shuffle, and
    the outer join with per-transaction alert counts reuses that partitioning.
    """
    pay = distinct_payments(db.card_txns.select("transaction_id", "is_fraud"))
    j = reconcile_frame(pay, db.fraud_alerts)
    return j.select("transaction_id", F.explode(reconcile_problems()).alias("problem"), "alert_count")


RECONCILE_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, is_fraud FROM card_txns),
c AS (SELECT transaction_id, count(*) AS n FROM fraud_alerts GROUP BY 1),
j AS (SELECT coalesce(p.transaction_id, c.transaction_id) AS transaction_id, p.transaction_id IS NOT NULL AS paid,
             p.is_fraud, coalesce(c.n, 0) AS n
      FROM p FULL OUTER JOIN c ON p.transaction_id = c.transaction_id)
SELECT transaction_id, 'fraud_without_alert' AS problem, CAST(n AS BIGINT) AS alert_count FROM j
  WHERE paid AND is_fraud AND n = 0
UNION ALL SELECT transaction_id, 'alert_on_legit', CAST(n AS BIGINT) FROM j WHERE paid AND NOT is_fraud AND n >= 1
UNION ALL SELECT transaction_id, 'multiple_alerts', CAST(n AS BIGINT) FROM j WHERE n >= 2
UNION ALL SELECT transaction_id, 'alert_without_txn', CAST(n AS BIGINT) FROM j WHERE NOT paid
"""


ALERT_STATE_AFTER_REVIEWS_SQL = alert_state_after_reviews_sql(ALERT_STATE_AFTER_REVIEWS_NOW_SQL)
