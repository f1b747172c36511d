"""Report suites: several jobs on one snapshot, each result stored as its own table.

A snapshot is a table bundle whose DataFrames were all created up front: a
Parquet DataFrame keeps the file listing it was created with, so every job of
the suite reads the same version of the tables even while new files land.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import schema as S
from payscope.operators import alerts, dashboard, investigations, reports, signals
from payscope.sources.tables import Tables

TXN_COLUMNS = ["transaction_id", "card_id", "merchant_id", "txn_timestamp", "amount", "use_chip", "is_fraud",
               "error_flag"]


def _store_all(spark: SparkSession, results: list[tuple[str, DataFrame]], out_dir: str,
               label: str) -> DataFrame:
    counts = []
    for name, df in results:
        path = f"{out_dir}/{name}.parquet"
        df.write.parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, f"{label} string, result_rows long")


def distinct_snapshot(db: Tables, out_dir: str) -> Tables:
    """Write the distinct payments once and return a bundle reading them.

    Every report of a suite would otherwise repeat the de-duplication shuffle
    of the fact table; after this step they all read the stored snapshot.
    """
    path = f"{out_dir}/_snapshot/card_txns.parquet"
    db.card_txns.select(*TXN_COLUMNS).dropDuplicates(["transaction_id"]).write.parquet(path)
    return db.replace(card_txns=db.spark.read.parquet(path), distinct_txns=True)


def nightly_reports(db: Tables, out_dir: str) -> DataFrame:
    """Compute and store every analytical report from one snapshot: (report, result_rows)."""
    snap = distinct_snapshot(db.snapshot(), out_dir)
    summary_path = f"{out_dir}/monthly_fraud_summary.parquet"
    reports.monthly_fraud_summary(snap).write.parquet(summary_path)
    summary = snap.spark.read.parquet(summary_path)
    results = [
        ("fraud_rate_trend", reports.fraud_rate_trend(snap, summary)),
        ("top_fraud_merchants", reports.top_fraud_merchants(snap)),
        ("spend_spikes", reports.spend_spikes(snap)),
        ("refunds_by_category", reports.refunds_by_category(snap)),
        ("alert_workflow_report", reports.alert_workflow_report(snap)),
        ("card_risk_profile", reports.card_risk_profile(snap)),
        ("top_spend_to_income", reports.top_spend_to_income(snap)),
        ("cross_state_fraud", reports.cross_state_fraud(snap)),
    ]
    counts = _store_all(snap.spark, results, out_dir, "report")
    first = snap.spark.createDataFrame([("monthly_fraud_summary", summary.count())],
                                       "report string, result_rows long")
    return first.unionByName(counts)


def dashboard_refresh(db: Tables, out_dir: str) -> DataFrame:
    """Refresh the three dashboard panels from one snapshot: (panel, result_rows)."""
    snap = db.snapshot()
    results = [("dashboard_kpis", dashboard.dashboard_kpis(snap)),
               ("latest_monthly_summary", dashboard.latest_monthly_summary(snap)),
               ("alert_queue", dashboard.alert_queue(snap))]
    return _store_all(snap.spark, results, out_dir, "panel")


def _refresh_alert_panels(db: Tables, out_dir: str, now: dt.datetime) -> DataFrame:
    """Apply the analysts' decisions, then store everything that shows alerts: (panel, result_rows).

    The applied reviews join the review log, and the reviewed alerts are stored
    beside the panels, so the queues, the open count and the workflow report all
    show the same state.
    """
    log, path = f"{out_dir}/review_log.parquet", f"{out_dir}/fraud_alerts.parquet"
    alerts.applied_reviews(alerts.review_outcomes(db.fraud_alerts, db.alert_reviews)).write.mode("append").parquet(log)
    applied = db.spark.read.schema(S.SCHEMAS[S.ALERT_REVIEWS]).parquet(log)
    alerts.alert_state(db.fraud_alerts, applied, now).write.parquet(path)
    reviewed = db.replace(distinct_txns=db.distinct_txns, fraud_alerts=db.spark.read.schema(S.SCHEMAS[S.FRAUD_ALERTS]).parquet(path))
    results = [("dashboard_kpis", dashboard.dashboard_kpis(reviewed)),
               ("alert_queue", dashboard.alert_queue(reviewed)),
               ("open_alert_queue", dashboard.open_alert_queue(reviewed)),
               ("alert_workflow_report", reports.alert_workflow_report(reviewed))]
    return _store_all(db.spark, results, out_dir, "panel")


def dashboard_after_reviews(db: Tables, out_dir: str) -> DataFrame:
    """Apply the analysts' decisions and refresh every panel that shows alerts: (panel, result_rows).

    Decisions without a time are dated by the newest time in the tables.
    """
    snap = db.snapshot()
    return _refresh_alert_panels(snap, out_dir, alerts.latest_recorded_time(snap))


def apply_reviews_and_refresh(db: Tables, out_dir: str, now: dt.datetime) -> DataFrame:
    """Apply the analysts' decisions as of ``now``, refresh every alert panel, and return the workflow report."""
    snap = db.snapshot()
    _refresh_alert_panels(snap, out_dir, now)
    return snap.spark.read.parquet(f"{out_dir}/alert_workflow_report.parquet")


def evaluate_fraud_signals(db: Tables, out_dir: str) -> DataFrame:
    """Store every flagged payment with its warning signs; returns how well each sign singles out fraud."""
    snap = distinct_snapshot(db.snapshot(), out_dir)
    signals.flagged_payments(snap).write.parquet(f"{out_dir}/_signals.parquet")
    found = snap.spark.read.parquet(f"{out_dir}/_signals.parquet")
    found.where(F.size("signals") > 0).write.parquet(f"{out_dir}/flagged_payments.parquet")
    return signals.signal_quality(found)


def group_fraud_cases(db: Tables, out_dir: str) -> DataFrame:
    """Store which case each fraud payment belongs to; returns the cases."""
    path = f"{out_dir}/case_payments.parquet"
    signals.fraud_case_payments(db).write.parquet(path)
    return signals.fraud_cases(db.spark.read.parquet(path), db.fraud_alerts)


def investigation_suite(db: Tables, out_dir: str) -> DataFrame:
    """Profile the data, then run the lookups it parameterises: (report, result_rows)."""
    snap = db.snapshot()
    profile_path = f"{out_dir}/activity_profile.parquet"
    investigations.activity_profile(snap).write.parquet(profile_path)
    row = snap.spark.read.parquet(profile_path).first()
    results = []
    if row is not None and row["card_id"] is not None:
        results = [
            ("card_history", investigations.card_history(snap, row["card_id"])),
            ("merchant_history", investigations.merchant_history(snap, row["merchant_id"])),
            ("recent_fraud", investigations.recent_fraud(snap, row["recent_start"])),
            ("monthly_state_report", investigations.monthly_state_report(snap, row["recent_start"])),
        ]
    results.append(("open_alert_queue", dashboard.open_alert_queue(snap)))
    counts = _store_all(snap.spark, results, out_dir, "report")
    first = snap.spark.createDataFrame([("activity_profile", 1 if row is not None else 0)],
                                       "report string, result_rows long")
    return first.unionByName(counts).where(F.col("report").isNotNull())


def _counts_sql(label: str, parts: list[tuple[str, str]]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS result_rows FROM ({sql})" for name, sql in parts)


NIGHTLY_REPORTS_SQL = _counts_sql("report", [
    ("monthly_fraud_summary", reports.MONTHLY_FRAUD_SUMMARY_SQL),
    ("fraud_rate_trend", reports.FRAUD_RATE_TREND_SQL),
    ("top_fraud_merchants", reports.TOP_FRAUD_MERCHANTS_SQL),
    ("spend_spikes", reports.SPEND_SPIKES_SQL),
    ("refunds_by_category", reports.REFUNDS_BY_CATEGORY_SQL),
    ("alert_workflow_report", reports.ALERT_WORKFLOW_REPORT_SQL),
    ("card_risk_profile", reports.CARD_RISK_PROFILE_SQL),
    ("top_spend_to_income", reports.TOP_SPEND_TO_INCOME_SQL),
    ("cross_state_fraud", reports.CROSS_STATE_FRAUD_SQL),
])

DASHBOARD_REFRESH_SQL = _counts_sql("panel", [
    ("dashboard_kpis", dashboard.DASHBOARD_KPIS_SQL),
    ("latest_monthly_summary", dashboard.LATEST_MONTHLY_SUMMARY_SQL),
    ("alert_queue", dashboard.ALERT_QUEUE_SQL),
])

INVESTIGATION_SUITE_SQL = _counts_sql("report", [
    ("activity_profile", investigations.ACTIVITY_PROFILE_SQL),
    ("card_history", investigations.CARD_HISTORY_SQL),
    ("merchant_history", investigations.MERCHANT_HISTORY_SQL),
    ("recent_fraud", investigations.RECENT_FRAUD_SQL),
    ("monthly_state_report", investigations.MONTHLY_STATE_REPORT_SQL),
    ("open_alert_queue", dashboard.OPEN_ALERT_QUEUE_SQL),
])

APPLY_REVIEWS_AND_REFRESH_SQL = (
    f"""WITH reviewed AS ({alerts.alert_state_after_reviews_sql("TIMESTAMP '2026-01-01 00:00:00'")}), """
    + reports.ALERT_WORKFLOW_REPORT_SQL.strip().removeprefix("WITH ").replace("FROM fraud_alerts", "FROM reviewed"))
