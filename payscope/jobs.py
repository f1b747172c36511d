"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet file per table
(``card_txns.parquet``, ``merchants.parquet``, ...).  Jobs that store results
write under the session's shared folder (``spark.checkpoint.dir``) in a fresh
sub-folder per run and return what they stored, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from payscope import schema as S
from payscope.functions.arith import month_start
from payscope.functions.parsing import integer
from payscope.operators import alerts, behaviour, casework, dashboard, ingest, investigations, quality, reports, signals
from payscope.plans import append, archive, deliveries, load, raw_load, scoring, storage, suites
from payscope.session import new_output_dir
from payscope.sources import raw, sinks
from payscope.sources.ledger import Ledger
from payscope.sources.tables import load_tables
from payscope.streaming import bursts, flows


def monthly_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_fraud_summary(load_tables(spark, tables_dir))


def fraud_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fraud_rate_trend(load_tables(spark, tables_dir))


def top_fraud_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_fraud_merchants(load_tables(spark, tables_dir))


def spend_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spend_spikes(load_tables(spark, tables_dir))


def refunds_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refunds_by_category(load_tables(spark, tables_dir))


def alert_workflow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alert_workflow_report(load_tables(spark, tables_dir))


def card_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_risk_profile(load_tables(spark, tables_dir))


def top_spend_to_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_spend_to_income(load_tables(spark, tables_dir))


def cross_state_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cross_state_fraud(load_tables(spark, tables_dir))


def merchant_daily_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.merchant_daily_velocity(load_tables(spark, tables_dir))


def card_first_seen_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.card_first_seen_merchants(load_tables(spark, tables_dir))


def common_compromise_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casework.common_compromise_points(load_tables(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casework.customer_profile(load_tables(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_kpis(load_tables(spark, tables_dir))


def latest_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.latest_monthly_summary(load_tables(spark, tables_dir))


def alert_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.alert_queue(load_tables(spark, tables_dir))


def open_alert_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.open_alert_queue(load_tables(spark, tables_dir))


def activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigations.activity_profile(load_tables(spark, tables_dir))


def card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the busiest card, as chosen by activity_profile."""
    db = load_tables(spark, tables_dir)
    return investigations.card_history(db, investigations.profile_arguments(db)["card_id"])


def merchant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the busiest merchant, as chosen by activity_profile."""
    db = load_tables(spark, tables_dir)
    return investigations.merchant_history(db, investigations.profile_arguments(db)["merchant_id"])


def recent_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud since the start of the last ninety days of data."""
    db = load_tables(spark, tables_dir)
    return investigations.recent_fraud(db, investigations.profile_arguments(db)["recent_start"])


def monthly_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State report since the start of the last ninety days of data."""
    db = load_tables(spark, tables_dir)
    return investigations.monthly_state_report(db, investigations.profile_arguments(db)["recent_start"])


def open_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open alerts for fraud payments without one and append them to an alert store."""
    db = load_tables(spark, tables_dir)
    store = f"{new_output_dir(spark, 'open_fraud_alerts')}/fraud_alerts"
    sinks.append_rows(alerts.open_fraud_alerts(db), store)
    return sinks.read_table(spark, store)


def review_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each analyst decision; applied reviews go to a review log."""
    db = load_tables(spark, tables_dir)
    out = new_output_dir(spark, "review_outcomes")
    outcomes = sinks.write_table(alerts.review_outcomes(db.fraud_alerts, db.alert_reviews), f"{out}/outcomes")
    sinks.append_rows(alerts.applied_reviews(outcomes), f"{out}/review_log")
    return outcomes.select("seq", "alert_id", "outcome")


def review_with_default_reviewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review form semantics: a missing or empty reviewer becomes 'analyst'."""
    db = load_tables(spark, tables_dir)
    out = new_output_dir(spark, "review_with_default_reviewer")
    outcomes = sinks.write_table(
        alerts.review_outcomes(db.fraud_alerts, db.alert_reviews, default_reviewer="analyst"), f"{out}/outcomes")
    sinks.append_rows(alerts.applied_reviews(outcomes), f"{out}/review_log")
    return outcomes.select("seq", "alert_id", "outcome", "reviewer_used")


def alert_state_after_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert state after the decisions; undated reviews are stamped at the latest recorded time.

    Using the newest time found in the alerts and decisions (rather than the
    wall clock) makes reruns on the same tables return the same rows.
    """
    db = load_tables(spark, tables_dir)
    return alerts.alert_state_after_reviews(db, alerts.latest_recorded_time(db))


def reconcile_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.reconcile_alerts(load_tables(spark, tables_dir))


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_required_columns(load_tables(spark, tables_dir))


def check_domain_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_domain_rules(load_tables(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_keys(load_tables(spark, tables_dir))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_references(load_tables(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_report(load_tables(spark, tables_dir))


def reconcile_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_monthly_summary(load_tables(spark, tables_dir))


def load_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the typed tables and write the passing rows into a fresh folder."""
    return load.load_typed_tables(load_tables(spark, tables_dir), new_output_dir(spark, "load_typed_tables"))


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The export numbered and staged once as Parquet in a fresh shared folder."""
    stage = f"{new_output_dir(spark, 'raw_stage')}/{name}"
    return raw.stage_raw(spark, f"{tables_dir}/{name}.parquet", stage)


def clean_raw_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clean_raw_users(_raw(spark, tables_dir, "raw_users"))


def clean_raw_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clean_raw_cards(_raw(spark, tables_dir, "raw_cards"))


def infer_customers_from_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.infer_customers_from_cards(_raw(spark, tables_dir, "raw_cards"))


def infer_cards_from_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.infer_cards_from_txns(_raw(spark, tables_dir, "raw_txns"))


def build_merchant_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup = load_tables(spark, tables_dir).merchant_categories
    return ingest.build_merchant_categories(_raw(spark, tables_dir, "raw_txns"), lookup)


def build_merchants_from_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.build_merchants_from_txns(_raw(spark, tables_dir, "raw_txns"))


def build_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = ingest.clean_raw_cards(_raw(spark, tables_dir, "raw_cards"))
    return ingest.build_transactions(_raw(spark, tables_dir, "raw_txns"), cards)


def quarantine_invalid_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that cannot be loaded, also written to a quarantine folder."""
    cards = ingest.clean_raw_cards(_raw(spark, tables_dir, "raw_cards"))
    built = ingest.build_transactions(_raw(spark, tables_dir, "raw_txns"), cards)
    path = f"{new_output_dir(spark, 'quarantine_invalid_txns')}/quarantine"
    return sinks.write_table(ingest.quarantine_invalid_txns(built), path)


def sample_head_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.sample_head(_raw(spark, tables_dir, "raw_txns"))


def sample_bernoulli_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.sample_bernoulli(_raw(spark, tables_dir, "raw_txns"))


def load_next_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load an export that ends with 2024, then the whole one on top of it; returns the stored payments."""
    cards = ingest.clean_raw_cards(_raw(spark, tables_dir, "raw_cards"))
    whole = _raw(spark, tables_dir, "raw_txns")
    ledger = Ledger(spark, new_output_dir(spark, "load_next_export"))
    for export in (whole.where(integer("txn_year") < 2025), whole):
        deliveries.load_delivery(ledger, export, cards)
    return deliveries.stored_payments(ledger)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the bulk load: counts only, nothing written."""
    lookup = load_tables(spark, tables_dir).merchant_categories
    return raw_load.load_raw_exports(
        spark, f"{tables_dir}/raw_txns.parquet", lookup, out_dir="", dry_run=True,
        users_path=f"{tables_dir}/raw_users.parquet", cards_path=f"{tables_dir}/raw_cards.parquet")


def load_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk load of the three raw exports into a fresh folder."""
    lookup = load_tables(spark, tables_dir).merchant_categories
    return raw_load.load_raw_exports(
        spark, f"{tables_dir}/raw_txns.parquet", lookup, new_output_dir(spark, "load_raw_exports"),
        users_path=f"{tables_dir}/raw_users.parquet", cards_path=f"{tables_dir}/raw_cards.parquet")


def load_raw_txns_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk load from the transactions export alone, inferring cards and customers."""
    lookup = load_tables(spark, tables_dir).merchant_categories
    return raw_load.load_raw_exports(
        spark, f"{tables_dir}/raw_txns.parquet", lookup, new_output_dir(spark, "load_raw_txns_only"))


def write_txns_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store distinct payments partitioned by month in a fresh folder; returns it read back."""
    path = f"{new_output_dir(spark, 'write_txns_by_month')}/card_txns_by_month"
    return storage.write_txns_by_month(load_tables(spark, tables_dir), path)


def write_clustered_by_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store payments clustered by card (alerts beside them); returns the payments read back."""
    return storage.write_clustered_by_card(load_tables(spark, tables_dir),
                                           new_output_dir(spark, "write_clustered_by_card"))


def write_bucketed_by_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store cards and payments in buckets by card; returns the payments read back."""
    path = new_output_dir(spark, "write_bucketed_by_card")
    return storage.write_bucketed_by_card(load_tables(spark, tables_dir), path).card_txns


def export_monthly_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_output_dir(spark, 'export_monthly_json')}/monthly_summary.json"
    return storage.export_monthly_json(load_tables(spark, tables_dir), path)


def refresh_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a fresh summary store for every month with payments; returns the store."""
    db = load_tables(spark, tables_dir)
    months = [r.month for r in db.card_txns.select(month_start("txn_timestamp").alias("month")).distinct().collect()]
    store = f"{new_output_dir(spark, 'refresh_monthly_summary')}/monthly_summary"
    return storage.refresh_monthly_summary(db, store, months)


BATCH_SPLIT = datetime(2025, 7, 1)


def append_transaction_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments dated from 2025-07-01 on are inserted as a batch into the earlier ones."""
    db = load_tables(spark, tables_dir)
    stored, batch = append.split_by_time(db.card_txns, BATCH_SPLIT)
    return append.append_transaction_batch(db, stored, batch, new_output_dir(spark, "append_transaction_batch"))


def load_payment_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed all payments into an empty store, a quarter at a time; returns one line per batch."""
    return append.load_payment_batches(load_tables(spark, tables_dir), new_output_dir(spark, "load_payment_batches"))


ARCHIVE_BEFORE = datetime(2024, 1, 1)


def archive_old_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store payments by month, move those before 2024 to an archive; returns what each store then holds."""
    ledger = archive.open_live_store(load_tables(spark, tables_dir), new_output_dir(spark, "archive_old_months"))
    archive.archive_old_months(ledger, ARCHIVE_BEFORE)
    return archive.store_overview(ledger)


def append_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the 2025-07-01 batch and refresh the stored summary for its months."""
    db = load_tables(spark, tables_dir)
    stored, batch = append.split_by_time(db.card_txns, BATCH_SPLIT)
    return append.append_and_refresh(db, stored, batch, new_output_dir(spark, "append_and_refresh"))


def scale_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grow the payment table to twice its distinct size plus one, for load tests."""
    db = load_tables(spark, tables_dir)
    target = 2 * db.card_txns.select("transaction_id").distinct().count() + 1
    return append.write_scaled(db, target, new_output_dir(spark, "scale_transactions"))


def nightly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suites.nightly_reports(load_tables(spark, tables_dir), new_output_dir(spark, "nightly_reports"))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suites.dashboard_refresh(load_tables(spark, tables_dir), new_output_dir(spark, "dashboard_refresh"))


def dashboard_after_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the analysts' decisions and refresh every panel that shows alerts."""
    return suites.dashboard_after_reviews(load_tables(spark, tables_dir),
                                          new_output_dir(spark, "dashboard_after_reviews"))


REVIEWED_AT = datetime(2026, 1, 1)


def apply_reviews_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the decisions as of 2026-01-01, refresh the alert panels, return the workflow report."""
    return suites.apply_reviews_and_refresh(load_tables(spark, tables_dir),
                                            new_output_dir(spark, "apply_reviews_and_refresh"), REVIEWED_AT)


def evaluate_fraud_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suites.evaluate_fraud_signals(load_tables(spark, tables_dir), new_output_dir(spark, "evaluate_fraud_signals"))


def build_fraud_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one training row per payment by month; returns the rows read back."""
    path = f"{new_output_dir(spark, 'build_fraud_features')}/fraud_features"
    return storage.write_features_by_month(load_tables(spark, tables_dir), path).drop("month")


def fraud_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from payments before 2025-07-01 and score those from then on."""
    return scoring.score_new_payments(load_tables(spark, tables_dir), new_output_dir(spark, "fraud_score_model"), BATCH_SPLIT)


def group_fraud_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suites.group_fraud_cases(load_tables(spark, tables_dir), new_output_dir(spark, "group_fraud_cases"))


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.impossible_travel(load_tables(spark, tables_dir))


def investigation_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suites.investigation_suite(load_tables(spark, tables_dir),
                                      new_output_dir(spark, "investigation_suite"))


def _txn_stream(spark: SparkSession, tables_dir: str):
    return flows.stored_table_stream(spark, tables_dir, S.CARD_TXNS)


def _ingest(spark: SparkSession, tables_dir: str, job: str) -> str:
    db = load_tables(spark, tables_dir)
    out = new_output_dir(spark, job)
    flows.start_payment_ingest(_txn_stream(spark, tables_dir), db.cards, db.merchants, db.fraud_alerts, out)
    return out


def stream_ingest_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream card_txns into a payment store; returns the store after the stream is consumed."""
    return flows.read_ingested(spark, _ingest(spark, tables_dir, "stream_ingest_txns"))


def stream_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream card_txns and return the alerts opened for accepted fraud payments."""
    return flows.read_stream_alerts(spark, _ingest(spark, tables_dir, "stream_fraud_alerts"))


def stream_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = load_tables(spark, tables_dir)
    out = new_output_dir(spark, "stream_monthly_summary")
    flows.start_monthly_summary(_txn_stream(spark, tables_dir), db.merchants, out)
    return flows.read_monthly_summary(spark, out)


def stream_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = load_tables(spark, tables_dir)
    out = new_output_dir(spark, "stream_kpis")
    flows.start_kpis(_txn_stream(spark, tables_dir), out)
    return flows.read_kpis(spark, out, db.fraud_alerts)


def stream_alert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = load_tables(spark, tables_dir)
    out = new_output_dir(spark, "stream_alert_reviews")
    decisions = flows.stored_table_stream(spark, tables_dir, S.ALERT_REVIEWS)
    flows.start_review_stream(decisions, db.fraud_alerts, out)
    return flows.read_review_outcomes(spark, out)


def stream_card_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream card_txns and return the bursts of payments on one card after the stream is consumed."""
    out = new_output_dir(spark, "stream_card_bursts")
    bursts.start_card_bursts(_txn_stream(spark, tables_dir), out)
    return bursts.read_card_bursts(spark, out)
