import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from payscope import schema as S
from payscope.operators import reports
from payscope.plans import append, suites
from payscope.sources.tables import Tables, load_tables
from tests.oracle import assert_same

DISTINCT_TXNS_SQL = "SELECT DISTINCT * FROM card_txns"


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_append_batch_matches_sql(spark, request, tmp_path, scale):
    folder = request.getfixturevalue(scale)
    db = load_tables(spark, folder)
    stored, batch = append.split_by_time(db.card_txns, dt.datetime(2025, 7, 1))
    got = append.append_transaction_batch(db, stored, batch, str(tmp_path / "store"))
    assert_same(got, folder, append.APPEND_TRANSACTION_BATCH_SQL)
    accepted = spark.read.parquet(str(tmp_path / "store" / "card_txns"))
    assert accepted.count() == got.where("status = 'ACCEPTED'").count()


def test_append_and_refresh_matches_sql(spark, odd, tmp_path):
    db = load_tables(spark, odd)
    stored, batch = append.split_by_time(db.card_txns, dt.datetime(2025, 7, 1))
    got = append.append_and_refresh(db, stored, batch, str(tmp_path / "store"))
    assert_same(got, odd, append.APPEND_AND_REFRESH_SQL)


def test_batches_go_into_one_store(spark, tmp_path):
    D, day = Decimal, lambda month: dt.datetime(2024, month, 5)
    frame = lambda rows, name: spark.createDataFrame(rows, S.SCHEMAS[name])
    txn = lambda i, month=1, card=1, merchant=1, amount="5.00", chip=None, fraud=False: (
        i, card, merchant, day(month), D(amount) if amount else None, chip, fraud, False)
    db = Tables(spark, cards=frame([(1, 1, 0, "Visa", "Credit", "****0000", None, True, None)], S.CARDS),
                merchants=frame([(1, "Shop", None, "NY", None, 5411)], S.MERCHANTS),
                fraud_alerts=frame([(7, 1, "OPEN", None, None, day(1))], S.FRAUD_ALERTS))
    stored, store = frame([txn(1, fraud=True), txn(2, month=2)], S.CARD_TXNS), str(tmp_path / "store")
    insert = lambda rows: {r.transaction_id: (r.status, r.alert_id) for r in append.append_transaction_batch(
        db, stored, frame(rows, S.CARD_TXNS), store).collect()}
    assert insert([txn(1), txn(10, fraud=True), txn(10, fraud=True), txn(11, amount=None), txn(12, amount="0.00"),
                   txn(13, chip="Magnet"), txn(14, card=9), txn(15, merchant=9), txn(16)]) == {
        1: ("duplicate_key", None), 10: ("ACCEPTED", 8), 11: ("not_null", None), 12: ("amount_nonzero", None),
        13: ("use_chip_enum", None), 14: ("unknown_card", None), 15: ("unknown_merchant", None), 16: ("ACCEPTED", None)}
    assert insert([txn(10, fraud=True), txn(20, fraud=True), txn(19, fraud=True)]) == {
        10: ("duplicate_key", None), 19: ("ACCEPTED", 9), 20: ("ACCEPTED", 10)}
    summary = append.append_and_refresh(db, stored, frame([txn(30, month=2, fraud=True), txn(20)], S.CARD_TXNS), store)
    assert [(r.month, r.txn_count, r.fraud_count) for r in summary.collect()] == [(dt.date(2024, 2, 1), 2, 1)]
    alerts = spark.read.parquet(f"{store}/fraud_alerts").orderBy("alert_id").collect()
    assert [(r.alert_id, r.transaction_id) for r in alerts] == [(8, 10), (9, 19), (10, 20), (11, 30)]
    assert os.listdir(f"{store}/monthly_summary").count("month=2024-01-01") == 0  # untouched months are not computed
    assert append.append_and_refresh(db, stored, frame([txn(30)], S.CARD_TXNS), store).count() == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_scale_matches_sql(spark, request, tmp_path, scale):
    folder = request.getfixturevalue(scale)
    db = load_tables(spark, folder)
    n = db.card_txns.select("transaction_id").distinct().count()
    got = append.write_scaled(db, 2 * n + 1, str(tmp_path / "grown"))
    assert got.count() == 2 * n + 1
    assert_same(got, folder, append.SCALE_TRANSACTIONS_SQL)


def test_scale_edge_cases(spark):
    import datetime as d
    from decimal import Decimal

    from payscope import schema as S
    from payscope.sources.tables import Tables
    rows = [(i, 1, 1, d.datetime(2024, 1, 1), Decimal("1.00"), None, False, False) for i in (10, 20, 30)]
    db = Tables(spark, card_txns=spark.createDataFrame(rows, S.SCHEMAS[S.CARD_TXNS]))
    grown = append.scale_transactions(db, 8).orderBy("transaction_id").collect()
    assert [r.transaction_id for r in grown] == [10, 20, 30, 31, 32, 33, 34, 35]
    assert grown[3].txn_timestamp == d.datetime(2024, 1, 2, 0, 1)
    assert append.scale_transactions(db, 2).count() == 3
    empty = Tables(spark, card_txns=spark.createDataFrame([], S.SCHEMAS[S.CARD_TXNS]))
    with pytest.raises(ValueError):
        append.scale_transactions(empty, 5)


def test_suites_count_each_report(spark, sf001, tmp_path):
    db = load_tables(spark, sf001)
    nightly = {r.report: r.result_rows for r in suites.nightly_reports(db, str(tmp_path / "n")).collect()}
    assert nightly["monthly_fraud_summary"] == reports.monthly_fraud_summary(db).count()
    assert nightly["spend_spikes"] == reports.spend_spikes(db).count()
    assert len(nightly) == 9
    panels = {r.panel: r.result_rows for r in suites.dashboard_refresh(db, str(tmp_path / "d")).collect()}
    assert panels["dashboard_kpis"] == 1 and panels["latest_monthly_summary"] == 15
    inv = {r.report: r.result_rows for r in suites.investigation_suite(db, str(tmp_path / "i")).collect()}
    assert set(inv) == {"activity_profile", "card_history", "merchant_history", "recent_fraud",
                        "monthly_state_report", "open_alert_queue"}
    assert inv["merchant_history"] == 100


@pytest.mark.parametrize("suite,sql", [
    (suites.nightly_reports, suites.NIGHTLY_REPORTS_SQL),
    (suites.dashboard_refresh, suites.DASHBOARD_REFRESH_SQL),
    (suites.investigation_suite, suites.INVESTIGATION_SUITE_SQL),
], ids=["nightly", "dashboard", "investigation"])
def test_suites_match_sql(spark, odd, tmp_path, suite, sql):
    assert_same(suite(load_tables(spark, odd), str(tmp_path / "out")), odd, sql)


def _scanned_rows(df) -> int:
    """Rows the file scans of an executed query produced (after row-group skipping)."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    rows = 0
    for i in range(leaves.size()):
        node = leaves.apply(i)
        if "Scan" in node.nodeName():
            rows += node.metrics().apply("numOutputRows").value()
    return rows


def test_reviewed_alerts_leave_the_open_queue(spark, tmp_path):
    # Made-up alerts and one made-up decision.
    day, frame = dt.datetime(2024, 1, 5), lambda rows, name: spark.createDataFrame(rows, S.SCHEMAS[name])
    db = Tables(
        spark, cards=frame([(1, 1, 0, "Visa", "Credit", "****0000", None, True, None)], S.CARDS),
        merchants=frame([(1, "Shop", None, "NY", None, 5411)], S.MERCHANTS),
        cardholders=frame([(1, *[None] * (len(S.SCHEMAS[S.CARDHOLDERS]) - 1))], S.CARDHOLDERS),
        merchant_categories=frame([], S.MERCHANT_CATEGORIES),
        card_txns=frame([(i, 1, 1, day, Decimal("5.00"), None, True, False) for i in (1, 2)], S.CARD_TXNS),
        fraud_alerts=frame([(i, i, "OPEN", None, None, day) for i in (1, 2)], S.FRAUD_ALERTS),
        alert_reviews=spark.createDataFrame([(1, 2, "ann", "CONFIRMED", day)],
                                            "seq long, alert_id long, reviewer string, decision string, decided_at timestamp_ntz"))
    out = str(tmp_path / "panels")
    rows = {r.panel: r.result_rows for r in suites.dashboard_after_reviews(db, out).collect()}
    assert rows["open_alert_queue"] == 1 and rows["alert_queue"] == 2
    assert [r.alert_id for r in spark.read.parquet(f"{out}/open_alert_queue.parquet").collect()] == [1]
    assert spark.read.parquet(f"{out}/dashboard_kpis.parquet").first().open_alerts == 1


def test_loaded_tables_have_statistics_for_the_planner(spark, odd, tmp_path):
    from payscope.plans import load

    out = str(tmp_path / "load-1")
    written = {r.table_name: r.written for r in load.load_typed_tables(load_tables(spark, odd), out).collect()}
    spark.conf.set("spark.sql.cbo.enabled", "true")
    try:
        for name in ("card_txns", "cards"):
            plan = spark.table(f"{load.catalog_name(out)}.{name}")._jdf.queryExecution().optimizedPlan()
            assert int(plan.stats().rowCount().get()) == spark.read.parquet(f"{out}/{name}.parquet").count() >= written[name]
    finally:
        spark.conf.unset("spark.sql.cbo.enabled")
