"""Hand-built rows for the traps of each report: rounding ties, strict tests, NULL order."""

import datetime as dt
from decimal import Decimal as D

from payscope import schema as S
from payscope.operators import alerts, dashboard, investigations, reports
from payscope.sources.tables import Tables

T0 = dt.datetime(2024, 1, 15, 10, 0)


def _txn(i, card=1, merchant=1, ts=T0, amount="10.00", fraud=False, chip="Chip Transaction", error=False):
    return (i, card, merchant, ts, D(amount), chip, fraud, error)


def _db(spark, txns, merchants=None, cards=None, holders=None, alerts_rows=None, categories=None):
    merchants = merchants or [(1, "Shop", None, "NY", None, 5411)]
    cards = cards or [(1, 1, 0, "Visa", "Credit", "****1234", "12/2030", True, D("100.00"))]
    holders = holders or [(1, 30, "F", "Town", "CA", None, None, None, D("50000.00"), None, 700)]
    return Tables(
        spark,
        card_txns=spark.createDataFrame(txns, S.SCHEMAS[S.CARD_TXNS]),
        merchants=spark.createDataFrame(merchants, S.SCHEMAS[S.MERCHANTS]),
        cards=spark.createDataFrame(cards, S.SCHEMAS[S.CARDS]),
        cardholders=spark.createDataFrame(holders, S.SCHEMAS[S.CARDHOLDERS]),
        fraud_alerts=spark.createDataFrame(alerts_rows or [], S.SCHEMAS[S.FRAUD_ALERTS]),
        merchant_categories=spark.createDataFrame(categories or [(5411, "Grocery")],
                                                  S.SCHEMAS[S.MERCHANT_CATEGORIES]))


def test_fraud_pct_is_exact_and_null_state_is_a_group(spark):
    txns = [_txn(i, fraud=i <= 201) for i in range(1, 20001)]
    txns += [_txn(30000, merchant=2)]
    merchants = [(1, "Shop", None, "NY", None, 5411), (2, "Web", None, None, None, 5411)]
    rows = {r.merchant_state: r for r in reports.monthly_fraud_summary(_db(spark, txns, merchants)).collect()}
    assert rows["NY"].fraud_pct == D("1.01") and rows["NY"].txn_count == 20000
    assert rows[None].txn_count == 1


def test_kpi_rounding_tie_and_empty_tables(spark):
    txns = [_txn(i, fraud=i <= 25) for i in range(1, 2001)]
    k = dashboard.dashboard_kpis(_db(spark, txns)).first()
    assert k.fraud_pct == D("1.3") and k.volume == D("20000.00")
    empty = dashboard.dashboard_kpis(_db(spark, [])).first()
    assert tuple(empty) == (0, 0, D("0.0"), D("0.00"), 0)


def test_trend_compares_with_previous_month_present(spark):
    txns = [_txn(1, ts=dt.datetime(2024, 1, 5), fraud=True), _txn(2, ts=dt.datetime(2024, 1, 6)),
            _txn(3, ts=dt.datetime(2024, 3, 5))]
    rows = sorted(reports.fraud_rate_trend(_db(spark, txns)).collect(), key=lambda r: r.month)
    assert rows[0].fraud_pct_change is None and rows[1].fraud_pct_change == D("-50.00")


def test_spend_spike_test_is_strict(spark):
    months = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]
    equal = [_txn(i + 1, ts=ts, amount=a) for i, (ts, a) in enumerate(zip(months, ["10.00", "10.00", "40.00"]))]
    assert reports.spend_spikes(_db(spark, equal)).count() == 0
    above = [_txn(i + 1, ts=ts, amount=a) for i, (ts, a) in enumerate(zip(months, ["10.00", "10.00", "41.00"]))]
    got = reports.spend_spikes(_db(spark, above)).collect()
    assert len(got) == 1 and got[0].avg_monthly_spend == D("20.333333")


def test_refund_only_category_and_category_without_refunds(spark):
    merchants = [(1, "A", None, "NY", None, 5411), (2, "B", None, "NY", None, 5812)]
    cats = [(5411, "Grocery"), (5812, "Dining")]
    txns = [_txn(1, merchant=1, amount="-5.00"), _txn(2, merchant=1, amount="-2.50"),
            _txn(3, merchant=2, amount="7.00")]
    rows = reports.refunds_by_category(_db(spark, txns, merchants, categories=cats)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.category_description, r.return_count, r.purchase_count, r.total_refund_amount,
            r.total_purchase_amount, r.return_rate_pct) == ("Grocery", 2, 0, D("-7.50"), None, D("100.00"))


def test_hours_to_review_and_open_alerts(spark):
    txns = [_txn(1, fraud=True, error=True), _txn(2, fraud=True)]
    a = [(1, 1, "CONFIRMED", "ann", T0 + dt.timedelta(minutes=90), T0), (2, 2, "OPEN", None, None, T0)]
    rows = {r.alert_status: r for r in reports.alert_workflow_report(_db(spark, txns, alerts_rows=a)).collect()}
    assert rows["CONFIRMED"].avg_hours_to_review == D("1.50") and rows["CONFIRMED"].alerts_with_errors == 1
    assert rows["OPEN"].avg_hours_to_review is None


def test_card_risk_groups(spark):
    txns = [_txn(1, chip=None), _txn(2, chip="Tap", fraud=True, amount="3.00"), _txn(3, chip="Tap")]
    rows = {r.use_chip: r for r in reports.card_risk_profile(_db(spark, txns)).collect()}
    assert rows[None].avg_fraud_amount is None and rows[None].total_txns == 1
    assert rows["Tap"].fraud_rate_pct == D("50.00") and rows["Tap"].avg_fraud_amount == D("3.00")


def test_decile_keeps_null_ratio_first(spark):
    holders = [(k, 30, "F", "T", "CA", None, None, None, D("1000.00") if k != 1 else D("0.00"), None, 700)
               for k in range(1, 12)]
    holders.append((12, 30, "F", "T", "CA", None, None, None, None, None, 700))
    cards = [(k, k, 0, "Visa", "Credit", "****0000", None, True, None) for k in range(1, 13)]
    txns = [_txn(k, card=k, amount=f"{k}.00") for k in range(1, 13)]
    got = reports.top_spend_to_income(_db(spark, txns, cards=cards, holders=holders)).collect()
    assert [r.customer_id for r in got] == [1, 11]
    assert got[0].spend_income_ratio is None and got[1].spend_income_ratio == D("0.0110")


def test_cross_state_needs_three_and_different_states(spark):
    merchants = [(1, "A", None, "NY", None, 5411), (2, "B", None, "TX", None, 5411), (3, "C", None, None, None, 1)]
    txns = ([_txn(i, merchant=1) for i in range(1, 4)] + [_txn(i, merchant=2) for i in range(4, 6)]
            + [_txn(i, merchant=3) for i in range(6, 10)])
    rows = reports.cross_state_fraud(_db(spark, txns, merchants)).collect()
    assert [(r.customer_home_state, r.merchant_state, r.total_txns) for r in rows] == [("CA", "NY", 3)]


def test_top_merchants_ties_and_shared_names(spark):
    merchants = [(k, "Same" if k < 3 else f"M{k}", None, "NY", None, 5411) for k in range(1, 7)]
    txns = [_txn(k, merchant=k, fraud=True) for k in range(1, 7)]
    rows = reports.top_fraud_merchants(_db(spark, txns, merchants)).orderBy("fraud_rank").collect()
    assert [r.fraud_rank for r in rows] == [1, 2, 3, 4, 5]
    assert [r.merchant_name for r in rows][:2] == ["Same", "Same"]


def test_state_report_since_mid_month(spark):
    txns = [_txn(1, ts=dt.datetime(2024, 1, 10)), _txn(2, ts=dt.datetime(2024, 1, 20)),
            _txn(3, ts=dt.datetime(2024, 2, 1))]
    rows = investigations.monthly_state_report(_db(spark, txns), dt.datetime(2024, 1, 15)).collect()
    assert sorted((r.month, r.txn_count) for r in rows) == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 1)]
    prof = investigations.activity_profile(_db(spark, txns)).first()
    assert prof.recent_start == dt.datetime(2024, 1, 10)


def test_alert_queue_puts_open_first(spark):
    txns = [_txn(1, fraud=True, ts=dt.datetime(2023, 1, 1)), _txn(2, fraud=True, ts=dt.datetime(2024, 6, 1))]
    a = [(1, 1, "OPEN", None, None, dt.datetime(2023, 1, 1)),
         (2, 2, "CONFIRMED", "ann", dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 1))]
    rows = dashboard.alert_queue(_db(spark, txns, alerts_rows=a)).collect()
    assert [r.alert_id for r in rows] == [1, 2]


def test_dismissed_alert_still_counts_as_fraud(spark):
    txns = [_txn(1, fraud=True)]
    a = [(1, 1, "DISMISSED", "ann", T0, T0)]
    db = _db(spark, txns, alerts_rows=a)
    assert reports.monthly_fraud_summary(db).first().fraud_count == 1
    assert alerts.reconcile_alerts(db).count() == 0
