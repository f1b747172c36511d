import datetime as dt
from decimal import Decimal as D

import pytest

from payscope import schema as S
from payscope.operators import quality
from payscope.sources.tables import Tables, load_tables
from tests.oracle import assert_same

CASES = {
    "check_required_columns": (quality.check_required_columns, quality.CHECK_REQUIRED_COLUMNS_SQL),
    "check_domain_rules": (quality.check_domain_rules, quality.CHECK_DOMAIN_RULES_SQL),
    "check_unique_keys": (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    "check_references": (quality.check_references, quality.CHECK_REFERENCES_SQL),
    "data_quality_report": (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_check_matches_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    job, sql = CASES[name]
    assert_same(job(load_tables(spark, folder)), folder, sql)


def _tiny(spark):
    # Made-up rows planting one violation of each kind.
    cats = spark.createDataFrame([(5411, "Grocery"), (0, "Bad code")], S.SCHEMAS[S.MERCHANT_CATEGORIES])
    holders = spark.createDataFrame(
        [(1, 17, "F", "X", "Italy", None, None, None, None, None, None),
         (2, None, "M", "Y", "NY", None, None, None, None, None, None)], S.SCHEMAS[S.CARDHOLDERS])
    cards = spark.createDataFrame(
        [(10, 1, 0, "Visa", "Credit", "****1234", "12/2030", True, None),
         (11, 1, 0, "Visa", "debit", "****9", None, True, None),
         (12, 3, 0, "Visa", "Debit", None, None, False, None)], S.SCHEMAS[S.CARDS])
    merchants = spark.createDataFrame([(100, "Shop", None, "NY", None, 5411)], S.SCHEMAS[S.MERCHANTS])
    ts = dt.datetime(2024, 5, 1)
    txns = spark.createDataFrame(
        [(1000, 10, 100, ts, D("1.00"), "Tap", False, False), (1001, 99, 100, ts, D("0"), None, True, False),
         (1001, 99, 100, ts, D("0"), None, True, False)], S.SCHEMAS[S.CARD_TXNS])
    alerts = spark.createDataFrame([(1, 1001, "CONFIRMED", None, None, ts)], S.SCHEMAS[S.FRAUD_ALERTS])
    reviews = spark.createDataFrame([], S.SCHEMAS[S.ALERT_REVIEWS])
    return Tables(spark, merchant_categories=cats, cardholders=holders, cards=cards, merchants=merchants,
                  card_txns=txns, fraud_alerts=alerts, alert_reviews=reviews)


def test_planted_violations(spark):
    db = _tiny(spark)
    req = {tuple(r) for r in quality.check_required_columns(db).collect()}
    assert req == {("cardholders", "width:state", "1")}
    dom = {tuple(r) for r in quality.check_domain_rules(db).collect()}
    assert dom == {("merchant_categories", "mcc_range", "0"), ("cardholders", "age_range", "1"),
                   ("cards", "card_type_enum", "11"), ("card_txns", "use_chip_enum", "1000"),
                   ("card_txns", "amount_nonzero", "1001"), ("fraud_alerts", "review_complete", "1")}
    uniq = {tuple(r) for r in quality.check_unique_keys(db).collect()}
    assert uniq == {("cards", "customer_id,card_index", "1,0", 2), ("card_txns", "transaction_id", "1001", 2)}
    refs = {tuple(r) for r in quality.check_references(db).collect()}
    assert refs == {("card.customer_id", 12, 3), ("transaction.card_id", 1001, 99)}


def test_validate_rows_cascades(spark):
    db = _tiny(spark)
    cards = quality.validate_rows(S.CARDS, db.cards, {S.CARDHOLDERS: db.cardholders})
    got = {r.card_id: sorted(r.reasons) for r in cards.collect()}
    assert got[10] == ["duplicate_key:customer_id,card_index"]
    assert got[11] == ["card_type_enum", "duplicate_key:customer_id,card_index"]
    assert got[12] == ["missing_parent:card.customer_id"]
    txns = quality.validate_rows(S.CARD_TXNS, db.card_txns, {S.CARDS: db.cards, S.MERCHANTS: db.merchants})
    assert txns.count() == 2  # the identical copy is kept once


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reconcile_monthly_summary_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(quality.reconcile_monthly_summary(load_tables(spark, folder)), folder,
                quality.RECONCILE_MONTHLY_SUMMARY_SQL)


def test_load_typed_tables_writes_only_clean_rows(spark, odd, tmp_path):
    from payscope.plans.load import load_typed_tables
    out = str(tmp_path / "load")
    counts = {r.table_name: (r.written, r.rejected) for r in load_typed_tables(load_tables(spark, odd), out).collect()}
    assert set(counts) == set(S.LOAD_ORDER)
    loaded = load_tables(spark, out)
    for table in S.LOAD_ORDER:
        assert loaded.table(table).count() == counts[table][0]
    assert sum(r for _, r in counts.values()) > 0
    for check in (quality.check_required_columns, quality.check_domain_rules, quality.check_references):
        assert check(loaded.replace(alert_reviews=loaded.spark.createDataFrame([], S.SCHEMAS[S.ALERT_REVIEWS]))
                     ).count() == 0
    uniq = quality.check_unique_keys(loaded.replace(
        alert_reviews=loaded.spark.createDataFrame([], S.SCHEMAS[S.ALERT_REVIEWS])))
    assert uniq.count() == 0


def test_fill_defaults_and_model_writer(spark, tmp_path):
    import datetime as d

    from payscope.operators.quality import fill_defaults
    from payscope.sources.sinks import write_model_table
    rows = spark.createDataFrame([(1, 10, 100, d.datetime(2024, 1, 1), D("5.00"))],
                                 "transaction_id long, card_id long, merchant_id long, "
                                 "txn_timestamp timestamp_ntz, amount decimal(12,2)")
    filled = fill_defaults(rows, S.CARD_TXNS, d.datetime(2024, 2, 1)).first()
    assert filled.is_fraud is False and filled.error_flag is False and filled.use_chip is None
    with pytest.raises(ValueError, match="amount"):
        fill_defaults(rows.drop("amount"), S.CARD_TXNS, d.datetime(2024, 2, 1))
    alert = fill_defaults(spark.createDataFrame([(1, 5)], "alert_id long, transaction_id long"),
                          S.FRAUD_ALERTS, d.datetime(2024, 2, 1)).first()
    assert alert.alert_status == "OPEN" and alert.created_at == d.datetime(2024, 2, 1)
    merchants = spark.createDataFrame([(1, "Shop", "", "NY", "", 5411, "extra")],
                                      "merchant_id long, merchant_name string, merchant_city string, "
                                      "merchant_state string, zip string, mcc long, other string")
    back = write_model_table(merchants, S.MERCHANTS, str(tmp_path / "m")).first()
    assert back.merchant_city is None and back.zip is None and "other" not in back.asDict()
    with pytest.raises(ValueError):
        write_model_table(merchants.drop("mcc"), S.MERCHANTS, str(tmp_path / "m2"))


def test_quality_report_quarantine(spark, tmp_path):
    db = _tiny(spark)
    out = str(tmp_path / "quarantine")
    report = {(r.check_name, r.table_name, r.rule): r.violations
              for r in quality.data_quality_report(db, quarantine_dir=out).collect()}
    assert report[("check_domain_rules", "cards", "card_type_enum")] == 1
    cards = {r.card_id: sorted(r.reasons) for r in spark.read.parquet(f"{out}/cards").collect()}
    assert cards[12] == ["missing_parent:card.customer_id"]
    txns = spark.read.parquet(f"{out}/card_txns").collect()
    assert {r.transaction_id for r in txns} == {1000, 1001}
