"""The payment model: table names, column types, keys and relations."""

from __future__ import annotations

from pyspark.sql import types as T

MERCHANT_CATEGORIES = "merchant_categories"
CARDHOLDERS = "cardholders"
CARDS = "cards"
MERCHANTS = "merchants"
CARD_TXNS = "card_txns"
FRAUD_ALERTS = "fraud_alerts"
ALERT_REVIEWS = "alert_reviews"

# Parents before children: the order in which a load writes the tables.
LOAD_ORDER = (MERCHANT_CATEGORIES, CARDHOLDERS, CARDS, MERCHANTS, CARD_TXNS, FRAUD_ALERTS)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY = T.DecimalType(12, 2)
BALANCE = T.DecimalType(14, 2)
DEGREES = T.DecimalType(9, 6)
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    MERCHANT_CATEGORIES: _struct(("mcc", T.LongType()), ("category_description", T.StringType())),
    CARDHOLDERS: _struct(
        ("customer_id", T.LongType()), ("current_age", T.IntegerType()),
        ("gender", T.StringType()), ("city", T.StringType()), ("state", T.StringType()),
        ("zipcode", T.StringType()), ("latitude", DEGREES), ("longitude", DEGREES),
        ("yearly_income", BALANCE), ("total_debt", BALANCE), ("fico_score", T.IntegerType())),
    CARDS: _struct(
        ("card_id", T.LongType()), ("customer_id", T.LongType()), ("card_index", T.IntegerType()),
        ("card_brand", T.StringType()), ("card_type", T.StringType()),
        ("card_number_masked", T.StringType()), ("expires", T.StringType()),
        ("has_chip", T.BooleanType()), ("credit_limit", BALANCE)),
    MERCHANTS: _struct(
        ("merchant_id", T.LongType()), ("merchant_name", T.StringType()),
        ("merchant_city", T.StringType()), ("merchant_state", T.StringType()),
        ("zip", T.StringType()), ("mcc", T.LongType())),
    CARD_TXNS: _struct(
        ("transaction_id", T.LongType()), ("card_id", T.LongType()), ("merchant_id", T.LongType()),
        ("txn_timestamp", TS), ("amount", MONEY), ("use_chip", T.StringType()),
        ("is_fraud", T.BooleanType()), ("error_flag", T.BooleanType())),
    FRAUD_ALERTS: _struct(
        ("alert_id", T.LongType()), ("transaction_id", T.LongType()),
        ("alert_status", T.StringType()), ("reviewed_by", T.StringType()),
        ("reviewed_at", TS), ("created_at", TS)),
    ALERT_REVIEWS: _struct(
        ("seq", T.LongType()), ("alert_id", T.LongType()), ("reviewer", T.StringType()),
        ("decision", T.StringType()), ("decided_at", TS)),
}

# Primary key of each table.
PRIMARY_KEYS = {
    MERCHANT_CATEGORIES: "mcc",
    CARDHOLDERS: "customer_id",
    CARDS: "card_id",
    MERCHANTS: "merchant_id",
    CARD_TXNS: "transaction_id",
    FRAUD_ALERTS: "alert_id",
    ALERT_REVIEWS: "seq",
}

# Foreign keys: (relation name, child table, child column, parent table, parent column).
RELATIONS = (
    ("card.customer_id", CARDS, "customer_id", CARDHOLDERS, "customer_id"),
    ("merchant.mcc", MERCHANTS, "mcc", MERCHANT_CATEGORIES, "mcc"),
    ("transaction.card_id", CARD_TXNS, "card_id", CARDS, "card_id"),
    ("transaction.merchant_id", CARD_TXNS, "merchant_id", MERCHANTS, "merchant_id"),
    ("alert.transaction_id", FRAUD_ALERTS, "transaction_id", CARD_TXNS, "transaction_id"),
)

# Allowed texts of the enumerated columns (exact, case and spaces matter).
CARD_TYPES = ("Credit", "Debit", "Debit (Prepaid)")
ENTRY_METHODS = ("Swipe Transaction", "Chip Transaction", "Online Transaction")
ALERT_STATUSES = ("OPEN", "CONFIRMED", "DISMISSED")
REVIEW_DECISIONS = ("CONFIRMED", "DISMISSED")

# Output columns of the monthly summary shared by several jobs.
SUMMARY_SCHEMA = _struct(
    ("month", T.DateType()), ("merchant_state", T.StringType()), ("txn_count", T.LongType()),
    ("total_amount", T.DecimalType(22, 2)), ("fraud_count", T.LongType()),
    ("fraud_pct", T.DecimalType(5, 2)))
