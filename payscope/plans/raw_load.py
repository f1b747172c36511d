"""Bulk load from raw exports: three text exports become the typed tables plus alerts.

Steps: read the exports as text with line numbers; check headers (nothing is
written when one is missing); build customers, cards, categories, merchants
and transactions; set aside transactions that cannot be loaded; then validate
every table against the schema's rules and write parents before children into
a fresh folder, opening one alert per written fraud payment.  A dry run stops
after the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import schema as S
from payscope.functions.arith import ratio_pct
from payscope.operators import ingest
from payscope.operators.alerts import new_alert_rows
from payscope.plans.load import load_validated
from payscope.sources.raw import is_csv, read_raw, refuse_broken_records, sample_bernoulli, sample_head, stage_raw
from payscope.sources.sinks import write_table

# Names of the written tables as the load reports them.
REPORT_NAMES = {
    S.CARDHOLDERS: "customer", S.CARDS: "card", S.MERCHANTS: "merchant",
    S.MERCHANT_CATEGORIES: "merchant_category", S.CARD_TXNS: "transaction", S.FRAUD_ALERTS: "fraud_alert",
}
REPORT_ORDER = ("customer", "card", "merchant", "merchant_category", "transaction", "fraud_alert")


@dataclass
class Prepared:
    """The tables a load would write, before the check jobs."""
    customers: DataFrame
    cards: DataFrame
    categories: DataFrame
    merchants: DataFrame
    built: DataFrame      # every transaction line, typed, with its quarantine reasons
    kept: DataFrame       # lines without reasons

    @property
    def rejected(self) -> DataFrame:
        return self.built.where(F.size("reasons") > 0)


def read_exports(spark: SparkSession, txns_path: str, users_path: str | None = None,
                 cards_path: str | None = None, stage_dir: str | None = None) -> tuple:
    """Read the exports; fail before any write on a missing header or a line break inside a field.

    With ``stage_dir``, each export is numbered once and staged there as
    Parquet (after the header check) so the build steps re-read columns, not text.
    """
    txns = read_raw(spark, txns_path)
    users = read_raw(spark, users_path) if users_path else None
    cards = read_raw(spark, cards_path) if cards_path else None
    problems = []
    for label, df, headers in (("transactions", txns, ingest.TXN_HEADERS),
                               ("users", users, ingest.USER_HEADERS), ("cards", cards, ingest.CARD_HEADERS)):
        if df is not None:
            missing = ingest.missing_headers(df, headers)
            if missing:
                problems.append(f"{label} export lacks {', '.join(missing)}")
    if problems:
        raise ValueError("; ".join(problems))
    for path in (txns_path, users_path, cards_path):
        if path and is_csv(path):
            refuse_broken_records(spark, path)
    if stage_dir:
        txns = stage_raw(spark, txns_path, f"{stage_dir}/raw_txns")
        users = stage_raw(spark, users_path, f"{stage_dir}/raw_users") if users_path else None
        cards = stage_raw(spark, cards_path, f"{stage_dir}/raw_cards") if cards_path else None
    return users, cards, txns


def prepare(raw_txns: DataFrame, lookup: DataFrame, raw_users: DataFrame | None = None,
            raw_cards: DataFrame | None = None, stage_dir: str | None = None) -> Prepared:
    """Build every table from the exports.

    With ``stage_dir``, what several later steps read is stored there once: the
    cards, the numbered merchant keys and the typed transactions.  Otherwise
    nothing is executed yet.
    """
    stored = lambda rows, name: write_table(rows, f"{stage_dir}/{name}") if stage_dir else rows
    if raw_cards is not None:
        cards = ingest.clean_raw_cards(raw_cards)
    else:
        cards = ingest.infer_cards_from_txns(raw_txns)
    cards = stored(cards, "cards")
    if raw_users is not None:
        customers = ingest.clean_raw_users(raw_users)
    elif raw_cards is not None:
        customers = ingest.infer_customers_from_cards(raw_cards)
    else:
        customers = ingest.id_only_customers(cards.select("customer_id").distinct())
    keys = stored(ingest.merchant_key_table(raw_txns), "merchant_keys")
    merchants = ingest.merchants_from_keys(keys)
    built = stored(ingest.with_quarantine(ingest.build_transactions(raw_txns, cards, keys)), "transactions")
    kept = built.where(F.size("reasons") == 0).drop("reasons")
    categories = ingest.build_merchant_categories(raw_txns, lookup)
    return Prepared(customers, cards, categories, merchants, built, kept)


def load_report(p: Prepared) -> DataFrame:
    """Counts of a prepared load and its fraud rate: the dry-run summary.

    One job: the table counts are stacked as one-row aggregates.
    """
    dec = "decimal(20,2)"

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast(dec).alias("value")).select(F.lit(name).alias("metric"), "value")

    txn = p.built.agg(
        F.count_if(F.size("reasons") == 0).alias("kept"),
        F.count_if((F.size("reasons") == 0) & F.col("is_fraud")).alias("fraud"),
        F.count_if(F.size("reasons") > 0).alias("dropped"))
    txn_rows = txn.select(F.explode(F.array(
        F.struct(F.lit("transaction").alias("metric"), F.col("kept").cast(dec).alias("value")),
        F.struct(F.lit("fraud_alert").alias("metric"), F.col("fraud").cast(dec).alias("value")),
        F.struct(F.lit("dropped").alias("metric"), F.col("dropped").cast(dec).alias("value")),
        F.struct(F.lit("fraud_rate_pct").alias("metric"),
                 F.coalesce(ratio_pct("fraud", "kept"), F.lit(0)).cast(dec).alias("value")))).alias("m")
    ).select("m.metric", "m.value")
    return (count("merchant_category", p.categories).unionByName(count("customer", p.customers))
            .unionByName(count("card", p.cards)).unionByName(count("merchant", p.merchants))
            .unionByName(txn_rows))


def _alerts_for_written(written: dict) -> DataFrame:
    from payscope.operators.alerts import number_alerts

    fraud = written[S.CARD_TXNS].where(F.col("is_fraud")).select("transaction_id", "txn_timestamp")
    return number_alerts(new_alert_rows(fraud), 0)


def write_load(spark: SparkSession, p: Prepared, out_dir: str) -> DataFrame:
    """Validate and write the prepared tables; returns (table_name, rows) with 'rejected'."""
    quarantined = p.rejected.select(F.lit(S.CARD_TXNS).alias("table_name"),
                                    F.col("transaction_id").cast("string").alias("row_key"), "reasons")
    frames = {S.MERCHANT_CATEGORIES: p.categories, S.CARDHOLDERS: p.customers, S.CARDS: p.cards,
              S.MERCHANTS: p.merchants, S.CARD_TXNS: p.kept, S.FRAUD_ALERTS: _alerts_for_written}
    counts = {r.table_name: (r.written, r.rejected)
              for r in load_validated(spark, frames, out_dir, extra_rejected=quarantined).collect()}
    dropped = spark.read.parquet(f"{out_dir}/rejected").where(F.col("table_name") == S.CARD_TXNS).count()
    rows = [(REPORT_NAMES[t], counts[t][0]) for t in S.LOAD_ORDER]
    rows.append(("rejected", dropped))
    order = {n: i for i, n in enumerate(REPORT_ORDER + ("rejected",))}
    rows.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, "table_name string, rows long")


def load_raw_exports(spark: SparkSession, txns_path: str, lookup: DataFrame, out_dir: str,
                     users_path: str | None = None, cards_path: str | None = None,
                     dry_run: bool = False, sample: str | None = None, sample_size: int = 200_000,
                     seed: int = 42) -> DataFrame:
    """Whole bulk load.  A dry run returns ``load_report`` and writes nothing.

    ``sample`` loads only part of the transactions, for a trial: 'head' takes
    the first ``sample_size`` lines, 'random' a seeded sample of the whole file.
    """
    if sample not in (None, "head", "random"):
        raise ValueError("sample must be 'head', 'random' or None")
    stage = None if dry_run else f"{out_dir}/_staged"
    users, cards, txns = read_exports(spark, txns_path, users_path, cards_path, stage)
    if sample:
        txns = sample_head(txns, sample_size) if sample == "head" else sample_bernoulli(txns, sample_size, seed)
    p = prepare(txns, lookup, users, cards, stage)
    if dry_run:
        return load_report(p)
    return write_load(spark, p, out_dir)


def _load_report_sql() -> str:
    built = ingest.BUILD_TRANSACTIONS_SQL
    quarantined = ingest.QUARANTINE_INVALID_TXNS_SQL
    return f"""
WITH b AS ({built}),
q AS ({quarantined}),
k AS (SELECT * FROM b WHERE transaction_id NOT IN (SELECT transaction_id FROM q)),
n AS (SELECT (SELECT count(*) FROM k) AS kept, (SELECT count_if(is_fraud) FROM k) AS fraud)
SELECT 'merchant_category' AS metric, CAST(count(*) AS DECIMAL(20,2)) AS value
  FROM ({ingest.BUILD_MERCHANT_CATEGORIES_SQL})
UNION ALL SELECT 'customer', CAST(count(*) AS DECIMAL(20,2)) FROM ({ingest.CLEAN_RAW_USERS_SQL})
UNION ALL SELECT 'card', CAST(count(*) AS DECIMAL(20,2)) FROM ({ingest.CLEAN_RAW_CARDS_SQL})
UNION ALL SELECT 'merchant', CAST(count(*) AS DECIMAL(20,2)) FROM ({ingest.BUILD_MERCHANTS_FROM_TXNS_SQL})
UNION ALL SELECT 'transaction', CAST(kept AS DECIMAL(20,2)) FROM n
UNION ALL SELECT 'fraud_alert', CAST(fraud AS DECIMAL(20,2)) FROM n
UNION ALL SELECT 'dropped', CAST(count(*) AS DECIMAL(20,2)) FROM q
UNION ALL SELECT 'fraud_rate_pct', CAST(CASE WHEN kept = 0 THEN 0
                                        ELSE ((2 * 10000 * fraud + kept) // (2 * kept))::DECIMAL(38,0) * 0.01 END
                                   AS DECIMAL(20,2)) FROM n
"""


LOAD_REPORT_SQL = _load_report_sql()
