"""Data-quality jobs: the schema's constraints checked as scans, joins and aggregates.

Parquet tables carry no NOT NULL, CHECK, key or reference constraints, so each
constraint family is a job that returns its violations.  Row rules run as one
scan per table (an array of failed rule names, exploded); key and reference
rules are aggregates and anti-joins on keys only.  ``validate_rows`` combines
them into per-row reasons, which loads use to decide what to write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope import schema as S
from payscope.session import new_output_dir
from payscope.sources import sinks
from payscope.sources.tables import Tables

CHECKED_TABLES = (S.MERCHANT_CATEGORIES, S.CARDHOLDERS, S.CARDS, S.MERCHANTS, S.CARD_TXNS, S.FRAUD_ALERTS)

# NOT NULL columns of each table (primary keys included).
NOT_NULL = {
    S.MERCHANT_CATEGORIES: ("mcc", "category_description"),
    S.CARDHOLDERS: ("customer_id",),
    S.CARDS: ("card_id", "customer_id", "card_index", "card_brand", "card_type", "has_chip"),
    S.MERCHANTS: ("merchant_id", "merchant_name", "mcc"),
    S.CARD_TXNS: ("transaction_id", "card_id", "merchant_id", "txn_timestamp", "amount", "is_fraud",
                  "error_flag"),
    S.FRAUD_ALERTS: ("alert_id", "transaction_id", "alert_status", "created_at"),
}

# Fixed-width text columns: at most this many characters, trailing spaces ignored.
WIDTH = {
    S.CARDHOLDERS: (("state", 2),),
    S.CARDS: (("expires", 7), ("card_number_masked", 8)),
    S.MERCHANTS: (("merchant_state", 2),),
}


def _between(c: str, lo, hi) -> Column:
    return F.col(c).between(lo, hi)


def domain_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, condition that must hold) for each value rule of ``table``.

    A rule whose condition is NULL (its tested value is NULL) passes.
    """
    if table == S.MERCHANT_CATEGORIES:
        return [("mcc_range", _between("mcc", 1, 9999))]
    if table == S.CARDHOLDERS:
        return [("age_range", _between("current_age", 18, 120)),
                ("latitude_range", _between("latitude", -90, 90)),
                ("longitude_range", _between("longitude", -180, 180)),
                ("income_nonnegative", F.col("yearly_income") >= 0),
                ("debt_nonnegative", F.col("total_debt") >= 0),
                ("fico_range", _between("fico_score", 300, 850))]
    if table == S.CARDS:
        return [("card_type_enum", F.col("card_type").isin(*S.CARD_TYPES)),
                ("limit_nonnegative", F.col("credit_limit") >= 0)]
    if table == S.CARD_TXNS:
        return [("amount_nonzero", F.col("amount") != 0),
                ("use_chip_enum", F.col("use_chip").isin(*S.ENTRY_METHODS))]
    if table == S.FRAUD_ALERTS:
        closed_incomplete = ((F.col("alert_status") != "OPEN")
                             & (F.col("reviewed_by").isNull() | F.col("reviewed_at").isNull()))
        return [("status_enum", F.col("alert_status").isin(*S.ALERT_STATUSES)),
                ("review_complete", ~closed_incomplete)]
    return []


def required_rules(table: str) -> list[tuple[str, Column]]:
    rules = [(f"not_null:{c}", F.col(c).isNotNull()) for c in NOT_NULL.get(table, ())]
    rules += [(f"width:{c}", F.length(F.rtrim(F.col(c))) <= n) for c, n in WIDTH.get(table, ())]
    return rules


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row fails (a NULL condition passes)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(True)), F.lit(name)) for name, ok in rules]))


def _row_violations(db: Tables, families: list[tuple[str, object]]) -> DataFrame:
    """(check_name, table_name, rule, row_key) for every failed row rule, one scan per table.

    ``families`` pairs a check name with a function giving a table's rules;
    all families of a table are evaluated in the same projection.
    """
    parts = []
    for table in CHECKED_TABLES:
        tagged = []
        for check, rules_of in families:
            tagged += [(f"{check}\u0000{name}", ok) for name, ok in rules_of(table)]
        if not tagged:
            continue
        key = S.PRIMARY_KEYS[table]
        exploded = db.table(table).select(
            F.explode(failed_rules(tagged)).alias("_tag"), F.col(key).cast("string").alias("row_key"))
        parts.append(exploded.select(
            F.split_part(F.col("_tag"), F.lit("\u0000"), F.lit(1)).alias("check_name"),
            F.lit(table).alias("table_name"),
            F.split_part(F.col("_tag"), F.lit("\u0000"), F.lit(2)).alias("rule"), "row_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_required_columns(db: Tables) -> DataFrame:
    """Rows breaking a NOT NULL or fixed-width rule: (table_name, rule, row_key)."""
    return _row_violations(db, [("check_required_columns", required_rules)]).drop("check_name")


def check_domain_rules(db: Tables) -> DataFrame:
    """Rows breaking one of the thirteen value rules: (table_name, rule, row_key)."""
    return _row_violations(db, [("check_domain_rules", domain_rules)]).drop("check_name")


UNIQUE_KEYS = (
    (S.MERCHANT_CATEGORIES, ("mcc",)),
    (S.CARDHOLDERS, ("customer_id",)),
    (S.CARDS, ("card_id",)),
    (S.CARDS, ("customer_id", "card_index")),
    (S.MERCHANTS, ("merchant_id",)),
    (S.CARD_TXNS, ("transaction_id",)),
    (S.FRAUD_ALERTS, ("alert_id",)),
    (S.FRAUD_ALERTS, ("transaction_id",)),
    (S.ALERT_REVIEWS, ("seq",)),
)


def payment_occurrences(db: Tables) -> DataFrame:
    """Per non-NULL transaction_id: how many rows hold it, and its fraud label.

    One aggregate serves both the key check of the fact table and the alert
    reconciliation, so a quality run shuffles the fact table's ids once.
    """
    return (db.card_txns.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.first("is_fraud").alias("is_fraud")))


def check_unique_keys(db: Tables, skip_fact_key: bool = False) -> DataFrame:
    """Key values held by two or more rows: (table_name, key_name, key_value, occurrences).

    ``skip_fact_key`` leaves out card_txns.transaction_id, for callers that
    check it from ``payment_occurrences``.
    """
    parts = []
    for table, cols in UNIQUE_KEYS:
        if skip_fact_key and (table, cols) == (S.CARD_TXNS, ("transaction_id",)):
            continue
        df = db.table(table)
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        counts = (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
                  .where(F.col("occurrences") >= 2))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
            F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-NULL ``fk`` values of ``child`` with no ``pk`` row in ``parent``.

    Only key values move: the child's distinct keys, and the parent keys that
    match one of them (a semi-join, broadcast when the wanted keys are small).
    Neither side's rows are shuffled, so an alert table checked against the
    fact table reads one column of the facts and shuffles almost nothing.
    """
    wanted = child.select(fk).where(F.col(fk).isNotNull()).distinct()
    present = parent.select(F.col(pk).alias(fk)).join(wanted, fk, "left_semi").distinct()
    return wanted.join(present, fk, "left_anti")


def _foreign_keys(db: Tables, child: str) -> DataFrame:
    """A row (``rel``: place in RELATIONS, ``missing_value``, ``row_key``) for each non-NULL foreign key of a table."""
    keys = F.array(*[F.struct(F.lit(i).alias("rel"), F.col(fk).cast("long").alias("missing_value"))
                     for i, (_, of, fk, _, _) in enumerate(S.RELATIONS) if of == child])
    return (db.table(child).select(F.col(S.PRIMARY_KEYS[child]).cast("long").alias("row_key"), F.explode(keys).alias("k"))
            .select("k.rel", "k.missing_value", "row_key").where("missing_value IS NOT NULL"))


def check_references(db: Tables) -> DataFrame:
    """Child rows whose foreign key has no parent: (relation, row_key, missing_value).

    The distinct keys of all child tables are stored, and parents keep only keys
    that a child names before anything of theirs is shuffled: while the stored
    keys are few enough to broadcast, the payments' ids stay where they are.
    The keys without a parent are stored too, so with few of them no child row
    is shuffled either.
    """
    path = new_output_dir(db.spark, "check_references")
    keys = reduce(DataFrame.unionAll, [_foreign_keys(db, c) for c in dict.fromkeys(r[1] for r in S.RELATIONS)])
    stored = lambda rows, name: sinks.write_table(rows, f"{path}/{name}")
    wanted = stored(keys.select("rel", "missing_value").distinct(), "wanted_keys")
    present = reduce(DataFrame.unionAll, [
        db.table(parent).select(F.lit(i).alias("rel"), F.col(pk).cast("long").alias("missing_value"))
        .join(wanted.where(F.col("rel") == i), ["rel", "missing_value"], "left_semi")
        for i, (_, _, _, parent, pk) in enumerate(S.RELATIONS)])
    missing = stored(wanted.join(present, ["rel", "missing_value"], "left_anti"), "missing_keys")
    names = F.array(*[F.lit(r[0]) for r in S.RELATIONS])
    return (keys.join(missing, ["rel", "missing_value"])
            .select(F.get(names, F.col("rel")).alias("relation"), "row_key", "missing_value").distinct())


_CHILD_OF_RELATION = {r[0]: r[1] for r in S.RELATIONS}


def write_quarantine(db: Tables, out_dir: str) -> None:
    """Write each table's failing rows, with every reason, to ``<out_dir>/<table>``.

    Reasons are those of ``validate_rows`` against the parent tables as they
    are (identical repeated rows appear once).
    """
    for table in CHECKED_TABLES:
        parents = {parent: db.table(parent) for _, child, _, parent, _ in S.RELATIONS if child == table}
        failing = validate_rows(table, db.table(table), parents).where(F.size("reasons") > 0)
        failing.write.parquet(f"{out_dir}/{table}")


def data_quality_report(db: Tables, quarantine_dir: str | None = None) -> DataFrame:
    """Violation counts per (check_name, table_name, rule) over all checks.

    With ``quarantine_dir``, the failing rows of each table are also written there.
    """
    if quarantine_dir:
        write_quarantine(db, quarantine_dir)
    rows = _row_violations(db, [("check_required_columns", required_rules),
                                ("check_domain_rules", domain_rules)]).select("check_name", "table_name", "rule")
    # The fact table's ids are aggregated once: the same rows yield both its
    # duplicate-key results and the alert reconciliation problems.
    from payscope.operators.alerts import reconcile_frame, reconcile_problems

    facts = reconcile_frame(payment_occurrences(db), db.fraud_alerts)
    tag = F.struct(F.lit("reconcile_alerts").alias("check_name"), F.lit(S.CARD_TXNS).alias("table_name"),
                   F.col("_problem").alias("rule"))
    reconcile_tags = F.transform(reconcile_problems(), lambda p: tag.withField("rule", p))
    dup_tag = F.array_compact(F.array(F.when(
        F.col("occurrences") >= 2,
        F.struct(F.lit("check_unique_keys").alias("check_name"), F.lit(S.CARD_TXNS).alias("table_name"),
                 F.lit("transaction_id").alias("rule")))))
    fact_rows = (facts.withColumn("_problem", F.lit(None).cast("string"))
                 .select(F.explode(F.concat(reconcile_tags, dup_tag)).alias("r"))
                 .select("r.check_name", "r.table_name", "r.rule"))
    uniq = check_unique_keys(db, skip_fact_key=True).select(
        F.lit("check_unique_keys").alias("check_name"), "table_name", F.col("key_name").alias("rule"))
    child = F.create_map(*[x for rel, tbl in _CHILD_OF_RELATION.items() for x in (F.lit(rel), F.lit(tbl))])
    refs = check_references(db).select(F.lit("check_references").alias("check_name"),
                                       child[F.col("relation")].alias("table_name"),
                                       F.col("relation").alias("rule"))
    return (rows.unionByName(uniq).unionByName(refs).unionByName(fact_rows)
            .groupBy("check_name", "table_name", "rule").agg(F.count(F.lit(1)).alias("violations")))


def validate_rows(table: str, df: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Identical rows once, each with ``reasons``: every rule the row breaks.

    Reasons are row rules (NOT NULL, width, value), ``duplicate_key:<key>``
    when a key value is shared with a non-identical row, and
    ``missing_parent:<relation>`` when a foreign key has no row among
    ``parents`` (the parent rows already accepted).  Rows with no reason pass.
    """
    # Identical rows are removed with partial aggregation, so even a row copied
    # millions of times reaches the shuffle only once per input partition.
    rows = df.select(*S.SCHEMAS[table].fieldNames()).distinct()
    reasons = [failed_rules(required_rules(table) + domain_rules(table))]
    for tbl, cols in UNIQUE_KEYS:
        if tbl != table:
            continue
        name = ",".join(cols)
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        dup = (rows.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= 2).select(*cols, F.lit(True).alias(f"_dup_{len(reasons)}")))
        flag = f"_dup_{len(reasons)}"
        rows = rows.join(dup, list(cols), "left")
        reasons.append(F.array_compact(F.array(F.when(F.col(flag), F.lit(f"duplicate_key:{name}")))))
    for relation, child, fk, parent, pk in S.RELATIONS:
        if child != table or not parents or parent not in parents:
            continue
        bad = missing_keys(rows, fk, parents[parent], pk)
        flag = f"_orphan_{len(reasons)}"
        rows = rows.join(bad.withColumn(flag, F.lit(True)), fk, "left")
        reasons.append(F.array_compact(F.array(F.when(F.col(flag), F.lit(f"missing_parent:{relation}")))))
    all_reasons = F.flatten(F.array(*reasons)) if len(reasons) > 1 else reasons[0]
    return rows.select(*S.SCHEMAS[table].fieldNames(), all_reasons.alias("reasons"))


# DuckDB statements stating what the checks return.
_DOMAIN_SQL = {
    S.MERCHANT_CATEGORIES: [("mcc_range", "mcc BETWEEN 1 AND 9999")],
    S.CARDHOLDERS: [("age_range", "current_age BETWEEN 18 AND 120"),
                    ("latitude_range", "latitude BETWEEN -90 AND 90"),
                    ("longitude_range", "longitude BETWEEN -180 AND 180"),
                    ("income_nonnegative", "yearly_income >= 0"),
                    ("debt_nonnegative", "total_debt >= 0"),
                    ("fico_range", "fico_score BETWEEN 300 AND 850")],
    S.CARDS: [("card_type_enum", "card_type IN ('Credit', 'Debit', 'Debit (Prepaid)')"),
              ("limit_nonnegative", "credit_limit >= 0")],
    S.CARD_TXNS: [("amount_nonzero", "amount <> 0"),
                  ("use_chip_enum", "use_chip IN ('Swipe Transaction', 'Chip Transaction', 'Online Transaction')")],
    S.FRAUD_ALERTS: [("status_enum", "alert_status IN ('OPEN', 'CONFIRMED', 'DISMISSED')"),
                     ("review_complete",
                      "NOT (alert_status <> 'OPEN' AND (reviewed_by IS NULL OR reviewed_at IS NULL))")],
}


def _sql_rows(rules: dict[str, list[tuple[str, str]]]) -> str:
    parts = []
    for table, items in rules.items():
        key = S.PRIMARY_KEYS[table]
        for name, ok in items:
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS rule, CAST({key} AS VARCHAR) AS row_key "
                         f"FROM {table} WHERE NOT coalesce({ok}, true)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n)"


_REQUIRED_SQL_RULES = {
    t: [(f"not_null:{c}", f"{c} IS NOT NULL") for c in NOT_NULL[t]]
    + [(f"width:{c}", f"length(rtrim({c}, ' ')) <= {n}") for c, n in WIDTH.get(t, ())]
    for t in CHECKED_TABLES
}

CHECK_REQUIRED_COLUMNS_SQL = _sql_rows(_REQUIRED_SQL_RULES)
CHECK_DOMAIN_RULES_SQL = _sql_rows(_DOMAIN_SQL)

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_name, "
    f"concat_ws(',', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} HAVING count(*) >= 2"
    for t, cols in UNIQUE_KEYS)

CHECK_REFERENCES_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relation, CAST(c.{S.PRIMARY_KEYS[child]} AS BIGINT) AS row_key, "
    f"CAST(c.{fk} AS BIGINT) AS missing_value FROM {child} c WHERE c.{fk} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})"
    for rel, child, fk, parent, pk in S.RELATIONS) + "\n)"


def _data_quality_report_sql() -> str:
    from payscope.operators.alerts import RECONCILE_ALERTS_SQL

    child = " ".join(f"WHEN '{rel}' THEN '{tbl}'" for rel, tbl in _CHILD_OF_RELATION.items())
    return f"""
WITH req AS ({CHECK_REQUIRED_COLUMNS_SQL}),
dom AS ({CHECK_DOMAIN_RULES_SQL}),
uni AS ({CHECK_UNIQUE_KEYS_SQL}),
ref AS ({CHECK_REFERENCES_SQL}),
rec AS ({RECONCILE_ALERTS_SQL}),
u AS (SELECT 'check_required_columns' AS check_name, table_name, rule FROM req
      UNION ALL SELECT 'check_domain_rules', table_name, rule FROM dom
      UNION ALL SELECT 'check_unique_keys', table_name, key_name FROM uni
      UNION ALL SELECT 'check_references', CASE relation {child} END, relation FROM ref
      UNION ALL SELECT 'reconcile_alerts', 'card_txns', problem FROM rec)
SELECT check_name, table_name, rule, CAST(count(*) AS BIGINT) AS violations FROM u GROUP BY 1, 2, 3
"""


DATA_QUALITY_REPORT_SQL = _data_quality_report_sql()


def reconcile_monthly_summary(db: Tables, summary: DataFrame | None = None) -> DataFrame:
    """One row comparing the monthly summary's totals with the payment table's.

    Summary rows and distinct payments are stacked into one input and reduced
    by one global aggregate.  Payments of unknown merchants are in the fact
    totals but not in the summary, so they make ``matches`` false.
    """
    from payscope.operators.reports import monthly_fraud_summary, payments

    summary = summary if summary is not None else monthly_fraud_summary(db)
    dec = "decimal(22,2)"
    s = summary.select(F.lit(True).alias("_s"), F.col("txn_count").alias("n"),
                       F.col("total_amount").cast(dec).alias("amt"), F.col("fraud_count").alias("f"))
    p = payments(db, "amount", "is_fraud").select(
        F.lit(False).alias("_s"), F.lit(1).cast("long").alias("n"), F.col("amount").cast(dec).alias("amt"),
        F.col("is_fraud").cast("long").alias("f"))
    u = s.unionByName(p)

    def total(col: str, side: bool, dtype: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_s") == side, F.col(col))), F.lit(0)).cast(dtype)

    g = u.agg(total("n", True, "long").alias("summary_txns"), total("n", False, "long").alias("fact_txns"),
              total("amt", True, dec).alias("summary_amount"), total("amt", False, dec).alias("fact_amount"),
              total("f", True, "long").alias("summary_fraud"), total("f", False, "long").alias("fact_fraud"))
    same = ((F.col("summary_txns") == F.col("fact_txns")) & (F.col("summary_amount") == F.col("fact_amount"))
            & (F.col("summary_fraud") == F.col("fact_fraud")))
    return g.withColumn("matches", same)


def _reconcile_monthly_summary_sql() -> str:
    from payscope.operators.reports import MONTHLY_FRAUD_SUMMARY_SQL

    return f"""
WITH v AS ({MONTHLY_FRAUD_SUMMARY_SQL}),
p AS (SELECT DISTINCT transaction_id, amount, is_fraud FROM card_txns),
s AS (SELECT CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS summary_txns,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS summary_amount,
             CAST(coalesce(sum(fraud_count), 0) AS BIGINT) AS summary_fraud FROM v),
f AS (SELECT CAST(count(*) AS BIGINT) AS fact_txns, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS fact_amount,
             CAST(count_if(is_fraud) AS BIGINT) AS fact_fraud FROM p)
SELECT summary_txns, fact_txns, summary_amount, fact_amount, summary_fraud, fact_fraud,
       (summary_txns = fact_txns AND summary_amount = fact_amount AND summary_fraud = fact_fraud) AS matches
FROM s, f
"""


RECONCILE_MONTHLY_SUMMARY_SQL = _reconcile_monthly_summary_sql()


# Defaults for columns a writer may omit (an explicit NULL is never replaced).
def column_defaults(table: str, now) -> dict:
    """Defaults of the columns of ``table`` that may be left out of an insert."""
    from payscope.functions.arith import ntz

    defaults = {
        S.CARDS: {"has_chip": F.lit(True)},
        S.CARD_TXNS: {"is_fraud": F.lit(False), "error_flag": F.lit(False)},
        S.FRAUD_ALERTS: {"alert_status": F.lit("OPEN"), "created_at": ntz(now)},
    }
    return defaults.get(table, {})


def fill_defaults(df: DataFrame, table: str, now) -> DataFrame:
    """Shape rows for ``table``: omitted columns get their default, or NULL when nullable.

    Raises when a NOT NULL column without a default is omitted, so such a batch
    is refused before anything is written.  Columns are cast to the table's
    types; a value that does not fit its decimal type becomes NULL and is then
    reported by the NOT NULL or range rules.
    """
    schema = S.SCHEMAS[table]
    defaults = column_defaults(table, now)
    required = set(NOT_NULL.get(table, ()))
    missing = [f.name for f in schema.fields
               if f.name not in df.columns and f.name in required and f.name not in defaults]
    if missing:
        raise ValueError(f"{table} rows lack required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
