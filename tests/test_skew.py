"""Plans must survive one payment replayed into a third of all rows."""

import datetime as dt
from decimal import Decimal

from payscope import schema as S
from payscope.operators import quality, reports
from payscope.sources.tables import Tables


def _skewed(spark):
    base = [(i, i % 7, 1 + i % 3, dt.datetime(2024, 1 + i % 12, 1), Decimal("2.50"), None, i % 5 == 0, False)
            for i in range(1, 2001)]
    hot = [base[0]] * 1000
    return spark.createDataFrame(base + hot, S.SCHEMAS[S.CARD_TXNS]).repartition(8)


def _partial_before_exchange(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    below = "\n".join(lines[first_exchange:])
    return "partial_" in below or "HashAggregate(keys=[transaction_id" in below


def test_replay_hot_group_counts_once(spark):
    txns = _skewed(spark)
    merchants = spark.createDataFrame([(k, f"m{k}", None, "NY", None, 5411) for k in (1, 2, 3)],
                                      S.SCHEMAS[S.MERCHANTS])
    db = Tables(spark, card_txns=txns, merchants=merchants)
    summary = reports.monthly_fraud_summary(db)
    assert sum(r.txn_count for r in summary.collect()) == 2000
    checked = quality.validate_rows(S.CARD_TXNS, txns)
    assert checked.count() == 2000
    assert _partial_before_exchange(reports.payments(db, "amount"))
    assert _partial_before_exchange(checked)
