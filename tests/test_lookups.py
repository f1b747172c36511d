import pytest

from payscope.operators import dashboard, investigations
from payscope.sources.tables import load_tables
from tests.oracle import assert_same


def _profile(db):
    return investigations.profile_arguments(db)


CASES = {
    "dashboard_kpis": (lambda db: dashboard.dashboard_kpis(db), dashboard.DASHBOARD_KPIS_SQL, False),
    "latest_monthly_summary": (lambda db: dashboard.latest_monthly_summary(db),
                               dashboard.LATEST_MONTHLY_SUMMARY_SQL, True),
    "alert_queue": (lambda db: dashboard.alert_queue(db), dashboard.ALERT_QUEUE_SQL, True),
    "open_alert_queue": (lambda db: dashboard.open_alert_queue(db), dashboard.OPEN_ALERT_QUEUE_SQL, True),
    "activity_profile": (lambda db: investigations.activity_profile(db),
                         investigations.ACTIVITY_PROFILE_SQL, False),
    "card_history": (lambda db: investigations.card_history(db, _profile(db)["card_id"]),
                     investigations.CARD_HISTORY_SQL, True),
    "merchant_history": (lambda db: investigations.merchant_history(db, _profile(db)["merchant_id"]),
                         investigations.MERCHANT_HISTORY_SQL, True),
    "recent_fraud": (lambda db: investigations.recent_fraud(db, _profile(db)["recent_start"]),
                     investigations.RECENT_FRAUD_SQL, True),
    "monthly_state_report": (lambda db: investigations.monthly_state_report(db, _profile(db)["recent_start"]),
                             investigations.MONTHLY_STATE_REPORT_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_lookup_matches_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    job, sql, ordered = CASES[name]
    assert_same(job(load_tables(spark, folder)), folder, sql, ordered=ordered)


def test_top_distinct_keeps_copies_once(spark):
    from pyspark.sql import functions as F

    from payscope.operators.topk import top_distinct
    rows = [(i, i // 3) for i in range(30)] + [(i, i // 3) for i in range(0, 30, 2)]
    df = spark.createDataFrame(rows, "transaction_id long, t long").repartition(5)
    got = top_distinct(df, [F.col("t").desc(), F.col("transaction_id")], 4).collect()
    assert [r.transaction_id for r in got] == [27, 28, 29, 24]


def test_top_distinct_beyond_the_rank_limit_threshold(spark):
    from pyspark.sql import functions as F

    from payscope.operators.topk import top_distinct
    rows = [(i, i // 3) for i in range(3000)] + [(i, i // 3) for i in range(0, 3000, 2)]
    df = spark.createDataFrame(rows, "transaction_id long, t long").repartition(5)
    got = [r.transaction_id for r in top_distinct(df, [F.col("t").desc(), F.col("transaction_id")], 1500).collect()]
    want = sorted(range(3000), key=lambda i: (-(i // 3), i))[:1500]
    assert got == want
