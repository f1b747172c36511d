import pytest

from payscope.operators import reports
from payscope.sources.tables import load_tables
from tests.oracle import assert_same

CASES = [
    (reports.monthly_fraud_summary, reports.MONTHLY_FRAUD_SUMMARY_SQL),
    (reports.fraud_rate_trend, reports.FRAUD_RATE_TREND_SQL),
    (reports.top_fraud_merchants, reports.TOP_FRAUD_MERCHANTS_SQL),
    (reports.spend_spikes, reports.SPEND_SPIKES_SQL),
    (reports.refunds_by_category, reports.REFUNDS_BY_CATEGORY_SQL),
    (reports.alert_workflow_report, reports.ALERT_WORKFLOW_REPORT_SQL),
    (reports.card_risk_profile, reports.CARD_RISK_PROFILE_SQL),
    (reports.top_spend_to_income, reports.TOP_SPEND_TO_INCOME_SQL),
    (reports.cross_state_fraud, reports.CROSS_STATE_FRAUD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(load_tables(spark, sf001)), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_odd(spark, odd, job, sql):
    assert_same(job(load_tables(spark, odd)), odd, sql)


def test_parallel_ranking_equals_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from payscope.functions import ordinal
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    order = [F.col("g").desc(), F.col("k").asc()]
    want = [tuple(r) for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).orderBy("p").collect()]
    got = [tuple(r) for r in ordinal.rank_in_order(df, order, "p").orderBy("p").collect()]
    assert got == want
    numbered = ordinal.rank_in_order(df, order, "p", start=11).orderBy("p").collect()
    assert [tuple(r) for r in numbered] == [(*w[:2], w[2] + 10) for w in want]
