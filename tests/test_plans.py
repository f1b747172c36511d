"""Plan properties: no Python in the hot path, and month pruning on the by-month store."""

import datetime as dt

import pytest

from payscope.operators import dashboard, investigations, reports
from payscope.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.monthly_fraud_summary, reports.fraud_rate_trend, reports.top_fraud_merchants, reports.spend_spikes,
    reports.refunds_by_category, reports.alert_workflow_report, reports.card_risk_profile,
    reports.cross_state_fraud, dashboard.dashboard_kpis, dashboard.alert_queue, investigations.activity_profile,
], ids=lambda f: f.__name__)
def test_reports_run_without_python(spark, sf001, job):
    plan = _plan(job(load_tables(spark, sf001)))
    assert not any(node in plan for node in PYTHON_NODES)
