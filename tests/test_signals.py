import datetime as dt
from decimal import Decimal

import pytest

from payscope import schema as S
from payscope.plans import suites
from payscope.sources.tables import load_tables
from tests.oracle import assert_same

NOON = dt.datetime(2024, 3, 1, 12)
minutes = lambda n: dt.timedelta(minutes=n)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def paid(spark, rows):
    """Payments from (id, card, merchant, time, fraud)."""
    return spark.createDataFrame([(i, card, shop, at, Decimal("5.00"), "Chip Transaction", fraud, False) for i, card, shop, at, fraud in rows],
                                 S.SCHEMAS[S.CARD_TXNS])


def test_reviews_reach_every_panel(spark, folder, tmp_path):
    db, out = load_tables(spark, folder), str(tmp_path / "out")
    assert_same(suites.apply_reviews_and_refresh(db, out, dt.datetime(2026, 1, 1)), folder, suites.APPLY_REVIEWS_AND_REFRESH_SQL)
    read = lambda name: spark.read.parquet(f"{out}/{name}.parquet")
    assert read("open_alert_queue").join(read("review_log"), "alert_id", "left_semi").count() == 0
    reviewed = db.replace(fraud_alerts=read("fraud_alerts"))
    again = suites.apply_reviews_and_refresh(reviewed, str(tmp_path / "again"), dt.datetime(2027, 1, 1))
    assert sorted(again.collect()) == sorted(read("alert_workflow_report").collect())
