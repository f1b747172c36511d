"""Stores that change in one step: batches of payments and the archive.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from payscope import schema as S
from payscope.plans import append, archive
from payscope.sources.tables import Tables
from tests.oracle import assert_same


def frame(spark, rows, name):
    return spark.createDataFrame(rows, S.SCHEMAS[name])


def txn(i, day=dt.datetime(2024, 1, 5), fraud=False, card=1):
    return (i, card, 1, day, Decimal("5.00"), None, fraud, False)


@pytest.fixture(scope="module")
def shop(spark):
    return Tables(spark, cards=frame(spark, [(1, 1, 0, "Visa", "Credit", "****0000", None, True, None)], S.CARDS),
                  merchants=frame(spark, [(1, "Shop", None, "NY", None, 5411)], S.MERCHANTS),
                  fraud_alerts=frame(spark, [], S.FRAUD_ALERTS))


def test_months_cut_in_the_middle(spark, shop, tmp_path):
    rows = [txn(1, dt.datetime(2024, 1, 14)), txn(2, dt.datetime(2024, 1, 15)), txn(3, dt.datetime(2023, 5, 1), True)]
    alerts = [(1, 3, "OPEN", None, None, dt.datetime(2023, 5, 1)), (2, 77, "OPEN", None, None, dt.datetime(2020, 1, 1))]
    store = archive.open_live_store(shop.replace(card_txns=frame(spark, rows, S.CARD_TXNS),
                                                 fraud_alerts=frame(spark, alerts, S.FRAUD_ALERTS)), str(tmp_path))
    assert archive.archive_old_months(store, dt.datetime(2024, 1, 15)) == 1
    ids = lambda part, table, key: sorted(r[key] for r in archive.read_store(store, part, table).collect())
    assert ids("archive", S.CARD_TXNS, "transaction_id") == [1] and ids("live", S.CARD_TXNS, "transaction_id") == [2, 3]
    assert ids("archive", S.FRAUD_ALERTS, "alert_id") == [] and ids("live", S.FRAUD_ALERTS, "alert_id") == [1, 2]
