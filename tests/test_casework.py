import datetime as dt
from decimal import Decimal

import pytest

from payscope import schema as S
from payscope.operators import casework
from payscope.sources.tables import Tables, load_tables
from tests.oracle import assert_same

CASES = [(casework.common_compromise_points, casework.COMMON_COMPROMISE_POINTS_SQL), (casework.customer_profile, casework.CUSTOMER_PROFILE_SQL)]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(load_tables(spark, folder)), folder, sql)


def test_exposure_window_by_hand(spark):
    fraud_at = dt.datetime(2024, 6, 1, 12)
    since, minute = fraud_at - dt.timedelta(days=90), dt.timedelta(minutes=1)
    paid = [(1, 1, since, False), (1, 2, since - minute, False), (1, 3, fraud_at - minute, False), (1, 4, fraud_at, True),
            (1, 4, fraud_at + minute, True), (2, 1, fraud_at, False), (2, 1, fraud_at, False), (1, 1, since + minute, False),
            (3, 3, fraud_at - minute, True), (3, 1, fraud_at - 2 * minute, False)]
    rows = [(i, card, merchant, at, Decimal("5.00"), None, fraud, False) for i, (card, merchant, at, fraud) in enumerate(paid)]
    db = Tables(spark, card_txns=spark.createDataFrame(rows, S.SCHEMAS[S.CARD_TXNS]),
                merchants=spark.createDataFrame([(1, "Shop", None, None, None, 1)], S.SCHEMAS[S.MERCHANTS]))
    found = {r.merchant_id: tuple(r)[1:] for r in casework.common_compromise_points(db).collect()}
    assert found == {1: ("Shop", 2, 3, Decimal("66.67")), 3: (None, 1, 2, Decimal("50.00"))}


def test_a_second_alert_changes_open_alerts_only(spark):
    at = dt.datetime(2024, 1, 1)
    money = [(1, 1, Decimal("9.00"), True), (1, 1, Decimal("9.00"), True), (2, 1, Decimal("-2.00"), False), (3, 2, Decimal("4.00"), False),
             (4, 99, Decimal("1.00"), False)]
    rows = [(i, card, 1, at, amount, None, fraud, False) for i, card, amount, fraud in money]
    card = lambda i, owner: (i, owner, 0, "Visa", "Credit", None, None, True, None)
    owner = lambda i: (i, *[None] * 10)
    alert = lambda i: (i, 1, "OPEN", None, None, at)
    db = Tables(spark, card_txns=spark.createDataFrame(rows, S.SCHEMAS[S.CARD_TXNS]),
                cards=spark.createDataFrame([card(1, 7), card(2, 7), card(3, 8)], S.SCHEMAS[S.CARDS]),
                cardholders=spark.createDataFrame([owner(7), owner(8), owner(9)], S.SCHEMAS[S.CARDHOLDERS]))
    for alerts in ([alert(1)], [alert(1), alert(2)]):
        with_alerts = db.replace(fraud_alerts=spark.createDataFrame(alerts, S.SCHEMAS[S.FRAUD_ALERTS]))
        found = {r.customer_id: tuple(r)[1:] for r in casework.customer_profile(with_alerts).collect()}
        zero = Decimal("0.00")
        assert found == {7: (2, 3, Decimal("13.00"), Decimal("-2.00"), 1, len(alerts), at, at),
                         8: (1, 0, zero, zero, 0, 0, None, None), 9: (0, 0, zero, zero, 0, 0, None, None)}
