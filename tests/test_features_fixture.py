"""Point-in-time features on a small hand-built table with odd rows.

The customers and orders below are made up for the test.
"""

import datetime as dt

import pytest

from churnlens.operators import features as feat
from churnlens.operators import ingest

D = dt.date
S = D(2024, 12, 1)

USERS = [
    (1, D(2024, 1, 1), "Centro", "Tienda"), (2, D(2024, 6, 4), " norte", "WEB"),
    (3, D(2024, 12, 1), "  Sur  ", "whatsapp"), (4, D(2024, 11, 1), "Centro", "Web"),
    (5, D(2024, 3, 1), "Sur", "Tienda"), (6, D(2024, 2, 1), "Norte", "Tienda"),
    (7, D(2024, 12, 10), "Centro", "Tienda"), (7, D(2024, 12, 10), "Centro", "Tienda"),
    (8, None, None, ""),
]
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
ORDERS = [
    (1, "1-0", D(2024, 2, 1), 30.0, "Vino", 0, T0), (1, "1-1", D(2024, 11, 21), 10.0, " cerveza", 1, T0),
    (1, "1-2", D(2024, 12, 31), 99.0, "Vino", 0, T0),
    (2, "2-0", D(2024, 7, 1), 45.0, "Destilado", 0, T0), (2, "2-1", D(2024, 10, 2), 15.0, "ACCESORIO", 0, T0),
    (2, "2-2", D(2025, 1, 1), 20.0, "Vino", 1, T0),
    (3, "3-0", D(2024, 12, 1), 20.0, "Vino", 1, T0),
    (4, "4-0", D(2024, 11, 16), 0.0, "Cerveza", 0, T0),
    (5, "5-0", D(2024, 12, 15), 12.0, "Vino", 0, T0),
    (7, "7-0", D(2024, 11, 30), 5.0, "Vino", 0, T0),
    (9, "9-0", D(2024, 11, 1), 8.0, "Vino", 0, T0),
    (8, "8-0", D(2024, 11, 1), 50.0, None, None, T0),
    # a correction (later ingest) replaces the first version of 8-1
    (8, "8-1", D(2024, 11, 2), 1.0, "Vino", 0, T0),
    (8, "8-1", D(2024, 11, 2), 3.0, "Vino", 0, T0 + dt.timedelta(days=1)),
    # an invalid newest version quarantines an order even if an older one was valid
    (6, "6-0", D(2024, 5, 1), 9.0, "Vino", 0, T0),
    (None, "6-0", D(2024, 5, 1), 9.0, "Vino", 0, T0 + dt.timedelta(days=2)),
]
ORDER_SCHEMA = ("user_id long, order_id string, order_date date, amount double, category string, "
                "coupon_flag int, ingested_at timestamp")


@pytest.fixture()
def tables(spark):
    users = ingest.clean_users(spark.createDataFrame(USERS, "user_id long, signup_date date, region string, canal string"))
    orders = ingest.clean_orders(spark.createDataFrame(ORDERS, ORDER_SCHEMA))
    return users, orders


def test_cleaning(spark, tables):
    users, orders = tables
    u = {r.user_id: r for r in users.collect()}
    assert len(u) == 8 and (u[2].region, u[2].canal) == ("Norte", "Web")
    assert (u[3].region, u[3].canal) == ("Sur", "WhatsApp") and u[8].canal is None
    o = {r.order_id: r for r in orders.collect()}
    assert "6-0" not in o and o["8-1"].amount == 3.0 and o["1-1"].category == "Cerveza"
    q = {r.order_id: r.reason for r in ingest.quarantined_orders(spark.createDataFrame(ORDERS, ORDER_SCHEMA)).collect()}
    assert q == {"6-0": "missing_user"}


def _table(tables, snaps):
    users, orders = tables
    return {(r.snapshot_date, r.user_id): r for r in feat.snapshot_features(
        orders, users, snaps, 30, ["Accesorio", "Cerveza", "Destilado", "Vino"], ["Norte", "Sur"],
        ["Web", "WhatsApp"]).collect()}


@pytest.mark.parametrize("snaps", [[S], [D(2024, 11, 1), S, D(2025, 1, 1)]])
def test_snapshot_features(tables, snaps):
    t = _table(tables, snaps)
    rows = {u: r for (s, u), r in t.items() if s == S}
    assert set(rows) == {1, 2, 3, 4, 7, 8, 9}
    r1 = rows[1]
    assert (r1.freq_180, r1.spend_total, r1.coupon_rate, r1.recency_days, r1.tenure_days, r1.churn_30d) == \
        (2, 40.0, 0.5, 10, 335, 0)
    assert r1.arpu == pytest.approx(40 / (335 / 30 + 1e-9))
    assert (r1.share_Vino, r1.share_Cerveza) == (0.75, 0.25)
    r2 = rows[2]
    assert (r2.churn_30d, r2.region_Norte, r2.canal_Web, r2.share_Destilado) == (1, 1, 1, 0.75)
    r3 = rows[3]
    assert (r3.recency_days, r3.tenure_days, r3.churn_30d, r3.region_Sur, r3.canal_WhatsApp) == (0, 0, 0, 1, 1)
    assert r3.arpu == pytest.approx(20e9)
    r4 = rows[4]
    assert (r4.share_Cerveza, r4.churn_30d, r4.spend_total) == (0.0, 1, 0.0)
    assert rows[7].tenure_days == 0 and rows[7].arpu == pytest.approx(5e9)
    r9 = rows[9]
    assert (r9.signup_date, r9.tenure_days, r9.arpu, r9.region_Norte, r9.canal_Web) == (None, 0, 0.0, 0, 0)
    r8 = rows[8]
    assert (r8.freq_180, r8.spend_total, r8.coupon_rate, r8.share_Vino) == (2, 53.0, 0.0, 1.0)


def test_many_snapshots_match_single(tables):
    many = _table(tables, [D(2024, 11, 1), S, D(2025, 1, 1)])
    for s in (D(2024, 11, 1), S, D(2025, 1, 1)):
        one = _table(tables, [s])
        assert {k: r.asDict() for k, r in one.items()} == {k: r.asDict() for k, r in many.items() if k[0] == s}


def test_exclusive_labels(tables):
    _, orders = tables
    incl = {r.user_id: r.churn_30d for r in feat.churn_labels(orders, S, 30, True).collect()}
    excl = {r.user_id: r.churn_30d for r in feat.churn_labels(orders, S, 30, False).collect()}
    assert incl[3] == 0 and excl[3] == 1 and incl[1] == excl[1] == 0


def test_dummy_levels(spark, tables):
    users, _ = tables
    lv = {(r.column_name, r.level): (r.kept, r.feature_name) for r in feat.learn_dummy_levels(users).collect()}
    assert lv[("region", "Centro")] == (False, None) and lv[("canal", "WhatsApp")] == (True, "canal_WhatsApp")


def test_nan_amount_counts_as_zero(spark, tables):
    orders = ingest.clean_orders(spark.createDataFrame(
        [(1, "1-0", D(2024, 2, 1), float("nan"), "Vino", 0, T0), (1, "1-1", D(2024, 3, 1), 4.0, "Cerveza", 0, T0)], ORDER_SCHEMA))
    row = _table((tables[0], orders), [S])[S, 1]
    assert (row.freq_180, row.spend_total, row.spend_avg, row.arpu, row.share_Vino) == (2, 0, 0, 0, 0)
