"""Label maturity, input checks, retraining triggers and campaign results."""

import datetime as dt

import pytest

from churnlens.operators import maturity, monitoring
from churnlens.plans import campaigns, lifecycle_sql as ref, monitoring as mjobs, training
from tests.compare import assert_same_rows

CASES = [
    (mjobs.label_maturity, ref.LABEL_MATURITY_SQL),
    (mjobs.feature_drift_by_segment, ref.FEATURE_DRIFT_BY_SEGMENT_SQL),
    (mjobs.serving_skew, ref.SERVING_SKEW_SQL),
    (mjobs.retrain_triggers, ref.RETRAIN_TRIGGERS_SQL),
    (campaigns.retention_uplift, ref.RETENTION_UPLIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir).collect(), duck.execute(sql).fetchall())


def _at(day):
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


def test_late_and_corrected_purchases_change_early_labels(spark):
    old, rebuy = dt.date(2024, 1, 5), dt.date(2024, 2, 10)
    rows = [
        # Rebuys in the horizon, but that order arrives 20 days after its end.
        (1, "1-1", old, 5.0, _at("2024-01-06")), (1, "1-2", rebuy, 5.0, _at("2024-03-22")),
        # The only purchase arrives late.
        (2, "2-1", old, 5.0, _at("2024-03-10")),
        # A correction moves the rebuy before the horizon.
        (3, "3-1", old, 5.0, _at("2024-01-06")), (3, "3-2", rebuy, 5.0, _at("2024-02-11")),
        (3, "3-2", dt.date(2024, 1, 10), 5.0, _at("2024-03-22")),
        # A later version without an amount takes the order away.
        (4, "4-1", old, 5.0, _at("2024-01-06")), (4, "4-1", old, None, _at("2024-03-22")),
    ]
    purchases = spark.createDataFrame(rows + rows[:1], "user_id bigint, order_id string, order_date date, "
                                                       "amount double, ingested_at timestamp")
    got = maturity.label_maturity(purchases, [dt.date(2023, 1, 1), dt.date(2024, 2, 1)], [0, 30]).collect()
    by_key = {(r.snapshot_date.isoformat(), r.wait_days): tuple(r)[2:] for r in got}
    assert by_key == {
        ("2023-01-01", 0): (0, 0, 0, None, None), ("2023-01-01", 30): (0, 0, 0, None, None),
        ("2024-02-01", 0): (3, 1, 2, pytest.approx(2 / 3), pytest.approx(2 / 3)),
        ("2024-02-01", 30): (3, 0, 0, pytest.approx(2 / 3), pytest.approx(2 / 3))}


def test_serving_skew_compares_with_the_request_day(spark):
    day = dt.date(2025, 3, 10)
    log = spark.createDataFrame(
        [(_at("2025-03-10"), 1, "v1", 2, 30.0, 4, 100), (_at("2025-03-10"), 2, "v1", 1, 1.0, 1, 1)],
        "logged_at timestamp, user_id bigint, model_version string, freq_180 bigint, spend_total double, "
        "recency_days bigint, tenure_days bigint")
    orders = spark.createDataFrame([(1, dt.date(2025, 3, 1), 10.0), (1, dt.date(2025, 3, 5), 15.0),
                                    (1, dt.date(2025, 3, 11), 99.0), (2, dt.date(2025, 3, 11), 1.0)],
                                   "user_id bigint, order_date date, amount double")
    users = spark.createDataFrame([(1, day - dt.timedelta(days=100))], "user_id bigint, signup_date date")
    got = {r.feature: tuple(r)[3:] for r in monitoring.serving_skew(log, orders, users).collect()}
    assert got == {"freq_180": (2, 1, 0, 2.0, 2.0, 0.0), "spend_total": (2, 1, 1, 30.0, 25.0, 5.0),
                   "recency_days": (2, 1, 1, 4.0, 5.0, 1.0), "tenure_days": (2, 1, 0, 100.0, 100.0, 0.0)}


def test_cadence_follows_a_model_over_later_months(spark, sf_dir):
    rows = training.retraining_cadence(spark, sf_dir, [dt.date(2025, 3, 1)], candidates=("LogReg",)).collect()
    assert sorted((r.test_snapshot, r.age_months) for r in rows) == [(dt.date(2025, 4, 1), 1), (dt.date(2025, 5, 1), 2)]
    assert all(0 < r.churners < r.customers and 0.5 < r.roc_auc <= 1 for r in rows)
