"""The ingestion and feature jobs agree with their reference SQL."""

import pytest

from churnlens.plans import features as jobs
from churnlens.plans import features_sql as ref
from tests.compare import assert_same_rows

CASES = [
    ("ingest_users", ref.INGEST_USERS_SQL),
    ("ingest_orders", ref.INGEST_ORDERS_SQL),
    ("customer_aggregates", ref.CUSTOMER_AGGREGATES_SQL),
    ("rebuyers", ref.REBUYERS_SQL),
    ("churn_labels", ref.CHURN_LABELS_SQL),
    ("churn_labels_exclusive", ref.CHURN_LABELS_EXCLUSIVE_SQL),
    ("category_spend", ref.CATEGORY_SPEND_SQL),
    ("category_shares", ref.CATEGORY_SHARES_SQL),
    ("tenure_arpu", ref.TENURE_ARPU_SQL),
    ("learn_dummy_levels", ref.LEARN_DUMMY_LEVELS_SQL),
    ("build_feature_table", ref.BUILD_FEATURE_TABLE_SQL),
    ("point_in_time_features", ref.POINT_IN_TIME_FEATURES_SQL),
    ("monthly_feature_snapshots", ref.MONTHLY_FEATURE_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql):
    got = getattr(jobs, name)(spark, sf_dir).collect()
    assert_same_rows(got, duck.execute(sql).fetchall())


def test_churn_rate_by_month(spark, sf_dir, duck):
    from churnlens.plans import quality
    got = quality.churn_rate_by_month(spark, sf_dir).collect()
    assert_same_rows(got, duck.execute(ref.CHURN_RATE_BY_MONTH_SQL).fetchall())


def test_feature_scales(spark, sf_dir, duck):
    from churnlens.plans import training
    got = training.feature_scales(spark, sf_dir).collect()
    assert_same_rows(got, duck.execute(ref.FEATURE_SCALES_SQL).fetchall())


def test_stream_ingest_equals_ingest_sql(spark, sf_dir, duck):
    from churnlens.streaming import orders
    got = orders.stream_ingest_orders(spark, sf_dir).collect()
    assert_same_rows(got, duck.execute(ref.INGEST_ORDERS_SQL).fetchall())
