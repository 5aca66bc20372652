"""Monitoring and quality jobs agree with their reference SQL."""

import pytest

from churnlens.plans import monitoring as mjobs
from churnlens.plans import monitoring_sql as ref
from churnlens.plans import quality as qjobs
from churnlens.plans import scoring as sjobs
from tests.compare import assert_same_rows

CASES = [
    (mjobs.availability, ref.AVAILABILITY_SQL),
    (mjobs.latency_summary, ref.LATENCY_SUMMARY_SQL),
    (mjobs.error_rate, ref.ERROR_RATE_SQL),
    (mjobs.service_health_report, ref.SERVICE_HEALTH_REPORT_SQL),
    (mjobs.prediction_log_dedup, ref.PREDICTION_LOG_DEDUP_SQL),
    (mjobs.attach_outcomes, ref.ATTACH_OUTCOMES_SQL),
    (mjobs.performance_by_period, ref.PERFORMANCE_BY_PERIOD_SQL),
    (mjobs.score_distribution_drift, ref.SCORE_DISTRIBUTION_DRIFT_SQL),
    (mjobs.category_mix_drift, ref.CATEGORY_MIX_DRIFT_SQL),
    (qjobs.feature_table_validation, ref.FEATURE_TABLE_VALIDATION_SQL),
    (qjobs.churn_rate_by_segment, ref.CHURN_RATE_BY_SEGMENT_SQL),
    (qjobs.orders_quality_report, ref.ORDERS_QUALITY_REPORT_SQL),
    (mjobs.numeric_drift, ref.NUMERIC_DRIFT_SQL),
    (mjobs.categorical_drift, ref.CATEGORICAL_DRIFT_SQL),
    (mjobs.drift_report, ref.DRIFT_REPORT_SQL),
    (mjobs.live_input_drift, ref.LIVE_INPUT_DRIFT_SQL),
    (mjobs.model_performance_report, ref.MODEL_PERFORMANCE_REPORT_SQL),
    (mjobs.retrain_signals, ref.RETRAIN_SIGNALS_SQL),
    (mjobs.calibration_by_band, ref.CALIBRATION_BY_BAND_SQL),
    (sjobs.score_customer_base, ref.SCORE_CUSTOMER_BASE_SQL),
    (sjobs.top_risk_customers, ref.TOP_RISK_CUSTOMERS_SQL),
    (sjobs.bundle_comparison, ref.BUNDLE_COMPARISON_SQL),
    (sjobs.backtest_bundle, ref.BACKTEST_BUNDLE_SQL),
    (sjobs.load_bundle, ref.LOAD_BUNDLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    got = job(spark, sf_dir).collect()
    assert_same_rows(got, duck.execute(sql).fetchall())


def test_latency_p95_approx_rank_error(spark, sf_dir, duck):
    import math
    got = {(r.hour, r.endpoint): r for r in mjobs.latency_p95_approx(spark, sf_dir).collect()}
    rows = duck.execute("""
        SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, endpoint, list(latency_ms) AS v
        FROM (SELECT DISTINCT * FROM service_log)
        WHERE endpoint IN ('/predict', '/predict_churn') AND latency_ms IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(rows) == len(got)
    for hour, endpoint, vals in rows:
        r = got[(hour, endpoint)]
        m = len(vals)
        assert r.requests == m and r.p95_latency_ms in vals
        assert sum(v < r.p95_latency_ms for v in vals) <= math.ceil(0.96 * m)
        assert sum(v <= r.p95_latency_ms for v in vals) >= math.floor(0.94 * m)
