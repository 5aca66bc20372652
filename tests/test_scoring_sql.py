"""Request scoring and streaming jobs agree with their reference SQL."""

import pytest

from churnlens.plans import monitoring_sql
from churnlens.plans import scoring as sjobs
from churnlens.plans import scoring_sql as ref
from churnlens.sources import sinks
from churnlens.streaming import scoring as stream_scoring
from churnlens.streaming import service as stream_service
from tests.compare import assert_same_rows

CASES = [
    (sjobs.align_feature_maps, ref.ALIGN_FEATURE_MAPS_SQL),
    (sjobs.feature_request_rejects, ref.FEATURE_REQUEST_REJECTS_SQL),
    (sjobs.score_feature_maps, ref.SCORE_FEATURE_MAPS_SQL),
    (sjobs.validate_records, ref.VALIDATE_RECORDS_SQL),
    (sjobs.encode_region_canal, ref.ENCODE_REGION_CANAL_SQL),
    (sjobs.assemble_feature_vectors, ref.ASSEMBLE_FEATURE_VECTORS_SQL),
    (sjobs.score_records, ref.SCORE_RECORDS_SQL),
    (stream_scoring.stream_score_feature_maps, ref.SCORE_FEATURE_MAPS_SQL),
    (stream_scoring.stream_score_records, ref.SCORE_RECORDS_SQL),
    (stream_service.stream_service_metrics, monitoring_sql.STREAM_SERVICE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    got = job(spark, sf_dir).collect()
    assert_same_rows(got, duck.execute(sql).fetchall())


def test_rerun_logs_each_request_once(spark, sf_dir):
    sjobs.score_records(spark, sf_dir)
    sjobs.score_records(spark, sf_dir)
    from churnlens.session import warehouse
    log = sinks.read_written(spark, f"{warehouse(spark, sf_dir)}/typed_scoring/prediction_log")
    assert log.count() == log.select("request_id").distinct().count() > 0
