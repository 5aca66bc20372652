"""Streaming scoring of sparse and typed requests.

Answers and rejects are merged by ``request_id`` (a retried request is
answered once, whichever micro-batch holds it); prediction-log rows are
appended only for requests not logged yet, so the log is exactly-once across
restarts.  The bundle is loaded once per run, on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import scoring as sc
from churnlens.plans import scoring as sjobs
from churnlens.session import prepare, warehouse
from churnlens.sources import sinks, tables
from churnlens.streaming.runner import drain


def _merge_by_request(spark, df: DataFrame, path: str) -> None:
    keyed = df.withColumn("received_date", F.to_date("received_at"))
    # A retried request keeps its receipt time, so its day is the only one to look in.
    sinks.merge_newest(spark, keyed, path, ["request_id"], "received_at", "received_date", settled=True)


def merge_sparse_batch(spark: SparkSession, batch: DataFrame, bundle: dict, root: str) -> None:
    """Answer one batch of sparse requests; answers and rejects merge by request_id."""
    parsed = sc.parse_feature_maps(batch, bundle["feature_cols"]).checkpoint(eager=True)
    _merge_by_request(spark, sc.feature_map_rejects(parsed), f"{root}/rejects")
    answers = sc.score_feature_maps(parsed, bundle).join(parsed.select("request_id", "received_at"), "request_id")
    _merge_by_request(spark, answers, f"{root}/answers")


def merge_typed_batch(spark: SparkSession, batch: DataFrame, bundle: dict, root: str) -> None:
    """Answer one batch of typed requests and log each answer once."""
    parsed = sc.parse_records(batch, sc.record_fields(bundle["feature_cols"])).checkpoint(eager=True)
    _merge_by_request(spark, parsed.where(F.col("status") == "rejected")
                      .select("request_id", "received_at", "reason"), f"{root}/rejects")
    scored = sc.score_records(parsed.where(F.col("status") == "ok"), bundle).checkpoint(eager=True)
    _merge_by_request(spark, scored.select("request_id", "received_at", "user_id", "proba_churn", "riesgo",
                                           "threshold_top10", "model_version"), f"{root}/answers")
    sjobs.append_prediction_log(spark, scored, f"{root}/prediction_log")


SPARSE_ANSWER_COLUMNS = ["request_id", "user_id", "proba_churn", "is_top10_risk", "threshold_top10",
                         "best_model_name", "model_version", "input_used_features"]
TYPED_ANSWER_COLUMNS = ["request_id", "user_id", "proba_churn", "riesgo", "threshold_top10", "model_version"]


def stream_score_feature_maps(spark: SparkSession, data_dir: str, version: str = sjobs.SPARSE_VERSION,
                              max_files_per_trigger: int | None = None, continuous: bool = False):
    """Answer sparse requests as their files arrive; with ``continuous`` the
    running query is returned, else the answers once all input is consumed."""
    prepare(spark)
    bundle = sjobs.served_bundle(spark, data_dir, version)
    root = f"{warehouse(spark, data_dir)}/stream_sparse_scoring"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_sparse_batch(spark, batch, bundle, root)

    query = drain(tables.read_stream(spark, data_dir, "feature_requests", max_files_per_trigger), handle,
                  f"{root}/_checkpoint", continuous=continuous)
    if continuous:
        return query
    return sinks.read_written(spark, f"{root}/answers").select(*SPARSE_ANSWER_COLUMNS)


def stream_score_records(spark: SparkSession, data_dir: str, version: str = sjobs.TYPED_VERSION,
                         max_files_per_trigger: int | None = None, continuous: bool = False):
    """Answer typed requests as their files arrive and log each answer once;
    with ``continuous`` the running query is returned."""
    prepare(spark)
    bundle = sjobs.served_bundle(spark, data_dir, version)
    root = f"{warehouse(spark, data_dir)}/stream_typed_scoring"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_typed_batch(spark, batch, bundle, root)

    query = drain(tables.read_stream(spark, data_dir, "record_requests", max_files_per_trigger), handle,
                  f"{root}/_checkpoint", continuous=continuous)
    if continuous:
        return query
    return sinks.read_written(spark, f"{root}/answers").select(*TYPED_ANSWER_COLUMNS)
