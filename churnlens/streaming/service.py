"""Hourly service metrics from the service-log stream.

Each micro-batch first merges its lines into a line table keyed by
``event_id`` (a line shipped twice counts once, in whichever batch it
arrives), then recomputes the hourly figures of the days it touched from that
table and replaces those days in the metrics table.  Lines arriving hours
late are counted like any other; nothing is dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import service as svc
from churnlens.session import prepare, warehouse
from churnlens.sources import sinks, tables
from churnlens.streaming.runner import drain


def hourly_metrics(lines: DataFrame) -> DataFrame:
    w = F.date_trunc("hour", "ts")
    return lines.groupBy(w.alias("window_start"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(svc.is_server_error(F.col("status"))).alias("server_errors"),
        F.avg("latency_ms").alias("mean_latency_ms")).withColumn("day", F.to_date("window_start"))


def merge_service_batch(spark: SparkSession, batch: DataFrame, lines_path: str, metrics_path: str) -> None:
    """Merge one batch of log lines and refresh the hourly figures of its days."""
    staged = batch.withColumn("day", F.to_date("ts")).checkpoint(eager=True)
    sinks.merge_newest(spark, staged, lines_path, ["event_id"], "ts", "day", settled=True)
    days = [r[0] for r in staged.select("day").distinct().collect()]
    touched = sinks.read_written(spark, lines_path).where(F.col("day").isin(days))
    sinks.replace_partitions(hourly_metrics(touched.drop("day")).checkpoint(eager=True), metrics_path, ["day"])


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    return sinks.read_written(spark, metrics_path).select("window_start", "endpoint", "requests", "server_errors",
                                                   "mean_latency_ms")


def stream_service_metrics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                           continuous: bool = False):
    """Hourly figures per endpoint from the service-log files as they arrive;
    with ``continuous`` the running query is returned."""
    prepare(spark)
    root = f"{warehouse(spark, data_dir)}/stream_service_metrics"
    lines_path, metrics_path = f"{root}/lines", f"{root}/hourly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_service_batch(spark, batch, lines_path, metrics_path)

    query = drain(tables.read_stream(spark, data_dir, "service_log", max_files_per_trigger), handle,
                  f"{root}/_checkpoint", continuous=continuous)
    if continuous:
        return query
    return read_metrics(spark, metrics_path)
