"""What became of served predictions, kept up to date as both logs grow.

Predictions and purchases are read as one stream.  Predictions are labelled a day at
a time, once the horizon of that day has closed.  Purchases arrive and are corrected
months late, so a watermark can't say when a day is final.  Instead, each batch
notes the prediction days that it touches, and these days are labelled again from the
stored tables.  A batch that runs twice notes and writes the same once more, which
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import monitoring as mon
from churnlens.plans.monitoring import DATA_END
from churnlens.session import prepare, warehouse
from churnlens.sources import sinks, tables
from churnlens.streaming.orders import merge_purchases, read_clean
from churnlens.streaming.runner import drain

HORIZON_DAYS = 30
COLUMNS = ["logged_at", "user_id", "model_version", "proba_churn", "riesgo", "churned_30d"]


def _note_days(spark: SparkSession, purchases: DataFrame, answers: DataFrame, root: str) -> None:
    """Note the days of new predictions, and those whose horizon holds a new, corrected or moved order."""
    dates = purchases.select("order_date")
    stored = sinks.read_if_exists(spark, f"{root}/clean_purchases")
    if stored is not None:
        dates = dates.union(sinks.rows_of_keys(stored, purchases.select("order_id").distinct(), ["order_id"], "order_month")
                            .select("order_date"))
    reached = F.explode(F.sequence(F.date_sub("order_date", HORIZON_DAYS), F.col("order_date")))
    days = dates.where("order_date IS NOT NULL").distinct().select(reached.alias("day")).union(answers.select("log_date"))
    sinks.append_rows(days.distinct().coalesce(1), f"{root}/days_to_label")


def label_closed_days(spark: SparkSession, root: str, until: dt.date) -> None:
    """Label the noted days whose horizon ends by ``until``; the others stay noted."""
    noted = {r.day for r in sinks.read_written(spark, f"{root}/days_to_label").distinct().collect()}
    due = sorted(d for d in noted if d + dt.timedelta(HORIZON_DAYS) <= until)
    log = sinks.read_if_exists(spark, f"{root}/prediction_log")
    if not due or log is None:
        return
    log = log.where(F.col("log_date").isin(due)).drop("log_date").distinct()  # repeated by restarts, here or there
    orders = read_clean(spark, f"{root}/clean_purchases").where(
        F.col("order_date").between(F.lit(due[0]), F.lit(due[-1] + dt.timedelta(HORIZON_DAYS))))
    outcomes = mon.attach_outcomes(log, orders, until, HORIZON_DAYS).withColumn("log_date", F.to_date("logged_at"))
    sinks.replace_partitions(outcomes, f"{root}/outcomes", ["log_date"], emptied=[f"log_date={d}" for d in due])
    rest = spark.createDataFrame([(d,) for d in noted.difference(due)], "day date")
    sinks.replace_table(rest.coalesce(1), f"{root}/days_to_label")


def merge_outcome_batch(spark: SparkSession, answers: DataFrame, purchases: DataFrame, root: str) -> None:
    """Store new predictions and purchases, and label the days that closed before the newest purchase came in."""
    answers = answers.withColumn("log_date", F.to_date("logged_at"))
    _note_days(spark, purchases, answers, root)
    sinks.append_rows(answers, f"{root}/prediction_log", ["log_date"])
    merge_purchases(spark, purchases, f"{root}/clean_purchases", f"{root}/quarantined_purchases")
    now = read_clean(spark, f"{root}/clean_purchases").agg(F.max(F.to_date("ingested_at"))).first()[0]
    if now:
        label_closed_days(spark, root, min(now - dt.timedelta(1), DATA_END))


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    found = sinks.read_if_exists(spark, f"{root}/outcomes")
    if found is None:
        return spark.createDataFrame([], "logged_at timestamp, user_id bigint, model_version string, proba_churn double, "
                                         "riesgo string, churned_30d int")
    return found.select(*COLUMNS)


def stream_outcomes(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                    continuous: bool = False):
    """Label served predictions as their files and those of purchases arrive.

    With ``continuous`` the running query is returned, else the outcomes once all input is consumed.
    """
    prepare(spark)
    root = f"{warehouse(spark, data_dir)}/stream_outcomes"
    answers = tables.read_stream(spark, data_dir, "prediction_log", max_files_per_trigger)
    purchases = tables.read_stream(spark, data_dir, "purchases", max_files_per_trigger)
    both = answers.select(F.struct("*").alias("answer")).unionByName(
        purchases.select(F.struct("*").alias("purchase")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read from its files each time: a stored batch would take several times their size, in as few pieces.
        merge_outcome_batch(spark, batch.where("answer IS NOT NULL").select("answer.*"),
                            batch.where("purchase IS NOT NULL").select("purchase.*"), root)

    query = drain(both, handle, f"{root}/_checkpoint", continuous=continuous)
    if continuous:
        return query
    if sinks.table_exists(spark, f"{root}/days_to_label"):
        label_closed_days(spark, root, DATA_END)
    return read_outcomes(spark, root)
