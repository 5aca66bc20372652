"""Incremental purchase ingestion: upsert batches into the clean table.

``merge_purchases`` is the one upsert used by batch merges and by the stream:
the newest version of each order wins, an invalid newest version removes the
order from the clean table and records it in the quarantine, and only the
order months touched by the batch are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import ingest
from churnlens.session import prepare, warehouse
from churnlens.sources import sinks, tables
from churnlens.streaming.runner import drain


def merge_purchases(spark: SparkSession, raw_batch: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Upsert raw purchase rows into the clean table and its quarantine.

    Both tables take part in choosing each order's newest version, so an
    older version arriving after a newer one never wins, whichever table the
    newer one went to.
    """
    staged = ingest.stage_versions(raw_batch).checkpoint(eager=True)
    clean_cols = ingest.PURCHASE_COLUMNS + ["order_month"]
    ingest_month = F.trunc(F.to_date("ingested_at"), "month").alias("ingest_month")
    if not sinks.table_exists(spark, clean_path) and not sinks.table_exists(spark, quarantine_path):
        # First batch: one newest-version pass feeds both tables.
        newest = ingest.stage_versions(ingest.newest_versions(raw_batch)).checkpoint(eager=True)
        sinks.replace_table(newest.where(F.col("reason").isNull()).select(*clean_cols), clean_path, ["order_month"])
        sinks.replace_table(newest.where(F.col("reason").isNotNull())
                            .select(*ingest.PURCHASE_COLUMNS, "reason", ingest_month), quarantine_path,
                            ["ingest_month"])
        return
    stored_q = sinks.read_if_exists(spark, quarantine_path)
    q_as_clean = (stored_q.select(*ingest.PURCHASE_COLUMNS, F.trunc("order_date", "month").alias("order_month"))
                  if stored_q is not None else None)
    sinks.merge_newest(spark, staged.select(*clean_cols), clean_path, ["order_id"], "ingested_at",
                       "order_month", keep=ingest.quarantine_reason().isNull(), competitors=q_as_clean)
    quarantine = staged.select(*ingest.PURCHASE_COLUMNS, "reason", ingest_month)
    stored_c = sinks.read_if_exists(spark, clean_path)
    if stored_c is not None:
        stored_c = sinks.rows_of_keys(stored_c, staged.select("order_id").distinct(), ["order_id"], "order_month")
    c_as_q = (stored_c.select(*ingest.PURCHASE_COLUMNS, F.lit(None).cast("string").alias("reason"), ingest_month)
              if stored_c is not None else None)
    sinks.merge_newest(spark, quarantine, quarantine_path, ["order_id"], "ingested_at", "ingest_month",
                       keep=F.col("reason").isNotNull(), competitors=c_as_q)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return sinks.read_written(spark, clean_path).select(*ingest.PURCHASE_COLUMNS)


def stream_ingest_orders(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                         continuous: bool = False) -> DataFrame:
    """Keep a clean purchase table current from the purchase files as they arrive."""
    prepare(spark)
    root = f"{warehouse(spark, data_dir)}/stream_ingest"
    clean_path, quarantine_path = f"{root}/clean_purchases", f"{root}/quarantined_purchases"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_purchases(spark, batch, clean_path, quarantine_path)

    stream = tables.read_stream(spark, data_dir, "purchases", max_files_per_trigger)
    query = drain(stream, handle, f"{root}/_checkpoint", continuous=continuous)
    if continuous:
        return query
    return read_clean(spark, clean_path)

