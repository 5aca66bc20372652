"""Clean tables shared by the jobs of one data folder.

The clean purchase table (partitioned by order month) and the clean customer
table are built once from the raw exports and reused while the raw files are
unchanged: a small fingerprint of the raw files (paths, sizes, modification
times) is stored with each table.  Jobs then read the clean purchases with a
month predicate, so only the partitions they need are scanned.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.functions.dates import as_date
from churnlens.operators import ingest
from churnlens.session import prepare, warehouse
from churnlens.sources import sinks, tables

#: About how much of the raw purchase files one task sorts; rows take some ten times more in memory.
BYTES_AT_ONCE = 8 << 20


def fingerprint(spark: SparkSession, path: str) -> str:
    """Paths, sizes and modification times of the files under ``path``."""
    fs, p = sinks.files(spark, path)
    it = fs.listFiles(p, True)
    items = []
    while it.hasNext():
        st = it.next()
        items.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return json.dumps(sorted(items))


def ingest_root(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse(spark, data_dir)}/purchases_ingest"


def clean_users_path(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse(spark, data_dir)}/clean_users"


def build_clean_purchases(spark: SparkSession, data_dir: str) -> None:
    """Rebuild the clean purchase table and the quarantine from the raw export.

    One pass: the newest versions are written once, partitioned by status
    (clean or quarantined) and order month; each status folder is a table.
    """
    prepare(spark)
    raw_print = fingerprint(spark, tables.table_path(data_dir, "purchases"))
    # Orders are dealt out before they are grouped, to as many tasks as keep each one's sort in memory.
    size = sum(length for _, length, _ in json.loads(raw_print))
    tasks = max(spark.sparkContext.defaultParallelism, size // BYTES_AT_ONCE)
    raw = tables.read_purchases(spark, data_dir).repartition(tasks, "order_id")
    staged = ingest.stage_versions(ingest.newest_versions(raw)).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined")))
    sinks.replace_table(staged, ingest_root(spark, data_dir), ["status", "order_month"], note=raw_print)


def build_clean_users(spark: SparkSession, data_dir: str) -> None:
    prepare(spark)
    raw_print = fingerprint(spark, tables.table_path(data_dir, "users"))
    clean = ingest.clean_users(tables.read_users(spark, data_dir))
    sinks.replace_table(clean, clean_users_path(spark, data_dir), note=raw_print)


def clean_purchases(spark: SparkSession, data_dir: str, until=None, since=None) -> DataFrame:
    """Clean purchases, optionally pruned to order months from ``since`` to ``until``."""
    prepare(spark)
    root = ingest_root(spark, data_dir)
    if sinks.table_note(spark, root) != fingerprint(spark, tables.table_path(data_dir, "purchases")):
        build_clean_purchases(spark, data_dir)
    df = sinks.read_written(spark, root, "status=clean")
    if until is not None:
        u = as_date(until)
        df = df.where(F.col("order_month") <= F.lit(dt.date(u.year, u.month, 1)))
    if since is not None:
        s = as_date(since)
        df = df.where(F.col("order_month") >= F.lit(dt.date(s.year, s.month, 1)))
    return df.select(*ingest.PURCHASE_COLUMNS)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    path = clean_users_path(spark, data_dir)
    if sinks.table_note(spark, path) != fingerprint(spark, tables.table_path(data_dir, "users")):
        build_clean_users(spark, data_dir)
    return sinks.read_written(spark, path)


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose newest version is invalid, with the reason."""
    clean_purchases(spark, data_dir)
    cols = ["order_id", "reason", "ingested_at", "user_id", "order_date", "amount"]
    return sinks.read_written(spark, ingest_root(spark, data_dir), "status=quarantined").select(*cols)
