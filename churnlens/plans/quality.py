"""Data-quality and descriptive jobs over raw purchases and the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import ingest, survival
from churnlens.plans import features as fjobs
from churnlens.plans import warehouse as wh
from churnlens.plans.monitoring import DATA_END
from churnlens.session import prepare
from churnlens.sources import tables

LATE_AFTER_DAYS = 3


def orders_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: raw rows, orders, re-sends, corrections, quarantined,
    orphan, non-positive and late orders.

    Rows count in the month of their own order date, orders in the month of
    their newest version.  Orphans are found on per (customer, month) counts,
    so a customer with a large share of all orders adds one row to the join.
    """
    prepare(spark)
    raw = tables.read_purchases(spark, data_dir)
    cols = ingest.PURCHASE_COLUMNS
    # Read by the row counts and the order counts: one scan and one shuffle for both.
    copies = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    rows_by_month = copies.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum("_n").alias("raw_rows"), F.sum(F.col("_n") - 1).alias("resent_rows"))

    payload = [c for c in cols if c not in ("order_id", "ingested_at")]
    per_order = copies.groupBy("order_id").agg(
        F.max(F.struct("ingested_at", *payload)).alias("_b"), F.count(F.lit(1)).alias("_versions"))
    newest = per_order.select("order_id", "_versions", *[F.col("_b")[c].alias(c) for c in cols if c != "order_id"])
    newest = newest.withColumn("order_month", F.trunc("order_date", "month")) \
        .withColumn("_reason", ingest.quarantine_reason()).checkpoint(eager=True)
    clean = F.col("_reason").isNull()
    late = F.col("ingested_at") >= F.to_timestamp(F.date_add("order_date", LATE_AFTER_DAYS))
    orders_by_month = newest.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_versions") >= 2).alias("corrected_orders"),
        F.count_if(~clean).alias("quarantined_orders"),
        F.count_if(clean & (F.col("amount") <= 0)).alias("nonpositive_orders"),
        F.count_if(clean & late).alias("late_orders"))
    per_user_month = newest.where(clean).groupBy("user_id", "order_month").agg(F.count(F.lit(1)).alias("_c"))
    known = tables.read_users(spark, data_dir).select("user_id").distinct()
    orphans = (per_user_month.join(known, "user_id", "left_anti").groupBy("order_month")
               .agg(F.sum("_c").alias("orphan_orders")))
    metrics_cols = ("raw_rows", "orders", "resent_rows", "corrected_orders", "quarantined_orders",
                    "orphan_orders", "nonpositive_orders", "late_orders")
    zero = F.lit(0).cast("bigint")

    def padded(df):
        return df.select("order_month", *[F.col(c).cast("bigint").alias(c) if c in df.columns else
                                          zero.alias(c) for c in metrics_cols])
    # A union then a grouping keeps a NULL month as one group (a join would not match it).
    out = (padded(rows_by_month).unionByName(padded(orders_by_month)).unionByName(padded(orphans))
           .groupBy("order_month").agg(*[F.sum(c).alias(c) for c in metrics_cols]))
    return out.select("order_month", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                                       for c in metrics_cols])


def feature_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight key, range and consistency checks with the count of failing rows."""
    ft = fjobs.feature_table(spark, data_dir)
    shares = [c for c in ft.columns if c.startswith("share_")]
    ssum = sum((F.col(c) for c in shares[1:]), F.col(shares[0]))
    out_of_range = F.exists(F.array(*[(F.col(c) < 0) | (F.col(c) > 1) for c in shares]), lambda x: x)
    checks = [
        ("duplicate_key", None),
        ("negative_recency", F.col("recency_days") < 0),
        ("negative_tenure", F.col("tenure_days") < 0),
        ("share_out_of_range", out_of_range),
        ("share_sum", (F.abs(ssum) > 1e-9) & (F.abs(ssum - 1) > 1e-9)),
        ("arpu_blowup", (F.col("tenure_days") == 0) & (F.col("spend_total") != 0) & F.col("signup_date").isNotNull()),
        ("unknown_signup", F.col("signup_date").isNull()),
        ("label_leak", (F.col("recency_days") == 0) & (F.col("churn_30d") == 1)),
    ]
    aggs = [(F.count(F.lit(1)) - F.count_distinct("user_id")).alias("duplicate_key")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks if cond is not None]
    wide = ft.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failed_rows"))
                               for n, _ in checks]))
    return wide.select(rows.alias("r")).select("r.check_name", "r.failed_rows",
                                               (F.col("r.failed_rows") == 0).alias("passed"))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = fjobs.feature_table(spark, data_dir).select("user_id", "churn_30d")
    users = wh.clean_users(spark, data_dir).select("user_id", "region", "canal")
    return ft.join(users, "user_id", "left").groupBy("region", "canal").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn_30d") == 1).alias("churners")) \
        .withColumn("churn_rate", F.col("churners") / F.col("customers"))


def churn_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = fjobs.monthly_snapshots_table(spark, data_dir)
    return snaps.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn_30d") == 1).alias("churners"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.max(F.col("user_id") == 1).alias("walkin_included")) \
        .withColumn("churn_rate", F.col("churners") / F.col("customers")) \
        .select("snapshot_date", "customers", "churners", "churn_rate", "mean_recency_days", "walkin_included")


def time_to_repurchase(spark: SparkSession, data_dir: str, end=DATA_END) -> DataFrame:
    """Per sales channel, the share of customers not yet back after each number of days since a purchase."""
    waited = survival.waits(wh.clean_purchases(spark, data_dir, until=end), end)
    canals = wh.clean_users(spark, data_dir).select("user_id", "canal")
    return survival.kaplan_meier(waited.join(canals, "user_id", "left"), "canal")
