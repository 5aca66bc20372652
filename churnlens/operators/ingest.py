"""Cleaning of the raw customer and purchase exports.

Customers: copies collapse to one row per ``user_id`` and region and canal
take their level form.  Purchases: each ``order_id`` keeps its newest version
(greatest ``ingested_at``); a newest version lacking ``user_id``,
``order_date`` or ``amount`` quarantines the order, even when an older version
was valid.  Both are one shuffle on the key, with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.functions.text import CANAL_LEVELS, CATEGORY_LEVELS, REGION_LEVELS, level_form

PURCHASE_COLUMNS = ["user_id", "order_id", "order_date", "amount", "category",
                    "coupon_flag", "ingested_at"]


def clean_users(users: DataFrame) -> DataFrame:
    """One row per customer with region and canal in level form.

    Copies of a customer are identical; the greatest row is kept, so the
    table has one row per ``user_id`` even if an export breaks that promise.
    """
    one = (users.where(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.max(F.struct("signup_date", "region", "canal")).alias("_u")))
    return one.select("user_id", F.col("_u.signup_date").alias("signup_date"),
                      level_form(F.col("_u.region"), REGION_LEVELS).alias("region"),
                      level_form(F.col("_u.canal"), CANAL_LEVELS).alias("canal"))


def newest_versions(purchases: DataFrame) -> DataFrame:
    """The latest-ingested row of every ``order_id`` (re-sends are identical copies)."""
    payload = [c for c in PURCHASE_COLUMNS if c not in ("order_id", "ingested_at")]
    best = F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in payload])).alias("_b")
    return (purchases.groupBy("order_id").agg(best)
            .select(*[F.col("_b")[c].alias(c) if c != "order_id" else F.col("order_id")
                      for c in PURCHASE_COLUMNS]))


def quarantine_reason() -> Column:
    """Why a purchase version is not clean; null when it is."""
    return (F.when(F.col("user_id").isNull(), F.lit("missing_user"))
            .when(F.col("order_date").isNull(), F.lit("missing_date"))
            .when(F.col("amount").isNull(), F.lit("missing_amount")))


def with_category_level(df: DataFrame) -> DataFrame:
    return df.withColumn("category", level_form("category", CATEGORY_LEVELS))


def clean_orders(purchases: DataFrame) -> DataFrame:
    """One row per clean order holding its newest version, category in level form."""
    newest = newest_versions(purchases)
    return with_category_level(newest.where(quarantine_reason().isNull())).select(*PURCHASE_COLUMNS)


def quarantined_orders(purchases: DataFrame) -> DataFrame:
    """Orders whose newest version is invalid, with the first failing reason."""
    newest = newest_versions(purchases)
    return (newest.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
            .select("order_id", "reason", "ingested_at", "user_id", "order_date", "amount"))


def stage_versions(purchases: DataFrame) -> DataFrame:
    """Purchase rows ready for a newest-version merge into the clean table.

    Adds ``order_month`` (partition of the clean table) and ``reason``; rows
    with a reason are tombstones that quarantine their order.
    """
    return (with_category_level(purchases.select(*PURCHASE_COLUMNS))
            .withColumn("reason", quarantine_reason())
            .withColumn("order_month", F.trunc("order_date", "month")))
