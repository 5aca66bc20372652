"""Results of the monthly retention campaigns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from churnlens.functions.dates import date_array, month_starts
from churnlens.functions.text import CANAL_LEVELS, level_form
from churnlens.operators import bundles as bd
from churnlens.plans import features as fjobs
from churnlens.plans import scoring
from churnlens.session import prepare
from churnlens.sources import tables

CAMPAIGNS = tuple(month_starts("2025-02-01", "2025-05-01"))
CONTACT_DAYS = 7


def call_lists(spark: SparkSession, data_dir: str, campaigns: Sequence[dt.date]) -> DataFrame:
    """Customers at top risk at each campaign's start, with their probability and label.

    Each campaign uses the newest bundle saved before it; one without any has no list.
    """
    bundles = tables.read_model_bundles(spark, data_dir).withColumn("saved_on", F.to_date("created_at")).collect()
    used = {s: max((b.asDict() for b in bundles if b.saved_on < s), key=lambda b: b["created_at"], default=None)
            for s in campaigns}
    served = [b for b in used.values() if b]
    levels = [scoring.bundle_levels(b) for b in served]
    customers = fjobs.monthly_frame(spark, data_dir, campaigns, **{
        f"{column}_levels": sorted({level for known in levels for level in known[column]})
        for column in ("category", "region", "canal")})
    proba, threshold = F.lit(None).cast("double"), F.lit(None).cast("double")
    for start, bundle in used.items():
        if bundle:
            here = F.col("snapshot_date") == F.lit(start)
            proba = F.when(here, bd.linear_score(bundle, F.col)).otherwise(proba)
            threshold = F.when(here, F.lit(float(bundle["threshold_top10"]))).otherwise(threshold)
    return customers.select(F.col("snapshot_date").alias("campaign"), "user_id", "churn_30d",
                            proba.alias("proba_churn"), threshold.alias("_threshold")) \
        .where(F.col("proba_churn") >= F.col("_threshold")).drop("_threshold")


def contacted(contacts: DataFrame, campaigns: Sequence[dt.date], days: int = CONTACT_DAYS) -> DataFrame:
    """Per campaign and customer, the channels used in the campaign's first ``days`` days."""
    day = F.to_date("contacted_at")
    covering = F.filter(date_array(campaigns), lambda s: (s <= day) & (day < F.date_add(s, days)))
    return (contacts.select("user_id", level_form("channel", CANAL_LEVELS).alias("channel"),
                            F.explode(covering).alias("campaign"))
            .groupBy("campaign", "user_id").agg(F.collect_set("channel").alias("channels")))


def retention_uplift(spark: SparkSession, data_dir: str, campaigns: Sequence[dt.date] = CAMPAIGNS) -> DataFrame:
    """Churn of the called customers against those on the list who weren't, overall and by channel."""
    prepare(spark)
    listed = call_lists(spark, data_dir, campaigns).join(
        contacted(tables.read_contacts(spark, data_dir), campaigns), ["campaign", "user_id"], "left")
    groups = F.when(F.col("channels").isNull(), F.array(F.lit("none"))).otherwise(
        F.concat(F.array(F.lit("all")), "channels"))
    rates = listed.withColumn("contact_group", F.explode(groups)).groupBy("campaign", "contact_group").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn_30d") == 1).alias("churners"),
        F.avg(F.col("churn_30d").cast("double")).alias("churn_rate"), F.avg("proba_churn").alias("expected_rate"))
    none = F.col("contact_group") == "none"
    baseline = F.max(F.when(none, F.col("churn_rate"))).over(Window.partitionBy("campaign"))
    return rates.withColumn("uplift", F.when(~none, baseline - F.col("churn_rate")))
