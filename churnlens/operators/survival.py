"""How long customers take to buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def waits(orders: DataFrame, end) -> DataFrame:
    """Per customer and purchase day: ``days`` until the next purchase day, and whether there was one.

    A wait without a next purchase lasts until ``end``.  Several orders on one day count once.
    """
    day = F.col("order_date")
    following = F.lead(day).over(Window.partitionBy("user_id").orderBy(day))
    return (orders.where(day <= F.lit(end)).select("user_id", "order_date").distinct()
            .select("user_id", F.datediff(F.coalesce(following, F.lit(end)), day).alias("days"),
                    following.isNotNull().alias("returned")))


def kaplan_meier(waited: DataFrame, by: str) -> DataFrame:
    """Per group and number of days at which some wait ended: who was still waiting, who returned, and the share not back.

    Unfinished waits count as at risk for as long as they were watched.  A null group is a group.
    """
    ended = waited.groupBy(by, "days").agg(F.count("*").alias("_waits"), F.count_if("returned").alias("returned"))
    longer = Window.partitionBy(by).orderBy(F.desc("days"))
    shorter = Window.partitionBy(by).orderBy("days")
    return (ended.withColumn("at_risk", F.sum("_waits").over(longer)).where("returned > 0")
            .withColumn("not_back", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter))
            .select(by, "days", "at_risk", "returned", "not_back"))
