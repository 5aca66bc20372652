"""How far churn labels can be trusted when purchases arrive late.

A purchase version is what the warehouse believes about its order from its own
arrival until the next version's.  Each version therefore carries, for every
snapshot at once, the bits of the snapshots for which it was known in time, lies
in the history or lies in the horizon.  Or-ing those bits per customer gives all
labels in one pass over the purchases.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnlens.operators.ingest import quarantine_reason

MAX_SNAPSHOTS = 63  # bits of a bigint, without its sign


def version_spans(purchases: DataFrame) -> DataFrame:
    """Clean versions with the time from which, and up to which, each was the newest of its order."""
    versions = purchases.groupBy("order_id", "ingested_at").agg(
        F.max(F.struct("user_id", "order_date", "amount")).alias("_v")).select("order_id", "ingested_at", "_v.*")
    following = F.lead("ingested_at").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    return (versions.withColumn("replaced_at", following).where(quarantine_reason().isNull())
            .select("user_id", "order_date", "ingested_at", "replaced_at"))


def label_maturity(purchases: DataFrame, snapshots: Sequence[dt.date], waits: Sequence[int],
                   days: int = 30) -> DataFrame:
    """Per snapshot and wait: labels built ``wait`` days after the horizon's end against the final ones.

    A snapshot without customers still has its rows, with null rates.
    """
    if len(snapshots) > MAX_SNAPSHOTS:
        raise ValueError(f"at most {MAX_SNAPSHOTS} snapshots at a time")

    def bits(holds: Callable[[dt.date], Column]) -> Column:
        flags = [F.when(holds(s), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, s in enumerate(snapshots)]
        return sum(flags[1:], flags[0])

    def known_after(wait: int) -> Callable[[dt.date], Column]:
        def known(s: dt.date) -> Column:
            end = F.lit(dt.datetime.combine(s + dt.timedelta(days=days + 1 + wait), dt.time(0), tzinfo=dt.timezone.utc))
            return (F.col("ingested_at") < end) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= end))
        return known

    d = F.col("order_date")
    views = {"final": F.when(F.col("replaced_at").isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("bigint"),
             **{f"w{w}": bits(known_after(w)) for w in waits}}
    marked = version_spans(purchases).select(
        "user_id", bits(lambda s: d <= F.lit(s)).alias("history"),
        bits(lambda s: d.between(F.lit(s), F.lit(s + dt.timedelta(days=days)))).alias("horizon"),
        *[c.alias(v) for v, c in views.items()])
    customers = marked.groupBy("user_id").agg(
        *[F.bit_or(F.col("history").bitwiseAND(F.col(v))).alias(f"{v}_history") for v in views],
        *[F.bit_or(F.col("horizon").bitwiseAND(F.col(v))).alias(f"{v}_rebuy") for v in views])

    each = F.explode(F.array(*[F.struct(F.lit(s).alias("snapshot_date"), F.lit(1 << i).cast("bigint").alias("bit"))
                               for i, s in enumerate(snapshots)])).alias("_s")

    def has(name: str) -> Column:
        return F.col(name).bitwiseAND(F.col("bit")) != 0

    def churned(view: str) -> Column:
        return has(f"{view}_history") & ~has(f"{view}_rebuy")
    final = has("final_history")
    counts = [F.count_if(final).alias("customers"), F.count_if(churned("final")).alias("churners")]
    for w in waits:
        early = has(f"w{w}_history")
        counts += [F.count_if(early).alias(f"early_{w}"), F.count_if(churned(f"w{w}")).alias(f"churners_{w}"),
                   F.count_if(final & ~early).alias(f"missing_{w}"),
                   F.count_if(final & early & (churned("final") != churned(f"w{w}"))).alias(f"wrong_{w}")]
    totals = customers.select("*", each).select("*", "_s.*").groupBy("snapshot_date").agg(*counts)

    spark = purchases.sparkSession
    calendar = spark.createDataFrame([(s,) for s in snapshots], "snapshot_date date")
    per_wait = F.explode(F.array(*[F.struct(
        F.lit(w).cast("int").alias("wait_days"), F.col(f"missing_{w}").alias("missing_customers"),
        F.col(f"wrong_{w}").alias("wrong_labels"),
        F.try_divide(f"churners_{w}", f"early_{w}").alias("early_churn_rate")) for w in waits])).alias("_w")
    return calendar.join(totals, "snapshot_date", "left").na.fill(0).select(
        "snapshot_date", "customers", F.try_divide("churners", "customers").alias("final_churn_rate"), per_wait).select(
        "snapshot_date", "_w.wait_days", "customers", "_w.missing_customers", "_w.wrong_labels", "_w.early_churn_rate",
        "final_churn_rate")
