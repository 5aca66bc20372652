"""Running totals in a value order without a single-task window.

A window ordered over a whole table (or over one large group) runs in one
task.  ``running_totals`` instead range-partitions the rows by group, value and
tiebreak, so that neither a large group nor many equal values share a task,
totals every range, turns those totals into offsets with a window over one row
per (group, range), and finishes with a window inside each of them.  The result
is exact; only the balance of the ranges is approximate.

``exact_quantile`` builds on it: linear interpolation between the order
statistics at ``floor(q (n - 1))`` and the next one, as NumPy's default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group keys where NULL matches NULL (a NULL group is a group)."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def running_totals(df: DataFrame, by: Sequence[str], order_col: str, value_cols: Sequence[str],
                   descending: bool = False, buckets: int | None = None,
                   prefix: str = "cum_", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running sums ``cum_<col>`` of ``value_cols``.

    Rows are accumulated in ``order_col`` order (descending when asked), then
    ``tiebreak`` order, restarting per group.  Without a tiebreak ``df`` must
    hold one row per (``by``, ``order_col``).  ``buckets`` is the number of ranges,
    by default the session's shuffle partitions.
    """
    by = list(by)
    o = F.col(order_col)
    order = [o.desc() if descending else o.asc()] + [F.col(c).asc() for c in tiebreak]
    ranges = [F.col(c).asc() for c in by] + order
    dealt = df.repartitionByRange(buckets, *ranges) if buckets else df.repartitionByRange(*ranges)
    # Stored, since the branches below must see the same ranges.
    keyed = dealt.withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)

    totals = keyed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                              for c in value_cols])
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return join_on_keys(keyed, offsets, [*by, "_bucket"], "left").select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(inner)).alias(f"{prefix}{c}") for c in value_cols])


def exact_quantile(df: DataFrame, value_col: str, q: float, by: Sequence[str] = (),
                   buckets: int | None = None, out_col: str = "quantile") -> DataFrame:
    """Exact linearly interpolated quantile of non-null ``value_col`` per group.

    Returns one row per group with ``out_col`` and ``n`` (values counted).
    """
    by = list(by)
    v = F.col(value_col)
    counts = (df.where(v.isNotNull()).groupBy(*by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
              .checkpoint(eager=True))
    ranked = running_totals(counts, by, "_v", ["_c"], buckets=buckets)
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("n")) if by else \
        counts.agg(F.sum("_c").alias("n"))
    h = F.lit(float(q)) * (F.col("n") - 1)
    lo = F.floor(h)
    sized = join_on_keys(ranked, sizes, by)
    cum, prev = F.col("cum__c"), F.col("cum__c") - F.col("_c")

    def at(r):
        return (prev <= r) & (r < cum)
    picked = sized.groupBy(*by, "n").agg(
        F.max(F.when(at(lo), F.col("_v"))).alias("_lo"),
        F.max(F.when(at(lo + 1), F.col("_v"))).alias("_hi"),
        F.max(h - lo).alias("_frac"))
    hi = F.coalesce(F.col("_hi"), F.col("_lo"))
    return picked.select(*by, (F.col("_lo") + F.col("_frac") * (hi - F.col("_lo"))).alias(out_col),
                         F.col("n").cast("bigint").alias("n"))


def approx_quantile(df: DataFrame, value_col: str, q: float, by: Sequence[str] = (),
                    accuracy: int = 10000, out_col: str = "quantile") -> DataFrame:
    """A value of the data whose rank is within ``n / accuracy`` of the q-quantile.

    A mergeable sketch per group: bounded memory whatever the group size.
    """
    v = F.col(value_col)
    aggs = [F.percentile_approx(v, float(q), accuracy).alias(out_col),
            F.count(v).cast("bigint").alias("n")]
    nonnull = df.where(v.isNotNull())
    return nonnull.groupBy(*by).agg(*aggs) if by else nonnull.agg(*aggs)
