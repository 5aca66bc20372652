"""Point-in-time customer features and churn labels.

At a snapshot date S, a customer's *history* is every clean purchase dated on
or before S (no lower bound), and the customer *rebuys* when a clean purchase
falls in the horizon [S, S + days] (or [S + 1, S + days] for the exclusive
label).  ``churn_30d`` is 1 for a customer with history who does not rebuy.

``snapshot_features`` builds the labelled table for one or many snapshots
with one scan of the purchases:

* one snapshot: a single conditional aggregate grouped by ``user_id``
  (history aggregates, category spend and the label fused, one shuffle with
  map-side combining, so a customer holding a large share of all rows costs
  one partial row per map task);
* many snapshots: each purchase is tagged with the first snapshot on or after
  its date (its history bucket) and the snapshots whose horizon covers it,
  aggregated per (customer, snapshot), then turned into running totals by a
  window per customer over at most one row per snapshot.

The customer dimension is joined once, after aggregation and before a customer's rows
are repeated for later snapshots, so the repeated rows are never sorted or moved.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnlens.functions.dates import as_date, date_array

BASE_FEATURES = ["freq_180", "spend_total", "spend_avg", "coupon_rate",
                 "recency_days", "tenure_days", "arpu"]


def history(orders: DataFrame, snapshot) -> DataFrame:
    """Clean purchases dated on or before the snapshot."""
    return orders.where(F.col("order_date") <= F.lit(as_date(snapshot)))


def horizon(orders: DataFrame, snapshot, days: int = 30, include_snapshot: bool = True) -> DataFrame:
    """Clean purchases dated in the horizon of a snapshot, both ends included."""
    s = as_date(snapshot)
    start = s if include_snapshot else s + dt.timedelta(days=1)
    return orders.where(F.col("order_date").between(F.lit(start), F.lit(s + dt.timedelta(days=days))))


def customer_aggregates(orders: DataFrame, snapshot) -> DataFrame:
    """Recency, frequency, spend and coupon use per customer with history."""
    s = as_date(snapshot)
    return (history(orders, s).groupBy("user_id").agg(
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("freq_180"),
        F.sum("amount").alias("spend_total"),
        F.avg("amount").alias("spend_avg"),
        F.avg("coupon_flag").alias("coupon_rate"))
        .withColumn("recency_days", F.datediff(F.lit(s), F.col("last_date")).cast("bigint")))


def rebuyers(orders: DataFrame, snapshot, days: int = 30, include_snapshot: bool = True) -> DataFrame:
    """Distinct customers with a clean purchase in the horizon."""
    return horizon(orders, snapshot, days, include_snapshot).select("user_id").distinct()


def churn_labels(orders: DataFrame, snapshot, days: int = 30,
                 include_snapshot: bool = True) -> DataFrame:
    """``churn_30d`` for every customer with history, as one fused aggregate."""
    s = as_date(snapshot)
    start = s if include_snapshot else s + dt.timedelta(days=1)
    end = s + dt.timedelta(days=days)
    d = F.col("order_date")
    return (orders.where(d <= F.lit(max(s, end)))
            .groupBy("user_id")
            .agg(F.max(d <= F.lit(s)).alias("_hist"),
                 F.max(d.between(F.lit(start), F.lit(end))).alias("_rebuy"))
            .where("_hist")
            .select("user_id", F.when(F.col("_rebuy"), 0).otherwise(1).cast("int").alias("churn_30d")))


def learn_category_levels(orders: DataFrame, snapshot) -> list[str]:
    """Sorted non-null category levels present in the history."""
    rows = (history(orders, snapshot).where(F.col("category").isNotNull())
            .select("category").distinct().collect())
    return sorted(r[0] for r in rows)


def category_spend(orders: DataFrame, snapshot, levels: Sequence[str] | None = None) -> DataFrame:
    """One ``spend_<level>`` column per category level; 0 when none."""
    s = as_date(snapshot)
    lv = list(levels) if levels is not None else learn_category_levels(orders, s)
    amt, cat = F.col("amount"), F.col("category")
    return history(orders, s).groupBy("user_id").agg(
        *[F.sum(F.when(cat == F.lit(c), amt).otherwise(F.lit(0.0))).alias(f"spend_{c}") for c in lv])


def category_shares(spend: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Each ``spend_<level>`` over the row total of the spend columns (0 counts as 1)."""
    cols = [F.col(f"spend_{c}") for c in levels]
    total = sum(cols[1:], cols[0]) if cols else F.lit(0.0)
    denom = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return spend.select("user_id", *[(F.col(f"spend_{c}") / denom).alias(f"share_{c}") for c in levels])


def tenure_and_arpu(tenure_source: Column, spend_total: Column) -> tuple[Column, Column]:
    """``tenure_days`` (clipped at 0) and spend per 30 days of tenure.

    A null ``tenure_source`` (unknown signup) gives 0 for both; tenure 0 with
    a known signup gives spend x 10^9.
    """
    tenure = F.when(tenure_source < 0, F.lit(0)).otherwise(tenure_source).cast("bigint")
    arpu = spend_total / (tenure / F.lit(30.0) + F.lit(1e-9))
    known = tenure_source.isNotNull()
    return (F.when(known, tenure).otherwise(F.lit(0).cast("bigint")),
            F.when(known, arpu).otherwise(F.lit(0.0)))


def tenure_arpu(aggregates: DataFrame, users: DataFrame, snapshot) -> DataFrame:
    s = as_date(snapshot)
    joined = aggregates.select("user_id", "spend_total").join(
        users.select("user_id", "signup_date"), "user_id", "left")
    tenure, arpu = tenure_and_arpu(F.datediff(F.lit(s), F.col("signup_date")), F.col("spend_total"))
    return joined.select("user_id", tenure.alias("tenure_days"), arpu.alias("arpu"))


def learn_dummy_levels(customers: DataFrame, columns: Sequence[str] = ("region", "canal")) -> DataFrame:
    """Distinct non-null levels per column; the first (sorted) is dropped.

    ``customers`` holds one row per customer with the level-form columns.
    """
    parts = []
    for c in columns:
        lv = (customers.where(F.col(c).isNotNull()).select(F.lit(c).alias("column_name"),
                                                           F.col(c).alias("level")).distinct())
        parts.append(lv)
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    first = Window.partitionBy("column_name").orderBy("level")
    ranked = levels.withColumn("_r", F.row_number().over(first))
    return ranked.select(
        "column_name", "level", (F.col("_r") > 1).alias("kept"),
        F.when(F.col("_r") > 1, F.concat(F.col("column_name"), F.lit("_"), F.col("level")))
        .alias("feature_name"))


def collect_kept_levels(levels: DataFrame) -> dict[str, list[str]]:
    """Kept levels per column, sorted; each becomes a feature column."""
    rows = levels.where("kept").collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append(r["level"])
    return {k: sorted(v) for k, v in out.items()}


def snapshot_features(orders: DataFrame, users: DataFrame, snapshots: Sequence,
                      horizon_days: int = 30, category_levels: Sequence[str] = (),
                      region_levels: Sequence[str] = (), canal_levels: Sequence[str] = (),
                      label: bool = True, label_includes_snapshot: bool = True,
                      label_orders: DataFrame | None = None) -> DataFrame:
    """Labelled feature rows of every customer with history at each snapshot.

    ``orders`` are clean purchases and ``users`` clean customers (level form).
    Shares divide each category's spend by the spend over all non-null
    categories of the history.  Indicators are 1 when the customer's level
    equals a listed level.  ``label_orders``, when given, decides the label
    instead of ``orders`` (a later view of the same purchases).
    """
    snaps = sorted({as_date(s) for s in snapshots})
    if not snaps:
        raise ValueError("at least one snapshot is needed")
    cats = list(category_levels)
    if len(snaps) == 1 and label_orders is None:
        base = _single_snapshot(orders, snaps[0], horizon_days, cats, label, label_includes_snapshot)
    elif len(snaps) == 1:
        base = _single_snapshot(orders, snaps[0], horizon_days, cats, False, label_includes_snapshot)
        if label:
            reb = rebuyers(label_orders, snaps[0], horizon_days, label_includes_snapshot) \
                .withColumn("rebuy", F.lit(True))
            base = base.join(reb, "user_id", "left").withColumn("rebuy", F.coalesce("rebuy", F.lit(False)))
    else:
        return _finish(_many_snapshots(orders, users, snaps, horizon_days, cats, label, label_includes_snapshot,
                                       label_orders), region_levels, canal_levels, cats, label)
    return _finish(_with_customer(base, users), region_levels, canal_levels, cats, label)


def _with_customer(rows: DataFrame, users: DataFrame) -> DataFrame:
    return rows.join(users.select("user_id", "signup_date", "region", "canal"), "user_id", "left")


def _hist_aggs(is_hist: Column, cats: list[str]) -> list[Column]:
    amt, cat = F.col("amount"), F.col("category")

    def when_hist(c):
        return F.when(is_hist, c)
    return [
        F.count(when_hist(F.lit(1))).alias("n"),
        F.sum(when_hist(amt)).alias("spend"),
        F.sum(when_hist(F.col("coupon_flag"))).alias("coupon_sum"),
        F.count(when_hist(F.col("coupon_flag"))).alias("coupon_n"),
        F.max(when_hist(F.col("order_date"))).alias("last_date"),
        F.sum(F.when(is_hist & cat.isNotNull(), amt)).alias("cat_total"),
        *[F.sum(F.when(is_hist & (cat == F.lit(c)), amt)).alias(f"cat_{i}") for i, c in enumerate(cats)],
    ]


def _horizon_bounds(s: dt.date, days: int, inclusive: bool) -> tuple[dt.date, dt.date]:
    return (s if inclusive else s + dt.timedelta(days=1)), s + dt.timedelta(days=days)


def _single_snapshot(orders, s, days, cats, label, inclusive) -> DataFrame:
    d = F.col("order_date")
    start, end = _horizon_bounds(s, days, inclusive)
    last_needed = max(s, end) if label else s
    is_hist = d <= F.lit(s)
    aggs = _hist_aggs(is_hist, cats)
    if label:
        aggs.append(F.max(d.between(F.lit(start), F.lit(end))).alias("rebuy"))
    out = orders.where(d <= F.lit(last_needed)).groupBy("user_id").agg(*aggs).where(F.col("n") > 0)
    return out.withColumn("snapshot_date", F.lit(s))


def _many_snapshots(orders, users, snaps, days, cats, label, inclusive, label_orders) -> DataFrame:
    arr = date_array(snaps)
    d = F.col("order_date")
    last_snap = snaps[-1]
    hist_snap = F.try_element_at(F.filter(arr, lambda s: s >= d), F.lit(1))
    hist_rows = (orders.where(d <= F.lit(last_snap))
                 .select("user_id", "order_date", "amount", "category", "coupon_flag",
                         hist_snap.alias("snap"), F.lit(True).alias("is_hist")))
    parts = hist_rows
    if label:
        src = label_orders if label_orders is not None else orders
        if inclusive:
            covers = F.filter(arr, lambda s: (s <= d) & (d <= F.date_add(s, days)))
        else:
            covers = F.filter(arr, lambda s: (s < d) & (d <= F.date_add(s, days)))
        # Distinct purchase days bound the label work by calendar days per customer.
        label_days = (src.where(d <= F.lit(last_snap + dt.timedelta(days=days)))
                      .where(d >= F.lit(snaps[0]))
                      .select("user_id", "order_date").distinct())
        label_rows = (label_days.select("user_id", F.explode(covers).alias("snap"))
                      .select("user_id", F.lit(None).cast("date").alias("order_date"),
                              F.lit(None).cast("double").alias("amount"),
                              F.lit(None).cast("string").alias("category"),
                              F.lit(None).cast("int").alias("coupon_flag"),
                              "snap", F.lit(False).alias("is_hist")))
        parts = hist_rows.unionByName(label_rows)
    is_hist = F.col("is_hist")
    aggs = _hist_aggs(is_hist, cats)
    if label:
        aggs.append(F.max(~is_hist).alias("rebuy"))
    per_snap = parts.groupBy("user_id", "snap").agg(*aggs)

    w = Window.partitionBy("user_id").orderBy("snap")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ["n", "spend", "coupon_sum", "coupon_n", "cat_total"] + [f"cat_{i}" for i in range(len(cats))]
    running = per_snap.select(
        "user_id", "snap", *( ["rebuy"] if label else []),
        *[F.sum(c).over(run).alias(c) for c in sums],
        F.max("last_date").over(run).alias("last_date"),
        F.lead("snap").over(w).alias("_next"))
    nxt = F.col("_next")
    covered = F.filter(arr, lambda s: (s >= F.col("snap")) & (nxt.isNull() | (s < nxt)))
    expanded = _with_customer(running, users).withColumn("snapshot_date", F.explode(covered))
    if label:
        expanded = expanded.withColumn(
            "rebuy", F.coalesce(F.col("rebuy") & (F.col("snapshot_date") == F.col("snap")), F.lit(False)))
    return expanded.where(F.col("n") > 0).drop("snap", "_next")


def _finish(joined: DataFrame, region_levels, canal_levels, cats, label) -> DataFrame:
    s = F.col("snapshot_date")
    spend = F.nanvl(F.coalesce(F.col("spend"), F.lit(0.0)), F.lit(0.0))  # an amount can be NaN
    tenure, arpu = tenure_and_arpu(F.datediff(s, F.col("signup_date")), spend)
    total = F.coalesce(F.col("cat_total"), F.lit(0.0))
    denom = F.when(total == 0, F.lit(1.0)).otherwise(total)
    shares = [F.nanvl(F.coalesce(F.col(f"cat_{i}"), F.lit(0.0)) / denom, F.lit(0.0)).alias(f"share_{c}")
              for i, c in enumerate(cats)]
    dummies = ([F.coalesce((F.col("region") == F.lit(lv)).cast("int"), F.lit(0)).alias(f"region_{lv}")
                for lv in region_levels] +
               [F.coalesce((F.col("canal") == F.lit(lv)).cast("int"), F.lit(0)).alias(f"canal_{lv}")
                for lv in canal_levels])
    cols = [s.alias("snapshot_date"), "user_id", "signup_date", "last_date"]
    if label:
        cols.append(F.when(F.col("rebuy"), 0).otherwise(1).cast("int").alias("churn_30d"))
    cols += [
        F.col("n").cast("bigint").alias("freq_180"),
        spend.alias("spend_total"),
        (spend / F.col("n")).alias("spend_avg"),
        F.coalesce(F.col("coupon_sum") / F.col("coupon_n"), F.lit(0.0)).alias("coupon_rate"),
        F.datediff(s, F.col("last_date")).cast("bigint").alias("recency_days"),
        tenure.alias("tenure_days"), arpu.alias("arpu"),
        *shares, *dummies, "region", "canal",
    ]
    return joined.select(*cols)


def feature_columns(category_levels: Sequence[str], region_levels: Sequence[str],
                    canal_levels: Sequence[str]) -> list[str]:
    """Model input order: base features, sorted shares, then dummies per column."""
    return (BASE_FEATURES + [f"share_{c}" for c in category_levels] +
            [f"region_{lv}" for lv in region_levels] + [f"canal_{lv}" for lv in canal_levels])
