"""Live model quality, input drift and retraining signals.

Outcomes: a prediction made on day d is labelled churned unless the customer
has a clean purchase dated from d to d + 30.  Rather than joining every
prediction to every purchase of its customer (a customer holding a large
share of all rows would emit all pairs), distinct (customer, day) keys of
predictions and purchases are merged in one window per customer, which finds
the first purchase on or after each prediction day.  The window sees at most
one row per calendar day per customer and side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnlens.operators import metrics
from churnlens.operators.features import tenure_and_arpu
from churnlens.operators.ranking import join_on_keys


def next_purchase_label(keys: DataFrame, purchase_days: DataFrame, days: int = 30,
                        out_col: str = "churned_30d") -> DataFrame:
    """For distinct (user_id, d): 0 when a purchase day lies in [d, d + days], else 1."""
    k = keys.select("user_id", "d", F.lit(1).alias("_k"))
    p = purchase_days.select("user_id", "d", F.lit(0).alias("_k"))
    w = (Window.partitionBy("user_id").orderBy(F.col("d").asc(), F.col("_k").desc())
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nxt = F.min(F.when(F.col("_k") == 0, F.col("d"))).over(w)
    merged = k.unionByName(p).select("user_id", "d", "_k", nxt.alias("_next"))
    return merged.where(F.col("_k") == 1).select(
        "user_id", "d",
        F.when(F.col("_next") <= F.date_add(F.col("d"), days), 0).otherwise(1).cast("int").alias(out_col))


def attach_outcomes(log: DataFrame, orders: DataFrame, data_end, days: int = 30) -> DataFrame:
    """Predictions whose horizon closed by ``data_end`` with their real outcome."""
    preds = (log.where(F.col("user_id").isNotNull()).withColumn("d", F.to_date("logged_at"))
             .where(F.date_add(F.col("d"), days) <= F.lit(data_end)))
    keys = preds.select("user_id", "d").distinct()
    buys = orders.select("user_id", F.col("order_date").alias("d")).distinct()
    labels = next_purchase_label(keys, buys, days)
    return preds.join(labels, ["user_id", "d"]).select(
        "logged_at", "user_id", "model_version", "proba_churn", "riesgo", "churned_30d")


def performance_by_period(outcomes: DataFrame, by: Sequence[str] = ("month", "model_version")) -> DataFrame:
    by = list(by)
    df = outcomes.withColumn("month", F.trunc(F.to_date("logged_at"), "month"))
    rank = metrics.ranking_metrics(df, "proba_churn", "churned_30d", by)
    flagged = F.col("riesgo") == "ALTO"
    pos = F.col("churned_30d") == 1
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("predictions"),
                                 F.count_if(pos).alias("positives"),
                                 F.count_if(flagged).alias("flagged"),
                                 F.count_if(flagged & pos).alias("_hits"))
    return counts.join(rank.select(*by, "roc_auc", "average_precision"), by, "left").select(
        *by, "predictions", "positives", "flagged", "roc_auc", "average_precision",
        F.when(F.col("flagged") > 0, F.col("_hits") / F.col("flagged")).alias("precision_top10"),
        F.when(F.col("positives") > 0, F.col("_hits") / F.col("positives")).alias("recall_top10"))


def moment_stats(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows, mean and sample sd per feature (one wide aggregate, then unpivot)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}")]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    per = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("mean"),
                             F.col(f"_s{i}").alias("sd")) for i, c in enumerate(features)])
    return wide.select(*by, F.col("_rows").alias("rows"), F.explode(per).alias("s")) \
        .select(*by, "rows", "s.feature", "s.mean", "s.sd")


def with_shift(compared: DataFrame, digits: int | None = None) -> DataFrame:
    """Add the mean shift in baseline sds, the sd ratio (rounded when asked) and the drift flag.

    ``compared`` holds ``baseline_mean``, ``baseline_sd``, ``current_mean`` and ``current_sd``.
    """
    ok = F.col("baseline_sd") != 0
    shift = F.when(ok, F.abs(F.col("current_mean") - F.col("baseline_mean")) / F.col("baseline_sd"))
    ratio = F.when(ok, F.col("current_sd") / F.col("baseline_sd"))
    if digits is not None:
        shift, ratio = F.round(shift, digits), F.round(ratio, digits)
    return compared.withColumns({"mean_shift": shift, "sd_ratio": ratio}).withColumn(
        "drifted", F.coalesce(F.col("mean_shift") > 0.5, F.lit(False)) |
        F.coalesce((F.col("sd_ratio") < 2.0 / 3.0) | (F.col("sd_ratio") > 1.5), F.lit(False)))


def compare_moments(baseline: DataFrame, current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Current against baseline moments per feature, with the drift flag."""
    b = baseline.select("feature", F.col("mean").alias("baseline_mean"), F.col("sd").alias("baseline_sd"))
    c = current.select(*by, "feature", "rows", F.col("mean").alias("current_mean"),
                       F.col("sd").alias("current_sd"))
    return with_shift(c.join(b, "feature").select(
        *by, "feature", "rows", "baseline_mean", "baseline_sd", "current_mean", "current_sd"))


def segment_drift(snapshots: DataFrame, features: Sequence[str], segment: Sequence[str], baseline) -> DataFrame:
    """Drift of each feature per segment and snapshot after ``baseline``, and when it first drifted.

    A null segment value is a segment of its own.  Deviations below 1e-9 count as 0.
    """
    keys = [*segment, "feature"]
    stats = moment_stats(snapshots, features, ["snapshot_date", *segment]).withColumn(
        "sd", F.when(F.col("sd") < 1e-9, 0.0).otherwise(F.col("sd"))).checkpoint(eager=True)
    on = F.col("snapshot_date")
    base = stats.where(on == F.lit(baseline)).select(
        *keys, F.col("rows").alias("baseline_customers"), F.col("mean").alias("baseline_mean"),
        F.col("sd").alias("baseline_sd"))
    later = stats.where(on > F.lit(baseline)).select(
        "snapshot_date", *keys, F.col("rows").alias("current_customers"), F.col("mean").alias("current_mean"),
        F.col("sd").alias("current_sd"))
    compared = with_shift(join_on_keys(later, base, keys, "left"), digits=6)
    first = F.min(F.when(F.col("drifted"), on)).over(Window.partitionBy(*keys))
    return compared.withColumn("first_drift", first).withColumn(
        "baseline_customers", F.coalesce("baseline_customers", F.lit(0)).cast("bigint"))


def level_counts(customers: DataFrame, columns: Sequence[str], counts: dict[str, Column],
                 merge=F.sum) -> DataFrame:
    """``counts`` per non-null level of each column, from one aggregate over all columns.

    ``merge`` combines the counts of a level's parts.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns]))
    return (customers.groupBy(*columns).agg(*[c.alias(name) for name, c in counts.items()])
            .select(*counts, each.alias("_l")).select("_l.*", *counts).where(F.col("level").isNotNull())
            .groupBy("column_name", "level").agg(*[merge(name).alias(name) for name in counts]))


def mix_shift(customers: DataFrame, columns: Sequence[str], in_baseline: Column, in_current: Column) -> DataFrame:
    """Shares of each column's levels among its non-null customers on two sides."""
    n = level_counts(customers, columns, {"_b": F.count_if(in_baseline), "_c": F.count_if(in_current)})
    w = Window.partitionBy("column_name")

    def share(c):
        return F.when(F.col(c) > 0, F.col(c) / F.sum(c).over(w)).otherwise(0.0)
    return n.where((F.col("_b") > 0) | (F.col("_c") > 0)).select(
        "column_name", "level", share("_b").alias("baseline_share"), share("_c").alias("current_share"),
        ((F.col("_b") == 0) & (F.col("_c") > 0)).alias("is_new"))


def retrain_signals(report: DataFrame, bundles: DataFrame, stale_days: int = 90,
                    min_ratio: float = 0.9) -> DataFrame:
    """Per month and version: bundle age, staleness, a sustained drop and the decision."""
    j = report.join(bundles.select(F.col("version").alias("model_version"), "created_at"), "model_version")
    age = F.datediff(F.last_day("month"), F.to_date("created_at")).cast("int")
    drop = (F.coalesce(F.col("pr_auc_ratio") < min_ratio, F.lit(False)) |
            F.coalesce(F.col("recall_ratio") < min_ratio, F.lit(False)))
    w = Window.partitionBy("model_version").orderBy("month")
    staged = j.select("month", "model_version", age.alias("age_days"), drop.alias("_drop"))
    prev_month, prev_drop = F.lag("month").over(w), F.lag("_drop").over(w)
    sustained = F.col("_drop") & F.coalesce(
        (prev_month == F.add_months(F.col("month"), -1)) & prev_drop, F.lit(False))
    out = staged.select("month", "model_version", "age_days", (F.col("age_days") >= stale_days).alias("stale"),
                        sustained.alias("sustained_drop"))
    return out.withColumn("retrain", F.col("stale") | F.col("sustained_drop"))


def calibration_bands(outcomes: DataFrame, bands: int = 10, by: Sequence[str] = ("model_version",)) -> DataFrame:
    """Predicted versus observed churn per equal-width probability band.

    Band b holds probabilities in [b / bands, (b + 1) / bands); a probability
    of exactly 1 falls in the last band.  A calibrated model has
    ``mean_proba`` close to ``observed_rate`` in every band.
    """
    p = F.col("proba_churn")
    band = F.least(F.floor(p * bands), F.lit(bands - 1)).cast("int")
    return (outcomes.where(p.isNotNull()).groupBy(*by, band.alias("band"))
            .agg(F.count(F.lit(1)).alias("predictions"), F.avg(p).alias("mean_proba"),
                 F.avg(F.col("churned_30d").cast("double")).alias("observed_rate"))
            .withColumn("band_low", F.col("band") / F.lit(float(bands)))
            .withColumn("gap", F.col("observed_rate") - F.col("mean_proba")))


def serving_skew(log: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Logged model inputs against the warehouse's values for that customer and day.

    Purchases are totalled per customer and day, then running totals over one
    customer's days give the values at every request day.
    """
    features = ["freq_180", "spend_total", "recency_days", "tenure_days"]
    requests = log.where(F.col("user_id").isNotNull()).withColumn("d", F.to_date("logged_at"))
    buys = orders.groupBy("user_id", F.col("order_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spend")).withColumn("asked", F.lit(False))
    asked = requests.select("user_id", "d").distinct().withColumn("asked", F.lit(True))
    so_far = (Window.partitionBy("user_id").orderBy("d", "asked")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = (buys.unionByName(asked, allowMissingColumns=True)
             .select("user_id", "d", "asked", F.sum("n").over(so_far).alias("_freq_180"),
                     F.sum("spend").over(so_far).alias("_spend_total"),
                     F.max(F.when(~F.col("asked"), F.col("d"))).over(so_far).alias("_last"))
             .where(F.col("asked") & (F.col("_freq_180") > 0))
             .join(users.select("user_id", "signup_date"), "user_id", "left"))
    tenure, _ = tenure_and_arpu(F.datediff("d", "signup_date"), F.col("_spend_total"))
    known = known.select("user_id", "d", "_freq_180", "_spend_total", F.datediff("d", "_last").alias("_recency_days"),
                         tenure.alias("_tenure_days"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("logged"),
                                         F.col(f"_{c}").cast("double").alias("actual")) for c in features]))
    compared = requests.join(known, ["user_id", "d"], "left").select(
        F.trunc("d", "month").alias("month"), "model_version", F.col("_freq_180").isNotNull().alias("_known"),
        pairs.alias("_p")).select("month", "model_version", "_known", "_p.*")
    off = F.abs(F.col("logged") - F.col("actual"))
    return compared.groupBy("month", "model_version", "feature").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("_known")).alias("no_history"),
        F.count_if(off > 0.005).alias("mismatches"),
        F.avg(F.when(F.col("_known"), F.col("logged"))).alias("logged_mean"),
        F.avg("actual").alias("warehouse_mean"), F.avg(off).alias("mean_abs_diff"))


def first_seen_levels(customers: DataFrame, orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, level, first_date): the first purchase date of each level's customers or orders."""
    seen = level_counts(customers, columns, {"first_date": F.min("first_date")}, merge=F.min)
    return seen.unionByName(level_counts(orders, ["category"], {"first_date": F.min("order_date")}, merge=F.min))


def retrain_triggers(served: DataFrame, moments: DataFrame, customers: DataFrame, levels: DataFrame,
                     days: Sequence, columns: Sequence[str], floors: dict[str, float]) -> DataFrame:
    """Drifted inputs, new levels and metrics below their floor per row of ``served``.

    ``served`` has month, model_version, the metrics, and the days ``trained_on``
    and ``month_end`` to compare; ``moments`` has the features' moments on all those
    ``days``, ``customers`` each customer's first purchase date, ``levels`` each level's.
    """
    keys = ["month", "model_version"]
    pairs = served.select(*keys, "trained_on", "month_end")

    def side(df, day, prefix, values, on):
        return df.select(F.col("snapshot_date").alias(day), *on, *[F.col(v).alias(f"{prefix}_{v}") for v in values])
    stats = (pairs.join(side(moments, "trained_on", "baseline", ["mean", "sd"], ["feature"]), "trained_on")
             .join(side(moments, "month_end", "current", ["mean", "sd"], ["feature"]), ["month_end", "feature"]))
    drifted = with_shift(stats).where("drifted").select(*keys, F.lit("drifted_inputs").alias("list"),
                                                        F.col("feature").alias("item"))

    per_day = level_counts(customers, columns, {f"_{i}": F.count_if(F.col("first_date") <= F.lit(d))
                                                for i, d in enumerate(days)})
    mix = per_day.select("column_name", "level", F.explode(F.array(*[
        F.struct(F.lit(d).alias("snapshot_date"), F.col(f"_{i}").alias("n")) for i, d in enumerate(days)])).alias("_d"))
    mix = mix.select("column_name", "level", "_d.*").withColumn("share", F.coalesce(F.try_divide(
        "n", F.sum("n").over(Window.partitionBy("column_name", "snapshot_date"))), F.lit(0.0)))
    on = ["column_name", "level"]
    moved = (pairs.join(side(mix, "trained_on", "baseline", ["share"], on), "trained_on")
             .join(side(mix, "month_end", "current", ["share"], on), ["month_end", *on])
             .groupBy(*keys, "column_name")
             .agg((F.sum(F.abs(F.col("current_share") - F.col("baseline_share"))) / 2).alias("distance"))
             .where(F.col("distance") > 0.1)
             .select(*keys, F.lit("drifted_inputs").alias("list"), F.col("column_name").alias("item")))

    fresh = pairs.join(levels, (F.col("first_date") > F.col("trained_on")) & (F.col("first_date") <= F.col("month_end"))) \
        .select(*keys, F.lit("new_levels").alias("list"), F.concat_ws("=", "column_name", "level").alias("item"))
    low = served.select(*keys, F.lit("below_floor").alias("list"), F.explode(F.array(*[
        F.when(F.col(m) < floor, F.lit(m)) for m, floor in floors.items()])).alias("item"))
    lists = ["drifted_inputs", "new_levels", "below_floor"]
    # The first union member keeps rows of ``served`` that no trigger hits.
    found = (pairs.select(*keys, F.lit(None).cast("string").alias("list"), F.lit(None).cast("string").alias("item"))
             .unionByName(drifted).unionByName(moved).unionByName(fresh).unionByName(low))
    out = found.groupBy(*keys).agg(*[
        F.array_sort(F.collect_set(F.when(F.col("list") == name, F.col("item")))).alias(name) for name in lists])
    return out.withColumn("retrain", F.size(F.concat(*lists)) > 0)
