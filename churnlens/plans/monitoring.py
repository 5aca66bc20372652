"""Monitoring jobs: service health, live model quality, drift and retraining."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from churnlens.functions.dates import month_starts, week_start
from churnlens.operators import distributions, incidents, maturity
from churnlens.operators import monitoring as mon
from churnlens.operators import service as svc
from churnlens.operators import significance
from churnlens.operators.features import BASE_FEATURES
from churnlens.operators.ranking import exact_quantile
from churnlens.plans import features as fjobs
from churnlens.plans import training as tjobs
from churnlens.plans import warehouse as wh
from churnlens.session import prepare, warehouse
from churnlens.sources import sinks, tables

DATA_END = dt.date(2025, 6, 30)
DRIFT_CURRENT = dt.date(2025, 5, 1)
RETRAIN_SNAPSHOT = dt.date(2025, 5, 1)
RETRAIN_VERSION = "v4"
NUMERIC_DRIFT_FEATURES = BASE_FEATURES + ["share_Accesorio", "share_Cerveza", "share_Destilado", "share_Vino"]
DISTANCE_FIRST, DISTANCE_LAST = dt.date(2025, 1, 1), dt.date(2025, 5, 1)
LABEL_WAITS = (0, 7, 30, 60, 120)
# Business floors of the live metrics.
METRIC_FLOORS = {"precision_top10": 0.9, "recall_top10": 0.1}
LOGGED_FEATURES = ["freq_180", "spend_total", "recency_days", "tenure_days"]


def _lines(spark, data_dir) -> DataFrame:
    prepare(spark)
    return svc.with_day(svc.distinct_lines(tables.read_service_log(spark, data_dir)))


def _prediction_lines(spark, data_dir) -> DataFrame:
    return _lines(spark, data_dir).where(F.col("endpoint").isin(list(svc.PREDICTION_ENDPOINTS)))


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return svc.availability(_lines(spark, data_dir)).select("day", "health_checks", "ok_checks", "availability")


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = svc.latency_summary(_prediction_lines(spark, data_dir), ["day", "endpoint"])
    return out.select("day", "endpoint", "requests", "timed_out", "mean_latency_ms", "p95_latency_ms",
                      "over_target")


def latency_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _prediction_lines(spark, data_dir).withColumn("hour", F.date_trunc("hour", "ts"))
    return svc.latency_p95_approx(lines, ["hour", "endpoint"]).select("hour", "endpoint", "requests",
                                                                      "p95_latency_ms")


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return svc.error_counts(_prediction_lines(spark, data_dir), ["day", "endpoint"]).select(
        "day", "endpoint", "requests", "server_errors", "unexpected_client_errors", "error_rate")


def service_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day; the day's rows replace that day in the report table."""
    lines = _lines(spark, data_dir)
    days = lines.select("day").distinct()
    pred = lines.where(F.col("endpoint").isin(list(svc.PREDICTION_ENDPOINTS)))
    avail = svc.availability(lines).select("day", "availability")
    errs = svc.error_counts(pred, ["day"]).select("day", "requests", "error_rate")
    p95 = exact_quantile(pred, "latency_ms", 0.95, ["day"], out_col="p95_latency_ms").drop("n")
    report = (days.join(avail, "day", "left").join(errs, "day", "left").join(p95, "day", "left")
              .select("day", "availability", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                      "p95_latency_ms", "error_rate",
                      (F.col("p95_latency_ms") <= F.lit(svc.P95_TARGET_MS)).alias("latency_target_met")))
    path = f"{warehouse(spark, data_dir)}/service_health_report"
    sinks.replace_partitions(report.withColumn("report_day", F.col("day")), path, ["report_day"])
    # The table keeps the days of earlier runs; return those of this one.
    return sinks.read_written(spark, path).join(days, "day", "left_semi").select("day", "availability", "requests", "p95_latency_ms", "error_rate",
                                           "latency_target_met")


def prediction_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log row once, written as the served log's clean copy."""
    prepare(spark)
    log = tables.read_prediction_log(spark, data_dir).distinct()
    path = f"{warehouse(spark, data_dir)}/prediction_log"
    sinks.replace_table(log, path)
    return sinks.read_written(spark, path).select(*tables.read_prediction_log(spark, data_dir).columns)


def _dedup_log(spark, data_dir) -> DataFrame:
    prepare(spark)
    return tables.read_prediction_log(spark, data_dir).distinct()


def attach_outcomes(spark: SparkSession, data_dir: str, data_end=DATA_END) -> DataFrame:
    """Logged predictions with their real 30-day outcome.

    Only purchases from the first prediction day on can decide an outcome, so
    the clean purchases are pruned to those months.
    """
    log = _dedup_log(spark, data_dir)
    first = log.agg(F.min(F.to_date("logged_at"))).first()[0]
    orders = wh.clean_purchases(spark, data_dir, until=data_end, since=first)
    if first is not None:
        orders = orders.where(F.col("order_date") >= F.lit(first))
    return mon.attach_outcomes(log, orders, data_end)


def performance_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both the ranking metrics and the counts read the outcomes; compute them once.
    return mon.performance_by_period(attach_outcomes(spark, data_dir).checkpoint(eager=True))


def model_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = performance_by_period(spark, data_dir).checkpoint(eager=True)  # one row per month and version
    b = tables.read_model_bundles(spark, data_dir).select(
        F.col("version").alias("model_version"), "holdout_pr_auc", "holdout_recall_top10")
    rep = perf.join(b, "model_version", "left").select(
        "month", "model_version", "predictions", "average_precision", "recall_top10", "holdout_pr_auc",
        "holdout_recall_top10",
        F.when(F.col("average_precision").isNotNull(), F.col("average_precision") / F.col("holdout_pr_auc"))
        .alias("pr_auc_ratio"),
        F.when(F.col("recall_top10").isNotNull(), F.col("recall_top10") / F.col("holdout_recall_top10"))
        .alias("recall_ratio"))
    path = f"{warehouse(spark, data_dir)}/model_performance_report"
    sinks.replace_partitions(rep.withColumn("report_month", F.col("month")), path, ["report_month"])
    # The table keeps the months of earlier runs; return those of this one.
    return sinks.read_written(spark, path).join(perf.select("month").distinct(), "month", "left_semi").select(*rep.columns)


def calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served version and tenth of the probability range: predictions, mean
    predicted probability and observed churn rate of the logged predictions."""
    return mon.calibration_bands(attach_outcomes(spark, data_dir)).select(
        "model_version", "band", "band_low", "predictions", "mean_proba", "observed_rate", "gap")


def retrain_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    report = model_performance_report(spark, data_dir)
    return mon.retrain_signals(report, tables.read_model_bundles(spark, data_dir))


def retrain_on_signal(spark: SparkSession, data_dir: str, snapshot=RETRAIN_SNAPSHOT,
                      version: str = RETRAIN_VERSION) -> DataFrame:
    """Retrain on the latest closed snapshot when the latest month calls for it.

    Older bundles stay loadable; an already registered version is kept as is.
    """
    sig = retrain_signals(spark, data_dir)
    latest = sig.where(F.col("month") == sig.agg(F.max("month")).first()[0]).agg(
        F.max(F.col("retrain").cast("int")).alias("r"), F.max(F.col("stale").cast("int")).alias("s"),
        F.max(F.col("sustained_drop").cast("int")).alias("d")).first()
    retrained = bool(latest.r)
    reason = None
    if retrained:
        reason = "+".join(x for x, on in (("stale", latest.s), ("performance", latest.d)) if on)
        if version not in tjobs.trained_versions(spark, data_dir):
            tjobs.train_churn_model(spark, data_dir, snapshot, version=version)
    return spark.createDataFrame(
        [(retrained, reason, version if retrained else None, snapshot if retrained else None)],
        "retrained boolean, reason string, new_version string, snapshot_date date")


def _stats(df: DataFrame, features, by=()) -> DataFrame:
    return mon.moment_stats(df, features, by)


def numeric_drift(spark: SparkSession, data_dir: str, current=DRIFT_CURRENT) -> DataFrame:
    base = _stats(fjobs.feature_table(spark, data_dir), NUMERIC_DRIFT_FEATURES)
    cur = _stats(fjobs.monthly_frame(spark, data_dir, [current]), NUMERIC_DRIFT_FEATURES)
    return mon.compare_moments(base, cur).select(
        "feature", "baseline_mean", "baseline_sd", "current_mean", "current_sd", "mean_shift", "sd_ratio",
        "drifted")


def _first_purchases(spark, data_dir, until) -> DataFrame:
    """Customers with history by ``until``: their first purchase date, region and canal.

    A customer has history at a day when their first purchase is not after it.
    """
    first = wh.clean_purchases(spark, data_dir, until=until).groupBy("user_id").agg(
        F.min("order_date").alias("first_date"))
    return first.join(wh.clean_users(spark, data_dir).select("user_id", "region", "canal"), "user_id")


def categorical_drift(spark: SparkSession, data_dir: str, current=DRIFT_CURRENT) -> DataFrame:
    """Share of each region and canal level among the customers with history, then and now."""
    base = fjobs.TRAINING_SNAPSHOT
    return mon.mix_shift(_first_purchases(spark, data_dir, max(base, current)), ["region", "canal"],
                         F.col("first_date") <= F.lit(base), F.col("first_date") <= F.lit(current))


def drift_report(spark: SparkSession, data_dir: str, current=DRIFT_CURRENT) -> DataFrame:
    num = numeric_drift(spark, data_dir, current).select(
        F.col("feature").alias("item"), F.lit("numeric").alias("kind"), F.col("mean_shift").alias("statistic"),
        "drifted", F.array().cast("array<string>").alias("new_levels"))
    cat = categorical_drift(spark, data_dir, current).groupBy("column_name").agg(
        (F.sum(F.abs(F.col("current_share") - F.col("baseline_share"))) / 2).alias("statistic"),
        F.max(F.col("is_new").cast("int")).alias("_any_new"),
        F.array_sort(F.collect_list(F.when(F.col("is_new"), F.col("level")))).alias("new_levels"))
    cat = cat.select(F.col("column_name").alias("item"), F.lit("categorical").alias("kind"), "statistic",
                     ((F.col("statistic") > 0.1) | (F.col("_any_new") == 1)).alias("drifted"), "new_levels")
    report = num.unionByName(cat)
    path = f"{warehouse(spark, data_dir)}/drift_report"
    sinks.replace_partitions(report.withColumn("snapshot_date", F.lit(current)), path, ["snapshot_date"])
    return sinks.read_written(spark, path).where(F.col("snapshot_date") == F.lit(current)).drop("snapshot_date")


def live_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _stats(fjobs.feature_table(spark, data_dir), LOGGED_FEATURES)
    log = _dedup_log(spark, data_dir).withColumn("month", F.trunc(F.to_date("logged_at"), "month"))
    cur = _stats(log, LOGGED_FEATURES, ["month"])
    return mon.compare_moments(base, cur, ["month"]).select(
        "month", "feature", "rows", "baseline_mean", "baseline_sd", "current_mean", "current_sd",
        "mean_shift", "sd_ratio", "drifted")


def category_mix_drift(spark: SparkSession, data_dir: str,
                       baseline=(dt.date(2024, 6, 1), dt.date(2024, 11, 30)),
                       current=(dt.date(2025, 1, 1), dt.date(2025, 6, 30))) -> DataFrame:
    orders = wh.clean_purchases(spark, data_dir, until=max(baseline[1], current[1]), since=min(baseline[0], current[0]))
    d = F.col("order_date")
    side = (F.when(d.between(F.lit(baseline[0]), F.lit(baseline[1])), F.lit("b"))
            .when(d.between(F.lit(current[0]), F.lit(current[1])), F.lit("c")))
    counts = (orders.where(F.col("category").isNotNull()).select("category", side.alias("side"))
              .where(F.col("side").isNotNull()).groupBy("category")
              .agg(F.count_if(F.col("side") == "b").alias("baseline_orders"),
                   F.count_if(F.col("side") == "c").alias("current_orders")))
    w = Window.partitionBy(F.lit(0))
    tb, tc = F.sum("baseline_orders").over(w), F.sum("current_orders").over(w)
    return counts.select(
        "category", "baseline_orders", "current_orders",
        F.coalesce(F.col("baseline_orders") / tb, F.lit(0.0)).alias("baseline_share"),
        F.coalesce(F.col("current_orders") / tc, F.lit(0.0)).alias("current_share"),
        ((F.col("baseline_orders") == 0) & (F.col("current_orders") > 0)).alias("is_new"))


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _dedup_log(spark, data_dir).withColumn("week_start", week_start(F.to_date("logged_at")))
    return log.groupBy("week_start", "model_version").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("proba_churn").alias("mean_proba"),
        F.avg((F.col("riesgo") == "ALTO").cast("double")).alias("alto_share"))


def feature_drift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drift of the model inputs per region and canal since the training snapshot."""
    snaps = fjobs.monthly_snapshots_table(spark, data_dir).where(
        F.col("snapshot_date") >= F.lit(fjobs.TRAINING_SNAPSHOT))
    users = wh.clean_users(spark, data_dir).select("user_id", "region", "canal")
    drift = mon.segment_drift(snaps.select("snapshot_date", "user_id", *NUMERIC_DRIFT_FEATURES)
                              .join(users, "user_id", "left"),
                              NUMERIC_DRIFT_FEATURES, ["region", "canal"], fjobs.TRAINING_SNAPSHOT)
    return drift.select("snapshot_date", "region", "canal", "feature", "baseline_customers", "current_customers",
                        "baseline_mean", "baseline_sd", "current_mean", "current_sd", "mean_shift", "sd_ratio",
                        "drifted", "first_drift")


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether callers send the inputs that the warehouse holds, per month, version and feature."""
    return mon.serving_skew(_dedup_log(spark, data_dir), wh.clean_purchases(spark, data_dir),
                            wh.clean_users(spark, data_dir))


def retrain_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and served version: drifted inputs, unseen levels and metrics below the business floor."""
    bundles = tables.read_model_bundles(spark, data_dir).select(
        F.col("version").alias("model_version"), F.col("snapshot_date").alias("trained_on"))
    served = (performance_by_period(spark, data_dir).join(bundles, "model_version")
              .withColumn("month_end", F.last_day("month")).checkpoint(eager=True))
    # One row per month and version.
    days = sorted({d for r in served.select("trained_on", "month_end").distinct().collect() for d in r})
    if not days:
        days = [fjobs.TRAINING_SNAPSHOT]
    moments = mon.moment_stats(fjobs.monthly_frame(spark, data_dir, days, label=False), NUMERIC_DRIFT_FEATURES,
                               ["snapshot_date"])
    customers = _first_purchases(spark, data_dir, days[-1]).checkpoint(eager=True)
    levels = mon.first_seen_levels(customers, wh.clean_purchases(spark, data_dir, until=days[-1]), ["region", "canal"])
    return mon.retrain_triggers(served, moments.checkpoint(eager=True), customers, levels, days, ["region", "canal"],
                                METRIC_FLOORS)


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many churn labels are still wrong at several delays after the horizon closes."""
    prepare(spark)
    return maturity.label_maturity(tables.read_purchases(spark, data_dir),
                                   month_starts(fjobs.MONTHLY_FIRST, fjobs.MONTHLY_LAST), LABEL_WAITS,
                                   fjobs.HORIZON_DAYS)


def service_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of each serving instance, by its failed health checks."""
    prepare(spark)
    return incidents.incidents(svc.distinct_lines(tables.read_service_log(spark, data_dir)))


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which daily service and score figures began a lasting shift."""
    service = service_health_report(spark, data_dir).unpivot(
        "day", ["availability", "error_rate", "p95_latency_ms"], "metric", "value")
    scores = (_dedup_log(spark, data_dir).groupBy(F.to_date("logged_at").alias("day"))
              .agg(F.avg("proba_churn").alias("mean_proba"), F.avg((F.col("riesgo") == "ALTO").cast("double")).alias("alto_share"))
              .unpivot("day", ["mean_proba", "alto_share"], "metric", "value"))
    return incidents.lasting_shifts(service.unionByName(scores))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals of the monthly live quality of each served bundle."""
    outcomes = attach_outcomes(spark, data_dir).checkpoint(eager=True)
    by = ["month", "model_version"]
    rows = outcomes.select(F.trunc(F.to_date("logged_at"), "month").alias("month"), "model_version",
                           F.col("proba_churn").alias("score"), F.col("churned_30d").alias("label"),
                           (F.col("riesgo") == "ALTO").alias("flagged"))
    return mon.performance_by_period(outcomes).join(significance.resampled_intervals(rows, by), by, "left").select(
        *by, "predictions", "average_precision", "ap_low", "ap_high", "recall_top10", "recall_low", "recall_high")


def _monthly_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored quantile sketches of each month's features; only months not yet summarised are read."""
    path = f"{warehouse(spark, data_dir)}/feature_sketches"
    snapshots = fjobs.monthly_snapshots_table(spark, data_dir)
    note = fjobs.monthly_note(spark, data_dir)
    wanted = set(month_starts(fjobs.MONTHLY_FIRST, fjobs.MONTHLY_LAST))
    if sinks.table_note(spark, path) == note:
        wanted -= {r[0] for r in sinks.read_written(spark, path).select("snapshot_date").distinct().collect()}
    if wanted:
        new = snapshots.where(F.col("snapshot_date").isin(sorted(wanted)))
        sinks.replace_partitions(distributions.feature_sketches(new, "snapshot_date", NUMERIC_DRIFT_FEATURES), path,
                                 ["snapshot_date"], note=note)
    return sinks.read_written(spark, path)


def drift_distance(spark: SparkSession, data_dir: str, first=DISTANCE_FIRST, last=DISTANCE_LAST) -> DataFrame:
    """Per month and feature: how far its distribution is from training's and from that of the year before."""
    sketches = _monthly_sketches(spark, data_dir)
    now, then = F.col("n.snapshot_date"), F.col("p.snapshot_date")
    trained, past = then == F.lit(fjobs.TRAINING_SNAPSHOT), then.between(F.add_months(now, -12), F.date_sub(now, 1))
    pairs = (sketches.where(F.col("snapshot_date").between(F.lit(first), F.lit(last))).alias("n")
             .join(sketches.alias("p"), (F.col("n.feature") == F.col("p.feature")) & (trained | past | (now == then)))
             .select("n.*", F.col("p.sketch").alias("other"), F.col("p.customers").alias("weight"),
                     trained.alias("from_training"), past.alias("from_past_year")))
    return distributions.distances(pairs, {"snapshot_date": "date", "feature": "string", "customers": "long"},
                                   ["from_training", "from_past_year"])
