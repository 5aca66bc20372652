"""Scoring jobs: served bundles, request tables and the customer base."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.functions.dates import as_date
from churnlens.operators import bundles as bd
from churnlens.operators import features as feat
from churnlens.operators import metrics
from churnlens.operators import scoring as sc
from churnlens.operators import significance
from churnlens.operators.ranking import running_totals
from churnlens.plans import features as fjobs
from churnlens.plans import training
from churnlens.plans import warehouse as wh
from churnlens.session import prepare, warehouse
from churnlens.sources import sinks, tables

SPARSE_VERSION = "v1"
TYPED_VERSION = "v2"
BASE_VERSION = "v3"
AS_OF = dt.date(2025, 6, 1)
COMPARISON_SNAPSHOT = dt.date(2025, 5, 1)
RETRAINED_VERSION = "v4"
RETRAINING_SNAPSHOT = dt.date(2025, 5, 1)


def served_bundle(spark: SparkSession, data_dir: str, version: str) -> dict:
    """Load one served bundle once per job; fails naming a missing version."""
    return bd.load_served_bundle(tables.read_model_bundles(spark, data_dir), version)


def load_bundle(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Health-check facts per served version; a requested absent version fails."""
    bundles = tables.read_model_bundles(spark, data_dir)
    if version is not None:
        bd.load_served_bundle(bundles, version)
    return bd.bundle_facts(bundles)


def _parsed_maps(spark, data_dir, bundle) -> DataFrame:
    prepare(spark)
    return sc.parse_feature_maps(tables.read_feature_requests(spark, data_dir), bundle["feature_cols"])


def align_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    b = served_bundle(spark, data_dir, SPARSE_VERSION)
    return sc.aligned_feature_maps(_parsed_maps(spark, data_dir, b), b["feature_cols"])


def feature_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    b = served_bundle(spark, data_dir, SPARSE_VERSION)
    return sc.feature_map_rejects(_parsed_maps(spark, data_dir, b))


def score_feature_maps(spark: SparkSession, data_dir: str, version: str = SPARSE_VERSION) -> DataFrame:
    """Score every accepted sparse request; write answers and rejects."""
    b = served_bundle(spark, data_dir, version)
    parsed = _parsed_maps(spark, data_dir, b).persist(StorageLevel.MEMORY_AND_DISK)
    out = f"{warehouse(spark, data_dir)}/sparse_scoring"
    sinks.replace_table(sc.feature_map_rejects(parsed), f"{out}/rejects")
    sinks.replace_table(sc.score_feature_maps(parsed, b), f"{out}/answers")
    parsed.unpersist()
    return sinks.read_written(spark, f"{out}/answers")


def _parsed_records(spark, data_dir, bundle) -> DataFrame:
    prepare(spark)
    fields = sc.record_fields(bundle["feature_cols"])
    return sc.parse_records(tables.read_record_requests(spark, data_dir), fields)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    b = served_bundle(spark, data_dir, SPARSE_VERSION)
    return _parsed_records(spark, data_dir, b).select("request_id", "received_at", "status", "reason")


def encode_region_canal(spark: SparkSession, data_dir: str) -> DataFrame:
    b = served_bundle(spark, data_dir, SPARSE_VERSION)
    ok = _parsed_records(spark, data_dir, b).where(F.col("status") == "ok")
    return ok.select("request_id", "region", "canal",
                     *sc.encode_levels("region", ["Norte", "Sur"]), *sc.encode_levels("canal", ["Web", "WhatsApp"]))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    b = served_bundle(spark, data_dir, SPARSE_VERSION)
    ok = _parsed_records(spark, data_dir, b).where(F.col("status") == "ok")
    return ok.select("request_id", sc.feature_vector(b["feature_cols"]).alias("features"))


LOG_COLUMNS = ["logged_at", "user_id", "model_version", "proba_churn", "riesgo", "freq_180",
               "spend_total", "recency_days", "tenure_days", "region", "canal"]


def log_rows(scored: DataFrame) -> DataFrame:
    """Prediction-log rows of scored typed requests (answer time in whole seconds)."""
    return scored.select(
        F.date_trunc("second", F.current_timestamp()).alias("logged_at"), "user_id", "model_version",
        "proba_churn", "riesgo", F.col("freq_180").cast("bigint").alias("freq_180"), "spend_total",
        F.col("recency_days").cast("bigint").alias("recency_days"),
        F.col("tenure_days").cast("bigint").alias("tenure_days"), "region", "canal", "request_id")


def append_prediction_log(spark: SparkSession, scored: DataFrame, path: str) -> None:
    """Append one log row per scored request not logged before (rerun-safe).

    A request is logged on or after the day it was received, so only log
    partitions from the batch's first receipt day are probed, with the
    batch's request ids broadcast when their counted size allows.
    """
    new = log_rows(scored).withColumn("log_date", F.to_date("logged_at")).checkpoint(eager=True)
    existing = sinks.read_if_exists(spark, path)
    if existing is not None:
        first_day = scored.agg(F.min(F.to_date("received_at"))).first()[0]
        if first_day is not None:
            existing = existing.where(F.col("log_date") >= F.lit(first_day))
        keys = new.select("request_id").distinct().checkpoint()
        logged = existing.select("request_id").join(keys, "request_id", "left_semi")
        new = new.join(logged, "request_id", "left_anti")
    sinks.append_rows(new, path, ["log_date"])


def score_records(spark: SparkSession, data_dir: str, version: str = TYPED_VERSION) -> DataFrame:
    """Score valid typed requests, write rejects and append the prediction log."""
    b = served_bundle(spark, data_dir, version)
    parsed = _parsed_records(spark, data_dir, b).persist(StorageLevel.MEMORY_AND_DISK)
    out = f"{warehouse(spark, data_dir)}/typed_scoring"
    sinks.replace_table(parsed.where(F.col("status") == "rejected")
                        .select("request_id", "received_at", "reason"), f"{out}/rejects")
    scored = sc.score_records(parsed.where(F.col("status") == "ok"), b)
    answers = scored.select("request_id", "user_id", "proba_churn", "riesgo", "threshold_top10",
                            "model_version")
    sinks.replace_table(answers, f"{out}/answers")
    append_prediction_log(spark, scored, f"{out}/prediction_log")
    parsed.unpersist()
    return sinks.read_written(spark, f"{out}/answers")


def bundle_levels(bundle: dict) -> dict:
    cols = bundle["feature_cols"]
    return {"category": [c[len("share_"):] for c in cols if c.startswith("share_")],
            "region": list(bundle["region_levels"]), "canal": list(bundle["canal_levels"])}


def bundle_features(spark: SparkSession, data_dir: str, bundle: dict, snapshot, label: bool) -> DataFrame:
    """Feature rows at a snapshot in the bundle's own columns and levels."""
    lv = bundle_levels(bundle)
    return fjobs.monthly_frame(spark, data_dir, [as_date(snapshot)], category_levels=lv["category"],
                               region_levels=lv["region"], canal_levels=lv["canal"], label=label)


def customer_scores(spark: SparkSession, data_dir: str, version: str = BASE_VERSION, as_of=AS_OF) -> DataFrame:
    b = served_bundle(spark, data_dir, version)
    feats = bundle_features(spark, data_dir, b, as_of, label=False)
    p = bd.linear_score(b, F.col)
    return feats.select("user_id", p.alias("proba_churn"),
                        (p >= F.lit(float(b["threshold_top10"]))).alias("is_top10_risk"),
                        F.lit(version).alias("model_version"), "recency_days", "spend_total")


def score_customer_base(spark: SparkSession, data_dir: str, version: str = BASE_VERSION,
                        as_of=AS_OF) -> DataFrame:
    """Score every customer with history at the as-of date; replace that date's partition."""
    a = as_date(as_of)
    scores = customer_scores(spark, data_dir, version, a)
    path = f"{warehouse(spark, data_dir)}/customer_scores"
    sinks.replace_partitions(scores.withColumn("as_of_date", F.lit(a)), path, ["as_of_date"])
    return (sinks.read_written(spark, path).where(F.col("as_of_date") == F.lit(a))
            .select("user_id", "proba_churn", "is_top10_risk", "model_version"))


def top_risk_customers(spark: SparkSession, data_dir: str, version: str = BASE_VERSION,
                       as_of=AS_OF) -> DataFrame:
    """Flagged customers ranked by probability (ties by user_id) with segment and value.

    The rank is a global order; it is computed with bucketed running counts,
    so no single task ranks the whole list.
    """
    flagged = customer_scores(spark, data_dir, version, as_of).where("is_top10_risk")
    keyed = flagged.select("user_id", "proba_churn", "recency_days", "spend_total",
                           F.lit(1).cast("bigint").alias("_one"))
    ranked = running_totals(keyed, [], "proba_churn", ["_one"], descending=True, tiebreak=["user_id"],
                            prefix="_rank")
    users = wh.clean_users(spark, data_dir).select("user_id", "region", "canal")
    return ranked.join(users, "user_id", "left").select(
        "user_id", F.col("_rank_one").alias("risk_rank"), "proba_churn", "region", "canal",
        "recency_days", "spend_total")


def _bundle_rows(spark, data_dir) -> list[dict]:
    rows = tables.read_model_bundles(spark, data_dir).collect()
    return [r.asDict() for r in rows]


def score_with_bundles(spark: SparkSession, data_dir: str, snapshot, label: bool,
                       bundles: list[dict]) -> DataFrame:
    """One scan of the features at a snapshot, scored by every bundle.

    Columns are the union of the bundles' columns; the result holds one row
    per (version, customer) with ``proba`` and, when labelled, ``churn_30d``.
    """
    cats = sorted({c for b in bundles for c in bundle_levels(b)["category"]})
    regions = sorted({c for b in bundles for c in b["region_levels"]})
    canals = sorted({c for b in bundles for c in b["canal_levels"]})
    feats = fjobs.monthly_frame(spark, data_dir, [as_date(snapshot)], category_levels=cats,
                                region_levels=regions, canal_levels=canals, label=label)
    per = F.array(*[F.struct(F.lit(b["version"]).alias("version"),
                             bd.linear_score(b, F.col).alias("proba"),
                             F.lit(float(b["threshold_top10"])).alias("threshold")) for b in bundles])
    head = ["user_id"] + (["churn_30d"] if label else [])
    return feats.select(*head, F.explode(per).alias("s")).select(*head, "s.version", "s.proba", "s.threshold")


def bundle_comparison(spark: SparkSession, data_dir: str, snapshot=COMPARISON_SNAPSHOT) -> DataFrame:
    """Champion-challenger: every bundle scores the same labelled customers."""
    scored = score_with_bundles(spark, data_dir, snapshot, True, _bundle_rows(spark, data_dir))
    # Both quality aggregates read the scored customers; compute them once.
    scored = scored.checkpoint(eager=True)
    rank = metrics.ranking_metrics(scored, "proba", "churn_30d", by=["version"])
    top = metrics.top_risk_quality(scored, "proba", "churn_30d", F.col("threshold"), by=["version"])
    return rank.join(top, "version").select("version", "customers", "roc_auc", "average_precision",
                                            "flagged", "precision_top10", "recall_top10")


def bundle_significance(spark: SparkSession, data_dir: str, snapshot=COMPARISON_SNAPSHOT) -> DataFrame:
    """Per pair of bundles: whether one ranks the same customers better than the other, or by chance."""
    bundles = _bundle_rows(spark, data_dir)
    scored = score_with_bundles(spark, data_dir, snapshot, True, bundles).checkpoint(eager=True)
    return significance.auc_differences(scored, [b["version"] for b in bundles])


def backtest_bundle(spark: SparkSession, data_dir: str, version: str = "v1",
                    first=dt.date(2024, 12, 1), last=dt.date(2025, 5, 1)) -> DataFrame:
    """Quality of one bundle at each monthly snapshot after its training date."""
    b = served_bundle(spark, data_dir, version)
    lv = bundle_levels(b)
    from churnlens.functions.dates import month_starts
    snaps = month_starts(first, last)
    feats = fjobs.monthly_frame(spark, data_dir, snaps, category_levels=lv["category"],
                                region_levels=lv["region"], canal_levels=lv["canal"])
    scored = feats.select("snapshot_date", "churn_30d", bd.linear_score(b, F.col).alias("proba"))
    scored = scored.checkpoint(eager=True)
    rank = metrics.ranking_metrics(scored, "proba", "churn_30d", by=["snapshot_date"])
    top = metrics.top_risk_quality(scored, "proba", "churn_30d", F.lit(float(b["threshold_top10"])),
                                   by=["snapshot_date"])
    return rank.join(top, "snapshot_date").select("snapshot_date", "customers", "roc_auc",
                                                  "average_precision", "flagged", "precision_top10",
                                                  "recall_top10")


def score_with_trained_bundle(spark: SparkSession, data_dir: str, version: str = RETRAINED_VERSION,
                              as_of=AS_OF) -> DataFrame:
    """Score every customer with history at a date with a trained version, loaded by name.

    The retrained version is trained first when it isn't stored yet; any other
    version must be.  Features follow the bundle's columns and levels.  The scores
    are written by version and as-of date, replacing that date's.
    """
    s = as_date(as_of)
    if version == RETRAINED_VERSION and version not in training.trained_versions(spark, data_dir):
        training.train_churn_model(spark, data_dir, RETRAINING_SNAPSHOT, version)
    manifest, model = training.load_trained_bundle(spark, data_dir, version)
    orders = wh.clean_purchases(spark, data_dir, until=s)
    table = feat.snapshot_features(orders, wh.clean_users(spark, data_dir), [s], 0, manifest["category_levels"],
                                   manifest["region_levels"], manifest["canal_levels"], label=False)
    threshold = F.lit(float(manifest["threshold_top10"]))
    scores = model.transform(table).select(
        "user_id", "proba_churn", (F.col("proba_churn") >= threshold).alias("is_top10_risk"),
        threshold.alias("threshold_top10"), F.lit(version).alias("model_version"), F.lit(s).alias("as_of_date"))
    path = f"{warehouse(spark, data_dir)}/trained_scores/{version}"
    sinks.replace_partitions(scores, path, ["as_of_date"])
    return sinks.read_written(spark, path).where(F.col("as_of_date") == F.lit(s)).drop("as_of_date")
