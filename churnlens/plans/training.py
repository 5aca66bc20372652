"""Training jobs: sampling, candidate fits, calibration, selection and the
versioned bundle."""

from __future__ import annotations

import datetime as dt
import functools
import json
import uuid
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.functions.dates import as_date
from churnlens.operators import importance, metrics, models, sampling
from churnlens.plans import features as fjobs
from churnlens.plans import warehouse as wh
from churnlens.session import warehouse
from churnlens.sources import sinks

SEED = 42
TEST_SIZE = 0.25
FOLDS = 3
CADENCE_SNAPSHOTS = (dt.date(2024, 7, 1), dt.date(2024, 10, 1), dt.date(2025, 1, 1))


def model_features(manifest: dict) -> list[str]:
    return list(manifest["feature_cols"])


def feature_scales(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT) -> DataFrame:
    manifest = fjobs.feature_manifest(spark, data_dir, snapshot)
    table = fjobs.feature_table(spark, data_dir, snapshot)
    return models.feature_scales(table, model_features(manifest))


def stratified_split(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT,
                     seed: int = SEED) -> DataFrame:
    table = fjobs.feature_table(spark, data_dir, snapshot)
    return sampling.stratified_split(table, "user_id", "churn_30d", TEST_SIZE, seed)


def stratified_folds(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT,
                     seed: int = SEED) -> DataFrame:
    split = stratified_split(spark, data_dir, snapshot, seed)
    return sampling.stratified_folds(split.where(F.col("split") == "train"), "user_id", "churn_30d",
                                     FOLDS, seed)


def _split_tables(table, seed=SEED):
    """Feature rows with their split, materialised once for the fits."""
    split = sampling.stratified_split(table, "user_id", "churn_30d", TEST_SIZE, seed)
    joined = table.join(split.select("user_id", "split"), "user_id").checkpoint(eager=True)
    return joined.where(F.col("split") == "train").drop("split"), \
        joined.where(F.col("split") == "test").drop("split")


def fit_logistic(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT) -> DataFrame:
    """Coefficients of the logistic candidate fitted on all feature rows (scaled)."""
    manifest = fjobs.feature_manifest(spark, data_dir, snapshot)
    cols = model_features(manifest)
    table = fjobs.feature_table(spark, data_dir, snapshot).persist(StorageLevel.MEMORY_AND_DISK)
    cand = models.fit_candidate("LogReg", table, cols)
    coef = [float(x) for x in cand.model.coefficients.toArray()]
    rows = [(c, w) for c, w in zip(cols, coef)] + [("(intercept)", float(cand.model.intercept))]
    table.unpersist()
    return spark.createDataFrame(rows, "term string, coefficient double")


def _holdout_scores(spark, data_dir, name, snapshot) -> DataFrame:
    manifest = fjobs.feature_manifest(spark, data_dir, snapshot)
    train, test = _split_tables(fjobs.feature_table(spark, data_dir, snapshot))
    cand = models.fit_candidate(name, train, model_features(manifest))
    return cand.probability(test, "proba_churn").select("user_id", "churn_30d", "proba_churn")


def fit_random_forest(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT) -> DataFrame:
    return _holdout_scores(spark, data_dir, "RandomForest", snapshot)


def fit_gbt(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT) -> DataFrame:
    return _holdout_scores(spark, data_dir, "GBM", snapshot)


def _folds(train, seed=SEED):
    return sampling.stratified_folds(train, "user_id", "churn_30d", FOLDS, seed)


def fit_calibrated(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT,
                   name: str = "LogReg") -> DataFrame:
    """Holdout probabilities of one candidate with three-fold isotonic calibration."""
    cols = model_features(fjobs.feature_manifest(spark, data_dir, snapshot))
    train, test = _split_tables(fjobs.feature_table(spark, data_dir, snapshot))
    model = models.fit_calibrated(name, train, _folds(train), cols, k=FOLDS)
    return (model.transform(test).select("user_id", "churn_30d", "proba_churn")
            .withColumn("model_name", F.lit(name)))


def _leaderboard(table, feature_cols, candidates=models.CANDIDATES):
    spark = table.sparkSession
    train, test = _split_tables(table)
    folds = _folds(train).checkpoint()
    # Growing forests would hold all cores for long, while boosting waits with its many short jobs, one after another.
    spare = {"RandomForest": {"most_tasks": max(1, spark.sparkContext.defaultParallelism * 3 // 4 // FOLDS)}}

    def compete(name):
        model = models.fit_calibrated(name, train, folds, feature_cols, k=FOLDS, **spare.get(name, {}))
        s = model.transform(test).select("user_id", "churn_30d", "proba_churn").checkpoint(eager=True)
        return model, s, metrics.ranking_metrics(s, "proba_churn", "churn_30d").first()

    # Fitting takes many short jobs, which leave most of a cluster idle; so the candidates are fitted at the same time.
    with ThreadPool(len(candidates)) as pool:
        done = dict(zip(candidates, pool.map(inheritable_thread_target(spark)(compete), candidates)))
    fitted, scored = {n: d[0] for n, d in done.items()}, {n: d[1] for n, d in done.items()}
    rows = [(n, pos, m.roc_auc, m.average_precision) for pos, (n, (_, _, m)) in enumerate(done.items())]
    best = sorted(rows, key=lambda r: (-(r[3] if r[3] is not None else -1.0), r[1]))[0][0]
    board = spark.createDataFrame(
        [(n, a, p, n == best) for n, _, a, p in rows],
        "model_name string, roc_auc double, average_precision double, is_best boolean")
    return board, best, fitted, scored, train, test


def model_leaderboard(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT) -> DataFrame:
    """The three calibrated candidates ranked by holdout average precision."""
    cols = model_features(fjobs.feature_manifest(spark, data_dir, snapshot))
    return _leaderboard(fjobs.feature_table(spark, data_dir, snapshot), cols)[0]


def bundles_root(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse(spark, data_dir)}/bundles"


def trained_versions(spark, data_dir) -> list[str]:
    """Versions that are complete: the manifest is written last."""
    fs, p = sinks.files(spark, bundles_root(spark, data_dir))
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if sinks.table_exists(spark, f"{st.getPath()}/manifest"))


def train_churn_model(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT,
                      version: str | None = None) -> DataFrame:
    """Features, holdout, calibrated candidates, winner, threshold, bundle and reports."""
    s = as_date(snapshot)
    existing = trained_versions(spark, data_dir)
    if version is None:
        n = 1
        while f"t{n}" in existing:
            n += 1
        version = f"t{n}"
    elif version in existing:
        raise FileExistsError(f"bundle version {version!r} already exists")
    fjobs.build_feature_table(spark, data_dir, s)
    manifest = fjobs.feature_manifest(spark, data_dir, s)
    board, best, fitted, scored, train, test = _leaderboard(fjobs.feature_table(spark, data_dir, s), model_features(manifest))
    win = scored[best]
    th = metrics.risk_threshold(win, "proba_churn").first().threshold
    q = metrics.top_risk_quality(win, "proba_churn", "churn_30d", F.lit(th)).first()
    b = [r for r in board.collect() if r.model_name == best][0]
    train_rows, test_rows = train.count(), test.count()

    root = f"{bundles_root(spark, data_dir)}/{version}"
    model = f"model-{uuid.uuid4().hex}"  # an attempt that broke off may have left one
    fitted[best].save(f"{root}/{model}")
    bundle_manifest = {
        "version": version, "model": model, "partitions": models.training_partitions(spark), "created_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "snapshot_date": s.isoformat(), "best_model_name": best,
        "feature_cols": model_features(manifest), "threshold_top10": th,
        "category_levels": manifest["category_levels"], "region_levels": manifest["region_levels"],
        "canal_levels": manifest["canal_levels"], "holdout_roc_auc": b.roc_auc,
        "holdout_pr_auc": b.average_precision, "holdout_precision_top10": q.precision_top10,
        "holdout_recall_top10": q.recall_top10}
    reports = f"{warehouse(spark, data_dir)}/training_reports/version={version}"
    fs, at = sinks.files(spark, reports)
    if fs.exists(at):
        reports += f"/retry={uuid.uuid4().hex}"
    holdout = win.select("user_id", "proba_churn", F.col("churn_30d").alias("y_true"),
                         F.lit(version).alias("version"))
    holdout.write.mode("errorifexists").parquet(f"{reports}/scored_holdout")
    sinks.write_csv(holdout, f"{reports}/scored_holdout_csv")
    metrics.pr_curve(win, "proba_churn", "churn_30d").write.mode("errorifexists").parquet(f"{reports}/pr_curve")
    flagged = win.withColumn("pred", (F.col("proba_churn") >= F.lit(th)).cast("int"))
    metrics.classification_report(flagged, "churn_30d", "pred").write.mode("errorifexists") \
        .parquet(f"{reports}/classification_report")
    board.write.mode("errorifexists").parquet(f"{reports}/leaderboard")
    sinks.replace_table(spark.createDataFrame([(json.dumps(bundle_manifest),)], "manifest string").coalesce(1),
                        f"{root}/manifest")
    return spark.createDataFrame(
        [(version, best, float(th), b.roc_auc, b.average_precision, q.precision_top10, q.recall_top10,
          int(train_rows), int(test_rows), len(model_features(manifest)))],
        "version string, best_model_name string, threshold_top10 double, roc_auc double, pr_auc double, "
        "precision_top10 double, recall_top10 double, train_rows bigint, test_rows bigint, n_features int")


def trained_manifest(spark: SparkSession, data_dir: str, version: str) -> dict:
    path = f"{bundles_root(spark, data_dir)}/{version}/manifest"
    return json.loads(sinks.read_written(spark, path).first()[0])


def load_trained_bundle(spark: SparkSession, data_dir: str, version: str):
    """Manifest and calibrated model of a trained version; fails when absent."""
    if version not in trained_versions(spark, data_dir):
        raise LookupError(f"trained bundle version {version!r} not found")
    manifest = trained_manifest(spark, data_dir, version)
    root = f"{bundles_root(spark, data_dir)}/{version}"
    return manifest, models.CalibratedModel.load(spark, f"{root}/{manifest['model']}")


def feature_importance(spark: SparkSession, data_dir: str, snapshot=fjobs.TRAINING_SNAPSHOT,
                       seed: int = SEED) -> DataFrame:
    """Which inputs the newest bundle trained at a snapshot relies on, measured on its holdout.

    One is trained first only if there is none.
    """
    s = as_date(snapshot)

    def trained_then() -> list[dict]:
        manifests = [trained_manifest(spark, data_dir, v) for v in trained_versions(spark, data_dir)]
        return sorted((m for m in manifests if m["snapshot_date"] == s.isoformat()), key=lambda m: m["created_at"])

    if not trained_then():
        train_churn_model(spark, data_dir, s)
    manifest, model = load_trained_bundle(spark, data_dir, trained_then()[-1]["version"])
    _, holdout = _split_tables(fjobs.feature_table(spark, data_dir, s))
    return importance.feature_importance(holdout, model.transform, model_features(manifest), seed=seed)


def retraining_cadence(spark: SparkSession, data_dir: str, trained_on=CADENCE_SNAPSHOTS,
                       candidates=models.CANDIDATES) -> DataFrame:
    """Quality, month by month, of models trained at past snapshots.

    Each model is chosen and given its threshold as in ``train_churn_model``, then
    scores every later monthly snapshot.  No version is registered.
    """
    snapshots = fjobs.monthly_snapshots_table(spark, data_dir)
    cols = [c for c in fjobs.MONTHLY_COLUMNS if c not in ("snapshot_date", "user_id", "signup_date", "last_date",
                                                          "churn_30d")]
    on = F.col("snapshot_date")
    followed = []
    for t in trained_on:
        _, best, fitted, scored, _, _ = _leaderboard(snapshots.where(on == F.lit(t)), cols, candidates)
        threshold = metrics.risk_threshold(scored[best], "proba_churn").first().threshold
        later = fitted[best].transform(snapshots.where(on > F.lit(t))).select(
            on.alias("test_snapshot"), "churn_30d", "proba_churn").checkpoint(eager=True)
        rank = metrics.ranking_metrics(later, "proba_churn", "churn_30d", by=["test_snapshot"])
        top = metrics.top_risk_quality(later, "proba_churn", "churn_30d", F.lit(threshold), by=["test_snapshot"])
        followed.append(rank.join(top, "test_snapshot").withColumn("train_snapshot", F.lit(t)))
    return functools.reduce(DataFrame.unionByName, followed).select(
        "train_snapshot", "test_snapshot",
        F.months_between("test_snapshot", "train_snapshot").cast("int").alias("age_months"), "customers",
        F.col("positives").alias("churners"), "roc_auc", "average_precision", "precision_top10", "recall_top10")
