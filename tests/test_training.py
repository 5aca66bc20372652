"""Quality laws of the fitted candidates on the holdout."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import metrics
from churnlens.plans import features, training


@pytest.mark.parametrize("job", [training.fit_random_forest, training.fit_gbt], ids=["forest", "gbt"])
def test_candidate_beats_proxy_on_holdout(spark, sf_dir, job):
    scored = job(spark, sf_dir)
    rows = scored.collect()
    assert rows and all(0.0 <= r.proba_churn <= 1.0 for r in rows)
    model_auc = metrics.roc_auc(scored, "proba_churn", "churn_30d").first().roc_auc
    ft = features.feature_table(spark, sf_dir).select("user_id", "recency_days")
    r = F.col("recency_days").cast("double")
    proxy = scored.join(ft, "user_id").select((r / (r + 180.0)).alias("proba"), F.col("churn_30d").alias("label"))
    proxy_auc = metrics.roc_auc(proxy).first().roc_auc
    assert model_auc >= proxy_auc - 0.05
    again = {x.user_id: x.proba_churn for x in job(spark, sf_dir).collect()}
    assert again == pytest.approx({x.user_id: x.proba_churn for x in rows})


def test_fit_logistic_reaches_the_penalised_minimum(spark, sf_dir):
    import numpy as np
    coef = {r.term: r.coefficient for r in training.fit_logistic(spark, sf_dir).collect()}
    cols = features.feature_manifest(spark, sf_dir)["feature_cols"]
    scales = {r.feature: r.scale for r in training.feature_scales(spark, sf_dir).collect()}
    pdf = features.feature_table(spark, sf_dir).toPandas()
    X = pdf[cols].to_numpy(dtype=float) / np.array([scales[c] for c in cols])
    y = np.where(pdf.churn_30d.to_numpy() == 1, 1.0, -1.0)

    def objective(b, w):
        return np.sum(np.logaddexp(0, -y * (b + X @ w))) + 0.5 * w @ w
    got = objective(coef["(intercept)"], np.array([coef[c] for c in cols]))
    Z = np.hstack([np.ones((len(X), 1)), X])
    reg = np.diag([0.0] + [1.0] * len(cols))
    theta = np.zeros(len(cols) + 1)
    for _ in range(100):
        s = 1 / (1 + np.exp(y * (Z @ theta)))
        grad = -(Z.T @ (y * s)) + reg @ theta
        H = Z.T @ (Z * (s * (1 - s))[:, None]) + reg
        theta -= np.linalg.solve(H, grad)
    assert got <= objective(theta[0], theta[1:]) * (1 + 1e-6)


def test_training_job_links(spark, data_root):
    import os
    small = os.path.join(data_root, "sf0.001")
    first = training.train_churn_model(spark, small).first()
    assert first.n_features == 15
    with pytest.raises(FileExistsError):
        training.train_churn_model(spark, small, version=first.version)
    ft_rows = features.feature_table(spark, small).count()
    assert first.train_rows + first.test_rows == ft_rows
    manifest, model = training.load_trained_bundle(spark, small, first.version)
    assert manifest["best_model_name"] == first.best_model_name
    assert manifest["threshold_top10"] == pytest.approx(first.threshold_top10)
    from churnlens.session import warehouse
    saved = spark.read.parquet(f"{warehouse(spark, small)}/training_reports/version={first.version}/scored_holdout")
    th = metrics.risk_threshold(saved, "proba_churn").first().threshold
    assert th == pytest.approx(first.threshold_top10)
    q = metrics.top_risk_quality(saved, "proba_churn", "y_true", F.lit(th)).first()
    assert (q.precision_top10, q.recall_top10) == pytest.approx((first.precision_top10, first.recall_top10))
    test_rows = features.feature_table(spark, small).join(saved.select("user_id"), "user_id")
    rescored = {r.user_id: r.proba_churn for r in model.transform(test_rows).collect()}
    assert rescored == pytest.approx({r.user_id: r.proba_churn for r in saved.collect()})
    with pytest.raises(LookupError):
        training.load_trained_bundle(spark, small, "no-such-version")
    versions = training.trained_versions(spark, small)
    relied_on = training.feature_importance(spark, small).collect()
    assert training.trained_versions(spark, small) == versions  # nothing is fitted again
    assert {r.feature for r in relied_on} == set(manifest["feature_cols"])
    assert sorted(r.importance_rank for r in relied_on) == list(range(1, 16))
    newest = max((training.trained_manifest(spark, small, v) for v in versions), key=lambda m: m["created_at"])
    assert all((r.test_rows, r.base_auc) == (first.test_rows, pytest.approx(newest["holdout_roc_auc"])) for r in relied_on)
