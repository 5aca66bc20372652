"""Model bundles: what a scoring job needs to answer for one model version.

Two kinds of bundle are handled:

* *served* bundles, rows of the ``model_bundles`` table: a logistic stand-in
  (``feature_cols``, ``coefficients``, ``intercept``) with its threshold and
  kept dummy levels; scored with one JVM-side expression.
* *trained* bundles written by the training job: a calibrated ensemble saved
  with Spark ML writers, plus a JSON manifest (feature order, levels,
  threshold, metrics).  Versions are never overwritten; loading an older
  version is a rollback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


class BundleNotFound(LookupError):
    pass


def bundle_facts(bundles: DataFrame) -> DataFrame:
    """What a health check reports per served version."""
    latest = bundles.agg(F.max("created_at").alias("_latest"))
    return (bundles.crossJoin(latest).select(
        "version", F.size("feature_cols").cast("int").alias("n_features"), "threshold_top10",
        "best_model_name",
        (F.size("coefficients") == F.size("feature_cols")).alias("consistent"),
        (F.col("created_at") == F.col("_latest")).alias("is_latest")))


def load_served_bundle(bundles: DataFrame, version: str) -> dict:
    """One served bundle as a dict (it is one small row); fails when absent."""
    rows = bundles.where(F.col("version") == F.lit(version)).limit(2).collect()
    if not rows:
        raise BundleNotFound(f"model bundle version {version!r} not found")
    b = rows[0].asDict()
    if len(b["coefficients"]) != len(b["feature_cols"]):
        raise ValueError(f"bundle {version!r}: coefficients and feature_cols differ in length")
    return b


def linear_score(bundle: dict, value_of) -> Column:
    """1 / (1 + exp(-(intercept + sum coefficient_i * feature_i)))."""
    z = F.lit(float(bundle["intercept"]))
    for name, w in zip(bundle["feature_cols"], bundle["coefficients"]):
        z = z + F.lit(float(w)) * value_of(name).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
