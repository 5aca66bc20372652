"""Scoring of sparse feature maps and typed records.

Sparse requests (``{"features": {name: number}}``): a body is well-formed
when it is a JSON object whose ``features`` is an object of finite numbers or
numeric strings.  Checks, first failing wins: ``malformed``, ``empty`` (no
keys), ``zero_sum`` (the aligned model values add up to exactly 0).  Names are
matched exactly; unknown names are ignored and counted.

Typed records (a flat object of model inputs plus raw region and canal):
``malformed`` (not a JSON object), ``missing_field`` (a required field absent
or null), ``invalid_value`` (a count field not integral, another numeric field
not a finite number or numeric string, region or canal not a string).  No
range checks.

Retried requests (rows repeating a ``request_id``) are answered once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.functions import requests as rq
from churnlens.functions.text import matches_level
from churnlens.operators.bundles import linear_score

COUNT_FIELDS = ("freq_180", "recency_days", "tenure_days")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; retried rows are identical copies."""
    return requests.dropDuplicates(["request_id"])


def parse_feature_maps(requests: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Adds ``reason`` (NULL when accepted), the aligned values and ``unknown_keys``."""
    staged = rq.with_once(distinct_requests(requests), _m=rq.object_map(rq.parsed("body"), "$.features"))
    m = F.col("_m")
    aligned = [rq.aligned_value(m, c).alias(c) for c in feature_cols]
    total = sum((rq.aligned_value(m, c) for c in feature_cols[1:]), rq.aligned_value(m, feature_cols[0]))
    reason = (F.when(m.isNull() | ~rq.all_values_finite(m), F.lit("malformed"))
              .when(F.size(m) == 0, F.lit("empty"))
              .when(total == 0, F.lit("zero_sum")))
    return rq.with_once(staged, reason=reason).select("request_id", "received_at", "user_id", "reason", *aligned,
                                                      F.when(m.isNotNull(), rq.unknown_key_count(m, feature_cols))
                                                      .alias("unknown_keys"))


def aligned_feature_maps(parsed: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Well-formed, non-empty requests with their aligned values (zero-sum kept)."""
    return (parsed.where(F.col("reason").isNull() | (F.col("reason") == "zero_sum"))
            .select("request_id", "user_id", *feature_cols, "unknown_keys"))


def feature_map_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def score_feature_maps(parsed: DataFrame, bundle: dict) -> DataFrame:
    """Accepted requests scored with a served bundle."""
    ok = parsed.where(F.col("reason").isNull())
    p = linear_score(bundle, F.col)
    return ok.select(
        "request_id", "user_id", p.alias("proba_churn"),
        (p >= F.lit(float(bundle["threshold_top10"]))).alias("is_top10_risk"),
        F.lit(float(bundle["threshold_top10"])).alias("threshold_top10"),
        F.lit(bundle["best_model_name"]).alias("best_model_name"),
        F.lit(bundle["version"]).alias("model_version"),
        F.array(*[F.lit(c) for c in bundle["feature_cols"]]).alias("input_used_features"))


def record_fields(feature_cols: Sequence[str]) -> list[str]:
    """The numeric inputs of a typed record: model columns that are not dummies."""
    return [c for c in feature_cols if not c.startswith(("region_", "canal_"))]


def parse_records(requests: DataFrame, numeric_fields: Sequence[str]) -> DataFrame:
    """Adds ``status``, ``reason``, the numeric fields as double and raw region / canal."""
    text_fields = ("region", "canal")
    staged = rq.with_once(distinct_requests(requests), _v=rq.parsed("body"))
    staged = rq.with_once(staged, _m=rq.object_map(F.col("_v")),
                          **{f"_{f}_type": rq.json_type("_v", f"$.{f}") for f in text_fields})
    m = F.col("_m")
    fields = [*numeric_fields, *text_fields]

    def val(f):
        return F.try_element_at(m, F.lit(f))
    missing = F.exists(F.array(*[val(f).isNull() for f in fields]), lambda x: x)
    bad = [~rq.is_integral_number(val(f)) if f in COUNT_FIELDS else ~rq.is_finite_number(val(f))
           for f in numeric_fields]
    bad += [F.col(f"_{f}_type") != F.lit("STRING") for f in text_fields]
    invalid = F.exists(F.array(*bad), lambda x: x)
    reason = (F.when(m.isNull(), F.lit("malformed"))
              .when(missing, F.lit("missing_field"))
              .when(invalid, F.lit("invalid_value")))
    return rq.with_once(staged, reason=reason).select(
        "request_id", "received_at", "user_id",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"), "reason",
        *[val(f).try_cast("double").alias(f) for f in numeric_fields],
        val("region").alias("region"), val("canal").alias("canal"))


def encode_levels(col: str, levels: Sequence[str], trim: bool = True) -> list[Column]:
    """One 0/1 indicator ``<col>_<level>`` per level, ignoring case (and spaces)."""
    return [matches_level(col, lv, trim).cast("int").alias(f"{col}_{lv}") for lv in levels]


def record_value(name: str) -> Column:
    """Model value of a typed record: a numeric field, or an indicator of a
    ``region_<L>`` / ``canal_<L>`` name computed from the raw text."""
    for prefix in ("region_", "canal_"):
        if name.startswith(prefix):
            return matches_level(prefix[:-1], name[len(prefix):]).cast("double")
    return F.col(name).cast("double")


def feature_vector(feature_cols: Sequence[str]) -> Column:
    return F.array(*[record_value(c) for c in feature_cols])


def score_records(valid: DataFrame, bundle: dict) -> DataFrame:
    """Valid typed records scored with a served bundle and banded ALTO / BAJO."""
    p = linear_score(bundle, record_value)
    th = float(bundle["threshold_top10"])
    return valid.select(
        "request_id", "user_id", p.alias("proba_churn"),
        F.when(p >= F.lit(th), F.lit("ALTO")).otherwise(F.lit("BAJO")).alias("riesgo"),
        F.lit(th).alias("threshold_top10"), F.lit(bundle["version"]).alias("model_version"),
        *[F.col(c) for c in valid.columns if c not in ("request_id", "user_id")])
