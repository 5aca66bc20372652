"""Request validation and scoring on hand-built request bodies.

The bodies below are made up for the test, including the deliberately broken
ones.
"""

import datetime as dt
import json
import math

import pytest

from churnlens.operators import scoring as sc

FEATURES = ["freq_180", "spend_total", "spend_avg", "coupon_rate", "recency_days", "tenure_days", "arpu",
            "share_Accesorio", "share_Cerveza", "share_Destilado", "share_Vino", "region_Norte", "region_Sur",
            "canal_Web", "canal_WhatsApp"]
BUNDLE = {"version": "vt", "feature_cols": FEATURES, "coefficients": [0.01] * 15, "intercept": -1.0,
          "threshold_top10": 0.5, "best_model_name": "LogReg"}
T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _df(spark, bodies):
    rows = [(i, T, 100 + i, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, user_id long, body string")


SPARSE = [
    '{"features": {"coupon_rate": 0.25, "tenure_days": 90, "share_Vino": 1}}',
    '{"features": {}}',
    '{"features": {"freq_180": 1, "region_Centro": 1, "canal_Web": 1}}',
    '{"features": {"region_Centro": 1, "Freq_180": 3}}',
    '{"features": {"freq_180": 5, "recency_days": -5}}',
    '{"features": {"freq_180": "5"}}',
    '{"features": {"freq_180": NaN}}',
    '{"features": {"freq_180": null}}',
    '{"features": {"freq_180": 5',
    None,
    '{"features": {"freq_180": true}}',
    '[1, 2]',
    '{"other": {"freq_180": 1}}',
]


def test_sparse_reasons_and_alignment(spark):
    parsed = {r.request_id: r for r in sc.parse_feature_maps(_df(spark, SPARSE), FEATURES).collect()}
    reasons = [parsed[i].reason for i in range(len(SPARSE))]
    assert reasons == [None, "empty", None, "zero_sum", "zero_sum", None, "malformed", "malformed",
                       "malformed", "malformed", "malformed", "malformed", "malformed"]
    r0 = parsed[0]
    assert (r0.coupon_rate, r0.tenure_days, r0.share_Vino, r0.freq_180) == (0.25, 90.0, 1.0, 0.0)
    assert parsed[2].unknown_keys == 1 and parsed[3].unknown_keys == 2 and parsed[5].freq_180 == 5.0


def test_sparse_scores(spark):
    parsed = sc.parse_feature_maps(_df(spark, SPARSE), FEATURES)
    out = {r.request_id: r for r in sc.score_feature_maps(parsed, BUNDLE).collect()}
    assert set(out) == {0, 2, 5}
    z = -1.0 + 0.01 * (0.25 + 90 + 1)
    assert out[0].proba_churn == pytest.approx(1 / (1 + math.exp(-z)))
    assert not out[0].is_top10_risk and out[0].input_used_features == FEATURES and out[0].model_version == "vt"


#: A customer with two wine orders of 30.5 and 60 in 50 days, the last one 8 days ago.
RECORD = {"region": "Norte", "canal": "Tienda", "freq_180": 2, "recency_days": 8, "tenure_days": 50, "coupon_rate": 0,
          "spend_total": 90.5, "spend_avg": 45.25, "arpu": 54.3, "share_Vino": 1, "share_Cerveza": 0, "share_Destilado": 0,
          "share_Accesorio": 0}


def _rec(**changes):
    r = dict(RECORD)
    for k, v in changes.items():
        if v is KeyError:
            r.pop(k)
        else:
            r[k] = v
    return json.dumps(r)


TYPED = [
    _rec(), _rec(freq_180=KeyError), _rec(freq_180=5.5), _rec(freq_180=5.0), _rec(freq_180="5"),
    _rec(region=7), _rec(region="  sur  ", canal="WHATSAPP"), _rec(spend_total=None),
    _rec(extra="x" * 5000), '{"freq_180": NaN}', '{"freq_180": 5', None, _rec(spend_avg="12.5"),
    _rec(spend_avg="abc"), _rec(region=""),
]


def test_typed_validation(spark):
    fields = sc.record_fields(FEATURES)
    parsed = {r.request_id: r for r in sc.parse_records(_df(spark, TYPED), fields).collect()}
    reasons = [parsed[i].reason for i in range(len(TYPED))]
    assert reasons == [None, "missing_field", "invalid_value", None, None, "invalid_value", None,
                       "missing_field", None, "malformed", "malformed", "malformed", None, "invalid_value", None]


def test_typed_encoding_and_scores(spark):
    fields = sc.record_fields(FEATURES)
    ok = sc.parse_records(_df(spark, TYPED), fields).where("status = 'ok'")
    enc = {r.request_id: r for r in ok.select(
        "request_id", *sc.encode_levels("region", ["Norte", "Sur"]),
        *sc.encode_levels("canal", ["Web", "WhatsApp"])).collect()}
    assert (enc[0].region_Norte, enc[0].region_Sur, enc[0].canal_Web, enc[0].canal_WhatsApp) == (1, 0, 0, 0)
    assert (enc[6].region_Sur, enc[6].canal_WhatsApp) == (1, 1)
    vec = {r.request_id: r.features for r in ok.select("request_id", sc.feature_vector(FEATURES).alias("features")).collect()}
    assert vec[0] == [2, 90.5, 45.25, 0, 8, 50, 54.3, 0, 0, 0, 1, 1, 0, 0, 0]
    scored = {r.request_id: r for r in sc.score_records(ok, BUNDLE).collect()}
    z = -1.0 + 0.01 * (2 + 90.5 + 45.25 + 8 + 50 + 54.3 + 1 + 1)
    assert scored[0].riesgo == "ALTO" and scored[0].proba_churn == pytest.approx(1 / (1 + math.exp(-z)))


def test_retries_answered_once(spark):
    df = _df(spark, [SPARSE[0]])
    twice = df.unionByName(df)
    assert sc.parse_feature_maps(twice, FEATURES).count() == 1


def test_missing_bundle_version_fails_by_name(spark, sf_dir):
    from churnlens.operators.bundles import BundleNotFound
    from churnlens.plans import scoring
    with pytest.raises(BundleNotFound, match="v9"):
        scoring.load_bundle(spark, sf_dir, version="v9")
    assert {r.version for r in scoring.load_bundle(spark, sf_dir, version="v1").collect()} >= {"v1"}


def test_bodies_are_parsed_once(spark):
    numeric = sc.record_fields(FEATURES)
    valid = sc.parse_records(_df(spark, SPARSE), numeric).where("status = 'ok'").select(sc.feature_vector(FEATURES))
    accepted = sc.score_feature_maps(sc.parse_feature_maps(_df(spark, SPARSE), FEATURES), BUNDLE)
    for table in (valid, accepted):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1
