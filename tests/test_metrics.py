"""Ranking metrics, thresholds and the report against hand-worked values and
brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from churnlens.operators import metrics
from churnlens.operators.ranking import exact_quantile, running_totals

SCORES = [0.9, 0.8, 0.8, 0.4, 0.4, 0.1]
LABELS = [1, 1, 0, 1, 0, 0]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(list(zip(SCORES, LABELS)), "proba double, label int")


def test_hand_worked_metrics(small):
    m = metrics.ranking_metrics(small).collect()[0]
    assert m.roc_auc == pytest.approx(7 / 9)
    assert m.average_precision == pytest.approx(0.755556, abs=1e-6)
    assert (m.positives, m.negatives) == (3, 3)


def test_threshold_and_report(small):
    th = metrics.risk_threshold(small).collect()[0]
    assert th.threshold == pytest.approx(0.85) and th.rows == 6
    flagged = metrics.flag_top_risk(small, th.threshold).withColumn("pred", F.col("is_top10_risk").cast("int"))
    rep = {r.row_name: r for r in metrics.classification_report(flagged).collect()}
    assert rep["1"].precision == 1.0 and rep["1"].recall == pytest.approx(1 / 3)
    assert rep["0"].support == 3 and rep["accuracy"].f1 == pytest.approx(4 / 6)
    assert rep["accuracy"].precision is None


def test_pr_curve_points(small):
    pts = sorted((r.threshold if r.threshold is not None else -1, r.precision, r.recall)
                 for r in metrics.pr_curve(small).collect())
    want = sorted([(0.1, 0.5, 1.0), (0.4, 0.6, 1.0), (0.8, 2 / 3, 2 / 3), (0.9, 1.0, 1 / 3), (-1, 1.0, 0.0)])
    for a, b in zip(pts, want):
        assert a == pytest.approx(b)


def _brute_auc(s, y):
    pos = [a for a, b in zip(s, y) if b == 1]
    neg = [a for a, b in zip(s, y) if b == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def _brute_ap(s, y):
    P = sum(y)
    ap = 0.0
    for t in sorted(set(s), reverse=True):
        tp = sum(1 for a, b in zip(s, y) if a >= t and b == 1)
        fp = sum(1 for a, b in zip(s, y) if a >= t and b == 0)
        gain = sum(1 for a, b in zip(s, y) if a == t and b == 1) / P
        ap += gain * tp / (tp + fp)
    return ap


def _np_quantile(xs, q):
    xs = sorted(xs)
    h = q * (len(xs) - 1)
    lo = math.floor(h)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_grouped_metrics_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, round(rnd.random(), 2), rnd.randint(0, 1)) for g in ("a", "b", "c", None) for _ in range(300)]
    rows += [("d", 0.5, 1), ("d", 0.5, 1)]  # one class only: undefined ROC-AUC
    df = spark.createDataFrame(rows, "g string, proba double, label int")
    got = {r.g: r for r in metrics.ranking_metrics(df, by=["g"]).collect()}
    for g in ("a", "b", "c", None):
        s = [r[1] for r in rows if r[0] == g]
        y = [r[2] for r in rows if r[0] == g]
        assert got[g].roc_auc == pytest.approx(_brute_auc(s, y), rel=1e-12)
        assert got[g].average_precision == pytest.approx(_brute_ap(s, y), rel=1e-12)
    assert got["d"].roc_auc is None and got["d"].average_precision == pytest.approx(1.0)
    q = {r.g: r.quantile for r in exact_quantile(df, "proba", 0.9, ["g"], buckets=7).collect()}
    for g in ("a", "b", "c", "d", None):
        assert q[g] == pytest.approx(_np_quantile([r[1] for r in rows if r[0] == g], 0.9))


def test_running_totals_are_exact_across_buckets(spark):
    df = spark.createDataFrame([(i, 1) for i in range(1000)], "v long, c long")
    rows = running_totals(df, [], "v", ["c"], buckets=9).collect()
    assert sorted((r.v, r.cum_c) for r in rows) == [(i, i + 1) for i in range(1000)]
    rows = running_totals(df, [], "v", ["c"], descending=True, buckets=9).collect()
    assert sorted((r.v, r.cum_c) for r in rows) == [(i, 1000 - i) for i in range(1000)]


def test_default_ranges_split_large_groups(spark):
    rnd = random.Random(11)
    rows = [(g, round(rnd.random(), 3), rnd.randint(0, 1)) for g in ("x", "y") for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, proba double, label int")
    got = {r.g: r for r in metrics.ranking_metrics(df, by=["g"]).collect()}
    for g in ("x", "y"):
        s = [r[1] for r in rows if r[0] == g]
        y = [r[2] for r in rows if r[0] == g]
        assert got[g].roc_auc == pytest.approx(_brute_auc(s, y), rel=1e-12)
        assert got[g].average_precision == pytest.approx(_brute_ap(s, y), rel=1e-12)


def test_equal_values_are_spread_by_their_tiebreak(spark):
    df = spark.range(20000).select("id", F.lit(1.0).alias("v"), F.lit(1).cast("bigint").alias("c"))
    out = running_totals(df, [], "v", ["c"], descending=True, tiebreak=["id"], buckets=16)
    assert out.where(F.col("cum_c") != F.col("id") + 1).count() == 0
