"""Repurchase times, incidents, shifts, and how sure live quality and drift figures are."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from churnlens.operators import distributions, significance, survival
from churnlens.plans import assurance_sql as ref
from churnlens.plans import monitoring as mjobs
from churnlens.plans import quality as qjobs
from churnlens.plans import scoring as sjobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql", [(qjobs.time_to_repurchase, ref.TIME_TO_REPURCHASE_SQL),
                                     (mjobs.service_incidents, ref.SERVICE_INCIDENTS_SQL)])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir).collect(), duck.execute(sql).fetchall())


def test_bundles_compared(spark, sf_dir, duck):
    got = sjobs.bundle_significance(spark, sf_dir).collect()
    assert_same_rows([tuple(r)[:-1] for r in got], duck.execute(ref.BUNDLE_SIGNIFICANCE_SQL).fetchall(), rel=1e-6, abs_tol=1e-8)
    for r in got:
        normal = statistics.NormalDist().cdf(-abs(r.auc_difference / r.standard_error))
        assert r.p_value == pytest.approx(2 * normal, abs=1e-6)


def test_comparison_without_a_difference_or_a_class(spark):
    def compared(rows):
        scored = spark.createDataFrame([(v, i, p, c) for v in "ab" for i, p, c in rows],
                                       "version string, user_id long, proba double, churn_30d int")
        return significance.auc_differences(scored, ["b", "a"]).first()

    same = compared([(1, 0.5, 1), (2, 0.5, 0), (3, 0.7, 1), (4, 0.1, 0)])
    assert (same.version_a, same.auc_a, same.auc_difference, same.standard_error, same.p_value) == ("a", 0.875, 0, 0, None)
    alone = compared([(1, 0.5, 1), (2, 0.6, 1)])
    assert (alone.customers, alone.auc_a, alone.auc_difference, alone.standard_error) == (2, None, None, None)


def test_waits_by_hand(spark):
    """Made-up customers: one returns after 2 and 5 days, one after 2, one never."""
    days = {1: [1, 3, 8], 2: [4, 6], 3: [7]}
    orders = spark.createDataFrame([(u, dt.date(2025, 1, d)) for u, ds in days.items() for d in ds * 2],
                                   "user_id long, order_date date")
    waited = survival.waits(orders, dt.date(2025, 1, 10)).selectExpr("*", "cast(null as string) canal")
    # Waits: 2, 5, 2 ended; 2, 4, 3 unfinished.
    assert [tuple(r) for r in survival.kaplan_meier(waited, "canal").orderBy("days").collect()] == [
        (None, 2, 6, 2, pytest.approx(4 / 6)), (None, 5, 1, 1, 0.0)]


def shifts(values):
    """The recurrence, a day at a time."""
    normal = values[:30]
    mean, spread = statistics.mean(normal), max(statistics.stdev(normal), 1e-9)
    found = {}
    for direction, sign in (("up", 1), ("down", -1)):
        total, start = 0, 30
        for i in range(30, len(values)):
            total = max(0, total + sign * max(-2.5, min(2.5, (values[i] - mean) / spread)) - 0.5)
            if total > 5:
                found[direction] = start, i, statistics.mean(values[start:i + 1])
                break
            if total == 0:
                start = i + 1
    return found


def test_resampled_intervals(spark):
    rng = np.random.default_rng(4)
    score = rng.integers(0, 40, 300) / 40
    label = (rng.random(300) < score).astype(int)
    rows = [("m", float(s), int(y), bool(s > 0.8)) for s, y in zip(score, label)] + [("none", 0.5, 0, False)]
    schema = "month string, score double, label int, flagged boolean"
    got = {r.month: r for n in (1, 7) for r in significance.resampled_intervals(
        spark.createDataFrame(rows if n == 1 else rows[::-1], schema).repartition(n), ["month"]).collect()}
    again = significance.resampled_intervals(spark.createDataFrame(rows, schema), ["month"]).where("month = 'm'").first()
    assert got["m"] == again and tuple(got["none"])[1:] == (None,) * 4

    resampled = []
    for _ in range(4000):
        w = rng.poisson(1, 300)
        at = np.unique(score)
        tp, fp = (np.array([(w[(label == y) & (score >= t)]).sum() for t in at]) for y in (1, 0))
        gained = tp - np.append(tp[1:], 0)
        resampled.append(((gained * tp / np.maximum(tp + fp, 1)).sum() / tp[0], (w * label * (score > 0.8)).sum() / tp[0]))
    for values, low, high in zip(np.array(resampled).T, (again.ap_low, again.recall_low), (again.ap_high, again.recall_high)):
        assert (values < low).mean() <= 0.04 and (values <= low).mean() >= 0.01
        assert (values > high).mean() <= 0.04 and (values >= high).mean() >= 0.01


def test_distance_of_sketches(spark):
    rng = np.random.default_rng(6)
    sides = {"a": [*rng.normal(0, 1, 20000), *[0.5] * 4000], "b": [*rng.normal(0.3, 2, 9000), *[0.25] * 3000],
             "c": [*rng.normal(-1, 1, 3000)], "far": [99.0, 100.0]}
    rows = spark.createDataFrame([(s, float(v)) for s, vs in sides.items() for v in vs], "side string, x double")
    made = distributions.feature_sketches(rows, "side", ["x"]).select("side", "customers", "sketch")
    pairs = made.where("side = 'a'").crossJoin(made.toDF("that", "weight", "other")).selectExpr(
        "*", "that in ('b', 'c') pooled", "that = 'far' apart", "that = '' nothing")
    got = distributions.distances(pairs, {"side": "string"}, ["pooled", "apart", "nothing"]).first()
    a, b = np.sort(sides["a"]), np.sort(sides["b"] + sides["c"])
    at = np.concatenate([a, b])
    exact = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
    assert got.pooled == pytest.approx(exact, abs=0.005) and (got.apart, got.nothing) == (1, None)


def test_stored_sketches_are_reused(spark, sf_dir, monkeypatch):
    first = sorted(mjobs.drift_distance(spark, sf_dir).collect())
    assert len(first) == 5 * 11 and all(0 <= r.from_training <= 1 and 0 <= r.from_past_year <= 1 for r in first)
    monkeypatch.setattr(distributions, "feature_sketches", None)  # no month is summarised again
    assert sorted(mjobs.drift_distance(spark, sf_dir).collect()) == first
