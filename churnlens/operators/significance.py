"""How sure measured model quality is.

``auc_differences`` compares the AUCs of models on the same customers by DeLong's
method.  ``resampled_intervals`` gives intervals by a Poisson bootstrap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from churnlens.operators import metrics

#: Resamples of the bootstrap.
RESAMPLES = 2000
_SLICES = 64
_ROWS = 512


def auc_differences(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """AUC difference, its standard error and p-value for each pair of models.

    ``scored`` has version, user_id, proba and churn_30d.  A customer's placement is the
    share of the other class that the model ranks on the right side of it, ties counting
    half.  AUCs are means of placements; the variance of a difference follows from those
    of the placements' differences.
    """
    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")

    frame = metrics.score_frame(scored, "proba", "churn_30d", ["version"])
    lower = F.expr("try_divide(N - fp + neg / 2, N)")  # non-churners below a churner
    higher = F.expr("try_divide(tp - pos / 2, P)")  # churners above a non-churner
    ranked = frame.select("version", F.col("t").alias("proba"), lower.alias("lower"), higher.alias("higher"))
    placed = (scored.join(ranked, ["version", "proba"]).groupBy("user_id", "churn_30d")
              .pivot("version", list(models)).agg(F.first(F.expr("if(churn_30d = 1, lower, higher)"))))
    churner = F.col("churn_30d") == 1
    aggregates = [F.count("*").alias("customers"), F.count_if(churner).alias("p"), F.count_if(~churner).alias("n")]
    pairs = list(combinations(sorted(models), 2))
    for i, (a, b) in enumerate(pairs):
        apart = F.col(f"`{a}`") - F.col(f"`{b}`")
        aggregates += [F.avg(F.when(churner, F.col(f"`{a}`"))).alias(f"a{i}"),
                       F.avg(F.when(churner, F.col(f"`{b}`"))).alias(f"b{i}"),
                       F.var_samp(F.when(churner, apart)).alias(f"v{i}"),
                       F.var_samp(F.when(~churner, apart)).alias(f"w{i}")]
    each = F.explode(F.array(*[F.struct(
        F.lit(a).alias("version_a"), F.lit(b).alias("version_b"), "customers", F.col(f"a{i}").alias("auc_a"),
        F.col(f"b{i}").alias("auc_b"), F.round(F.col(f"a{i}") - F.col(f"b{i}"), 9).alias("auc_difference"),
        F.sqrt(F.col(f"v{i}") / F.col("p") + F.col(f"w{i}") / F.col("n")).alias("standard_error"))
        for i, (a, b) in enumerate(pairs)]))
    z = F.when(F.col("standard_error") >= 1e-12, F.col("auc_difference") / F.col("standard_error"))
    return (placed.agg(*aggregates).select(each.alias("pair")).select("pair.*")
            .withColumn("p_value", F.round(two_sided(z), 6)))


def resampled_intervals(rows: DataFrame, by: Sequence[str], resamples: int = RESAMPLES, level: float = 0.95) -> DataFrame:
    """Intervals of average precision and of the recall of flagged rows, per group.

    ``rows`` has ``by``, score (0 to 1), label (1 or 0) and flagged.  In a resample each row counts a
    Poisson(1) number of times.  Rows of one score are counted first and share one draw,
    whose seed is a hash of their group and score: every run draws the same.  Groups are cut
    into slices of the score range.  A first pass sums each slice, a second adds the sums of
    the slices above, so no task holds a group.
    """
    by = list(by)
    label = F.col("label") == 1
    counts = (rows.groupBy(*by, "score", "flagged").agg(F.count_if(label).alias("pos"), F.count_if(~label).alias("neg"))
              .withColumn("slice", F.least(F.floor(F.col("score") * _SLICES), F.lit(_SLICES - 1)).cast("int"))
              .withColumn("seed", F.xxhash64(*by, "score", "flagged")).checkpoint())
    keys = ", ".join(f"`{c}` {counts.schema[c].dataType.simpleString()}" for c in by)

    def draws(part: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
        """Rows from the highest score down, with how often each resample takes their positives and negatives."""
        part = part.sort_values(["score", "flagged"], ascending=False)
        scores = part["score"].to_numpy()
        start = 0
        while start < len(part):
            end = int(np.searchsorted(-scores, -scores[min(start + _ROWS, len(part)) - 1], "right"))  # keeps ties together
            some = part.iloc[start:end]
            taken = np.array([np.random.default_rng(seed % 2**64).poisson([[p], [n]], (2, resamples))
                              for seed, p, n in zip(some["seed"], some["pos"], some["neg"])])
            yield some, taken[:, 0], taken[:, 1]
            start = end

    def summed(part: pd.DataFrame) -> pd.DataFrame:
        pos, neg = (sum(d[i].sum(0) for d in draws(part)) for i in (1, 2))
        return part[[*by, "slice"]].head(1).assign(pos=[pos], neg=[neg])

    def above(sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums.sort_values("slice", ascending=False)
        for c in ("pos", "neg"):
            values = np.stack(sums[c])
            sums[c] = list(values.cumsum(0) - values)
        return sums

    def measured(part: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        tp, fp = (before[c].iloc[0].astype(float) for c in ("pos", "neg"))
        precision, hits, positives = np.zeros(resamples), np.zeros(resamples), np.zeros(resamples)
        for some, pos, neg in draws(part):
            last = np.flatnonzero(np.diff(some["score"].to_numpy(), append=np.nan) != 0)
            upto_tp, upto_fp = tp + pos.cumsum(0)[last], fp + neg.cumsum(0)[last]
            gained = np.diff(upto_tp, axis=0, prepend=tp[None])
            precision += (gained * upto_tp / np.maximum(upto_tp + upto_fp, 1)).sum(0)
            tp, fp = upto_tp[-1], upto_fp[-1]
            hits += pos[some["flagged"].to_numpy(bool)].sum(0)
            positives += pos.sum(0)
        return part[[*by, "slice"]].head(1).assign(precision=[precision], hits=[hits], positives=[positives])

    def bounds(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("slice")
        precision, hits, positives = (np.sum(np.stack(parts[c]), 0) for c in ("precision", "hits", "positives"))
        some, tail = positives > 0, (1 - level) / 2
        found = parts[by].head(1)
        for name, values in (("ap", precision), ("recall", hits)):
            low, high = (np.quantile(values[some] / positives[some], [tail, 1 - tail], method="inverted_cdf")
                         if some.any() else (None, None))
            found = found.assign(**{f"{name}_low": low, f"{name}_high": high})
        return found

    arrays = "slice int, pos array<long>, neg array<long>"
    offsets = (counts.groupBy(*by, "slice").applyInPandas(summed, f"{keys}, {arrays}")
               .groupBy(*by).applyInPandas(above, f"{keys}, {arrays}"))
    return (counts.groupBy(*by, "slice").cogroup(offsets.groupBy(*by, "slice"))
            .applyInPandas(measured, f"{keys}, slice int, precision array<double>, hits array<double>, positives array<double>")
            .groupBy(*by).applyInPandas(bounds, f"{keys}, ap_low double, ap_high double, recall_low double, recall_high double"))
