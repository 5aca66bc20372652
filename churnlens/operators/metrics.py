"""Exact evaluation of scored, labelled tables.

All ranking metrics share one frame: rows are grouped by distinct score into
``pos`` and ``neg`` counts (a partial aggregate), then running totals ``tp``
and ``fp`` in descending score order count the rows scoring at or above each
score (see ``ranking.running_totals``).  With P positives and N negatives:

* ROC-AUC = sum(neg * (tp - pos / 2)) / (P N)  -- ties count one half;
* average precision = sum(pos / P * tp / (tp + fp))  -- a step sum, not a
  trapezoid;
* the precision-recall curve is (t, tp / (tp + fp), tp / P) per distinct t,
  plus the end point (NULL, 1, 0).

``by`` names optional group columns; every metric is computed per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.operators.ranking import approx_quantile, exact_quantile, join_on_keys, running_totals


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def score_frame(scored: DataFrame, score_col: str = "proba", label_col: str = "label",
                by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Per (group, distinct score): pos, neg, tp, fp, P and N."""
    by = list(by)
    lab = F.col(label_col)
    counts = (scored.where(F.col(score_col).isNotNull() & lab.isNotNull())
              .groupBy(*by, F.col(score_col).alias("t"))
              .agg(F.sum(F.when(lab == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
                   F.sum(F.when(lab == 1, 0).otherwise(1)).cast("bigint").alias("neg")))
    # The counts feed several branches below; materialise them once instead of
    # recomputing the scored input per branch.
    counts = counts.checkpoint(eager=True)
    ranked = running_totals(counts, by, "t", ["pos", "neg"], descending=True, buckets=buckets)
    totals = (counts.groupBy(*by) if by else counts.groupBy()).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = join_on_keys(ranked, totals, by)
    return joined.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def ranking_metrics(scored: DataFrame, score_col: str = "proba", label_col: str = "label",
                    by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """ROC-AUC, average precision, positives and negatives per group.

    A metric is NULL when it is undefined (no positives, or no negatives for
    ROC-AUC).
    """
    by = list(by)
    fr = score_frame(scored, score_col, label_col, by, buckets)
    agg = fr.groupBy(*by, "P", "N").agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))))
        .alias("_ap"))
    p, n = F.col("P").cast("double"), F.col("N").cast("double")
    return agg.select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (p * n)).alias("roc_auc"),
        F.when(F.col("P") > 0, F.coalesce(F.col("_ap"), F.lit(0.0)) / p).alias("average_precision"),
        F.col("P").cast("bigint").alias("positives"), F.col("N").cast("bigint").alias("negatives"))


def roc_auc(scored: DataFrame, score_col: str = "proba", label_col: str = "label",
            by: Sequence[str] = ()) -> DataFrame:
    m = ranking_metrics(scored, score_col, label_col, by)
    return m.select(*by, "roc_auc", "positives", "negatives")


def average_precision(scored: DataFrame, score_col: str = "proba", label_col: str = "label",
                      by: Sequence[str] = ()) -> DataFrame:
    m = ranking_metrics(scored, score_col, label_col, by)
    return m.select(*by, "average_precision", "positives")


def pr_curve(scored: DataFrame, score_col: str = "proba", label_col: str = "label",
             by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at each distinct score, plus the end point per group."""
    by = list(by)
    fr = score_frame(scored, score_col, label_col, by).where(F.col("P") > 0)
    points = fr.select(*by, F.col("t").alias("threshold"),
                       (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                       (F.col("tp") / F.col("P")).alias("recall"))
    ends = fr.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def risk_threshold(scored: DataFrame, score_col: str = "proba", q: float = 0.9,
                   by: Sequence[str] = ()) -> DataFrame:
    """Exact linearly interpolated q-quantile of the scores: ``threshold``, ``rows``."""
    out = exact_quantile(scored, score_col, q, by, out_col="threshold")
    return out.select(*by, "threshold", F.col("n").alias("rows"))


def risk_threshold_approx(scored: DataFrame, score_col: str = "proba", q: float = 0.9,
                          by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """A score of the data within ``rows / accuracy`` ranks of the q-quantile."""
    out = approx_quantile(scored, score_col, q, by, accuracy, out_col="threshold")
    return out.select(*by, "threshold", F.col("n").alias("rows"))


def flag_top_risk(scored: DataFrame, threshold: DataFrame | float, score_col: str = "proba",
                  flag_col: str = "is_top10_risk", by: Sequence[str] = ()) -> DataFrame:
    """Flag rows scoring at or above the threshold, ties included.

    ``threshold`` is a number or a frame of one row per group holding a
    ``threshold`` column; a frame is joined on ``by`` (a one-row frame is a
    cross join with a single row).
    """
    if isinstance(threshold, (int, float)):
        return scored.withColumn(flag_col, F.col(score_col) >= F.lit(float(threshold)))
    th = threshold.select(*by, F.col("threshold").alias("_th"))
    joined = join_on_keys(scored, th, list(by), "left")
    return joined.withColumn(flag_col, F.col(score_col) >= F.col("_th")).drop("_th")


def confusion_counts(flagged: DataFrame, label_col: str = "label", pred_col: str = "pred",
                     by: Sequence[str] = ()) -> DataFrame:
    y, p = F.col(label_col), F.col(pred_col)
    aggs = [F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn")]
    return flagged.groupBy(*by).agg(*aggs) if by else flagged.agg(*aggs)


def classification_report(flagged: DataFrame, label_col: str = "label", pred_col: str = "pred",
                          by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means.

    Any 0/0 ratio is 0.
    """
    by = list(by)
    c = confusion_counts(flagged, label_col, pred_col, by)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))

    def z(a, b):
        return F.coalesce(_div(a, b), F.lit(0.0))

    def f1(pr, rc):
        return z(2 * pr * rc, pr + rc)
    p1, r1 = z(tp, tp + fp), z(tp, tp + fn)
    p0, r0 = z(tn, tn + fn), z(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    def row(name, pr, rc, f, sup):
        return F.struct(F.lit(name).alias("row_name"), pr.alias("precision"), rc.alias("recall"),
                        f.alias("f1"), sup.alias("support"))
    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("accuracy", none, none, z(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        row("weighted avg", z(p0 * s0 + p1 * s1, n), z(r0 * s0 + r1 * s1, n),
            z(f1(p0, r0) * s0 + f1(p1, r1) * s1, n), n))
    out = c.select(*by, F.explode(rows).alias("r"))
    return out.select(*by, "r.row_name", "r.precision", "r.recall", "r.f1",
                      F.col("r.support").cast("bigint").alias("support"))


def top_risk_quality(scored: DataFrame, score_col: str, label_col: str, threshold: Column,
                     by: Sequence[str] = ()) -> DataFrame:
    """Flagged count, precision and recall of class 1 when ``score >= threshold``."""
    flag = F.col(score_col) >= threshold
    y = F.col(label_col) == 1
    aggs = [F.count(F.lit(1)).alias("customers"), F.count_if(flag).alias("flagged"),
            F.count_if(flag & y).alias("_hits"), F.count_if(y).alias("_pos")]
    g = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return g.select(*by, "customers", "flagged",
                    _div(F.col("_hits").cast("double"), F.col("flagged")).alias("precision_top10"),
                    _div(F.col("_hits").cast("double"), F.col("_pos")).alias("recall_top10"))
