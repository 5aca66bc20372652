"""What a model relies on: the fall in its AUC when one input is dealt out anew among the rows.

All inputs are shuffled and scored in one pass.  Receivers are ranked by one hash
of their key and each input's values by another, and equal ranks meet: a random
permutation that uses every value once, without gathering a column anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from churnlens.operators import metrics
from churnlens.operators.ranking import running_totals

#: Marks the rows that are left as they are.
UNTOUCHED = ""


def shuffled_copies(table: DataFrame, columns: Sequence[str], key: str = "user_id", seed: int = 42) -> DataFrame:
    """The table once untouched and once for each of ``columns``, named by ``shuffled``, with its values dealt anew.

    ``table`` has one row per key.  The same rows and seed give the same copies,
    whatever their order.  ``columns`` become doubles.
    """
    cells = [F.struct(F.lit(UNTOUCHED).alias("shuffled"), F.lit(None).cast("double").alias("_value"))]
    cells += [F.struct(F.lit(c).alias("shuffled"), F.col(c).cast("double").alias("_value")) for c in columns]
    places = (table.select(key, F.explode(F.array(*cells)).alias("_cell")).select(key, "_cell.*")
              .withColumn("_place", F.xxhash64(F.lit(seed), F.col("shuffled"), F.col(key)))
              .withColumn("_one", F.lit(1).cast("bigint")))
    ranked = running_totals(places, ["shuffled"], "_place", ["_one"], tiebreak=[key], prefix="_rank")
    untouched = F.col("shuffled") == UNTOUCHED
    given = ranked.where(~untouched).select("_rank_one", "shuffled", "_value")
    dealt = (ranked.where(untouched).select(key, "_rank_one").join(given, "_rank_one").drop("_rank_one")
             .unionByName(table.select(key, cells[0].alias("_cell")).select(key, "_cell.*")))
    rest = [c for c in table.columns if c not in columns]
    return table.join(dealt, key).select("shuffled", *rest, *[
        F.when(F.col("shuffled") == c, F.col("_value")).otherwise(F.col(c).cast("double")).alias(c) for c in columns])


def feature_importance(table: DataFrame, score: Callable[[DataFrame], DataFrame], columns: Sequence[str],
                       label: str = "churn_30d", key: str = "user_id", seed: int = 42) -> DataFrame:
    """Per column the AUC before and after shuffling it, their difference and its rank.

    ``score`` adds ``proba_churn`` to a table.  A column that is constant, or that
    the model ignores, has importance 0.  Without rows of both classes the AUCs are null.
    """
    scored = score(shuffled_copies(table, columns, key, seed)).select("shuffled", label, "proba_churn")
    found = metrics.ranking_metrics(scored, "proba_churn", label, by=["shuffled"]).checkpoint()
    untouched = F.col("shuffled") == UNTOUCHED
    base = found.where(untouched).select((F.col("positives") + F.col("negatives")).alias("test_rows"),
                                         F.col("roc_auc").alias("base_auc"))
    fall = found.where(~untouched).crossJoin(F.broadcast(base)).select(  # one row
        F.col("shuffled").alias("feature"), "test_rows", "base_auc", F.col("roc_auc").alias("shuffled_auc"),
        (F.col("base_auc") - F.col("roc_auc")).alias("importance"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("importance"), "feature")  # a row per feature
    return fall.withColumn("importance_rank", F.row_number().over(order))
