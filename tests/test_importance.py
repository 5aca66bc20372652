"""Shuffled copies of a table and the importance of a model's inputs; bounded rows of a forest."""

from pyspark.sql import functions as F

from churnlens.operators import importance


def customers(spark, n=600):
    rows = [(i, float(i % 97), i % 13, 5.0, int(i % 97 > 48)) for i in range(n)]
    return spark.createDataFrame(rows, "user_id long, told double, ignored int, constant double, churn_30d int")


def test_one_column_is_dealt_anew_at_a_time(spark):
    table, columns = customers(spark), ["told", "ignored"]
    before = {r.user_id: r for r in table.collect()}
    copies = importance.shuffled_copies(table, columns).collect()
    assert len(copies) == 3 * len(before)
    for name in ["", *columns]:
        copy = {r.user_id: r for r in copies if r.shuffled == name}
        assert copy.keys() == before.keys()
        for c in columns:
            assert sorted(r[c] for r in copy.values()) == sorted(r[c] for r in before.values())
            moved = sum(copy[i][c] != before[i][c] for i in before)
            assert moved > 400 if c == name else moved == 0


def test_importance_of_what_a_model_uses_and_ignores(spark):
    def score(table):
        return table.withColumn("proba_churn", (F.col("told") + F.col("constant")) / 200)

    columns = ["ignored", "told", "constant"]
    found = importance.feature_importance(customers(spark), score, columns).collect()
    by_name = {r.feature: r for r in found}
    assert all(r.base_auc == 1.0 and r.test_rows == 600 for r in found)
    assert by_name["told"].importance_rank == 1 and 0.4 < by_name["told"].importance < 0.6
    assert (by_name["constant"].importance, by_name["ignored"].importance) == (0, 0)
    assert (by_name["constant"].importance_rank, by_name["ignored"].importance_rank) == (2, 3)
    again = importance.feature_importance(customers(spark).orderBy(F.desc("user_id")).repartition(5), score, columns)
    assert sorted(again.collect()) == sorted(found)
    assert importance.feature_importance(customers(spark).limit(0), score, columns).count() == 0
