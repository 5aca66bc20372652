"""Outcomes don't depend on how both logs arrive."""

import datetime as dt

import pytest

from churnlens.operators import ingest
from churnlens.operators import monitoring as mon
from churnlens.plans.monitoring import DATA_END
from churnlens.sources import schemas, sinks
from churnlens.streaming import outcomes

UTC = dt.timezone.utc


def purchase(user, order, day, came_in, amount=5.0):
    return user, order, day and dt.date.fromisoformat(day), amount, "Vino", 0, dt.datetime.fromisoformat(came_in).replace(tzinfo=UTC)


def answer(user, at):
    return (dt.datetime.fromisoformat(at).replace(tzinfo=UTC), user, "v1", 0.5, "BAJO", 1, 2, 3, 4.0, "Sur", "Web")


# Made-up customers and orders.
PURCHASES = [
    purchase(1, "1-1", "2025-01-20", "2025-01-20"),
    purchase(2, "2-1", "2025-01-31", "2025-04-20"),  # in time, but known months later
    purchase(3, "3-1", "2025-01-25", "2025-01-26"), purchase(3, "3-1", "2025-03-25", "2025-05-01"),  # moved out of the horizon
    purchase(4, "4-1", "2025-01-15", "2025-01-15"), purchase(4, "4-1", "2025-01-15", "2025-06-01", None),  # withdrawn
    purchase(5, "5-1", "2025-06-20", "2025-06-25"),
]
ANSWERS = [answer(u, "2025-01-10 09:00:00") for u in (1, 2, 3, 4, 5, None)] + [
    answer(1, "2025-01-10 09:00:00"), answer(3, "2025-02-25 23:00:00"), answer(5, "2025-05-31 23:59:59"),
    answer(5, "2025-06-01 00:00:00")]


@pytest.fixture
def logs(spark):
    names = [f.name for f in schemas.BY_TABLE["prediction_log"]]
    order = ["logged_at", "user_id", "model_version", "proba_churn", "riesgo", "freq_180", "recency_days", "tenure_days",
             "spend_total", "region", "canal"]
    answers = [tuple(dict(zip(order, a))[n] for n in names) for a in ANSWERS]
    columns = ["user_id", "order_id", "order_date", "amount", "category", "coupon_flag", "ingested_at"]
    bought = [tuple(dict(zip(columns, p))[f.name] for f in schemas.BY_TABLE["purchases"]) for p in PURCHASES]
    return (lambda some: spark.createDataFrame([answers[i] for i in some], schemas.BY_TABLE["prediction_log"]),
            lambda some: spark.createDataFrame([bought[i] for i in some], schemas.BY_TABLE["purchases"]))


def labelled(spark, root):
    return sorted((tuple(r) for r in outcomes.read_outcomes(spark, root).collect()), key=str)


@pytest.mark.parametrize("batches", [
    [(range(10), range(7))], [(range(10), []), ([], range(7))], [([], range(7)), (range(10), [])],
    [([0, 2, 4, 9], [4, 2, 0]), ([0, 2, 4, 9], [4, 2, 0]), ([1, 3, 5], [1, 6]), ([6, 7, 8], [3, 5])]])
def test_any_order_gives_the_same(spark, tmp_path, logs, batches):
    answers, purchases = logs
    root = str(tmp_path)
    for some, bought in batches:
        outcomes.merge_outcome_batch(spark, answers(some), purchases(bought), root)
    outcomes.label_closed_days(spark, root, DATA_END)
    want = mon.attach_outcomes(answers(range(10)).distinct(), ingest.clean_orders(purchases(range(7))), DATA_END).collect()
    assert labelled(spark, root) == sorted((tuple(r) for r in want), key=str)
    assert {(r[1], r[0].month): r[5] for r in labelled(spark, root)} == {
        (1, 1): 0, (2, 1): 0, (3, 1): 1, (4, 1): 1, (5, 1): 1, (3, 2): 0, (5, 5): 0}


def test_no_label_before_the_horizon_closes(spark, tmp_path, logs):
    answers, purchases = logs
    outcomes.merge_outcome_batch(spark, answers([0, 1]), purchases([0]), str(tmp_path))
    assert labelled(spark, str(tmp_path)) == []
    outcomes.merge_outcome_batch(spark, answers([]), purchases([1]), str(tmp_path))
    assert [r[5] for r in labelled(spark, str(tmp_path))] == [0, 0]


def test_batch_that_broke_off_is_made_good(spark, tmp_path, logs, monkeypatch):
    """The corrected order's old day must be labelled again although the correction is stored already."""
    answers, purchases = logs
    root = str(tmp_path)
    outcomes.merge_outcome_batch(spark, answers(range(10)), purchases([0, 1, 2, 4, 6]), root)
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "replace_partitions", lambda *a, **k: 1 / 0 if a[1].endswith("/outcomes") else None)
        with pytest.raises(ZeroDivisionError):
            outcomes.label_closed_days(spark, root, DATA_END)
    merge = outcomes.label_closed_days
    with monkeypatch.context() as patch:
        patch.setattr(outcomes, "label_closed_days", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            outcomes.merge_outcome_batch(spark, answers([]), purchases([3, 5]), root)
    outcomes.merge_outcome_batch(spark, answers([]), purchases([3, 5]), root)
    merge(spark, root, DATA_END)
    assert {(r[1], r[0].month): r[5] for r in labelled(spark, root)}[3, 1] == 1


def test_stream_equals_batch_job(spark, sf_dir):
    from churnlens.plans import monitoring
    first = outcomes.stream_outcomes(spark, sf_dir)
    want = monitoring.attach_outcomes(spark, sf_dir)
    assert first.exceptAll(want).isEmpty() and want.exceptAll(first).isEmpty()
    assert outcomes.stream_outcomes(spark, sf_dir).count() == want.count()


def test_batches_are_not_kept_in_memory(spark, tmp_path, monkeypatch):
    columns = {f.name: None for f in schemas.BY_TABLE["prediction_log"]}
    log = {**columns, "logged_at": dt.datetime(2025, 1, 10, tzinfo=UTC), "user_id": 1, "model_version": "v1", "proba_churn": 0.5,
           "riesgo": "BAJO"}
    for name, rows in (("prediction_log", [log]), ("purchases", PURCHASES)):
        spark.createDataFrame(rows, schemas.BY_TABLE[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    kept, merge = [], outcomes.merge_outcome_batch

    def noted(spark, answers, purchases, root):
        kept.append("InMemory" in purchases._jdf.queryExecution().executedPlan().toString())
        merge(spark, answers, purchases, root)

    monkeypatch.setattr(outcomes, "merge_outcome_batch", noted)
    assert outcomes.stream_outcomes(spark, str(tmp_path)).count() == 1
    assert kept and not any(kept)
