"""Idempotent merges: replays and restarts change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.operators import ingest
from churnlens.sources import sinks
from churnlens.streaming import orders
from tests.test_features_fixture import ORDER_SCHEMA, ORDERS


def test_merge_equals_full_ingest_and_is_idempotent(spark, tmp_path):
    raw = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    cut = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "q")
    orders.merge_purchases(spark, raw.where(F.col("ingested_at") < F.lit(cut)), clean, quarantine)
    first = {tuple(r) for r in orders.read_clean(spark, clean).collect()}
    assert any(r[1] == "6-0" for r in first)
    later = raw.where(F.col("ingested_at") >= F.lit(cut))
    orders.merge_purchases(spark, later, clean, quarantine)
    after = {tuple(r) for r in orders.read_clean(spark, clean).collect()}
    orders.merge_purchases(spark, later, clean, quarantine)
    again = {tuple(r) for r in orders.read_clean(spark, clean).collect()}
    full = {tuple(r) for r in ingest.clean_orders(raw).collect()}
    assert after == full == again
    q = {r.order_id: r.reason for r in sinks.read_written(spark, quarantine).collect()}
    assert q == {"6-0": "missing_user"}
    # an older batch arriving after a newer one does not win
    orders.merge_purchases(spark, raw.where(F.col("ingested_at") < F.lit(cut)), clean, quarantine)
    assert {tuple(r) for r in orders.read_clean(spark, clean).collect()} == full


def test_stream_restart_adds_nothing(spark, sf_dir):
    a = orders.stream_ingest_orders(spark, sf_dir)
    n1 = a.count()
    b = orders.stream_ingest_orders(spark, sf_dir)
    assert b.count() == n1 == b.select("order_id").distinct().count()


def _split(df, n):
    """The rows of ``df`` cut into ``n`` batches by a hash of the whole row."""
    h = F.abs(F.xxhash64(*df.columns)) % n
    return [df.where(h == i) for i in range(n)]


def test_service_metrics_do_not_depend_on_batches(spark, sf_dir, tmp_path):
    from churnlens.sources import tables
    from churnlens.streaming import service
    log = tables.read_service_log(spark, sf_dir)
    results = []
    for n in (1, 3):
        root = tmp_path / f"svc{n}"
        for part in _split(log, n):
            service.merge_service_batch(spark, part, str(root / "lines"), str(root / "hourly"))
        service.merge_service_batch(spark, _split(log, n)[0], str(root / "lines"), str(root / "hourly"))
        results.append(service.read_metrics(spark, str(root / "hourly")).collect())
    from tests.compare import assert_same_rows
    assert_same_rows(results[0], results[1])


def test_sparse_answers_do_not_depend_on_batches(spark, sf_dir, tmp_path):
    from churnlens.plans import scoring as sjobs
    from churnlens.sources import tables
    from churnlens.streaming import scoring
    bundle = sjobs.served_bundle(spark, sf_dir, "v1")
    req = tables.read_feature_requests(spark, sf_dir)
    out = []
    for n in (1, 4):
        root = str(tmp_path / f"sp{n}")
        for part in _split(req, n):
            scoring.merge_sparse_batch(spark, part, bundle, root)
        rows = sinks.read_written(spark, root + "/answers").select(*scoring.SPARSE_ANSWER_COLUMNS).collect()
        out.append({tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows})
    assert out[0] == out[1] and len(out[0]) > 0


def test_csv_export_round_trips(spark, tmp_path):
    rows = [(1, 0.25, 1), (2, 0.125, 0), (3, None, 1)]
    df = spark.createDataFrame(rows, "user_id long, proba_churn double, y_true int")
    path = str(tmp_path / "scores")
    sinks.write_csv(df, path)
    back = spark.read.schema("user_id long, proba_churn double, y_true int").option("header", True).csv(path)
    assert sorted(back.collect(), key=lambda r: r.user_id) == sorted(df.collect(), key=lambda r: r.user_id)
