"""Tables are read whole at any moment, and stay so when a write breaks off."""

import datetime as dt

import pytest

from churnlens.plans import scoring
from churnlens.sources import sinks

OLD = [(1, "a", 1), (2, "b", 1)]
COLUMNS = "k int, month string, v int"


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "orders")
    sinks.replace_table(spark.createDataFrame(OLD, COLUMNS), path, ["month"])
    return path


def rows(spark, path):
    return sorted(tuple(r) for r in sinks.read_written(spark, path).select("k", "month", "v").collect())


def steps(monkeypatch, at_step):
    """Call ``at_step`` with a running number before each change to the files of a table."""
    count = iter(range(100))
    for name in ("_write", "write_text", "_switch"):
        def stepped(*args, whole=getattr(sinks, name)):
            at_step(next(count))
            result = whole(*args)
            at_step(next(count))
            return result
        monkeypatch.setattr(sinks, name, stepped)


def test_failed_write_leaves_the_old_version(spark, table):
    broken = spark.range(3).selectExpr("int(id) k", "'a' month", "int(raise_error('made to fail')) v")
    for write in (sinks.replace_table, sinks.replace_partitions, sinks.append_rows):
        with pytest.raises(Exception, match="made to fail"):
            write(broken, table, ["month"])
        assert rows(spark, table) == OLD


@pytest.mark.parametrize("write, new", [
    (sinks.replace_table, [(5, "a", 2)]), (sinks.replace_partitions, [(2, "b", 1), (5, "a", 2)]),
    (sinks.append_rows, [*OLD, (5, "a", 2)])])
def test_readers_see_one_version_or_the_next(spark, table, monkeypatch, write, new):
    before = sinks.read_written(spark, table)
    seen = []
    steps(monkeypatch, lambda _: seen.append(rows(spark, table)))
    write(spark.createDataFrame([(5, "a", 2)], COLUMNS), table, ["month"])
    assert len(seen) == 6 and seen[0] == OLD and seen[-1] == new and all(s in (OLD, new) for s in seen)
    assert before.count() == 2  # a reader that began earlier still finds its files


def test_log_holds_each_request_once_wherever_a_write_stops(spark, tmp_path, monkeypatch):
    at = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)
    scored = spark.createDataFrame(
        [(i, at, 7, "v1", 0.5, "BAJO", 1, 2.0, 3, 4, "Sur", "Web") for i in range(3)],
        "request_id long, received_at timestamp, user_id long, model_version string, proba_churn double, riesgo string, "
        "freq_180 long, spend_total double, recency_days long, tenure_days long, region string, canal string")
    for stop in range(6):
        path = str(tmp_path / f"log{stop}")
        with monkeypatch.context() as patch:
            def at_step(step):
                if step == stop:
                    raise OSError("made to stop")
            steps(patch, at_step)
            with pytest.raises(OSError, match="made to stop"):
                scoring.append_prediction_log(spark, scored, path)
        for _ in range(2):
            scoring.append_prediction_log(spark, scored, path)
        assert sorted(r.request_id for r in sinks.read_written(spark, path).collect()) == [0, 1, 2]


def test_overtaken_write_builds_on_the_other(spark, table, monkeypatch):
    """Another job publishes its rows between this job's look at the table and its own switch."""
    write_text, other = sinks.write_text, [spark.createDataFrame([(8, "c", 1)], COLUMNS)]

    def overtaken(*args):
        if other:
            sinks.append_rows(other.pop(), table, ["month"])
        write_text(*args)

    monkeypatch.setattr(sinks, "write_text", overtaken)
    sinks.append_rows(spark.createDataFrame([(9, "c", 1)], COLUMNS), table, ["month"])
    assert rows(spark, table) == [*OLD, (8, "c", 1), (9, "c", 1)]


def test_unused_folders_are_listed(spark, table):
    assert sinks.unused_folders(spark, table, days=-1) == []
    sinks.replace_partitions(spark.createDataFrame([(5, "a", 2)], COLUMNS), table, ["month"])
    assert sinks.unused_folders(spark, table, days=-1) == []  # b is still read from there
    sinks.replace_table(spark.createDataFrame([(5, "a", 2)], COLUMNS), table, ["month"])
    assert len(sinks.unused_folders(spark, table, days=-1)) == 2 and sinks.unused_folders(spark, table) == []


def test_empty_table_keeps_its_columns(spark, table):
    sinks.replace_table(spark.createDataFrame([], COLUMNS), table, ["month"])
    assert rows(spark, table) == []


def test_merge_drops_an_emptied_partition_only(spark, table):
    batch = spark.createDataFrame([(1, "b", 3)], COLUMNS)
    sinks.merge_newest(spark, batch, table, ["k"], "v", "month")
    assert rows(spark, table) == [(1, "b", 3), (2, "b", 1)]


def test_settled_merge_reads_only_the_partitions_of_the_batch(spark, table, tmp_path):
    for file in (tmp_path / "orders").glob("*/month=b/*.parquet"):
        file.with_name(f".{file.name}.crc").write_bytes(b"")
        file.write_bytes(b"damaged on purpose")
    batch = spark.createDataFrame([(1, "a", 3), (4, "a", 1)], COLUMNS)
    sinks.merge_newest(spark, batch, table, ["k"], "v", "month", settled=True)
    stored = sinks.read_written(spark, table, "month=a")
    assert sorted(tuple(r) for r in stored.select("k", "v").collect()) == [(1, 3), (4, 1)]


def test_checkpoint_folder_is_required(spark, monkeypatch):
    from churnlens import session
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(spark)
