"""Ingestion and feature jobs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.functions.dates import as_date, month_starts
from churnlens.functions.text import CATEGORY_LEVELS
from churnlens.operators import features as feat
from churnlens.operators import ingest
from churnlens.plans import warehouse as wh
from churnlens.session import warehouse
from churnlens.sources import sinks, tables

TRAINING_SNAPSHOT = dt.date(2024, 12, 1)
HORIZON_DAYS = 30
MONTHLY_FIRST, MONTHLY_LAST = dt.date(2024, 1, 1), dt.date(2025, 5, 1)

FEATURE_TABLE_COLUMNS = (["user_id", "signup_date", "last_date", "churn_30d"] + feat.BASE_FEATURES)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean customer table (one row per customer, level form)."""
    wh.build_clean_users(spark, data_dir)
    return sinks.read_written(spark, wh.clean_users_path(spark, data_dir)).select(
        "user_id", "signup_date", "region", "canal")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean purchase table, partitioned by order month, and the quarantine."""
    wh.build_clean_purchases(spark, data_dir)
    return wh.clean_purchases(spark, data_dir)


def customer_aggregates(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT) -> DataFrame:
    orders = wh.clean_purchases(spark, data_dir, until=snapshot)
    return feat.customer_aggregates(orders, snapshot).select(
        "user_id", "last_date", "freq_180", "spend_total", "spend_avg", "coupon_rate", "recency_days")


def rebuyers(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT,
             days: int = HORIZON_DAYS) -> DataFrame:
    s = as_date(snapshot)
    orders = wh.clean_purchases(spark, data_dir, until=s + dt.timedelta(days=days))
    return feat.rebuyers(orders, s, days)


def churn_labels(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT,
                 days: int = HORIZON_DAYS, include_snapshot: bool = True) -> DataFrame:
    s = as_date(snapshot)
    orders = wh.clean_purchases(spark, data_dir, until=s + dt.timedelta(days=days))
    return feat.churn_labels(orders, s, days, include_snapshot)


def churn_labels_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels whose horizon starts the day after the snapshot (no leak from day S)."""
    return churn_labels(spark, data_dir, include_snapshot=False)


def category_spend(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT) -> DataFrame:
    orders = wh.clean_purchases(spark, data_dir, until=snapshot)
    return feat.category_spend(orders, snapshot)


def category_shares(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT) -> DataFrame:
    orders = wh.clean_purchases(spark, data_dir, until=snapshot)
    levels = feat.learn_category_levels(orders, snapshot)
    return feat.category_shares(feat.category_spend(orders, snapshot, levels), levels)


def tenure_arpu(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT) -> DataFrame:
    orders = wh.clean_purchases(spark, data_dir, until=snapshot)
    aggs = feat.customer_aggregates(orders, snapshot)
    return feat.tenure_arpu(aggs, wh.clean_users(spark, data_dir), snapshot)


def _history_customers(spark, data_dir, snapshot) -> DataFrame:
    orders = wh.clean_purchases(spark, data_dir, until=snapshot)
    hist = feat.history(orders, snapshot).select("user_id").distinct()
    return hist.join(wh.clean_users(spark, data_dir).select("user_id", "region", "canal"), "user_id")


def learn_dummy_levels(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT) -> DataFrame:
    return feat.learn_dummy_levels(_history_customers(spark, data_dir, snapshot))


def learned_levels(spark: SparkSession, data_dir: str, snapshot) -> dict[str, list[str]]:
    """Category levels of the history and kept region / canal levels."""
    orders = wh.clean_purchases(spark, data_dir, until=snapshot)
    kept = feat.collect_kept_levels(feat.learn_dummy_levels(_history_customers(spark, data_dir, snapshot)))
    return {"category": feat.learn_category_levels(orders, snapshot),
            "region": kept.get("region", []), "canal": kept.get("canal", [])}


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse(spark, data_dir)}/feature_table"


def _raw_print(spark, data_dir) -> str:
    return json.dumps([wh.fingerprint(spark, tables.table_path(data_dir, t)) for t in ("purchases", "users")])


def _manifest_path(spark, data_dir, s: dt.date) -> str:
    return f"{feature_table_path(spark, data_dir)}/_manifest_{s.isoformat()}.json"


def _read_snapshot(spark, path: str, s: dt.date, columns) -> DataFrame:
    """One snapshot partition read on its own: snapshots may differ in columns."""
    return sinks.read_written(spark, path, f"snapshot_date={s.isoformat()}").select(*columns)


def _read_feature_partition(spark, data_dir, s: dt.date, columns) -> DataFrame:
    return _read_snapshot(spark, feature_table_path(spark, data_dir), s, columns)


def build_feature_table(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT,
                        days: int = HORIZON_DAYS) -> DataFrame:
    """Write the labelled feature table of one snapshot with its manifest.

    The snapshot's partition is replaced; the manifest beside the table stores
    the learned levels and the model feature order.
    """
    s = as_date(snapshot)
    levels = learned_levels(spark, data_dir, s)
    orders = wh.clean_purchases(spark, data_dir, until=s + dt.timedelta(days=days))
    table = feat.snapshot_features(orders, wh.clean_users(spark, data_dir), [s], days,
                                   levels["category"], levels["region"], levels["canal"])
    cols = feat.feature_columns(levels["category"], levels["region"], levels["canal"])
    out_cols = ["user_id", "signup_date", "last_date", "churn_30d"] + cols
    sinks.replace_partitions(table.select(*out_cols, "snapshot_date"),
                             feature_table_path(spark, data_dir), ["snapshot_date"], balanced=False)
    manifest = {"snapshot_date": s.isoformat(), "horizon_days": days, "feature_cols": cols,
                "category_levels": levels["category"], "region_levels": levels["region"],
                "canal_levels": levels["canal"], "raw": _raw_print(spark, data_dir)}
    sinks.write_text(spark, _manifest_path(spark, data_dir, s), json.dumps(manifest))
    return _read_feature_partition(spark, data_dir, s, out_cols)


def feature_manifest(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT,
                     days: int = HORIZON_DAYS) -> dict:
    s = as_date(snapshot)
    text = sinks.read_text(spark, _manifest_path(spark, data_dir, s))
    manifest = json.loads(text) if text else None
    if (manifest is None or manifest.get("raw") != _raw_print(spark, data_dir)
            or manifest["horizon_days"] != days):
        build_feature_table(spark, data_dir, s, days)
        manifest = json.loads(sinks.read_text(spark, _manifest_path(spark, data_dir, s)))
    return manifest


def feature_table(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT,
                  days: int = HORIZON_DAYS) -> DataFrame:
    """The stored feature table of a snapshot, built first when missing, stale or of another horizon."""
    s = as_date(snapshot)
    manifest = feature_manifest(spark, data_dir, s, days)
    cols = ["user_id", "signup_date", "last_date", "churn_30d"] + manifest["feature_cols"]
    return _read_feature_partition(spark, data_dir, s, cols)


def point_in_time_features(spark: SparkSession, data_dir: str, snapshot=TRAINING_SNAPSHOT,
                           days: int = HORIZON_DAYS) -> DataFrame:
    """Feature table as the warehouse knew it at the snapshot.

    Features come from the newest versions ingested before S + 1 day, labels
    from the versions ingested before S + days + 1 day.
    """
    s = as_date(snapshot)
    raw = tables.read_purchases(spark, data_dir)
    feat_cut = dt.datetime.combine(s + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    label_cut = dt.datetime.combine(s + dt.timedelta(days=days + 1), dt.time(0), tzinfo=dt.timezone.utc)
    # Each view is read by the level learning and the table itself; build it once.
    known_then = ingest.clean_orders(raw.where(F.col("ingested_at") < F.lit(feat_cut))) \
        .where(F.col("order_date") <= F.lit(s + dt.timedelta(days=days))).checkpoint(eager=True)
    known_later = ingest.clean_orders(raw.where(F.col("ingested_at") < F.lit(label_cut))) \
        .where(F.col("order_date").between(F.lit(s), F.lit(s + dt.timedelta(days=days)))) \
        .select("user_id", "order_date").checkpoint(eager=True)
    users = wh.clean_users(spark, data_dir)
    hist = feat.history(known_then, s)
    cats = feat.learn_category_levels(known_then, s)
    customers = hist.select("user_id").distinct().join(users.select("user_id", "region", "canal"), "user_id")
    kept = feat.collect_kept_levels(feat.learn_dummy_levels(customers))
    table = feat.snapshot_features(known_then, users, [s], days, cats, kept.get("region", []),
                                   kept.get("canal", []), label_orders=known_later)
    cols = feat.feature_columns(cats, kept.get("region", []), kept.get("canal", []))
    out_cols = ["user_id", "signup_date", "last_date", "churn_30d"] + cols
    path = f"{warehouse(spark, data_dir)}/point_in_time_features"
    sinks.replace_partitions(table.select(*out_cols, "snapshot_date"), path, ["snapshot_date"])
    return _read_snapshot(spark, path, s, out_cols)


MONTHLY_COLUMNS = (["snapshot_date", "user_id", "signup_date", "last_date", "churn_30d"]
                   + feat.feature_columns(sorted(CATEGORY_LEVELS), ["Norte", "Sur"], ["Web", "WhatsApp"]))


def monthly_note(spark: SparkSession, data_dir: str, first=MONTHLY_FIRST, last=MONTHLY_LAST,
                 days: int = HORIZON_DAYS) -> str:
    """What stored snapshots were made from."""
    return json.dumps([str(first), str(last), days, _raw_print(spark, data_dir)])


def monthly_feature_snapshots(spark: SparkSession, data_dir: str, first=MONTHLY_FIRST,
                              last=MONTHLY_LAST, days: int = HORIZON_DAYS) -> DataFrame:
    """Labelled features at every month start, fixed columns, one partition per snapshot."""
    snaps = month_starts(first, last)
    path = f"{warehouse(spark, data_dir)}/monthly_feature_snapshots"
    note = monthly_note(spark, data_dir, first, last, days)
    sinks.replace_partitions(monthly_frame(spark, data_dir, snaps, days), path, ["snapshot_date"], note=note,
                             balanced=False)
    return (sinks.read_written(spark, path)
            .where(F.col("snapshot_date").isin([F.lit(s) for s in snaps]))
            .select(*MONTHLY_COLUMNS))


def monthly_frame(spark: SparkSession, data_dir: str, snaps, days: int = HORIZON_DAYS,
                  category_levels=None, region_levels=("Norte", "Sur"),
                  canal_levels=("Web", "WhatsApp"), label: bool = True) -> DataFrame:
    """Feature rows at each snapshot with fixed columns (no write)."""
    cats = sorted(CATEGORY_LEVELS) if category_levels is None else list(category_levels)
    last = max(as_date(s) for s in snaps) + dt.timedelta(days=days if label else 0)
    orders = wh.clean_purchases(spark, data_dir, until=last)
    table = feat.snapshot_features(orders, wh.clean_users(spark, data_dir), snaps, days,
                                   cats, region_levels, canal_levels, label=label)
    cols = feat.feature_columns(cats, region_levels, canal_levels)
    head = ["snapshot_date", "user_id", "signup_date", "last_date"] + (["churn_30d"] if label else [])
    return table.select(*head, *cols)


def monthly_snapshots_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly snapshots, built first when missing, stale or of another horizon."""
    path = f"{warehouse(spark, data_dir)}/monthly_feature_snapshots"
    if sinks.table_note(spark, path) != monthly_note(spark, data_dir):
        monthly_feature_snapshots(spark, data_dir)
    # The table may hold snapshots of other calls too.
    return (sinks.read_written(spark, path)
            .where(F.col("snapshot_date").isin([F.lit(s) for s in month_starts(MONTHLY_FIRST, MONTHLY_LAST)]))
            .select(*MONTHLY_COLUMNS))
