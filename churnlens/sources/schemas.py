"""Declared schemas of the raw input tables.

Every reader applies one of these, so a job never depends on schema inference
and a column of the wrong type fails the read instead of changing results.
"""

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("canal", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("coupon_flag", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("proba_churn", T.DoubleType()),
    T.StructField("riesgo", T.StringType()),
    T.StructField("freq_180", T.LongType()),
    T.StructField("spend_total", T.DoubleType()),
    T.StructField("recency_days", T.LongType()),
    T.StructField("tenure_days", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("canal", T.StringType()),
])

SERVICE_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("instance", T.StringType()),
])

MODEL_BUNDLES = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("best_model_name", T.StringType()),
    T.StructField("feature_cols", T.ArrayType(T.StringType())),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("threshold_top10", T.DoubleType()),
    T.StructField("region_levels", T.ArrayType(T.StringType())),
    T.StructField("canal_levels", T.ArrayType(T.StringType())),
    T.StructField("holdout_roc_auc", T.DoubleType()),
    T.StructField("holdout_pr_auc", T.DoubleType()),
    T.StructField("holdout_precision_top10", T.DoubleType()),
    T.StructField("holdout_recall_top10", T.DoubleType()),
])

CONTACTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("contacted_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

BY_TABLE = {
    "users": USERS,
    "purchases": PURCHASES,
    "feature_requests": REQUESTS,
    "record_requests": REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "service_log": SERVICE_LOG,
    "model_bundles": MODEL_BUNDLES,
    "contacts": CONTACTS,
}
