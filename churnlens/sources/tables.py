"""Readers of the raw tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Each reader applies the declared schema; filters and projections applied later
reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern the file stream source can watch for one table's files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream, in the declared schema."""
    reader = spark.readStream.schema(schemas.BY_TABLE[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema (Parquet or headed CSV)."""
    schema = schemas.BY_TABLE[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    if fmt == "csv":
        return reader.option("header", True).csv(f"{data_dir.rstrip('/')}/{name}.csv")
    raise ValueError(f"unsupported format {fmt!r}")


def read_users(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "users", fmt)


def read_purchases(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "purchases", fmt)


def read_feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_requests")


def read_record_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_requests")


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def read_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_log")


def read_model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_bundles")


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts")
