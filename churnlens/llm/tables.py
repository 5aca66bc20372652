"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Hash order is cut into 2**PIECE_BITS ranges, so no window holds a whole group.
PIECE_BITS = 11


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_small_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """The same documents; from now on, Python functions of the session get at most so many rows at once.

    Texts can be long, and a batch is held whole.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return docs


def bucket_of(key: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of a key's text form; picks held-out rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def bounded_sample(rows: DataFrame, limit: int, *key: str) -> DataFrame:
    """At most ``limit`` rows in the order of a hash of their key: a repeatable sample."""
    return rows.orderBy(F.xxhash64(*key), *key).limit(limit)


def with_running_total(rows: DataFrame, group: Column, order: list[str], value: Column,
                       into: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of each group, in hash order.

    The order is that of a hash of the ``order`` columns.  Each group is cut into
    ranges of that hash: a window adds up inside a range, and the totals of the
    ranges before it are joined in.  A group holding most of the rows is thus
    spread over many tasks.  ``rows`` is read twice, the first time only the
    columns that the hash, the group and the value need.
    """
    names = rows.columns
    place = F.xxhash64(*order)
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                        F.struct(group.alias("group"), F.shiftright(place, 64 - PIECE_BITS).alias("piece"))
                        .alias("cell"),
                        place.alias("place"), F.struct(*[F.col(c) for c in order]).alias("tie"),
                        value.alias("value"))
    totals = keyed.groupBy("cell").agg(F.sum("value").alias("total"))
    before = Window.partitionBy("cell.group").orderBy("cell.piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("cell"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("cell").orderBy("place", "tie").rowsBetween(Window.unboundedPreceding, -1)
    summed = keyed.withColumn("inside", F.coalesce(F.sum("value").over(inside), F.lit(0)))
    return (summed.join(offsets, "cell")
            .select(*[F.col("row").getField(c).alias(c) for c in names if c != into],
                    (F.col("offset") + F.col("inside")).alias(into)))
