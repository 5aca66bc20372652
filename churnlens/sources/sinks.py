"""Tables that are always read whole, whatever their writers do.

* ``replace_table`` rewrites a whole table.
* ``replace_partitions`` rewrites only the partitions present in the data.
* ``append_rows`` adds rows.
* ``merge_newest`` upserts rows keyed by a business key, the newest version
  winning, and rewrites only the partitions the batch touches.

A write goes to a folder of its own below the table.  A small file then lists the
folders that make up the new version of the table; it appears in one rename, after all
data is there.  Readers follow the newest list, so they see one version or the
next, and a write that breaks off changes nothing.  Files that a list names are never
moved or changed.  Two replacements or appends at once both count, the later list
building on the earlier one; merges of one table must not run at the same time.

Every writer materialises its input with a reliable checkpoint first where it reads
the table itself.  Nothing is deleted: ``unused_folders`` lists what no longer belongs
to a table, to be removed when no job reads it any more.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

#: Each write's folder is named ``written=<id>``, which Spark reads as one more partition column.
_WRITTEN = "written"
_VERSIONS = "_versions"


def files(spark: SparkSession, path: str):
    """The file system of a path, and the path itself."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file; None if there is none."""
    fs, at = files(spark, path)
    if not fs.exists(at):
        return None
    stream = fs.open(at)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, at = files(spark, path)
    out = fs.create(at, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _newest_version(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    fs, at = files(spark, f"{path}/{_VERSIONS}")
    if not fs.exists(at):
        return 0, None
    numbers = [int(n) for n in (st.getPath().getName() for st in fs.listStatus(at)) if n.isdigit()]
    if not numbers:
        return 0, None
    return max(numbers), json.loads(read_text(spark, f"{path}/{_VERSIONS}/{max(numbers):012d}"))


def _switch(spark: SparkSession, path: str, change: Callable[[list[str]], list[str]], schema: StructType,
            note: str | None) -> None:
    """Publish the next version of a table, with the folders that ``change`` makes of the present ones."""
    while True:
        number, version = _newest_version(spark, path)
        folders = change(version["folders"] if version else [])
        waiting = f"{path}/{_VERSIONS}/new-{uuid.uuid4().hex}"
        write_text(spark, waiting, json.dumps({"folders": folders, "schema": schema.json(), "note": note}))
        fs, source = files(spark, waiting)
        target = files(spark, f"{path}/{_VERSIONS}/{number + 1:012d}")[1]
        if not fs.exists(target) and fs.rename(source, target):
            return


def _partitions(fs, folder, depth: int) -> list[str]:
    """Folders of partition values below ``folder``, as relative names."""
    if depth == 0:
        return [""]
    return [f"{st.getPath().getName()}/{rest}".rstrip("/") for st in fs.listStatus(folder)
            if st.isDirectory() and "=" in st.getPath().getName() for rest in _partitions(fs, st.getPath(), depth - 1)]


def _write(df: DataFrame, path: str, partition_by: Sequence[str], balanced: bool = True) -> list[str]:
    """Write to a new folder of the table; returns the folders of its partitions, from the table's folder on."""
    name = f"{_WRITTEN}=w{uuid.uuid4().hex}"
    writer = (_balanced(df, partition_by) if balanced else df).write.option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{path}/{name}")
    return [f"{name}/{part}".rstrip("/") for part in _partitions(*files(df.sparkSession, f"{path}/{name}"), len(partition_by))]


def _part(folder: str) -> str:
    """The partition values in a folder's name."""
    return folder.partition("/")[2]


def table_exists(spark: SparkSession, path: str) -> bool:
    return _newest_version(spark, path)[1] is not None


def table_note(spark: SparkSession, path: str) -> str | None:
    """The note that the last writer of a table left with it."""
    version = _newest_version(spark, path)[1]
    return version and version["note"]


def read_written(spark: SparkSession, path: str, part: str | None = None) -> DataFrame:
    """The table at ``path``, or only one part of it, such as ``month=2025-01-01``.

    Parts read on their own may differ in their columns.
    """
    version = _newest_version(spark, path)[1]
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    folders = [f for f in version["folders"] if part is None or part in _part(f).split("/")]
    if not folders:
        return spark.createDataFrame([], StructType.fromJson(json.loads(version["schema"])))
    return spark.read.option("basePath", path).parquet(*[f"{path}/{f}" for f in folders]).drop(_WRITTEN)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None if there is none."""
    return read_written(spark, path) if table_exists(spark, path) else None


def unused_folders(spark: SparkSession, path: str, days: float = 7) -> list[str]:
    """Folders below a table that its present version doesn't use and that are older than so many days."""
    version = _newest_version(spark, path)[1]
    used = {f.partition("/")[0] for f in version["folders"]} if version else set()
    fs, at = files(spark, path)
    before = (time.time() - days * 86400) * 1000
    return sorted(st.getPath().toString() for st in fs.listStatus(at)
                  if st.getPath().getName().startswith(f"{_WRITTEN}=") and st.getPath().getName() not in used
                  and st.getModificationTime() < before)


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns: each partition value is written by
    a few evenly sized tasks (adaptive execution splits large ones and
    coalesces small ones) instead of one small file per task and value."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), note: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``; a ``note`` can say what it was made from."""
    folders = _write(df, path, partition_by)
    _switch(df.sparkSession, path, lambda _: folders, df.schema, note)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], emptied: Sequence[str] = (),
                       note: str | None = None, balanced: bool = True) -> None:
    """Replace the partitions present in ``df`` and drop the ``emptied`` ones (as ``column=value``).

    With ``balanced`` off, each task writes its rows itself, to a file per partition value.  This
    suits tables with few values that all tasks have many rows of, as it moves no rows.
    """
    folders = _write(df, path, partition_by, balanced)
    gone = {_part(f) for f in folders} | set(emptied)
    _switch(df.sparkSession, path, lambda old: [f for f in old if _part(f) not in gone] + folders, df.schema, note)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a headed CSV export (one file per task; no index column)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to the table at ``path``: all of them or, if the write breaks off, none."""
    folders = _write(df, path, partition_by)
    _switch(df.sparkSession, path, lambda old: old + folders, df.schema, None)


def _among(column: str, values: Collection) -> Column:
    """Whether a column has one of the values, null included."""
    some = F.col(column).isin([v for v in values if v is not None])
    return F.col(column).isNull() | some if None in values else some


def _values(df: DataFrame, column: str) -> set:
    """Distinct values of a partition column."""
    return {r[0] for r in df.select(column).distinct().collect()}


def rows_of_keys(table: DataFrame, keys: DataFrame, key: Sequence[str], partition_col: str) -> DataFrame:
    """The rows of a partitioned table whose key is among ``keys``.

    The key column alone tells which partitions hold them; only those are read in full.
    """
    found = _values(table.join(keys, list(key), "left_semi"), partition_col)
    return table.where(_among(partition_col, found)).join(keys, list(key), "left_semi")


def merge_newest(spark: SparkSession, batch: DataFrame, path: str, key: Sequence[str],
                 version_col: str, partition_col: str, keep: Column | None = None,
                 competitors: DataFrame | None = None, settled: bool = False) -> None:
    """Upsert ``batch`` into the partitioned table at ``path``.

    For each key the row with the greatest ``version_col`` among the stored row
    and the batch rows wins.  A winning row failing ``keep`` is a tombstone: it
    removes the key from the table.  Only partitions holding a touched key,
    before or after the merge, are rewritten.  Re-applying a batch changes
    nothing.  ``competitors`` are stored versions kept elsewhere (for
    example the quarantine of a clean table); they take part in choosing the
    newest version of a touched key but are never written here.

    ``settled`` says that a key never changes its partition, as with copies that
    share their timestamp.  Then only the batch's own partitions are read.
    """
    key = list(key)
    keep_col = keep if keep is not None else F.lit(True)
    cols = list(batch.columns)
    stored = read_if_exists(spark, path)
    incoming = batch.select(*cols).withColumn("_from_batch", F.lit(True))
    touched_keys = incoming.select(*key).distinct()
    candidates = incoming
    if competitors is not None:
        candidates = candidates.unionByName(
            competitors.select(*cols).join(touched_keys, key, "left_semi").withColumn("_from_batch", F.lit(False)))
    if stored is None:
        out = _newest(candidates, key, version_col).where(keep_col).drop("_from_batch").checkpoint(eager=True)
        replace_table(out, path, [partition_col])
        return

    stored = stored.select(*cols)
    touched_keys = touched_keys.checkpoint()
    if settled:
        stored = stored.where(_among(partition_col, _values(batch, partition_col)))
        stored_touched = stored.join(touched_keys, key, "left_semi")
    else:
        stored_touched = rows_of_keys(stored, touched_keys, key, partition_col)
    candidates = candidates.unionByName(stored_touched.withColumn("_from_batch", F.lit(False)))
    merged = _newest(candidates, key, version_col)
    winners = merged.where(keep_col).drop("_from_batch")

    # Partitions whose content may change: those of the old rows of touched
    # keys and those of the winning rows.
    affected = _values(stored_touched.select(partition_col).union(winners.select(partition_col)), partition_col)
    if not affected:
        return
    untouched_in_affected = stored.where(_among(partition_col, affected)).join(touched_keys, key, "left_anti")
    new_content = untouched_in_affected.unionByName(winners).checkpoint(eager=True)
    emptied = affected - _values(new_content, partition_col)
    replace_partitions(new_content, path, [partition_col],
                       emptied=[f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in emptied])


def _newest(df: DataFrame, key: list[str], version_col: str) -> DataFrame:
    """One row per key: the greatest version; batch rows win exact ties."""
    payload = [c for c in df.columns if c not in key]
    ordered = F.struct(F.col(version_col).alias("_v"), F.col("_from_batch").alias("_b"),
                       *[F.col(c) for c in payload])
    best = df.groupBy(*key).agg(F.max(ordered).alias("_best"))
    return best.select(*key, *[F.col("_best")[c].alias(c) for c in payload])
