"""Writes by partition don't sort their rows, which would spill large tables to disk, and tasks read few rows at once."""

from churnlens.session import prepare


def test_rows_are_not_sorted_by_partition(spark, tmp_path):
    prepare(spark)
    spark.sql(f"create table unsorted_write (a bigint, part bigint) using parquet partitioned by (part) location '{tmp_path}/t'")
    try:
        plan = spark.sql("explain insert into unsorted_write select id, id % 7 from range(100)").first()[0]
        assert "InsertIntoHadoopFs" in plan and "Sort" not in plan
        spark.sql("insert into unsorted_write select id, id % 7 from range(100)")
        assert sorted(tuple(r) for r in spark.table("unsorted_write").collect()) == [(i, i % 7) for i in range(100)]
    finally:
        spark.sql("drop table unsorted_write")


def test_tasks_read_few_megabytes(spark):
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    prepare(spark)
    assert spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() <= 32 << 20
