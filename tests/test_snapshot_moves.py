"""Customers' rows are moved before they are repeated for later snapshots, not after."""

import datetime as dt

from churnlens.operators import features
from churnlens.sources import sinks


def test_repeated_rows_are_neither_sorted_nor_moved(spark, tmp_path):
    day = dt.date(2024, 1, 10)
    orders = spark.createDataFrame([(u, day + dt.timedelta(days=9 * u), 5.0, "Vino", 1) for u in range(20)],
                                   "user_id long, order_date date, amount double, category string, coupon_flag int")
    users = spark.createDataFrame([(u, day, "Norte", "Web") for u in range(0, 20, 2)],
                                  "user_id long, signup_date date, region string, canal string")
    snapshots = [dt.date(2024, m, 1) for m in range(1, 9)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = features.snapshot_features(orders, users, snapshots, 30, ["Vino"], ["Norte"], ["Web"])
        plan = table._jdf.queryExecution().executedPlan().toString()
        after_repeating = plan[:plan.index("Generate explode")]
        assert "Exchange" not in after_repeating and "Sort" not in after_repeating
        path = str(tmp_path / "table")
        sinks.replace_partitions(table, path, ["snapshot_date"], balanced=False)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    stored = {(r.snapshot_date, r.user_id): r for r in sinks.read_written(spark, path).collect()}
    expected = {(s, u) for s in snapshots for u in range(20) if day + dt.timedelta(days=9 * u) <= s}
    assert stored.keys() == expected
    assert all(r.region_Norte == (u % 2 == 0) and r.spend_total == 5.0 for (_, u), r in stored.items())
