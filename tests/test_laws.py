"""Laws that hold whatever the size or order of the input."""

import random

from pyspark.sql import functions as F

from churnlens.functions.requests import is_finite_number
from churnlens.functions.text import level_form
from churnlens.operators import features


def test_every_category_gets_a_column(spark):
    orders = spark.range(900).selectExpr("id % 50 user_id", "date'2024-01-01' order_date", "1.0 amount",
                                         "concat('c', id % 300) category")
    assert len(features.learn_category_levels(orders, "2024-06-01")) == 300
    assert len(features.category_spend(orders, "2024-06-01").columns) == 301


def test_white_space_and_numbers(spark):
    texts = spark.createDataFrame([("\tsur\n",), (" Sur ",)], "t string")
    assert {r[0] for r in texts.select(level_form("t", ("Sur",))).collect()} == {"Sur"}
    numbers = ["5", "-1.5e3", ".5", "5.", "5d", "5f", "NaN", "Infinity", "", "0x1"]
    found = spark.createDataFrame([(n,) for n in numbers], "n string").where(is_finite_number(F.col("n"))).collect()
    assert [r[0] for r in found] == ["5", "-1.5e3", ".5", "5."]
