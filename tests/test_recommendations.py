"""Rankings and recommendations per user against brute force."""

import random

from pyspark.sql import functions as F
from tessellate.operators.ratings import global_row_number


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(997).select((F.col("id") * 389 % 997).alias("x")).repartition(7)
    got = {r.x: r.n for r in global_row_number(df, [F.col("x").desc()], "n").collect()}
    assert got == {x: 997 - x for x in range(997)}


def test_positions_are_unique_over_several_partitions(spark):
    wide = spark.range(300_000).select("id", F.repeat(F.lit("x"), 100).alias("text"))
    got = global_row_number(wide, [F.xxhash64("id"), F.col("id")], "n").agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (300_000, 1, 300_000)
