"""Buckets and ranges of ratings with many digits, against exact fractions."""

import math
import random
from decimal import Decimal
from fractions import Fraction

from tessellate.operators.ratings import user_average
from tessellate.sources.ratings import classify_dump, parse_permissive


def test_buckets_equal_exact_fractions(spark):
    rng = random.Random(4)
    ratings = {1: ["2.99999999"], 2: ["-1.00000001"], 3: ["2.999999999999999999"], 4: ["123456789012345.5", "0.1"], 5: ["5", "5", "-0"]}
    for user in range(6, 300):
        digits = rng.randint(0, 18)
        near = rng.choice([-3, -1, 0, 1, 2, 3, 5])
        ratings[user] = [
            f"{Decimal(near) + rng.choice([-1, 1, 0]) * Decimal(1).scaleb(-digits):.{digits}f}" for _ in range(rng.randint(1, 7))
        ]
    lines = spark.createDataFrame([(f"{u},{r}",) for u, rs in ratings.items() for r in rs], "value string")
    parsed = parse_permissive(lines)
    means = {u: 10 * sum(map(Fraction, rs)) / len(rs) for u, rs in ratings.items()}
    assert {r.user_id: r.bucket for r in user_average(parsed).collect()} == {u: math.floor(m) for u, m in means.items()}
    assert {r.user_id: r.bucket for r in user_average(parsed, "truncate").collect()} == {u: math.trunc(m) for u, m in means.items()}


def test_ranges_are_tested_on_all_digits(spark):
    expected = {
        "5.00000000001": "range", "5.0000000000000000000000001": "range", "0.99999999999999999999999": "range", "5.000": "valid",
        "+05.0": "valid", "1": "valid", "1.0000000000000000000001": "valid", "0": "range", "10": "range", "-1": "range", "4.999": "valid",
    }
    rows = [(i, "d.txt", i, f"7,{text},2020-01-01") for i, text in enumerate(expected)]
    found = classify_dump(spark.createDataFrame(rows, "line_id long, src_file string, line_no long, value string"), keep_value=True)
    assert {r.value.split(",")[1]: r.kind for r in found.collect()} == expected
