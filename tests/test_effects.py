"""User and item effects against a direct solution, and the jobs built on them."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessellate.operators.effects import additive_effects, held_out_weights, predict_ratings
from tessellate.plans import ratings, ratings_sql
from tessellate.sources.cells import parse_cells
from tests.compare import assert_same_rows, duckdb_rows

SCHEMA = "user_id long, item_id long, r double"


def _solved(rows, damping):
    users, items = sorted({u for u, _, _ in rows}), sorted({i for _, i, _ in rows})
    mu = np.mean([r for *_, r in rows])
    design = np.zeros((len(rows), len(users) + len(items)))
    for n, (u, i, _) in enumerate(rows):
        design[n, users.index(u)] = design[n, len(users) + items.index(i)] = 1
    wanted = design.T @ (np.array([r for *_, r in rows]) - mu)
    found = np.linalg.solve(design.T @ design + damping * np.eye(design.shape[1]), wanted)
    return mu, dict(zip(users, found)), dict(zip(items, found[len(users) :]))


@pytest.mark.parametrize("damping", [0.5, 5.0])
def test_effects_equal_the_direct_solution(spark, damping):
    rnd = random.Random(1)
    rows = [(u, i, float(rnd.randint(1, 5))) for u in range(40) for i in rnd.sample(range(25), 1 + u % 20)]
    rows += [(99, i, 1.0) for i in range(25)] + [(77, 500, 3.0)]  # one user rates all, one pair stands alone
    mu, users, items = _solved(rows, damping)
    effects = additive_effects(spark.createDataFrame(rows, SCHEMA), damping)
    assert effects["mu"] == pytest.approx(mu)
    assert {r.user_id: r.a for r in effects["users"].collect()} == pytest.approx(users, abs=1e-8)
    assert {r.item_id: r.b for r in effects["items"].collect()} == pytest.approx(items, abs=1e-8)


def test_no_and_equal_ratings(spark):
    empty = spark.createDataFrame([], SCHEMA)
    asked = spark.createDataFrame([(1, 2)], "user_id long, item_id long")
    assert predict_ratings(empty, asked).first().predicted == 3.0
    same = spark.createDataFrame([(u, i, 4.0) for u in range(5) for i in range(5)], SCHEMA)
    assert predict_ratings(same, asked).first().predicted == 4.0


def test_only_effects_that_carry_over_count(spark):
    rnd = random.Random(6)
    kind = {u: rnd.choice([-1.5, 1.5]) for u in range(60)}
    rows = [(u, i, 3 + kind[u] + rnd.uniform(-1, 1)) for u in range(60) for i in rnd.sample(range(60), 25)]
    of_user, of_item = held_out_weights(spark.createDataFrame(rows, SCHEMA))
    assert of_user > 0.9 and of_item < 0.5


def test_predictions_are_no_worse_than_item_means(spark, sf001):
    train = ratings.ratings_ingest(spark, sf001).where("item_id is not null")
    means = train.groupBy("item_id").agg(F.avg("rating").alias("mean"))
    known = ratings.feed_current_ratings(spark, sf001).join(means, "item_id").join(train.select("user_id").distinct(), "user_id")
    both = known.join(ratings.rating_predictor(spark, sf001), ["user_id", "item_id"])
    error = lambda name: F.sqrt(F.avg(F.pow(F.col("rating") - F.col(name), 2)))
    ours, theirs, n, low, high = both.agg(error("predicted"), error("mean"), F.count("*"), F.min("predicted"), F.max("predicted")).first()
    assert n == known.count() > 0 and 1 <= low <= high <= 5
    assert ours <= theirs


def test_ratings_matrix_can_be_read_by_the_matrix_jobs(spark, sf001, tmp_path):
    out = str(tmp_path / "matrix")
    ratings.ratings_matrix(spark, sf001, out)
    got = ratings.ratings_matrix(spark, sf001, out).collect()  # the second run replaces the first
    columns, expected = duckdb_rows(sf001, ratings_sql.RATINGS_MATRIX_SQL)
    assert_same_rows([tuple(r[c] for c in columns) for r in got], expected)
    lines = spark.read.text(f"{out}/text").select(F.monotonically_increasing_id().alias("line_id"), F.lit("R").alias("matrix"), "value")
    cells = {(r.i, r.j): float(r.v) for r in parse_cells(lines).collect()}
    assert len(cells) == len(got)
    assert all(abs(cells[r.i, r.j] - r.v) <= 0.0005001 for r in got)
