"""How kindly users rate and how well items are liked, told apart.

An item's mean rating depends on who rated it. The additive model ``rating ≈ mu + user + item``
corrects for that: it finds a value per user and per item at the same time, by least squares with
damping, so that a user or an item with few ratings stays near zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.session import stored


def additive_effects(rated: DataFrame, damping: float = 5.0, tolerance: float = 1e-10, max_rounds: int = 500) -> dict:
    """The values ``a`` per user and ``b`` per item that minimise the sum of ``(r - mu - a - b)²``
    plus ``damping`` times the sum of all ``a²`` and ``b²``, ``mu`` being the mean of all ``r``.

    ``rated`` has ``user_id, item_id, r``, one row per pair; ``damping`` is above 0. Given the item
    values, each user's value follows from a sum, so only the item values are unknown. They are
    solved for by conjugate gradients: a round sends the search direction to the users and back,
    two partially aggregated sums over the ratings, and takes far fewer rounds than fitting users
    and items in turn. It ends once the error has shrunk by ``tolerance`` and raises at ``max_rounds``.

    Returns ``{"mu": float or None, "users": user_id, n_items, a, "items": item_id, n_users, b}``.
    """
    mu = rated.agg(F.avg("r")).first()[0]
    deviations = rated.select("user_id", "item_id", (F.col("r") - F.lit(mu)).alias("d"))
    users = deviations.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"), F.sum("d").alias("sum_d"))
    users = stored(users.withColumn("own", F.lit(1.0) / (F.col("n_items") + damping)), "user-sums")
    weighed = stored(deviations.join(users.select("user_id", "own", (F.col("sum_d") * F.col("own")).alias("a0")), "user_id"), "deviations")

    def user_sums(values: DataFrame, name: str) -> DataFrame:
        """Per user the sum of ``name`` over the items they rated."""
        return weighed.join(values.select("item_id", name), "item_id").groupBy("user_id").agg(F.sum(name).alias("total"))

    start = weighed.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users"), F.sum(F.col("d") - F.col("a0")).alias("rest"))
    start = start.withColumn("weight", F.col("n_users") + F.lit(damping))
    state = stored(start.select("item_id", "n_users", "weight", F.lit(0.0).alias("b"), "rest", (F.col("rest") / F.col("weight")).alias("step")), "item-effects")
    size = F.sum(F.col("rest") * F.col("rest") / F.col("weight"))
    error = first_error = state.agg(size).first()[0] or 0.0
    rounds = 0
    while error > first_error * tolerance**2:
        if rounds >= max_rounds:
            raise RuntimeError(f"user and item effects were not found within {max_rounds} rounds")
        rounds += 1
        told = weighed.select("user_id", "item_id", "own").join(user_sums(state, "step"), "user_id")
        back = told.groupBy("item_id").agg(F.sum(F.col("own") * F.col("total")).alias("back"))
        moved = state.join(back, "item_id").withColumn("pull", F.col("weight") * F.col("step") - F.col("back")).drop("back")
        moved = stored(moved, "item-effects")
        length = error / moved.agg(F.sum(F.col("step") * F.col("pull"))).first()[0]
        moved = moved.withColumn("b", F.col("b") + length * F.col("step")).withColumn("rest", F.col("rest") - length * F.col("pull"))
        previous, error = error, moved.agg(size).first()[0]
        state = moved.drop("pull").withColumn("step", F.col("rest") / F.col("weight") + error / previous * F.col("step"))
    fitted = users.join(user_sums(state, "b"), "user_id").select(
        "user_id", "n_items", ((F.col("sum_d") - F.col("total")) * F.col("own")).alias("a")
    )
    return {"mu": mu, "users": fitted, "items": state.select("item_id", "n_users", "b")}


def _with_effects(pairs: DataFrame, effects: dict) -> DataFrame:
    found = pairs.join(effects["items"].select("item_id", "b"), "item_id", "left").join(effects["users"].select("user_id", "a"), "user_id", "left")
    return found.withColumns({"a": F.coalesce("a", F.lit(0.0)), "b": F.coalesce("b", F.lit(0.0))})


def held_out_weights(rated: DataFrame, damping: float = 5.0, folds: int = 5) -> tuple[float, float]:
    """How far user and item effects carry over to ratings they were not fitted on, each 0 to 1.

    One of ``folds`` parts of the ratings, chosen by hash, is held out. The weights are those with
    which the effects of the other ratings explain it best; effects that are only noise get 0.
    """
    held = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(folds)) == 0
    effects = additive_effects(rated.where(~held), damping, tolerance=1e-4)
    if effects["mu"] is None:
        return 0.0, 0.0
    tried = _with_effects(rated.where(held), effects).withColumn("d", F.col("r") - effects["mu"])
    terms = {x + y: F.sum(F.col(x) * F.col(y)) for x, y in ("aa", "ab", "bb", "ad", "bd")}
    s = tried.agg(*[total.alias(name) for name, total in terms.items()]).first().asDict()
    s = {name: total or 0.0 for name, total in s.items()}
    alone = (s["ad"] / s["aa"] if s["aa"] else 0.0, s["bd"] / s["bb"] if s["bb"] else 0.0)
    area = s["aa"] * s["bb"] - s["ab"] ** 2
    if area > 1e-9 * s["aa"] * s["bb"]:
        both = ((s["ad"] * s["bb"] - s["bd"] * s["ab"]) / area, (s["bd"] * s["aa"] - s["ad"] * s["ab"]) / area)
    else:
        both = alone
    if both[0] < 0:
        both = (0.0, alone[1])
    elif both[1] < 0:
        both = (alone[0], 0.0)
    return min(max(both[0], 0.0), 1.0), min(max(both[1], 0.0), 1.0)


def predict_ratings(rated: DataFrame, pairs: DataFrame, damping: float = 5.0, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Predicted rating for each ``user_id, item_id`` of ``pairs``, learned from ``rated``.

    It is the mean rating plus the effects of the user and the item, weighed by how well such
    effects predict held-out ratings, within ``low`` to ``high``. An unknown user or item has no
    effect; without any ratings the prediction is the middle of the range.
    """
    of_user, of_item = held_out_weights(rated, damping)
    effects = additive_effects(rated, damping, tolerance=1e-4)
    mu = (low + high) / 2 if effects["mu"] is None else effects["mu"]
    raw = F.lit(mu) + of_user * F.col("a") + of_item * F.col("b")
    return _with_effects(pairs, effects).select("user_id", "item_id", F.least(F.lit(high), F.greatest(F.lit(low), raw)).alias("predicted"))
