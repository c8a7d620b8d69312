"""Whitening of embeddings from an exact covariance: bit planes are counted, not floats added."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.llm.text import stored

# Entries lie on a grid of 1/1024. Whole numbers far from 0 do no harm, as all sums are exact.
GRID, OFFSET = 1024, 100_000
# Larger entries would need more bit planes than a sum of one batch has room for.
LARGEST = 2.0**36
ROWS_AT_ONCE = 8192


class Whitening(NamedTuple):
    """Components of a set of vectors: ``axes`` (one unit row each) by falling ``variances``."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, x``: each usable vector on the grid, as whole numbers ``floor(1024 × c) + 100000``.

    Vectors that are null or empty, or hold null, non-finite or huge entries (``LARGEST`` or more),
    are left out. So are those whose length is not the table's most frequent one.
    """
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    vectors = embeddings.select("vec_id", entries.alias("v")).where(F.col("v").isNotNull() & (F.size("v") > 0) & usable)
    lengths = vectors.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size("v") == (lengths[0] if lengths else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * GRID) + OFFSET).alias("x")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cross_products(least: list[int], bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task the sum over its vectors of ``(x_i - least_i) × (x_j - least_j)``, for all ``i <= j``.

    Bit ``p`` of dimension ``i`` over 64 rows is one machine word. Two such words share as many ones
    as rows have both bits, and each of these rows adds ``2**(p + q)`` to the product.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(least)
        products = np.zeros((size, size), object)
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                x = _matrix(batch.column(0).slice(start, ROWS_AT_ONCE))
                rest = np.zeros((size, -(-len(x) // 64) * 64), np.int64)
                rest[:, : len(x)] = (x - np.array(least)).T
                planes = np.stack([np.packbits((rest >> p & 1).astype(bool), axis=1).view(np.uint64) for p in range(bits)], axis=1)
                for i in range(size):
                    for p in range(bits):
                        shared = np.bitwise_count(planes[i:, :] & planes[i, p]).sum(axis=2, dtype=np.int64)
                        products[i, i:] += (shared @ weights).astype(object) << p
        i, j = np.triu_indices(size)
        sums = pa.array([Decimal(int(v)) for v in products[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "product"])

    return count


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """The leading ``components`` of ``vectors`` (``x``, whole numbers of one length).

    Sums and cross-products are exact whole numbers, and the covariance is centred before anything is
    rounded. The driver receives one number per pair of dimensions, whatever the number of vectors.
    Directions without variance have no component; equal vectors or an empty table have none at all.
    """
    per_entry = vectors.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.count("value"), F.min("value"), F.max("value"), F.sum(F.col("value").cast("decimal(28,0)"))
    )
    stats = sorted(tuple(row) for row in per_entry.collect())  # one row per dimension
    if not stats:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    _, counts, least, most, sums = zip(*stats)
    n, sums, size = counts[0], [int(s) for s in sums], len(stats)
    bits = max(1, max(b - a for a, b in zip(least, most)).bit_length())
    products = vectors.select("x").mapInArrow(_cross_products(list(least), bits), "i int, j int, product decimal(38,0)")
    found = {(r.i, r.j): int(r.total) for r in products.groupBy("i", "j").agg(F.sum("product").alias("total")).collect()}
    above = [s - n * a for s, a in zip(sums, least)]
    covariance = np.zeros((size, size))
    for i, j in combinations_with_replacement(range(size), 2):
        covariance[i, j] = covariance[j, i] = (n * found[i, j] - above[i] * above[j]) / n**2
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes.T[::-1]
    kept = variances[:components] > size * np.finfo(float).eps * max(variances[0], 0.0)
    variances, axes = variances[:components][kept], axes[:components][kept]
    largest = np.abs(axes).argmax(axis=1)
    axes = axes * np.sign(axes[np.arange(len(axes)), largest])[:, None]  # of both signs, the one that repeats
    return Whitening(n, sums, axes, variances, float(np.trace(covariance)))


def _projection(model: Whitening) -> Callable[[Column], Column]:
    scaled = (model.axes / np.sqrt(model.variances)[:, None]).T
    sums = np.array(model.sums, object)

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(x: pa.Array) -> pa.Array:
        from_mean = _matrix(x).astype(object) * model.count - sums
        deviation = pa.array([Decimal(int(d)) for d in (from_mean**2).sum(axis=1)], pa.decimal128(38, 0))
        whitened = (from_mean.astype(float) / model.count) @ scaled
        return pa.StructArray.from_arrays([deviation, pa.array(list(whitened), pa.list_(pa.float64()))], ["deviation", "whitened"])

    return project


def whiten(embeddings: DataFrame, components: int = 8, vector: str = "embedding") -> DataFrame:
    """Each usable vector in terms of the table's leading ``components``, all of variance 1 and uncorrelated.

    ``embeddings`` has ``vec_id`` and the list column ``vector``; other columns are ignored, rows that
    repeat count as often, and ``whole_vectors`` says which vectors are usable. Returns one row per
    vector and component: ``vec_id, component`` (from 1), ``n`` (usable vectors), ``deviation`` (how
    far from the mean, exact: the sum over dimensions of ``(n × x - sum)²``), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the result is from the identity at most).
    """
    vectors = stored(whole_vectors(embeddings, vector), "whole-vectors")
    model = fit_whitening(vectors, components)
    k = len(model.variances)
    if k == 0:
        nothing = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], nothing)
    projected = stored(vectors.select("vec_id", _projection(model)("x").alias("p")).select("vec_id", "p.*"), "whitened")
    w = F.col("whitened")
    pairs = list(combinations_with_replacement(range(k), 2))
    row = projected.agg(*[F.covar_pop(F.get(w, F.lit(i)), F.get(w, F.lit(j))) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(row, pairs))
    shares = F.array(*[F.lit(float(e) / model.total_variance) for e in model.variances])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
