"""Allocation styles: portfolios as vectors of weights, clustered or matched to a fund's typical vector.

Only models leave the executors: the names of the ten dimensions and one mean vector per group.
"""

from collections.abc import Hashable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.arrays import total
from fundlake.operators.holdings import PORTFOLIO_KEYS

Centroids = dict[Hashable, list[float]]

DIMENSIONS = 10

# Clustering ends when at most this share of the portfolios would still move.
_CONVERGENCE_TOLERANCE = 0.02

# Vectors closer than this differ only by floating-point noise.
_VECTOR_EQUALITY_TOLERANCE = 1e-9


def get_most_held_instruments(holdings: DataFrame) -> list[str]:
    """The instruments that most portfolios hold, which serve as dimensions."""
    counts = holdings.groupBy("instrument").count()
    return [
        row.instrument
        for row in counts.orderBy(F.desc("count"), "instrument").take(DIMENSIONS)
    ]


def build_weight_vectors(holdings: DataFrame, instruments: list[str]) -> DataFrame:
    """One row per portfolio with its ``fund`` and its weights in ``instruments`` as ``vector``."""
    entries = [
        F.sum(F.when(F.col("instrument") == name, F.col("weight")).otherwise(0.0))
        for name in instruments
    ]
    return holdings.groupBy(*PORTFOLIO_KEYS, "fund").agg(
        F.array(*entries).cast("array<double>").alias("vector")
    )


def find_nearest_centroid(centres: Centroids) -> Column:
    """The key of the centre nearest to a row's ``vector``, the least of equally near ones; null without centres.

    As NumPy over whole batches this needs no new generated code for each set of centres.
    """
    if not centres:
        return F.lit(None)
    keys = sorted(centres)
    means = np.array([centres[key] for key in keys])

    def place(vectors: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy().reshape(len(vectors), 1, means.shape[1])
        return pa.array(
            np.square(points - means).sum(axis=2).argmin(axis=1), pa.int32()
        )

    return F.get(F.lit(keys), F.arrow_udf(place, "int")("vector"))


def distance(group: Column, centres: Centroids) -> Column:
    """The distance from a row's ``vector`` to the centre of its ``group``."""
    options = [F.when(group == key, F.lit(centre)) for key, centre in centres.items()]
    centre = F.coalesce(*options, F.lit(None).cast("array<double>"))
    return F.sqrt(
        total(
            F.zip_with(
                "vector", centre, lambda entry, mean: (entry - mean) * (entry - mean)
            )
        )
    )


def _mean_vector(dimensions: int) -> Column:
    return F.array(*[F.avg(F.col("vector")[i]) for i in range(dimensions)])


def compute_centroids(vectors: DataFrame, group: Column, dimensions: int) -> Centroids:
    """The mean vector of each of a handful of groups."""
    return dict(
        vectors.groupBy(group.alias("group")).agg(_mean_vector(dimensions)).collect()
    )


def _init_clusters_by_quantile(
    vectors: DataFrame, dimensions: int, count: int
) -> Column:
    """A first grouping: ``count`` slices of about equal size along the dimension that varies most."""
    entries = [F.col("vector")[i] for i in range(dimensions)]
    variances = list(vectors.agg(*[F.var_pop(entry) for entry in entries]).first())
    widest = entries[variances.index(max(variances))]
    cuts = vectors.agg(
        F.percentile_approx(widest, [i / count for i in range(1, count)])
    ).first()[0]
    return sum(((widest > cut).cast("int") for cut in cuts), F.lit(0))


def _reseed_empty_clusters(
    vectors: DataFrame, centres: Centroids, count: int
) -> Centroids:
    """The centres, with the worst-served vector as the centre of each cluster that has none."""
    seeds = dict(centres)
    for free in sorted(set(range(count)) - set(centres)):
        served = vectors.withColumn("cluster", find_nearest_centroid(seeds))
        gap, vector = served.agg(
            F.max(F.struct(distance(F.col("cluster"), seeds), "vector"))
        ).first()[0]
        if gap > _VECTOR_EQUALITY_TOLERANCE * max(1, *map(abs, vector)):
            seeds[free] = vector
    return seeds


def k_means(
    vectors: DataFrame, dimensions: int, count: int
) -> tuple[Column, Centroids]:
    """Lloyd's algorithm from even slices: an expression for a row's cluster, and the clusters' means.

    Unlike a random start, this can only improve on the slices, which already follow the main
    difference between portfolios. Each step is one aggregate over ``vectors``, a stored table.
    """
    if not dimensions:
        return F.lit(0), {}
    cluster = _init_clusters_by_quantile(vectors, dimensions, count)
    centres = compute_centroids(vectors, cluster, dimensions)
    while True:
        seeds = _reseed_empty_clusters(vectors, centres, count)
        assigned = vectors.select(
            "vector", cluster.alias("old"), find_nearest_centroid(seeds).alias("new")
        )
        groups = assigned.groupBy("new").agg(
            _mean_vector(dimensions).alias("mean"),
            F.count("*").alias("size"),
            F.count_if(F.col("old") != F.col("new")).alias("newcomers"),
        )
        keys, means, sizes, newcomers = zip(*groups.collect())
        if seeds.keys() == centres.keys() and sum(
            newcomers
        ) <= _CONVERGENCE_TOLERANCE * sum(sizes):
            return cluster, centres
        cluster = find_nearest_centroid(seeds)
        centres = dict(zip(keys, means))
