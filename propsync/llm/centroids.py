"""Centroid clustering in exact integers, with distances filtered by rotated coordinates.

Vectors are rounded down to a grid and clustered by Lloyd's rounds in whole numbers, so results
don't depend on how the rows are spread.  A rotation to the principal axes puts most of a vector's
length into its first coordinates.  Those and the length of the rest are stored with each vector:

    distance² >= (distance of the leading coordinates)² + (difference of the rests' lengths)²

Only centroids whose bound isn't above the best distance found are compared component by component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Squared distances of 64 components below this stay within 64 bits.
LARGEST = 1 << 27


@dataclass(frozen=True)
class Rotation:
    """The centre of a table of vectors and its leading principal axes (as columns)."""

    centre: np.ndarray
    axes: np.ndarray

    def reduce(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each vector, and the length of what they leave out."""
        moved = vectors - self.centre
        leading = moved @ self.axes
        rest = (moved * moved).sum(1) - (leading * leading).sum(1)
        return leading, np.sqrt(np.maximum(rest, 0))


def on_grid(vector: Column, dimensions: int, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null unless the vector has ``dimensions`` finite components.

    Components too large to be squared in 64 bits also give null.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.when(usable, whole)


def principal_axes(points: DataFrame, dimensions: int, leading: int) -> Rotation:
    """Rotation from the sums and products of all vectors, which each task adds up for its own rows."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total, products = 0, np.zeros(dimensions), np.zeros((dimensions, dimensions))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["point"].to_numpy()).astype(float)
                count, total, products = count + len(x), total + x.sum(0), products + x.T @ x
        values = np.concatenate([[count], total, products.ravel()])
        yield pd.DataFrame({"place": np.arange(len(values)), "value": values})

    sums = points.select("point").mapInPandas(moments, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = np.zeros(1 + dimensions + dimensions ** 2)
    for row in sums.collect():  # a fixed number of rows, whatever the table
        values[row["place"]] = row["value"]
    count = max(values[0], 1)
    centre = values[1:dimensions + 1] / count
    spread = values[dimensions + 1:].reshape(dimensions, dimensions) / count - np.outer(centre, centre)
    return Rotation(centre, np.linalg.eigh(spread)[1][:, ::-1][:, :leading])


def nearest_centroids(points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point (ties: the smallest) and its exact squared distance."""
    own, own_rest = rotation.reduce(centroids.astype(float))
    apart = (leading * leading).sum(1)[:, None] - 2 * leading @ own.T + (own * own).sum(1)
    bound = apart + (rest[:, None] - own_rest) ** 2

    def distance(rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        difference = points[rows] - centroids[chosen]
        return (difference * difference).sum(1)

    rows = np.arange(len(points))
    likely = bound.argmin(1)
    best = distance(rows, likely)
    # the bound is a rounded number: leave room for its error
    room = 1 + 1e-9 * ((leading * leading).sum(1) + rest ** 2 + (own * own).sum(1).max(initial=0) + (own_rest ** 2).max(initial=0))
    rows, chosen = np.nonzero(bound <= (best + room)[:, None])
    exact = distance(rows, chosen)
    order = np.lexsort((chosen, exact, rows))
    first = order[np.searchsorted(rows[order], np.arange(len(points)))]
    return chosen[first], exact[first]


def _sums(stored: DataFrame, centroids: np.ndarray, rotation: Rotation) -> dict[int, tuple[int, list[int]]]:
    """Size and component sums of each cluster; every task adds up its own rows first."""
    size = centroids.shape[1]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            if len(batch):
                points = np.stack(batch["point"].to_numpy())
                cluster, _ = nearest_centroids(points, np.stack(batch["leading"].to_numpy()), batch["rest"].to_numpy(), centroids, rotation)
                np.add.at(total, cluster, np.column_stack([np.ones(len(points), np.int64), points]))
        yield pd.DataFrame({"cluster": np.arange(len(centroids)), "sums": list(total)})

    parts = stored.select("point", "leading", "rest").mapInPandas(add, "cluster int, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size + 1))).alias("sums"))
    return {r["cluster"]: (int(r["sums"][0]), [int(s) for s in r["sums"][1:]]) for r in totals.collect()}


def clusters(rows: DataFrame, count: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, leading: int = 16, seed: int = 1) -> DataFrame:
    """Cluster the vectors of ``vec_id`` and ``embedding`` around ``count`` centroids.

    Returns ``vec_id``, ``cluster`` (from 0), ``distance`` (squared, to the cluster's centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``, all in grid units.  Vectors that are null, of another length, or hold null,
    non-finite or overlarge components are left out; other columns are ignored.

    Centroids start as the vectors whose ids have the smallest SHA-256 with ``seed``; if there are
    fewer vectors than centroids, each starts one.  Rows that repeat an id count as separate
    vectors.  A round moves each centroid to the mean of its vectors, rounded down; one without
    vectors stays.  An empty table gives an empty result.
    """
    points = rows.select("vec_id", on_grid(F.col("embedding"), dimensions, scale).alias("point")).where("point is not null")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "point").limit(count).collect()
    if not first:
        return points.select("vec_id", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")),
                             F.col("point").alias("centroid"))
    centroids = np.array([r["point"] for r in first], np.int64)
    rotation = principal_axes(points, dimensions, leading)

    @F.pandas_udf("leading array<double>, rest double")
    def reduced(found: pd.Series) -> pd.DataFrame:
        coordinates, rest = rotation.reduce(np.stack(found.to_numpy()).astype(float))
        return pd.DataFrame({"leading": list(coordinates), "rest": rest})

    stored = materialize(points.withColumn("short", reduced("point")).select("vec_id", "point", "short.*"), "points")
    for _ in range(rounds):
        for cluster, (size, sums) in _sums(stored, centroids, rotation).items():
            if size:
                centroids[cluster] = [s // size for s in sums]

    @F.pandas_udf("cluster int, distance long")
    def assigned(found: pd.Series, coordinates: pd.Series, rest: pd.Series) -> pd.DataFrame:
        cluster, distance = nearest_centroids(np.stack(found.to_numpy()), np.stack(coordinates.to_numpy()), rest.to_numpy(), centroids, rotation)
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    placed = materialize(stored.select("vec_id", assigned("point", "leading", "rest").alias("found")).select("vec_id", "found.*"), "clusters")
    own = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    table = rows.sparkSession.createDataFrame(
        [(c, inertia, sum(own.values()), centroids[c].tolist()) for c, inertia in own.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
