"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns every vector into a binary code.  Codes are cut into substrings, each
with an index of its own.  Two codes within a Hamming radius have a substring that differs by no
more than the radius divided by the number of substrings, so looking up that many changes in each
index retrieves every code within the radius.  Those are ranked by their original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .folds import hashed_share
from .vectors import comparable, matrix

SUBSTRING_BITS = 8


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation that bring the sample's vectors closest to the corners of a cube."""
    centre = sample.mean(0)
    points = sample - centre
    size = points.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(0).standard_normal((size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(points @ rotation).T @ points)
        rotation = (left @ right).T
    return centre, rotation


def codes(vectors: np.ndarray, rotation: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Binary codes as rows of bytes, one byte per substring."""
    return np.packbits((vectors - rotation[0]) @ rotation[1] > 0, axis=1)


def learn_radius(sample: np.ndarray, rotation: tuple[np.ndarray, np.ndarray], k: int, share: float = 0.98) -> int:
    """The Hamming radius that holds the given share of the sample's own ``k`` nearest neighbours."""
    asked, own = sample[:500], codes(sample, rotation)
    nearness = asked @ sample.T
    nearness[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    near = np.argsort(-nearness, axis=1)[:, :min(k, len(sample) - 1)]
    distances = np.bitwise_count(own[:len(asked), None, :] ^ own[near]).sum(2)
    return int(np.quantile(distances, share, method="higher")) if distances.size else 8 * own.shape[1]


class Index:
    """Substring indexes over the codes of one block of vectors: a bitmap of rows for every substring value."""

    def __init__(self, block: np.ndarray, radius: int):
        self.codes, self.radius = block, radius
        values = np.arange(1 << SUBSTRING_BITS, dtype=np.uint8)
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius // block.shape[1]
        # entry [s][v]: the rows whose substring s is near the value v
        self.rows = [np.packbits(near[:, block[:, s]], axis=1) for s in range(block.shape[1])]

    def within(self, code: np.ndarray) -> np.ndarray:
        """Numbers of all rows whose code lies within the radius."""
        found = np.bitwise_or.reduce([own[value] for own, value in zip(self.rows, code)])
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= self.radius]


def _search(queries: DataFrame, points: DataFrame, rotation: tuple[np.ndarray, np.ndarray], radius: int, k: int, block_rows: int) -> DataFrame:
    """The ``k`` nearest of each query within the radius, from every block of points."""
    def blocks(df: DataFrame) -> int:
        return max(1, math.ceil(df.count() / block_rows))

    asked, stored = blocks(queries), blocks(points)
    every_query = F.explode(F.sequence(F.lit(0), F.lit(stored - 1))).alias("p")
    every_point = F.explode(F.sequence(F.lit(0), F.lit(asked - 1))).alias("q")
    left = queries.select("id", "embedding", F.pmod(F.xxhash64("id", "embedding"), F.lit(asked)).cast("int").alias("q"), every_query)
    right = points.select("id", "embedding", F.pmod(F.xxhash64("id", "embedding"), F.lit(stored)).cast("int").alias("p"), every_point)

    def search(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(other):
            vectors, ids = matrix(other["embedding"]), other["id"].to_numpy()
            index, wanted = Index(codes(vectors, rotation), radius), matrix(own["embedding"])
            for query, vector, code in zip(own["id"], wanted, codes(wanted, rotation)):
                rows = index.within(code)
                rows = rows[ids[rows] != query]
                scores = (vectors[rows] * vector).sum(1)
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.groupBy("q", "p").cogroup(right.groupBy("q", "p")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(queries: DataFrame, points: DataFrame, k: int = 20, sample_rows: int = 5000, block_rows: int = 8192) -> DataFrame:
    """The ``k`` points of largest inner product for each query, itself excluded, nearest first.

    Both tables have ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score`` (double precision, on the original vectors), ties by smaller id.  Rotation and
    radius are learned from a bounded sample of about ``sample_rows`` points; every point is
    indexed.  Queries with fewer than ``k`` points within the radius are searched again without
    one, so they get all there are.  Vectors that can't be compared take no part; ids repeated in
    either table count as separate vectors.
    """
    points = materialize(comparable(points).select(F.col("vec_id").cast("long").alias("id"), "embedding").where("id is not null"), "vectors")
    total = points.count()
    if not total:
        return points.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    length = points.select(F.size("embedding").alias("length")).first()["length"]
    asked = comparable(queries).select(F.col("vec_id").cast("long").alias("id"), "embedding").where(F.size("embedding") == length).where("id is not null")
    drawn = points.where(hashed_share(sample_rows / total, "embedding")).limit(2 * sample_rows).toPandas()
    sample = matrix((drawn if len(drawn) else points.limit(1).toPandas())["embedding"])
    rotation = learn_rotation(sample)
    radius = learn_radius(sample, rotation, k)
    found = materialize(_search(asked, points, rotation, radius, k, block_rows), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    again = _search(asked.join(full, "id", "left_anti"), points, rotation, 8 * len(codes(sample[:1], rotation)[0]), k, block_rows)
    short = found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
    columns = ("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    return short.select(*columns).unionByName(again.select(*columns))
