"""Near-duplicate vectors by sorted random projections.

The vectors of a label are sorted by a long random hash, a concatenation of the sides of random
planes through the label's mean, so that near ones mostly stand close together, and cut into blocks.
Each block fills a ball around its own mean.  Two blocks are compared unless their balls are too far
apart to hold a near pair, so every link is found, however large a label is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..session import materialize
from ..functions.components import connected_components
from .vectors import matrix, with_direction


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as a symmetric boolean matrix does, at most one per row."""
    left, links = np.ones(len(near), bool), []
    for start in range(len(near)):
        if not left[start]:
            continue
        left[start] = False
        queue = [start]
        while queue:
            at = queue.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            links += [(at, int(i)) for i in found]
            queue += found.tolist()
    return links


def label_means(vectors: DataFrame) -> DataFrame:
    """The ``mean`` vector of each ``label``; it steers the order of the vectors, not what is found."""
    parts = vectors.select("label", F.posexplode("embedding").alias("place", "x")).groupBy("label", "place").agg(F.avg("x").alias("x"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "x")))
    return parts.groupBy("label").agg(F.transform(ordered, lambda part: part["x"].cast("double")).alias("mean"))


def sorted_blocks(vectors: DataFrame, planes: int, window: int, seed: int = 0) -> DataFrame:
    """Add to ``id``, ``label``, ``print`` and ``embedding`` the ``block`` of about ``window`` rows that each falls into."""
    @F.pandas_udf("binary")
    def sides(column: pd.Series, means: pd.Series) -> pd.Series:
        if not len(column):
            return pd.Series([], dtype=object)
        points = matrix(column) - matrix(means)
        # drawn row by row, so that vectors of one length meet the same planes in every batch
        normals = np.random.default_rng(seed).standard_normal((points.shape[1], planes))
        return pd.Series([row.tobytes() for row in np.packbits(points @ normals > 0, axis=1)], dtype=object)

    # only the keys are sorted and stored, since they are much smaller than the vectors
    names = ["id", "label", "print"]
    keys = vectors.join(label_means(vectors), "label").select(*names, sides("embedding", "mean").alias("key"))
    ranked = global_rank(keys, [F.col("label"), F.col("key"), F.col("id")])
    return materialize(vectors.join(ranked.select(*names, F.floor((F.col("rank") - 1) / window).alias("block")), names), "vectors")


def block_pairs(placed: DataFrame, threshold: float) -> DataFrame:
    """``label``, ``low`` and ``high`` of all blocks that may hold a near pair, each with itself included."""
    def ball(group: pd.DataFrame) -> pd.DataFrame:
        points = _unit(matrix(group["embedding"]))
        centre = points.mean(0)
        return pd.DataFrame({"label": group["label"].iloc[:1], "block": group["block"].iloc[:1], "centre": [centre],
                             "radius": [np.linalg.norm(points - centre, axis=1).max()]})

    balls = materialize(placed.select("label", "block", "embedding").groupBy("label", "block").applyInPandas(
        ball, "label long, block long, centre array<double>, radius double"), "balls")
    low = balls.select("label", F.col("block").alias("low"), F.col("centre").alias("c1"), F.col("radius").alias("r1"))
    high = balls.select("label", F.col("block").alias("high"), F.col("centre").alias("c2"), F.col("radius").alias("r2"))
    apart = F.sqrt(F.aggregate(F.zip_with("c1", "c2", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))
    # unit vectors at the threshold are this far apart; the margin covers rounding
    reach = (2 - 2 * threshold) ** 0.5 + 1e-6
    return low.join(high, "label").where((F.col("low") <= F.col("high")) & (apart <= F.col("r1") + F.col("r2") + reach)).select("label", "low", "high")


def block_links(placed: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The links within each pair of blocks: per linked ``id`` one ``other`` and the number of its ``links``, copies included.

    The rows connect the same ids as all links do; each link is counted in one pair of blocks.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        points, own = _unit(matrix(group["embedding"])), group["block"].to_numpy()
        near = points @ points.T >= threshold
        if group["low"].iloc[0] != group["high"].iloc[0]:
            near &= own[:, None] != own[None, :]
        np.fill_diagonal(near, False)
        linked = np.flatnonzero(near.any(1))
        near, ids = near[np.ix_(linked, linked)], group["id"].to_numpy()[linked]
        other = np.arange(len(linked))
        for a, b in _spanning_links(near):
            other[b] = a
        return pd.DataFrame({"id": ids, "other": ids[other], "links": near @ group["copies"].to_numpy()[linked]})

    ends = pairs.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    return (placed.select("label", "block", "id", "copies", "embedding").join(ends, ["label", "block"])
            .groupBy("label", "low", "high").applyInPandas(compare, "id long, other long, links long"))


def near_duplicates(rows: DataFrame, id_column: str = "vec_id", threshold: float = 0.98, planes: int = 128, window: int = 2048) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``embedding`` and ``label``.

    Two vectors of one length are linked if their labels are equal and not null and their cosine
    is at least ``threshold``.  ``n_links`` counts a vector's links, ``component_id`` is the smallest id it
    reaches, ``kept`` is true for that vector itself.  Vectors that can't be compared (null, zero,
    not finite) and those without label stand alone.  Equal vectors are compared
    once.  A row with a null id takes part in no link.

    All links are found.  ``window`` is the number of vectors in a block: larger ones are sent to fewer
    comparisons, which take more memory.
    """
    others = [c for c in rows.columns if c not in ("n_links", "component_id", "kept")]
    usable = with_direction(rows.where(F.col("label").isNotNull() & F.col(id_column).isNotNull()))
    groups = F.xxhash64("embedding").alias("print")
    copies = materialize(usable.groupBy("label", groups, "embedding").agg(
        F.min(id_column).cast("long").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    # vectors of different length are as little comparable as those of different labels
    points = copies.select("id", F.xxhash64("label", F.size("embedding")).alias("label"), "print", "embedding", "copies")
    placed = sorted_blocks(points, planes, window)
    found = materialize(block_links(placed, block_pairs(placed, threshold), threshold), "links")
    roots = connected_components(found.select("id", "other"))
    counts = found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    members = copies.join(roots, copies.id == roots.node, "left").withColumn("component", F.coalesce("root", "id"))
    known = members.join(counts, members.id == counts.linked, "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    own = F.col(id_column)
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")) & own.isNotNull()
    return rows.select(*others).join(known, same, "left").select(
        *others, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", own).alias("component_id"),
        (own == F.coalesce("component_id", own)).alias("kept"))
