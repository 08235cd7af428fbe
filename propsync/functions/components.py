"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type; their order and repeats don't matter,
    and links with a null end or from a node to itself are ignored.  Returns ``node`` and
    ``root`` for every node that isn't a root itself.

    Alternates two rewrites until the links stop changing: every node passes its larger
    neighbours on to its smallest one, then its smaller neighbours.  Trees shrink to stars in
    a logarithmic number of steps.  Each step is written to the shared folder, so a lost
    executor costs one step, and no link or component passes through the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    current = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(),
        "components",
    )
    state = _state(current)
    while state[0]:
        current = materialize(_small_star(_large_star(current)).distinct(), "components")
        previous, state = state, _state(current)
        if state == previous:
            break
    return current


def _state(links: DataFrame) -> tuple[int, int]:
    """Number and order-free checksum of the links."""
    checksum = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    row = links.agg(F.count(F.lit(1)).alias("n"), checksum.alias("sum")).first()
    return row["n"], int(row["sum"] or 0)


def _large_star(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = links.select(F.col("node").alias("at"), F.col("root").alias("to")).union(links.select("root", "node"))
    lowest = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("low"))
    return both.where("to > at").join(lowest, "at").select(F.col("to").alias("node"), F.col("low").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("root").alias("low"))
    passed_on = links.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return lowest.select("node", F.col("low").alias("root")).union(passed_on)
