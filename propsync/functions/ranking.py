"""Ranking helpers: top-n without a global sort, and a distributed global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, materialize


def ranked(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """Rows in ``order`` with ``rank`` 1.. (first column); the first ``n`` only when ``n`` is set.

    With ``n`` the plan is a distributed top-k and the ranking window sees n rows.  Without
    it every row is ranked by ``global_rank``, which never gathers the rows in one task.
    """
    if n is None:
        return global_rank(df, order)
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rank every row by ``order``: range-partition, count per partition, add the offsets.

    The sorted data is cut into ranges; a per-range count (one small row per range) gives
    each range's starting rank, and a per-range row number finishes the job.  The range
    cut is written once to the shared folder so counts and rows agree.
    """
    checkpoint_root(df.sparkSession)
    cols = df.columns
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = materialize(parts.withColumn("_part", F.spark_partition_id()), "global_rank")
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    w = Window.partitionBy("_part").orderBy(*order)
    return (
        parts.join(F.broadcast(offsets), "_part")
        .select((F.coalesce(F.col("_off"), F.lit(0)) + F.row_number().over(w)).cast("int").alias("rank"), *cols)
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    Two rounds keep every window small even when a group holds most rows: first the top k
    within ``spread`` hash buckets of each group, then the top k among those candidates
    (at most ``k * spread`` rows per group).
    """
    bucket = (F.abs(F.xxhash64(*df.columns)) % spread).alias("_bucket")
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.select("*", bucket).withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final).cast("int")).where(F.col(rank_name) <= k)
