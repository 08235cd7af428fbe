"""Account hierarchy: the top-level parent and depth of every account.

Parent links are followed by pointer doubling: every round, each unfinished account jumps
to its current ancestor's ancestor, so a chain of length d is resolved in about log2(d)
rounds of one join each, with no driver-side walk and no recursion per row.  Each round is
written to the shared checkpoint folder and read back, which cuts its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, materialize
from .reports import latest_per_id

HIERARCHY_SCHEMA = "id string, root_id string, depth int, broken boolean, in_cycle boolean"


def account_hierarchy(accounts: DataFrame) -> DataFrame:
    """Per account: ``root_id``, ``depth``, ``broken`` (chain ends at an unknown parent) and
    ``in_cycle`` (chain runs into a loop; root and depth are then NULL).
    """
    spark = accounts.sparkSession
    checkpoint_root(spark)
    nodes = latest_per_id(accounts).select("id", "parent_id")
    known = nodes.select(F.col("id").alias("parent_id"), F.lit(True).alias("_known"))
    start = nodes.join(known, "parent_id", "left").select(
        "id",
        # ancestor pointer and distance; NULL pointer means finished
        F.when(F.col("parent_id").isNull() | F.col("_known").isNull(), F.lit(None).cast("string"))
        .otherwise(F.col("parent_id")).alias("anc"),
        F.when(F.col("parent_id").isNull() | F.col("_known").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent_id").isNull() | F.col("_known").isNull(), F.col("id")).alias("root"),
        (F.col("parent_id").isNotNull() & F.col("_known").isNull()).alias("broken"),
    ).transform(lambda df: materialize(df, "hierarchy"))
    open_before = start.where(F.col("root").isNull()).count()
    state = start
    while open_before:
        look = state.select(F.col("id").alias("anc"), F.col("anc").alias("a_anc"), F.col("dist").alias("a_dist"),
                            F.col("root").alias("a_root"), F.col("broken").alias("a_broken"))
        done = state.where(F.col("root").isNotNull())
        todo = state.where(F.col("root").isNull()).join(look, "anc", "left")
        stepped = todo.select(
            "id",
            F.when(F.col("a_root").isNotNull(), F.lit(None).cast("string")).otherwise(F.col("a_anc")).alias("anc"),
            (F.col("dist") + F.col("a_dist")).alias("dist"),
            F.col("a_root").alias("root"),
            F.coalesce(F.col("a_broken"), F.lit(False)).alias("broken"),
        )
        state = materialize(done.unionByName(stepped), "hierarchy")
        open_after = state.where(F.col("root").isNull()).count()
        if open_after == open_before:
            break
        open_before = open_after
    cyc = F.col("root").isNull()
    return state.select(
        "id",
        F.col("root").alias("root_id"),
        F.when(cyc, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        F.when(cyc, F.lit(False)).otherwise(F.col("broken")).alias("broken"),
        cyc.alias("in_cycle"),
    )
