"""Join helpers that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", parts: int = 1000) -> DataFrame:
    """Join ``rows`` to the rows of ``table`` that their ``key`` names, whatever share one key holds.

    At most ``parts`` keys can each hold more than one ``parts``-th of all rows.  Their few rows
    of ``table``, where ``key`` is a primary key, are sent to the rows in place; all other keys
    meet by an ordinary join.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = [r[key] for r in counts.where(F.col("count") > total / parts).collect()]
    if not frequent:
        return rows.join(table, key, how)
    is_frequent = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    return rows.where(~is_frequent).join(table.where(~is_frequent), key, how).unionByName(
        rows.where(is_frequent).join(F.broadcast(table.where(is_frequent)), key, how))


def without(rows: DataFrame, exceptions: DataFrame, condition: Column, part_rows: int = 500_000) -> DataFrame:
    """``rows`` that match no exception, without moving them, however many exceptions there are.

    ``exceptions`` are a few narrow columns and should be stored.  They are sent to the rows in parts
    of about ``part_rows``, so each broadcast has a known size.
    """
    parts = math.ceil(exceptions.count() / part_rows)
    for part in range(parts):
        own = exceptions if parts == 1 else exceptions.where(F.pmod(F.xxhash64(*exceptions.columns), F.lit(parts)) == part)
        rows = rows.join(F.broadcast(own), condition, "left_anti")
    return rows


def with_exceptions(rows: DataFrame, exceptions: DataFrame, key: str, part_rows: int = 500_000) -> DataFrame:
    """``rows`` joined with the ``exceptions`` that name their ``key``, without moving them.

    Like in ``without``, stored ``exceptions`` are sent to the rows in parts of known size.
    """
    parts = max(1, math.ceil(exceptions.count() / part_rows))
    part = lambda rows, n: rows if parts == 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(parts)) == n)
    joined = [part(rows, n).join(F.broadcast(part(exceptions, n)), key) for n in range(parts)]
    return reduce(DataFrame.unionByName, joined)


def unresolved_references(refs: DataFrame, value: str, parent_ids: DataFrame) -> DataFrame:
    """Rows of ``refs`` whose ``value`` is not among ``parent_ids.id``.

    The anti join runs on the distinct referenced values (partial aggregation collapses a hot
    value before the shuffle), and only the unresolved values are joined back, so a value
    referenced by a large share of the rows never meets the parent table in a single task.
    """
    parents = parent_ids.select(F.lit("").alias("parent"), "id")
    return unresolved_by_parent(refs.withColumn("parent", F.lit("")), value, parents).drop("parent")


def unresolved_by_parent(refs: DataFrame, value: str, parents: DataFrame) -> DataFrame:
    """Rows of ``refs`` whose ``(parent, value)`` is no ``(parent, id)`` of ``parents``: one pass for all parent tables.

    The unresolved values are stored before they are joined back, so nothing is computed twice.
    """
    values = refs.select("parent", F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    missing = materialize(values.join(parents.select("parent", F.col("id").alias("_v")), ["parent", "_v"], "left_anti"), "unresolved")
    missing = missing.withColumnRenamed("parent", "_parent")
    return refs.join(missing, (refs["parent"] == missing["_parent"]) & (refs[value] == missing["_v"]), "left_semi")


def resolved_references(refs: DataFrame, value: str, parent_ids: DataFrame) -> DataFrame:
    """Rows of ``refs`` whose ``value`` is among ``parent_ids.id`` (same plan shape)."""
    values = refs.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    found = values.join(parent_ids.select(F.col("id").alias("_v")), "_v", "left_semi")
    return refs.join(found, refs[value] == found["_v"], "left_semi")
