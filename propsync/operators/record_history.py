"""Change history of source records: every version with its validity period and field values.

A version is a modification date of a record.  It lands in many extracts, and sometimes without
some fields.  Landed copies of equal content collapse before anything is gathered, so a record that
every extract holds costs no more than any other.  Within a record the versions are read in order,
and a field that a version lacks keeps the value it had.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import TableSpec
from .conform import is_deletion
from .history import arrival, versions

# Fields that name a version or always change with it.
NOT_COMPARED = ("Id", "LastModifiedDate", "LastModifiedById")
FLAG = "IsDeleted"


def _landed_versions(records: DataFrame, fields: list[str]) -> DataFrame:
    """One row per id and modification date; each field has the value of the last arrival that carries it."""
    wanted = F.array(*map(F.lit, [*fields, FLAG]))
    content = F.to_json(F.map_filter("record", lambda field, _: F.array_contains(wanted, field)))
    copies = versions(records).where(F.col("lmd").isNotNull()).select(F.col("rid").alias("id"), F.col("lmd").alias("valid_from"), content.alias("content"), arrival().alias("at"))
    distinct = copies.groupBy("id", "valid_from", "content").agg(F.max("at").alias("at"))
    landed = distinct.groupBy("id", "valid_from").agg(F.sort_array(F.collect_list(F.struct("at", "content"))).alias("landed"))
    read = F.transform("landed", lambda one: F.from_json(one["content"], "map<string,string>"))
    later_wins = lambda known, new: F.map_concat(F.map_filter(known, lambda field, _: ~F.map_contains_key(new, field)), new)
    return landed.select("id", "valid_from", F.aggregate(read, F.from_json(F.lit("{}"), "map<string,string>"), later_wins).alias("record"))


def _carried(record: Column, fields: list[str]) -> Column:
    """The fields as structs with one text ``v``: null if the record lacks the field, a null text for a JSON null."""
    schema = T.StructType([T.StructField(f, T.StructType([T.StructField("v", T.StringType())])) for f in fields])
    return F.from_json(F.to_json(F.transform_values(record, lambda _, text: F.struct(text.alias("v")))), schema)


def record_history(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Every version of the records of ``spec``'s object, with the text of all mapped fields.

    Returns ``object_type``, ``id``, ``valid_from``, ``valid_to`` (the next version's start, NULL for
    the newest), ``deleted``, ``changed_fields`` (fields whose text differs from the version before,
    ascending) and one column per source field.  A version that landed late takes its place by its
    modification date.  Records without an id or a readable date are left out.  A field that appears
    for the first time hasn't changed.
    """
    fields = sorted(f for f in spec.source_fields if f not in NOT_COMPARED)
    found = _landed_versions(records.where(F.col("object_type") == spec.object_type), [*fields, "LastModifiedById"])
    names = [*fields, "LastModifiedById"]
    read = found.select("id", "valid_from", is_deletion(F.col("record")).alias("deleted"), _carried(F.col("record"), names).alias("now"))
    flat = read.select("id", "valid_from", "deleted", *(F.col("now")[f].alias(f"now_{f}") for f in names))
    order = Window.partitionBy("id").orderBy("valid_from")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    known = flat.select("*", F.lead("valid_from").over(order).alias("valid_to"),
                        *(F.last(f"now_{f}", ignorenulls=True).over(earlier).alias(f"old_{f}") for f in names))
    now, old = (lambda f: F.col(f"now_{f}")), (lambda f: F.col(f"old_{f}"))
    changed = F.array(*(F.when(now(f).isNotNull() & old(f).isNotNull() & ~now(f)["v"].eqNullSafe(old(f)["v"]), F.lit(f)) for f in fields))
    return known.select(F.lit(spec.object_type).alias("object_type"), "id", "valid_from", "valid_to", "deleted",
                        F.array_compact(changed).alias("changed_fields"), *(F.coalesce(now(f), old(f))["v"].alias(f) for f in names))


def state_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The records that existed at a moment, with the field values that they had."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return history.where(valid & ~F.col("deleted")).drop("valid_from", "valid_to", "deleted", "changed_fields")
