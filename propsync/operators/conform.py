"""From raw source records to table rows: filter, strip, project, rename, type, default.

All steps are narrow projections and filters over the record maps, so they fuse into the
scan's stage and never shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import parse_instant, typed_value
from ..spec import TableSpec

RECORD_KEYS = ["extract_id", "page_no", "pos"]


def not_deleted(record: Column) -> Column:
    """A record is live when it has no ``IsDeleted`` key or its value is the text 'false'."""
    flag = record["IsDeleted"]
    return ~F.map_contains_key(record, "IsDeleted") | F.coalesce(flag == "false", F.lit(False))


def is_deletion(record: Column) -> Column:
    """The source marks the record deleted."""
    return F.coalesce(record["IsDeleted"] == "true", F.lit(False))


def drop_deleted(records: DataFrame) -> DataFrame:
    """Keep records that are not marked deleted; a NULL flag counts as deleted."""
    return records.filter(not_deleted(F.col("record")))


def strip_metadata(records: DataFrame) -> DataFrame:
    """Remove every top-level key that starts with the exact text 'attributes'."""
    return records.withColumn(
        "record", F.map_filter("record", lambda k, v: ~k.startswith("attributes"))
    )


def select_fields(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Restrict each record map to the source fields the table maps; absent stays absent."""
    wanted = F.array(*[F.lit(f) for f in spec.source_fields])
    return records.withColumn(
        "fields", F.map_filter("record", lambda k, v: F.array_contains(wanted, k))
    )


def modified_since(records: DataFrame, now: dt.datetime, hours: int = 24) -> DataFrame:
    """Keep records whose ``LastModifiedDate`` is strictly after ``now - hours``, cut to seconds.

    ``now`` is a UTC wall-clock time.  Missing or unparseable dates are dropped.
    """
    cutoff = sync_cutoff(F.lit(now).cast("timestamp_ntz"), F.lit(hours))
    return records.withColumn("last_modified", parse_instant(F.col("record")["LastModifiedDate"])).filter(
        F.col("last_modified") > cutoff
    )


def sync_cutoff(now: Column, hours: Column) -> Column:
    """``now`` minus ``hours``, truncated to whole seconds."""
    return F.date_trunc("second", now - F.make_dt_interval(F.lit(0), hours.cast("int"))).cast("timestamp_ntz")


def map_columns(records: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Rename source fields to table columns, as text; absent or NULL fields give NULL."""
    keep = RECORD_KEYS if keep is None else keep
    src = records.select(*keep, source_struct(F.col("record"), spec).alias("_src"))
    return src.select(*keep, *[F.col("_src")[c.source].alias(c.name) for c in spec.mapped_columns])


def coerce_types(mapped: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Convert mapped text columns to the table's types (see ``typed_value``)."""
    keep = RECORD_KEYS if keep is None else keep
    return mapped.select(*keep, *[typed_value(F.col(c.name), c).alias(c.name) for c in spec.mapped_columns])


def source_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in spec.source_fields])


def source_struct(record: Column, spec: TableSpec) -> Column:
    """The record's mapped fields as a struct of text, built in one pass over the map.

    A map lookup scans the keys, so reading 80 fields one by one costs 80 scans; one JSON
    round trip into a struct costs one, and struct fields are then read by position.
    """
    return F.from_json(F.to_json(record), source_schema(spec))


def typed_columns(fields: Column, spec: TableSpec) -> list[Column]:
    """Typed table columns from a struct of source text (see ``source_struct``)."""
    return [typed_value(fields[c.source], c).alias(c.name) for c in spec.mapped_columns]


def default_value(col, now: dt.datetime | None = None) -> Column:
    """The table default of an unmapped column: false, the run's timestamp, or NULL."""
    if col.default == "false":
        return F.lit(False)
    if col.default == "now" and now is not None:
        return F.lit(now).cast("timestamp_ntz")
    return F.lit(None).cast(col.data_type)


def apply_defaults(typed: DataFrame, spec: TableSpec, now: dt.datetime | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """All table columns in table order: mapped ones as given (NULL stays NULL), unmapped ones defaulted."""
    keep = RECORD_KEYS if keep is None else keep
    cols = []
    for c in spec.columns:
        if c.mapped:
            cols.append(F.col(c.name).cast(c.data_type).alias(c.name))
        else:
            cols.append(default_value(c, now).alias(c.name))
    return typed.select(*keep, *cols)


def object_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Records of the spec's source object."""
    return records.filter(F.col("object_type") == spec.object_type)
