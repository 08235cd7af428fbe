"""Profiles of incoming records: counts per extract, field fill rates, violation summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import SPECS
from ..functions.joins import unresolved_references
from . import checks
from .conform import not_deleted
from .history import table_name


def sync_counts(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per sync extract: records fetched, records left after deletions, distinct ids left."""
    rec = F.col("record")
    live = not_deleted(rec)
    per = records.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(live).alias("after_deleted"),
        F.count_distinct(F.when(live, rec["Id"])).alias("distinct_ids"),
    )
    ex = extracts.where(F.col("sync_mode").isin("full", "incremental")).select(
        "extract_id", table_name(F.col("object_type")).alias("table"), "sync_mode")
    return ex.join(per, "extract_id", "left").select(
        "extract_id", "table", "sync_mode",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("fetched", "after_deleted", "distinct_ids")],
    )


def mapped_fields(spark: SparkSession) -> DataFrame:
    """The (object, source field) pairs the table definitions map: 179 rows."""
    rows = [(s.object_type, f) for s in SPECS for f in s.source_fields]
    return spark.createDataFrame(rows, "object_type string, field string")


def field_fill_rates(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Per object and mapped field: records, records holding the key, records with a value.

    Each record contributes its own keys (one row per key, combined per task before the
    shuffle), so the work is linear in the fields actually sent.
    """
    totals = records.groupBy("object_type").agg(F.count(F.lit(1)).alias("records"))
    fields = (
        records.select("object_type", F.explode("record").alias("field", "value"))
        .groupBy("object_type", "field")
        .agg(F.count(F.lit(1)).alias("present"), F.count("value").alias("filled"))
    )
    out = mapped_fields(spark).join(totals, "object_type", "left").join(fields, ["object_type", "field"], "left")
    n = F.coalesce(F.col("records"), F.lit(0))
    return out.select(
        "object_type", "field", n.cast("bigint").alias("records"),
        F.coalesce(F.col("present"), F.lit(0)).cast("bigint").alias("present"),
        F.coalesce(F.col("filled"), F.lit(0)).cast("bigint").alias("filled"),
        F.when(n > 0, F.coalesce(F.col("filled"), F.lit(0)) / n).cast("double").alias("fill_rate"),
    )


def violation_summary(stored: list[DataFrame], incoming: list[DataFrame]) -> DataFrame:
    """Violations and distinct ids per scope, table and rule."""
    parts = [df.select(F.lit("stored").alias("scope"), "table", "rule", "id") for df in stored]
    parts += [df.select(F.lit("incoming").alias("scope"), "table", "rule", "id") for df in incoming]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return allv.groupBy("scope", "table", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("id").alias("distinct_ids"))


def incoming_reference_violations(records: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign key values of incoming records that are neither a stored id nor any record's id
    of the parent object."""
    rec = F.col("record")
    record_ids = records.select("object_type", rec["Id"].alias("id")).where(F.col("id").isNotNull()).distinct()
    out = None
    for spec in SPECS:
        fks = [fk for fk in spec.foreign_keys if fk.column in {c.name for c in spec.mapped_columns}]
        if not fks:
            continue
        mine = records.where(F.col("object_type") == spec.object_type)
        refs = mine.select("extract_id", "page_no", "pos", rec["Id"].alias("id"),
                           F.explode(F.array(*[F.struct(F.lit(fk.column).alias("column"),
                                                        rec[spec.column(fk.column).source].alias("value"),
                                                        F.lit(fk.parent).alias("parent"))
                                               for fk in fks])).alias("r"))
        refs = refs.select("extract_id", "page_no", "pos", "id", "r.column", "r.value", "r.parent").where(
            F.col("value").isNotNull())
        for parent in sorted({fk.parent for fk in fks}):
            pspec = next(s for s in SPECS if s.name == parent)
            ids = tables[parent].select("id").unionByName(
                record_ids.where(F.col("object_type") == pspec.object_type).select("id"))
            bad = unresolved_references(refs.where(F.col("parent") == parent), "value", ids)
            part = bad.select(F.lit(spec.name).alias("table"), "id", F.lit("foreign_key").alias("rule"),
                              "column", "value", "extract_id", "page_no", "pos")
            out = part if out is None else out.unionByName(part)
    return out


def quarantine(records: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per record that breaks any rule: its key, table, id and the sorted distinct rules."""
    local = checks.incoming_violations(records).select("table", "id", "rule", "extract_id", "page_no", "pos")
    fk = incoming_reference_violations(records, tables).select("table", "id", "rule", "extract_id", "page_no", "pos")
    return local.unionByName(fk).groupBy("extract_id", "page_no", "pos").agg(
        F.first("table").alias("table"), F.first("id").alias("id"),
        F.array_sort(F.collect_set("rule")).alias("rules"),
    )
