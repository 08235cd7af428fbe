"""Formula columns the source computes, recomputed from their inputs.

The sync copies formula results as sent, so they go stale like roll-ups.  Buildings:
unit differences (planned count minus counted units), totals, the name label, the record
link, the city group and the two contract checks.  Ownerships: the active flag and the
unit description and building name copied from the parents.  Output is long:
``(table, id, column, stored_value, recomputed_value, matches)`` for every formula column of
every stored row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ownership import is_active
from .rollups import rollup_unit_counts

# Link to a building record in the source's web interface.
RECORD_LINK_PREFIX = "https://crm.example/lightning/r/Objekt__c/"


def _long(df: DataFrame, table: str, formulas: dict[str, Column]) -> DataFrame:
    items = F.array(*[
        F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("stored_value"),
                 expr.cast("string").alias("recomputed_value"))
        for name, expr in formulas.items()
    ])
    return df.select(F.lit(table).alias("table"), "id", F.explode(items).alias("f")).select(
        "table", "id", "f.column", "f.stored_value", "f.recomputed_value",
        F.col("f.stored_value").eqNullSafe(F.col("f.recomputed_value")).alias("matches"),
    )


def building_formulas(objekts: DataFrame, units: DataFrame, as_of: dt.date) -> DataFrame:
    counts = rollup_unit_counts(objekts, units).select(
        F.col("objekt_id").alias("_oid"), F.col("apartment_unit__c").alias("_we"),
        F.col("gewerbeeinheiten__c").alias("_gew"), F.col("stellplatze__c").alias("_st"))
    o = objekts.join(counts, objekts["id"] == counts["_oid"], "left")
    d = F.lit(as_of)
    formulas = {
        "difference_we__c": F.col("anzahl_we__c") - F.col("_we"),
        "difference_gew__c": F.col("anzahl_gew__c") - F.col("_gew"),
        "different_stellplatz__c": F.col("anzahl_stellplaz__c") - F.col("_st"),
        "total_houses_and_offices__c": F.col("anzahl_we__c") + F.col("anzahl_gew__c"),
        "wohn_gewerbeeinheiten__c": F.col("anzahl_we__c") + F.col("anzahl_gew__c"),
        "id_name__c": F.concat_ws(" ", F.col("objekt_id__c"), F.col("name")),
        "view_link__c": F.concat(F.lit(RECORD_LINK_PREFIX), F.col("id"), F.lit("/view")),
        "city_group__c": F.when(F.col("address_city").isNotNull(),
                                F.concat(F.upper(F.substring("address_city", 1, 3)), F.lit("-Gruppe"))),
        "check_today_with_last_sev_date__c": F.coalesce(F.col("vertragsende_letzter_sev_vertrag__c") >= d, F.lit(False)),
        "check_today_with_last_vertrage_date__c": F.coalesce(F.col("verwaltervertragsende__c") >= d, F.lit(False)),
    }
    return _long(o, "objekts", formulas)


def ownership_formulas(rels: DataFrame, units: DataFrame, objekts: DataFrame, as_of: dt.date) -> DataFrame:
    u = units.groupBy(F.col("id").alias("_uid")).agg(F.max("description__c").alias("_udesc"))
    o = objekts.groupBy(F.col("id").alias("_oid")).agg(F.max("name").alias("_oname"))
    r = rels.join(u, rels["unit__c"] == u["_uid"], "left").join(o, rels["parent_objekt__c"] == o["_oid"], "left")
    formulas = {
        "active__c": is_active(F.lit(as_of), True),
        "haus_unit_description__c": F.col("_udesc"),
        "objekt_name__c": F.col("_oname"),
    }
    return _long(r, "owner_relationships", formulas)


def recompute_formula_fields(objekts: DataFrame, units: DataFrame, rels: DataFrame, as_of: dt.date) -> DataFrame:
    return building_formulas(objekts, units, as_of).unionByName(ownership_formulas(rels, units, objekts, as_of))
