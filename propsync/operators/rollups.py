"""Child-to-parent roll-ups of buildings and units, recomputed from the stored children.

The source system keeps these as roll-up summary fields; the sync copies whatever value it
was sent, which goes stale.  Each roll-up here is one aggregation of the child table on its
parent key (partially combined before the shuffle, so a complex with hundreds of units is
no hot spot) and one left join onto the distinct parent ids, so parents without children
get 0 or NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import OBJEKTS
from .reports import latest_per_id

# Unit types that count as apartment, commercial and parking units, matched exactly.
UNIT_TYPES = {
    "apartment_unit__c": ["Wohnung"],
    "gewerbeeinheiten__c": ["Gewerbe"],
    "stellplatze__c": ["Stellplatz"],
}
UNIT_COUNT_COLUMNS = list(UNIT_TYPES)
CONTRACT_COUNT_COLUMNS = ["total_vertrage__c", "in_management_this_year__c", "in_management_next_year__c"]
CONTRACT_END_COLUMNS = ["vertragsende_letzter_sev_vertrag__c", "verwaltervertragsende__c"]
ROLLUP_COLUMNS = UNIT_COUNT_COLUMNS + CONTRACT_COUNT_COLUMNS + CONTRACT_END_COLUMNS


def _parent_ids(objekts: DataFrame) -> DataFrame:
    return objekts.select(F.col("id").alias("objekt_id")).where(F.col("objekt_id").isNotNull()).distinct()


def rollup_unit_counts(objekts: DataFrame, units: DataFrame, types: dict[str, list[str]] = UNIT_TYPES) -> DataFrame:
    """Per building: its units of each type list (repeated unit rows count each time)."""
    per = units.groupBy(F.col("objekt__c").alias("objekt_id")).agg(
        *[F.count_if(F.col("type_of_unit__c").isin(*vals)).alias(col) for col, vals in types.items()]
    )
    return _parent_ids(objekts).join(per, "objekt_id", "left").select(
        "objekt_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in types]
    )


def distinct_contracts(contracts: DataFrame) -> DataFrame:
    """Contract rows landed more than once are identical; keep one per id."""
    return contracts.dropDuplicates(["id"])


def _overlaps_year(year: int):
    jan1, dec31 = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    start, end = F.col("start_date"), F.col("end_date")
    return F.coalesce((start <= dec31) & (end.isNull() | (end >= jan1)), F.lit(False))


def rollup_contract_counts(objekts: DataFrame, contracts: DataFrame, year: int) -> DataFrame:
    """Per building: all its contracts, and those in management in ``year`` and the next year."""
    per = distinct_contracts(contracts).groupBy(F.col("objekt__c").alias("objekt_id")).agg(
        F.count(F.lit(1)).alias("total_vertrage__c"),
        F.count_if(_overlaps_year(year)).alias("in_management_this_year__c"),
        F.count_if(_overlaps_year(year + 1)).alias("in_management_next_year__c"),
    )
    return _parent_ids(objekts).join(per, "objekt_id", "left").select(
        "objekt_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in CONTRACT_COUNT_COLUMNS]
    )


def rollup_contract_end(objekts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per building: the latest end of its SEV contracts and of its WEG or MV contracts."""
    kind = F.col("contract_type")
    per = contracts.groupBy(F.col("objekt__c").alias("objekt_id")).agg(
        F.max(F.when(kind == "SEV", F.col("end_date"))).alias("vertragsende_letzter_sev_vertrag__c"),
        F.max(F.when(kind.isin("WEG", "MV"), F.col("end_date"))).alias("verwaltervertragsende__c"),
    )
    return _parent_ids(objekts).join(per, "objekt_id", "left").select("objekt_id", *CONTRACT_END_COLUMNS)


def building_rollups(objekts: DataFrame, units: DataFrame, contracts: DataFrame, year: int) -> DataFrame:
    """All eight building roll-ups per distinct building id."""
    return (
        rollup_unit_counts(objekts, units)
        .join(rollup_contract_counts(objekts, contracts, year), "objekt_id")
        .join(rollup_contract_end(objekts, contracts), "objekt_id")
    )


def refresh_building_rollups(objekts: DataFrame, units: DataFrame, contracts: DataFrame, year: int) -> DataFrame:
    """The buildings table with its eight roll-up columns recomputed; all rows and columns kept."""
    fresh = building_rollups(objekts, units, contracts, year).select(
        F.col("objekt_id").alias("_id"), *[F.col(c).alias(f"_new_{c}") for c in ROLLUP_COLUMNS]
    )
    j = objekts.join(fresh, objekts["id"] == fresh["_id"], "left")
    cols = []
    for c in OBJEKTS.columns:
        if c.name in ROLLUP_COLUMNS:
            cols.append(F.col(f"_new_{c.name}").cast(c.data_type).alias(c.name))
        else:
            cols.append(objekts[c.name])
    return j.select(*cols)


def rollup_drift(objekts: DataFrame, units: DataFrame) -> DataFrame:
    """Stored unit counts that differ from recomputed ones; a stored NULL always differs."""
    stored = latest_per_id(objekts).select(F.col("id").alias("objekt_id"), *UNIT_COUNT_COLUMNS)
    fresh = rollup_unit_counts(objekts, units).select(
        "objekt_id", *[F.col(c).alias(f"r_{c}") for c in UNIT_COUNT_COLUMNS])
    j = stored.join(fresh, "objekt_id")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("stored"), F.col(f"r_{c}").alias("recomputed"))
        for c in UNIT_COUNT_COLUMNS
    ])
    return (
        j.select("objekt_id", F.explode(pairs).alias("p"))
        .select("objekt_id", "p.column", "p.stored", "p.recomputed")
        .where(F.col("stored").isNull() | (F.col("stored") != F.col("recomputed")))
    )


def unit_contract_stats(units: DataFrame, contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per unit: its contracts, active SEV contracts on ``as_of`` and latest start and end dates."""
    d = F.lit(as_of)
    active_sev = (
        (F.col("contract_type") == "SEV") & (F.col("start_date") <= d)
        & (F.col("end_date").isNull() | (d <= F.col("end_date")))
    )
    per = distinct_contracts(contracts).groupBy(F.col("unit__c").alias("unit_id")).agg(
        F.count(F.lit(1)).alias("count_vertrage__c"),
        F.count_if(F.coalesce(active_sev, F.lit(False))).alias("count_active_sev_contracts__c"),
        F.max("start_date").alias("last_vertrag_start_date__c"),
        F.max("end_date").alias("last_vertrage_end_date__c"),
    )
    ids = units.select(F.col("id").alias("unit_id")).where(F.col("unit_id").isNotNull()).distinct()
    return ids.join(per, "unit_id", "left").select(
        "unit_id",
        F.coalesce(F.col("count_vertrage__c"), F.lit(0)).cast("int").alias("count_vertrage__c"),
        F.coalesce(F.col("count_active_sev_contracts__c"), F.lit(0)).cast("int").alias("count_active_sev_contracts__c"),
        "last_vertrag_start_date__c", "last_vertrage_end_date__c",
    )


# ---------------------------------------------------------------- SQL statements of the same roll-ups
# Year 2024 and date 2024-06-30 are written in, the values the jobs default to.

ROLLUP_UNIT_COUNTS_SQL = """
SELECT o.objekt_id,
       CAST(coalesce(count(u.one) FILTER (WHERE u.type_of_unit__c = 'Wohnung'), 0) AS INTEGER) AS apartment_unit__c,
       CAST(coalesce(count(u.one) FILTER (WHERE u.type_of_unit__c = 'Gewerbe'), 0) AS INTEGER) AS gewerbeeinheiten__c,
       CAST(coalesce(count(u.one) FILTER (WHERE u.type_of_unit__c = 'Stellplatz'), 0) AS INTEGER) AS stellplatze__c
FROM (SELECT DISTINCT id AS objekt_id FROM objekts WHERE id IS NOT NULL) o
LEFT JOIN (SELECT *, 1 AS one FROM units) u ON u.objekt__c = o.objekt_id
GROUP BY o.objekt_id
"""

ROLLUP_CONTRACT_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_contracts)
SELECT o.objekt_id,
       CAST(count(c.id) AS INTEGER) AS total_vertrage__c,
       CAST(count(c.id) FILTER (WHERE c.start_date <= DATE '2024-12-31'
                                AND (c.end_date IS NULL OR c.end_date >= DATE '2024-01-01')) AS INTEGER)
         AS in_management_this_year__c,
       CAST(count(c.id) FILTER (WHERE c.start_date <= DATE '2025-12-31'
                                AND (c.end_date IS NULL OR c.end_date >= DATE '2025-01-01')) AS INTEGER)
         AS in_management_next_year__c
FROM (SELECT DISTINCT id AS objekt_id FROM objekts WHERE id IS NOT NULL) o
LEFT JOIN c ON c.objekt__c = o.objekt_id
GROUP BY o.objekt_id
"""

ROLLUP_CONTRACT_END_SQL = """
SELECT o.objekt_id,
       max(c.end_date) FILTER (WHERE c.contract_type = 'SEV') AS vertragsende_letzter_sev_vertrag__c,
       max(c.end_date) FILTER (WHERE c.contract_type IN ('WEG', 'MV')) AS verwaltervertragsende__c
FROM (SELECT DISTINCT id AS objekt_id FROM objekts WHERE id IS NOT NULL) o
LEFT JOIN customer_contracts c ON c.objekt__c = o.objekt_id
GROUP BY o.objekt_id
"""

ROLLUP_DRIFT_SQL = """
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_modified_date DESC, name) AS rn
                 FROM objekts WHERE id IS NOT NULL) WHERE rn = 1
), r AS (
  SELECT objekt__c,
         count(*) FILTER (WHERE type_of_unit__c = 'Wohnung') AS a,
         count(*) FILTER (WHERE type_of_unit__c = 'Gewerbe') AS g,
         count(*) FILTER (WHERE type_of_unit__c = 'Stellplatz') AS s
  FROM units GROUP BY objekt__c
), j AS (
  SELECT o.id, o.apartment_unit__c, o.gewerbeeinheiten__c, o.stellplatze__c,
         CAST(coalesce(r.a, 0) AS INTEGER) AS ra, CAST(coalesce(r.g, 0) AS INTEGER) AS rg,
         CAST(coalesce(r.s, 0) AS INTEGER) AS rs
  FROM o LEFT JOIN r ON r.objekt__c = o.id
)
SELECT id AS objekt_id, 'apartment_unit__c' AS "column", apartment_unit__c AS stored, ra AS recomputed FROM j
WHERE apartment_unit__c IS DISTINCT FROM ra
UNION ALL
SELECT id, 'gewerbeeinheiten__c', gewerbeeinheiten__c, rg FROM j WHERE gewerbeeinheiten__c IS DISTINCT FROM rg
UNION ALL
SELECT id, 'stellplatze__c', stellplatze__c, rs FROM j WHERE stellplatze__c IS DISTINCT FROM rs
"""

UNIT_CONTRACT_STATS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_contracts)
SELECT u.unit_id,
       CAST(count(c.id) AS INTEGER) AS count_vertrage__c,
       CAST(count(c.id) FILTER (WHERE c.contract_type = 'SEV' AND c.start_date <= DATE '2024-06-30'
                                AND (c.end_date IS NULL OR DATE '2024-06-30' <= c.end_date)) AS INTEGER)
         AS count_active_sev_contracts__c,
       max(c.start_date) AS last_vertrag_start_date__c,
       max(c.end_date) AS last_vertrage_end_date__c
FROM (SELECT DISTINCT id AS unit_id FROM units WHERE id IS NOT NULL) u
LEFT JOIN c ON c.unit__c = u.unit_id
GROUP BY u.unit_id
"""
