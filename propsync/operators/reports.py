"""Reports over the stored tables: counts, freshness, relationships and missing values.

These answer the manual checks a data team runs after a sync.  Top-n reports sort with
``orderBy(...).limit(n)``, which plans as a distributed top-k (``TakeOrderedAndProject``);
only the n winners are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import ROLE_COLUMNS, SPECS
from ..functions.joins import lookup, unresolved_references
from ..functions.ranking import ranked


def table_counts(accounts: DataFrame, objekts: DataFrame, units: DataFrame) -> DataFrame:
    """One row with the row count of each table, repeats included (one aggregation, no join)."""
    tagged = (
        accounts.select(F.lit(1).alias("t"))
        .unionByName(objekts.select(F.lit(2).alias("t")))
        .unionByName(units.select(F.lit(3).alias("t")))
    )
    return tagged.agg(
        F.count_if(F.col("t") == 1).alias("total_accounts"),
        F.count_if(F.col("t") == 2).alias("total_objekts"),
        F.count_if(F.col("t") == 3).alias("total_units"),
    )


def latest_changes(df: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """The ``n`` most recently modified rows: date descending (NULLs first), then id, then name."""
    order = [F.col("last_modified_date").desc_nulls_first(), F.col("id").asc(), F.col("name").asc()]
    return ranked(df.select(*columns), order, n)


def present_values(df: DataFrame, column: str, columns: list[str], n: int | None = 5) -> DataFrame:
    """Rows where ``column`` is set, ordered by id then name, ranked; all of them when ``n`` is None."""
    return ranked(df.where(F.col(column).isNotNull()).select(*columns), [F.col("id").asc(), F.col("name").asc()], n)


def missing_values(df: DataFrame, column: str, columns: list[str]) -> DataFrame:
    """Rows where ``column`` is NULL (an empty string is a value)."""
    return df.where(F.col(column).isNull()).select(*columns)


def units_with_building(units: DataFrame, objekts: DataFrame) -> DataFrame:
    """Each unit with its building; units whose building is not stored are left out."""
    u = units.select(F.col("id").alias("unit_id"), F.col("name").alias("unit_name"), "type_of_unit__c",
                     F.col("objekt__c").alias("objekt_id"))
    o = objekts.select(F.col("id").alias("objekt_id"), F.col("name").alias("building_name"), "address_city")
    return u.join(o, "objekt_id").select("unit_id", "unit_name", "type_of_unit__c", "objekt_id",
                                         "building_name", "address_city")


def building_owners(objekts: DataFrame, accounts: DataFrame, on: str = "owner_id") -> DataFrame:
    """Each building with the account its ``on`` column names (inner join, repeats multiply)."""
    o = objekts.select(F.col("id").alias("objekt_id"), F.col("name").alias("building_name"),
                       F.col(on).alias("account_id"))
    a = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("owner_name"),
                        F.col("person_email").alias("owner_email"))
    return lookup(o, a, "account_id").select("objekt_id", "building_name", "account_id", "owner_name", "owner_email")


def resolve_roles(objekts: DataFrame, accounts: DataFrame, roles: tuple[str, ...] = ROLE_COLUMNS) -> DataFrame:
    """Each filled role of each building row, resolved to the account rows it names.

    The twelve lookups become one ``unpivot`` and one join instead of twelve joins.
    """
    refs = (
        objekts.select(F.col("id").alias("objekt_id"), *roles)
        .unpivot("objekt_id", list(roles), "role", "account_id")
        .where(F.col("account_id").isNotNull())
    )
    a = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"))
    return lookup(refs, a, "account_id").select("objekt_id", "role", "account_id", "account_name")


def unit_ownership(rels: DataFrame, accounts: DataFrame, units: DataFrame, objekts: DataFrame) -> DataFrame:
    """Each ownership period with its owner, unit and building; missing lookups give NULLs."""
    r = rels.select(F.col("id").alias("relationship_id"), F.col("owner__c").alias("owner_id"),
                    F.col("unit__c").alias("unit_id"), F.col("parent_objekt__c").alias("objekt_id"),
                    "start_date__c", "end_date__c")
    a = accounts.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    u = units.select(F.col("id").alias("unit_id"), F.col("name").alias("unit_name"),
                     F.col("description__c").alias("unit_description"))
    o = objekts.select(F.col("id").alias("objekt_id"), F.col("name").alias("building_name"))
    return (
        lookup(r, a, "owner_id", "left").join(u, "unit_id", "left").join(o, "objekt_id", "left")
        .select("relationship_id", "owner_id", "owner_name", "unit_id", "unit_name", "unit_description",
                "objekt_id", "building_name", "start_date__c", "end_date__c")
    )


def buildings_without_units(objekts: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct building ids that no unit refers to."""
    ids = objekts.select(F.col("id").alias("objekt_id")).where(F.col("objekt_id").isNotNull()).distinct()
    used = units.select(F.col("objekt__c").alias("objekt_id")).distinct()
    return ids.join(used, "objekt_id", "left_anti")


def latest_per_id(df: DataFrame) -> DataFrame:
    """One row per id: the latest ``last_modified_date``, ties to the smallest name.

    Ids repeat only a handful of times, so the per-id window never holds a large group.
    """
    w = Window.partitionBy("id").orderBy(F.col("last_modified_date").desc_nulls_last(), F.col("name").asc_nulls_last())
    return df.where(F.col("id").isNotNull()).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def objekts_missing_roles(objekts: DataFrame, accounts: DataFrame, roles: tuple[str, ...] = ROLE_COLUMNS) -> DataFrame:
    """Per building: how many roles are empty and which filled roles name no stored account."""
    o = latest_per_id(objekts).select(F.col("id").alias("objekt_id"), *roles)
    empty = sum((F.col(r).isNull().cast("int") for r in roles), F.lit(0))
    base = o.select("objekt_id", empty.cast("int").alias("empty_roles"))
    refs = o.unpivot("objekt_id", list(roles), "role", "value").where(F.col("value").isNotNull())
    bad = (
        unresolved_references(refs, "value", accounts.select("id"))
        .groupBy("objekt_id").agg(F.array_sort(F.collect_list("role")).alias("unresolved_roles"))
    )
    return base.join(bad, "objekt_id", "left").select(
        "objekt_id", "empty_roles",
        F.coalesce(F.col("unresolved_roles"), F.array().cast("array<string>")).alias("unresolved_roles"),
    )


def column_null_rates(tables: dict[str, DataFrame]) -> DataFrame:
    """Share of NULLs per column of every stored table: one aggregation per table."""
    out = None
    for spec in SPECS:
        df = tables[spec.name]
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(spec.column_names)])
        pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(spec.column_names))
        long = agg.selectExpr("rows", f"stack({len(spec.column_names)}, {pairs}) as (column, nulls)")
        part = long.select(
            F.lit(spec.name).alias("table"), "column", "rows", "nulls",
            F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).cast("double").alias("null_rate"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- SQL statements of the same reports
# Each states in plain SQL what the function above returns, over tables named as stored.

TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM accounts) AS total_accounts,
       (SELECT count(*) FROM objekts) AS total_objekts,
       (SELECT count(*) FROM units) AS total_units
"""

LATEST_ACCOUNT_CHANGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_modified_date DESC NULLS FIRST, id, name) AS INTEGER) AS rank,
       id, name, person_email, account_type__c, last_modified_date
FROM accounts
ORDER BY last_modified_date DESC NULLS FIRST, id, name
LIMIT 5
"""

LATEST_OBJEKT_CHANGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_modified_date DESC NULLS FIRST, id, name) AS INTEGER) AS rank,
       id, name, address_city, property_manager__c, last_modified_date
FROM objekts
ORDER BY last_modified_date DESC NULLS FIRST, id, name
LIMIT 5
"""

BUILDINGS_WITHOUT_CITY_SQL = """
SELECT id, name, address_street, address_city FROM objekts WHERE address_city IS NULL
"""

ACCOUNTS_WITH_PERSONAL_EMAIL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, name) AS INTEGER) AS rank, id, name, person_email, phone
FROM accounts WHERE person_email IS NOT NULL
ORDER BY id, name
LIMIT 5
"""

UNITS_WITH_BUILDING_SQL = """
SELECT u.id AS unit_id, u.name AS unit_name, u.type_of_unit__c, o.id AS objekt_id,
       o.name AS building_name, o.address_city
FROM units u JOIN objekts o ON u.objekt__c = o.id
"""

BUILDING_OWNERS_SQL = """
SELECT o.id AS objekt_id, o.name AS building_name, a.id AS account_id, a.name AS owner_name,
       a.person_email AS owner_email
FROM objekts o JOIN accounts a ON o.owner_id = a.id
"""

BUILDING_OWNERS_BY_EIGENTUMER_SQL = """
SELECT o.id AS objekt_id, o.name AS building_name, a.id AS account_id, a.name AS owner_name,
       a.person_email AS owner_email
FROM objekts o JOIN accounts a ON o.eigentumer__c = a.id
"""

RESOLVE_ROLES_SQL = """
WITH refs AS (
  UNPIVOT (SELECT id, eigentumer__c, eigentumer2__c, hausmeister__c, hausreinigung__c, elektro__c,
                  heizung_sanitar__c, messdienstleister__c, schlusseldienst__c, versicherungsmakler__c,
                  wasserschadenbehebung__c, winterdienst__c, management_companyold__c FROM objekts)
  ON COLUMNS(* EXCLUDE (id)) INTO NAME role VALUE account_id
)
SELECT r.id AS objekt_id, r.role, a.id AS account_id, a.name AS account_name
FROM refs r JOIN accounts a ON r.account_id = a.id
"""

UNIT_OWNERSHIP_SQL = """
SELECT r.id AS relationship_id, r.owner__c AS owner_id, a.name AS owner_name, r.unit__c AS unit_id,
       u.name AS unit_name, u.description__c AS unit_description, r.parent_objekt__c AS objekt_id,
       o.name AS building_name, r.start_date__c, r.end_date__c
FROM owner_relationships r
LEFT JOIN accounts a ON r.owner__c = a.id
LEFT JOIN units u ON r.unit__c = u.id
LEFT JOIN objekts o ON r.parent_objekt__c = o.id
"""

BUILDINGS_WITHOUT_UNITS_SQL = """
SELECT DISTINCT o.id AS objekt_id FROM objekts o
WHERE o.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM units u WHERE u.objekt__c = o.id)
"""

OBJEKTS_MISSING_ROLES_SQL = """
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_modified_date DESC, name) AS rn
                 FROM objekts WHERE id IS NOT NULL) WHERE rn = 1
), refs AS (
  UNPIVOT (SELECT id, eigentumer__c, eigentumer2__c, hausmeister__c, hausreinigung__c, elektro__c,
                  heizung_sanitar__c, messdienstleister__c, schlusseldienst__c, versicherungsmakler__c,
                  wasserschadenbehebung__c, winterdienst__c, management_companyold__c FROM o)
  ON COLUMNS(* EXCLUDE (id)) INTO NAME role VALUE value
), bad AS (
  SELECT id, list_sort(list(role)) AS unresolved_roles FROM refs
  WHERE value NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) GROUP BY id
)
SELECT o.id AS objekt_id,
       CAST((eigentumer__c IS NULL)::INT + (eigentumer2__c IS NULL)::INT + (hausmeister__c IS NULL)::INT
        + (hausreinigung__c IS NULL)::INT + (elektro__c IS NULL)::INT + (heizung_sanitar__c IS NULL)::INT
        + (messdienstleister__c IS NULL)::INT + (schlusseldienst__c IS NULL)::INT
        + (versicherungsmakler__c IS NULL)::INT + (wasserschadenbehebung__c IS NULL)::INT
        + (winterdienst__c IS NULL)::INT + (management_companyold__c IS NULL)::INT AS INTEGER) AS empty_roles,
       coalesce(b.unresolved_roles, []::VARCHAR[]) AS unresolved_roles
FROM o LEFT JOIN bad b ON o.id = b.id
"""
