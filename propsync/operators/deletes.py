"""Deletes with the target's referential actions.

Units and ownerships go with their building (cascade); ownerships go with their unit.
Accounts are protected: a delete is refused while a surviving row still names the account
(restrict), and an account that stays protects its parent.  Requested ids match exactly: blanks, case and 15-character ids do not match.
Every step is a semi or anti join against a set of keys; the key sets are reduced to
distinct values first, so an account referenced by a tenth of all rows is one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import ACCOUNTS, OBJEKTS, OWNER_RELATIONSHIPS, ROLE_COLUMNS, UNITS
from ..functions.joins import resolved_references
from ..session import materialize

REMOVED_SCHEMA = "table string, id string, cause string, rows bigint"


def requested_ids(requests: DataFrame, object_type: str) -> DataFrame:
    """Distinct requested ids for one source object."""
    return requests.where(F.col("object_type") == object_type).select(F.col("record_id").alias("id")).where(
        F.col("id").isNotNull()).distinct()


def _flagged(rows: DataFrame, requested: DataFrame, cascades: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows of a table with ``_req`` (id requested) and ``_cas`` (a parent is removed) flags."""
    out = rows.join(requested.select("id", F.lit(True).alias("_req")), "id", "left")
    cas = F.lit(False)
    for i, (column, parent_ids) in enumerate(cascades):
        hit = resolved_references(out.select(F.col(column).alias("_v")).distinct(), "_v", parent_ids)
        out = out.join(hit.select("_v", F.lit(True).alias(f"_c{i}")), out[column] == hit["_v"], "left").drop("_v")
        cas = cas | F.col(f"_c{i}").isNotNull()
    return out.select(*rows.columns, F.col("_req").isNotNull().alias("_req"), cas.alias("_cas"))


def cascade(requests: DataFrame, objekts: DataFrame, units: DataFrame, rels: DataFrame
            ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Removed ``(table, id, cause, rows)`` and the three reduced tables.

    Removed: requested buildings; units requested or of a removed building; ownerships
    requested, of a removed unit or of a removed building.
    """
    req_o = requested_ids(requests, OBJEKTS.object_type)
    req_u = requested_ids(requests, UNITS.object_type)
    req_r = requested_ids(requests, OWNER_RELATIONSHIPS.object_type)

    o = _flagged(objekts, req_o, [])
    # the removed key sets feed several joins; each is written once and read back
    gone_o = materialize(o.where("_req").select("id").distinct(), "removed_objekts")
    u = _flagged(units, req_u, [("objekt__c", gone_o)])
    gone_u = materialize(u.where("_req OR _cas").select("id").distinct(), "removed_units")
    r = _flagged(rels, req_r, [("unit__c", gone_u), ("parent_objekt__c", gone_o)])

    removed = None
    kept = {}
    for name, df, cols in (("objekts", o, objekts.columns), ("units", u, units.columns),
                           ("owner_relationships", r, rels.columns)):
        gone = df.where("_req OR _cas")
        part = gone.groupBy("id").agg(F.max("_req").alias("_r"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "id", F.when(F.col("_r"), "requested").otherwise("cascade").alias("cause"), "rows")
        removed = part if removed is None else removed.unionByName(part)
        kept[name] = df.where("NOT (_req OR _cas)").select(*cols)
    return removed, kept


def account_references(accounts: DataFrame, objekts: DataFrame, rels: DataFrame) -> DataFrame:
    """Every non-NULL non-cascading reference to an account: ``(table, id, column, account_id)``."""
    a = accounts.select(F.lit("accounts").alias("table"), "id", F.lit("parent_id").alias("column"),
                        F.col("parent_id").alias("account_id"))
    o = objekts.select("id", *ROLE_COLUMNS).unpivot("id", list(ROLE_COLUMNS), "column", "account_id").select(
        F.lit("objekts").alias("table"), "id", "column", "account_id")
    r = rels.select(F.lit("owner_relationships").alias("table"), "id", F.lit("owner__c").alias("column"),
                    F.col("owner__c").alias("account_id"))
    return a.unionByName(o).unionByName(r).where(F.col("account_id").isNotNull())


def restrict(requests: DataFrame, accounts: DataFrame, objekts: DataFrame, rels: DataFrame) -> DataFrame:
    """Surviving rows that block deleting requested accounts (requested accounts themselves excepted)."""
    req_a = requested_ids(requests, ACCOUNTS.object_type)
    refs = account_references(accounts, objekts, rels)
    hits = resolved_references(refs, "account_id", req_a)
    requesters = req_a.select(F.col("id").alias("_rid"), F.lit(True).alias("_self"))
    blockers = hits.join(requesters, (hits["table"] == F.lit("accounts")) & (hits["id"] == requesters["_rid"]), "left")
    return blockers.where(F.col("_self").isNull()).select("table", "id", "column", "account_id").distinct()


def blocked_upwards(blocked: DataFrame, accounts: DataFrame, requested: DataFrame) -> DataFrame:
    """``blocked`` ids and every requested account that they hold on to through their chain of parents.

    An account that stays still names its parent, which then has to stay as well.  Each round
    doubles the steps that a link spans, so a chain of a thousand accounts takes ten.
    """
    named = accounts.select("id", F.col("parent_id").alias("parent")).where("id <> parent").distinct()
    links = named.join(requested, "id", "left_semi").join(requested.withColumnRenamed("id", "parent"), "parent", "left_semi")
    links = materialize(links.select("id", "parent"), "account_links")
    count = blocked.count()
    while True:
        reached = blocked.join(links, "id").select(F.col("parent").alias("id"))
        blocked = materialize(blocked.union(reached).distinct(), "blocked_accounts")
        before, count = count, blocked.count()
        if count == before:
            return blocked
        further = links.select(F.col("id").alias("parent"), F.col("parent").alias("next"))
        links = materialize(links.join(further, "parent").select("id", F.col("next").alias("parent")).distinct(), "account_links")


def apply_requests(requests: DataFrame, accounts: DataFrame, objekts: DataFrame, units: DataFrame, rels: DataFrame
                   ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Carry out delete requests: cascades first, then all accounts that no remaining row names.

    Returns one outcome row per distinct request and the four reduced tables.
    """
    reqs = requests.dropDuplicates(["request_id"])
    removed, kept = cascade(reqs, objekts, units, rels)
    blockers = restrict(reqs, accounts, kept["objekts"], kept["owner_relationships"])
    blocked = materialize(blockers.select(F.col("account_id").alias("id")).distinct(), "blocked_accounts")
    req_a = materialize(requested_ids(reqs, ACCOUNTS.object_type), "requested_accounts")
    blocked = blocked_upwards(blocked, accounts, req_a)
    deletable = req_a.join(blocked, "id", "left_anti")
    acc_flags = accounts.join(deletable.select("id", F.lit(True).alias("_del")), "id", "left")
    kept["accounts"] = acc_flags.where(F.col("_del").isNull()).select(*accounts.columns)

    stored = None
    for name, df in (("accounts", accounts), ("objekts", objekts), ("units", units), ("owner_relationships", rels)):
        part = df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table"), "id", "n")
        stored = part if stored is None else stored.unionByName(part)
    table_of = (
        F.when(F.col("object_type") == ACCOUNTS.object_type, "accounts")
        .when(F.col("object_type") == OBJEKTS.object_type, "objekts")
        .when(F.col("object_type") == UNITS.object_type, "units")
        .when(F.col("object_type") == OWNER_RELATIONSHIPS.object_type, "owner_relationships")
    )
    r = reqs.select("request_id", "object_type", "record_id", table_of.alias("table"))
    r = r.join(stored, (r["table"] == stored["table"]) & (r["record_id"] == stored["id"]), "left").drop(stored["table"])
    r = r.join(blocked.select(F.col("id").alias("_b"), F.lit(True).alias("_blocked")),
               (r["table"] == F.lit("accounts")) & (r["record_id"] == F.col("_b")), "left")
    outcome = (
        F.when(F.col("n").isNull(), "not_found")
        .when(F.col("_blocked").isNotNull(), "blocked")
        .otherwise("deleted")
    )
    result = r.select("request_id", "object_type", "record_id", outcome.alias("outcome"),
                      F.when(outcome == "deleted", F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("removed"))
    return result, kept


# ---------------------------------------------------------------- SQL statements of the same deletes

DELETE_CASCADE_SQL = """
WITH ro AS (SELECT DISTINCT record_id AS id FROM delete_requests WHERE object_type = 'Objekt__c'),
ru AS (SELECT DISTINCT record_id AS id FROM delete_requests WHERE object_type = 'Hausunit__c'),
rr AS (SELECT DISTINCT record_id AS id FROM delete_requests WHERE object_type = 'Beziehung_zur_Einheit__c'),
go AS (SELECT DISTINCT id FROM objekts WHERE id IN (SELECT id FROM ro)),
gu AS (SELECT id, id IN (SELECT id FROM ru) AS req FROM units
       WHERE id IN (SELECT id FROM ru) OR objekt__c IN (SELECT id FROM go)),
gr AS (SELECT id, id IN (SELECT id FROM rr) AS req FROM owner_relationships
       WHERE id IN (SELECT id FROM rr) OR unit__c IN (SELECT id FROM gu) OR parent_objekt__c IN (SELECT id FROM go))
SELECT 'objekts' AS "table", id, 'requested' AS cause, count(*) AS rows FROM objekts WHERE id IN (SELECT id FROM go) GROUP BY id
UNION ALL
SELECT 'units', id, CASE WHEN bool_or(req) THEN 'requested' ELSE 'cascade' END, count(*) FROM gu GROUP BY id
UNION ALL
SELECT 'owner_relationships', id, CASE WHEN bool_or(req) THEN 'requested' ELSE 'cascade' END, count(*) FROM gr GROUP BY id
"""

DELETE_RESTRICT_SQL = """
WITH ro AS (SELECT DISTINCT record_id AS id FROM delete_requests WHERE object_type = 'Objekt__c'),
ru AS (SELECT DISTINCT record_id AS id FROM delete_requests WHERE object_type = 'Hausunit__c'),
rr AS (SELECT DISTINCT record_id AS id FROM delete_requests WHERE object_type = 'Beziehung_zur_Einheit__c'),
ra AS (SELECT DISTINCT record_id AS id FROM delete_requests WHERE object_type = 'Account'),
go AS (SELECT DISTINCT id FROM objekts WHERE id IN (SELECT id FROM ro)),
gu AS (SELECT id FROM units WHERE id IN (SELECT id FROM ru) OR objekt__c IN (SELECT id FROM go)),
ko AS (SELECT * FROM objekts WHERE id IS NULL OR id NOT IN (SELECT id FROM go)),
kr AS (SELECT * FROM owner_relationships
       WHERE NOT coalesce(id IN (SELECT id FROM rr) OR unit__c IN (SELECT id FROM gu)
                          OR parent_objekt__c IN (SELECT id FROM go), false)),
refs AS (
  SELECT 'accounts' AS "table", id, 'parent_id' AS "column", parent_id AS account_id FROM accounts
  WHERE id IS NULL OR id NOT IN (SELECT id FROM ra)
  UNION ALL
  SELECT 'objekts', id, role, value FROM (
    UNPIVOT (SELECT id, eigentumer__c, eigentumer2__c, hausmeister__c, hausreinigung__c, elektro__c,
                    heizung_sanitar__c, messdienstleister__c, schlusseldienst__c, versicherungsmakler__c,
                    wasserschadenbehebung__c, winterdienst__c, management_companyold__c FROM ko)
    ON COLUMNS(* EXCLUDE (id)) INTO NAME role VALUE value)
  UNION ALL
  SELECT 'owner_relationships', id, 'owner__c', owner__c FROM kr
)
SELECT DISTINCT "table", id, "column", account_id FROM refs WHERE account_id IN (SELECT id FROM ra)
"""
