"""One nested document per building: its service providers, units with their owners, and contracts.

Each list is gathered on its own and then joined to the building by its id, so no list multiplies
another.  Accounts that many buildings name are looked up without gathering those buildings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import ROLE_COLUMNS
from ..functions.joins import lookup
from .ownership import is_active

ROLES = "array<struct<role:string,account_id:string,account_name:string>>"
UNITS = "array<struct<id:string,name:string,type:string,owners:array<string>>>"
CONTRACTS = "array<struct<id:string,contract_type:string,status:string,start_date:date,end_date:date>>"


def latest_rows(table: DataFrame) -> DataFrame:
    """The rows of each id with its latest modification date; an id repeats only a handful of times."""
    newest = F.max("last_modified_date").over(Window.partitionBy("id"))
    return table.where("id is not null").withColumn("_newest", newest).where(
        F.col("last_modified_date").eqNullSafe(F.col("_newest"))).drop("_newest")


def _list(items: Column, kind: str) -> Column:
    return F.coalesce(F.sort_array(items), F.array()).cast(kind)


def building_dossiers(accounts: DataFrame, objekts: DataFrame, units: DataFrame, rels: DataFrame, contracts: DataFrame,
                      as_of: dt.date) -> DataFrame:
    """One row per building with ``roles``, ``units`` and ``contracts``; lists are sorted by id and ``[]`` if empty.

    Of rows that share an id only the latest count; if several remain, the smallest name and type
    and every distinct reference count.  ``roles`` are the filled service and owner roles, with a
    NULL name for an unknown account.  A unit's ``owners`` are those whose ownership is active on
    ``as_of``; a missing end date means ongoing.
    """
    accounts, objekts, units, rels, contracts = map(latest_rows, (accounts, objekts, units, rels, contracts))
    buildings = objekts.groupBy(F.col("id").alias("objekt_id")).agg(F.min("name").alias("name"))

    filled = objekts.select("id", *ROLE_COLUMNS).unpivot("id", list(ROLE_COLUMNS), "role", "account_id").where("account_id is not null").distinct()
    names = accounts.groupBy(F.col("id").alias("account_id")).agg(F.min("name").alias("account_name"))
    roles = lookup(filled, names, "account_id", "left").groupBy(F.col("id").alias("objekt_id")).agg(
        F.collect_list(F.struct("role", "account_id", "account_name")).alias("roles"))

    owners = rels.where(is_active(F.lit(as_of)) & F.col("owner__c").isNotNull()).groupBy(F.col("unit__c").alias("id")).agg(
        F.sort_array(F.collect_set("owner__c")).alias("owners"))
    described = units.groupBy("id").agg(F.min("name").alias("name"), F.min("type_of_unit__c").alias("type")).join(owners, "id", "left")
    placed = units.select("id", F.col("objekt__c").alias("objekt_id")).where("objekt_id is not null").distinct().join(described, "id")
    of_building = placed.groupBy("objekt_id").agg(F.collect_list(
        F.struct("id", "name", "type", F.coalesce("owners", F.array().cast("array<string>")).alias("owners"))).alias("units"))

    held = contracts.select(F.col("objekt__c").alias("objekt_id"), "id", "contract_type", "status", "start_date", "end_date").distinct()
    signed = held.where("objekt_id is not null").groupBy("objekt_id").agg(
        F.collect_list(F.struct("id", "contract_type", "status", "start_date", "end_date")).alias("contracts"))

    found = buildings.join(roles, "objekt_id", "left").join(of_building, "objekt_id", "left").join(signed, "objekt_id", "left")
    return found.select("objekt_id", "name", _list(F.col("roles"), ROLES).alias("roles"), _list(F.col("units"), UNITS).alias("units"),
                        _list(F.col("contracts"), CONTRACTS).alias("contracts"))


def as_documents(dossiers: DataFrame) -> DataFrame:
    """Each dossier as one line of JSON; NULLs are written as null."""
    return dossiers.select(F.to_json(F.struct(*dossiers.columns), {"ignoreNullFields": "false"}).alias("value"))
