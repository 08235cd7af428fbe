"""Merge accounts that are the same party, and point references at the account that stays.

Accounts are entered more than once.  Two of them are the same party if they have the same name
and share an e-mail address, a website or a bank account; so are accounts tied through others.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import ROLE_COLUMNS
from ..functions.components import connected_components
from ..functions.joins import lookup
from ..session import materialize

CONTACTS = {
    "email": ("person_email", "email__c", "email_2__pc", "email_2__c"),
    "website": ("website",),
    "bank account": ("bankverbindung_iban__c",),
}


@F.pandas_udf(T.StringType())
def comparable_text(texts: pd.Series) -> pd.Series:
    """Text in one Unicode form, without surrounding blanks or upper case; null stays null."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t.strip().lower()), na_action="ignore")


def _shared_contacts(accounts: DataFrame) -> DataFrame:
    """``id`` with each ``contact``: a digest of name, kind of contact and its value."""
    contacts = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, columns in CONTACTS.items() for c in columns))
    rows = accounts.where("id is not null and name is not null").select("id", "name", F.explode(contacts).alias("contact"))
    rows = rows.where(F.trim("contact.value") != "").select("id", comparable_text("name").alias("name"), "contact.kind",
                                                            comparable_text("contact.value").alias("value")).where("value <> ''")
    return rows.select("id", F.sha2(F.to_json(F.struct("name", "kind", "value")), 256).alias("contact")).distinct()


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """``account_id`` and ``master_id`` of every account that another one of the same party replaces.

    The master is the party's id with the earliest ``created_date``, ties to the smallest id.  Each
    account is tied to the smallest id that shares a contact with it, so a contact that very many
    accounts share costs one link for each of them.
    """
    shared = materialize(_shared_contacts(accounts), "account_contacts")
    first = shared.groupBy("contact").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = lookup(shared, first, "contact").where("id <> first").select("id", "first")
    roots = connected_components(links)
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    created = accounts.groupBy("id").agg(F.min("created_date").alias("created_date"))
    party = materialize(members.join(created, members["node"] == created["id"]).select("root", "id", "created_date"), "parties")
    # a null date comes last
    age = F.struct(F.col("created_date").isNull(), "created_date", "id")
    masters = party.groupBy("root").agg(F.min_by("id", age).alias("master_id"))
    return lookup(party, masters, "root").where("id <> master_id").select(F.col("id").alias("account_id"), "master_id")


def _redirected(rows: DataFrame, column: str, duplicates: DataFrame, own_row: Column | None = None) -> DataFrame:
    """``rows`` whose ``column`` names the master instead of a removed account; null where that is ``own_row``."""
    masters = duplicates.select(F.col("account_id").alias(column), F.col("master_id").alias("_master"))
    found = lookup(rows, masters, column, "left")
    master = F.col("_master") if own_row is None else F.when(F.col("_master") != own_row, F.col("_master"))
    value = F.when(F.col("_master").isNull(), F.col(column)).otherwise(master)
    return found.withColumn(column, value).select(*rows.columns)


def _redirected_roles(objekts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Buildings whose roles name masters: only the few references to removed accounts are joined back."""
    refs = objekts.select("id", F.explode(F.array_distinct(F.array(*ROLE_COLUMNS))).alias("account_id")).where("account_id is not null").distinct()
    moved = lookup(refs, duplicates, "account_id").groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("account_id", "master_id"))).alias("_masters"))
    found = objekts.join(moved, "id", "left")
    return found.select(*(F.coalesce(F.col("_masters")[F.col(c)], F.col(c)).alias(c) if c in ROLE_COLUMNS else F.col(c) for c in objekts.columns))


def merge_duplicates(accounts: DataFrame, objekts: DataFrame, rels: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The removed accounts with the number of references ``moved``, and the three tables after the merge.

    All rows of a removed id go.  References in the rows that remain take the master's id; a
    ``parent_id`` that would then name its own row becomes null.  References count once for each
    row and column, repeated rows included.
    """
    duplicates = materialize(duplicate_accounts(accounts), "duplicate_accounts")
    remaining = accounts.join(duplicates.select(F.col("account_id").alias("id")), "id", "left_anti").select(*accounts.columns)
    refs = (remaining.select(F.col("parent_id").alias("account_id"))
            .unionByName(objekts.select(F.explode(F.array(*ROLE_COLUMNS)).alias("account_id")))
            .unionByName(rels.select(F.col("owner__c").alias("account_id"))))
    counts = refs.where("account_id is not null").groupBy("account_id").agg(F.count(F.lit(1)).alias("moved"))
    removed = duplicates.join(counts, "account_id", "left").select("account_id", "master_id", F.coalesce("moved", F.lit(0).cast("long")).alias("moved"))
    return removed, {
        "accounts": _redirected(remaining, "parent_id", duplicates, F.col("id")),
        "objekts": _redirected_roles(objekts, duplicates),
        "owner_relationships": _redirected(rels, "owner__c", duplicates),
    }
