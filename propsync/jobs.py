"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the landed ``api_pages`` table, the four stored tables
(``accounts``, ``objekts``, ``units``, ``owner_relationships``), ``customer_contracts``
and ``delete_requests`` as Parquet.  Jobs that change a table write the new version under
the session's checkpoint folder and never touch their inputs.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .catalog import ACCOUNTS, BY_NAME, OBJEKTS, OWNER_RELATIONSHIPS, SPECS, UNITS
from .operators import (
    checks,
    conform,
    costs,
    deletes,
    dossiers,
    erasure,
    formulas,
    hierarchy,
    history,
    merge,
    ownership,
    parties,
    profile,
    rebuild,
    reports,
    rollups,
)
from .operators import record_history as versions
from .operators.batches import incremental_records, latest_now, typed_records
from .plans import sync
from .streaming import engine, monitors
from .streaming import sync_stream as sync_stream_mod
from .session import materialize, output_path, use_utc
from .sources import pages as pg
from .sources.tables import (
    empty_table,
    load_table,
    load_tables,
    read_table,
    table_path,
    write_table,
    write_version,
)
from .sources.versions import current_tables, record_tables

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return pg.load_pages(spark, table_path(data_dir, "api_pages"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, data_dir, name)


def _sync_records(spark: SparkSession, data_dir: str, with_extract: bool = False) -> DataFrame:
    return pg.sync_records(_pages(spark, data_dir), with_extract)


# ---------------------------------------------------------------- pages and records


def read_pages(spark: SparkSession, data_dir: str, mode: str = "sync") -> DataFrame:
    """Every landed source record in arrival order, following each extract's page chain."""
    return pg.read_pages(_pages(spark, data_dir), mode)


def page_chain_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract labelled complete, truncated or failed, with kept page and record counts."""
    return pg.page_chain_status(_pages(spark, data_dir))


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync records restricted to their object's synced field list."""
    recs = _sync_records(spark, data_dir)
    out = None
    for spec in SPECS:
        part = conform.select_fields(conform.object_records(recs, spec), spec)
        out = part if out is None else out.unionByName(part)
    return out.select("extract_id", "page_no", "pos", "object_type", "fields")


def drop_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync records without the ones the source marks deleted."""
    recs = pg.read_pages(_pages(spark, data_dir), "sync")
    return conform.drop_deleted(recs).select("extract_id", "page_no", "pos", "object_type", "record")


def modified_since(spark: SparkSession, data_dir: str, now: dt.datetime | None = None, hours: int = 24) -> DataFrame:
    """Live sync records changed after ``now - hours`` (default now: the latest incremental request)."""
    pages = _pages(spark, data_dir)
    now = now or latest_now(pages)
    recs = conform.drop_deleted(pg.read_pages(pages, "sync"))
    return conform.modified_since(recs, now, hours).select(
        "extract_id", "page_no", "pos", "object_type", "last_modified", "record"
    )


def strip_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without their metadata keys."""
    recs = pg.read_pages(_pages(spark, data_dir), "sync")
    return conform.strip_metadata(recs).select("extract_id", "page_no", "pos", "object_type", "record")


MAP_COLUMNS_SHOWN = [
    "id", "name", "first_name", "last_name", "owner_id", "parent_id", "billing_latitude",
    "number_of_employees", "person_birthdate", "is_customer_portal", "fax", "bankverbindung_iban__c",
    "freistellungs_bescheinigung__c", "flowtoolkit__latest_form_submission__c", "created_date",
    "last_modified_by_id", "last_modified_date",
]


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account records renamed to the 78 accounts columns, as text."""
    recs = conform.drop_deleted(conform.strip_metadata(_sync_records(spark, data_dir)))
    mapped = conform.map_columns(conform.object_records(recs, ACCOUNTS), ACCOUNTS)
    return mapped.select("extract_id", "page_no", "pos", *MAP_COLUMNS_SHOWN)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit records converted to the units column types."""
    recs = conform.drop_deleted(_sync_records(spark, data_dir))
    mapped = conform.map_columns(conform.object_records(recs, UNITS), UNITS)
    return conform.coerce_types(mapped, UNITS)


APPLY_DEFAULTS_SHOWN = [
    "id", "name", "address_latitude", "apartment_unit__c", "total_vertrage__c",
    "vertragsende_letzter_sev_vertrag__c", "eigentumer__c", "eigentumer2__c", "advisory_board_emails__c",
    "checked_and_confirmed__c", "not_included_in_reports__c", "created_date", "last_modified_date",
]


def apply_defaults(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Typed building records with all 69 columns, unmapped ones at their defaults."""
    pages = _pages(spark, data_dir)
    now = now or latest_now(pages)
    recs = conform.drop_deleted(pg.sync_records(pages))
    typed = conform.coerce_types(conform.map_columns(conform.object_records(recs, OBJEKTS), OBJEKTS), OBJEKTS)
    full = conform.apply_defaults(typed, OBJEKTS, now)
    return full.select("extract_id", "page_no", "pos", *APPLY_DEFAULTS_SHOWN)


# ---------------------------------------------------------------- incoming checks

_VIOLATION_OUT = ["table", "id", "rule", "column", "value", "extract_id", "page_no", "pos"]


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync records lacking a mapped source field key."""
    recs = conform.drop_deleted(_sync_records(spark, data_dir))
    return checks.incoming_violations(recs, ("missing_field",)).select(*_VIOLATION_OUT)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in required non-key columns of incoming records."""
    recs = conform.drop_deleted(_sync_records(spark, data_dir))
    return checks.incoming_violations(recs, ("not_null",)).select(*_VIOLATION_OUT)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming values that are too long, overflow or do not parse as their column type."""
    recs = conform.drop_deleted(_sync_records(spark, data_dir))
    return checks.incoming_violations(recs, ("domain",)).select(*_VIOLATION_OUT)


# ---------------------------------------------------------------- stored checks


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated keys in the stored tables."""
    use_utc(spark)
    return checks.check_primary_key(load_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored references that point to no parent row."""
    use_utc(spark)
    return checks.check_foreign_keys(load_tables(spark, data_dir))


# ---------------------------------------------------------------- account batch and merges


def account_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed live Account records of incremental extracts, with arrival position."""
    recs = incremental_records(_sync_records(spark, data_dir))
    return typed_records(recs, ACCOUNTS)


FOLD_SHOWN = [
    "arrivals", "id", "name", "first_name", "last_name", "owner_id", "parent_id", "fax", "billing_latitude",
    "number_of_employees", "created_by_id", "created_date", "last_modified_by_id", "last_modified_date",
]


def fold_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account batch reduced to one row per id."""
    return merge.fold_duplicates(account_batch(spark, data_dir), ACCOUNTS).select(*FOLD_SHOWN)


UPSERT_SHOWN = [
    "id", "name", "first_name", "last_name", "owner_id", "parent_id", "fax", "rating", "person_do_not_call",
    "created_by_id", "created_date", "last_modified_by_id", "last_modified_date",
]


def _merge_accounts(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    target = _table(spark, data_dir, "accounts")
    folded = materialize(merge.fold_duplicates(account_batch(spark, data_dir), ACCOUNTS, policy), "folded_accounts")
    return write_version(spark, merge.upsert(target, folded, ACCOUNTS, policy), ACCOUNTS, f"upsert_{policy}")


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account changes merged by key; existing rows change only name and modification columns."""
    return _merge_accounts(spark, data_dir, "updates").select(*UPSERT_SHOWN)


def upsert_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``upsert``, but an older version never replaces a newer one."""
    return _merge_accounts(spark, data_dir, "newer_only").select(*UPSERT_SHOWN)


def upsert_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account changes merged by key, overwriting every mapped column from the last arrival."""
    shown = UPSERT_SHOWN[:7] + ["bankverbindung_iban__c", "billing_latitude"] + UPSERT_SHOWN[7:]
    return _merge_accounts(spark, data_dir, "all_columns").select(*shown)


# ---------------------------------------------------------------- stored-table reports

AS_OF = dt.date(2024, 6, 30)
YEAR = 2024


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by accounts, objekts and units."""
    t = {n: _table(spark, data_dir, n) for n in ("accounts", "objekts", "units")}
    return reports.table_counts(t["accounts"], t["objekts"], t["units"])


def latest_account_changes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five most recently modified accounts."""
    cols = ["id", "name", "person_email", "account_type__c", "last_modified_date"]
    return reports.latest_changes(_table(spark, data_dir, "accounts"), cols, n)


def latest_objekt_changes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five most recently modified buildings with city and property manager."""
    cols = ["id", "name", "address_city", "property_manager__c", "last_modified_date"]
    return reports.latest_changes(_table(spark, data_dir, "objekts"), cols, n)


def buildings_without_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings whose address has no city."""
    return reports.missing_values(_table(spark, data_dir, "objekts"), "address_city",
                                  ["id", "name", "address_street", "address_city"])


def accounts_with_personal_email(spark: SparkSession, data_dir: str, n: int | None = 5) -> DataFrame:
    """A few accounts with a personal email, by id."""
    return reports.present_values(_table(spark, data_dir, "accounts"), "person_email",
                                  ["id", "name", "person_email", "phone"], n)


def units_with_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit paired with its building."""
    return reports.units_with_building(_table(spark, data_dir, "units"), _table(spark, data_dir, "objekts"))


def building_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building paired with the account its owner_id names."""
    return reports.building_owners(_table(spark, data_dir, "objekts"), _table(spark, data_dir, "accounts"), "owner_id")


def building_owners_by_eigentumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building paired with its owner account through eigentumer__c."""
    return reports.building_owners(_table(spark, data_dir, "objekts"), _table(spark, data_dir, "accounts"),
                                   "eigentumer__c")


def resolve_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve role lookups of each building resolved to accounts."""
    return reports.resolve_roles(_table(spark, data_dir, "objekts"), _table(spark, data_dir, "accounts"))


def unit_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ownership period with owner, unit and building."""
    t = {n: _table(spark, data_dir, n) for n in ("owner_relationships", "accounts", "units", "objekts")}
    return reports.unit_ownership(t["owner_relationships"], t["accounts"], t["units"], t["objekts"])


def buildings_without_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings that no unit refers to."""
    return reports.buildings_without_units(_table(spark, data_dir, "objekts"), _table(spark, data_dir, "units"))


def objekts_missing_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building, its empty roles and the roles that name no stored account."""
    return reports.objekts_missing_roles(_table(spark, data_dir, "objekts"), _table(spark, data_dir, "accounts"))


def column_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULLs in every column of the stored tables."""
    use_utc(spark)
    return reports.column_null_rates(load_tables(spark, data_dir))


# ---------------------------------------------------------------- ownership


def active_ownership(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Whether each ownership period is active on a date, both bounds required."""
    return ownership.active_ownership(_table(spark, data_dir, "owner_relationships"), as_of, open_ended=False)


def active_ownership_open_ended(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Whether each ownership period is active on a date, a missing end meaning ongoing."""
    return ownership.active_ownership(_table(spark, data_dir, "owner_relationships"), as_of, open_ended=True)


def active_ownerships_by_month(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Active periods, owners and units at each month end of a year."""
    return ownership.active_by_dates(spark, _table(spark, data_dir, "owner_relationships"), ownership.month_ends(year))


def ownership_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ownership periods of one unit whose date ranges overlap."""
    return ownership.ownership_overlaps(_table(spark, data_dir, "owner_relationships"))


def unit_owner_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each unit's current owner on a date and its number of active owners."""
    return ownership.unit_owner_as_of(_table(spark, data_dir, "units"),
                                      _table(spark, data_dir, "owner_relationships"), as_of)


def owner_portfolio(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per owner: units, buildings and living area owned on a date."""
    return ownership.owner_portfolio(_table(spark, data_dir, "owner_relationships"),
                                     _table(spark, data_dir, "units"), as_of)


def owner_cost_shares(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Each owner's share of its buildings' costs for a year, by living area and days owned."""
    return costs.owner_cost_shares(_table(spark, data_dir, "units"), _table(spark, data_dir, "owner_relationships"), year)


def building_owner_emails(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per building, the email addresses of its owners active on a date."""
    return ownership.building_owner_emails(_table(spark, data_dir, "owner_relationships"),
                                           _table(spark, data_dir, "accounts"), as_of)


# ---------------------------------------------------------------- roll-ups


def _contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, "customer_contracts"))


def rollup_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartment, commercial and parking units per building."""
    return rollups.rollup_unit_counts(_table(spark, data_dir, "objekts"), _table(spark, data_dir, "units"))


def rollup_contract_counts(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Contracts per building, in total and in management this and next year."""
    return rollups.rollup_contract_counts(_table(spark, data_dir, "objekts"), _contracts(spark, data_dir), year)


def rollup_contract_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest SEV and manager contract end per building."""
    return rollups.rollup_contract_end(_table(spark, data_dir, "objekts"), _contracts(spark, data_dir))


def rollup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored unit counts that differ from the counts recomputed from units."""
    return rollups.rollup_drift(_table(spark, data_dir, "objekts"), _table(spark, data_dir, "units"))


def refresh_building_rollups(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The buildings table with its eight roll-up columns recomputed, written as a new version."""
    fresh = rollups.refresh_building_rollups(_table(spark, data_dir, "objekts"), _table(spark, data_dir, "units"),
                                             _contracts(spark, data_dir), year)
    written = write_version(spark, fresh, OBJEKTS, "refresh_building_rollups")
    return written.select("id", "name", *rollups.ROLLUP_COLUMNS, "last_modified_date")


def unit_contract_stats(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per unit: contracts, active SEV contracts and latest contract dates."""
    return rollups.unit_contract_stats(_table(spark, data_dir, "units"), _contracts(spark, data_dir), as_of)


# ---------------------------------------------------------------- landed history


def stale_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building columns whose stored value lags the latest source value."""
    return history.stale_columns(_table(spark, data_dir, "objekts"), _sync_records(spark, data_dir))


def deleted_records_still_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose source record was deleted."""
    recs = _sync_records(spark, data_dir)
    return history.deleted_still_stored(recs, load_tables(spark, data_dir))


def incremental_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spans no complete incremental run covered."""
    return history.incremental_gaps(pg.extract_status(_pages(spark, data_dir)))


def late_extract_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where arrival order leaves an older version in place of a newer one."""
    return history.late_overwrites(_sync_records(spark, data_dir))


def source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source's current units rebuilt from the landed history."""
    return history.source_snapshot(_sync_records(spark, data_dir), UNITS)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ids against the ids the source history says exist."""
    recs = _sync_records(spark, data_dir)
    return history.reconcile(recs, load_tables(spark, data_dir))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored table lags the newest source change."""
    recs = _sync_records(spark, data_dir)
    return history.table_freshness(recs, load_tables(spark, data_dir))


def change_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source changes per object and day."""
    return history.change_volume_by_day(_sync_records(spark, data_dir))


def most_changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most often changed records per object."""
    return history.most_changed(_sync_records(spark, data_dir), 10)


def approx_sync_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles between a source change and its landing."""
    recs = incremental_records(_sync_records(spark, data_dir, with_extract=True))
    return history.sync_lag_percentiles(recs)


def approx_changed_records_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct records changed per object and day."""
    return history.approx_changed_per_day(_sync_records(spark, data_dir))


# ---------------------------------------------------------------- syncs and gates


def gate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation that blocks the account batch; writes the merged table only when none exists."""
    recs = conform.drop_deleted(incremental_records(_sync_records(spark, data_dir)))
    # parsed once for the gate and the merge
    recs = materialize(recs.where(F.col("object_type") == ACCOUNTS.object_type), "batch_records")
    tables = {"accounts": _table(spark, data_dir, "accounts")}
    violations = materialize(sync.gate_violations(recs, ACCOUNTS, tables), "gate_violations")
    if violations.isEmpty():
        folded = merge.fold_duplicates(typed_records(recs, ACCOUNTS), ACCOUNTS)
        write_version(spark, merge.upsert(tables["accounts"], folded, ACCOUNTS), ACCOUNTS, "gate_batch")
    return violations


def full_sync(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load the latest full extract of each object into its table, parents first.

    With ``state``, a folder of the caller's, the committed tables are recorded there and the
    next sync with the same folder continues from them; without it every run starts from the
    stored tables.
    """
    pages = _pages(spark, data_dir)
    results, tables = sync.full_sync(spark, pages, current_tables(spark, data_dir, state))
    record_tables(spark, tables, state)
    return results


def incremental_sync(spark: SparkSession, data_dir: str, hours: int = 24, now: dt.datetime | None = None,
                     state: str | None = None) -> DataFrame:
    """Apply the changes of the last ``hours`` to all four tables with one cutoff; ``state`` as in ``full_sync``."""
    pages = _pages(spark, data_dir)
    now = now or latest_now(pages)
    known = pages.where(F.col("requested_at") <= F.lit(now).cast("timestamp_ntz"))
    results, tables = sync.incremental_sync(spark, pg.sync_records(known, with_extract=True),
                                            current_tables(spark, data_dir, state), now, hours)
    record_tables(spark, tables, state)
    return results


def full_then_incremental(spark: SparkSession, data_dir: str, hours: int = 24, now: dt.datetime | None = None,
                          state: str | None = None) -> DataFrame:
    """A full sync of the stored tables, then an incremental one that continues from what it committed.

    The committed tables are recorded in ``state`` (by default a new folder under the checkpoint
    folder), where the second run finds them, as would any later one.
    """
    state = state or output_path(spark, "sync_state")
    results, tables = sync.full_sync(spark, _pages(spark, data_dir), load_tables(spark, data_dir))
    record_tables(spark, tables, state)
    then = incremental_sync(spark, data_dir, hours, now, state)
    return results.drop("extract_id").select(F.lit("full").alias("run"), "*").unionByName(then.select(F.lit("incremental").alias("run"), "*"))


# ---------------------------------------------------------------- profiles and summaries


def sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records fetched, left after deletions and distinct ids per sync extract."""
    pages = _pages(spark, data_dir)
    return profile.sync_counts(pg.sync_records(pages), pg.extract_status(pages))


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often incoming records carry and fill each mapped source field."""
    recs = conform.drop_deleted(_sync_records(spark, data_dir))
    return profile.field_fill_rates(spark, recs)


def constraint_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per scope, table and rule, for stored tables and incoming records."""
    tables = load_tables(spark, data_dir)
    recs = materialize(conform.drop_deleted(_sync_records(spark, data_dir)), "live_records")
    incoming = checks.incoming_violations(recs, ("missing_field", "not_null", "domain"))
    return profile.violation_summary([checks.check_primary_key(tables), checks.check_foreign_keys(tables)], [incoming])


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming records split into clean and quarantined ones; returns the quarantined with their rules.

    Both sets are written under the checkpoint folder: quarantined records with their
    original text and rules, clean records unchanged.
    """
    recs = materialize(conform.drop_deleted(_sync_records(spark, data_dir)), "live_records")
    root = output_path(spark, "quarantine")
    keys = ["extract_id", "page_no", "pos"]
    rules = materialize(profile.quarantine(recs, load_tables(spark, data_dir)), "quarantine_rules")
    tagged = recs.join(rules, keys, "left").withColumn("quarantined", F.col("rules").isNotNull())
    tagged.write.partitionBy("quarantined").parquet(root)
    return rules.select(*keys, "table", "id", "rules")


def rebuild_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four tables rebuilt from the landed history; returns what became of every id.

    The tables and the records of refused ids are written under the checkpoint folder.
    """
    outcomes, tables, refused = rebuild.rebuild(_sync_records(spark, data_dir))
    for spec in SPECS:
        write_version(spark, tables[spec.name], spec, "rebuild_tables")
    refused.write.parquet(output_path(spark, "rebuild_tables", "refused"))
    return outcomes


HISTORY_SHOWN = ["object_type", "id", "valid_from", "valid_to", "deleted", "changed_fields"]


def record_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every version of every source record with its validity period and changed fields.

    The history with all field values is written to ``path`` (by default a new folder under the
    checkpoint folder), one sub-folder per table.
    """
    records = materialize(_sync_records(spark, data_dir), "history_records")
    path = path or output_path(spark, "record_history")
    parts = []
    for spec in SPECS:
        versions.record_history(records, spec).write.parquet(f"{path}/{spec.name}")
        parts.append(spark.read.parquet(f"{path}/{spec.name}").select(*HISTORY_SHOWN))
    return reduce(DataFrame.unionByName, parts)


def building_dossiers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, path: str | None = None) -> DataFrame:
    """Each building with its service providers, units, owners and contracts, also written as one JSON document per line."""
    t = load_tables(spark, data_dir)
    found = dossiers.building_dossiers(t["accounts"], t["objekts"], t["units"], t["owner_relationships"], _contracts(spark, data_dir), as_of)
    found = materialize(found, "dossiers")
    dossiers.as_documents(found).write.text(path or output_path(spark, "building_dossiers"))
    return found


# ---------------------------------------------------------------- deletes


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, "delete_requests"))


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested buildings, units and ownerships deleted with all their dependants."""
    t = load_tables(spark, data_dir)
    removed, kept = deletes.cascade(_requests(spark, data_dir), t["objekts"], t["units"], t["owner_relationships"])
    for name, df in kept.items():
        write_version(spark, df, BY_NAME[name], "delete_cascade")
    return removed


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that block deleting requested accounts."""
    t = load_tables(spark, data_dir)
    reqs = _requests(spark, data_dir)
    _, kept = deletes.cascade(reqs, t["objekts"], t["units"], t["owner_relationships"])
    return deletes.restrict(reqs, t["accounts"], kept["objekts"], kept["owner_relationships"])


def apply_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requests carried out with cascades; referenced accounts are refused."""
    t = load_tables(spark, data_dir)
    result, kept = deletes.apply_requests(_requests(spark, data_dir), t["accounts"], t["objekts"], t["units"],
                                          t["owner_relationships"])
    for spec in SPECS:
        write_version(spark, kept[spec.name], spec, "apply_delete_requests")
    return result


def erase_records(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Requested records erased from the landed pages, whose new version is written to ``path``.

    By default that is a new folder under the checkpoint folder.  Returns the pages that lose records.
    """
    pages, changed = erasure.erase_records(_pages(spark, data_dir), _requests(spark, data_dir))
    # a task holds the row group that it writes in memory; bodies are long, so sizes are checked every few rows
    small = {"parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 4, "parquet.block.size.row.check.min": 4, "parquet.block.size.row.check.max": 64}
    pages.write.options(**small).parquet(path or output_path(spark, "erase_records"))
    return changed


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of one party merged into the oldest, which all references then name."""
    t = load_tables(spark, data_dir)
    removed, merged = parties.merge_duplicates(t["accounts"], t["objekts"], t["owner_relationships"])
    for name, df in merged.items():
        write_version(spark, df, BY_NAME[name], "merge_duplicate_accounts")
    return removed


# ---------------------------------------------------------------- storage


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table written with its fixed schema and read back unchanged; an unwritten table reads empty."""
    use_utc(spark)
    rows = []
    root = output_path(spark, "roundtrip")
    for spec in SPECS:
        df = load_table(spark, data_dir, spec.name)
        path = write_table(df, f"{root}/{spec.name}", spec)
        back = read_table(spark, path, spec)
        same_rows = df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()
        rows.append((spec.name, df.count(), back.count(), same_rows, back.schema == spec.schema))
    never = read_table(spark, f"{root}/never_written", OWNER_RELATIONSHIPS)
    rows.append(("never_written", 0, never.count(), never.isEmpty(), never.schema == OWNER_RELATIONSHIPS.schema))
    return spark.createDataFrame(
        rows, "table string, rows_written bigint, rows_read bigint, same_rows boolean, same_schema boolean")


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four tables emptied, ownerships first and accounts last, schemas kept."""
    use_utc(spark)
    rows = []
    for spec in reversed(SPECS):
        before = load_table(spark, data_dir, spec.name).count()
        after = write_version(spark, empty_table(spark, spec), spec, "reset_tables").count()
        rows.append((spec.name, before, after))
    return spark.createDataFrame(rows, "table string, rows_before bigint, rows_after bigint")


def export_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five account fields of every export extract, written as UTF-8 JSON lines per extract."""
    records = pg.read_pages(_pages(spark, data_dir).where(F.col("sync_mode") == "export"), "export")
    rows = materialize(pg.export_rows(records), "export_rows")
    path = output_path(spark, "export_accounts")
    log.info("exported %d records to %s", pg.export_json(rows, path), path)
    return rows.withColumn("attributes_type", F.get_json_object("attributes", "$.type")).drop("attributes")


# ---------------------------------------------------------------- hierarchy and formulas


def account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's top-level parent and depth, with broken chains and cycles flagged."""
    return hierarchy.account_hierarchy(_table(spark, data_dir, "accounts"))


def recompute_formula_fields(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Formula columns of buildings and ownerships recomputed from their inputs, beside the stored values."""
    t = {n: _table(spark, data_dir, n) for n in ("objekts", "units", "owner_relationships")}
    return formulas.recompute_formula_fields(t["objekts"], t["units"], t["owner_relationships"], as_of)


# ---------------------------------------------------------------- streams


def _landing(data_dir: str) -> str:
    """Landed page files: single files or folders of part files."""
    return f"{data_dir.rstrip('/')}/api_pages*.parquet"


def sync_stream(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Stream landed extracts into the four tables; returns one outcome row per extract.

    ``state`` is the folder holding the stream's progress and table versions; reuse it to
    resume after a stop.
    """
    use_utc(spark)
    state = state or output_path(spark, "sync_stream")
    sync_stream_mod.sync_landed(spark, state, load_tables(spark, data_dir), _landing(data_dir))
    return sync_stream_mod.stream_outcomes(spark, state)


def _monitor(spark: SparkSession, data_dir: str, state: str | None, name: str, judge, schema) -> DataFrame:
    """Bring a monitor's facts about each extract up to date with the landed pages."""
    use_utc(spark)
    state = state or output_path(spark, name)
    engine.run_available(engine.page_stream(spark, _landing(data_dir)),
                         engine.extract_handler(spark, state, _landing(data_dir), name, judge), state)
    return engine.latest_findings(spark, state, name, schema)


def stream_change_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Landed sync extracts, failed extracts and records per object and landing hour, kept continuously."""
    return monitors.change_counts(
        _monitor(spark, data_dir, state, "change_counts", monitors.extract_facts, monitors.EXTRACT_FACTS))


def stream_latest_changes(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The five most recently modified accounts seen in the landed source records, kept continuously."""
    return monitors.latest_changes(
        _monitor(spark, data_dir, state, "latest_changes", monitors.extract_latest, monitors.LATEST))


def stream_constraint_monitor(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Incoming violations per landing day, table and rule, kept continuously."""
    return monitors.violation_counts(
        _monitor(spark, data_dir, state, "violations", monitors.extract_violations, monitors.VIOLATION_COUNTS))


def jdbc_upsert(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """The account batch applied to a relational accounts table in one transaction.

    Without ``url`` the relational table lives in an embedded in-memory database inside this
    job's JVM (no server, no port); it is first loaded with the stored accounts, one row per
    id (latest modification, ties to the greatest name).
    """
    import uuid

    from pyspark.sql import Window

    from .operators.merge import _insert_columns
    from .sources import jdbc

    use_utc(spark)
    url = url or f"jdbc:derby:memory:propsync_{uuid.uuid4().hex};create=true"
    stored = _table(spark, data_dir, "accounts")
    w = Window.partitionBy("id").orderBy(F.col("last_modified_date").desc_nulls_last(), F.col("name").desc_nulls_last())
    one_per_id = stored.where(F.col("id").isNotNull()).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    conn = jdbc.Connection(spark, url)
    try:
        conn.execute(jdbc.create_table_sql(ACCOUNTS, "accounts", primary_key=True))
    finally:
        conn.close()
    jdbc.load_rows(spark, one_per_id, ACCOUNTS, url, "accounts")
    folded = merge.fold_duplicates(account_batch(spark, data_dir), ACCOUNTS)
    batch = folded.select(*[F.col(c).alias(f"n_{c}") for c in folded.columns if c != "arrivals"]).select(
        *_insert_columns(ACCOUNTS, "n_"))
    jdbc.jdbc_upsert(spark, batch, ACCOUNTS, url, "accounts")
    back = jdbc.read_rows(spark, url, "accounts")
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in UPSERT_SHOWN])
