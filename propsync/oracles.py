"""Plain SQL statements of queries whose result SQL can state, keyed by query name.

They run on DuckDB (or any engine with ``UNPIVOT`` and ``FILTER``) over views named after
the stored tables, and are used to check the Spark jobs independently.
"""

from __future__ import annotations

from .operators import costs, deletes, ownership, reports, rollups

ORACLE_SQL = {
    "table_counts": reports.TABLE_COUNTS_SQL,
    "latest_account_changes": reports.LATEST_ACCOUNT_CHANGES_SQL,
    "latest_objekt_changes": reports.LATEST_OBJEKT_CHANGES_SQL,
    "buildings_without_city": reports.BUILDINGS_WITHOUT_CITY_SQL,
    "accounts_with_personal_email": reports.ACCOUNTS_WITH_PERSONAL_EMAIL_SQL,
    "units_with_building": reports.UNITS_WITH_BUILDING_SQL,
    "building_owners": reports.BUILDING_OWNERS_SQL,
    "building_owners_by_eigentumer": reports.BUILDING_OWNERS_BY_EIGENTUMER_SQL,
    "resolve_roles": reports.RESOLVE_ROLES_SQL,
    "unit_ownership": reports.UNIT_OWNERSHIP_SQL,
    "buildings_without_units": reports.BUILDINGS_WITHOUT_UNITS_SQL,
    "objekts_missing_roles": reports.OBJEKTS_MISSING_ROLES_SQL,
    "active_ownership": ownership.ACTIVE_OWNERSHIP_SQL,
    "active_ownership_open_ended": ownership.ACTIVE_OWNERSHIP_OPEN_ENDED_SQL,
    "active_ownerships_by_month": ownership.ACTIVE_OWNERSHIPS_BY_MONTH_SQL,
    "unit_owner_as_of": ownership.UNIT_OWNER_AS_OF_SQL,
    "owner_portfolio": ownership.OWNER_PORTFOLIO_SQL,
    "building_owner_emails": ownership.BUILDING_OWNER_EMAILS_SQL,
    "ownership_overlaps": ownership.OWNERSHIP_OVERLAPS_SQL,
    "owner_cost_shares": costs.OWNER_COST_SHARES_SQL,
    "rollup_unit_counts": rollups.ROLLUP_UNIT_COUNTS_SQL,
    "rollup_contract_counts": rollups.ROLLUP_CONTRACT_COUNTS_SQL,
    "rollup_contract_end": rollups.ROLLUP_CONTRACT_END_SQL,
    "rollup_drift": rollups.ROLLUP_DRIFT_SQL,
    "unit_contract_stats": rollups.UNIT_CONTRACT_STATS_SQL,
    "delete_cascade": deletes.DELETE_CASCADE_SQL,
    "delete_restrict": deletes.DELETE_RESTRICT_SQL,
}
