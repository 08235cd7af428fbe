"""The remaining jobs against the model or against other jobs they must agree with."""

import pytest

import model
from compare import normalize
from conftest import data_dir
from propsync import jobs
from propsync.catalog import ACCOUNTS, BY_OBJECT, SPECS

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    pm = model.page_model(model.load(folder, "api_pages"))
    return folder, pm


def _key(r):
    return (r["extract_id"], r["page_no"], r["pos"])


def test_record_filters(spark, case):
    folder, pm = case
    allrecs = model.records_of(pm, "sync")
    got = sorted((r.extract_id, r.page_no, r.pos) for r in jobs.drop_deleted(spark, folder).collect())
    assert got == sorted(_key(r) for r in allrecs if model.live(r["record"]))
    got = {(r.extract_id, r.page_no, r.pos): dict(r.record) for r in jobs.strip_metadata(spark, folder).collect()}
    assert got == {_key(r): {k: v for k, v in r["record"].items() if not k.startswith("attributes")} for r in allrecs}
    sync = model.records_of(pm, "sync", modes={"full", "incremental"})
    got = {(r.extract_id, r.page_no, r.pos): dict(r.fields) for r in jobs.select_fields(spark, folder).collect()}
    want = {}
    for r in sync:
        fields = set(BY_OBJECT[r["object_type"]].source_fields)
        want[_key(r)] = {k: v for k, v in r["record"].items() if k in fields}
    assert got == want


def test_quarantine_records(spark, case):
    folder, pm = case
    tables = {s.name: model.load(folder, s.name) for s in SPECS}
    recs = [r for r in model.records_of(pm, "sync", modes={"full", "incremental"}) if model.live(r["record"])]
    ids_by_object = {}
    for r in recs:
        if r["record"].get("Id") is not None:
            ids_by_object.setdefault(r["object_type"], set()).add(r["record"]["Id"])
    want = {}
    for r in recs:
        spec = BY_OBJECT[r["object_type"]]
        rules = {v[2] for v in model.violations(r)}
        for fk in spec.foreign_keys:
            col = spec.column(fk.column)
            if not col.mapped:
                continue
            v = r["record"].get(col.source)
            parent = next(s for s in SPECS if s.name == fk.parent)
            if v is not None and v not in {x["id"] for x in tables[fk.parent]} | ids_by_object.get(parent.object_type, set()):
                rules.add("foreign_key")
        if rules:
            want[_key(r)] = (spec.name, r["record"].get("Id"), sorted(rules))
    got = {(r.extract_id, r.page_no, r.pos): (r.table, r.id, list(r.rules))
           for r in jobs.quarantine_records(spark, folder).collect()}
    assert got == want


def test_constraint_summary_agrees_with_checks(spark, case):
    folder, _ = case
    want = {}
    for scope, job in (("stored", "check_primary_key"), ("stored", "check_foreign_keys"),
                       ("incoming", "check_required_fields"), ("incoming", "check_not_null"),
                       ("incoming", "check_domains")):
        for r in getattr(jobs, job)(spark, folder).collect():
            w = want.setdefault((scope, r.table, r.rule), [0, set()])
            w[0] += 1
            if r.id is not None:
                w[1].add(r.id)
    want = {k: (n, len(s)) for k, (n, s) in want.items()}
    got = {(r.scope, r.table, r.rule): (r.violations, r.distinct_ids)
           for r in jobs.constraint_violation_summary(spark, folder).collect()}
    assert got == want


def test_refresh_building_rollups_agrees_with_rollups(spark, case):
    folder, _ = case
    parts = {}
    for job in ("rollup_unit_counts", "rollup_contract_counts", "rollup_contract_end"):
        for r in getattr(jobs, job)(spark, folder).collect():
            parts.setdefault(r.objekt_id, {}).update({k: v for k, v in r.asDict().items() if k != "objekt_id"})
    rows = jobs.refresh_building_rollups(spark, folder).collect()
    assert len(rows) == len(model.load(folder, "objekts"))
    for r in rows:
        d = r.asDict()
        if r.id is None:
            assert all(d[k] is None for k in parts[next(iter(parts))]) if parts else True
            continue
        assert {k: d[k] for k in parts[r.id]} == parts[r.id]


def test_roundtrip_and_reset(spark, case):
    folder, _ = case
    rows = {r.table: r for r in jobs.table_roundtrip(spark, folder).collect()}
    for s in SPECS:
        n = len(model.load(folder, s.name))
        assert (rows[s.name].rows_written, rows[s.name].rows_read, rows[s.name].same_rows, rows[s.name].same_schema) == (
            n, n, True, True)
    assert rows["never_written"].rows_read == 0 and rows["never_written"].same_schema
    reset = [tuple(r) for r in jobs.reset_tables(spark, folder).collect()]
    assert reset == [(s.name, len(model.load(folder, s.name)), 0) for s in reversed(SPECS)]


def test_jdbc_upsert_matches_upsert_on_one_row_per_id(spark, case):
    folder, pm = case
    stored = {}
    for r in model.load(folder, "accounts"):
        if r["id"] is None:
            continue
        cur = stored.get(r["id"])
        key = (r["last_modified_date"], r["name"] or "")
        if cur is None or key > (cur["last_modified_date"], cur["name"] or ""):
            stored[r["id"]] = r
    batch = [r for r in model.records_of(pm, "sync", modes={"incremental"})
             if r["object_type"] == "Account" and model.live(r["record"]) and r["record"].get("Id") is not None]
    merged = model.upsert_model(list(stored.values()), batch, ACCOUNTS)
    too_long = any(c.max_length and isinstance(row[c.name], str) and len(row[c.name]) > c.max_length
                   for row in merged for c in ACCOUNTS.columns)
    want_rows = list(stored.values()) if too_long else merged
    df = jobs.jdbc_upsert(spark, folder)
    cols = df.columns
    want = sorted((tuple(normalize(r[c]) for c in cols) for r in want_rows), key=repr)
    assert sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr) == want
