"""Rebuilt tables, record history, building dossiers and chained syncs against row-by-row models."""

import datetime as dt
import json
from collections import defaultdict

import pytest

import model
from compare import normalize
from conftest import data_dir
from propsync import jobs
from propsync.catalog import BY_OBJECT, ROLE_COLUMNS, SPECS
from propsync.operators import rebuild, record_history
from propsync.sources import pages as pg
from propsync.sources.tables import table_path

SCALES = ["sf0.001", "odd", "sf0.01"]
RULES = ("missing_field", "not_null", "domain")


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    recs = model.records_of(model.page_model(model.load(folder, "api_pages")), "sync", modes={"full", "incremental"})
    dated = [r | {"at": (r["extract_id"], r["page_no"], r["pos"]), "lmd": model.instant(r["record"].get("LastModifiedDate"))} for r in recs]
    return folder, [r for r in dated if r["lmd"] and r["record"].get("Id") is not None]


def rebuilt(recs):
    """{(table, id): (outcome, emptied, row)} one id at a time, parents first."""
    own = defaultdict(list)
    for r in recs:
        own[BY_OBJECT[r["object_type"]].name, r["record"]["Id"]].append(r)
    out = {}
    for spec in SPECS:
        rows = {}
        for (table, i), landed in own.items():
            if table != spec.name:
                continue
            landed = sorted(landed, key=lambda r: (r["lmd"], r["at"]))
            usable = [r for r in landed if r["record"].get("IsDeleted") != "true" and not model.violations(r, RULES)]
            outcome = "deleted" if landed[-1]["record"].get("IsDeleted") == "true" else "kept" if usable else "refused"
            rows[i] = out[table, i] = [outcome, [], model.table_row(usable[-1]["record"], spec) if outcome == "kept" else None]
        for i, entry in rows.items():
            if entry[0] != "kept":
                continue
            fate = {k.column: out.get((k.parent, entry[2][k.column]), ["unknown"])[0] for k in spec.foreign_keys if entry[2][k.column] is not None}
            if spec.name in ("units", "owner_relationships") and any(fate.get(c) == "deleted" for c in ("objekt__c", "unit__c", "parent_objekt__c")):
                entry[:] = ["deleted", [], None]
            elif spec.name == "units" and fate["objekt__c"] != "kept":
                entry[:] = ["refused", [], None]
            else:
                entry[1] = sorted(c for c, f in fate.items() if f != "kept")
                entry[2] |= dict.fromkeys(entry[1])
    return out


def test_rebuild_equals_id_by_id(spark, case):
    folder, recs = case
    outcomes, tables, refused = rebuild.rebuild(pg.sync_records(pg.load_pages(spark, table_path(folder, "api_pages"))))
    want = rebuilt(recs)
    got = {(r.table, r.id): (r.outcome, r.emptied, r.name, r.last_modified_date) for r in outcomes.collect()}
    assert got == {k: (o, e, row and row["name"], row and row["last_modified_date"]) for k, (o, e, row) in want.items()}
    for spec in SPECS:
        rows = [{c: normalize(v) for c, v in r.asDict().items()} for r in tables[spec.name].collect()]
        assert {r["id"]: r for r in rows} == {i: {c: normalize(v) for c, v in row.items()} for (t, i), (_, _, row) in want.items() if t == spec.name and row}
        for key in spec.foreign_keys:
            assert all(r[key.column] is None or want[key.parent, r[key.column]][0] == "kept" for r in rows)
    aside = refused.collect()
    assert {(r.table, r.id) for r in aside} == {k for k, (o, *_) in want.items() if o == "refused"}
    assert all(r.rules and r.record["Id"] == r.id for r in aside)


def test_history_equals_version_by_version(spark, case, tmp_path):
    folder, recs = case
    landed = defaultdict(lambda: defaultdict(list))
    for r in sorted(recs, key=lambda r: r["at"]):
        landed[r["object_type"], r["record"]["Id"]][r["lmd"]].append(r["record"])
    want, values = {}, {}
    for (kind, i), versions in landed.items():
        fields = set(BY_OBJECT[kind].source_fields) - {"Id", "LastModifiedDate", "LastModifiedById"}
        moments, known = sorted(versions), {}
        for at, until in zip(moments, [*moments[1:], None]):
            now = {f: v for record in versions[at] for f, v in record.items()}
            changed = sorted(f for f in fields & now.keys() & known.keys() if now[f] != known[f])
            known |= {f: now[f] for f in fields & now.keys()}
            want[kind, i, at] = (until, now.get("IsDeleted") == "true", changed)
            values[kind, i, at] = {f: known.get(f) for f in fields}
    path = f"{tmp_path}/history"
    got = {(r.object_type, r.id, r.valid_from): (r.valid_to, r.deleted, r.changed_fields) for r in jobs.record_history(spark, folder, path).collect()}
    assert got == want
    for spec in SPECS:
        stored = spark.read.parquet(f"{path}/{spec.name}")
        for r in map(lambda r: r.asDict(), stored.collect()):
            assert {f: r[f] for f in values[r["object_type"], r["id"], r["valid_from"]]} == values[r["object_type"], r["id"], r["valid_from"]]
        moment = dt.datetime(2024, 6, 1)
        then = {r.id for r in record_history.state_at(stored, moment).collect()}
        assert then == {i for (kind, i, at), (until, gone, _) in want.items()
                        if kind == spec.object_type and at <= moment and (until is None or moment < until) and not gone}


def test_a_page_landed_twice_changes_no_history(spark):
    pages = pg.load_pages(spark, table_path(data_dir("sf0.001"), "api_pages")).drop("place")
    once = pg.sync_records(pages.coalesce(1))
    twice = pg.sync_records(pages.union(pages).coalesce(1))
    for spec in SPECS:
        rows = [sorted(map(str, record_history.record_history(r, spec).collect())) for r in (once, twice)]
        assert rows[0] == rows[1]


def latest(rows):
    newest = {}
    for r in rows:
        newest[r["id"]] = max(newest.get(r["id"], dt.datetime.min), r["last_modified_date"])
    found = defaultdict(list)
    for r in rows:
        if r["last_modified_date"] == newest[r["id"]]:
            found[r["id"]].append(r)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_dossiers_equal_building_by_building(spark, scale, tmp_path):
    folder, as_of = data_dir(scale), dt.date(2024, 6, 30)
    t = {n: latest(model.load(folder, n)) for n in (*(s.name for s in SPECS), "customer_contracts")}
    least = lambda rows, c: min((r[c] for r in rows if r[c] is not None), default=None)
    owners, units, contracts = defaultdict(set), defaultdict(dict), defaultdict(dict)
    for rows in t["owner_relationships"].values():
        for r in rows:
            if r["owner__c"] and r["start_date__c"] and r["start_date__c"] <= as_of and (r["end_date__c"] is None or as_of <= r["end_date__c"]):
                owners[r["unit__c"]].add(r["owner__c"])
    for i, rows in t["units"].items():
        for r in rows:
            units[r["objekt__c"]][i] = (i, least(rows, "name"), least(rows, "type_of_unit__c"), sorted(owners[i]))
    for i, rows in t["customer_contracts"].items():
        r = rows[0]
        contracts[r["objekt__c"]][i] = (i, r["contract_type"], r["status"], r["start_date"], r["end_date"])
    want = {}
    for i, rows in t["objekts"].items():
        roles = sorted({(c, r[c]) for r in rows for c in ROLE_COLUMNS if r[c] is not None})
        roles = [(c, a, least(t["accounts"][a], "name") if a in t["accounts"] else None) for c, a in roles]
        want[i] = (least(rows, "name"), roles, [units[i][u] for u in sorted(units[i])], [contracts[i][c] for c in sorted(contracts[i])])
    got = jobs.building_dossiers(spark, folder, as_of, f"{tmp_path}/documents").collect()
    assert {r.objekt_id: (r.name, *([tuple(x) for x in r[c]] for c in ("roles", "units", "contracts"))) for r in got} == want and len(got) == len(want)
    documents = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/documents").collect()]
    assert {d["objekt_id"]: (d["name"], len(d["units"])) for d in documents} == {i: (w[0], len(w[2])) for i, w in want.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_incremental_run_continues_from_the_full_one(spark, scale, tmp_path):
    folder, now, hours = data_dir(scale), dt.datetime(2024, 9, 1), 24 * 60
    pm = model.page_model(model.load(folder, "api_pages"))
    recs = [r for r in model.records_of(pm, "sync", modes={"full", "incremental"}) if model.live(r["record"])]
    newest = {s.name: max((e for e, x in pm.items() if x["sync_mode"] == "full" and x["object_type"] == s.object_type), default=None) for s in SPECS}
    full = {n: ([r for r in recs if r["extract_id"] == e], pm[e]["status"] == "failed") for n, e in newest.items() if e is not None}
    want, tables = model.run_tables_model(full, {s.name: model.load(folder, s.name) for s in SPECS})
    recent = [r for r in recs if r["requested_at"] <= now and (model.instant(r["record"].get("LastModifiedDate")) or dt.datetime.min) > now - dt.timedelta(hours=hours)]
    then, _ = model.run_tables_model({s.name: ([r for r in recent if r["object_type"] == s.object_type], False) for s in SPECS}, tables)
    shown = lambda rows: {r.table: (r.outcome, r.fetched, r.inserted, r.updated, r.violations, r.rows_after) for r in rows}
    state = f"{tmp_path}/state"
    got = jobs.full_then_incremental(spark, folder, hours, now, state).collect()
    assert shown(r for r in got if r.run == "full") == want and shown(r for r in got if r.run == "incremental") == then
    again = jobs.incremental_sync(spark, folder, hours, now, state).collect()
    assert all(r.inserted == 0 for r in again)
