"""Audits of the landed history, the hierarchy and deletes against direct Python versions."""

import datetime as dt
import math

import pytest

import model
from compare import normalize
from conftest import data_dir
from propsync import jobs
from propsync.catalog import BY_OBJECT, OBJEKTS, ROLE_COLUMNS, SPECS, UNITS

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    pm = model.page_model(model.load(folder, "api_pages"))
    recs = model.records_of(pm, "sync", modes={"full", "incremental"})
    for r in recs:
        r["rid"] = r["record"].get("Id")
        r["lmd"] = model.instant(r["record"].get("LastModifiedDate"))
        r["table"] = BY_OBJECT[r["object_type"]].name
        r["seq"] = (r["extract_id"], r["page_no"], r["pos"])
    tables = {s.name: model.load(folder, s.name) for s in SPECS}
    return folder, pm, recs, tables


def newest(versions):
    """Greatest date, ties to the later arrival; missing dates lose."""
    return max(versions, key=lambda r: (r["lmd"] is not None, r["lmd"] or dt.datetime.min, r["seq"]))


def group(recs, key):
    out = {}
    for r in recs:
        out.setdefault(key(r), []).append(r)
    return out


def test_late_extract_overwrites(spark, case):
    folder, _, recs, _ = case
    alive = [r for r in recs if model.live(r["record"]) and r["rid"] is not None and r["lmd"] is not None]
    want = set()
    for (t, i), vs in group(alive, lambda r: (r["table"], r["rid"])).items():
        last = max(vs, key=lambda r: r["seq"])
        top = max(v["lmd"] for v in vs)
        if last["lmd"] < top:
            want.add((t, i, last["extract_id"], last["lmd"], top, max(v["extract_id"] for v in vs if v["lmd"] == top)))
    got = {tuple(r) for r in jobs.late_extract_overwrites(spark, folder).collect()}
    assert got == want


def test_source_snapshot(spark, case):
    folder, _, recs, _ = case
    mine = [r for r in recs if r["object_type"] == "Hausunit__c" and r["rid"] is not None and r["lmd"] is not None]
    want = []
    for vs in group(mine, lambda r: r["rid"]).values():
        n = newest(vs)
        if n["record"].get("IsDeleted") != "true":
            want.append(tuple(normalize(model.typed(n["record"].get(c.source), c)) for c in UNITS.mapped_columns))
    got = sorted((tuple(normalize(v) for v in r) for r in jobs.source_snapshot(spark, folder).collect()), key=repr)
    assert got == sorted(want, key=repr)


def test_change_volume_and_most_changed(spark, case):
    folder, _, recs, _ = case
    alive = {(r["object_type"], r["rid"], r["lmd"]) for r in recs
             if model.live(r["record"]) and r["rid"] is not None and r["lmd"] is not None}
    want = {}
    for o, i, m in alive:
        want.setdefault((o, m.date()), set()).add((i, m))
    want = {k: (len(v), len({i for i, _ in v})) for k, v in want.items()}
    got = {(r.object_type, r.day): (r.changes, r.distinct_ids) for r in jobs.change_volume_by_day(spark, folder).collect()}
    assert got == want

    per = {}
    for r in recs:
        if r["rid"] is None:
            continue
        c = per.setdefault((r["object_type"], r["rid"]), [set(), 0])
        if r["lmd"] is not None:
            c[0].add(r["lmd"])
        c[1] += 1
    top = {}
    for (o, i), (ch, ap) in per.items():
        top.setdefault(o, []).append((-len(ch), -ap, i))
    want_top = {(o, k + 1, i, -a, -b) for o, lst in top.items() for k, (a, b, i) in enumerate(sorted(lst)[:10])}
    got_top = {(r.object_type, r.rank, r.id, r.changes, r.appearances)
               for r in jobs.most_changed_records(spark, folder).collect()}
    assert got_top == want_top


def test_deleted_still_stored_and_reconcile(spark, case):
    folder, _, recs, tables = case
    stored = {(t, r["id"]) for t, rows in tables.items() for r in rows if r["id"] is not None}
    counts = {}
    for t, rows in tables.items():
        for r in rows:
            if r["id"] is not None:
                counts[(t, r["id"])] = counts.get((t, r["id"]), 0) + 1
    dels = group([r for r in recs if r["record"].get("IsDeleted") == "true" and r["rid"] is not None],
                 lambda r: (r["table"], r["rid"]))
    want = set()
    for k, vs in dels.items():
        if k in stored:
            dates = [v["lmd"] for v in vs if v["lmd"] is not None]
            want.add((k[0], k[1], max(dates) if dates else None, counts[k]))
    got = {tuple(r) for r in jobs.deleted_records_still_stored(spark, folder).collect()}
    assert got == want

    src = {}
    for k, vs in group([r for r in recs if r["rid"] is not None], lambda r: (r["table"], r["rid"])).items():
        n = newest(vs)
        if n["record"].get("IsDeleted") != "true":
            src[k] = n["record"].get("Name")
    names = {}
    for t, rows in tables.items():
        for r in rows:
            if r["id"] is not None:
                names.setdefault((t, r["id"]), set()).add(r["name"])
    want_rc = {}
    for s in SPECS:
        st = {k for k in names if k[0] == s.name}
        so = {k for k in src if k[0] == s.name}
        both = st & so
        want_rc[s.name] = (len(st - so), len(so - st), len(both), sum(src[k] not in names[k] for k in both))
    got_rc = {r.table: (r.stored_only, r.source_only, r.both, r.name_differs)
              for r in jobs.reconcile_counts(spark, folder).collect()}
    assert got_rc == want_rc


def test_table_freshness(spark, case):
    folder, _, recs, tables = case
    got = {r.table: (r.stored_latest, r.source_latest, r.lag_hours) for r in jobs.table_freshness(spark, folder).collect()}
    for s in SPECS:
        stored = max((r["last_modified_date"] for r in tables[s.name] if r["last_modified_date"]), default=None)
        src = max((r["lmd"] for r in recs if r["table"] == s.name and model.live(r["record"]) and r["lmd"]),
                  default=None)
        lag = (src - stored).total_seconds() / 3600 if src and stored else None
        g = got[s.name]
        assert g[0] == stored and g[1] == src
        assert (g[2] is None and lag is None) or math.isclose(g[2], lag, rel_tol=1e-9, abs_tol=1e-9)


def test_incremental_gap_audit(spark, case):
    folder, pm, _, _ = case
    runs = sorted(((x["object_type"], x["requested_at"], e, x["window_hours"]) for e, x in pm.items()
                   if x["sync_mode"] == "incremental" and x["status"] == "complete"))
    want = set()
    best = {}
    for o, req, e, hours in runs:
        cutoff = None if hours is None else (req - dt.timedelta(hours=hours)).replace(microsecond=0)
        if o in best and cutoff is not None and cutoff > best[o][0]:
            want.add((o, e, best[o][1], best[o][0], cutoff))
        if o not in best or (req, e) > best[o]:
            best[o] = (req, e)
    got = {(r.object_type, r.extract_id, r.prev_extract_id, r.gap_start, r.gap_end)
           for r in jobs.incremental_gap_audit(spark, folder).collect()}
    assert got == want


def test_stale_column_audit(spark, case):
    folder, _, recs, tables = case
    skip = {"id", "name", "last_modified_by_id", "last_modified_date"}
    cols = [c for c in OBJEKTS.mapped_columns if c.name not in skip]
    stored = {}
    for r in tables["objekts"]:
        if r["id"] is None:
            continue
        cur = stored.get(r["id"])
        if cur is None or (r["last_modified_date"], _neg(r["name"])) > (cur["last_modified_date"], _neg(cur["name"])):
            stored[r["id"]] = r
    mine = [r for r in recs if r["object_type"] == "Objekt__c" and model.live(r["record"]) and r["rid"] is not None]
    want = set()
    for i, vs in group(mine, lambda r: r["rid"]).items():
        if i not in stored:
            continue
        n = newest(vs)
        for c in cols:
            a, b = stored[i][c.name], model.typed(n["record"].get(c.source), c)
            if normalize(a) != normalize(b):
                want.add((i, c.name))
    got = {(r.id, r.column) for r in jobs.stale_column_audit(spark, folder).collect()}
    assert got == want


def _neg(name):
    return tuple(-ord(ch) for ch in name) if name is not None else ()


def test_approximations_within_bounds(spark, case):
    folder, _, recs, _ = case
    rows = jobs.approx_changed_records_per_day(spark, folder).collect()
    exact = {}
    for r in recs:
        if r["rid"] is not None and r["lmd"] is not None:
            e = exact.setdefault((r["object_type"], r["lmd"].date()), [0, set()])
            e[0] += 1
            e[1].add(r["rid"])
    assert {(r.object_type, r.day) for r in rows} == set(exact)
    for r in rows:
        n, ids = exact[(r.object_type, r.day)]
        assert r.records == n
        if len(ids) < 100:
            assert r.approx_ids == len(ids)
        else:
            assert abs(r.approx_ids - len(ids)) <= 0.05 * len(ids)

    lags = {}
    for r in recs:
        if r["sync_mode"] == "incremental" and r["lmd"] is not None:
            lags.setdefault(r["object_type"], []).append((r["landed_at"] - r["lmd"]).total_seconds())
    for r in jobs.approx_sync_lag_percentiles(spark, folder).collect():
        values = sorted(lags[r.object_type])
        n = len(values)
        assert r.records == n
        for q, got in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            lo = values[max(0, math.floor(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(q * n + 0.01 * n))]
            assert lo - 1e-6 <= got <= hi + 1e-6


@pytest.mark.parametrize("scale", SCALES)
def test_account_hierarchy_by_walking(spark, scale):
    folder = data_dir(scale)
    rows = model.load(folder, "accounts")
    latest = {}
    for r in rows:
        if r["id"] is None:
            continue
        cur = latest.get(r["id"])
        if cur is None or (r["last_modified_date"], _neg(r["name"])) > (cur["last_modified_date"], _neg(cur["name"])):
            latest[r["id"]] = r
    want = {}
    for i in latest:
        seen, cur, depth = [], i, 0
        while True:
            if cur in seen:
                want[i] = (None, None, False, True)
                break
            seen.append(cur)
            p = latest[cur]["parent_id"]
            if p is None:
                want[i] = (cur, depth, False, False)
                break
            if p not in latest:
                want[i] = (cur, depth, True, False)
                break
            cur, depth = p, depth + 1
    got = {r.id: (r.root_id, r.depth, r.broken, r.in_cycle) for r in jobs.account_hierarchy(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_apply_delete_requests(spark, scale):
    folder = data_dir(scale)
    reqs = {r["request_id"]: r for r in model.load(folder, "delete_requests")}
    t = {s.name: model.load(folder, s.name) for s in SPECS}
    by_type = {}
    for r in reqs.values():
        by_type.setdefault(r["object_type"], set()).add(r["record_id"])
    gone_o = {r["id"] for r in t["objekts"] if r["id"] in by_type.get("Objekt__c", set())}
    gone_u = {r["id"] for r in t["units"] if r["id"] in by_type.get("Hausunit__c", set()) or r["objekt__c"] in gone_o}
    gone_r = {r["id"] for r in t["owner_relationships"] if r["id"] in by_type.get("Beziehung_zur_Einheit__c", set())
              or r["unit__c"] in gone_u or r["parent_objekt__c"] in gone_o}
    req_a = by_type.get("Account", set())
    blocked = set()
    for r in t["accounts"]:
        if r["parent_id"] in req_a and r["id"] not in req_a:
            blocked.add(r["parent_id"])
    for r in t["objekts"]:
        if r["id"] not in gone_o:
            blocked |= {r[c] for c in ROLE_COLUMNS if r[c] in req_a}
    for r in t["owner_relationships"]:
        if r["id"] not in gone_r and r["owner__c"] in req_a:
            blocked.add(r["owner__c"])
    while more := {r["parent_id"] for r in t["accounts"] if r["id"] in blocked and r["parent_id"] in req_a} - blocked:
        blocked |= more
    table_of = {s.object_type: s.name for s in SPECS}
    want = {}
    for rid, r in reqs.items():
        name = table_of.get(r["object_type"])
        n = sum(1 for x in t.get(name, []) if x["id"] == r["record_id"])
        if n == 0:
            want[rid] = ("not_found", 0)
        elif name == "accounts" and r["record_id"] in blocked:
            want[rid] = ("blocked", 0)
        else:
            want[rid] = ("deleted", n)
    got = {r.request_id: (r.outcome, r.removed) for r in jobs.apply_delete_requests(spark, folder).collect()}
    assert got == want
