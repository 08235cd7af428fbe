"""Conversions and incoming-record checks against the model."""

import datetime as dt

import pytest

import model
from compare import normalize
from conftest import data_dir
from propsync import jobs
from propsync.catalog import ACCOUNTS, OBJEKTS, UNITS

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    pm = model.page_model(model.load(folder, "api_pages"))
    recs = model.records_of(pm, "sync", modes={"full", "incremental"})
    return folder, pm, recs


def _key(r):
    return (r["extract_id"], r["page_no"], r["pos"])


def test_coerce_types_units(spark, case):
    folder, _, recs = case
    got = sorted(tuple(normalize(v) for v in r) for r in jobs.coerce_types(spark, folder).collect())
    want = sorted(
        tuple(normalize(v) for v in (*_key(r), *[model.typed(r["record"].get(c.source), c) for c in UNITS.mapped_columns]))
        for r in recs if r["object_type"] == "Hausunit__c" and model.live(r["record"]))
    assert got == want


def test_map_columns_accounts(spark, case):
    folder, _, recs = case
    shown = jobs.MAP_COLUMNS_SHOWN
    got = sorted(tuple(r) for r in jobs.map_columns(spark, folder).collect())
    by_col = {c.name: c for c in ACCOUNTS.columns}
    want = sorted((*_key(r), *[r["record"].get(by_col[c].source) for c in shown])
                  for r in recs if r["object_type"] == "Account" and model.live(r["record"]))
    assert got == want


def test_apply_defaults_objekts(spark, case):
    folder, _, recs = case
    got = sorted(tuple(normalize(v) for v in r) for r in jobs.apply_defaults(spark, folder).collect())
    want = []
    for r in recs:
        if r["object_type"] == "Objekt__c" and model.live(r["record"]):
            row = model.table_row(r["record"], OBJEKTS)
            want.append(tuple(normalize(v) for v in (*_key(r), *[row[c] for c in jobs.APPLY_DEFAULTS_SHOWN])))
    assert got == sorted(want)


def test_modified_since(spark, case):
    folder, pm, _ = case
    now = dt.datetime(2024, 7, 1, 0, 0, 0)
    cutoff = now - dt.timedelta(hours=24 * 30)
    got = sorted((r.extract_id, r.page_no, r.pos) for r in jobs.modified_since(spark, folder, now, 24 * 30).collect())
    want = sorted(_key(r) for r in model.records_of(pm, "sync") if model.live(r["record"])
                  and (model.instant(r["record"].get("LastModifiedDate")) or dt.datetime.min) > cutoff)
    assert got == want


@pytest.mark.parametrize("job,rules", [
    ("check_required_fields", ("missing_field",)),
    ("check_not_null", ("not_null",)),
    ("check_domains", ("domain",)),
])
def test_incoming_checks(spark, case, job, rules):
    folder, _, recs = case
    got = sorted(tuple(r) for r in getattr(jobs, job)(spark, folder).collect())
    want = sorted((*v, *_key(r)) for r in recs if model.live(r["record"]) for v in model.violations(r, rules))
    assert got == want


def test_field_fill_rates(spark, case):
    folder, _, recs = case
    got = {(r.object_type, r.field): (r.records, r.present, r.filled) for r in jobs.field_fill_rates(spark, folder).collect()}
    assert len(got) == 179
    alive = [r for r in recs if model.live(r["record"])]
    for spec in (ACCOUNTS, OBJEKTS, UNITS):
        mine = [r["record"] for r in alive if r["object_type"] == spec.object_type]
        for f in spec.source_fields:
            want = (len(mine), sum(f in r for r in mine), sum(r.get(f) is not None for r in mine))
            assert got[(spec.object_type, f)] == want
