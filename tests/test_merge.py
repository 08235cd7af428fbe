"""Folds and upserts against one-record-at-a-time upserts of the model."""

import pytest

import model
from compare import normalize
from conftest import data_dir
from propsync import jobs
from propsync.catalog import ACCOUNTS

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    pm = model.page_model(model.load(folder, "api_pages"))
    batch = [r for r in model.records_of(pm, "sync", modes={"incremental"})
             if r["object_type"] == "Account" and model.live(r["record"]) and r["record"].get("Id") is not None]
    return folder, batch, model.load(folder, "accounts")


def _rows(rows, cols):
    return sorted((tuple(normalize(r[c]) for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("job,policy", [("upsert", "updates"), ("upsert_all_columns", "all_columns"),
                                        ("upsert_newer_only", "newer_only")])
def test_upsert_matches_row_by_row(spark, case, job, policy):
    folder, batch, target = case
    df = getattr(jobs, job)(spark, folder)
    if policy == "newer_only":
        want = model.newer_only_model(target, batch, ACCOUNTS)
    else:
        want = model.upsert_model(target, batch, ACCOUNTS, policy)
    assert sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr) == _rows(want, df.columns)


def test_fold_duplicates(spark, case):
    folder, batch, _ = case
    df = jobs.fold_duplicates(spark, folder)
    inserted = model.upsert_model([], batch, ACCOUNTS)
    counts = {}
    for b in batch:
        k = model.typed(b["record"]["Id"], ACCOUNTS.column("id"))
        counts[k] = counts.get(k, 0) + 1
    want = [dict(r, arrivals=counts[r["id"]]) for r in inserted]
    assert sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr) == _rows(want, df.columns)


def test_gate_batch(spark, case):
    folder, batch, target = case
    got = sorted((tuple(r) for r in jobs.gate_batch(spark, folder).collect()), key=repr)
    pm = model.page_model(model.load(folder, "api_pages"))
    recs = [r for r in model.records_of(pm, "sync", modes={"incremental"})
            if r["object_type"] == "Account" and model.live(r["record"])]
    want = [v for r in recs for v in model.violations(r)]
    stored = {r["id"] for r in target}
    batch_ids = {model.typed(b["record"]["Id"], ACCOUNTS.column("id")) for b in batch}
    for row in model.upsert_model([], batch, ACCOUNTS):
        if row["id"] not in stored and row["parent_id"] is not None and row["parent_id"] not in stored | batch_ids:
            want.append(("accounts", row["id"], "foreign_key", "parent_id", row["parent_id"]))
    assert got == sorted(want, key=repr)
