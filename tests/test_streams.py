"""Streaming monitors against the same numbers computed from the model."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import model
from conftest import data_dir
from propsync import jobs

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    return folder, model.page_model(model.load(folder, "api_pages"))


def test_stream_change_counts(spark, case):
    folder, pm = case
    recs = model.records_of(pm, "sync", modes={"full", "incremental"})
    want = {}
    for e, x in pm.items():
        if x["sync_mode"] not in ("full", "incremental"):
            continue
        hour = x["landed_at"].replace(minute=0, second=0, microsecond=0)
        w = want.setdefault((x["object_type"], hour), [0, 0, 0])
        w[0] += 1
        w[1] += x["status"] == "failed"
        w[2] += sum(1 for r in recs if r["extract_id"] == e)
    got = {(r.object_type, r.hour): [r.extracts, r.failed, r.records]
           for r in jobs.stream_change_counts(spark, folder, state=tempfile.mkdtemp()).collect()}
    assert got == want


def test_stream_latest_changes(spark, case):
    folder, pm = case
    newest = {}
    for r in model.records_of(pm, "sync", modes={"full", "incremental"}):
        rec = r["record"]
        lmd = model.instant(rec.get("LastModifiedDate"))
        if r["object_type"] != "Account" or not model.live(rec) or rec.get("Id") is None or lmd is None:
            continue
        key = (lmd, (r["extract_id"], r["page_no"], r["pos"]))
        if rec["Id"] not in newest or key > newest[rec["Id"]][0]:
            newest[rec["Id"]] = (key, rec.get("Name"))
    top = sorted(newest.items(), key=lambda kv: (-kv[1][0][0].timestamp(), kv[0]))[:5]
    want = [(i + 1, k, v[1], v[0][0]) for i, (k, v) in enumerate(top)]
    got = [tuple(r) for r in jobs.stream_latest_changes(spark, folder, state=tempfile.mkdtemp()).orderBy("rank").collect()]
    assert got == want


def test_stream_constraint_monitor(spark, case):
    folder, pm = case
    want = {}
    for r in model.records_of(pm, "sync", modes={"full", "incremental"}):
        if not model.live(r["record"]):
            continue
        for v in model.violations(r, ("missing_field", "not_null", "domain")):
            w = want.setdefault((r["landed_at"].date(), v[0], v[2]), [0, set()])
            w[0] += 1
            w[1].add((r["extract_id"], r["page_no"], r["pos"]))
    want = {k: (n, len(s)) for k, (n, s) in want.items()}
    got = {(r.day, r.table, r.rule): (r.violations, r.records)
           for r in jobs.stream_constraint_monitor(spark, folder, state=tempfile.mkdtemp()).collect()}
    assert got == want


def _folder_with_pages(tmp_path, parts):
    """A data folder whose landed pages are a folder of part files."""
    folder = tmp_path / "data" / "api_pages.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in parts.items():
        pq.write_table(table, folder / f"part-{name}.parquet")
    return str(tmp_path / "data")


MONITORS = ["stream_change_counts", "stream_latest_changes", "stream_constraint_monitor"]


@pytest.mark.parametrize("name", MONITORS)
def test_pages_in_folders_and_in_several_goes(spark, tmp_path, name):
    """A folder of part files, whose extracts land in two goes, gives what one file gives."""
    source = data_dir("sf0.01")
    table = pq.read_table(os.path.join(source, "api_pages.parquet"))
    first = pc.equal(table.column("page_no"), 0)
    state = str(tmp_path / "state")
    job = getattr(jobs, name)
    job(spark, _folder_with_pages(tmp_path, {0: table.filter(first)}), state=state).collect()
    got = job(spark, _folder_with_pages(tmp_path, {1: table.filter(pc.invert(first))}), state=state).collect()
    want = job(spark, source, state=tempfile.mkdtemp()).collect()
    assert want and sorted(got) == sorted(want)
