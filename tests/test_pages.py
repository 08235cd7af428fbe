"""Page chains and records against the serial page walker of the model."""

import pytest

import model
from compare import normalize
from conftest import data_dir
from propsync import jobs
from propsync.sources import pages as pg

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    return folder, model.page_model(model.load(folder, "api_pages"))


def test_read_pages_sync_and_export(spark, case):
    folder, pm = case
    for mode in ("sync", "export"):
        got = sorted((r.extract_id, r.page_no, r.pos, r.object_type, r.sync_mode, tuple(sorted(r.record.items())))
                     for r in jobs.read_pages(spark, folder, mode).collect())
        want = sorted((r["extract_id"], r["page_no"], r["pos"], r["object_type"], r["sync_mode"],
                       tuple(sorted(r["record"].items()))) for r in model.records_of(pm, mode))
        assert got == want, mode


def test_page_chain_status(spark, case):
    folder, pm = case
    got = {r.extract_id: r for r in jobs.page_chain_status(spark, folder).collect()}
    assert set(got) == set(pm)
    for e, x in pm.items():
        g = got[e]
        n_sync = sum(len(model.decode(x["pages"][n]["body"]).get("records") or []) for n in x["sync"])
        n_export = sum(len(model.decode(x["pages"][n]["body"]).get("records") or []) for n in x["export"])
        assert (g.status, g.pages_landed, g.sync_pages, g.export_pages, g.sync_records, g.export_records) == (
            x["status"], len(x["pages"]), len(x["sync"]), len(x["export"]), n_sync, n_export), e


def test_export_accounts_round_trip(spark, case):
    folder, pm = case
    got = sorted(tuple(normalize(v) for v in r) for r in jobs.export_accounts(spark, folder).collect())
    want = []
    for r in model.records_of(pm, "export", modes={"export"}):
        rec = r["record"]
        attrs = model.decode(rec.get("attributes")) if rec.get("attributes") else None
        flag = {"true": True, "false": False}.get(rec.get("IsPersonAccount"))
        want.append((r["extract_id"], r["page_no"], r["pos"], rec.get("Id"), rec.get("Name"), rec.get("FirstName"),
                     rec.get("LastName"), flag, attrs.get("type") if attrs else None))
    assert got == sorted(want)


def test_sync_counts(spark, case):
    folder, pm = case
    got = {r.extract_id: (r.fetched, r.after_deleted, r.distinct_ids) for r in jobs.sync_counts(spark, folder).collect()}
    want = {}
    recs = model.records_of(pm, "sync", modes={"full", "incremental"})
    for e, x in pm.items():
        if x["sync_mode"] not in ("full", "incremental"):
            continue
        mine = [r["record"] for r in recs if r["extract_id"] == e]
        alive = [r for r in mine if model.live(r)]
        want[e] = (len(mine), len(alive), len({r.get("Id") for r in alive if r.get("Id") is not None}))
    assert got == want


def test_few_page_bodies_are_held_at_once(spark, tmp_path):
    spark.conf.unset("spark.sql.parquet.columnarReaderBatchSize")
    spark.createDataFrame([], pg.PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages")
    pg.load_pages(spark, f"{tmp_path}/pages")
    # a body may take a megabyte
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 100
