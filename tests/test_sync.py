"""Full, incremental and streamed syncs against sequential models."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import model
from compare import normalize
from conftest import data_dir
from propsync import jobs
from propsync.catalog import SPECS
from propsync.sources.pages import PAGE_SCHEMA

SCALES = ["sf0.001", "odd", "sf0.01"]


def _tables(folder):
    return {s.name: model.load(folder, s.name) for s in SPECS}


def _rows(rows, cols):
    return sorted((tuple(normalize(r[c]) for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_full_sync(spark, scale):
    folder = data_dir(scale)
    pm = model.page_model(model.load(folder, "api_pages"))
    recs = model.records_of(pm, "sync")
    batches = {}
    for spec in SPECS:
        fulls = [e for e, x in pm.items() if x["sync_mode"] == "full" and x["object_type"] == spec.object_type]
        if fulls:
            e = max(fulls)
            batches[spec.name] = ([r for r in recs if r["extract_id"] == e and model.live(r["record"])],
                                  pm[e]["status"] == "failed")
    want, _ = model.run_tables_model(batches, _tables(folder))
    got = {r.table: (r.outcome, r.fetched, r.inserted, r.updated, r.violations, r.rows_after)
           for r in jobs.full_sync(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_sync_wide_window(spark, scale):
    folder = data_dir(scale)
    pm = model.page_model(model.load(folder, "api_pages"))
    now, hours = dt.datetime(2024, 9, 1), 24 * 60
    cutoff = now - dt.timedelta(hours=hours)
    recs = [r for r in model.records_of(pm, "sync", modes={"full", "incremental"})
            if r["requested_at"] <= now and model.live(r["record"])
            and (model.instant(r["record"].get("LastModifiedDate")) or dt.datetime.min) > cutoff]
    batches = {s.name: ([r for r in recs if r["object_type"] == s.object_type], False) for s in SPECS}
    want, _ = model.run_tables_model(batches, _tables(folder))
    got = {r.table: (r.outcome, r.fetched, r.inserted, r.updated, r.violations, r.rows_after)
           for r in jobs.incremental_sync(spark, folder, hours=hours, now=now).collect()}
    assert got == want


def test_incremental_sync_continues_from_full_sync(spark, tmp_path):
    """With a shared state folder the second sync starts from the tables that the first one committed."""
    folder, state = tmp_path / "data", str(tmp_path / "state")
    folder.mkdir()
    # no stored tables: both syncs start empty unless they continue
    shutil.copy(os.path.join(data_dir("sf0.01"), "api_pages.parquet"), folder)
    full = jobs.full_sync(spark, str(folder), state=state).first()
    then = jobs.incremental_sync(spark, str(folder), state=state).first()
    alone = jobs.incremental_sync(spark, str(folder)).first()
    assert full.table == then.table == alone.table == "accounts"
    assert full.rows_after == full.inserted > 0
    assert then.rows_after == full.rows_after + then.inserted
    assert alone.rows_after == alone.inserted
