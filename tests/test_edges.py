"""Edge cases of the sync rules on small hand-built inputs.

All records, ids and pages below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from propsync.catalog import ACCOUNTS, OBJEKTS, OWNER_RELATIONSHIPS, UNITS
from propsync.functions.values import parse_instant
from propsync.operators import conform, deletes, ownership, rollups
from propsync.sources import pages as pg

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def full_record(spec, **values):
    """A made-up source record carrying every mapped field (NULL unless given)."""
    rec = {"attributes": {"type": spec.object_type, "url": "/x"}}
    rec.update({f: None for f in spec.source_fields})
    rec.update({"Name": "n", "OwnerId": "U00000000000000001", "CreatedById": "U00000000000000001",
                "CreatedDate": "2024-01-01T00:00:00.000+0000", "LastModifiedById": "U00000000000000001",
                "LastModifiedDate": "2024-01-01T00:00:00.000+0000"})
    if spec is UNITS:
        rec["Objekt__c"] = "O00000000000000001"
    rec.update(values)
    return rec


def pages_df(spark, pages):
    """Made-up landed pages: (extract_id, page_no, status, body dict or text, object_type)."""
    rows = []
    for e, n, status, body, obj in pages:
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((e, n, obj, "incremental", 24, T0, T0, status, text))
    return spark.createDataFrame(rows, pg.PAGE_SCHEMA)


def records_df(spark, spec, recs, extract_id=1):
    return pg.read_pages(pages_df(spark, [(extract_id, 0, 200, {"done": True, "records": recs}, spec.object_type)]))


def table(spark, spec, rows):
    full = [tuple(r.get(c) for c in spec.column_names) for r in rows]
    return spark.createDataFrame(full, spec.schema)


def test_strip_metadata_prefix_rule(spark):
    recs = records_df(spark, ACCOUNTS, [{"attributes": {"a": 1}, "attributesX": 1, "Attributes": 2, "Id": "A"}])
    keys = conform.strip_metadata(recs).first().record.keys()
    assert sorted(keys) == ["Attributes", "Id"]


def test_chain_without_next_link_and_error_page(spark):
    rec = [{"Id": "A1"}]
    df = pages_df(spark, [
        (1, 0, 200, {"done": False, "records": rec}, "Account"),
        (2, 0, 200, {"done": False, "nextRecordsUrl": "/n", "records": rec}, "Account"),
        (2, 1, 500, '[{"message": "made-up error"}]', "Account"),
    ])
    status = {r.extract_id: r for r in pg.page_chain_status(df).collect()}
    assert status[1].status == "truncated" and status[1].sync_records == 1
    assert status[2].status == "failed" and status[2].sync_records == 0 and status[2].export_pages == 1
    assert {r.extract_id for r in pg.read_pages(df, "sync").collect()} == {1}
    assert [(r.extract_id, r.page_no) for r in pg.read_pages(df, "export").collect()] == [(1, 0), (2, 0)]


def test_cutoff_is_strict(spark):
    now = dt.datetime(2024, 3, 2, 0, 0, 0, 400000)
    recs = [full_record(ACCOUNTS, Id="A1", LastModifiedDate="2024-03-01T00:00:00.000+0000"),
            full_record(ACCOUNTS, Id="A2", LastModifiedDate="2024-03-01T00:00:00.001+0000"),
            full_record(ACCOUNTS, Id="A3", LastModifiedDate="2024-03-01T01:00:00.000+0100")]
    kept = conform.modified_since(records_df(spark, ACCOUNTS, recs), now, 24).collect()
    assert sorted(r.record["Id"] for r in kept) == ["A2"]


def test_activity_bounds(spark):
    d = dt.date(2024, 6, 30)
    rels = table(spark, OWNER_RELATIONSHIPS, [
        dict(id="R1", start_date__c=d, end_date__c=dt.date(2025, 1, 1)),
        dict(id="R2", start_date__c=dt.date(2024, 1, 1), end_date__c=d),
        dict(id="R3", start_date__c=dt.date(2024, 1, 1), end_date__c=None),
        dict(id="R4", start_date__c=None, end_date__c=None),
        dict(id="R5", start_date__c=dt.date(2024, 7, 1), end_date__c=dt.date(2024, 1, 1)),
    ])
    strict = {r.id: r.active for r in ownership.active_ownership(rels, d, open_ended=False).collect()}
    open_ = {r.id: r.active for r in ownership.active_ownership(rels, d, open_ended=True).collect()}
    assert strict == {"R1": True, "R2": True, "R3": False, "R4": False, "R5": False}
    assert open_ == {"R1": True, "R2": True, "R3": True, "R4": False, "R5": False}


def test_building_without_children(spark):
    objekts = table(spark, OBJEKTS, [dict(id="O1", name="b")])
    units = table(spark, UNITS, [])
    contracts = spark.createDataFrame([], "id string, objekt__c string, contract_type string, end_date date")
    counts = rollups.rollup_unit_counts(objekts, units).first()
    ends = rollups.rollup_contract_end(objekts, contracts).first()
    assert (counts.apartment_unit__c, counts.gewerbeeinheiten__c, counts.stellplatze__c) == (0, 0, 0)
    assert ends.vertragsende_letzter_sev_vertrag__c is None


def test_cascade_and_restrict(spark):
    requests = spark.createDataFrame(
        [(1, "Objekt__c", "O1"), (2, "Account", "A1"), (3, "Account", "A2")],
        "request_id bigint, object_type string, record_id string")
    objekts = table(spark, OBJEKTS, [dict(id="O1", name="b"), dict(id="O2", name="c", hausmeister__c="A1")])
    units = table(spark, UNITS, [dict(id="U1", objekt__c="O1"), dict(id="U2", objekt__c="O2")])
    rels = table(spark, OWNER_RELATIONSHIPS, [dict(id="R1", unit__c="U1"), dict(id="R2", parent_objekt__c="O1"),
                                              dict(id="R3", unit__c="U2", owner__c="A2")])
    accounts = table(spark, ACCOUNTS, [dict(id="A1", name="x"), dict(id="A2", name="y")])
    removed, kept = deletes.cascade(requests, objekts, units, rels)
    assert {(r.table, r.id, r.cause) for r in removed.collect()} == {
        ("objekts", "O1", "requested"), ("units", "U1", "cascade"),
        ("owner_relationships", "R1", "cascade"), ("owner_relationships", "R2", "cascade")}
    blockers = deletes.restrict(requests, accounts, kept["objekts"], kept["owner_relationships"]).collect()
    assert {(r.table, r.id, r.column, r.account_id) for r in blockers} == {
        ("objekts", "O2", "hausmeister__c", "A1"), ("owner_relationships", "R3", "owner__c", "A2")}
    result, after = deletes.apply_requests(requests, accounts, objekts, units, rels)
    assert {r.request_id: r.outcome for r in result.collect()} == {1: "deleted", 2: "blocked", 3: "blocked"}
    assert after["accounts"].count() == 2 and after["units"].count() == 1


def test_overlaps_match_all_pairs_check(spark):
    """Made-up periods with shared start days, open ends, one-day periods and reversed ranges."""
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(150):
        start = None if i % 37 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(0, 900, 30))
        end = None if i % 5 == 0 else (start or dt.date(2021, 1, 1)) + dt.timedelta(days=rnd.randrange(-40, 400))
        rows.append(dict(id=f"R{i:03d}", unit__c=None if i % 41 == 0 else f"U{i % 4}", owner__c=f"A{i % 3}",
                         start_date__c=start, end_date__c=end))
    got = sorted(tuple(r) for r in ownership.ownership_overlaps(table(spark, OWNER_RELATIONSHIPS, rows)).collect())

    want = []
    ok = [r for r in rows if r["unit__c"] and r["start_date__c"]
          and (r["end_date__c"] is None or r["end_date__c"] >= r["start_date__c"])]
    for a in ok:
        for b in ok:
            if a["unit__c"] != b["unit__c"] or a["id"] >= b["id"]:
                continue
            lo = max(a["start_date__c"], b["start_date__c"])
            ends = [e for e in (a["end_date__c"], b["end_date__c"]) if e is not None]
            hi = min(ends) if ends else None
            if hi is None or lo <= hi:
                want.append((a["unit__c"], a["id"], b["id"], lo, hi, a["owner__c"] == b["owner__c"]))
    assert got == sorted(want)
    assert len(want) > 100


def test_accounts_that_stay_protect_their_parents(spark):
    parents = {"c0": None, "c1": "c0", "c2": "c1", "c3": "c2", "c4": "c3", "r1": "r2", "r2": "r1", "s": "s", "q1": "q2", "q2": "q1", "free": "c4"}
    accounts = table(spark, ACCOUNTS, [{"id": i, "parent_id": p} for i, p in parents.items()])
    objekts = table(spark, OBJEKTS, [{"id": "o", "eigentumer__c": "c4", "hausmeister__c": "q1"}])
    requests = spark.createDataFrame([(n, "Account", i) for n, i in enumerate(parents)], "request_id long, object_type string, record_id string")
    result, kept = deletes.apply_requests(requests, accounts, objekts, table(spark, UNITS, []), table(spark, OWNER_RELATIONSHIPS, []))
    outcome = {r.record_id: r.outcome for r in result.collect()}
    stay = {"c0", "c1", "c2", "c3", "c4", "q1", "q2"}
    assert outcome == {i: "blocked" if i in stay else "deleted" for i in parents}
    assert {r.id for r in kept["accounts"].collect()} == stay


def test_instants_in_utc_and_elsewhere(spark):
    expected = {
        "2024-01-02T03:04:05.678+0000": "2024-01-02 03:04:05.678", "2024-01-02 03:04:05Z": "2024-01-02 03:04:05",
        "2024-01-02T03:04:05+00:00": "2024-01-02 03:04:05", "2024-01-02T03:04:05.1234567Z": "2024-01-02 03:04:05.123456",
        "2024-01-02T03:04:05+01:30": "2024-01-02 01:34:05", "2024-01-02T03:04": "2024-01-02 03:04:00",
        "2024-02-30T03:04:05Z": None, "2024-01-02T24:00:00Z": None, "2024-01-02": None,
    }
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        texts = spark.createDataFrame([(t,) for t in expected], "t string")
        got = {r.t: r.i for r in texts.select("t", parse_instant(F.col("t")).cast("string").alias("i")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == expected


def test_record_rules_are_kept_compilable(spark, tmp_path):
    path = str(tmp_path / "pages")
    pages_df(spark, [(1, 0, 200, {"done": True, "records": []}, "Account")]).write.parquet(path)
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    pg.load_pages(spark, path)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
