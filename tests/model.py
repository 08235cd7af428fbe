"""A row-by-row model of the sync, written independently of Spark, for checking the jobs.

It follows the target database's behaviour literally: pages are walked one by one,
records are decoded with Python's json module, values are converted with ``decimal``, and
upserts are applied one record at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from propsync.catalog import SPECS, BY_OBJECT

NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TS = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?"
                r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$")


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def text_of(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return str(value)


def decode(body):
    """A body as a dict, or None when it is not a JSON object."""
    if body is None:
        return None
    try:
        obj = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def page_model(pages: list[dict]):
    """Per extract: chain status and kept pages for sync and export, like a serial page walker."""
    unique = {}
    for p in pages:
        unique.setdefault((p["extract_id"], p["page_no"]), p)
    by_extract: dict[int, dict[int, dict]] = {}
    for (e, n), p in unique.items():
        by_extract.setdefault(e, {})[n] = p
    out = {}
    for e, pgs in by_extract.items():
        sync_kept, status = [], "failed"
        n = 0
        while n in pgs:
            p = pgs[n]
            body = decode(p["body"])
            if p["status"] != 200 or body is None:
                status = "failed"
                break
            done = body.get("done")
            done = True if done is None else done
            nxt = body.get("nextRecordsUrl") or ""
            sync_kept.append(n)
            if done is True or not nxt or (n + 1) not in pgs:
                status = "complete" if done is True else "truncated"
                break
            n += 1
        if status == "failed":
            sync_kept = []
        errors = [k for k, p in pgs.items() if p["status"] != 200 or decode(p["body"]) is None]
        first_error = min(errors) if errors else None
        export_kept = sorted(k for k in pgs if first_error is None or k < first_error)
        first = pgs[min(pgs)]
        out[e] = dict(pages=pgs, status=status, sync=sync_kept, export=export_kept, object_type=first["object_type"],
                      sync_mode=first["sync_mode"], requested_at=first["requested_at"], landed_at=first["landed_at"],
                      window_hours=first["window_hours"])
    return out


def records_of(model, mode: str = "sync", modes=None) -> list[dict]:
    rows = []
    for e in sorted(model):
        x = model[e]
        if modes and x["sync_mode"] not in modes:
            continue
        for n in x[mode]:
            body = decode(x["pages"][n]["body"])
            for pos, rec in enumerate(body.get("records") or []):
                rows.append(dict(extract_id=e, page_no=n, pos=pos, object_type=x["object_type"],
                                 sync_mode=x["sync_mode"], landed_at=x["landed_at"],
                                 requested_at=x["requested_at"],
                                 record={k: text_of(v) for k, v in rec.items()}))
    return rows


def live(rec: dict) -> bool:
    return "IsDeleted" not in rec or rec["IsDeleted"] == "false"


def instant(text):
    if text is None:
        return None
    m = TS.match(text)
    if not m:
        return None
    date, hh, mm, ss, frac, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{date}T{hh}:{mm}:{ss or '00'}")
    except ValueError:
        return None
    if frac:
        base += dt.timedelta(microseconds=int((frac + "000000")[:6]))
    if zone and zone != "Z":
        digits = zone[1:].replace(":", "")
        off = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        base = base - off if zone[0] == "+" else base + off
    return base


def typed(text, col):
    """Source text to the column's Python value, the way the target database converts it."""
    if text is None:
        return None
    t = col.type_name
    if t == "string":
        n = col.max_length
        if n is not None and len(text) > n and len(text.rstrip(" ")) <= n:
            return text[:n]
        return text
    if t == "int" or t.startswith("decimal"):
        if not NUMBER.match(text):
            return None
        try:
            d = Decimal(text.strip())
        except InvalidOperation:
            return None
        if t == "int":
            v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
            return v if -(2 ** 31) <= v < 2 ** 31 else None
        p, s = (int(x) for x in t[8:-1].split(","))
        v = d.quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
        return v if abs(v) < Decimal(10) ** (p - s) else None
    if t == "boolean":
        return {"true": True, "false": False}.get(text)
    if t == "date":
        if not DATE.match(text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if t == "timestamp_ntz":
        return instant(text)
    raise TypeError(t)


def domain_rule(text, col):
    if text is None:
        return None
    t = col.type_name
    if t == "string":
        if col.max_length is not None and len(text.rstrip(" ")) > col.max_length:
            return "too_long"
        return None
    if t == "int" or t.startswith("decimal"):
        if not NUMBER.match(text):
            return "unparseable"
        return "overflow" if typed(text, col) is None else None
    return "unparseable" if typed(text, col) is None else None


def violations(row: dict, rules=("null_key", "missing_field", "not_null", "domain")) -> list[tuple]:
    """(table, id, rule, column, value) for one record."""
    spec = BY_OBJECT[row["object_type"]]
    rec = row["record"]
    rid = rec.get("Id")
    out = []
    if "null_key" in rules and rid is None:
        out.append((spec.name, rid, "null_key", "id", None))
    if "missing_field" in rules:
        out += [(spec.name, rid, "missing_field", c.name, None) for c in spec.mapped_columns if c.source not in rec]
    if "not_null" in rules:
        out += [(spec.name, rid, "not_null", c.name, None) for c in spec.required_columns
                if c.mapped and typed(rec.get(c.source), c) is None]
    if "domain" in rules:
        for c in spec.mapped_columns:
            r = domain_rule(rec.get(c.source), c)
            if r:
                out.append((spec.name, rid, r, c.name, rec.get(c.source)))
    return out


def table_row(rec: dict, spec) -> dict:
    row = {}
    for c in spec.columns:
        if c.mapped:
            row[c.name] = typed(rec.get(c.source), c)
        else:
            row[c.name] = False if c.default == "false" else None
    return row


def upsert_model(target: list[dict], batch: list[dict], spec, policy: str = "updates") -> list[dict]:
    """Apply records one by one: update columns on conflict, whole row on insert."""
    rows = [dict(r) for r in target]
    index: dict[str, list[int]] = {}
    for i, r in enumerate(rows):
        if r["id"] is not None:
            index.setdefault(r["id"], []).append(i)
    mapped = [c.name for c in spec.mapped_columns if c.name != "id"]
    for b in batch:
        new = table_row(b["record"], spec)
        key = new["id"]
        if key is None:
            continue
        if key in index:
            cols = mapped if policy == "all_columns" else list(spec.update_columns)
            for i in index[key]:
                if policy == "newer_only":
                    old, nd = rows[i]["last_modified_date"], new["last_modified_date"]
                    if not (old is None or (nd is not None and nd > old)):
                        continue
                for c in cols:
                    rows[i][c] = new[c]
        else:
            rows.append(new)
            index[key] = [len(rows) - 1]
    return rows


def newer_only_model(target: list[dict], batch: list[dict], spec) -> list[dict]:
    """Per key the newest version wins (ties to the later arrival, NULL dates lose); a stored
    row takes it only when it is strictly newer or the stored date is NULL."""
    rows = [dict(r) for r in target]
    groups: dict[str, list[dict]] = {}
    for b in batch:
        new = table_row(b["record"], spec)
        if new["id"] is not None:
            groups.setdefault(new["id"], []).append(new)
    stored = {r["id"] for r in rows if r["id"] is not None}
    for key, versions in groups.items():
        winner = None
        for v in versions:  # arrival order; later wins ties
            if winner is None or _newer_or_equal(v["last_modified_date"], winner["last_modified_date"]):
                winner = v
        if key in stored:
            for r in rows:
                if r["id"] == key and (r["last_modified_date"] is None or (
                        winner["last_modified_date"] is not None
                        and winner["last_modified_date"] > r["last_modified_date"])):
                    for c in spec.update_columns:
                        r[c] = winner[c]
        else:
            row = dict(versions[0])
            for c in spec.update_columns:
                row[c] = winner[c]
            rows.append(row)
    return rows


def _newer_or_equal(a, b) -> bool:
    if a is None:
        return b is None
    return b is None or a >= b


def gate_model(recs: list[dict], spec, tables: dict[str, list[dict]]) -> int:
    """Number of violations that block a batch: record rules plus references of inserted rows."""
    count = sum(len(violations(r)) for r in recs)
    ids = {r["id"] for r in tables[spec.name] if r["id"] is not None}
    batch = [r for r in recs if r["record"].get("Id") is not None]
    batch_ids = {table_row(r["record"], spec)["id"] for r in batch}
    fk_cols = [fk for fk in spec.foreign_keys if spec.column(fk.column).mapped]
    for row in upsert_model([], batch, spec):
        if row["id"] in ids:
            continue
        for fk in fk_cols:
            v = row[fk.column]
            if v is None:
                continue
            parents = {r["id"] for r in tables[fk.parent]}
            if fk.parent == spec.name:
                parents |= batch_ids
            if v not in parents:
                count += 1
    return count


def merge_counts(recs: list[dict], spec, table: list[dict]) -> tuple[int, int]:
    ids = {r["id"] for r in table if r["id"] is not None}
    keys = {table_row(r["record"], spec)["id"] for r in recs if r["record"].get("Id") is not None}
    return len(keys - ids), len(keys & ids)


def stream_model(pm, tables: dict[str, list[dict]]):
    """Apply every sync extract in extract_id order; returns outcomes and final tables."""
    tables = {k: [dict(r) for r in v] for k, v in tables.items()}
    out = {}
    recs_all = records_of(pm, "sync", modes={"full", "incremental"})
    by_extract: dict[int, list[dict]] = {}
    for r in recs_all:
        by_extract.setdefault(r["extract_id"], []).append(r)
    for e in sorted(pm):
        x = pm[e]
        if x["sync_mode"] not in ("full", "incremental"):
            continue
        spec = BY_OBJECT[x["object_type"]]
        if x["status"] == "failed":
            out[e] = (spec.name, "failed", 0, 0, 0)
            continue
        recs = [r for r in by_extract.get(e, []) if live(r["record"])]
        if not recs:
            out[e] = (spec.name, "empty", 0, 0, 0)
            continue
        bad = gate_model(recs, spec, tables)
        if bad:
            out[e] = (spec.name, "rejected", 0, 0, bad)
            continue
        ins, upd = merge_counts(recs, spec, tables[spec.name])
        tables[spec.name] = upsert_model(tables[spec.name], recs, spec)
        out[e] = (spec.name, "merged", ins, upd, 0)
    return out, tables


def run_tables_model(batches: dict, tables: dict[str, list[dict]]):
    """Parent-first per-table sync with stop at the first failing table."""
    tables = {k: [dict(r) for r in v] for k, v in tables.items()}
    out = {}
    stopped = False
    for spec in SPECS:
        recs, failed = batches.get(spec.name, (None, False))
        if stopped:
            out[spec.name] = ("not_run", 0, 0, 0, 0, len(tables[spec.name]))
            continue
        if failed:
            out[spec.name] = ("failed", 0, 0, 0, 0, len(tables[spec.name]))
            stopped = True
            continue
        if not recs:
            out[spec.name] = ("no_records", 0, 0, 0, 0, len(tables[spec.name]))
            continue
        bad = gate_model(recs, spec, tables)
        if bad:
            out[spec.name] = ("failed", len(recs), 0, 0, bad, len(tables[spec.name]))
            stopped = True
            continue
        ins, upd = merge_counts(recs, spec, tables[spec.name])
        tables[spec.name] = upsert_model(tables[spec.name], recs, spec)
        out[spec.name] = ("committed", len(recs), ins, upd, 0, len(tables[spec.name]))
    return out, tables
