"""Erase requested records from the landed pages, so that nothing built from them brings the data back."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import lookup, with_exceptions, without
from ..session import materialize

BLANKS = re.compile(r"[ \t\r\n]*")
IDS = "struct<records:array<struct<Id:string>>>"


def without_records(body: str, positions: set[int]) -> str:
    """The JSON text of a page without the records at the given positions; all other text stays as it is."""
    read = json.JSONDecoder().raw_decode
    skip = lambda at: BLANKS.match(body, at).end()
    at = skip(skip(0) + 1)
    while body[at] == '"':
        key, at = read(body, at)
        at = skip(skip(at) + 1)
        if key == "records" and body[at] == "[":
            first, kept, at = at + 1, [], skip(at + 1)
            number = 0
            while body[at] != "]":
                start, (_, at) = at, read(body, at)
                if number not in positions:
                    kept.append(body[start:at])
                number, at = number + 1, skip(at)
                if body[at] == ",":
                    at = skip(at + 1)
            return body[:first] + ",".join(kept) + body[at:]
        at = skip(read(body, at)[1])
        if body[at] == ",":
            at = skip(at + 1)
    return body


def _requested(records: DataFrame, requests: DataFrame) -> DataFrame:
    """The distinct ``object_type`` and ``id`` of ``records`` that some request names in full or by its first 15 characters."""
    wanted = requests.select("object_type", F.trim("record_id").alias("wanted")).where("wanted <> ''").distinct()
    ids = records.where("id is not null").select("object_type", "id").distinct()
    names = ids.select("object_type", "id", F.explode(F.array_distinct(F.array("id", F.substring("id", 1, 15)))).alias("wanted"))
    return names.join(wanted, ["object_type", "wanted"], "left_semi").select("object_type", "id").distinct()


def erase_records(pages: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All pages without the requested records, and per page that loses some the ids ``erased`` and ``kept``.

    ``pages`` have a ``place``, as from ``load_pages``.  Every page whose body is a JSON object with a
    ``records`` array is searched, whatever its status or place in the page chain.  Requests are
    matched with distinct ids, so a record that most pages hold is looked up once.  Ids are listed
    in page order, null for a record without one.
    """
    # stored, so that bodies are parsed once
    found = materialize(pages.select("place", "extract_id", "page_no", "object_type", F.from_json("body", IDS)["records"].alias("records"))
                        .where("records is not null"), "page_ids")
    records = found.select("place", "object_type", F.posexplode("records").alias("position", "record")).select("place", "object_type", "position", "record.Id")
    gone = materialize(_requested(records, requests), "erased_ids")
    key = F.concat_ws(" ", "object_type", "id")
    hits = lookup(records.where("id is not null").select("place", "position", key.alias("key")), gone.select(key.alias("key")), "key")
    lost = materialize(hits.groupBy("place").agg(F.collect_set("position").alias("positions")), "erased_positions")

    @F.pandas_udf("string")
    def cut(bodies: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series([without_records(b, set(p)) for b, p in zip(bodies, positions)], dtype=object)

    # only pages that lose records pass through Python; bodies stay where they are
    columns = [c for c in pages.columns if c != "place"]
    untouched = without(pages, lost.select(F.col("place").alias("changed")), F.col("place") == F.col("changed"))
    cleaned = untouched.select(*columns).unionByName(
        with_exceptions(pages, lost, "place").withColumn("body", cut("body", "positions")).select(*columns))
    own = lambda keep: F.transform(F.filter("numbered", lambda r: F.array_contains("positions", r["position"]) != F.lit(keep)), lambda r: r["id"])
    numbered = F.transform("records", lambda r, i: F.struct(i.alias("position"), r["Id"].alias("id")))
    changed = (found.join(lost, "place").withColumn("numbered", numbered)
               .select("extract_id", "page_no", own(False).alias("erased"), own(True).alias("kept")).dropDuplicates(["extract_id", "page_no"]))
    return cleaned, changed
