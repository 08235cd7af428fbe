"""Continuous monitors over landed pages: extract counts, latest changes, violations.

Each monitor keeps small facts per extract and folds them into its result when asked.  An
extract's facts are found again whenever more of its pages land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import ACCOUNTS
from ..functions.ranking import ranked, top_k_per_group
from ..functions.values import parse_instant
from ..operators import checks
from ..operators.conform import not_deleted
from ..sources import pages as pg

EXTRACT_FACTS = T.StructType([
    T.StructField("extract_id", T.LongType()), T.StructField("object_type", T.StringType()),
    T.StructField("hour", T.TimestampNTZType()), T.StructField("failed", T.BooleanType()),
    T.StructField("records", T.LongType()),
])
LATEST = T.StructType([
    T.StructField("extract_id", T.LongType()), T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("last_modified", T.TimestampNTZType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
])
VIOLATION_COUNTS = T.StructType([
    T.StructField("extract_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("table", T.StringType()),
    T.StructField("rule", T.StringType()), T.StructField("violations", T.LongType()), T.StructField("records", T.LongType()),
])


def extract_facts(pages: DataFrame) -> DataFrame:
    """Per extract: landing hour, failed flag and records a sync keeps."""
    records = pg.read_pages(pages, "sync").groupBy("extract_id").agg(F.count(F.lit(1)).alias("records"))
    return pg.extract_status(pages).join(records, "extract_id", "left").select(
        "extract_id", "object_type", F.date_trunc("hour", "landed_at").cast("timestamp_ntz").alias("hour"),
        (F.col("status") == "failed").alias("failed"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def change_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("object_type", "hour").agg(
        F.count_distinct("extract_id").alias("extracts"),
        F.count_if("failed").alias("failed"),
        F.sum("records").cast("bigint").alias("records"),
    )


def _newest(versions: DataFrame, *group: str) -> DataFrame:
    """The newest version of each id, ties to the last arrival."""
    fields = ("extract_id", "name", "last_modified", "page_no", "pos")
    newest = versions.groupBy("id", *group).agg(
        F.max_by(F.struct(*fields), F.struct("last_modified", "extract_id", "page_no", "pos")).alias("v"))
    return newest.select("id", *(F.col(f"v.{f}").alias(f) for f in fields))


def extract_latest(pages: DataFrame, k: int = 5) -> DataFrame:
    """Per extract the ``k`` accounts with the newest change.

    An account among the newest of all is among the newest of the extract that holds its last change.
    """
    rec = F.col("record")
    records = pg.read_pages(pages.where(F.col("object_type") == ACCOUNTS.object_type), "sync").where(
        not_deleted(rec) & rec["Id"].isNotNull())
    versions = records.select("extract_id", rec["Id"].alias("id"), rec["Name"].alias("name"),
                              parse_instant(rec["LastModifiedDate"]).alias("last_modified"), "page_no", "pos")
    newest = _newest(versions.where(F.col("last_modified").isNotNull()), "extract_id")
    return top_k_per_group(newest, ["extract_id"], [F.col("last_modified").desc(), F.col("id").asc()], k).select(*LATEST.names)


def latest_changes(found: DataFrame, k: int = 5) -> DataFrame:
    top = _newest(found).select("id", "name", "last_modified")
    return ranked(top, [F.col("last_modified").desc(), F.col("id").asc()], k)


def extract_violations(pages: DataFrame) -> DataFrame:
    """Violations of the records of each extract, per landing day, table and rule."""
    records = pg.read_pages(pages, "sync", with_extract=True).where(not_deleted(F.col("record")))
    found = checks.incoming_violations(records, ("missing_field", "not_null", "domain"),
                                       keep=("extract_id", "page_no", "pos", "landed_at"))
    return found.groupBy("extract_id", F.to_date("landed_at").alias("day"), "table", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("page_no", "pos").alias("records"))


def violation_counts(found: DataFrame) -> DataFrame:
    return found.groupBy("day", "table", "rule").agg(
        F.sum("violations").cast("bigint").alias("violations"), F.sum("records").cast("bigint").alias("records"))
