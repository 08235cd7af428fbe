"""Landed API response pages: reading, page chains and records.

Each row of the landed pages table is one response page of one extract (one run of one
source query).  A page body is ``{"totalSize", "done", "nextRecordsUrl", "records": [...]}``,
an error array, or NULL.  A sync follows the chain ``done``/``nextRecordsUrl`` from page 0 to
the terminal page; an export keeps the pages before the first error.

Plan shape: the chain is worked out on a small per-page summary (status, done, next link),
which is shuffled by ``(extract_id, page_no)`` and then combined per extract with partial
aggregation.  Page bodies are never shuffled: only extracts that lose pages and the places of surplus
copies are sent to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import without
from ..session import bound_page_batches, compile_in_parts, materialize

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("sync_mode", T.StringType()),
        T.StructField("window_hours", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The page body as the API sends it.  Records decode to string maps, which keep the
# difference between an absent field (no key) and a JSON null (key with NULL value).
BODY_SCHEMA = T.StructType(
    [
        T.StructField("done", T.BooleanType()),
        T.StructField("nextRecordsUrl", T.StringType()),
        T.StructField("records", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ]
)

SYNC_MODES = ("full", "incremental")
EXTRACT_COLUMNS = ("object_type", "sync_mode", "window_hours", "requested_at", "landed_at")


def load_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed pages with their fixed schema; ``place`` says where each row is stored."""
    bound_page_batches(spark)
    compile_in_parts(spark)
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    return spark.read.schema(PAGE_SCHEMA).parquet(path).select("*", place)


def surplus_pages(pages: DataFrame) -> DataFrame:
    """The ``place`` of every further copy of a page landed more than once; copies agree in every column."""
    page = ["extract_id", "page_no"]
    repeated = pages.groupBy(*page).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).where("n > 1")
    return pages.select(*page, "place").join(repeated, page).where("place <> first").select("place")


# What the chain rule needs from a body; a body that is not a JSON object lands in _corrupt.
_CHAIN_SCHEMA = T.StructType(
    [
        T.StructField("done", T.BooleanType()),
        T.StructField("nextRecordsUrl", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)


def _page_summary(pages: DataFrame, with_counts: bool) -> DataFrame:
    """One small row per landed page row: what the chain rule needs, without the body.

    The body is scanned once for ``done`` and the next link; malformed text and JSON that is
    not an object fall into the corrupt-record column.  Record counts need the full parse
    and are only taken when asked for.
    """
    head = F.from_json("body", _CHAIN_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    is_object = head.isNotNull() & head["_corrupt"].isNull()
    ok = (F.col("status") == 200) & is_object
    cols = [
        "extract_id",
        "page_no",
        *EXTRACT_COLUMNS,
        ok.alias("ok"),
        F.coalesce(head["done"], F.lit(True)).alias("done"),
        (F.coalesce(head["nextRecordsUrl"], F.lit("")) != "").alias("has_next"),
    ]
    if with_counts:
        records = F.from_json("body", BODY_SCHEMA)["records"]
        cols.append(F.when(ok, F.coalesce(F.size(records), F.lit(0))).otherwise(F.lit(0)).alias("n_records"))
    else:
        cols.append(F.lit(0).alias("n_records"))
    return pages.select(*cols)


def _chain_parts(pages: DataFrame, with_counts: bool = False) -> tuple[DataFrame, DataFrame]:
    """Per-page chain facts and the per-extract chain outcome, from raw (not deduplicated) pages.

    The terminal page is the first page that is not a 200 JSON object, has ``done`` true or
    missing, has no next link, or is followed by a missing page number.  Each page row also
    announces its predecessor (``page_no - 1``); one aggregation on ``(extract_id, page_no)``
    then merges landed copies and tells every page whether its successor landed.  Only small
    summary rows are shuffled, spread evenly by page, so one huge extract is no hot spot.
    """
    summary = _page_summary(pages, with_counts).withColumn("_here", F.lit(True))
    announced = pages.select(
        "extract_id", (F.col("page_no") - 1).alias("page_no"), F.lit(True).alias("_successor"))
    merged = summary.unionByName(announced, allowMissingColumns=True).groupBy("extract_id", "page_no").agg(
        *[F.max(c).alias(c) for c in (*EXTRACT_COLUMNS, "ok", "done", "has_next", "n_records")],
        F.max("_here").alias("_here"),
        F.max("_successor").alias("_successor"),
    )
    flagged = merged.where(F.col("_here")).withColumn(
        "ends", ~F.col("ok") | F.col("done") | ~F.col("has_next") | F.col("_successor").isNull()
    )
    terminal = F.min(F.when(F.col("ends"), F.struct("page_no", "ok", "done")))
    per_extract = flagged.groupBy("extract_id").agg(
        *[F.min(c).alias(c) for c in EXTRACT_COLUMNS],
        F.count("*").cast("int").alias("pages_landed"),
        F.max(F.col("page_no") == 0).alias("has_first"),
        F.max("page_no").alias("last_page"),
        terminal.alias("terminal"),
        F.min(F.when(~F.col("ok"), F.col("page_no"))).alias("first_error"),
    )
    status = (
        F.when(~F.col("has_first") | ~F.col("terminal.ok"), F.lit("failed"))
        .when(F.col("terminal.done"), F.lit("complete"))
        .otherwise(F.lit("truncated"))
    )
    per_extract = per_extract.select(
        "extract_id",
        *EXTRACT_COLUMNS,
        "pages_landed",
        "last_page",
        F.col("terminal.page_no").alias("terminal_page"),
        "first_error",
        status.alias("status"),
    )
    return flagged.select("extract_id", "page_no", "n_records"), per_extract


def _kept(page_no: Column, mode: str) -> Column:
    if mode == "sync":
        return (F.col("status") != "failed") & (page_no <= F.col("terminal_page"))
    if mode == "export":
        return F.col("first_error").isNull() | (page_no < F.col("first_error"))
    raise ValueError(f"mode must be 'sync' or 'export', not {mode!r}")


def _cut_extracts(per_extract: DataFrame, mode: str) -> DataFrame:
    """The extracts that lose pages: ``cut_extract`` and the first page number that isn't kept."""
    if mode == "sync":
        first = F.when(F.col("status") == "failed", F.lit(-1)).otherwise(F.col("terminal_page") + 1)
    elif mode == "export":
        first = F.col("first_error")
    else:
        raise ValueError(f"mode must be 'sync' or 'export', not {mode!r}")
    return per_extract.select(F.col("extract_id").alias("cut_extract"), first.alias("cut_from"), "last_page").where(
        "cut_from <= last_page").drop("last_page")


def page_chain_status(pages: DataFrame) -> DataFrame:
    """One row per extract: its chain outcome and the pages and records a sync or export keeps."""
    flagged, per_extract = _chain_parts(pages, with_counts=True)
    joined = flagged.join(per_extract, "extract_id")
    sync = _kept(F.col("page_no"), "sync")
    export = _kept(F.col("page_no"), "export")
    return joined.groupBy("extract_id").agg(
        *[F.first(c).alias(c) for c in ("object_type", "sync_mode", "requested_at", "landed_at")],
        F.first("pages_landed").alias("pages_landed"),
        F.count_if(sync).cast("int").alias("sync_pages"),
        F.count_if(export).cast("int").alias("export_pages"),
        F.sum(F.when(sync, F.col("n_records")).otherwise(0)).cast("bigint").alias("sync_records"),
        F.sum(F.when(export, F.col("n_records")).otherwise(0)).cast("bigint").alias("export_records"),
        F.first("status").alias("status"),
    )


def extract_status(pages: DataFrame) -> DataFrame:
    """One row per extract with its attributes and chain status; no record counts."""
    _, per_extract = _chain_parts(pages)
    return per_extract


def read_pages(pages: DataFrame, mode: str = "sync", with_extract: bool = False) -> DataFrame:
    """One row per source record, in arrival order ``(extract_id, page_no, pos)``.

    ``record`` maps each top-level field to its JSON text (strings unquoted, nested objects
    as compact JSON); a JSON null is a key with a NULL value and an absent field has no key.
    With ``with_extract`` the extract's ``window_hours``, ``requested_at`` and ``landed_at``
    come along.

    Nearly all pages are kept, so only the exceptions are stored and sent to the pages: extracts that
    lose some, and surplus copies.  Bodies stay where they are, however many extracts there are.
    Pages without a ``place`` are numbered, so they must come in the same order whenever they are
    computed.
    """
    if "place" not in pages.columns:
        pages = pages.withColumn("place", F.monotonically_increasing_id())
    _, per_extract = _chain_parts(pages)
    cut = materialize(_cut_extracts(per_extract, mode), "cut_extracts")
    surplus = materialize(surplus_pages(pages).withColumnRenamed("place", "surplus"), "surplus_pages")
    extra = ["window_hours", "requested_at", "landed_at"] if with_extract else []
    body = F.from_json("body", BODY_SCHEMA)
    kept = without(pages, cut, (F.col("extract_id") == F.col("cut_extract")) & (F.col("page_no") >= F.col("cut_from")))
    return (
        without(kept, surplus, F.col("place") == F.col("surplus"))
        .select("extract_id", "page_no", "object_type", "sync_mode", *extra,
                F.posexplode(body["records"]).alias("pos", "record"))
        .select("extract_id", "page_no", F.col("pos").cast("int").alias("pos"), "object_type",
                "sync_mode", "record", *extra)
    )


def sync_records(pages: DataFrame, with_extract: bool = False) -> DataFrame:
    """Records a sync reads from full and incremental extracts."""
    return read_pages(pages.filter(F.col("sync_mode").isin(*SYNC_MODES)), "sync", with_extract)


EXPORT_FIELDS = ("Id", "Name", "FirstName", "LastName", "IsPersonAccount")


def export_rows(records: DataFrame) -> DataFrame:
    """The exported fields of each record, typed, with its metadata object as JSON text."""
    rec = F.col("record")
    flag = F.when(rec["IsPersonAccount"] == "true", True).when(rec["IsPersonAccount"] == "false", False)
    return records.select("extract_id", "page_no", "pos", *(rec[f].alias(f) for f in EXPORT_FIELDS[:4]),
                          flag.alias("IsPersonAccount"), rec["attributes"].alias("attributes"))


def export_json(rows: DataFrame, path: str) -> int:
    """Write export rows as UTF-8 JSON lines, one folder per extract; returns the number of records written.

    A line holds the metadata object as it came and the five fields; nulls are written as null
    and non-ASCII text is written unescaped.
    """
    fields = F.to_json(F.struct(*EXPORT_FIELDS), {"ignoreNullFields": "false"})
    line = F.concat(F.lit('{"attributes":'), F.coalesce("attributes", F.lit("null")), F.lit(","), F.substring(fields, 2, 1 << 30))
    written = Observation("export")
    # no repartition by extract: each task writes its own part files into the extract folders,
    # so one very large export never lands in a single task
    (rows.select("extract_id", line.alias("value")).observe(written, F.count(F.lit(1)).alias("records"))
     .write.partitionBy("extract_id").text(path))
    return written.get["records"]
