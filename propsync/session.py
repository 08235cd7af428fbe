"""Session settings and the shared folder that job outputs go to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set, because every output and lineage cut lives there.  A
    local session without it (as in tests) gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
    local = tempfile.mkdtemp(prefix="propsync-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the shared folder, for one written table version."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "propsync", *parts, uuid.uuid4().hex])


def bound_page_batches(spark: SparkSession) -> None:
    """Read and pass on few landed pages at once in this session.

    A page body can take more than a megabyte.  Spark's default batches of thousands of rows suit
    narrow columns; as many bodies would fill an executor's memory.
    """
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "64")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def compile_in_parts(spark: SparkSession) -> None:
    """Let Java compile the checks and conversions of records in this session.

    The rules of dozens of columns, fused with their scan, make one Java method of more than 8,000
    bytes.  Java never compiles such a method but interprets it, several times slower.  With this
    limit Spark runs these steps one by one, in methods small enough to be compiled.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: stored timestamps hold UTC wall-clock times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def materialize(df, label: str):
    """Write ``df`` once to a new folder under the shared folder and scan it back.

    Cuts the lineage like a checkpoint, but the plan runs once (an eager checkpoint of an
    uncached Dataset runs it twice: once to count, once to save), and a lost executor only
    costs re-reading files.
    """
    spark = df.sparkSession
    path = output_path(spark, "stages", label)
    df.write.parquet(path)
    return spark.read.parquet(path)
