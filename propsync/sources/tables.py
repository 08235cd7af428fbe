"""Stored tables: scan with the declared schema, write new versions, round-trip checks.

Parquet enforces no constraints and supports no row-level updates, so every change writes a
whole new version of a table to a fresh folder; the input version is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import BY_NAME
from ..session import output_path
from ..spec import TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Scan a stored table with its declared schema; a table never written reads as empty."""
    try:
        return spark.read.schema(spec.schema).parquet(path)
    except Exception as err:  # a missing path is an empty table
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], spec.schema)
        raise


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the four synced tables from a data folder."""
    return read_table(spark, table_path(data_dir, name), BY_NAME[name])


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, data_dir, name) for name in BY_NAME}


def conform_to(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Exactly the table's columns, in order, with their declared types."""
    return df.select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in spec.columns])


def write_table(df: DataFrame, path: str, spec: TableSpec) -> str:
    """Write one table version with its fixed schema to a new folder and return the folder."""
    conform_to(df, spec).write.mode("errorifexists").parquet(path)
    return path


def write_version(spark: SparkSession, df: DataFrame, spec: TableSpec, label: str = "tables") -> DataFrame:
    """Write a new version of the table under the shared folder and scan it back.

    The scan of the written files replaces the lineage of ``df``, so later steps (and a lost
    executor) never recompute the merge.
    """
    path = write_table(df, output_path(spark, label, spec.name), spec)
    return read_table(spark, path, spec)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)
