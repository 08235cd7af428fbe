"""How many texts travel to Python at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXTS_PER_BATCH = 500


def bound_batches() -> None:
    """Keep the batches that Python functions get small in the active session.

    Spark's default of 10,000 rows suits numbers; as many long texts, with what is made from
    them, would fill an executor's memory.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
