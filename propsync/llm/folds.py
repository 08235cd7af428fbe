"""Reproducible folds: which rows a model may learn from and which are held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """True if the CRC-32 of the id's decimal text falls in ``fold``; a null id is in no fold."""
    checksum = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(checksum % folds == fold, F.lit(False))


def hashed_share(share: float, *columns: str) -> Column:
    """True for about ``share`` of all distinct values of ``columns``, the same ones in every run."""
    buckets = 1 << 30
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)) < int(min(1.0, share) * buckets)
