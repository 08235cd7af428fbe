"""Vector columns: which rows can be compared, and how they travel to numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_direction(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor zero and holds only finite numbers."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0))


def comparable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction and the commonest length.

    Vectors of another length can't be compared with most; among equally common lengths the
    greatest counts.
    """
    v = F.col(vector)
    usable = with_direction(rows, vector)
    common = usable.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size(v) == (common["length"] if common else 0))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a pandas column as rows of a matrix in double precision; zeros fill up shorter ones."""
    vectors = column.tolist()
    lengths = set(map(len, vectors))
    if len(lengths) < 2:
        return np.array(vectors, dtype=np.float64)
    filled = np.zeros((len(vectors), max(lengths)))
    for row, vector in zip(filled, vectors):
        row[:len(vector)] = vector
    return filled
