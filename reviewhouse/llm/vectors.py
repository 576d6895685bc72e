"""Helpers shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def vector_length(table: DataFrame, vector: str, order: str) -> int:
    """The length of the first finite vector by ``order``; 0 if there is none."""
    first = table.where(is_finite(vector)).select(order, F.size(vector)).orderBy(F.col(order).asc_nulls_last()).first()
    return first[1] if first else 0


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix, in double precision."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
