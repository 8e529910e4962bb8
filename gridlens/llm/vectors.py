"""Vector columns for the search and near-duplicate operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``v`` and ``dim`` of the vectors with a direction.

    Null and empty vectors, vectors of zeros, and those holding null, NaN or infinite components are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), fine.alias("fine"), F.exists(v, lambda x: x != 0).alias("long"))
    return some.where("id is not null and fine and long").select("id", "v", F.size("v").alias("dim"))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of one dimension as rows of double precision."""
    return np.array(column.tolist(), np.float64)


def unit(x: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components neither overflow nor vanish.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))
