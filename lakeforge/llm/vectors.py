"""What the vector operators share: which vectors take part, and their hash."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1.0e150  # larger components have no square; no single-precision value is left out


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has a direction: not NULL, empty or zero, and only finite components.
    ``vec_id`` must be known too.  Vectors of different lengths are never compared."""
    return vectors.where("vec_id is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
        & F.exists("embedding", lambda x: x != 0))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
