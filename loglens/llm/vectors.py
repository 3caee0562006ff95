"""What the vector operators share: usable vectors and bounded samples of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared, each distinct row once.

    Left out: null ids, null and zero vectors, and vectors with a null, infinite or not-a-number component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding").distinct()


def matrix(column: pd.Series) -> np.ndarray:
    """A column of vectors of one length as rows of double precision."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.empty((0, 0))


def hashed_sample(df: DataFrame, rows: int, *columns: str) -> pd.DataFrame:
    """``rows`` rows chosen by a hash of ``vec_id``, for fitting on the driver."""
    return df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select(*columns).toPandas()
