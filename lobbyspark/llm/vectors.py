"""Embeddings as exact integer matrices inside Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries are counted in units of one part in so many.
SCALE = 1024
#: Larger entries count as this many units.
LIMIT = 1 << 26


def usable(vector: str = "embedding") -> Column:
    """Whether neither the vector nor any of its entries is null, infinite or not a number."""
    size = lambda x: F.abs(x.cast("double"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (size(x) < float("inf"))), F.lit(False))


def integer_rows(column: pa.Array, dimension: int) -> np.ndarray:
    """Usable vectors as a matrix of ``floor(SCALE * entry)``; shorter ones are filled up with zeros."""
    ends = column.offsets.to_numpy()
    lengths = np.diff(ends)
    entries = column.values.to_numpy()[ends[0]:ends[-1]].astype(float)
    row = np.repeat(np.arange(len(column)), lengths)
    out = np.zeros((len(column), dimension), np.int64)
    out[row, np.arange(len(entries)) - (ends[:-1] - ends[0])[row]] = np.clip(np.floor(SCALE * entries), -LIMIT, LIMIT)
    return out
