"""Equally long vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is finite throughout and as long as most are.

    Null and empty vectors are left out, as are those with null or non-finite components. Of two
    equally common lengths the greater counts.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.filter((F.size("embedding") > 0) & F.forall("embedding", finite))
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return usable.filter(F.size("embedding") == F.lit(common or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column without nulls, all equally long, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def matrix_column(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
