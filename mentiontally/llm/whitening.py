"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

With X for the centred rows, the method alternates the products Xv and X'u. Both are taken in one
pass over the rows, and every new direction is made orthogonal to all earlier ones. What
remains is a small bidiagonal matrix whose singular value decomposition gives the
principal components and deviations of X.

The left vectors u have an entry for each row of the table. They are never stored: each is
X times a short vector, which the tasks are given and multiply again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.storage import stored
from mentiontally.llm.vectors import finite_vectors, matrix, matrix_column
from mentiontally.session import ship_package


class Whitening(NamedTuple):
    """A fitted transformation: ``(row - sums / n) @ components.T / sqrt(variances)``."""

    n: int
    sums: np.ndarray
    #: Unit vectors, one a row, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    #: Sum of the variances of all directions.
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (self.n * rows - self.sums) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of an array that ``measure`` makes of a matrix of rows.

    Each task adds up its own rows; Spark adds up the tasks.
    """
    def part(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"part": matrix_column(total[None])})

    parts = vectors.select("embedding").mapInArrow(part, f"part array<{kind}>")
    sums = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return np.array([r.total for r in sorted(sums)])


def _apart(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``vector`` less its shares in orthonormal ``others``, twice, since once leaves a rounding error."""
    for _ in range(2):
        vector = vector - others.T @ (others @ vector)
    return vector


def fitted(vectors: DataFrame, components: int = 32, seed: int = 0) -> Whitening | None:
    """Fit to every row of ``vectors``, whose ``embedding`` arrays are equally long and finite.

    Takes one pass over the rows for each dimension: stopping earlier would miss directions of equal variance.
    Directions without any variance are not components. Returns None if there are no rows.
    """
    n = vectors.count()
    if not n:
        return None
    whole = vectors.schema["embedding"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    sums = _summed(vectors, lambda rows: rows.sum(0, dtype=np.int64 if whole else float), "bigint" if whole else "double")
    centre = Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0).centred
    size = len(sums)
    random = np.random.default_rng(seed)

    right = np.zeros((0, size))     # The vectors v.
    left = np.zeros((0, size))      # Short vectors; X times each is a vector u.
    images = np.zeros((0, size))    # X'u for each u.
    bidiagonal = np.zeros((size, size))
    start, link, largest = random.normal(size=size), 0.0, 0.0
    for step in range(size):
        v = _apart(start, right)
        v /= np.linalg.norm(v)
        right = np.vstack([right, v])
        short = v - link * left[-1] if step else v

        def products(rows: np.ndarray) -> np.ndarray:
            rows = centre(rows)
            u = rows @ short
            return np.concatenate([[u @ u], (rows @ left.T).T @ u, rows.T @ u])

        found = _summed(vectors, products)
        shares, image = found[1:step + 1], found[step + 1:]
        length = np.sqrt(max(found[0] - shares @ shares, 0.0))
        largest = max(largest, length)
        if length > 1e-10 * largest:
            short, image = (short - left.T @ shares) / length, (image - images.T @ shares) / length
            bidiagonal[step, step] = length
        else:
            short, image = np.zeros(size), np.zeros(size)
        if step:
            bidiagonal[step - 1, step] = link
        left, images = np.vstack([left, short]), np.vstack([images, image])
        start = _apart(image - bidiagonal[step, step] * v, right)
        link = np.linalg.norm(start)
        if link <= 1e-10 * largest:
            # These directions are closed under X'X; any other direction starts the next ones.
            start, link = random.normal(size=size), 0.0
    _, deviations, turned = np.linalg.svd(bidiagonal)
    variances = deviations ** 2 / n
    kept = min(components, int((deviations > 1e-9 * deviations[0]).sum()))
    return Whitening(n, sums, (turned @ right)[:kept], variances[:kept], float(variances.sum()))


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with the column ``whitened``, an array with one entry a component."""
    def apply(batches):
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            yield pa.RecordBatch.from_arrays([*batch.columns, matrix_column(model.apply(rows))], [*batch.schema.names, "whitened"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(apply, f"{fields}, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    def covariance(rows: np.ndarray) -> np.ndarray:
        rows = model.apply(rows)
        return rows.T @ rows

    size = len(model.components)
    return float(np.abs(_summed(vectors, covariance).reshape(size, size) / model.n - np.eye(size)).max())


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, on a grid of 1/64.

    ``deviation`` is ``n`` squared times the squared distance from the mean, exactly, or null where 64
    bits cannot hold it. Rows with a null vector or a null or non-finite component are left out. Without any
    variance, or without rows, the result is empty.
    """
    ship_package(spark)
    grid = lambda c: F.floor(c.cast("double") * 64) + 1_000_000
    vectors = stored(finite_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
                     .select("vec_id", F.transform("embedding", grid).alias("embedding")), "whitening")
    model = fitted(vectors)
    if model is None or not len(model.components):
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    off = F.zip_with("embedding", F.lit(model.sums.tolist()), lambda x, total: model.n * x - total)
    square = F.aggregate(off, F.lit(0).cast("long"), lambda done, x: F.try_add(done, F.try_multiply(x, x)))
    return whitened(vectors, model).select(
        "vec_id", square.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit((model.variances / model.total).tolist()), F.col("at")).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"))
