"""Nearest neighbours of embedding vectors by cross-polytope hashing.

Unit vectors are turned by random sign flips and Hadamard transforms; the
signed axis that a vector then lies nearest to is its bucket. Each of several such tables is
read at a query's likeliest axes, and exact distances rank what is found. Until
then only ids and buckets are shuffled; vectors meet once, in cells of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentiontally.llm.storage import stored
from mentiontally.session import ship_package

#: Most vectors, and most queries, that are compared at once, on average.
CELL = 2048


def rotated(vectors: np.ndarray, table: int, rounds: int = 3) -> np.ndarray:
    """Pseudo-random rotation of rows whose width is a power of two."""
    width = vectors.shape[1]
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (rounds, width))
    for flip in signs:
        vectors = vectors * flip
        half = 1
        while half < width:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            vectors = vectors.reshape(len(pairs), width)
            half *= 2
        vectors = vectors / math.sqrt(width)
    return vectors


def buckets(vectors: np.ndarray, table: int, hashes: int = 1, share: float = 0.0) -> np.ndarray:
    """The likeliest buckets of each row in one table: its own, or a ``share`` of all there are.

    A bucket is one signed axis for each of ``hashes`` rotations. It is the
    likelier, the less its axes fall short of the nearest ones.
    """
    size = vectors.shape[1]
    width = 1 << (size - 1).bit_length()
    probes = max(1, math.ceil(share * (2 * width) ** hashes))
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit = np.pad(unit / np.linalg.norm(unit, axis=1, keepdims=True), ((0, 0), (0, width - size)))
    keys = np.full((len(unit), 1), table * 100_003 + size, np.int64)
    lack = np.zeros((len(unit), 1))
    for h in range(hashes):
        turned = rotated(unit, table * 64 + h)
        axes = np.concatenate([turned, -turned], 1)
        near = np.argsort(-axes, 1, kind="stable")[:, :probes] if probes > 1 else axes.argmax(1)[:, None]
        short = (axes.max(1, keepdims=True) - np.take_along_axis(axes, near, 1)) ** 2
        keys = (keys[:, :, None] * 8191 + near[:, None]).reshape(len(unit), -1)
        lack = (lack[:, :, None] + short[:, None]).reshape(len(unit), -1)
        best = np.argsort(lack, 1, kind="stable")[:, :probes]
        keys, lack = np.take_along_axis(keys, best, 1), np.take_along_axis(lack, best, 1)
    return keys


def _matrix(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    """The vectors of ``rows``, which must be equally long."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())
    size = int(ends[rows[0]] - (ends[rows[0] - 1] if rows[0] else 0)) if len(rows) else 0
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values[(ends[rows] - size)[:, None] + np.arange(size)].astype(float)


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, same``; ``same`` holds 128 bits that equal vectors share."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    ).withColumn("same", F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))


def _bucketed(usable: DataFrame, tables: int, hashes: int, share: float = 0.0) -> DataFrame:
    """``vec_id, same, size, buckets``, one row for each id."""

    def assign(batches):
        for batch in batches:
            column = batch.column("embedding")
            sizes = pc.list_value_length(column).to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                found = np.concatenate([buckets(_matrix(column, rows), t, hashes, share) for t in range(tables)], 1)
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1])
                part = batch.take(pa.array(rows))
                yield pa.record_batch({"vec_id": part.column("vec_id"), "same": part.column("same"),
                                       "size": pa.array(sizes[rows], pa.int64()),
                                       "buckets": pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))})

    kind = usable.schema["vec_id"].dataType.simpleString()
    return (usable.mapInArrow(assign, f"vec_id {kind}, same struct<a: bigint, b: bigint>, size bigint, buckets array<bigint>")
            .groupBy("vec_id").agg(F.min(F.struct("same", "size", "buckets")).alias("v")).select("vec_id", "v.*"))


def _compared(usable: DataFrame, members: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query_class, class_id, score``: the ``k`` nearest members of each cell for its queries, and so all of the ``k`` nearest.

    ``members`` and ``asked`` have ``vec_id, same, bucket``. A bucket with many
    of them is cut into cells, so that every query still meets every member.
    """
    parts = lambda df, name: df.groupBy("bucket").agg(F.ceil(F.count("*") / CELL).alias(name))
    cells = parts(members, "rows").join(parts(asked, "columns"), "bucket")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    placed = (members.join(cells, "bucket").select("vec_id", "same", "bucket", own("rows").alias("row"),
                                                   every("columns").alias("column"), F.lit(False).alias("asks"))
              .unionByName(asked.join(cells, "bucket").select("vec_id", "same", "bucket", every("rows").alias("row"),
                                                              own("columns").alias("column"), F.lit(True).alias("asks"))))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, asks = cell["vec_id"].to_numpy(), cell["asks"].to_numpy()
        pick = lambda use: np.flatnonzero(use)[np.unique(ids[use], return_index=True)[1]]
        queries, rows = pick(asks), pick(~asks)
        column = cell["embedding"].chunk(0)
        q, m = _matrix(column, queries), _matrix(column, rows)
        squares = (m ** 2).sum(1)
        rough = (q ** 2).sum(1)[:, None] + squares - 2 * q @ m.T
        # Rounding may misplace rough distances by a trifle, so the last place is given some room.
        last = np.partition(rough, min(k, len(rows)) - 1, 1)[:, min(k, len(rows)) - 1]
        room = 1e-9 * ((q ** 2).sum(1) + squares.max())
        of, near = np.nonzero(rough <= (last + room)[:, None])
        score = np.sqrt(((m[near] - q[of]) ** 2).sum(1))
        order = np.lexsort((ids[rows[near]], score, of))
        of, near, score = of[order], near[order], score[order]
        best = np.arange(len(of)) - np.searchsorted(of, of) < k
        return pa.table({"query_class": ids[queries[of[best]]], "class_id": ids[rows[near[best]]], "score": score[best]})

    kind = usable.schema["vec_id"].dataType.simpleString()
    return (placed.join(usable, ["vec_id", "same"]).groupBy("bucket", "row", "column")
            .applyInArrow(compare, f"query_class {kind}, class_id {kind}, score double").distinct())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 2, hashes: int = 1,
            share: float = 1 / 3) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of each query by Euclidean distance.

    ``vectors`` has ``vec_id`` (a whole number) and ``embedding``; ``queries``
    has some of its rows. In each of the ``tables``, a query reads the
    likeliest ``share`` of all buckets. The defaults find nine in ten true neighbours even
    among vectors without any structure; where vectors cluster, two ``hashes`` and a small
    share spare most comparisons.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, only vectors of equal length are compared, and of rows that repeat an id one counts. Equal
    vectors are searched once: of each, the ``k + 1`` smallest ids are
    all that an answer can need. Queries that find fewer than ``k`` rows in
    their buckets are compared with every vector.
    """
    ship_package(vectors.sparkSession)
    usable = _usable(vectors)
    order = Window.partitionBy("same").orderBy("vec_id")
    classes = stored(_bucketed(usable, tables, hashes).withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
                     .groupBy("same").agg(F.min("vec_id").alias("class_id"), F.array_sort(F.collect_list("vec_id")).alias("ids"),
                                          F.any_value("size").alias("size"), F.any_value("buckets").alias("buckets")),
                     "neighbours")
    asked = stored(_bucketed(_usable(queries), tables, hashes, share).withColumnRenamed("vec_id", "query_id")
                   .join(classes.select("same", F.col("class_id").alias("query_class")), "same"), "neighbours")
    members = classes.withColumnRenamed("class_id", "vec_id")
    wanted = asked.groupBy("query_class").agg(*[F.any_value(c).alias(c) for c in ("same", "size", "buckets")]).withColumnRenamed(
        "query_class", "vec_id")
    found = stored(_compared(usable, members.select("vec_id", "same", F.explode("buckets").alias("bucket")),
                             wanted.select("vec_id", "same", F.explode("buckets").alias("bucket")), k + 1), "neighbours")

    held = (found.join(classes.select("class_id", F.size("ids").alias("n")), "class_id")
            .groupBy(F.col("query_class").alias("vec_id")).agg(F.sum("n").alias("n")))
    short = stored(wanted.join(held, "vec_id", "left").filter(F.coalesce("n", F.lit(0)) <= k)
                   .select("vec_id", "same", F.col("size").alias("bucket")), "neighbours")
    if not short.isEmpty():
        every = members.select("vec_id", "same", F.col("size").alias("bucket"))
        found = found.unionByName(_compared(usable, every, short, k + 1)).distinct()

    best = Window.partitionBy("query_class").orderBy("score", "class_id")
    near = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    rows = (near.join(classes.select("class_id", "ids"), "class_id").join(asked.select("query_id", "query_class"), "query_class")
            .select("query_id", "score", F.explode("ids").alias("vec_id")).filter("vec_id != query_id"))
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return rows.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
