"""Batch-committed tables under one root: deltas, commits, snapshots.

Layout under ``root``:

- ``deltas/batch_id=N``: the per-batch location counts (place, occurrences).
- ``commits/batch_id=N``: one row per committed batch, written after every
  output of the batch. Batches run and commit in order, so every batch up to
  the highest commit is complete: readers keep ``batch_id <= last``, a batch
  whose writes were cut short is never seen, and a replay overwrites it.
- ``snapshots/last_batch_id=L``: totals folded up to batch L, and
  ``snapshot_commits/last_batch_id=L`` marking that snapshot complete.
- ``checkpoint``: the stream's offsets and state.

Totals are the latest committed snapshot plus the committed deltas after it.
Batch ids restart at 0 with a new checkpoint, so tables and checkpoint must
share one root.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELTA_SCHEMA = T.StructType([
    T.StructField("place", T.StringType()),
    T.StructField("occurrences", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A batch-partitioned parquet table, or None when nothing was written yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, path: str, batch_id: int, key: str = "batch_id") -> None:
    """Replace the ``key=batch_id`` partition of a table with ``df``. Texts take less room with zstd."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/{key}={batch_id}")


def last_committed(spark: SparkSession, root: str) -> int:
    """Highest committed batch id, or -1 when nothing is committed yet."""
    commits = read_partitioned(spark, f"{root}/commits",
                               T.StructType([T.StructField("committed", T.BooleanType()),
                                             T.StructField("batch_id", T.LongType())]))
    if commits is None:
        return -1
    last = commits.agg(F.max("batch_id")).first()[0]
    return -1 if last is None else int(last)


def committed_only(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of the batch-partitioned table ``<root>/<table>`` whose batch is committed.

    The commit log is read before the files are listed, so a batch that
    commits in between is left out whole.
    """
    last = last_committed(spark, root)
    return spark.read.parquet(f"{root}/{table}").where(F.col("batch_id") <= last)


def commit_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Mark batch ``batch_id`` complete; written after every output of the batch."""
    write_batch(spark.createDataFrame([(True,)], "committed boolean").coalesce(1), f"{root}/commits", batch_id)


def committed_deltas(spark: SparkSession, root: str, after: int = -1, last: int | None = None) -> DataFrame:
    """(batch_id, place, occurrences) of committed batches above ``after``, up to ``last`` if given.

    As in ``committed_only``, the commit log is read before the files are listed.
    """
    last = last_committed(spark, root) if last is None else last
    deltas = read_partitioned(spark, f"{root}/deltas", DELTA_SCHEMA)
    if deltas is None:
        return spark.createDataFrame([], "batch_id bigint, place string, occurrences bigint")
    return (deltas.where((F.col("batch_id") > after) & (F.col("batch_id") <= last))
            .select("batch_id", "place", "occurrences"))


def latest_snapshot(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """(last_batch_id, totals) of the newest complete snapshot, or (-1, None)."""
    marks = read_partitioned(spark, f"{root}/snapshot_commits",
                             T.StructType([T.StructField("committed", T.BooleanType()),
                                           T.StructField("last_batch_id", T.LongType())]))
    if marks is None:
        return -1, None
    last = marks.agg(F.max("last_batch_id")).first()[0]
    if last is None:
        return -1, None
    snap = spark.read.schema("place string, total bigint").parquet(
        f"{root}/snapshots/last_batch_id={last}")
    return int(last), snap


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """(place, total): the latest complete snapshot plus every committed delta after it.

    Read while the stream runs, it reflects a prefix of committed batches,
    never part of a batch. Partition pruning on batch_id skips the deltas
    already folded into the snapshot.
    """
    last, snap = latest_snapshot(spark, root)
    later = committed_deltas(spark, root, after=last).select(
        "place", F.col("occurrences").alias("total"))
    parts = later if snap is None else snap.unionByName(later)
    return parts.groupBy("place").agg(F.sum("total").cast("bigint").alias("total"))


def merge_totals_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Fold every committed delta batch not yet in the snapshot into a new snapshot.

    The new snapshot goes to its own folder, named by the highest batch it
    holds, and becomes visible only when its marker is written, so the swap
    is atomic for readers. Batches at or below the current snapshot are never
    merged again, a partial (uncommitted) batch is never merged, and a rerun
    after a crash rewrites the same folder. Returns (place, total, last_batch_id).
    """
    last, snap = latest_snapshot(spark, root)
    top = last_committed(spark, root)
    pending = committed_deltas(spark, root, after=last, last=top)
    if top <= last:
        if snap is None:
            return spark.createDataFrame([], "place string, total bigint, last_batch_id bigint")
        return snap.withColumn("last_batch_id", F.lit(last).cast("bigint"))
    later = pending.select("place", F.col("occurrences").alias("total"))
    merged = (later if snap is None else snap.unionByName(later)) \
        .groupBy("place").agg(F.sum("total").cast("bigint").alias("total"))
    target = f"{root}/snapshots/last_batch_id={top}"
    merged.write.mode("overwrite").parquet(target)
    write_batch(spark.createDataFrame([(True,)], "committed boolean").coalesce(1),
                f"{root}/snapshot_commits", top, key="last_batch_id")
    return (spark.read.schema("place string, total bigint").parquet(target)
            .withColumn("last_batch_id", F.lit(top).cast("bigint")))
