"""Running aggregates over earlier rows, without one task per group.

A window partitioned by a file or a topic partition puts the whole group in
one task, and a group may hold a large share of all rows. Here the ordering
column is cut into buckets of ``bucket_width``: one row per bucket carries
the aggregate of all earlier buckets forward (rows per group grow with the
number of buckets, not the rows), and a window over a single bucket covers
the rest. No window ever holds more than one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"max": F.max, "sum": F.sum, "min": F.min}


def exclusive_running(df: DataFrame, partition_cols: list[str], order_col: str, value: Column | str,
                      func: str, out_col: str, bucket_width: int = 1_000_000) -> DataFrame:
    """Add ``out_col``: ``func`` of ``value`` over rows of the same partition
    whose ``order_col`` is strictly smaller (null when there is none).

    ``order_col`` must be an integer column.
    """
    return exclusive_running_many(df, partition_cols, order_col, [(value, func, out_col)], bucket_width)


def exclusive_running_many(df: DataFrame, partition_cols: list[str], order_col: str,
                           specs: list[tuple[Column | str, str, str]],
                           bucket_width: int = 1_000_000) -> DataFrame:
    """Several running values in one pass; ``specs`` holds (value, func, out_col)."""
    bucket = "__bucket"
    rows = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width)))
    for i, (value, _, _) in enumerate(specs):
        rows = rows.withColumn(f"__v{i}", F.col(value) if isinstance(value, str) else value)
    per_bucket = rows.groupBy(*partition_cols, bucket).agg(
        *[_AGG[func](f"__v{i}").alias(f"__b{i}") for i, (_, func, _) in enumerate(specs)])
    over_buckets = (Window.partitionBy(*partition_cols).orderBy(bucket)
                    .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(*partition_cols, bucket, *[
        _AGG[func](f"__b{i}").over(over_buckets).alias(f"__c{i}") for i, (_, func, _) in enumerate(specs)])
    in_bucket = (Window.partitionBy(*partition_cols, bucket).orderBy(order_col)
                 .rangeBetween(Window.unboundedPreceding, -1))
    inside = rows
    for i, (_, func, _) in enumerate(specs):
        inside = inside.withColumn(f"__i{i}", _AGG[func](f"__v{i}").over(in_bucket))
    joined = inside.join(carried, [*partition_cols, bucket], "left")
    drop = [bucket]
    for i, (_, func, out_col) in enumerate(specs):
        a, b = F.col(f"__i{i}"), F.col(f"__c{i}")
        if func == "sum":
            combined = F.when(a.isNull() & b.isNull(), F.lit(None)) \
                .otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
        elif func == "max":
            combined = F.greatest(a, b)
        else:
            combined = F.least(a, b)
        joined = joined.withColumn(out_col, combined)
        drop += [f"__v{i}", f"__i{i}", f"__c{i}"]
    return joined.drop(*drop)
