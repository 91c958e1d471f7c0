"""Keep true totals from published counts that may arrive more than once.

A message is identified by its job, batch and key. However often it is sent or delivered, and in
whatever order, it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentiontally.streaming import tables as TB
from mentiontally.streaming.pipelines import PipelineConfig, run_query

PUBLISHED = "job string, batch_id bigint, key string, value string"


def read_published(spark: SparkSession, path: str | None = None, *, files_per_batch: int = 1,
                   kafka_options: dict[str, str] | None = None) -> DataFrame:
    """``job, batch_id, key, value`` of published counts, from a folder or, with options, from Kafka.

    A publisher that runs a batch again replaces its files; the new ones are then
    delivered instead of the missing ones, or besides them.
    """
    if kafka_options is None:
        return (spark.readStream.schema(PUBLISHED).option("maxFilesPerTrigger", files_per_batch)
                .option("ignoreMissingFiles", "true").parquet(path))
    raw = spark.readStream.format("kafka").options(**kafka_options).option("includeHeaders", "true").load()
    header = lambda name: F.filter("headers", lambda h: h["key"] == name)[0]["value"].cast("string")
    return raw.select(header("job").alias("job"), header("batch_id").cast("bigint").alias("batch_id"),
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def apply_published_counts(published: DataFrame, cfg: PipelineConfig, **run) -> StreamingQuery:
    """Add each message's count to the total of its place, once.

    The totals are durable (``tables.read_totals``): changes go to ``deltas``, and a batch counts
    when its commit is written, so a stop at any point neither loses nor doubles a count. Both message formats are
    read; corrections may be negative. The ids of applied messages stay in the stream's state.
    """
    spark = published.sparkSession
    done = [TB.last_committed(spark, cfg.root)]
    count = F.regexp_extract("value", r"(-?\d+)'?\}$", 1).cast("bigint")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= done[0]:
            return
        TB.write_batch(batch.groupBy("place").agg(F.sum("occurrences").alias("occurrences")), f"{cfg.root}/deltas", batch_id)
        TB.commit_batch(spark, cfg.root, batch_id)
        done[0] = batch_id
        if cfg.merge_every and (batch_id + 1) % cfg.merge_every == 0:
            TB.merge_totals_snapshot(spark, cfg.root)

    once = published.dropDuplicates(["job", "batch_id", "key"]).select(F.col("key").alias("place"), count.alias("occurrences"))
    return run_query(once.writeStream.queryName(cfg.job_name).option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch), **run)
