"""The text topic as a stream with a fixed schema.

Two sources give the same columns (msg_id, topic, topic_partition,
topic_offset, record_ts, feed, value):

- ``kafka``: Spark's Kafka source. Offsets are checkpointed by the query;
  ``startingOffsets`` and ``maxOffsetsPerTrigger`` bound each batch. The
  message id comes from a ``msg_id`` header when the producer sets one,
  else from (topic, partition, offset).
- files: a folder of landed parquet files read in arrival order, at most
  ``max_files_per_trigger`` per batch. A landing job that writes offsets in
  rising order per partition keeps that order across batches.

The schema is declared up front and never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.sources.tables import LOOKUPS_SCHEMA, MESSAGES_SCHEMA


def read_text_stream(spark: SparkSession, path: str | None = None, *, file_glob: str | None = None,
                     max_files_per_trigger: int = 1, kafka_options: dict[str, str] | None = None
                     ) -> DataFrame:
    """The topic as a streaming DataFrame with the messages schema."""
    if kafka_options is not None:
        raw = (spark.readStream.format("kafka").options(**kafka_options)
               .option("includeHeaders", "true").load())
        return kafka_records_as_messages(raw)
    reader = (spark.readStream.schema(MESSAGES_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def kafka_records_as_messages(raw: DataFrame) -> DataFrame:
    """Kafka source rows (key, value, topic, partition, offset, timestamp,
    headers) as message rows. The id is the big-endian ``msg_id`` header when
    the producer sets one, else a hash of (topic, partition, offset)."""
    header_id = F.filter("headers", lambda h: h["key"] == "msg_id")
    msg_id = F.coalesce(
        F.conv(F.hex(F.try_element_at(header_id, F.lit(1))["value"]), 16, 10).cast("bigint"),
        F.xxhash64("topic", "partition", "offset"))
    return raw.select(msg_id.alias("msg_id"), "topic",
                      F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"),
                      F.col("timestamp").alias("record_ts"),
                      F.col("key").cast("string").alias("feed"), "value")


def read_lookup_stream(spark: SparkSession, path: str, *, file_glob: str | None = None,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Lookup requests (request_id, client, requested_ts, args) as a stream."""
    reader = (spark.readStream.schema(LOOKUPS_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)
