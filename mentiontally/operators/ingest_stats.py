"""Reports on how the topic was delivered: late records and per-feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentiontally.sources.messages import has_invalid_bytes, reject_reason


def late_messages(messages: DataFrame, lateness_seconds: int = 3600,
                  offsets_per_bucket: int = 1_000_000) -> DataFrame:
    """Records stamped more than ``lateness_seconds`` before the latest record
    time already written to their partition.

    prior_max_ts is the largest record_ts among messages of the same
    topic_partition with a smaller topic_offset. The running maximum is split
    at offset buckets, so no window holds a whole partition: a maximum per
    (partition, bucket) is carried forward over buckets (one row per bucket),
    and a window over one bucket covers the rest.
    """
    msgs = (messages.select("msg_id", "topic_partition", "topic_offset", "record_ts").distinct()
            .withColumn("bucket", F.floor(F.col("topic_offset") / F.lit(offsets_per_bucket))))
    bucket_max = msgs.groupBy("topic_partition", "bucket").agg(F.max("record_ts").alias("bmax"))
    carried = bucket_max.withColumn("before_bucket", F.max("bmax").over(
        Window.partitionBy("topic_partition").orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1))).select("topic_partition", "bucket",
                                                             "before_bucket")
    inside = msgs.withColumn("inside", F.max("record_ts").over(
        Window.partitionBy("topic_partition", "bucket").orderBy("topic_offset")
        .rangeBetween(Window.unboundedPreceding, -1)))
    with_prior = (inside.join(carried, ["topic_partition", "bucket"], "left")
                  .withColumn("prior_max_ts", F.greatest("inside", "before_bucket")))
    gap = F.unix_micros("prior_max_ts") - F.unix_micros("record_ts")
    return (with_prior
            .where(gap > F.lit(lateness_seconds * 1_000_000))
            .select("msg_id", "topic_partition", "topic_offset", "record_ts", "prior_max_ts",
                    F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds")))


def feed_ingest_stats(messages: DataFrame, tagged: DataFrame) -> DataFrame:
    """Per feed: delivered rows, distinct messages, replays, rejects, bodies
    with invalid UTF-8, and spans of any class found.

    Raw rows are first folded per msg_id (copies are identical, so their
    flags agree), then per feed; mentions come from the tagged messages.
    """
    per_msg = (messages
               .select("msg_id", "feed", reject_reason("value").alias("reason"),
                       F.coalesce(has_invalid_bytes("value"), F.lit(False)).alias("invalid"))
               .groupBy("msg_id")
               .agg(F.count(F.lit(1)).alias("rows"), F.first("feed").alias("feed"),
                    F.max(F.col("reason").isNotNull()).alias("rejected"),
                    F.max("invalid").alias("invalid")))
    spans = tagged.select("msg_id", F.when(F.col("spans").isNull(), F.lit(0))
                          .otherwise(F.size("spans")).alias("mentions"))
    joined = per_msg.join(spans, "msg_id", "left")
    return joined.groupBy("feed").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("replays"),
        F.count_if("rejected").alias("rejected"),
        F.count_if("invalid").alias("invalid_utf8"),
        F.coalesce(F.sum("mentions"), F.lit(0)).cast("bigint").alias("mentions"))
