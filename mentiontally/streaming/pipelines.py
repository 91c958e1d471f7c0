"""Streaming jobs: per-batch counts, published messages, durable totals, lookups.

Every job reads the topic as a stream, tags each record once, and collapses
replayed deliveries with a stateful ``dropDuplicates`` on msg_id placed
after tagging, so the state holds message ids and the shuffle carries spans,
not text. Per-batch work runs in ``foreachBatch``: counts are computed on
the batch, persisted, written to every target, and the batch is committed
last. A batch that was committed before is skipped when it is replayed, and
a half-written one is overwritten, so outputs hold each batch once.

Each job keeps its tables and its checkpoint under one ``root`` folder.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentiontally.functions.formats import keyed_messages
from mentiontally.operators.counts import location_counts
from mentiontally.operators.gazetteer import TermList
from mentiontally.operators.lookups import drop_lookup_misses, lookup_totals
from mentiontally.operators.mentions import location_mentions
from mentiontally.operators.tagging import tag_entities
from mentiontally.sources.messages import decoded_text, reject_reason
from mentiontally.streaming import tables as TB


@dataclass
class PipelineConfig:
    """Where a pipeline reads, writes and keeps its state.

    ``output_topic`` and ``broker`` publish counts to Kafka; without them the
    keyed messages go to ``<root>/published``. ``merge_every`` folds the
    committed deltas into a new totals snapshot every that many batches.
    ``tag_partitions`` spreads each micro-batch over that many tasks before
    tagging, for sources that hand over few splits per batch (a small landed
    file is one split); leave it unset when the source already splits
    batches (Kafka with ``minPartitions``, large files), so no text moves.
    ``dedup_watermark`` (for example "3 days") bounds the replay-dedup state
    by record time; a copy arriving later than that is counted again. Unset,
    the state keeps every message id (exact, grows with the topic).
    """

    job_name: str
    root: str
    output_topic: str | None = None
    broker: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)
    legacy_format: bool = False
    merge_every: int = 0
    tag_partitions: int | None = None
    dedup_watermark: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def tagged_stream(stream: DataFrame, terms: TermList, keep: tuple[str, ...] = (),
                  watermark: str | None = None, spread: int | None = None) -> DataFrame:
    """(msg_id, *keep, reason, spans, tag_error), one row per message id.

    Null and empty bodies keep their row with a ``reason`` and no spans, so
    they can be quarantined; the tagger skips them. With ``watermark`` the
    dedup state is bounded by record time (copies arriving later than the
    watermark are not recognised); without it the state keeps every id.
    """
    cols = [c for c in keep if c != "record_ts"]
    rows = stream.select("msg_id", *cols, "record_ts", reject_reason("value").alias("reason"),
                         F.when(F.octet_length("value") > 0, decoded_text("value")).alias("text"))
    if spread:
        rows = rows.repartition(spread)
    tagged = tag_entities(rows, terms, text_col="text", key_col="msg_id").drop("text")
    if watermark:
        return (tagged.withWatermark("record_ts", watermark)
                .dropDuplicatesWithinWatermark(["msg_id"]))
    return tagged.dropDuplicates(["msg_id"])


def _tagged(stream: DataFrame, terms: TermList, cfg: PipelineConfig) -> DataFrame:
    return tagged_stream(stream, terms, watermark=cfg.dedup_watermark, spread=cfg.tag_partitions)


def run_query(writer, trigger: dict | None = None, stop_after_batches: int | None = None,
         forever: bool = False) -> StreamingQuery:
    """Start a query and wait: until the input is consumed, until
    ``stop_after_batches`` batches have run (then stop it, possibly mid-batch),
    or, with ``forever``, until the query is stopped from outside."""
    if stop_after_batches is not None:
        query = writer.trigger(processingTime="0 seconds").start()
        while True:
            progress = query.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if len(done) >= stop_after_batches or not query.isActive:
                break
            time.sleep(0.2)
        query.stop()
        if query.exception() is not None:
            raise query.exception()
        return query
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    elif forever:
        query = writer.trigger(**trigger).start()
        query.awaitTermination()
    else:
        query = writer.trigger(**trigger).start()
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def kafka_frame(counts: DataFrame, job_name: str, batch_id: int, legacy: bool = False) -> DataFrame:
    """(key, value, headers) rows for Spark's Kafka sink, one per place.

    Delivery is at least once; the job name and batch id travel as headers
    so consumers can drop a repeated batch.
    """
    headers = F.array(
        F.struct(F.lit("job").alias("key"), F.lit(job_name).cast("binary").alias("value")),
        F.struct(F.lit("batch_id").alias("key"), F.lit(str(batch_id)).cast("binary").alias("value")))
    return keyed_messages(counts, legacy=legacy).withColumn("headers", headers)


def publish_counts(counts: DataFrame, cfg: PipelineConfig, batch_id: int) -> None:
    """Write one batch's keyed messages to the output topic or folder."""
    if cfg.output_topic and cfg.broker:
        (kafka_frame(counts, cfg.job_name, batch_id, cfg.legacy_format).write.format("kafka")
         .option("kafka.bootstrap.servers", cfg.broker).option("topic", cfg.output_topic)
         .option("kafka.acks", "1").options(**cfg.kafka_options).save())
    else:
        TB.write_batch(keyed_messages(counts, legacy=cfg.legacy_format).withColumn("job", F.lit(cfg.job_name)),
                       f"{cfg.root}/published", batch_id)


def _output_files(terms: TermList) -> int:
    """Files per batch for per-place outputs: their rows are bounded by the term list.

    Used with ``repartition`` (a small shuffle of the aggregated rows), not
    ``coalesce``, so the final aggregation keeps its parallelism.
    """
    return max(1, terms.n_terms // 1_000_000)


def publish_location_counts(stream: DataFrame, terms: TermList, cfg: PipelineConfig,
                            keep_totals: bool = False, trigger: dict | None = None,
                            stop_after_batches: int | None = None, forever: bool = False) -> StreamingQuery:
    """Tag, count LOCATION mentions per micro-batch and publish one keyed
    message per place and batch. With ``keep_totals`` the counts also go to
    the committed deltas table behind the running totals."""
    spark = stream.sparkSession
    done = [TB.last_committed(spark, cfg.root)]
    files = _output_files(terms)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= done[0]:
            return
        counts = location_counts(batch).repartition(files).persist()
        if keep_totals:
            TB.write_batch(counts, f"{cfg.root}/deltas", batch_id)
        publish_counts(counts, cfg, batch_id)
        TB.commit_batch(spark, cfg.root, batch_id)
        done[0] = batch_id
        counts.unpersist()
        if keep_totals and cfg.merge_every and (batch_id + 1) % cfg.merge_every == 0:
            TB.merge_totals_snapshot(spark, cfg.root)

    writer = (_tagged(stream, terms, cfg).writeStream.queryName(cfg.job_name)
              .option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch))
    return run_query(writer, trigger, stop_after_batches, forever)


def stream_batch_counts(stream: DataFrame, terms: TermList, cfg: PipelineConfig) -> StreamingQuery:
    """Per-batch LOCATION counts (deltas, not totals), partitioned by batch id."""
    spark = stream.sparkSession
    done = [TB.last_committed(spark, cfg.root)]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= done[0]:
            return
        TB.write_batch(location_counts(batch).repartition(_output_files(terms)), f"{cfg.root}/deltas", batch_id)
        TB.commit_batch(spark, cfg.root, batch_id)
        done[0] = batch_id

    writer = (_tagged(stream, terms, cfg).writeStream.queryName(cfg.job_name)
              .option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch))
    return run_query(writer)


def capture_stream(stream: DataFrame, cfg: PipelineConfig) -> StreamingQuery:
    """Land every delivered row with the id of the batch that read it."""
    spark = stream.sparkSession
    done = [TB.last_committed(spark, cfg.root)]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= done[0]:
            return
        TB.write_batch(batch, f"{cfg.root}/landed", batch_id)
        TB.commit_batch(spark, cfg.root, batch_id)
        done[0] = batch_id

    writer = (stream.writeStream.queryName(cfg.job_name)
              .option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch))
    return run_query(writer)


def stream_entity_spans(stream: DataFrame, terms: TermList, cfg: PipelineConfig) -> StreamingQuery:
    """Append each batch's spans to ``spans`` and its null or empty records
    to ``quarantine``; a message id delivered twice adds its spans once."""
    spark = stream.sparkSession
    done = [TB.last_committed(spark, cfg.root)]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= done[0]:
            return
        batch = batch.persist()
        spans = (batch.where(F.col("reason").isNull())
                 .select("msg_id", F.explode("spans").alias("s"))
                 .select("msg_id", "s.label", "s.span_begin", "s.span_end", "s.mention"))
        TB.write_batch(spans, f"{cfg.root}/spans", batch_id)
        TB.write_batch(batch.where(F.col("reason").isNotNull() | F.col("tag_error").isNotNull())
                       .select("msg_id", F.coalesce("reason", F.lit("tag_error")).alias("reason"),
                               "tag_error"),
                       f"{cfg.root}/quarantine", batch_id)
        TB.commit_batch(spark, cfg.root, batch_id)
        done[0] = batch_id
        batch.unpersist()

    writer = (_tagged(stream, terms, cfg).writeStream.queryName(cfg.job_name)
              .option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch))
    return run_query(writer)


def stream_running_totals(stream: DataFrame, terms: TermList, cfg: PipelineConfig) -> StreamingQuery:
    """All-time totals per place kept in stream state (never expiring).

    Update mode emits the changed totals of each batch to ``updates``; the
    state lives in the checkpoint, so a restart resumes with it.
    """
    totals = (location_mentions(_tagged(stream, terms, cfg))
              .groupBy("place").agg(F.count(F.lit(1)).alias("total")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        TB.write_batch(batch, f"{cfg.root}/updates", batch_id)

    writer = (totals.writeStream.queryName(cfg.job_name).outputMode("update")
              .option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch))
    return run_query(writer)


def latest_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """(place, total): the last emitted total of every place."""
    updates = spark.read.parquet(f"{root}/updates")
    return updates.groupBy("place").agg(F.max_by("total", "batch_id").cast("bigint").alias("total"))


def watch_places(stream: DataFrame, terms: TermList, watchlist: DataFrame, cfg: PipelineConfig,
                 trigger: dict | None = None, forever: bool = False, max_watched: int = 100_000) -> StreamingQuery:
    """Re-emit the running totals of watched places on a fixed trigger, every 5 seconds unless another is given.

    Watched places are taken exactly as listed. The list is counted first
    and broadcast only within ``max_watched`` rows.
    """
    watched = watchlist.select("place").distinct()
    n = watched.count()
    side = F.broadcast(watched) if n <= max_watched else watched
    totals = (location_mentions(_tagged(stream, terms, cfg))
              .join(side, "place", "left_semi")
              .groupBy("place").agg(F.count(F.lit(1)).alias("total")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        TB.write_batch(batch, f"{cfg.root}/watched", batch_id)

    writer = (totals.writeStream.queryName(cfg.job_name).outputMode("complete")
              .option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch))
    return run_query(writer, trigger or {"processingTime": "5 seconds"}, forever=forever)


def latest_watched(spark: SparkSession, root: str) -> DataFrame:
    """The watched totals of the last emitted batch."""
    watched = spark.read.parquet(f"{root}/watched")
    last = watched.agg(F.max("batch_id")).first()[0]
    return watched.where(F.col("batch_id") == last).select("place", F.col("total").cast("bigint"))


def answer_lookups(requests: DataFrame, totals_root: str, cfg: PipelineConfig,
                   dedup: bool = True, max_places: int | None = None) -> StreamingQuery:
    """Answer a stream of lookups against the latest committed totals.

    Each batch re-reads the totals (a static read lists its files once), so
    answers follow the totals as they grow. Misses give no reply. With
    ``dedup`` a request delivered again adds no reply: request ids are kept
    in stream state, and each batch's replies replace that batch's folder.
    ``max_places`` (the size of the term list) lets the totals be broadcast.
    """
    spark = requests.sparkSession
    done = [TB.last_committed(spark, cfg.root)]
    source = requests.dropDuplicates(["request_id"]) if dedup else requests

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= done[0]:
            return
        totals = TB.read_totals(spark, totals_root)
        replies = drop_lookup_misses(lookup_totals(batch, totals, max_places=max_places)) \
            .select("request_id", "args", "individual_count")
        TB.write_batch(replies, f"{cfg.root}/replies", batch_id)
        TB.commit_batch(spark, cfg.root, batch_id)
        done[0] = batch_id

    writer = (source.writeStream.queryName(cfg.job_name)
              .option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch))
    return run_query(writer)


def read_replies(spark: SparkSession, root: str) -> DataFrame:
    """The replies of committed lookup batches."""
    if TB.last_committed(spark, root) < 0:
        return spark.createDataFrame([], "request_id bigint, args string, individual_count bigint")
    return TB.committed_only(spark, root, "replies").select("request_id", "args", "individual_count")


def watermarked_hourly_counts(stream: DataFrame, terms: TermList, cfg: PipelineConfig,
                              lateness: str = "1 hour", width: str = "1 hour") -> StreamingQuery:
    """LOCATION mentions per place in hourly windows of record time; records
    later than ``lateness`` behind the newest record time are dropped, and
    window state is released once the watermark passes the window."""
    mentions = location_mentions(tagged_stream(stream, terms, keep=("record_ts",), watermark=lateness,
                                               spread=cfg.tag_partitions),
                                 ("record_ts",))
    counts = (mentions.groupBy(F.window("record_ts", width).alias("w"), "place")
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "place", "occurrences"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        TB.write_batch(batch, f"{cfg.root}/window_updates", batch_id)

    writer = (counts.writeStream.queryName(cfg.job_name).outputMode("update")
              .option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch))
    return run_query(writer)


def latest_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The last emitted count of every (window, place)."""
    updates = TB.read_partitioned(spark, f"{root}/window_updates")
    if updates is None:
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, place string, occurrences bigint")
    return (updates.groupBy("window_start", "window_end", "place")
            .agg(F.max_by("occurrences", "batch_id").cast("bigint").alias("occurrences")))


def state_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(place, total) read straight from the running-totals state in ``checkpoint``.

    The state of the stream's aggregation is the all-time total per place;
    Spark's state reader exposes it as a table at the last committed batch,
    with no output table needed.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    op = (meta.where(F.col("operatorName") == "stateStoreSave")
          .agg(F.min("operatorId")).first()[0])
    if op is None:
        raise ValueError(f"no aggregation state under {checkpoint}")
    state = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    return state.select(F.col("key.place").alias("place"), F.col("value.count").cast("bigint").alias("total"))
