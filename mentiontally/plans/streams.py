"""Streaming jobs, end to end, and their command-line entry point.

Each function runs one job over a landed topic folder (or Kafka), with the
term list read from ``tables_dir``, keeps its tables and checkpoint under
``root``, and returns the job's result table once the input is consumed.

Command line, with the pipeline arguments of the original service (job
name, input topic, consumer group, output topic, broker) plus a root folder::

    spark-submit --py-files mentiontally.zip mentiontally/plans/streams.py \\
        publish|totals|live|watch JOB INPUT_TOPIC CONSUMER_GROUP OUTPUT_TOPIC BROKER \\
        --tables TABLES_DIR --root ROOT

``live`` also answers the lookups of ``--request-topic``; ``watch`` follows the totals of each ``--place``.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.operators.counts import location_counts as count_locations
from mentiontally.operators.gazetteer import load_terms_from_table
from mentiontally.operators.mentions import tagged_messages
from mentiontally.sources.tables import read_table
from mentiontally.streaming import consumer, live
from mentiontally.streaming import pipelines as P
from mentiontally.streaming import tables as TB
from mentiontally.streaming.source import read_lookup_stream, read_text_stream


@dataclass(frozen=True)
class Landing:
    """A landed topic: the glob of its folders and how many files make a micro-batch."""

    path: str
    files_per_batch: int = 1


def _stream(spark: SparkSession, landing: Landing | str) -> DataFrame:
    """The landed topic as a stream; a plain path is read one file at a time."""
    landing = landing if isinstance(landing, Landing) else Landing(landing)
    return read_text_stream(spark, landing.path, max_files_per_trigger=landing.files_per_batch)


def _config(name: str, root: str, tag_partitions: int | None, **kwargs) -> P.PipelineConfig:
    return P.PipelineConfig(name, root, tag_partitions=tag_partitions, **kwargs)


def text_stream_source(spark: SparkSession, landing: Landing | str, root: str) -> DataFrame:
    """Every delivered row with the batch that read it (repeats kept)."""
    P.capture_stream(_stream(spark, landing), P.PipelineConfig("text_stream_source", root))
    return TB.committed_only(spark, root, "landed").select(
        F.col("batch_id").cast("bigint"), "msg_id", "topic", "topic_partition", "topic_offset",
        "record_ts", "feed", "value")


def stream_batch_counts(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                        tag_partitions: int | None = None) -> DataFrame:
    """(batch_id, place, occurrences): LOCATION counts of each micro-batch."""
    terms = load_terms_from_table(spark, tables_dir)
    P.stream_batch_counts(_stream(spark, landing), terms,
                          _config("stream_batch_counts", root, tag_partitions))
    return TB.committed_deltas(spark, root)


def publish_location_counts(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                            legacy: bool = False, tag_partitions: int | None = None) -> DataFrame:
    """(batch_id, key, value): the keyed messages published per batch."""
    terms = load_terms_from_table(spark, tables_dir)
    cfg = _config("publish_location_counts", root, tag_partitions, legacy_format=legacy)
    P.publish_location_counts(_stream(spark, landing), terms, cfg)
    return TB.committed_only(spark, root, "published").select(
        F.col("batch_id").cast("bigint"), "key", "value")


def queryable_totals(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                     merge_every: int = 2, tag_partitions: int | None = None) -> DataFrame:
    """(place, total) after the whole topic is consumed: published per-batch
    counts, committed deltas and snapshots folded every ``merge_every`` batches."""
    terms = load_terms_from_table(spark, tables_dir)
    cfg = _config("queryable_totals", root, tag_partitions, merge_every=merge_every)
    P.publish_location_counts(_stream(spark, landing), terms, cfg, keep_totals=True)
    return TB.read_totals(spark, root)


def resume_running_totals(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                          stop_after_batches: int = 2, tag_partitions: int | None = None) -> DataFrame:
    """Run the totals stream, stop it after a few batches, restart it from the
    same checkpoint and consume the rest; returns the final totals."""
    terms = load_terms_from_table(spark, tables_dir)
    cfg = _config("resume_running_totals", root, tag_partitions, merge_every=2)
    P.publish_location_counts(_stream(spark, landing), terms, cfg, keep_totals=True,
                              stop_after_batches=stop_after_batches)
    P.publish_location_counts(_stream(spark, landing), terms, cfg, keep_totals=True)
    return TB.read_totals(spark, root)


def totals_table(spark: SparkSession, root: str) -> DataFrame:
    """The live totals of a running totals job: committed batches only."""
    return TB.read_totals(spark, root)


def merge_totals_snapshot(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                          tag_partitions: int | None = None) -> DataFrame:
    """Build the committed deltas with the publishing stream, then fold them
    into the stored snapshot; a second merge changes nothing."""
    terms = load_terms_from_table(spark, tables_dir)
    cfg = _config("merge_totals_snapshot", root, tag_partitions)
    P.publish_location_counts(_stream(spark, landing), terms, cfg, keep_totals=True)
    TB.merge_totals_snapshot(spark, root)
    return TB.merge_totals_snapshot(spark, root)


def stream_running_totals(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                          tag_partitions: int | None = None) -> DataFrame:
    """(place, total) kept in stream state, as last emitted per place."""
    terms = load_terms_from_table(spark, tables_dir)
    P.stream_running_totals(_stream(spark, landing), terms,
                            _config("stream_running_totals", root, tag_partitions))
    return P.latest_running_totals(spark, root)


def stream_entity_spans(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                        tag_partitions: int | None = None) -> DataFrame:
    """The spans table appended batch by batch, each message once."""
    terms = load_terms_from_table(spark, tables_dir)
    P.stream_entity_spans(_stream(spark, landing), terms,
                          _config("stream_entity_spans", root, tag_partitions))
    return TB.committed_only(spark, root, "spans").select(
        "msg_id", "label", "span_begin", "span_end", "mention")


def watch_places(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                 every: str = "5 seconds", tag_partitions: int | None = None) -> DataFrame:
    """Running totals of the watched places, re-emitted on a fixed trigger."""
    terms = load_terms_from_table(spark, tables_dir)
    P.watch_places(_stream(spark, landing), terms, read_table(spark, tables_dir, "watchlist"),
                   _config("watch_places", root, tag_partitions), {"processingTime": every})
    return P.latest_watched(spark, root)


def answer_lookups(spark: SparkSession, lookup_landing: str, totals_root: str, root: str) -> DataFrame:
    """Replies to a lookup stream against the committed totals under ``totals_root``."""
    P.answer_lookups(read_lookup_stream(spark, lookup_landing), totals_root,
                     P.PipelineConfig("answer_lookups", root))
    return P.read_replies(spark, root)


def serve_live_lookups(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                       request_topic: str = "lookups", tag_partitions: int | None = None) -> DataFrame:
    """Replies to the requests of a topic that holds texts and requests, given while counting goes on."""
    terms = load_terms_from_table(spark, tables_dir)
    live.serve_lookups(_stream(spark, landing), terms, _config("serve_live_lookups", root, tag_partitions), request_topic)
    return P.read_replies(spark, root)


def apply_published_counts(spark: SparkSession, published: str, root: str, files_per_batch: int = 3,
                           stop_after_batches: int | None = None) -> DataFrame:
    """``place, total`` of a consumer that reads the published counts of a folder."""
    consumer.apply_published_counts(consumer.read_published(spark, published, files_per_batch=files_per_batch),
                                    P.PipelineConfig("apply_published_counts", root), stop_after_batches=stop_after_batches)
    return TB.read_totals(spark, root)


def watermarked_hourly_counts(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                              lateness: str = "1 hour", tag_partitions: int | None = None) -> DataFrame:
    """Hourly LOCATION counts of record time, records later than ``lateness`` dropped."""
    terms = load_terms_from_table(spark, tables_dir)
    P.watermarked_hourly_counts(_stream(spark, landing), terms,
                                _config("watermarked_hourly_counts", root, tag_partitions),
                                lateness=lateness)
    return P.latest_window_counts(spark, root)


def count_consistency_audit(spark: SparkSession, landing: Landing | str, tables_dir: str, root: str,
                            tag_partitions: int | None = None) -> DataFrame:
    """Published deltas, stored totals and a batch recount, side by side per place."""
    totals = queryable_totals(spark, landing, tables_dir, root, tag_partitions=tag_partitions)
    deltas = TB.committed_deltas(spark, root).groupBy("place").agg(
        F.sum("occurrences").cast("bigint").alias("delta_sum"))
    terms = load_terms_from_table(spark, tables_dir)
    messages = read_table(spark, tables_dir, "messages")
    recount = (count_locations(tagged_messages(messages, terms, keep=()))
               .withColumnRenamed("occurrences", "recount"))
    joined = (deltas.join(totals, "place", "full_outer").join(recount, "place", "full_outer")
              .select("place", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("delta_sum", "total", "recount")]))
    return joined.withColumn("agree", (F.col("delta_sum") == F.col("total"))
                             & (F.col("total") == F.col("recount")))


def main(argv: list[str] | None = None, spark: SparkSession | None = None, stream: DataFrame | None = None, **run) -> None:
    """Command line: run a stream against Kafka until it is stopped.

    Callers may pass a session, a stream in place of the input topics, and how long to run (see ``run_query``).
    """
    parser = argparse.ArgumentParser(description="Run a location-count stream.")
    parser.add_argument("pipeline", choices=["publish", "totals", "live", "watch"])
    parser.add_argument("job_name")
    parser.add_argument("input_topic")
    parser.add_argument("consumer_group")
    parser.add_argument("output_topic")
    parser.add_argument("broker")
    parser.add_argument("--tables", required=True, help="folder holding gazetteer.parquet")
    parser.add_argument("--root", required=True, help="shared folder for tables and checkpoint")
    parser.add_argument("--request-topic", help="live: topic whose records each name a place to look up")
    parser.add_argument("--reply-topic", help="live: topic for replies, which are also kept under the root folder")
    parser.add_argument("--place", action="append", default=[], help="watch: a place to follow; may be repeated")
    parser.add_argument("--legacy-format", action="store_true", help="publish the original producer's message text")
    parser.add_argument("--dedup-watermark", help="publish, totals, watch: forget record ids this much later, for example '3 days'")
    parser.add_argument("--max-offsets-per-trigger", default=None)
    args = parser.parse_args(argv)
    if args.pipeline == "live" and not args.request_topic:
        parser.error("live needs --request-topic")
    if args.pipeline == "watch" and not args.place:
        parser.error("watch needs at least one --place")

    if spark is None:
        from mentiontally.session import build_session

        spark = build_session(args.job_name)
    if stream is None:
        topics = [args.input_topic, args.request_topic] if args.pipeline == "live" else [args.input_topic]
        kafka = {"kafka.bootstrap.servers": args.broker, "subscribe": ",".join(topics),
                 "groupIdPrefix": args.consumer_group, "startingOffsets": "earliest"}
        if args.max_offsets_per_trigger:
            kafka["maxOffsetsPerTrigger"] = args.max_offsets_per_trigger
        stream = read_text_stream(spark, kafka_options=kafka)
    terms = load_terms_from_table(spark, args.tables)
    cfg = P.PipelineConfig(args.job_name, args.root, output_topic=args.output_topic, broker=args.broker, merge_every=100,
                           legacy_format=args.legacy_format, dedup_watermark=args.dedup_watermark)
    run = run or {"trigger": {"processingTime": "5 seconds"}, "forever": True}
    if args.pipeline == "live":
        live.serve_lookups(stream, terms, cfg, args.request_topic, args.reply_topic, **run)
    elif args.pipeline == "watch":
        places = spark.createDataFrame([(place,) for place in args.place], "place string")
        P.watch_places(stream, terms, places, cfg, **run)
    else:
        P.publish_location_counts(stream, terms, cfg, keep_totals=args.pipeline == "totals", **run)


if __name__ == "__main__":
    main()
