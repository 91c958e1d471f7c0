"""Count places and answer lookups in one stream.

Texts and lookup requests arrive as topics of the same stream. Each place keeps its mentions per day
in keyed state, and requests for a place meet its counts there. So a
request is answered in the batch that delivers it, without reading a table of totals, and
hot places cost no more state than others.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from mentiontally.operators.gazetteer import TermList
from mentiontally.operators.tagging import mentions_of_class, tag_entities
from mentiontally.session import rocksdb_state
from mentiontally.sources.messages import decoded_text
from mentiontally.streaming import tables as TB
from mentiontally.streaming.pipelines import PipelineConfig, publish_counts, run_query

_ROWS = "place string, day int, n bigint, request_id bigint, asks boolean"


def place_totals() -> StatefulProcessor:
    """A processor that keeps the mentions of each place and answers requests for it.

    Spark also starts it in a process of its own beside the driver, which lacks packages sent
    with ``addPyFile``. Since the class is made here, it is sent whole and not by its name.
    """

    class PlaceTotals(StatefulProcessor):
        """Mentions of one place per day. Counts a batch's mentions first, then answers its requests."""

        def init(self, handle) -> None:
            self.days = handle.getMapState("days", "day int", "n bigint")

        def handleInputRows(self, key, rows, timerValues) -> Iterator:
            import numpy as np
            import pandas as pd

            new, asked = {}, []
            for part in rows:
                for day, n in part.loc[~part["asks"]].groupby("day")["n"].sum().items():
                    new[int(day)] = new.get(int(day), 0) + int(n)
                asked.append(part.loc[part["asks"], ["day", "request_id"]])
            for day, n in new.items():
                before = self.days.getValue((day,))
                self.days.updateValue((day,), (n + (before[0] if before else 0),))
            if new:
                yield pd.DataFrame({"place": [key[0]], "n": [sum(new.values())], "request_id": [0], "asks": [False]})
            if not any(map(len, asked)) or not self.days.exists():
                return
            totals = sorted((day[0], n[0]) for day, n in self.days.iterator())
            days = np.array([day for day, _ in totals])
            sums = np.concatenate([[0], np.cumsum([n for _, n in totals])])
            for part in asked:
                found = sums[np.searchsorted(days, part["day"].to_numpy(), side="right")]
                replies = pd.DataFrame({"place": key[0], "n": found, "request_id": part["request_id"].to_numpy(), "asks": True})
                yield replies[replies["n"] > 0]

        def close(self) -> None:
            pass

    return PlaceTotals()


def _combined(batches: Iterator) -> Iterator:
    """Add up the mentions of each place and day in a batch of rows before they are shuffled."""
    import pyarrow as pa

    for batch in batches:
        if batch.num_rows:
            found = pa.Table.from_batches([batch]).group_by(["place", "day", "request_id", "asks"]).aggregate([("n", "sum")])
            yield from found.select(["place", "day", "n_sum", "request_id", "asks"]).rename_columns(
                ["place", "day", "n", "request_id", "asks"]).to_batches()


def mentions_and_requests(stream: DataFrame, terms: TermList, request_topic: str, spread: int | None = None) -> DataFrame:
    """``place, day, n, request_id, asks`` of a stream with text and request topics, each record once.

    A request's body is the place it asks for, taken whole. Copies have the same ``msg_id``;
    ids of texts and of requests are apart.
    """
    rows = stream.select("msg_id", F.unix_date(F.to_date("record_ts")).alias("day"), (F.col("topic") == request_topic).alias("asks"), "value")
    rows = rows.select("msg_id", "day", "asks", F.when(F.col("asks"), F.col("value").cast("string")).alias("args"),
                       F.when(~F.col("asks") & (F.octet_length("value") > 0), decoded_text("value")).alias("text"))
    if spread:
        rows = rows.repartition(spread)
    once = tag_entities(rows, terms).drop("text").dropDuplicates(["asks", "msg_id"])
    places = F.when(F.col("asks"), F.array("args")).otherwise(mentions_of_class("spans", "LOCATION"))
    found = once.select("day", "asks", "msg_id", F.explode(places).alias("place")).where("place is not null").select(
        "place", "day", F.when(F.col("asks"), 0).otherwise(1).cast("bigint").alias("n"),
        F.when(F.col("asks"), F.col("msg_id")).otherwise(0).alias("request_id"), "asks")
    return found.mapInArrow(_combined, _ROWS)


def serve_lookups(stream: DataFrame, terms: TermList, cfg: PipelineConfig, request_topic: str,
                  reply_topic: str | None = None, **run) -> StreamingQuery:
    """Publish each batch's counts per place, keep totals, and write replies, in one query.

    A reply holds the mentions of its place in all texts delivered so far that are dated up to the
    request's day (UTC). Requests for places without any get none. Per batch, counts go to
    ``deltas`` and the output topic, replies to ``replies`` (and ``reply_topic``, with a broker), and the commit comes
    last; a batch that runs again after a stop replaces its own output.
    """
    spark = stream.sparkSession
    done = [TB.last_committed(spark, cfg.root)]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= done[0]:
            return
        batch = batch.persist()
        counts = batch.where("not asks").select("place", F.col("n").alias("occurrences"))
        replies = batch.where("asks").select("request_id", F.col("place").alias("args"), F.col("n").alias("individual_count"))
        TB.write_batch(counts, f"{cfg.root}/deltas", batch_id)
        publish_counts(counts, cfg, batch_id)
        TB.write_batch(replies, f"{cfg.root}/replies", batch_id)
        if reply_topic and cfg.broker:
            (replies.select(F.col("request_id").cast("string").alias("key"), F.to_json(F.struct("args", "individual_count")).alias("value"))
             .write.format("kafka").option("kafka.bootstrap.servers", cfg.broker).option("topic", reply_topic)
             .options(**cfg.kafka_options).save())
        TB.commit_batch(spark, cfg.root, batch_id)
        done[0] = batch_id
        batch.unpersist()
        if cfg.merge_every and (batch_id + 1) % cfg.merge_every == 0:
            TB.merge_totals_snapshot(spark, cfg.root)

    answered = mentions_and_requests(stream, terms, request_topic, cfg.tag_partitions).groupBy("place").transformWithStateInPandas(
        place_totals(), "place string, n bigint, request_id bigint, asks boolean", "append", "none")
    writer = answered.writeStream.queryName(cfg.job_name).option("checkpointLocation", cfg.checkpoint).foreachBatch(per_batch)
    with rocksdb_state(spark):
        return run_query(writer, **run)


def lookup_records(requests: DataFrame, topic: str) -> DataFrame:
    """Lookup requests as records of ``topic``, with the columns of text records."""
    return requests.select(F.col("request_id").alias("msg_id"), F.lit(topic).alias("topic"), F.lit(0).alias("topic_partition"),
                           F.col("request_id").alias("topic_offset"), F.col("requested_ts").alias("record_ts"),
                           F.col("client").alias("feed"), F.col("args").cast("binary").alias("value"))
