"""Streaming jobs on a small landed topic built by the test (made-up texts)."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from mentiontally.operators.gazetteer import load_terms
from mentiontally.sources.tables import MESSAGES_SCHEMA
from mentiontally.streaming import pipelines as P
from mentiontally.streaming import tables as TB
from mentiontally.streaming.source import read_lookup_stream, read_text_stream

TERMS = [("London", "LOCATION"), ("LONDON", "LOCATION"), ("Paris", "LOCATION"),
         ("United States", "LOCATION"), ("King's Cross", "LOCATION"), ("Scotland", "LOCATION"),
         ("Harlow", "PERSON"), ("Brandt", "PERSON"), ("Scotland Bank", "ORGANIZATION")]

# Four made-up batches; message 2 is delivered again in batch 3.
BATCHES = [
    [(1, "Harlow left London for Paris."), (2, "London, always London.")],
    [(3, "Brandt wrote from the United States to Scotland Bank."), (4, ""), (5, None),
     (6, "LONDON is not London.")],
    [(7, "Nothing happened.")],
    [(8, "From King's Cross to Paris."), (9, "From King's Cross to Paris."), (2, "London, always London.")],
]
DELTAS = [{"London": 3, "Paris": 1}, {"LONDON": 1, "London": 1, "United States": 1}, {},
          {"King's Cross": 2, "Paris": 2}]
TOTALS = {"King's Cross": 2, "LONDON": 1, "London": 4, "Paris": 3, "United States": 1}


def land(spark, folder):
    t0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    offset = 0
    for b, rows in enumerate(BATCHES):
        data = []
        for mid, text in rows:
            value = None if text is None else text.encode("utf-8")
            data.append((mid, "texts", 0, offset, t0 + datetime.timedelta(minutes=offset), "feed-a", value))
            offset += 1
        spark.createDataFrame(data, MESSAGES_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{b:05d}")
    return f"{folder}/b*"


@pytest.fixture()
def terms(spark):
    return load_terms(spark, spark.createDataFrame(TERMS, "term string, label string"))


def test_per_batch_deltas_and_totals(spark, terms, scratch):
    landing = land(spark, f"{scratch}/in")
    cfg = P.PipelineConfig("totals", f"{scratch}/out", merge_every=2)
    P.publish_location_counts(read_text_stream(spark, landing), terms, cfg, keep_totals=True)
    deltas = TB.committed_deltas(spark, cfg.root).collect()
    by_batch = [dict() for _ in BATCHES]
    for r in deltas:
        by_batch[r["batch_id"]][r["place"]] = r["occurrences"]
    assert by_batch == DELTAS
    published = spark.read.parquet(f"{cfg.root}/published").collect()
    assert {(r["batch_id"], r["key"], json.loads(r["value"])["count"]) for r in published} == \
        {(b, p, n) for b, d in enumerate(DELTAS) for p, n in d.items()}
    totals = {r["place"]: r["total"] for r in TB.read_totals(spark, cfg.root).collect()}
    assert totals == TOTALS
    merged = {r["place"]: (r["total"], r["last_batch_id"]) for r in TB.merge_totals_snapshot(spark, cfg.root).collect()}
    assert merged == {p: (n, 3) for p, n in TOTALS.items()}
    again = {r["place"]: r["total"] for r in TB.merge_totals_snapshot(spark, cfg.root).collect()}
    assert again == TOTALS
    assert {r["place"]: r["total"] for r in TB.read_totals(spark, cfg.root).collect()} == TOTALS


def test_stop_and_resume_from_checkpoint(spark, terms, scratch):
    landing = land(spark, f"{scratch}/in")
    cfg = P.PipelineConfig("resume", f"{scratch}/out")
    P.publish_location_counts(read_text_stream(spark, landing), terms, cfg, keep_totals=True,
                              stop_after_batches=2)
    partial = {r["place"]: r["total"] for r in TB.read_totals(spark, cfg.root).collect()}
    assert all(partial.get(p, 0) <= n for p, n in TOTALS.items())
    P.publish_location_counts(read_text_stream(spark, landing), terms, cfg, keep_totals=True)
    assert {r["place"]: r["total"] for r in TB.read_totals(spark, cfg.root).collect()} == TOTALS


def test_uncommitted_batch_is_invisible(spark, scratch):
    root = f"{scratch}/out"
    rows = spark.createDataFrame([("Paris", 2)], "place string, occurrences long")
    TB.write_batch(rows, f"{root}/deltas", 0)
    TB.commit_batch(spark, root, 0)
    TB.write_batch(rows, f"{root}/deltas", 1)
    assert {r["place"]: r["total"] for r in TB.read_totals(spark, root).collect()} == {"Paris": 2}


def test_running_totals_in_state(spark, terms, scratch):
    landing = land(spark, f"{scratch}/in")
    cfg = P.PipelineConfig("running", f"{scratch}/out")
    P.stream_running_totals(read_text_stream(spark, landing), terms, cfg)
    got = {r["place"]: r["total"] for r in P.latest_running_totals(spark, cfg.root).collect()}
    assert got == TOTALS
    assert {r["place"]: r["total"] for r in P.state_totals(spark, cfg.checkpoint).collect()} == TOTALS


def test_lookup_stream_replies_once(spark, terms, scratch):
    landing = land(spark, f"{scratch}/in")
    totals = P.PipelineConfig("totals", f"{scratch}/totals")
    P.publish_location_counts(read_text_stream(spark, landing), terms, totals, keep_totals=True)
    reqs = [(1, "c", datetime.datetime(2026, 3, 2), "United States"), (2, "c", datetime.datetime(2026, 3, 2), "London"),
            (3, "d", datetime.datetime(2026, 3, 2), "London"), (4, "d", datetime.datetime(2026, 3, 2), "london"),
            (5, "d", datetime.datetime(2026, 3, 2), "London Paris"), (6, "e", datetime.datetime(2026, 3, 2), "Scotland"),
            (7, "e", datetime.datetime(2026, 3, 2), "Harlow"), (8, "e", datetime.datetime(2026, 3, 2), "")]
    df = spark.createDataFrame(reqs, "request_id long, client string, requested_ts timestamp, args string")
    df.coalesce(1).write.parquet(f"{scratch}/req/b00000")
    df.coalesce(1).write.parquet(f"{scratch}/req/b00001")
    cfg = P.PipelineConfig("lookups", f"{scratch}/replies")
    P.answer_lookups(read_lookup_stream(spark, f"{scratch}/req/b*"), totals.root, cfg)
    got = sorted(tuple(r) for r in P.read_replies(spark, cfg.root).collect())
    assert got == [(1, "United States", 1), (2, "London", 4), (3, "London", 4)]


def test_stream_spans_and_quarantine(spark, terms, scratch):
    landing = land(spark, f"{scratch}/in")
    cfg = P.PipelineConfig("spans", f"{scratch}/out")
    P.stream_entity_spans(read_text_stream(spark, landing), terms, cfg)
    spans = spark.read.parquet(f"{cfg.root}/spans")
    assert spans.where(F.col("msg_id") == 2).count() == 2
    assert spans.count() == 3 + 2 + 3 + 2 + 2 + 2
    quarantine = {r["msg_id"]: r["reason"] for r in spark.read.parquet(f"{cfg.root}/quarantine").collect()}
    assert quarantine == {4: "empty_value", 5: "null_value"}


def test_kafka_records_map_to_messages(spark):
    from mentiontally.streaming.source import kafka_records_as_messages

    # Made-up records shaped like the Kafka source's rows.
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "headers array<struct<key:string,value:binary>>")
    ts = datetime.datetime(2026, 3, 1, 12, 0)
    rows = [(b"feed-a", b"London", "texts", 3, 17, ts, [("msg_id", (42).to_bytes(8, "big"))]),
            (None, b"Paris", "texts", 1, 5, ts, [])]
    got = kafka_records_as_messages(spark.createDataFrame(rows, schema))
    assert [f.name for f in got.schema.fields] == [f.name for f in MESSAGES_SCHEMA.fields]
    out = {r["topic_offset"]: r for r in got.collect()}
    assert out[17]["msg_id"] == 42 and out[17]["feed"] == "feed-a" and out[17]["topic_partition"] == 3
    assert out[5]["msg_id"] is not None and out[5]["feed"] is None and out[5]["value"] == b"Paris"


def test_watermark_bounded_dedup_keeps_totals(spark, terms, scratch):
    landing = land(spark, f"{scratch}/in")
    cfg = P.PipelineConfig("bounded", f"{scratch}/out", dedup_watermark="3 days")
    P.publish_location_counts(read_text_stream(spark, landing), terms, cfg, keep_totals=True)
    assert {r["place"]: r["total"] for r in TB.read_totals(spark, cfg.root).collect()} == TOTALS


def test_kafka_sink_frame(spark):
    counts = spark.createDataFrame([("King's Cross", 2), ('Say "hi"', 1)], "place string, occurrences long")
    rows = {r["key"]: r for r in P.kafka_frame(counts, "job-1", 7).collect()}
    assert json.loads(rows['Say "hi"']["value"]) == {"place": 'Say "hi"', "count": 1}
    assert {h["key"]: bytes(h["value"]) for h in rows["King's Cross"]["headers"]} == \
        {"job": b"job-1", "batch_id": b"7"}
    legacy = {r["key"]: r["value"] for r in P.kafka_frame(counts, "job-1", 7, legacy=True).collect()}
    assert legacy["King's Cross"] == "{ 'place':'King's Cross', 'count':2'}"


@pytest.mark.parametrize("cut", ["one_batch", "one_per_message"])
def test_totals_do_not_depend_on_batching(spark, terms, scratch, cut):
    rows = [row for batch in BATCHES for row in batch]
    groups = [rows] if cut == "one_batch" else [[r] for r in rows]
    t0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    for b, group in enumerate(groups):
        data = [(mid, "texts", 0, b * 100 + i, t0, None, None if text is None else text.encode("utf-8"))
                for i, (mid, text) in enumerate(group)]
        spark.createDataFrame(data, MESSAGES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/b{b:05d}")
    landing = f"{scratch}/in/b*"
    totals_cfg = P.PipelineConfig("t", f"{scratch}/totals")
    P.publish_location_counts(read_text_stream(spark, landing), terms, totals_cfg, keep_totals=True)
    state_cfg = P.PipelineConfig("s", f"{scratch}/state")
    P.stream_running_totals(read_text_stream(spark, landing), terms, state_cfg)
    summed = {}
    for r in TB.committed_deltas(spark, totals_cfg.root).collect():
        summed[r["place"]] = summed.get(r["place"], 0) + r["occurrences"]
    assert summed == TOTALS
    assert {r["place"]: r["total"] for r in TB.read_totals(spark, totals_cfg.root).collect()} == TOTALS
    assert {r["place"]: r["total"] for r in P.latest_running_totals(spark, state_cfg.root).collect()} == TOTALS


def test_failure_between_deltas_and_publish_is_redone_once(spark, terms, scratch, monkeypatch):
    landing = land(spark, f"{scratch}/in")
    cfg = P.PipelineConfig("crash", f"{scratch}/out")
    real_publish = P.publish_counts

    def failing(counts, config, batch_id):
        if batch_id == 1:
            raise RuntimeError("made-up failure after the deltas were written")
        real_publish(counts, config, batch_id)

    monkeypatch.setattr(P, "publish_counts", failing)
    with pytest.raises(Exception):
        P.publish_location_counts(read_text_stream(spark, landing), terms, cfg, keep_totals=True)
    assert TB.last_committed(spark, cfg.root) == 0
    monkeypatch.setattr(P, "publish_counts", real_publish)
    P.publish_location_counts(read_text_stream(spark, landing), terms, cfg, keep_totals=True)
    assert {r["place"]: r["total"] for r in TB.read_totals(spark, cfg.root).collect()} == TOTALS
    published = spark.read.parquet(f"{cfg.root}/published").collect()
    keys = [(r["batch_id"], r["key"]) for r in published]
    assert len(keys) == len(set(keys))
    assert sorted(set(keys)) == sorted((b, p) for b, d in enumerate(DELTAS) for p in d)


@pytest.mark.parametrize("lateness,london", [("1 hour", 1), ("5 hours", 2)])
def test_watermark_drops_records_later_than_the_limit(spark, terms, scratch, lateness, london):
    """A record older than the watermark is dropped once the watermark has
    passed it (late records are filtered with the previous batch's
    watermark); within the limit nothing is dropped."""
    t = datetime.datetime(2026, 3, 1, 10, 0, tzinfo=datetime.timezone.utc)
    # Made-up batches: on time, two hours later (twice), then a record from 10:30.
    batches = [[(1, t, "London")], [(2, t + datetime.timedelta(hours=2), "Paris")],
               [(3, t + datetime.timedelta(hours=2, minutes=10), "Paris")],
               [(4, t + datetime.timedelta(minutes=30), "London")]]
    for b, rows in enumerate(batches):
        data = [(mid, "texts", 0, b, ts, None, text.encode("utf-8")) for mid, ts, text in rows]
        spark.createDataFrame(data, MESSAGES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/b{b:05d}")
    cfg = P.PipelineConfig("wm", f"{scratch}/out")
    P.watermarked_hourly_counts(read_text_stream(spark, f"{scratch}/in/b*"), terms, cfg, lateness=lateness)
    got = {(r["window_start"].hour, r["place"]): r["occurrences"]
           for r in P.latest_window_counts(spark, cfg.root).collect()}
    assert got == {(10, "London"): london, (12, "Paris"): 2}


def test_batches_are_stored_with_strong_compression(spark, scratch):
    TB.write_batch(spark.range(10), scratch, 0)
    files = [r[0] for r in spark.read.parquet(f"{scratch}/batch_id=0").select("_metadata.file_path").distinct().collect()]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
