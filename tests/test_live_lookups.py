"""Lookups answered while a stream counts, on made-up texts and requests."""

import datetime
import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from mentiontally.operators.gazetteer import load_terms
from mentiontally.plans import streams
from mentiontally.session import STATE_STORE
from mentiontally.sources.tables import MESSAGES_SCHEMA
from mentiontally.streaming import tables as TB
from mentiontally.streaming.live import place_totals, serve_lookups
from mentiontally.streaming.pipelines import PipelineConfig, read_replies
from mentiontally.streaming.source import read_text_stream

TERMS = [("London", "LOCATION"), ("LONDON", "LOCATION"), ("Paris", "LOCATION"), ("Harlow", "PERSON")]

# Per day: texts (id, text), then requests (id, place). Text 2 comes again on day 1, request 7 on day 2.
DAYS = [
    ([(1, "Harlow left London for Paris."), (2, "London, always London."), (3, ""), (4, None)],
     [(1, "London"), (2, "Paris"), (3, "LONDON"), (4, "London "), (5, "Harlow"), (6, "")]),
    ([(2, "London, always London."), (5, "LONDON is not London.")], [(7, "London"), (8, "London"), (9, "LONDON")]),
    ([(6, "Nothing happened.")], [(7, "London"), (10, "Paris")]),
    ([(7, "Paris, Paris, Paris.")], [(11, "Paris"), (12, "Rome")]),
]
REPLIES = {(1, "London", 3), (2, "Paris", 1), (7, "London", 4), (8, "London", 4), (9, "LONDON", 1), (10, "Paris", 1), (11, "Paris", 4)}
TOTALS = {"London": 4, "LONDON": 1, "Paris": 4}


def land(spark, folder, cuts):
    """Write the records in order, starting a new file before each place in ``cuts``."""
    start = datetime.datetime(2026, 3, 1, 12, tzinfo=datetime.timezone.utc)
    records = []
    for day, (texts, requests) in enumerate(DAYS):
        at = start + datetime.timedelta(days=day)
        if day == 1:
            records += [(2, "texts", 0, 1, start, None, b"London, always London.")]
            texts = texts[1:]
        records += [(i, "texts", 0, i, at, None, None if t is None else t.encode()) for i, t in texts]
        sent = [(i, start + datetime.timedelta(days=1) if (day, i) == (2, 7) else at, place) for i, place in requests]
        records += [(i, "asked", 0, i, ts, None, place.encode()) for i, ts, place in sent]
    edges = [0, *cuts, len(records)]
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        spark.createDataFrame(records[low:high], MESSAGES_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{k:05d}")
    return f"{folder}/b*"


@pytest.fixture()
def terms(spark):
    return load_terms(spark, spark.createDataFrame(TERMS, "term string, label string"))


def replies(spark, root):
    found = Counter(map(tuple, read_replies(spark, root).collect()))
    assert set(found.values()) == {1}
    return set(found)


@pytest.mark.parametrize("cuts", [[], [10, 15, 18], [2, 7, 11, 17]])
def test_replies_do_not_depend_on_batches(spark, terms, scratch, cuts):
    cfg = PipelineConfig("live", f"{scratch}/out")
    serve_lookups(read_text_stream(spark, land(spark, f"{scratch}/in", cuts)), terms, cfg, "asked")
    assert replies(spark, cfg.root) == REPLIES
    assert {r.place: r.total for r in TB.read_totals(spark, cfg.root).collect()} == TOTALS
    published = TB.committed_only(spark, cfg.root, "published")
    assert published.groupBy("key").agg(F.sum(F.get_json_object("value", "$.count").cast("long"))).rdd.collectAsMap() == TOTALS


def test_sessions_with_another_state_store(spark, terms, scratch):
    before = spark.conf.get(STATE_STORE)
    plain = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_STORE, plain)
    try:
        cfg = PipelineConfig("live", f"{scratch}/out")
        serve_lookups(read_text_stream(spark, land(spark, f"{scratch}/in", [])), terms, cfg, "asked")
        assert spark.conf.get(STATE_STORE) == plain
    finally:
        spark.conf.set(STATE_STORE, before)
    assert replies(spark, cfg.root) == REPLIES


def test_the_processor_starts_where_the_package_is_missing():
    bare = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    load = "import pickle, sys; pickle.load(sys.stdin.buffer).close(); assert 'mentiontally' not in sys.modules"
    subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(place_totals()), env=bare, cwd="/", check=True)


def test_a_stopped_stream_neither_counts_nor_replies_twice(spark, terms, scratch):
    landing = land(spark, f"{scratch}/in", [5, 10, 13])
    cfg = PipelineConfig("live", f"{scratch}/out", merge_every=1)
    serve_lookups(read_text_stream(spark, landing), terms, cfg, "asked", stop_after_batches=2)
    assert replies(spark, cfg.root) <= REPLIES
    serve_lookups(read_text_stream(spark, landing), terms, cfg, "asked")
    assert replies(spark, cfg.root) == REPLIES
    assert {r.place: r.total for r in TB.read_totals(spark, cfg.root).collect()} == TOTALS


def test_command_line(spark, scratch, monkeypatch):
    spark.createDataFrame([(i, *t, "made-up", datetime.datetime(2025, 1, 1)) for i, t in enumerate(TERMS)],
                          "term_id long, term string, label string, source string, added_ts timestamp").write.parquet(f"{scratch}/gazetteer.parquet")
    stream = read_text_stream(spark, land(spark, f"{scratch}/in", [10]))
    monkeypatch.setattr("mentiontally.streaming.live.publish_counts", lambda *_: None)
    given = lambda kind, *more: [kind, "job", "texts", "group", "counts", "broker", "--tables", scratch, "--root", f"{scratch}/{kind}", *more]
    streams.main(given("live", "--request-topic", "asked"), spark, stream, trigger=None)
    assert replies(spark, f"{scratch}/live") == REPLIES
    texts = stream.where("topic = 'texts'")
    streams.main(given("watch", "--place", "Paris", "--place", "Rome"), spark, texts, trigger={"processingTime": "0 seconds"})
    assert [tuple(r) for r in streams.P.latest_watched(spark, f"{scratch}/watch").collect()] == [("Paris", 4)]
    with pytest.raises(SystemExit):
        streams.main(given("live"), spark, stream)
