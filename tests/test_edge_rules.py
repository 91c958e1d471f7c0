"""Rules that ordinary rows don't show: line ends, equal offsets, commits during a merge, long term lists."""

import datetime as dt

from mentiontally.operators.gazetteer import gazetteer_terms, load_terms, validate_gazetteer
from mentiontally.operators.ingest_stats import late_messages
from mentiontally.operators.tagging import tag_entities
from mentiontally.plans.training import _tag_token_sequences
from mentiontally.sources.corpus import labelled_corpus_scan
from mentiontally.streaming import tables as TB


def test_term_with_a_line_end_is_refused(spark):
    rows = spark.createDataFrame([(1, "Tarnby\n", "LOCATION"), (2, "Tarnby", "LOCATION")],
                                 "term_id long, term string, label string").selectExpr(
        "*", "'made' as source", "timestamp'2026-01-01' as added_ts")
    assert [r["term"] for r in gazetteer_terms(rows).collect()] == ["Tarnby"]
    assert [r["term_id"] for r in validate_gazetteer(rows).collect()] == [1]


def test_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([(1, "f", 1, "a\tO\r"), (2, "f", 2, "b\tO\r\r")],
                                  "line_id long, file_name string, line_no int, line string")
    assert sorted((r["token"], r["label"]) for r in labelled_corpus_scan(lines).collect()) == [("a", "O"), ("b", "O\r")]


def test_records_at_one_offset_are_not_compared(spark):
    at = dt.datetime(2026, 3, 1, 12)
    rows = [(1, 0, 5, at), (2, 0, 5, at - dt.timedelta(hours=3)), (3, 0, 6, at - dt.timedelta(hours=3))]
    messages = spark.createDataFrame(rows, "msg_id long, topic_partition int, topic_offset long, record_ts timestamp")
    assert [r["msg_id"] for r in late_messages(messages).collect()] == [3]


def test_batch_committed_during_a_merge_counts_once(spark, scratch, monkeypatch):
    def commit(batch):
        TB.write_batch(spark.createDataFrame([("Tarnby", 1)], "place string, occurrences long"), f"{scratch}/deltas", batch)
        TB.commit_batch(spark, scratch, batch)

    commit(0)
    real = TB.last_committed

    def then_commit(*args):
        last = real(*args)
        if last == 0:
            commit(1)
        return last

    monkeypatch.setattr(TB, "last_committed", then_commit)
    TB.merge_totals_snapshot(spark, scratch)
    monkeypatch.undo()
    assert [tuple(r) for r in TB.read_totals(spark, scratch).collect()] == [("Tarnby", 2)]


def test_long_term_list_tags_streams_and_sequences(spark, scratch):
    gazetteer = spark.createDataFrame([("Tarnby", "LOCATION"), ("Tarnby Mill", "ORGANIZATION"), ("Ode", "PERSON")],
                                      "term string, label string")
    split = load_terms(spark, gazetteer, max_terms=1)
    assert split.pieces == 3
    spark.createDataFrame([("Ode of Tarnby Mill",)], "text string").write.parquet(scratch)
    stream = tag_entities(spark.readStream.schema("text string").parquet(scratch), split)
    query = stream.writeStream.format("memory").queryName("split_terms").trigger(availableNow=True).start()
    query.awaitTermination()
    spans = spark.table("split_terms").first()["spans"]
    assert [s["mention"] for s in spans] == ["Ode", "Tarnby Mill"]
    tokens = spark.createDataFrame([(1, ["Ode", "of", "Tarnby", "Mill"])], "seq_id long, tokens array<string>")
    found = {(r["label"], r["first"], r["last"]) for r in _tag_token_sequences(tokens, split).collect()}
    assert found == {("PERSON", 0, 0), ("ORGANIZATION", 2, 3)}
