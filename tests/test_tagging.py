"""The term-list tagger against an independent brute-force scan, and hand cases."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from helpers import brute_location_counts, brute_message_spans, brute_spans
from mentiontally.operators import mentions as M
from mentiontally.operators import tagging
from mentiontally.operators.gazetteer import load_terms
from mentiontally.plans import batch as B

HAND_TERMS = [
    ("London", "LOCATION"), ("LONDON", "LOCATION"), ("Paris", "LOCATION"),
    ("United States", "LOCATION"), ("King's Cross", "LOCATION"), ("Scotland", "LOCATION"),
    ("Harlow", "PERSON"), ("Brandt", "PERSON"), ("Scotland Bank", "ORGANIZATION"),
]

# Made-up sentences exercising each tagging rule.
HAND_CASES = [
    ("Harlow left London for Paris.", [("PERSON", 0, 6), ("LOCATION", 12, 18), ("LOCATION", 23, 28)]),
    ("London, always London.", [("LOCATION", 0, 6), ("LOCATION", 15, 21)]),
    ("Brandt wrote from the United States to Scotland Bank.",
     [("PERSON", 0, 6), ("LOCATION", 22, 35), ("ORGANIZATION", 39, 52)]),
    ("LONDON is not London.", [("LOCATION", 0, 6), ("LOCATION", 14, 20)]),
    ("Nothing happened.", []),
    ("From King's Cross to Paris.", [("LOCATION", 5, 17), ("LOCATION", 21, 26)]),
    ("\U0001F600 London", [("LOCATION", 2, 8)]),
    ("Londoner in London's fog", [("LOCATION", 12, 18)]),
    ("éLondon", []),
    ("Scotland Banks", [("LOCATION", 0, 8)]),
    ("   ", []),
    ("United\nStates", []),
]


def _hand_frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id long, text string")


def test_hand_cases(spark):
    gaz = spark.createDataFrame(HAND_TERMS, "term string, label string")
    terms = load_terms(spark, gaz)
    texts = [t for t, _ in HAND_CASES]
    tagged = M.tag_texts(_hand_frame(spark, texts), terms).collect()
    got = {r["msg_id"]: [(s["label"], s["span_begin"], s["span_end"]) for s in r["spans"]] for r in tagged}
    for i, (text, expected) in enumerate(HAND_CASES):
        assert got[i] == expected, text
        assert brute_spans(text, dict(HAND_TERMS)) == expected, text


def test_spans_are_exact_slices(spark):
    gaz = spark.createDataFrame(HAND_TERMS, "term string, label string")
    terms = load_terms(spark, gaz)
    rows = M.tag_texts(_hand_frame(spark, [t for t, _ in HAND_CASES]), terms).collect()
    for r in rows:
        last = 0
        for s in r["spans"]:
            assert s["span_begin"] >= last
            assert r["text"][s["span_begin"]:s["span_end"]] == s["mention"]
            last = s["span_end"]


def test_pieces_path_equals_single_broadcast(spark, tables_dir):
    """A term list split into pieces tags exactly like one automaton."""
    from mentiontally.operators.gazetteer import load_terms_from_table
    from mentiontally.sources.tables import read_table

    whole = load_terms_from_table(spark, tables_dir)
    split = load_terms_from_table(spark, tables_dir, max_terms=400)
    assert split.pieces > 1
    texts = M.message_texts(read_table(spark, tables_dir, "messages")).distinct()
    norm = F.transform("spans", lambda s: F.struct(s["label"], s["span_begin"], s["span_end"], s["mention"]))
    a = {r["msg_id"]: r["s"] for r in M.tag_texts(texts, whole).select("msg_id", norm.alias("s")).collect()}
    b = {r["msg_id"]: r["s"] for r in M.tag_texts(texts, split).select("msg_id", norm.alias("s")).collect()}
    assert a == b


def test_long_lists_joined_with_texts_tag_like_one_automaton(spark, odd_dir):
    from mentiontally.operators.gazetteer import load_terms_from_table
    from mentiontally.sources.tables import read_table

    messages = read_table(spark, odd_dir, "messages")
    split = load_terms_from_table(spark, odd_dir, max_terms=400)
    tagged = [M.tagged_messages(messages, terms).orderBy("msg_id", "feed", "record_ts").collect()
              for terms in (load_terms_from_table(spark, odd_dir), split)]
    assert split.pieces > 1 and tagged[0] == tagged[1] and any(r["spans"] for r in tagged[0])


def test_empty_term_list_fails_before_start(spark):
    gaz = spark.createDataFrame([(" bad", "LOCATION"), (None, "PERSON")], "term string, label string")
    with pytest.raises(ValueError):
        load_terms(spark, gaz)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_entity_spans_match_brute_force(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    expected = brute_message_spans(folder)
    got = B.entity_spans(spark, folder, out_dir=scratch).collect()
    by_msg = {}
    for r in got:
        by_msg.setdefault(r["msg_id"], []).append((r["label"], r["span_begin"], r["span_end"], r["mention"]))
    for k in by_msg:
        by_msg[k].sort(key=lambda s: s[1])
    assert {k: v for k, v in expected.items() if v} == by_msg


def test_location_counts_match_brute_force(spark, tables_dir, scratch):
    got = {r["place"]: r["occurrences"] for r in B.location_counts(spark, tables_dir, out_dir=scratch).collect()}
    assert got == dict(brute_location_counts(tables_dir))
    assert got


def test_extract_lists_keep_every_message(spark, odd_dir):
    spans = brute_message_spans(odd_dir)
    rows = {r["msg_id"]: r["locations"] for r in B.extract_locations(spark, odd_dir).collect()}
    assert set(rows) == set(spans)
    for k, v in spans.items():
        assert rows[k] == [m for lab, _, _, m in v if lab == "LOCATION"]


def test_span_text_matches_mentions(spark, odd_dir):
    spans = brute_message_spans(odd_dir)
    for r in B.span_text(spark, odd_dir).collect():
        assert r["mentions"] == [m for _, _, _, m in spans[r["msg_id"]]]
        assert r["labels"] == [lab for lab, _, _, _ in spans[r["msg_id"]]]


def test_filter_entity_class_after_tagging(spark, odd_dir):
    spans = brute_message_spans(odd_dir)
    expected = Counter((k, b) for k, v in spans.items() for lab, b, _, _ in v if lab == "ORGANIZATION")
    got = Counter((r["msg_id"], r["span_begin"]) for r in B.filter_entity_class(spark, odd_dir).collect())
    assert got == expected
    assert B.filter_entity_class(spark, odd_dir, label="organization").count() == 0


def test_failed_records_are_kept_as_rejects(spark):
    gaz = spark.createDataFrame(HAND_TERMS, "term string, label string")
    terms = load_terms(spark, gaz)
    texts = _hand_frame(spark, ["London and Paris", "refuse me", "Paris"])
    rows = {r["msg_id"]: r for r in M.tag_texts(texts, terms, fail_when=lambda t: t == "refuse me").collect()}
    assert rows[1]["spans"] is None and "refused" in rows[1]["tag_error"]
    assert [s["mention"] for s in rows[0]["spans"]] == ["London", "Paris"]
    assert [s["mention"] for s in rows[2]["spans"]] == ["Paris"]


def test_a_task_holds_few_rows_at_a_time():
    class Terms:
        value = (("London", "LOCATION"),)

    texts = ["London", None, "in London", ""] * 1000
    batch = pa.record_batch({"msg_id": pa.array(range(len(texts))), "text": pa.array(texts)})
    tagged = list(tagging._tagger([Terms], "text", "msg_id")([batch]))
    assert max(part.num_rows for part in tagged) <= 1000
    assert pa.Table.from_batches(tagged).drop_columns(["spans", "tag_error"]).to_pydict() == batch.to_pydict()
    span = {"label": "LOCATION", "span_begin": 0, "span_end": 6, "mention": "London"}
    later = span | {"span_begin": 3, "span_end": 9}
    assert [s for part in tagged for s in part["spans"].to_pylist()] == [[span], [], [later], []] * 1000
