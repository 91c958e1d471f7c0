"""Unlisted names, corrections after new terms, daily trends and wider neighbour features."""

import datetime
import re
import unicodedata
from collections import Counter, defaultdict
from unittest import mock

import pytest

from helpers import brute_location_counts, brute_spans, read_rows, usable_terms
from mentiontally.operators import counts as C
from mentiontally.operators.candidates import unlisted_names
from mentiontally.plans import batch as B
from mentiontally.plans import corrections as R
from mentiontally.sources.tables import read_table
from mentiontally.streaming import tables as TB
from mentiontally.streaming.pipelines import PipelineConfig


def test_unlisted_names_by_hand():
    # Made-up sentences.
    text = "Old Mill saw Anna Berg today. Then\nKarl met Eva  Lund, near Tarnby Bay. ǅura ran; so did ǅura"
    at = text.index("Tarnby")
    assert unlisted_names(text, [(at, at + 6)]) == ["Anna Berg", "Eva", "Lund", "Bay", "ǅura"]
    assert unlisted_names("", []) == [] and unlisted_names("He saw Ana", [(0, 10)]) == []


def test_term_candidates_match_plain_python(spark, odd_dir):
    terms = usable_terms([(r["term"], r["label"]) for r in read_rows(odd_dir, "gazetteer")])
    mentions, messages, seen = Counter(), defaultdict(set), set()
    for r in read_rows(odd_dir, "messages"):
        if not r["value"] or r["msg_id"] in seen:
            continue
        seen.add(r["msg_id"])
        text = r["value"].decode("utf-8", "replace")
        kinds = ["w" if unicodedata.category(c)[0] in "LN" else " " for c in text]
        for _, b, e in brute_spans(text, terms):
            kinds[b:e] = "t" * (e - b)
        words = [(m.start(), m.end()) for m in re.finditer("[wt]+", "".join(kinds))]
        free = [w for w in words if "t" not in kinds[w[0]:w[1]] and unicodedata.category(text[w[0]]) in ("Lu", "Lt")]
        begins = [w for w in free if not any(v[1] == w[0] - 1 and text[v[1]] == " " for v in free)]
        for b, _ in begins:
            e = b
            while (nxt := [v for v in free if v[0] == (b if e == b else e + 1)]) and (e == b or text[e] == " "):
                e = nxt[0][1]
            before = text[:b]
            last = before.rstrip()
            if last and last[-1] not in ".!?" and not re.search("[\r\n]", before[len(last):]):
                mentions[text[b:e]] += 1
                messages[text[b:e]].add(r["msg_id"])
    asked = Counter(r["args"] for r in read_rows(odd_dir, "lookups"))
    got = {tuple(r) for r in B.term_candidates(spark, odd_dir).collect()}
    assert mentions and got == {(n, c, len(messages[n]), asked[n]) for n, c in mentions.items()}


def test_corrections_lead_from_old_totals_to_a_recount(spark, odd_dir, scratch):
    """Corrections equal a full recount, read few messages, and reach a consumer once, also after a run that was cut short."""
    messages, gazetteer = read_table(spark, odd_dir, "messages"), read_table(spark, odd_dir, "gazetteer")
    cfg = PipelineConfig("corrections", scratch)
    totals = lambda: {r["place"]: r["total"] for r in R.stored_totals(spark, scratch).collect()}
    R.store_totals(spark, messages, gazetteer.where("added_ts < timestamp'2026-01-01 00:00:00Z'"), scratch)
    before, want = totals(), dict(brute_location_counts(odd_dir))
    with mock.patch.object(TB, "commit_batch", side_effect=RuntimeError), pytest.raises(RuntimeError):
        R.correct_totals(spark, messages, gazetteer, cfg)
    assert totals() == before
    rows = [tuple(r) for r in R.correct_totals(spark, messages, gazetteer, cfg).collect()]
    assert rows and totals() == want
    assert sorted(rows) == sorted((p, before.get(p, 0), want.get(p, 0), want.get(p, 0) - before.get(p, 0))
                                  for p in before.keys() | want.keys() if before.get(p, 0) != want.get(p, 0))
    assert 0 < spark.read.parquet(f"{scratch}/reread").count() < messages.select("msg_id").distinct().count()
    assert R.correct_totals(spark, messages, gazetteer, cfg).count() == 0 and totals() == want
    sent = spark.read.parquet(f"{scratch}/published")
    assert sent.count() == len(rows) and {r["batch_id"] for r in sent.collect()} == {1}


def test_a_list_without_terms_is_corrected_to_a_full_one_and_back(spark, odd_dir, scratch):
    messages, gazetteer = read_table(spark, odd_dir, "messages"), read_table(spark, odd_dir, "gazetteer")
    R.store_totals(spark, messages, gazetteer.limit(0), scratch)
    want = dict(brute_location_counts(odd_dir))
    got = R.correct_totals(spark, messages, gazetteer, PipelineConfig("corrections", scratch)).collect()
    assert {r["place"]: r["correction"] for r in got} == want
    back = R.correct_totals(spark, messages, gazetteer.limit(0), PipelineConfig("corrections", scratch)).collect()
    assert {r["place"]: -r["correction"] for r in back} == want and R.stored_totals(spark, scratch).count() == 0


def test_trends_by_hand(spark):
    day = lambda n: datetime.date(2026, 3, n)
    daily = spark.createDataFrame([(day(1), "A", 7), (day(2), "A", 1), (day(2), "B", 2), (day(2), "C", 2), (day(9), "A", 1)],
                                  "record_date date, place string, occurrences bigint")
    got = [tuple(r) for r in C.trending_places(daily, k=2).orderBy("record_date", "rank").collect()]
    assert got == [(day(1), 1, "A", 7, 0, 49), (day(2), 1, "B", 2, 0, 14), (day(2), 2, "C", 2, 0, 14), (day(9), 1, "A", 1, 1, 6)]
