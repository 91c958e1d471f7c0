"""Decoding, cleaning, counts, lookups and reports against plain-Python versions."""

import datetime
import json
from collections import Counter, defaultdict

from helpers import brute_message_spans, read_rows
from mentiontally.plans import batch as B
from mentiontally.sources import messages as S


def test_decode_repairs_maximal_subparts(spark):
    # Made-up bodies with ill-formed UTF-8: lone FF, truncated, encoded surrogate.
    bodies = [b"A\xffB", b"x\xe2\x82y", b"\xed\xa0\x80z", b"ok\r\n", b"", None, b"  "]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_id long, value binary")
    got = {r["msg_id"]: r["text"] for r in S.decode_messages(df).collect()}
    for i, b in enumerate(bodies):
        assert got[i] == (None if b is None else b.decode("utf-8", "replace"))
    kept = {r["msg_id"] for r in S.non_empty_text(S.decode_messages(df)).collect()}
    assert kept == {0, 1, 2, 3, 6}


def test_ingest_is_one_row_per_message(spark, odd_dir, scratch):
    rows = read_rows(odd_dir, "messages")
    expected = {}
    for r in rows:
        if r["value"]:
            try:
                r["value"].decode("utf-8")
                bad = False
            except UnicodeDecodeError:
                bad = True
            expected[r["msg_id"]] = (r["value"].decode("utf-8", "replace"), bad)
    got = B.ingest_messages(spark, odd_dir, out_dir=scratch).collect()
    assert len(got) == len(expected)
    assert {r["msg_id"]: (r["text"], r["had_invalid_bytes"]) for r in got} == expected
    again = B.ingest_messages(spark, odd_dir, out_dir=scratch).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def _totals(folder):
    c = Counter()
    for spans in brute_message_spans(folder).values():
        c.update(m for lab, _, _, m in spans if lab == "LOCATION")
    return c


def test_lookups_by_exact_key(spark, odd_dir):
    totals = _totals(odd_dir)
    got = {r["request_id"]: r["individual_count"] for r in B.lookup_totals(spark, odd_dir).collect()}
    reqs = read_rows(odd_dir, "lookups")
    assert len(got) == len(reqs)
    for r in reqs:
        assert got[r["request_id"]] == totals.get(r["args"])
    misses = {r["args"]: (r["requests"], r["clients"]) for r in B.lookup_misses(spark, odd_dir).collect()}
    expected = defaultdict(lambda: [0, set()])
    for r in reqs:
        if r["args"] not in totals:
            expected[r["args"]][0] += 1
            if r["client"] is not None:
                expected[r["args"]][1].add(r["client"])
    assert misses == {k: (v[0], len(v[1])) for k, v in expected.items()}


def test_lookups_as_of_request_time(spark, odd_dir):
    spans = brute_message_spans(odd_dir)
    ts = {r["msg_id"]: r["record_ts"] for r in read_rows(odd_dir, "messages")}
    mentions = [(m, ts[k]) for k, v in spans.items() for lab, _, _, m in v if lab == "LOCATION"]
    by_place = defaultdict(list)
    for m, t in mentions:
        by_place[m].append(t)
    expected = {}
    for r in read_rows(odd_dir, "lookups"):
        n = sum(1 for t in by_place.get(r["args"], ()) if t <= r["requested_ts"])
        if n:
            expected[r["request_id"]] = n
    got = {r["request_id"]: r["individual_count"] for r in B.lookup_totals_as_of(spark, odd_dir).collect()}
    assert got == expected and got


def test_cooccurring_places(spark, odd_dir):
    expected = Counter()
    for v in brute_message_spans(odd_dir).values():
        places = sorted({m for lab, _, _, m in v if lab == "LOCATION"})
        for i, a in enumerate(places):
            for b in places[i + 1:]:
                expected[(a, b)] += 1
    got = {(r["place_a"], r["place_b"]): r["messages"] for r in B.cooccurring_places(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_top_places_and_messages(spark, odd_dir):
    totals = _totals(odd_dir)
    order = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r["rank"], r["place"], r["occurrences"]) for r in B.top_places(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(i + 1, p, n) for i, (p, n) in enumerate(order)]
    for r in B.keyed_count_messages(spark, odd_dir).collect():
        body = json.loads(r["value"])
        assert set(body) == {"place", "count"} and body["place"] == r["key"]
        assert body["count"] == totals[r["key"]]
    for r in B.legacy_count_messages(spark, odd_dir).collect():
        assert r["value"] == "{ 'place':'" + r["key"] + "', 'count':" + str(totals[r["key"]]) + "'}"


def test_feed_stats(spark, odd_dir):
    rows = read_rows(odd_dir, "messages")
    spans = brute_message_spans(odd_dir)
    per_feed = defaultdict(lambda: {"rows": 0, "ids": set(), "rej": set(), "bad": set()})
    for r in rows:
        f = per_feed[r["feed"]]
        f["rows"] += 1
        f["ids"].add(r["msg_id"])
        if not r["value"]:
            f["rej"].add(r["msg_id"])
        else:
            try:
                r["value"].decode("utf-8")
            except UnicodeDecodeError:
                f["bad"].add(r["msg_id"])
    got = {r["feed"]: r for r in B.feed_ingest_stats(spark, odd_dir).collect()}
    assert set(got) == set(per_feed)
    for feed, f in per_feed.items():
        g = got[feed]
        assert (g["rows"], g["messages"], g["replays"]) == (f["rows"], len(f["ids"]), f["rows"] - len(f["ids"]))
        assert (g["rejected"], g["invalid_utf8"]) == (len(f["rej"]), len(f["bad"]))
        assert g["mentions"] == sum(len(spans.get(i, [])) for i in f["ids"])


def test_approximate_reports_within_bounds(spark, odd_dir):
    spans = brute_message_spans(odd_dir)
    feeds = {r["msg_id"]: r["feed"] for r in read_rows(odd_dir, "messages")}
    distinct = defaultdict(set)
    for k, v in spans.items():
        for lab, _, _, m in v:
            if lab == "LOCATION":
                distinct[feeds[k]].add(m)
    for r in B.approx_distinct_places(spark, odd_dir).collect():
        true = len(distinct[r["feed"]])
        assert abs(r["places"] - true) <= (2 if true < 40 else 0.05 * true)
    totals = _totals(odd_dir)
    n = sum(totals.values())
    heavy = {r["place"]: r["est_occurrences"] for r in B.approx_heavy_places(spark, odd_dir).collect()}
    assert {p for p, c in totals.items() if c >= 0.01 * n} <= set(heavy)
    assert all(totals[p] >= 0.005 * n and abs(c - totals[p]) <= 0.001 * n for p, c in heavy.items())
    ms = sorted(sum(1 for lab, _, _, _ in v if lab == "LOCATION") for v in spans.values())
    for r in B.approx_mention_quantiles(spark, odd_dir).collect():
        lo = sum(1 for m in ms if m < r["value"])
        hi = sum(1 for m in ms if m <= r["value"])
        target = r["q"] * len(ms)
        assert lo - 0.01 * len(ms) <= target <= hi + 0.01 * len(ms)


def test_token_table_matches_category_scan(spark, odd_dir):
    import unicodedata

    def tokens(text):
        out, start = [], None
        for i, ch in enumerate(text + " "):
            word = i < len(text) and unicodedata.category(ch)[0] in "LN"
            if word and start is None:
                start = i
            elif not word and start is not None:
                out.append((text[start:i], start, i))
                start = None
        return out

    expected = {}
    for r in read_rows(odd_dir, "messages", ["msg_id", "value"]):
        if r["value"]:
            text = r["value"].decode("utf-8", "replace")
            for pos, (t, b, e) in enumerate(tokens(text)):
                expected[(r["msg_id"], pos)] = (t, b, e)
    got = {(r["msg_id"], r["pos"]): (r["token"], r["token_begin"], r["token_end"])
           for r in B.token_table(spark, odd_dir).collect()}
    assert got == expected and got


def test_client_lookup_stats(spark, odd_dir):
    totals = _totals(odd_dir)
    per = defaultdict(lambda: [0, 0, set(), None, None])
    for r in read_rows(odd_dir, "lookups"):
        p = per[r["client"]]
        p[0] += 1
        p[1] += r["args"] in totals
        p[2].add(r["args"])
        ts = r["requested_ts"]
        p[3] = ts if p[3] is None or ts < p[3] else p[3]
        p[4] = ts if p[4] is None or ts > p[4] else p[4]
    got = {r["client"]: r for r in B.client_lookup_stats(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for c, p in per.items():
        g = got[c]
        assert (g["requests"], g["hits"], g["distinct_args"]) == (p[0], p[1], len(p[2]))
        assert g["first_ts"].replace(tzinfo=None) == p[3].astimezone(datetime.timezone.utc).replace(tzinfo=None)


def test_daily_and_hourly_counts(spark, odd_dir):
    spans = brute_message_spans(odd_dir)
    ts = {r["msg_id"]: r["record_ts"].astimezone(datetime.timezone.utc) for r in read_rows(odd_dir, "messages")}
    daily, hourly = Counter(), Counter()
    for k, v in spans.items():
        t = ts[k]
        hour = t.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        for lab, _, _, m in v:
            if lab == "LOCATION":
                daily[(t.date(), m)] += 1
                hourly[(hour, m)] += 1
    got_daily = {(r["record_date"], r["place"]): r["occurrences"]
                 for r in B.daily_location_counts(spark, odd_dir).collect()}
    assert got_daily == dict(daily)
    got_hourly = {}
    for r in B.hourly_location_counts(spark, odd_dir).collect():
        assert r["window_end"] - r["window_start"] == datetime.timedelta(hours=1)
        got_hourly[(r["window_start"], r["place"])] = r["occurrences"]
    assert got_hourly == dict(hourly)
    totals = {r["place"]: r["total"] for r in B.sum_count_deltas(spark, odd_dir).collect()}
    assert totals == dict(_totals(odd_dir))


def test_place_activity_and_entity_counts(spark, odd_dir):
    spans = brute_message_spans(odd_dir)
    meta = {r["msg_id"]: (r["feed"], r["record_ts"]) for r in read_rows(odd_dir, "messages")}
    act = defaultdict(lambda: [set(), 0, set(), []])
    by_class, by_feed = Counter(), Counter()
    for k, v in spans.items():
        feed, t = meta[k]
        for lab, _, _, m in v:
            by_class[(lab, m)] += 1
            by_feed[(feed, lab, m)] += 1
            if lab == "LOCATION":
                a = act[m]
                a[0].add(k)
                a[1] += 1
                if feed is not None:
                    a[2].add(feed)
                a[3].append(t)
    got = {r["place"]: r for r in B.place_activity(spark, odd_dir).collect()}
    assert set(got) == set(act)
    for p, a in act.items():
        g = got[p]
        assert (g["messages"], g["occurrences"], g["feeds"]) == (len(a[0]), a[1], len(a[2]))
        first = min(a[3]).astimezone(datetime.timezone.utc).replace(tzinfo=None)
        assert g["first_ts"] == first
    assert {(r["label"], r["mention"]): r["occurrences"]
            for r in B.entity_counts(spark, odd_dir).collect()} == dict(by_class)
    assert {(r["feed"], r["label"], r["mention"]): r["occurrences"]
            for r in B.entity_counts_by_feed(spark, odd_dir).collect()} == dict(by_feed)


def test_unmentioned_terms_and_location_mentions(spark, odd_dir):
    from helpers import usable_terms

    terms = usable_terms([(r["term"], r["label"]) for r in read_rows(odd_dir, "gazetteer")])
    totals = _totals(odd_dir)
    expected = {t for t, lab in terms.items() if lab == "LOCATION" and t not in totals}
    assert {r["term"] for r in B.unmentioned_terms(spark, odd_dir).collect()} == expected
    spans = brute_message_spans(odd_dir)
    mentions = {(k, b): m for k, v in spans.items() for lab, b, _, m in v if lab == "LOCATION"}
    rows = B.location_mentions(spark, odd_dir).collect()
    assert {(r["msg_id"], r["span_begin"]): r["place"] for r in rows} == mentions
    assert len(rows) == len(mentions) and all(r["count"] == 1 for r in rows)


def test_skip_failed_records_keeps_rejects(spark, odd_dir):
    spans = brute_message_spans(odd_dir)
    texts = {r["msg_id"]: r["value"].decode("utf-8", "replace") for r in read_rows(odd_dir, "messages")
             if r["value"]}
    refused = {k for k, t in texts.items() if len(t) % 7 == 0}
    rows = {r["msg_id"]: r for r in B.skip_failed_records(
        spark, odd_dir, fail_when=lambda t: len(t) % 7 == 0).collect()}
    assert set(rows) == set(spans)
    for k, r in rows.items():
        if k in refused:
            assert r["n_spans"] is None and "refused" in r["error"]
        else:
            assert r["error"] is None and r["n_spans"] == len(spans[k])
