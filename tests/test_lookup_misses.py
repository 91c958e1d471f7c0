"""Explained lookup misses against a search of every key at every place."""

from collections import Counter

from helpers import brute_spans, read_rows, usable_terms, word_char
from mentiontally.plans import batch as B


def uses(key: str, text: str, spans) -> list[int]:
    """Occurrences of the key that are a span of another class, overlap a span, or touch none."""
    counts = [0, 0, 0]
    for b in range(len(text) - len(key) + 1 if key else 0):
        e = b + len(key)
        cut = (b and word_char(key[0]) and word_char(text[b - 1])) or (e < len(text) and word_char(key[-1]) and word_char(text[e]))
        if text[b:e] == key and not cut:
            whole = any((sb, se) == (b, e) for _, sb, se in spans)
            counts[0 if whole else 1 if any(sb < e and se > b for _, sb, se in spans) else 2] += 1
    return counts


def explained(texts, terms, asked):
    spans = [brute_spans(t, terms) for t in texts]
    totals = Counter(t[b:e] for t, found in zip(texts, spans) for label, b, e in found if label == "LOCATION")
    plain = lambda s: s.strip(" ").lower()
    rows = set()
    for key in asked.keys() - totals.keys():
        counts = [sum(n) for n in zip(*(uses(key, t, found) for t, found in zip(texts, spans)))]
        near = sorted((-n, place) for place, n in totals.items() if plain(place) == plain(key))
        rows.add((key, asked[key], *counts, near[0][1] if near else None))
    return rows


def run_on(spark, folder, texts, terms, asked):
    """Write made-up tables and explain their misses."""
    messages = [(i // 2, None if t is None else bytearray(t.encode())) for i, t in enumerate(t for t in texts for _ in "ab")]
    spark.createDataFrame(messages, "msg_id long, value binary").write.parquet(f"{folder}/messages.parquet")
    spark.createDataFrame([(i, *t) for i, t in enumerate(terms.items())], "term_id long, term string, label string").write.parquet(
        f"{folder}/gazetteer.parquet")
    lookups = [(i, key, "c") for i, key in enumerate(asked.elements())]
    spark.createDataFrame(lookups, "request_id long, args string, client string").write.parquet(f"{folder}/lookups.parquet")
    return B.explain_lookup_misses(spark, folder)


def test_keys_of_any_shape(spark, scratch):
    # Made-up texts and keys; each message is delivered twice.
    terms = {"Old Mill": "LOCATION", "OLD MILL": "LOCATION", "Mill Bank": "ORGANIZATION", "Ana": "PERSON", "Å": "LOCATION"}
    texts = ["Old Mill and OLD MILL, OLD MILL. Anas Ana!", "a a a a, - - -", "Mill Bank; the Mill Bank's Mill (Mill) ", "", None,
             "(Ana) Å å 😀😀😀 x", "no\nnews, old mill", "--", "Mill"]
    asked = Counter(["Old Mill", "old mill", "old mill", " Old Mill ", "Mill", "Mill ", "(Mill)", "Ana", "Mill Bank", "a a", "a", " ", "- -", "--",
                     "", "😀😀", "å", "news", "s Ana", "no\n", "\n", "Ana)", "ill", "x" * 400, "d Mill", ", "])
    got = [tuple(r) for r in run_on(spark, scratch, texts, terms, asked).collect()]
    want = explained([t for t in texts if t], terms, asked)
    assert len(got) == len(want) and set(got) == want
    assert ("old mill", 2, 0, 0, 1, "OLD MILL") in want and len(want) == len(asked) - 1


def test_misses_of_the_tables(spark, odd_dir):
    terms = usable_terms([(r["term"], r["label"]) for r in read_rows(odd_dir, "gazetteer")])
    texts = {r["msg_id"]: r["value"].decode("utf-8", "replace") for r in read_rows(odd_dir, "messages") if r["value"]}
    asked = Counter(r["args"] for r in read_rows(odd_dir, "lookups"))
    got = {tuple(r) for r in B.explain_lookup_misses(spark, odd_dir).collect()}
    totals = {r["place"] for r in B.location_counts_frame(spark, odd_dir).collect()}
    keys = sorted(asked.keys() - totals)
    assert {r[0] for r in got} == set(keys) and any(r[5] for r in got)
    some = {t: brute_spans(t, terms) for t in texts.values() if any(k and k in t for k in keys)}
    for key, requests, *counts, _ in got:
        found = [uses(key, t, some[t]) for t in texts.values() if key and key in t]
        assert (requests, counts) == (asked[key], [sum(n) for n in zip(*found)] or [0, 0, 0])
