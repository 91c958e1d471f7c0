"""Plain-Python versions of the jobs, written independently, used as test oracles."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq

TABLES = ["messages", "gazetteer", "lookups", "corpus_lines", "spellings", "word_clusters",
          "model_weights", "watchlist"]


def word_char(ch: str) -> bool:
    return unicodedata.category(ch)[0] in "LN"


def usable_terms(gazetteer_rows) -> dict[str, str]:
    """term -> label, by the term-list rules, written without Spark."""
    labels = defaultdict(set)
    for term, label in gazetteer_rows:
        if not term or label not in ("PERSON", "LOCATION", "ORGANIZATION"):
            continue
        if not (word_char(term[0]) and word_char(term[-1])):
            continue
        labels[term].add(label)
    return {t: next(iter(ls)) for t, ls in labels.items() if len(ls) == 1}


def brute_spans(text: str, terms: dict[str, str]) -> list[tuple[str, int, int]]:
    """Leftmost-longest edge-anchored spans by trying every term at every word start."""
    by_first = defaultdict(list)
    for t, lab in terms.items():
        by_first[t[0]].append((t, lab))
    n, i, out = len(text), 0, []
    while i < n:
        best = None
        if word_char(text[i]) and (i == 0 or not word_char(text[i - 1])):
            for t, lab in by_first.get(text[i], ()):
                if text.startswith(t, i):
                    e = i + len(t)
                    if (e == n or not word_char(text[e])) and (best is None or e > best[1]):
                        best = (lab, e)
        if best:
            out.append((best[0], i, best[1]))
            i = best[1]
        else:
            i += 1
    return out


def read_rows(tables_dir: str, name: str, columns=None):
    return pq.read_table(f"{tables_dir}/{name}.parquet", columns=columns).to_pylist()


def brute_message_spans(tables_dir: str):
    """{msg_id: [(label, begin, end, mention)]} for every distinct non-empty message."""
    terms = usable_terms([(r["term"], r["label"]) for r in read_rows(tables_dir, "gazetteer")])
    out = {}
    for r in read_rows(tables_dir, "messages", ["msg_id", "value"]):
        if r["value"] is None or len(r["value"]) == 0 or r["msg_id"] in out:
            continue
        text = r["value"].decode("utf-8", "replace")
        out[r["msg_id"]] = [(lab, b, e, text[b:e]) for lab, b, e in brute_spans(text, terms)]
    return out


def brute_location_counts(tables_dir: str) -> Counter:
    c = Counter()
    for spans in brute_message_spans(tables_dir).values():
        for lab, _, _, m in spans:
            if lab == "LOCATION":
                c[m] += 1
    return c


def duckdb_query(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def normalise(v):
    """Comparable form of a cell: timestamps without zone, floats rounded."""
    import datetime

    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(normalise(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)
