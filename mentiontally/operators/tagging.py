"""Term-list tagging: text to labelled, non-overlapping spans.

A span is an occurrence of a usable term, compared code point by code point,
whose neighbours on both sides are not Unicode letters or digits (or are the
text edge). Scanning left to right the leftmost occurrence wins, then the
longest; the next span starts at or after its end. All classes compete
equally, so a place inside an organisation name is not a place, and classes
are filtered only after tagging. Offsets are 0-based code points, end
exclusive. Each text is tagged alone.

The scan runs in ``mapInArrow``: each Python worker builds one Aho-Corasick
automaton (Aho and Corasick, 1975) from the broadcast term list and keeps it
for every task it serves. Other columns pass through as Arrow arrays without
conversion. A record whose tagging raises gets null spans and the error text,
and the rest of the batch goes on.
"""

from __future__ import annotations

import itertools
import unicodedata
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentiontally.operators.gazetteer import TermList
from mentiontally.session import ship_package

SPAN_STRUCT = T.StructType([
    T.StructField("label", T.StringType(), False),
    T.StructField("span_begin", T.IntegerType(), False),
    T.StructField("span_end", T.IntegerType(), False),
    T.StructField("mention", T.StringType(), False),
])
SPANS_TYPE = T.ArrayType(SPAN_STRUCT, False)

# Repeated deliveries of one record are tagged once if no more than this many others lie between them.
_MEMO_LIMIT = 4_096
# Rows whose texts and spans a task holds as Python objects at a time.
_ROWS_AT_ONCE = 1_000

_AUTOMATA: dict[str, object] = {}
_WORD_CHAR: dict[str, bool] = {}


def is_word_char(ch: str) -> bool:
    """True for Unicode letters and digits (general categories L and N)."""
    flag = _WORD_CHAR.get(ch)
    if flag is None:
        flag = _WORD_CHAR[ch] = unicodedata.category(ch)[0] in "LN"
    return flag


def build_automaton(pairs):
    """An Aho-Corasick automaton over (term, label) pairs; values are (length, label)."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term, label in pairs:
        automaton.add_word(term, (len(term), label))
    automaton.make_automaton()
    return automaton


def broadcast_terms(spark: SparkSession, terms: TermList) -> list:
    """One broadcast per piece of the term list."""
    return [spark.sparkContext.broadcast(terms.piece(i)) for i in range(terms.pieces)]


def cached_automata(broadcasts: list, token: str) -> list:
    """The automata of a broadcast term list, built once per Python worker."""
    automata = _AUTOMATA.get(token)
    if automata is None:
        automata = _AUTOMATA[token] = [build_automaton(b.value) for b in broadcasts]
    return automata


def edge_occurrences(text: str, *automata) -> dict[int, tuple[int, str]]:
    """Longest edge-anchored occurrence per start offset, over all automata: start -> (end, label)."""
    n = len(text)
    best: dict[int, tuple[int, str]] = {}
    for last, (length, label) in itertools.chain.from_iterable(a.iter(text) for a in automata):
        start = last - length + 1
        end = last + 1
        if start > 0 and is_word_char(text[start - 1]):
            continue
        if end < n and is_word_char(text[end]):
            continue
        prev = best.get(start)
        if prev is None or prev[0] < end:
            best[start] = (end, label)
    return best


def leftmost_longest(best: dict[int, tuple[int, str]]) -> list[tuple[str, int, int]]:
    """Greedy left-to-right choice of non-overlapping spans."""
    spans, pos = [], 0
    for start in sorted(best):
        if start >= pos:
            end, label = best[start]
            spans.append((label, start, end))
            pos = end
    return spans


def find_spans(text: str, *automata) -> list[tuple[str, int, int]]:
    """Spans of one text, as (label, begin, end)."""
    if not text:
        return []
    return leftmost_longest(edge_occurrences(text, *automata))


def _span_rows(text, spans):
    return [(label, b, e, text[b:e]) for label, b, e in spans]


def row_slices(batches: Iterator) -> Iterator:
    """The rows of Arrow batches in slices of at most ``_ROWS_AT_ONCE``, without copying them."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(at, _ROWS_AT_ONCE)


def _tagger(broadcasts: list, text_col: str, key_col: str | None, fail_when=None):
    """The per-partition function handed to ``mapInArrow``."""
    token = uuid.uuid4().hex

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        automata = cached_automata(broadcasts, token)
        span_type = pa.list_(pa.struct([
            pa.field("label", pa.string(), False), pa.field("span_begin", pa.int32(), False),
            pa.field("span_end", pa.int32(), False), pa.field("mention", pa.string(), False)]))
        memo: dict = {}
        for batch in row_slices(batches):
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            keys = (batch.column(batch.schema.get_field_index(key_col)).to_pylist()
                    if key_col else [None] * len(texts))
            spans_out, errors = [], []
            for key, text in zip(keys, texts):
                if key is not None and key in memo:
                    spans, error = memo[key]
                else:
                    try:
                        if fail_when is not None and fail_when(text):
                            raise ValueError("record refused by the tagger")
                        if text is None:
                            spans, error = [], None
                        else:
                            spans, error = _span_rows(text, find_spans(text, *automata)), None
                    except Exception as exc:  # one bad record must not stop the batch
                        spans, error = None, f"{type(exc).__name__}: {exc}"
                    if key is not None:
                        if len(memo) >= _MEMO_LIMIT:
                            memo.clear()
                        memo[key] = (spans, error)
                spans_out.append(spans)
                errors.append(error)
            columns = list(batch.columns) + [pa.array(spans_out, type=span_type),
                                             pa.array(errors, type=pa.string())]
            names = list(batch.schema.names) + ["spans", "tag_error"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _output_schema(df: DataFrame) -> T.StructType:
    fields = list(df.schema.fields) + [
        T.StructField("spans", SPANS_TYPE, True),
        T.StructField("tag_error", T.StringType(), True),
    ]
    return T.StructType(fields)


def spread_for_tagging(df: DataFrame) -> DataFrame:
    """Give every core a share of the text when the scan yields too few splits.

    A small file with one row group scans as one partition, which would tag
    on one core. Large inputs already have many splits and are left alone, so
    no text is shuffled at scale. Streaming frames are left alone as well.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def tag_entities(df: DataFrame, terms: TermList, text_col: str = "text",
                 key_col: str | None = None, fail_when=None) -> DataFrame:
    """Add ``spans`` (label, span_begin, span_end, mention) and ``tag_error``.

    Select only the needed columns first: the optimizer cannot prune through
    the Python step. ``key_col`` names a column whose equal values mark equal
    texts (replayed deliveries); those are tagged once per task. ``fail_when``
    is a predicate on the text that makes the tagger refuse a record, used to
    exercise the reject path.
    """
    spark = df.sparkSession
    ship_package(spark)
    return df.mapInArrow(_tagger(broadcast_terms(spark, terms), text_col, key_col, fail_when),
                         _output_schema(df))


def spans_of_class(spans: Column | str, label: Column | str) -> Column:
    """Spans whose label equals ``label`` exactly, order kept."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    label = F.lit(label) if isinstance(label, str) else label
    return F.filter(spans, lambda s: s["label"] == label)


def mentions_of_class(spans: Column | str, label: str) -> Column:
    """The mention strings of one class, in text order, repeats kept."""
    return F.transform(spans_of_class(spans, label), lambda s: s["mention"])
