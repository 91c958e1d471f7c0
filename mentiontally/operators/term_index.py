"""Term lists and texts joined by the words they have in common.

A term begins and ends with a letter or digit and may not touch another one in the text. So each
occurrence is a slice of the text that runs from the start of a word to the end of the same or a later word. That
allows two joins: slices with the terms of a list too long for one worker, and
first words of terms with an index of the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiontally.operators.tagging import SPANS_TYPE, leftmost_longest
from mentiontally.session import ship_package

WORD = r"[\p{L}\p{N}]+"
#: Size of the filter that spares most slices the join. A fuller filter only spares fewer.
FILTER_BITS = 1 << 26


def word_index(texts: DataFrame) -> DataFrame:
    """``word, msg_id``: each distinct word (a run of letters and digits) of each text, sorted by word in ranges."""
    words = texts.select("msg_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    return words.distinct().repartitionByRange("word").sortWithinPartitions("word").select("word", "msg_id")


def texts_that_may_hold(terms: DataFrame, index: DataFrame) -> DataFrame:
    """``msg_id`` of the texts with the first word of at least one ``term``."""
    first = terms.select(F.regexp_extract("term", WORD, 0).alias("word")).distinct()
    return index.join(first, "word", "left_semi").select("msg_id").distinct()


def changed_terms(old: DataFrame, new: DataFrame) -> DataFrame:
    """``term``: terms that only one of two lists ``term, label`` has, or that have another label there."""
    pairs = lambda df: df.select("term", "label")
    return pairs(old).exceptAll(pairs(new)).unionByName(pairs(new).exceptAll(pairs(old))).select("term").distinct()


def term_filter(terms: DataFrame) -> np.ndarray:
    """A bit for each place that the hash of a term falls on; its size is fixed."""
    place = F.pmod(F.col("code"), F.lit(FILTER_BITS))
    bytes_ = (terms.select(F.crc32("term").alias("code")).groupBy((place / 8).cast("int").alias("at"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.pmod(place, F.lit(8)).cast("int"))).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[bytes_["at"].to_numpy()] = bytes_["bits"].to_numpy()
    return bits


def spans_by_join(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``msg_id, spans`` of the texts ``msg_id, text`` that hold terms of ``term, label``.

    The spans are those of ``tag_entities``: leftmost, then longest. Neither the list nor
    the texts have to fit anywhere as a whole: only slices that pass a filter of fixed size are
    shuffled, to meet their terms. Rows with equal ids count as copies of one text.
    """
    spark = texts.sparkSession
    ship_package(spark)
    n_words = [r[0] for r in terms.select(F.regexp_count("term", F.lit(WORD))).distinct().collect()]
    known = spark.sparkContext.broadcast(term_filter(terms))

    def slices(batches: Iterator) -> Iterator:
        import zlib

        import pyarrow as pa
        import regex

        words, bits = regex.compile(WORD), known.value
        for batch in batches:
            for key, text in zip(batch.column("msg_id"), batch.column("text").to_pylist()):
                edges = [m.span() for m in words.finditer(text or "")]
                found = []
                for count in n_words:
                    for (begin, _), (_, end) in zip(edges, edges[count - 1:]):
                        place = zlib.crc32(text[begin:end].encode()) % FILTER_BITS
                        if bits[place >> 3] >> (place & 7) & 1:
                            found.append((begin, end))
                if found:
                    yield pa.record_batch({"msg_id": pa.array([key.as_py()] * len(found), key.type), "begin": pa.array([b for b, _ in found], pa.int32()),
                                           "end": pa.array([e for _, e in found], pa.int32()), "term": pa.array([text[b:e] for b, e in found])})

    def chosen(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kind = pa.list_(pa.struct([pa.field("label", pa.string(), False), pa.field("span_begin", pa.int32(), False),
                                   pa.field("span_end", pa.int32(), False), pa.field("mention", pa.string(), False)]))
        for batch in batches:
            spans = []
            for found in batch.column("found").to_pylist():
                longest, names = {}, {}
                for f in found:
                    if f["end"] > longest.get(f["begin"], (0, ""))[0]:
                        longest[f["begin"]], names[f["begin"]] = (f["end"], f["label"]), f["term"]
                spans.append([{"label": label, "span_begin": b, "span_end": e, "mention": names[b]} for label, b, e in leftmost_longest(longest)])
            yield pa.record_batch({"msg_id": batch.column("msg_id"), "spans": pa.array(spans, kind)})

    key = texts.schema["msg_id"].dataType.simpleString()
    held = texts.select("msg_id", "text").mapInArrow(slices, f"msg_id {key}, begin int, end int, term string").join(terms.select("term", "label"), "term")
    return held.groupBy("msg_id").agg(F.collect_set(F.struct("begin", "end", "label", "term")).alias("found")).mapInArrow(
        chosen, f"msg_id {key}, spans {SPANS_TYPE.simpleString()}")
