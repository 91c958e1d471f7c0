"""Names in message texts that the term list lacks.

A name is a run of capitalised words, one space apart, that no tagged span
touches. One that starts a sentence may be capitalised for that reason only, so it does not count.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiontally.operators.tagging import row_slices
from mentiontally.operators.tokens import word_tokens
from mentiontally.session import ship_package


def _starts_sentence(text: str, begin: int) -> bool:
    at = begin
    while at and text[at - 1].isspace():
        at -= 1
        if text[at] in "\r\n":
            return True
    return at == 0 or text[at - 1] in ".!?"


def unlisted_names(text: str, spans: list[tuple[int, int]]) -> list[str]:
    """The names of ``text`` that overlap none of ``spans`` (begin, end) and start no sentence, in text order."""
    runs: list[list[int]] = []
    spans, at = sorted(spans), 0
    for token, begin, end in word_tokens(text):
        while at < len(spans) and spans[at][1] <= begin:
            at += 1
        tagged = at < len(spans) and spans[at][0] < end
        if tagged or unicodedata.category(token[0]) not in ("Lu", "Lt"):
            continue
        if runs and text[runs[-1][1]:begin] == " ":
            runs[-1][1] = end
        else:
            runs.append([begin, end])
    return [text[b:e] for b, e in runs if not _starts_sentence(text, b)]


def message_names(tagged_texts: DataFrame) -> DataFrame:
    """``msg_id, names`` of every distinct message that holds an unlisted name.

    Takes tagged rows with their text. Copies of a message are folded on the
    lists of names, so no text is shuffled.
    """
    ship_package(tagged_texts.sparkSession)

    def run(batches):
        import pyarrow as pa

        for batch in row_slices(batches):
            names = [unlisted_names(text, [(s["b"], s["e"]) for s in spans])
                     for text, spans in zip(batch.column("text").to_pylist(), batch.column("edges").to_pylist())]
            yield pa.record_batch({"msg_id": batch.column("msg_id"), "names": pa.array(names, pa.list_(pa.string()))})

    edges = F.transform("spans", lambda s: F.struct(s["span_begin"].alias("b"), s["span_end"].alias("e")))
    return (tagged_texts.where(F.col("tag_error").isNull()).select("msg_id", "text", edges.alias("edges"))
            .mapInArrow(run, "msg_id bigint, names array<string>").where(F.size("names") > 0).distinct())


def term_candidates(names: DataFrame, lookups: DataFrame) -> DataFrame:
    """``name, mentions, messages, requests``: how often each name occurs, and is asked for as a whole.

    Mentions are first counted inside each message, so a name that fills one long text
    takes one row from there on.
    """
    per_message = (names.select("msg_id", F.explode("names").alias("name")).groupBy("name", "msg_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    counted = per_message.groupBy("name").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("messages"))
    asked = lookups.groupBy(F.col("args").alias("name")).agg(F.count(F.lit(1)).alias("requests"))
    return (counted.join(asked, "name", "left")
            .select("name", "mentions", "messages", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))
