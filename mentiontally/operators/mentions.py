"""Tagged messages and the span-level views built on them.

``tagged_messages`` is the one place where text meets the tagger: decode,
drop null and empty bodies, tag, then collapse replayed deliveries. The
collapse runs after tagging on compact (msg_id, spans) rows, so message text
is never shuffled; copies are folded map-side by the partial aggregate.
Everything downstream reads only the ``spans`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiontally.functions.text import span_slices
from mentiontally.operators.gazetteer import TermList
from mentiontally.operators.tagging import SPANS_TYPE, mentions_of_class, spans_of_class, spread_for_tagging, tag_entities
from mentiontally.operators.term_index import spans_by_join
from mentiontally.sources.messages import decoded_text


def message_texts(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(msg_id, *keep, text) for every delivered row with a non-empty body.

    Empty and null bodies are dropped on the raw bytes, which pushes the
    null test into the parquet scan; they decode to exactly the empty and
    null texts, so this equals filtering the decoded text.
    """
    return (messages
            .where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
            .select("msg_id", *keep, decoded_text("value").alias("text")))


def tag_texts(texts: DataFrame, terms: TermList, fail_when=None) -> DataFrame:
    """Tag rows of (msg_id, ..., text); adds ``spans`` and ``tag_error``."""
    return tag_entities(spread_for_tagging(texts), terms, text_col="text", key_col="msg_id",
                        fail_when=fail_when)


def tagged_messages(messages: DataFrame, terms: TermList,
                    keep: tuple[str, ...] = ("feed", "record_ts"), fail_when=None) -> DataFrame:
    """One row per distinct msg_id with a non-empty body: (msg_id, *keep, spans, tag_error).

    A record the tagger refused has null ``spans`` and its error text. A term list too long
    for one broadcast is joined with slices of the texts instead.
    """
    if terms.pieces > 1 and fail_when is None:
        texts = message_texts(messages, keep)
        found = spans_by_join(texts, terms.terms)
        return texts.drop("text").distinct().join(found, "msg_id", "left").select(
            "msg_id", *keep, F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"), F.lit(None).cast("string").alias("tag_error"))
    tagged = tag_texts(message_texts(messages, keep), terms, fail_when)
    return tagged.drop("text").distinct()


def entity_spans(tagged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per span: (msg_id, *extra, label, span_begin, span_end, mention)."""
    return (tagged.select("msg_id", *extra, F.explode("spans").alias("s"))
            .select("msg_id", *extra, "s.label", "s.span_begin", "s.span_end", "s.mention"))


def filter_entity_class(tagged: DataFrame, label: str = "ORGANIZATION") -> DataFrame:
    """Spans of one class, chosen after all classes were tagged."""
    return (tagged.select("msg_id", F.explode(spans_of_class("spans", label)).alias("s"))
            .select("msg_id", "s.span_begin", "s.span_end", "s.mention"))


def extract_class(tagged: DataFrame, label: str, out_col: str) -> DataFrame:
    """Per message, the mention strings of one class in text order, repeats kept.

    Messages with no such mention keep their row with an empty list.
    """
    return tagged.where(F.col("tag_error").isNull()).select(
        "msg_id", mentions_of_class("spans", label).alias(out_col))


def location_mentions(tagged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One (place, 1) row per LOCATION mention, ready to count."""
    return (tagged.select("msg_id", *extra, F.explode(spans_of_class("spans", "LOCATION")).alias("s"))
            .select("msg_id", *extra, "s.span_begin", F.col("s.mention").alias("place"),
                    F.lit(1).alias("count")))


def span_text_lists(messages: DataFrame, terms: TermList) -> DataFrame:
    """Per message, the exact text slice and label of every span, in order.

    The slices are cut from the decoded text in the JVM from the span
    offsets, before the text is dropped and the copies are collapsed.
    """
    tagged = tag_texts(message_texts(messages), terms)
    sliced = tagged.where(F.col("tag_error").isNull()).select(
        "msg_id",
        span_slices("text", "spans").alias("mentions"),
        F.transform("spans", lambda s: s["label"]).alias("labels"))
    return sliced.distinct()
