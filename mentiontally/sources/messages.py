"""From delivered topic records to clean text.

A record's body is bytes meant as UTF-8. Decoding repairs ill-formed bytes
the way the Unicode standard recommends (each maximal ill-formed subpart
becomes one U+FFFD) and keeps every valid byte as it is: no trimming, no
normalisation, CR and LF untouched. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["msg_id", "topic", "topic_partition", "topic_offset", "record_ts", "feed"]


def decoded_text(value: Column | str = "value") -> Column:
    """``value`` bytes as UTF-8 text, ill-formed subparts replaced by U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def has_invalid_bytes(value: Column | str = "value") -> Column:
    """True when the body is not well-formed UTF-8 (null for a null body)."""
    value = F.col(value) if isinstance(value, str) else value
    return ~F.is_valid_utf8(value.cast("string"))


def decode_messages(messages: DataFrame, keep: list[str] | tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """One row per delivered record with its decoded ``text``; repeats kept."""
    return messages.select(*keep, decoded_text("value").alias("text"))


def non_empty_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep rows whose text is neither null nor empty. Whitespace passes."""
    return df.where(F.col(text_col) != F.lit(""))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Collapse replayed deliveries: rows sharing a msg_id are copies.

    Deduplicating on every column lets Spark hash-aggregate with no buffer,
    and the partial aggregate folds copies inside each map task, so even a
    message replayed millions of times reaches the shuffle once per task.
    """
    return messages.distinct()


def reject_reason(value: Column | str = "value") -> Column:
    """'null_value' or 'empty_value' for bodies with nothing to tag, else null."""
    value = F.col(value) if isinstance(value, str) else value
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.octet_length(value) == 0, F.lit("empty_value")))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages with nothing to tag (null or zero-length body), with the reason.

    Whitespace-only bodies and bodies with invalid bytes are not rejected;
    the latter are repaired on decode.
    """
    return (messages
            .select("msg_id", "topic_partition", "topic_offset",
                    reject_reason("value").alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def clean_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct msg_id with a non-empty body, decoded.

    The empty-body filter runs before the shuffle and, being on a column of
    the scan, is pushed to the parquet reader as ``IsNotNull(value)``.
    """
    kept = messages.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    return (kept
            .select(*MESSAGE_COLUMNS,
                    decoded_text("value").alias("text"),
                    has_invalid_bytes("value").alias("had_invalid_bytes"))
            .distinct())


#: Most rows of repeats that are sent to every task.
MAX_BROADCAST_REPEATS = 1_000_000


def without_repeats(stored: DataFrame) -> DataFrame:
    """Rows of a table of files, each ``msg_id`` once.

    Repeats are found by id and place in the files, so bodies are not shuffled, unless
    there are more than ``MAX_BROADCAST_REPEATS`` repeats.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    ids = stored.select("msg_id", place.alias("place"))
    first = ids.groupBy("msg_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = ids.join(first, "msg_id").where("place != first").select("place")
    if repeats.count() <= MAX_BROADCAST_REPEATS:
        repeats = F.broadcast(repeats)
    return stored.withColumn("place", place).join(repeats, "place", "left_anti").drop("place")
