"""Output message formats for published counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_count_message(place: Column | str, count: Column | str) -> Column:
    """``{"place": ..., "count": ...}``; quotes, backslashes and control
    characters are escaped, so parsing returns the exact place."""
    place = F.col(place) if isinstance(place, str) else place
    count = F.col(count) if isinstance(count, str) else count
    return F.to_json(F.struct(place.alias("place"), count.alias("count")))


def legacy_count_message(place: Column | str, count: Column | str) -> Column:
    """The original producer's text, byte for byte: nothing is escaped and a
    stray quote follows the number, e.g. ``{ 'place':'Tarnby', 'count':3'}``.
    It is not valid JSON; use it only for consumers that expect it."""
    place = F.col(place) if isinstance(place, str) else place
    count = F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit("{ 'place':'"), place, F.lit("', 'count':"),
                    count.cast("string"), F.lit("'}"))


def keyed_messages(counts, place_col: str = "place", count_col: str = "occurrences",
                   legacy: bool = False):
    """(key, value) rows, one per count row, keyed by the place."""
    fmt = legacy_count_message if legacy else json_count_message
    return counts.select(F.col(place_col).alias("key"),
                         fmt(place_col, count_col).alias("value"))
