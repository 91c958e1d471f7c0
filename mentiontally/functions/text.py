"""Column expressions on text, spans and tokens. All run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One maximal run of Unicode letters and digits (general categories L and N).
WORD_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def span_slices(text: Column | str, spans: Column | str) -> Column:
    """Each span's slice of the text: code points [span_begin, span_end).

    Spark positions are 1-based and count code points, as the offsets do.
    """
    text = _col(text)
    return F.transform(_col(spans), lambda s: F.substring(
        text, s["span_begin"] + 1, s["span_end"] - s["span_begin"]))


def word_shape(word: Column | str) -> Column:
    """Word shape: upper or title case letter to X, other letter to x, digit
    to d, anything else kept; then runs of one symbol collapse to one.

    'Tarnby' gives Xx, 'U.S.' gives X.X., '1984' gives d.
    """
    w = _col(word)
    upper = F.regexp_replace(w, r"[\p{Lu}\p{Lt}]", "X")
    letters = F.regexp_replace(upper, r"[\p{L}&&[^X]]", "x")
    digits = F.regexp_replace(letters, r"\p{N}", "d")
    return F.regexp_replace(digits, r"(?s)(.)\1+", "$1")


def prefixes(word: Column | str, longest: int = 6) -> Column:
    """The first 1, 2, ... up to min(longest, length) code points, shortest first."""
    w = _col(word)
    n = F.least(F.length(w), F.lit(longest))
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda k: F.substring(w, 1, k))) \
        .otherwise(F.array().cast("array<string>"))


def suffixes(word: Column | str, longest: int = 6) -> Column:
    """The last 1, 2, ... up to min(longest, length) code points, shortest first."""
    w = _col(word)
    n = F.least(F.length(w), F.lit(longest))
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n),
                                     lambda k: F.substring(w, F.length(w) - k + 1, k))) \
        .otherwise(F.array().cast("array<string>"))


def starts_capitalised(word: Column | str) -> Column:
    """True when the first code point is an upper or title case letter."""
    return _col(word).rlike(r"^[\p{Lu}\p{Lt}]")
