"""Word tokens of message texts, with code point offsets.

A token is a maximal run of Unicode letters and digits (general categories L
and N); combining marks and apostrophes end a token. Offsets are 0-based code
points, end exclusive, and ``pos`` numbers a text's tokens from 0.

Offsets need a running position through each text, which no built-in
function gives without either quadratic array building or a shuffle of
every piece into a window, so the split runs row-locally in ``mapInArrow``
with one compiled pattern per Python worker.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mentiontally.session import ship_package

TOKEN_FIELDS = [
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("token", T.StringType(), False),
    T.StructField("token_begin", T.IntegerType(), False),
    T.StructField("token_end", T.IntegerType(), False),
]

# Word tokens: maximal runs of letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"
# Tagger tokens: words, and every other non-space character on its own, the
# way the labelled corpus splits punctuation.
TAGGER_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"

_PATTERNS: dict[str, object] = {}


def _compiled(pattern: str):
    compiled = _PATTERNS.get(pattern)
    if compiled is None:
        import regex

        compiled = _PATTERNS[pattern] = regex.compile(pattern)
    return compiled


def word_tokens(text: str, pattern: str = WORD_PATTERN) -> list[tuple[str, int, int]]:
    """(token, begin, end) for every match of ``pattern`` in ``text``."""
    return [(m.group(), m.start(), m.end()) for m in _compiled(pattern).finditer(text)]


def token_strings(text: str, pattern: str = WORD_PATTERN) -> list[str]:
    """The tokens of ``word_tokens`` without their offsets, which take longer to find."""
    return _compiled(pattern).findall(text)


@functools.cache
def _white_space():
    """Whether each character up to U+3001 is white space; none is above."""
    import numpy as np

    return np.array([_compiled(r"\s").match(chr(code)) is not None for code in range(0x3002)])


def token_places(text: str, tokens: list[str], wanted: list[int]) -> list[tuple[int, int]]:
    """(begin, end) of the ``wanted`` of all ``tokens`` that ``TAGGER_PATTERN`` finds in ``text``.

    Only white space lies between these tokens. So a token begins after as many other characters as the tokens before it have.
    """
    if not wanted:
        return []
    import numpy as np

    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    filled = np.flatnonzero(~_white_space()[np.minimum(codes, 0x3001)])
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    begins = filled[(np.cumsum(sizes) - sizes)[wanted]]
    return list(zip(begins.tolist(), (begins + sizes[wanted]).tolist()))


def _tokenize(key_cols: list[str], text_col: str, pattern: str = WORD_PATTERN, gaps: bool = False):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            keys = [batch.column(batch.schema.get_field_index(k)) for k in key_cols]
            take, pos, tok, beg, end, gap = [], [], [], [], [], []
            for i, text in enumerate(texts):
                if not text:
                    continue
                last = 0
                for j, (t, b, e) in enumerate(word_tokens(text, pattern)):
                    take.append(i)
                    pos.append(j)
                    tok.append(t)
                    beg.append(b)
                    end.append(e)
                    gap.append(text[last:b])
                    last = e
            idx = pa.array(take, type=pa.int64())
            cols = [k.take(idx) for k in keys] + [
                pa.array(pos, pa.int32()), pa.array(tok, pa.string()),
                pa.array(beg, pa.int32()), pa.array(end, pa.int32())]
            names = key_cols + ["pos", "token", "token_begin", "token_end"]
            if gaps:
                cols.append(pa.array(gap, pa.string()))
                names.append("gap")
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return run


def token_table(texts: DataFrame, key_cols: tuple[str, ...] = ("msg_id",),
                text_col: str = "text", pattern: str = WORD_PATTERN, gaps: bool = False) -> DataFrame:
    """One row per token: (*key_cols, pos, token, token_begin, token_end).

    With ``gaps`` each row also carries ``gap``, the text between the
    previous token and this one, so that any run of tokens can be turned
    back into its exact slice of the text.
    """
    ship_package(texts.sparkSession)
    keys = list(key_cols)
    fields = [texts.schema[k] for k in keys] + TOKEN_FIELDS
    if gaps:
        fields.append(T.StructField("gap", T.StringType(), False))
    return texts.select(*keys, text_col).mapInArrow(_tokenize(keys, text_col, pattern, gaps),
                                                    T.StructType(fields))
