"""Find license notices in documents.

Two searches run over the same words. Short phrases count wherever their
words stand consecutively. Notices are found by an exact set-similarity join:
a notice's words are ordered from the rarest to the most frequent one in
the corpus; a block of text that holds enough of the notice must hold one of its
first few words, so only those are looked up, and length and position rule
out most of what they find before whole sets are compared. Licenses share most
of their wording, so each notice also names the phrase that only its own license
has. All work is done by built-in functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.storage import documents

#: Consecutive words and the label they stand for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Notice(NamedTuple):
    """A license notice: its label, a phrase that must stand in it as a whole, and its words."""

    label: str
    phrase: str
    text: str


#: Usual license notices, first as one sentence, then as the licenses word them.
NOTICES = [
    Notice("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Notice("apache-2.0", "apache license 2 0", "licensed under the apache license 2 0"),
    Notice("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    Notice("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    Notice("gpl-2.0", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("apache-2.0", "apache license version 2 0",
           "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
           "with the license you may obtain a copy of the license at"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met"),
    Notice("cc-by-4.0", "creative commons attribution 4 0",
           "this work is licensed under a creative commons attribution 4 0 international license"),
    Notice("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0",
           "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    Notice("gpl-2.0", "gnu general public license as published by the free software foundation either version 2",
           "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
           "the free software foundation either version 2 of the license or at your option any later version"),
    Notice("gpl-3.0", "gnu general public license as published by the free software foundation either version 3",
           "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
           "the free software foundation either version 3 of the license or at your option any later version"),
    Notice("lgpl", "gnu lesser general public license",
           "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
           "published by the free software foundation"),
    Notice("mit", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction"),
    Notice("mpl-2.0", "mozilla public license v 2 0",
           "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

_NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_A_WORD), "")


def _places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` begin to stand consecutively, from 0."""
    parts = phrase.split()
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))
    here = lambda i: reduce(Column.__and__, [F.get(words, i + k) == w for k, w in enumerate(parts)])
    rare = reduce(Column.__and__, [F.array_contains(words, w) for w in parts])
    return F.when(rare & (F.size(words) >= len(parts)), F.filter(starts, here)).otherwise(
        F.array().cast("array<int>"))


def _width(notice: Notice) -> int:
    """Words from one block to the next for this notice: its length, up to a power of two."""
    return 1 << (len(notice.text.split()) - 1).bit_length()


def _notice_index(worded: DataFrame, notices: list[Notice], threshold: float) -> tuple[DataFrame, list[str], dict[int, list[str]]]:
    """One row per notice and prefix word, the rarest-first order of all notice words, and the prefix words by width.

    The counts cover every document. Only words of the notices are
    counted, so the result is as small as ``notices``.
    """
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    counted = (worded.select(F.explode(F.filter("words", lambda w: w.isin(vocabulary))).alias("word"))
               .groupBy("word").count())
    counts = {r["word"]: r["count"] for r in counted.collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rows, prefixes = [], {}
    for notice in notices:
        words = sorted(set(notice.text.split()), key=order.index)
        least = -int(-threshold * len(words) // 1)
        prefix = words[: len(words) - least + 1]
        rows += [(notice.label, f" {notice.phrase} ", words, _width(notice), word, place, least) for place, word in enumerate(prefix)]
        prefixes.setdefault(_width(notice), []).extend(prefix)
    return worded.sparkSession.createDataFrame(
        rows, "label string, phrase string, notice array<string>, width int, word string, place int, least int"), order, prefixes


def _blocks(width: int, order: list[str], prefix: list[str]) -> Column:
    """Blocks of ``2 * width`` words, one from each ``width``-th word on, that hold a word of ``prefix``."""
    known, ranked = F.array(*map(F.lit, sorted(set(prefix)))), F.array(*map(F.lit, order))
    part = lambda i: F.slice("words", i + 1, 2 * width)
    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(width)),
                      lambda i: F.arrays_overlap(part(i), known))
    block = lambda i: F.struct(F.lit(width).alias("width"), F.array_intersect(ranked, part(i)).alias("block"),
                               F.concat(F.lit(" "), F.array_join(part(i), " "), F.lit(" ")).alias("passage"))
    return F.when(F.arrays_overlap("words", known), F.transform(starts, block))


def license_scan(docs: DataFrame, notices: list[Notice] = NOTICES, phrases: dict[str, str] = PHRASES,
                 threshold: float = 0.8) -> DataFrame:
    """License phrases and notices of every row of ``docs``, over its whole text.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: phrase places, the first and last word where one
    begins, phrase labels, all labels, and the largest share of a phrase or
    notice found (0 if none is). A notice is found where a block of text holds its phrase
    and a share ``threshold`` of its distinct words. Blocks overlap and have at least twice the
    notice's length, so every notice lies whole in one. Rows with equal or null ids stay apart; a null text has no words.
    """
    worded = docs.select("doc_id", _words(F.col("text")).alias("words"))
    index, order, prefixes = _notice_index(worded, notices, threshold)
    places = [_places(F.col("words"), p) for p in phrases]
    labels = F.array_compact(F.array(*[F.when(F.size(p) > 0, F.lit(x)) for p, x in zip(places, phrases.values())]))
    blocks = [_blocks(width, order, prefix) for width, prefix in prefixes.items()]
    base = worded.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.concat(*places).alias("places"), F.array_distinct(labels).alias("base"),
        F.flatten(F.array_compact(F.array(*blocks))).alias("blocks"))
    pairs = base.select("row", "doc_id", "n_words", "places", "base", F.inline_outer("blocks"))
    # The join key is a block's own prefix word; what follows it in either set bounds how much they can share.
    prefix = sorted({w for words in prefixes.values() for w in words})
    words = pairs.withColumn("word", F.explode_outer(F.filter("block", lambda w: w.isin(prefix))))
    can_reach = 1 + F.least(F.size("notice") - F.col("place") - 1, F.size("block") - F.array_position("block", F.col("word")))
    shared = F.size(F.array_intersect("notice", "block"))
    found = (words.join(F.broadcast(index), ["word", "width"], "left")
             .withColumn("share", F.when((F.size("block") >= F.col("least")) & (F.col("place") + can_reach >= F.col("least"))
                                         & F.contains("passage", "phrase") & (shared >= F.col("least")), shared / F.size("notice"))))
    per_row = found.groupBy("row").agg(
        *[F.any_value(c).alias(c) for c in ("doc_id", "n_words", "places", "base")],
        F.collect_set(F.when(F.col("share").isNotNull(), F.col("label"))).alias("notices"), F.max("share").alias("share"))
    joined = lambda c: F.array_join(F.array_sort(c), ",")
    return per_row.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"), F.array_max("places").cast("bigint").alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.array_union("base", "notices")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for license phrases and notices."""
    return license_scan(documents(spark, tables_dir))
