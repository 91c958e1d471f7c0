"""License notices against every block, and rows that repeat ids, lack them or bring clashing columns. All texts are made up."""

import re

from mentiontally.llm import licenses, line_templates, repeats, simhash


def _labels(text: str) -> set[str]:
    """Notices by comparing each with every block of the text."""
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) if w]
    found = set()
    for notice in licenses.NOTICES:
        own, width = set(notice.text.split()), 1
        while width < len(notice.text.split()):
            width *= 2
        for at in range(0, len(words), width):
            block = words[at:at + 2 * width]
            if len(own & set(block)) >= 0.8 * len(own) and f" {notice.phrase} " in f" {' '.join(block)} ":
                found.add(notice.label)
    return found


def test_license_notices_equal_a_search_of_every_block(spark):
    filler = "some words of the software under the license that say nothing " * 9
    expected = {
        "licensed under CC BY 4.0": {"cc-by-4.0"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
        "Released under the Apache license": set(),
        "Released under the MIT License.": {"mit"},
        "Licensed under the Apache License, Version 1.1": set(),
        "Licensed under the GNU General Public License version 2.0": {"gpl-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
        "either version 2 of the license, under the terms of the GNU Lesser General Public License": set(),
    } | {notice.text.upper(): {notice.label} for notice in licenses.NOTICES}
    texts = [start + text + end for text in expected for start, end in (("", ""), (filler, filler), ("x " * 37, " y" * 50))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    base = set(licenses.PHRASES.values())
    got = {r["doc_id"]: set(filter(None, r["labels"].split(","))) - base for r in licenses.license_scan(frame).collect()}
    assert got == {i: _labels(t) for i, t in enumerate(texts)}
    assert [got[3 * i] for i in range(len(expected))] == list(expected.values())


def test_repeats_with_equal_ids(spark):
    passage = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    rows = [(1, "a" + passage), (1, "longer " * 30 + passage), (2, "only here " + passage[::-1]),
            (2, "only here " + passage[::-1]), (3, passage), (None, passage)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(got) == 6
    kept = lambda i: sorted(bytes(r["kept"]).decode() for r in got if r["doc_id"] == i)
    assert kept(2) == [rows[2][1]] * 2 and kept(3) == [""] and kept(None) == [passage]
    assert sum(passage in text for text in kept(1)) == 1


def test_one_row_of_each_group_stays(spark, scratch):
    same = "nine words that all of the first rows share"
    rows = [(5, same), (5, same), (None, same), (7, same), (None, "a text without any id"), (None, "a text without any id"),
            (8, "another one"), (9, None), (4, "")]
    spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row int").write.parquet(scratch)
    got = simhash.without_near_duplicates(spark.read.parquet(scratch))
    assert got.columns == ["doc_id", "text", "row"]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(
        [(5, same), (None, "a text without any id"), (8, "another one"), (4, "")], key=str)


def test_recurring_lines_beside_clashing_columns(spark):
    line = "a line of more than ten words that stands in all of these rows"
    frame = spark.createDataFrame([(i, f"own {i}\n{line}", i, "x") for i in range(3)], "doc_id long, text string, _dropped int, dropped string")
    got = line_templates.without_recurring_lines(frame)
    assert got.columns == [*frame.columns, "n_dropped"]
    assert sorted((r["_dropped"], line in r["text"]) for r in got.collect()) == [(0, True), (1, False), (2, False)]
