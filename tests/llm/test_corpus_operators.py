"""Operators on training corpora against brute force, on small made-up rows that include odd ones."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mentiontally.llm import (attention, decontamination, licenses, line_templates, neighbours, packing, repeats,
                              simhash, text, token_counts, toxicity)

DOCS = "doc_id long, text string, lang string, source string, score int"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, a long text, an empty one and a null."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    made = [prose(rng.randint(5, 120)) for _ in range(40)]
    return made + [made[0], made[1] + " tail", prose(6000), "", None, "one", "İ É́ it's 12,5 <|endoftext|>x\u0085y"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_word_tokenizer_equals_whole_texts(texts):
    tokenizer = text.WordTokenizer(text.default_tokenizer())
    ids, starts = tokenizer.encode(pa.array(texts))
    for i, t in enumerate(texts):
        assert ids[starts[i]:starts[i + 1]].tolist() == tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids
    assert tokenizer.counts(pa.array(texts)).tolist() == np.diff(starts).tolist()


def test_packing_places_every_token_once(docs, texts, empty):
    pieces = packing.token_pieces(docs, text.default_tokenizer(), 128)
    whole = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(whole.setdefault(r["doc_id"], b"")) // 4 and len(r["ids"]) == 4 * r["length"]
        whole[r["doc_id"]] += r["ids"]
    tokenizer = text.WordTokenizer(text.default_tokenizer()).tokenizer
    for i, t in enumerate(texts):
        assert np.frombuffer(whole[i], "<u4").tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
    placed = packing.pack(pieces, 128, block=10).toPandas().sort_values(["sequence_id", "offset"])
    sums = placed.groupby("sequence_id").length
    assert sums.sum().max() <= 128 and (sums.cumsum() - placed.length == placed.offset).all()
    assert len(placed) == pieces.count()
    assert packing.packed_documents(empty).count() == 0


def test_simhash_components_equal_all_pairs(spark, docs, empty):
    rng = random.Random(2)
    bases = [rng.getrandbits(63) for _ in range(20)]
    prints = [b ^ sum(1 << i for i in rng.sample(range(63), rng.randint(0, 4))) for b in bases for _ in range(8)]
    frame = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    got = {r["doc_id"]: r["component_id"] for r in simhash.components(frame).collect()}
    root = list(range(len(prints)))
    for _ in prints:
        root = [min(r for r, other in zip(root, prints) if (own ^ other).bit_count() <= 3) for own in prints]
    assert got == dict(enumerate(root))
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[40] == 0 and groups[44] == 43
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_index_entries_of_fingerprints_are_never_broadcast(spark, capsys):
    classes = simhash.stored(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")), "simhash")
    simhash.links(classes).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_of_near_duplicates_are_never_broadcast(spark, docs, capsys):
    simhash.without_near_duplicates(docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_decontamination_equals_exact_containment(spark, docs, texts, empty):
    items = [(1, " ".join(texts[42].split()[900:930])), (2, texts[3]), (3, "one two"), (4, None), (5, "never seen in any of them")]
    bench = spark.createDataFrame(items, "item_id long, text string")

    def shingles(t):
        words = [w for w in (re.sub(r"[\W_]", "", x.lower()) for x in (t or "").split()) if w]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    want = {(d, i) for d, t in enumerate(texts) for i, item in items
            if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, bench).collect()}
    assert got == want and (42, 1) in got
    assert decontamination.contained_items(empty, bench).count() == 0
    assert decontamination.contained_items(docs, bench.limit(0)).count() == 0


def test_license_phrases_and_notices(spark, empty):
    rows = ["All RIGHTS reserved, all rights reserved", "x " * 300 + "Licensed under the Apache License, Version 2.0.",
            "the general public licenses", "cc-by cc", "", None, "éall rights reserved"]
    frame = spark.createDataFrame([(1, t, "", "", 0) for t in rows], DOCS)
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    got = sorted((tuple(r[c] for c in columns) for r in licenses.license_scan(frame).collect()), key=str)
    none = (None, None, "", "")
    assert got == sorted([(6, 2, 0, 3, "reserved", "reserved"), (308, 0, None, None, "", "apache-2.0"), (4, 0, *none),
                          (3, 1, 0, 0, "cc-by", "cc-by"), (0, 0, *none), (0, 0, *none), (3, 0, *none)], key=str)
    assert licenses.license_scan(empty).count() == 0


def test_recurring_lines_stay_once(spark, empty):
    rows = [f"own text number {w} here\nPage {i} of 90 in all\nposted today by {w} on the old news board\nshort one"
            for i, w in enumerate(["ab", "cd", "ef", "gh"])] + [None, ""]
    frame = spark.createDataFrame([(i, t, "en", "s", 7) for i, t in enumerate(rows)], DOCS)
    got = {r["doc_id"]: r for r in line_templates.without_recurring_lines(frame).collect()}
    assert got[0]["text"] == rows[0] and got[0]["score"] == 7
    for i in (1, 2, 3):
        assert "Page" not in got[i]["text"] and "posted" not in got[i]["text"] and "short one" in got[i]["text"]
    assert got[4]["text"] is None and got[5]["text"] == ""
    assert line_templates.without_recurring_lines(empty).count() == 0


def test_short_and_long_lines_recur_by_their_own_measure(spark):
    passage = "a passage of many words that two of the documents have in common"
    rows = [f"And w{chr(97 + i % 26)}{chr(97 + i // 26)} goes on\nRead more\n" + ("And" if i % 2 else "own")
            for i in range(60)]
    rows[5] += "\n" + passage
    rows[9] += "\n" + passage
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split("\n") for r in line_templates.without_recurring_lines(frame).collect()}
    assert [i for i in got if "Read more" in got[i]] == [0]
    assert [i for i in got if passage in got[i]] == [5]
    assert sum("And" in lines for lines in got.values()) == 30  # a common word, alone by chance


def test_repeats_equal_brute_force(spark, docs, texts, empty):
    odd = ["ab" * 90, "x" + "ab" * 70, "é" * 60 + "z" * 130, None, "é" * 60]
    rows = [*texts, *odd]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    got, seen = {r["doc_id"]: r for r in repeats.without_repeats(frame).collect()}, set()
    for i, t in enumerate(rows):
        data = (t or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = [True] * 100
            seen.add(data[s:s + 100])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), sum(gone), spans)
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
    assert repeats.without_repeats(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, texts, empty):
    rng = random.Random(1)
    clean = [" ".join(rng.choices((texts[42] or "").split(), k=60)) for _ in range(400)]
    bad = [i % 4 == 0 for i in range(400)]  # the marked words are made up for the test
    marked = [t + " grolk" + rng.choice(["a", "en", "ou"]) + " zanfid " * 2 if b else t for t, b in zip(clean, bad)]
    frame = spark.createDataFrame([(i, t, int(b)) for i, (t, b) in enumerate(zip(marked, bad))], "doc_id long, text string, toxic int")
    models = toxicity.fitted(frame, frame.filter("doc_id < 300"))
    got = toxicity.scored(frame.filter("doc_id >= 300"), models).toPandas()
    assert (got.predicted == got.toxic).mean() > 0.95 and got.score.between(0, 1).all()
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {r["predicted"] for r in toxicity.scored(odd, models).collect()} == {0}
    assert toxicity.scored(odd, toxicity.fitted(frame, frame.limit(0))).filter("predicted = 0").count() == 2


def test_language_scores(docs, texts, empty, monkeypatch):
    held_out = F.col("doc_id") % 7 == 2
    got = {r["doc_id"]: r for r in attention.language_scores(docs, held_out).collect()}
    words = [[w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None] for t in texts]
    train = [w for i, ws in enumerate(words) if i % 7 != 2 for w in ws]
    counts = {w: train.count(w) for w in set(train)}
    for i, ws in enumerate(words):
        base = sum(math.log10((counts.get(w, 0) + 1) / (len(train) + len(counts) + 1)) for w in ws)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["n_known"] == sum(w in counts for w in ws)
        assert got[i]["n_tokens"] == len(ws) and got[i]["train_tokens"] == len(train) and got[i]["score"] < 0
    assert attention.language_scores(empty, held_out).count() == 0
    monkeypatch.setattr(attention, "PAIRS_EVERYWHERE", 0)
    monkeypatch.setattr(attention, "PART_BYTES", 500)
    for r in attention.language_scores(docs, held_out).collect():
        assert r["score"] == pytest.approx(got[r["doc_id"]]["score"], rel=1e-4)


def test_language_scores_learn_from_every_subword_once():
    sizes = np.array([0, 1, 31, 32, 33, 500, 2000])
    seen = [np.zeros(n, int) for n in sizes]
    for number in range(attention.PASSES):
        for text, first in zip(*attention.training_windows(sizes, number)):
            seen[text][first:first + attention.WINDOW] += 1
    assert all((n == 1).all() for n in seen)


def test_texts_for_language_scores_are_stored_compactly(docs):
    rows = attention._tokenised(docs, F.col("doc_id") % 7 == 2, attention.default_tokenizer())
    assert dict(rows.dtypes)["ids"] == dict(rows.dtypes)["holders"] == "binary"
    flat, starts = np.arange(7, dtype="<i4") * 70_000, np.array([0, 3, 3, 7])
    got, sizes = attention._unpacked(attention._packed(flat, starts)[1:], flat.dtype)
    assert got.tolist() == flat[3:].tolist() and sizes.tolist() == [0, 4]


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    p = attention.first_parameters()
    inputs, targets = rng.integers(0, attention.CLASSES, (2, 3, attention.WINDOW))
    prior, used = rng.normal(size=(3, attention.WINDOW, attention.CLASSES)).astype("f"), np.ones(inputs.shape, bool)
    loss = lambda q: -attention.log_chances(q, inputs, targets, prior).astype(float).mean()
    g = attention.gradient(p, inputs, targets, used, prior)
    for name in ("query", "key", "value", "out", "place"):
        step = {k: v.copy() for k, v in p.items()}
        step[name] += 1e-2 * g[name] / np.abs(g[name]).max()
        assert loss(step) - loss(p) == pytest.approx(float((g[name] * (step[name] - p[name])).sum()), rel=0.2, abs=1e-6)


def test_neighbours_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    made = (centres[rng.integers(0, 30, 900)] + 0.3 * rng.normal(size=(900, 16))).astype("f")
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    made[200:600] = made[200]  # a common vector
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, frame.filter("vec_id % 100 = 0")).toPandas()
    hits = 0
    for q in range(0, 900, 100):
        far = np.sqrt(((made.astype(float) - made[q].astype(float)) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(900), far)) if i != q][:10]
        mine = got[got.query_id == q].sort_values("rank")
        assert len(mine) == 10 and np.allclose(mine.score, far[mine.vec_id]) and mine.score.is_monotonic_increasing
        hits += len({*want} & {*mine.vec_id})
    assert hits >= 81 and set(got.query_id) == set(range(0, 900, 100))


def test_token_totals_follow_changes_once(spark, scratch):
    path, change = text.default_tokenizer(), "doc_id long, change string, source string, lang string, text string"
    store = token_counts.TokenTotals(spark, scratch)
    first = spark.createDataFrame([(1, "insert", "a", "en", "one two"), (2, "insert", "a", None, None), (3, "insert", "b", "en", "x")], change)
    assert store.apply("1", first, path) and not store.apply("1", first, path)
    later = [(1, "revise", "b", "en", "one two three"), (3, "delete", None, None, None), (9, "delete", None, None, None)]
    assert store.apply("2", spark.createDataFrame(later, change), path)
    assert {tuple(r)[:2] + tuple(r)[3:] for r in store.totals().collect()} == {("a", None, 1, 0), ("b", "en", 1, 3)}


def test_rare_pairs_of_subwords_count_in_a_large_corpus(spark):
    rows = ["a b c d " * 600_000, "the quick brown fox jumps", "the quick brown fox jumps", "jumps fox brown quick the"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in attention.language_scores(frame, F.col("doc_id") >= 2).collect()}
    assert got[2] == pytest.approx(got[1]) and got[2] > got[3] + 3


def test_token_totals_follow_several_changes_of_a_document_in_one_batch(spark, scratch):
    path = text.default_tokenizer()
    change = "doc_id long, position int, change string, source string, lang string, text string"
    store = token_counts.TokenTotals(spark, scratch)
    rows = [(1, 1, "insert", "a", "en", "x"), (1, 2, "delete", None, None, None), (2, 1, "insert", "a", "en", "x"),
            (2, 3, "revise", "b", "en", "one two three"), (2, 2, "revise", "a", "en", "x"), (3, 1, "insert", "c", "en", "x")]
    assert store.apply("1", spark.createDataFrame(rows, change), path)
    totals = lambda: {(r["source"], r["n_docs"], r["n_tokens"]) for r in store.totals().collect()}
    assert totals() == {("b", 1, 3), ("c", 1, 1)}
    rows = [(3, 1, "delete", None, None, None), (3, 2, "insert", "d", "en", "one two"), (2, 1, "revise", "b", "en", "x"),
            (2, 2, "delete", None, None, None)]
    assert store.apply("2", spark.createDataFrame(rows, change), path)
    assert totals() == {("d", 1, 2)}


def test_corpus_token_totals_equal_a_plain_count(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    plain = token_counts.with_token_counts(docs.select("source", "lang", "text"), text.default_tokenizer())
    want = {tuple(r) for r in plain.groupBy("source", "lang").agg(F.count("*"), F.sum("n_tokens")).collect()}
    got = token_counts.corpus_token_totals(spark, tables_dir).select("source", "lang", "n_docs", "n_tokens").collect()
    assert {tuple(r) for r in got} == want
