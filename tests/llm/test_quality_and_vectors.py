"""Quality rules, whitening and hard negatives against plain Python, on small made-up rows that include odd ones."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from mentiontally.llm import negatives, quality_rules, vectors, whitening

DOCS = "doc_id long, text string, kept string, words int"


def plain_statistics(text):
    """The same counts without Spark."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, prose full of symbols, repeated lines and words, and odd white space."""
    rng = random.Random(3)
    prose = lambda n, tail="": " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 6))) + tail for _ in range(n))
    made = [prose(rng.randint(60, 200)) for _ in range(120)] + [prose(rng.randint(60, 200), "$$") for _ in range(60)]
    line = prose(8)
    return made + [None, "", " \n\t\x0b ", "a b c", "a b c a b c", "x " * 500, f"{line}\n{line}\n\n \n{line}\r\n{line}",
                   "no-break\xa0space 😀 \x85 <b>|", prose(30000)]


def test_text_statistics_equal_plain_counts(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    found = quality_rules.text_statistics(docs, "doc_id").collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(texts[r.doc_id]), r.doc_id


def test_rules_reject_what_is_labelled_bad(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1), (0, texts[0], "x", 1)], DOCS)
    bad = range(120, 180)
    labels = spark.createDataFrame([(i, int(i not in bad), 0) for i in range(180) if i % 5] + [(7, None, 0), (None, 0, 0)],
                                   "doc_id long, quality int, text int")
    rows = quality_rules.judged(docs, labels).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None or r.doc_id < 180:
            assert not r.base_failed and r.kept == (r.doc_id not in bad)
    assert not any(r.kept for r in rows if r.n_words < 50 or r.n_repeat_words * 2 > r.n_words)


def test_without_labels_only_base_rules_reject(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept != r.base_failed for r in quality_rules.judged(docs, none).collect())
    assert quality_rules.judged(docs.limit(0), none).count() == 0


def test_rules_join_conditions_in_order(spark):
    """Bad rows lie in one corner of two features, so that no single threshold finds them."""
    rng = random.Random(1)
    rows = [(a > 0.6 and b < 0.3, rng.random() < 0.7, a, b) for a, b in ((rng.random(), rng.random()) for _ in range(3000))]
    table = spark.createDataFrame(rows, "bad boolean, grows boolean, a double, b double")
    rules = quality_rules.learned_rules(table, ["a", "b"], precision=0.9)
    assert {(c.feature, c.at_least) for c in rules[0]} == {("a", True), ("b", False)}
    found = table.withColumn("rule", quality_rules.first_rule(rules))
    assert found.filter("bad and rule is null").count() < 30 and found.filter("not bad and rule is not null").count() < 30


@pytest.mark.parametrize("rank", [6, 4, 1])
def test_whitening_equals_eigenvectors(spark, rank):
    rng = np.random.default_rng(rank)
    rows = np.round(rng.normal(size=(80, rank)) @ rng.normal(size=(rank, 6)) * (1 if rank == 6 else 8)) * 4 + 1000
    if rank < 6:
        rows = (rng.integers(-9, 9, (80, rank)) @ np.eye(rank, 6, dtype=int)) + 1000.0
    table = spark.createDataFrame([(i, [int(x) for x in r]) for i, r in enumerate(rows)], "vec_id long, embedding array<bigint>").repartition(3)
    model = whitening.fitted(table, 5)
    values, turned = np.linalg.eigh(np.cov(rows.T, bias=True))
    kept = min(rank, 5)
    assert np.allclose(model.variances, values[::-1][:kept]) and np.isclose(model.total, values.sum())
    assert np.allclose(np.abs((model.components * turned.T[::-1][:kept]).sum(1)), 1, atol=1e-9)
    assert whitening.identity_error(table, model) < 1e-9
    found = {r.vec_id: r.whitened for r in whitening.whitened(table, model).collect()}
    assert np.allclose([found[i] for i in range(80)], model.apply(rows))


def test_whitening_finds_directions_of_equal_variance(spark):
    rows = [[s * 3 * (i == j) for j in range(4)] for i in range(4) for s in (-1, 1)]
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, embedding array<int>")
    model = whitening.fitted(table)
    assert np.allclose(model.variances, 18 / 8) and whitening.identity_error(table, model) < 1e-12


def test_whitening_without_rows_or_variance(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    assert len(whitening.fitted(table).components) == 0
    assert whitening.fitted(table.limit(0)) is None


def test_finite_vectors_leave_out_odd_ones(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0]), (8, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(r.vec_id for r in vectors.finite_vectors(table).collect()) == [1, 8]
    assert vectors.finite_vectors(table.limit(0)).count() == 0


def plain_negatives(rows, anchors):
    """Every score, without Spark."""
    out = set()
    for a in anchors:
        label, vector = rows[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in rows.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][0] == label][:5]:
            fit = [i for i in ranked if rows[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fit[:5])}
    return out


@pytest.mark.parametrize("spread", [2, 40])
def test_hard_negatives_equal_every_score(spark, spread, monkeypatch):
    """Small whole numbers make many ties; small cells and ranges make every bound count."""
    monkeypatch.setattr(negatives, "CELL", 60)
    monkeypatch.setattr(negatives, "RANGE", 7)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (5, 4))
    rows = {i: (int(rng.integers(3)), (centres[i % 5] + rng.integers(-1, 2, 4)).tolist()) for i in range(400)}
    rows |= {400 + i: (i % 2, [1, 1, 0, 0]) for i in range(50)} | {450: (0, [0, 0, 0, 0]), 451: (1, [0, 0, 0, 0]), 452: (9, [5, 5, 5, 5])}
    columns = "vec_id long, label int, embedding array<int>, near string"
    table = spark.createDataFrame([(i, *r, "x") for i, r in rows.items()] + [(3, *rows[3], "x"), (None, 1, [1, 1, 1, 1], "x"), (999, None, [9, 9, 9, 9], "x")],
                                  columns).repartition(3)
    found = negatives.hard_negatives(table, table.filter("vec_id % 10 = 0 or vec_id > 445")).collect()
    want = plain_negatives(rows, [i for i in rows if i % 10 == 0 or i > 445])
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert negatives.hard_negatives(table.limit(0), table).count() == 0
