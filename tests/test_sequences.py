"""Best labellings against every labelling there is, on random scores."""

import itertools

import numpy as np
import pytest

from mentiontally.operators import sequences as S

LABELS = ["O", "A", "B"]


def score(chain, scores, path):
    matrices = chain.matrices(scores, np.arange(len(scores)) == 0)
    return sum(matrices[i, path[i - 1] if i else 0, label] for i, label in enumerate(path))


@pytest.mark.parametrize("piece", [2, 3, 100])
@pytest.mark.parametrize("normalised", [False, True])
def test_best_labels_equal_exhaustive_search(spark, piece, normalised):
    """Pieces of two tokens take several levels; forbidden pairs leave some sequences without any labelling."""
    rng = np.random.default_rng(piece)
    links = rng.normal(size=(3, 3))
    if not normalised:
        links[0, 1] = links[1, 1] = links[2, 1] = links[2, 2] = links[0, 0] = links[1, 2] = -np.inf
        links[0, 2] = -np.inf
    chain = S.Chain(links, rng.normal(size=3), normalised)
    sequences = {i: rng.normal(size=(length, 3)) for i, length in enumerate([1, 2, 3, 4, 5, 7, 8, 8, 1, 6])}
    rows = [(i, pos, s.tolist()) for i, scores in sequences.items() for pos, s in enumerate(scores)]
    table = spark.createDataFrame(rows, "seq_id long, pos int, scores array<double>").repartition(3)
    found = {}
    for r in S.best_labels(table, LABELS, chain, piece).orderBy("pos").collect():
        found.setdefault(r.seq_id, []).append(r.predicted)
    nowhere = 0
    for i, scores in sequences.items():
        best = max(score(chain, scores, path) for path in itertools.product(range(3), repeat=len(scores)))
        assert len(found[i]) == len(scores)
        if best == -np.inf:
            nowhere += 1
            assert set(found[i]) == {None}
        else:
            assert score(chain, scores, [LABELS.index(label) for label in found[i]]) == pytest.approx(best)
    assert normalised or nowhere


def test_forbidden_pairs_are_never_chosen(spark):
    pairs = spark.createDataFrame([("O", "O"), ("O", "A"), ("A", "O"), ("A", "other")], "prev_label string, label string")
    links = S.observed_links(pairs, LABELS)
    assert (links == 0).tolist() == [[True, True, False], [True, False, False], [False, False, False]]
    rows = [(1, pos, [0.0, 1.0, 5.0]) for pos in range(7)]
    table = spark.createDataFrame(rows, "seq_id long, pos int, scores array<double>")
    found = [r.predicted for r in S.best_labels(table, LABELS, S.Chain(links, np.zeros(3)), 2).orderBy("pos").collect()]
    assert found == ["A", "O", "A", "O", "A", "O", "A"]


def test_token_weights_add_up_and_skip_odd_ones(spark):
    nan, inf = float("nan"), float("inf")
    weights = spark.createDataFrame([("W=a", "A", 1.0), ("W=a", "A", 1.0), ("W=a", "A", 2.0), ("W=a", "B", nan), ("W=b", "B", inf),
                                     ("W=b", "B", None), ("W=b", "O", -1.0), ("W=b", "other", 9.0), ("PL=A", "B", 0.5), ("BIAS", "O", 0.25)],
                                    "feature string, label string, weight double")
    tokens = spark.createDataFrame([(1, 0, ["W=a", "W=a", "W=b"]), (1, 1, ["W=unknown"])], "seq_id long, pos int, features array<string>")
    assert {r.pos: r.scores for r in S.token_weights(tokens, weights, LABELS).collect()} == {0: [-1.0, 3.0, 0.0], 1: [0.0, 0.0, 0.0]}
    links, start = S.link_weights(weights, LABELS)
    assert links.tolist() == [[0.25, 0, 0], [0.25, 0, 0.5], [0.25, 0, 0]] and start.tolist() == [0.25, 0, 0]


def test_no_sequences(spark):
    table = spark.createDataFrame([], "seq_id long, pos int, scores array<double>")
    assert S.best_labels(table, LABELS, S.Chain(np.zeros((3, 3)), np.zeros(3))).count() == 0
