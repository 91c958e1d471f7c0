"""The best labelling of token sequences of any length.

A token's score for a label, and that of a label after another, make a small matrix a
token. In max-plus arithmetic (add along a path, take the greater of two paths) the
product of a run's matrices holds the best score from each label before it to each label at
its end. So sequences are cut into pieces, whose products are taken side by side; products are
multiplied in turn, level by level, until one is left for each sequence. Then the best last label is known, and
going back down gives every piece the labels at its edges and every token its own. No row or
task ever holds a whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentiontally.session import new_run_dir, ship_package

#: Most tokens, or products, of one piece.
PIECE = 512


def token_weights(features: DataFrame, weights: DataFrame, labels: list[str]) -> DataFrame:
    """``seq_id, pos, scores``: for each label, the weights of a token's distinct features summed.

    ``features`` has ``seq_id, pos, features`` (an array of strings), ``weights`` has
    ``feature, label, weight``. Exact repeats of a row count once, different weights of one feature and label add
    up, and null, NaN and infinite ones are left out. The weights are joined, so a model may
    be of any size.
    """
    usable = F.col("weight").isNotNull() & ~F.isnan("weight") & (F.abs("weight") < float("inf"))
    model = (weights.where(usable & F.col("label").isin(labels)).select("feature", "label", "weight").distinct()
             .groupBy("feature").agg(*[F.sum(F.when(F.col("label") == label, F.col("weight"))).alias(f"w{i}") for i, label in enumerate(labels)]))
    tokens = features.select("seq_id", "pos", F.explode(F.array_distinct("features")).alias("feature"))
    sums = [F.coalesce(F.sum(f"w{i}"), F.lit(0.0)) for i in range(len(labels))]
    return tokens.join(model, "feature", "left").groupBy("seq_id", "pos").agg(F.array(*sums).alias("scores"))


def link_weights(weights: DataFrame, labels: list[str], first: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each label after each other one (``PL=<label>``), and at the start of a sequence.

    Both include the weights of ``BIAS``; ``first`` names a label that stands before the first token.
    """
    names = ["BIAS", *[f"PL={label}" for label in [*labels, first or ""]]]
    rows = token_weights(weights.sparkSession.createDataFrame([(0, i, [name]) for i, name in enumerate(names)],
                                                              "seq_id long, pos int, features array<string>"), weights, labels)
    found = np.array([r.scores for r in rows.orderBy("pos").collect()])
    return found[0] + found[1:-1], found[0] + (found[-1] if first else 0.0)


class Chain:
    """Scores of neighbouring labels, as matrices of tokens.

    ``links[i, j]`` is the score of label ``j`` after ``i``, minus infinity where that is not
    allowed; ``start`` has the scores of a first label. With ``normalised``, scores are logarithms of
    unnormalised probabilities, which are made to sum to one over the labels that can follow.
    """

    def __init__(self, links: np.ndarray, start: np.ndarray, normalised: bool = False):
        self.links, self.start, self.normalised = links, start, normalised

    def matrices(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One matrix a token; ``first`` marks tokens that begin a sequence, which follow any label alike."""
        found = scores[:, None] + np.where(first[:, None, None], self.start, self.links)
        if self.normalised:
            top = found.max(2, keepdims=True)
            found -= top + np.log(np.exp(found - top).sum(2, keepdims=True))
        return found


def _steps(starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in a run: the runs that reach it, and the rows there."""
    order = np.argsort(-lengths, kind="stable")
    for step in range(lengths.max(initial=0)):
        runs = order[:np.searchsorted(-lengths[order], -step, side="left")]
        yield runs, starts[runs] + step


def products(matrices: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The max-plus product of each run of matrices."""
    out = matrices[starts].copy()
    for step, (runs, rows) in enumerate(_steps(starts, lengths)):
        if step:
            out[runs] = (out[runs][:, :, :, None] + matrices[rows][:, None]).max(2)
    return out


def paths(matrices: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The label at each matrix on the best way of each run from the label ``before`` it to its ``last``."""
    best = matrices[starts, before]
    came = np.zeros((len(matrices), matrices.shape[2]), np.int8)
    steps = list(_steps(starts, lengths))
    for runs, rows in steps[1:]:
        ways = best[runs][:, :, None] + matrices[rows]
        came[rows] = ways.argmax(1)
        best[runs] = ways.max(1)
    labels = np.zeros(len(matrices), np.int64)
    labels[starts + lengths - 1] = last
    for runs, rows in reversed(steps[1:]):
        labels[rows - 1] = came[rows, labels[rows]]
    return labels


def _gathered(rows: DataFrame, size: int, *more: str) -> DataFrame:
    """``seq_id, piece, members``: rows of up to ``size`` neighbouring places, in order."""
    piece = F.floor(F.col("pos") / size).cast("int")
    return rows.groupBy("seq_id", piece.alias("piece"), *more).agg(F.array_sort(F.collect_list(F.struct("pos", "scores"))).alias("members"))


def _members(batch, chain: Chain | None, size: int):
    """Places, matrices, and where each piece of a batch starts and how long it is."""
    column = batch.column("members")
    lengths = np.asarray(column.value_lengths(), np.int64)
    members = column.flatten()
    pos = members.field("pos").to_numpy()
    scores = members.field("scores").flatten().to_numpy().reshape(len(pos), -1)
    matrices = chain.matrices(scores, pos == 0) if chain else scores.reshape(len(pos), size, size)
    return pos, matrices, np.cumsum(lengths) - lengths, lengths


def best_labels(scores: DataFrame, labels: list[str], chain: Chain, piece: int = PIECE) -> DataFrame:
    """``seq_id, pos, predicted``: the labelling of each sequence whose scores add up to most.

    ``scores`` has ``seq_id``, ``pos`` (from 0, without gaps) and ``scores``, an array with one entry
    a label. Where no labelling is allowed, ``predicted`` is null throughout.
    """
    import pyarrow as pa

    spark = scores.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "sequences")
    count = len(labels)

    def multiplied(level_chain):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    _, matrices, starts, lengths = _members(batch, level_chain, count)
                    found = products(matrices, starts, lengths).reshape(len(starts), -1)
                    yield pa.record_batch({"seq_id": batch.column("seq_id"), "pos": batch.column("piece"), "scores": pa.array(list(found))})
        return run

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    levels = []
    rows = scores.select("seq_id", "pos", "scores")
    while True:
        pieces = written(_gathered(rows, piece), f"pieces-{len(levels)}")
        levels.append(pieces)
        rows = written(pieces.mapInArrow(multiplied(None if levels[1:] else chain), "seq_id long, pos int, scores array<double>"),
                       f"products-{len(levels)}")
        if rows.where("pos > 0").isEmpty():
            break

    # A first token follows every label alike, so the label before a sequence may be any.
    whole = F.slice("scores", 1, count)
    edges = rows.select("seq_id", F.col("pos").alias("piece"), F.lit(0).alias("before"), F.when(
        F.array_max(whole) > float("-inf"), F.array_position(whole, F.array_max(whole)).cast("int") - 1).alias("last"))

    def traced(level_chain):
        def run(batches):
            for batch in batches:
                pos, matrices, starts, lengths = _members(batch, level_chain, count)
                last = batch.column("last").fill_null(-1).to_numpy()
                before = batch.column("before").to_numpy()
                found = paths(matrices, starts, lengths, before, np.maximum(last, 0))
                earlier = np.roll(found, 1)
                earlier[starts] = before
                possible = np.repeat(last >= 0, lengths)
                yield pa.record_batch({"seq_id": pa.array(np.repeat(batch.column("seq_id").to_numpy(), lengths)), "piece": pa.array(pos),
                                       "before": pa.array(earlier.astype(np.int32)), "last": pa.array(found.astype(np.int32), mask=~possible)})
        return run

    for number in range(len(levels) - 1, -1, -1):
        edges = levels[number].join(edges, ["seq_id", "piece"]).mapInArrow(
            traced(None if number else chain), "seq_id long, piece int, before int, last int")
    return edges.select("seq_id", F.col("piece").alias("pos"), _named("last", labels).alias("predicted"))


def _named(column: str, labels: list[str]) -> Column:
    return F.get(F.array(*[F.lit(label) for label in labels]), F.col(column))


def observed_links(pairs: DataFrame, labels: list[str]) -> np.ndarray:
    """0 for each pair ``prev_label, label`` that occurs, else minus infinity."""
    found = {(r.prev_label, r.label) for r in pairs.where(F.col("prev_label").isin(labels) & F.col("label").isin(labels))
             .select("prev_label", "label").distinct().collect()}
    return np.array([[0.0 if (a, b) in found else -np.inf for b in labels] for a in labels])
