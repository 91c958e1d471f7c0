"""A statistical tagger trained on Spark: a maximum-entropy Markov model.

Each token's label is predicted from its features and the previous label
(McCallum et al., 2000), with MLlib's multinomial logistic regression fitted
by L-BFGS. Decoding picks the most likely label sequence per text with the
Viterbi algorithm. Unlike the term list, it can find names it never saw,
from their shape, affixes, clusters and neighbours.

``sequence_features`` builds the features of labelled tokens with Spark expressions, for
training and for tagging sequences of any length. Messages are tagged where they lie, with
the same features summed word by word (``WordWeights``); tests hold the two equal. The saved model is a
table (feature, label, weight); the bias is the feature ``BIAS`` and the
previous label the features ``PL=<label>`` (``PL=START`` at a sequence
start). Runs of one non-O label become a span.
"""

from __future__ import annotations

import functools
import uuid
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentiontally.functions.text import prefixes, starts_capitalised, suffixes, word_shape
from mentiontally.operators import features as X
from mentiontally.operators.sequences import Chain, best_labels, link_weights, token_weights
from mentiontally.session import ship_package

LABELS = ("O", "PERSON", "LOCATION", "ORGANIZATION")
START = "START"
# Largest model collected and broadcast for decoding.
MAX_MODEL_FEATURES = 5_000_000
# Training rows per partition. Each L-BFGS step sends one dense gradient
# (features x labels) per partition, so partitions follow the data size,
# not the cluster's default parallelism.
ROWS_PER_TRAINING_PARTITION = 100_000


def sequence_features(tokens: DataFrame, spellings: DataFrame, lexicon: DataFrame,
                      width: int = X.CONTEXT_WIDTH) -> DataFrame:
    """(seq_id, pos, features) for tokens (seq_id, pos, token).

    Word, prefixes and suffixes up to six, shape, previous and next word and
    shape, bags of five words each side, distributional cluster and the
    capitalised-recurrence flag. Context never crosses a sequence.

    One grouping by (seq_id, pos) gathers each token with its neighbours;
    the token's own columns ride along as the member at offset 0, so no
    further join on (seq_id, pos) is needed. Lookups into the spelling map
    and the lexicon are equality joins on small tables.
    """
    base = tokens.select("seq_id", "pos", "token")
    counts = base.groupBy("seq_id", "token").agg(F.count(F.lit(1)).alias("n"))
    enriched = (X.normalize_tokens(base, spellings)
                .join(X.word_clusters(lexicon).withColumnRenamed("word", "token"), "token", "left")
                .join(counts, ["seq_id", "token"])
                .select("seq_id", "pos", "norm",
                        word_shape("norm").alias("shape"),
                        F.coalesce("cluster", F.lit(-1)).alias("cluster"),
                        (starts_capitalised("token") & (F.col("n") > 1)).alias("recurs")))
    offsets = F.array(*[F.lit(k) for k in range(-width, width + 1)])
    sent = (enriched.select("*", F.explode(offsets).alias("k"))
            .withColumn("target", F.col("pos") - F.col("k")))
    k = F.col("k")
    g = sent.groupBy("seq_id", F.col("target").alias("pos")).agg(
        F.max(F.when(k == 0, F.col("norm"))).alias("norm"),
        F.max(F.when(k == 0, F.col("shape"))).alias("shape"),
        F.max(F.when(k == 0, F.col("cluster"))).alias("cluster"),
        F.max(F.when(k == 0, F.col("recurs"))).alias("recurs"),
        F.max(F.when(k == -1, F.col("norm"))).alias("prev_word"),
        F.max(F.when(k == 1, F.col("norm"))).alias("next_word"),
        F.max(F.when(k == -1, F.col("shape"))).alias("prev_shape"),
        F.max(F.when(k == 1, F.col("shape"))).alias("next_shape"),
        F.array_sort(F.collect_set(F.when(k < 0, F.col("norm")))).alias("left_bag"),
        F.array_sort(F.collect_set(F.when(k > 0, F.col("norm")))).alias("right_bag"))
    both = g.where(F.col("norm").isNotNull())

    def tagged(prefix, col):
        return F.concat(F.lit(prefix), F.col(col))

    singles = F.filter(F.array(
        tagged("W=", "norm"), tagged("SH=", "shape"),
        tagged("PW=", "prev_word"), tagged("NW=", "next_word"),
        tagged("PSH=", "prev_shape"), tagged("NSH=", "next_shape"),
        F.concat(F.lit("C="), F.col("cluster").cast("string")),
        F.when(F.col("recurs"), F.lit("REC"))), lambda x: x.isNotNull())
    feats = F.concat(
        singles,
        F.transform(prefixes("norm"), lambda p: F.concat(F.lit("P="), p)),
        F.transform(suffixes("norm"), lambda s: F.concat(F.lit("S="), s)),
        F.transform("left_bag", lambda w: F.concat(F.lit("LB="), w)),
        F.transform("right_bag", lambda w: F.concat(F.lit("RB="), w)))
    return both.select("seq_id", F.col("pos").cast("int"), feats.alias("features"))


def training_rows(tokens: DataFrame, spellings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(label, features) of the tokens that have one of ``LABELS``.

    The previous token's label is the feature ``PL=`` (``PL=START`` first).
    """
    before = tokens.select("seq_id", (F.col("pos") + 1).alias("pos"), F.col("label").alias("prev"))
    known = tokens.where(F.col("label").isin(*LABELS)).select("seq_id", "pos", "label").join(before, ["seq_id", "pos"], "left")
    return sequence_features(tokens, spellings, lexicon).join(known, ["seq_id", "pos"]).select(
        "label", F.concat("features", F.array(F.concat(F.lit("PL="), F.coalesce("prev", F.lit(START))))).alias("features"))


@dataclass
class TaggerModel:
    """Weights per (feature, label), ready to broadcast for decoding."""

    weights: DataFrame

    def save(self, path: str) -> None:
        self.weights.write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> TaggerModel:
        return TaggerModel(spark.read.schema("feature string, label string, weight double").parquet(path))


def train_tagger(tokens: DataFrame, spellings: DataFrame, lexicon: DataFrame,
                 max_iter: int = 25, reg: float = 1e-4, min_df: float = 1.0) -> TaggerModel:
    """Fit the model on labelled tokens (seq_id, pos, token, label).

    Labels outside the four classes are not learned. Every feature that
    occurs in ``min_df`` rows or more is kept.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer

    rows = (training_rows(tokens, spellings, lexicon)
            .select("features",
                    F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("label"))
                    .cast("double").alias("y")))
    rows = rows.withColumn("y", F.col("y") - 1).persist()
    n_rows = rows.count()
    rows = rows.coalesce(max(1, -(-n_rows // ROWS_PER_TRAINING_PARTITION)))
    vocab_size = max(1, rows.select(F.explode("features").alias("f")).agg(F.count_distinct("f")).first()[0])
    vectorizer = CountVectorizer(inputCol="features", outputCol="vec", binary=True,
                                 vocabSize=vocab_size, minDF=min_df).fit(rows)
    data = vectorizer.transform(rows)
    model = LogisticRegression(featuresCol="vec", labelCol="y", family="multinomial",
                               maxIter=max_iter, regParam=reg, elasticNetParam=0.0,
                               standardization=False).fit(data)
    rows.unpersist()
    coef = model.coefficientMatrix.toArray()
    intercept = model.interceptVector.toArray()
    n_classes = coef.shape[0]
    vocab = vectorizer.vocabulary
    import pandas as pd

    frames = []
    for k in range(n_classes):
        frames.append(pd.DataFrame({"feature": vocab, "label": LABELS[k], "weight": coef[k]}))
        frames.append(pd.DataFrame({"feature": ["BIAS"], "label": [LABELS[k]], "weight": [intercept[k]]}))
    spark = tokens.sparkSession
    weights = spark.createDataFrame(pd.concat(frames, ignore_index=True),
                                    "feature string, label string, weight double")
    return TaggerModel(weights)


def _weights_for_broadcast(model: TaggerModel, max_features: int) -> dict:
    """The cleaned weights as {feature: [weight per label]}, collected in one
    bounded job: at most ``max_features`` x labels rows are fetched, and one
    row more means the model is too large to broadcast."""
    clean = (model.weights.where(F.col("weight").isNotNull() & ~F.isnan("weight")
                                 & F.col("label").isin(*LABELS))
             .groupBy("feature", "label").agg(F.avg("weight").alias("weight")))
    limit = max_features * len(LABELS)
    rows = clean.limit(limit + 1).collect()
    if not rows:
        raise ValueError("the saved model has no usable weight")
    if len(rows) > limit:
        raise ValueError(f"model too large to broadcast: more than {max_features} features")
    table: dict[str, list[float]] = {}
    for r in rows:
        table.setdefault(r["feature"], [0.0] * len(LABELS))[LABELS.index(r["label"])] = r["weight"]
    return table


class Decoder:
    """Weights as a matrix (features x labels) with a feature index, built
    once per Python worker from the broadcast table."""

    def __init__(self, table: dict):
        import numpy as np

        n_lab = len(LABELS)
        self.index = {f: i for i, f in enumerate(table)}
        self.matrix = np.array([table[f] for f in table], dtype=np.float64).reshape(-1, n_lab)
        zero = np.zeros(n_lab)
        self.bias = np.array(table.get("BIAS", zero))
        self.trans = np.array([table.get(f"PL={p}", zero) for p in (START,) + LABELS])

    def scores(self, feature_lists: list[list[str]]):
        """Per-token log P(label | previous label, features): shape (n, 1 + labels, labels)."""
        import numpy as np

        n = len(feature_lists)
        rows, owners = [], []
        for t, feats in enumerate(feature_lists):
            for f in feats:
                i = self.index.get(f)
                if i is not None:
                    rows.append(i)
                    owners.append(t)
        static = np.tile(self.bias, (n, 1))
        if rows:
            np.add.at(static, np.array(owners), self.matrix[np.array(rows)])
        return self.given_previous(static)

    def given_previous(self, static):
        """Per-token log P(label | previous label, features) from the summed weights of the features."""
        import numpy as np

        over_labels = lambda f, x: functools.reduce(f, np.moveaxis(x, 2, 0))[:, :, None]  # faster than along so short an axis
        logits = static[:, None, :] + self.trans[None, :, :]
        logits -= over_labels(np.maximum, logits)
        return logits - np.log(over_labels(np.add, np.exp(logits)))

    def viterbi(self, feature_lists: list[list[str]]) -> list[str]:
        """Most likely label sequence under the locally normalised model."""
        return self.best_path(self.scores(feature_lists).tolist()) if feature_lists else []

    @staticmethod
    def best_path(logp: list) -> list[str]:
        """The label sequence with the largest sum of ``scores``."""
        n = len(logp)
        n_lab = len(LABELS)
        best = logp[0][0]
        back = []
        for t in range(1, n):
            step = logp[t]
            new, ptr = [], []
            for y in range(n_lab):
                p_best, v_best = 0, best[0] + step[1][y]
                for p in range(1, n_lab):
                    v = best[p] + step[p + 1][y]
                    if v > v_best:
                        p_best, v_best = p, v
                new.append(v_best)
                ptr.append(p_best)
            best = new
            back.append(ptr)
        y = max(range(n_lab), key=best.__getitem__)
        path = [y]
        for ptr in reversed(back):
            y = ptr[y]
            path.append(y)
        return [LABELS[i] for i in reversed(path)]


#: Tokens of a piece. Longer texts are decoded in several pieces, and all pieces advance together, a token each at a time.
LONG_TEXT = 64


def best_paths(logp, lengths: list[int]):
    """``Decoder.best_path`` of several texts whose ``scores`` stand one after the other, as places in ``LABELS``.

    A text's first token does not depend on the token before it, so the texts are decoded as one
    sequence. It is cut into equal pieces. The best way through a piece is found for each label before it, and
    then the pieces are linked.
    """
    import numpy as np

    n, n_lab = len(logp), len(LABELS)
    size = min(LONG_TEXT, n)
    pieces = -(-n // size)
    lengths = np.array(lengths)
    first = (np.cumsum(lengths) - lengths)[lengths > 0]
    steps = np.zeros((pieces * size, n_lab, n_lab))
    steps[:n] = logp[:, 1:]
    steps[first] = logp[first, :1]
    steps = np.ascontiguousarray(steps.reshape(pieces, size, n_lab, n_lab).transpose(1, 2, 3, 0))
    best = steps[0]  # label before the piece, label, piece
    back = np.zeros((size, n_lab, n_lab, pieces), np.int8)
    for t in range(1, size):
        new = best[:, :1] + steps[t, 0]
        for p in range(1, n_lab):
            other = best[:, p:p + 1] + steps[t, p]
            np.copyto(back[t], p, where=other > new)
            np.maximum(new, other, out=new)
        best = new
    links = np.concatenate([best[:1], best]).transpose(2, 0, 1)
    y = np.array([LABELS.index(label) for label in Decoder.best_path(links.tolist())])
    before, piece = np.concatenate([[0], y[:-1]]), np.arange(pieces)
    path = np.zeros((size, pieces), np.int64)
    for t in range(size - 1, 0, -1):
        path[t] = y
        y = back[t, before, y, piece]
    path[0] = y
    return path.T.ravel()[:n]


def path_runs(path, lengths: list[int]) -> list[list[tuple[str, int, int]]]:
    """``label_runs`` of each of several texts whose labels, as places in ``LABELS``, stand one after the other."""
    import numpy as np

    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])]))
    lasts = np.concatenate([starts[1:], [len(path)]]) - 1
    named = path[starts] != LABELS.index("O")
    starts, lasts = starts[named], lasts[named]
    owner = text[starts]
    offset = ends[owner] - np.array(lengths)[owner]
    runs: list[list[tuple[str, int, int]]] = [[] for _ in lengths]
    for i, y, a, b in zip(owner.tolist(), path[starts].tolist(), (starts - offset).tolist(), (lasts - offset).tolist()):
        runs[i].append((LABELS[y], a, b))
    return runs


class WordWeights(dict):
    """Labels of whole texts, with the weights of each distinct word's features summed once.

    All features of a token come from single words: its own, its neighbours' or those of the bags
    around it. So each word has one summed weight per label for each of these ``PLACES``, and a token's
    score adds up those of the words around it. The result equals
    ``Decoder.viterbi`` over ``token_feature_lists``. The dictionary maps words to their rows.
    """

    PLACES = OWN, RECURS, BEFORE, AFTER, LEFT, RIGHT = range(6)
    #: Words kept; past this the table starts anew, so that a worker's memory is bounded.
    MOST_WORDS = 200_000
    #: Tokens scored at a time, but for longer texts.
    TOKENS_AT_ONCE = 20_000

    def __init__(self, decoder: Decoder, spellings: dict, clusters: dict, width: int = X.CONTEXT_WIDTH):
        super().__init__()
        self.decoder, self.spellings, self.clusters, self.width = decoder, spellings, clusters, width
        self._start()

    def _start(self) -> None:
        import numpy as np

        self.clear()
        self.norms: dict[str, int] = {}
        self.norm_of = np.zeros(1024, np.int64)
        self.table = np.zeros((len(self.PLACES), 1024, len(LABELS)))

    def __missing__(self, word: str) -> int:
        import numpy as np

        row = self[word] = len(self)
        if row == len(self.norm_of):
            self.norm_of = np.concatenate([self.norm_of, np.zeros_like(self.norm_of)])
            self.table = np.concatenate([self.table, np.zeros_like(self.table)], axis=1)
        norm = self.spellings.get(word, word)
        shape = _shape(norm)
        self.norm_of[row] = self.norms.setdefault(norm, len(self.norms))
        index = self.decoder.index
        for place, features in (
                (self.OWN, [f"W={norm}", f"SH={shape}", f"C={self.clusters.get(word, -1)}", *_affixes(norm)]),
                (self.RECURS, ["REC"] if _capitalised(word) else []),
                (self.BEFORE, [f"PW={norm}", f"PSH={shape}"]), (self.AFTER, [f"NW={norm}", f"NSH={shape}"]),
                (self.LEFT, [f"LB={norm}"]), (self.RIGHT, [f"RB={norm}"])):
            known = [index[f] for f in features if f in index]
            if known:
                self.table[place, row] = self.decoder.matrix[known].sum(axis=0)
        return row

    def _static(self, words: list[str], lengths: list[int]):
        """Summed weights per token of several texts, one after the other."""
        import numpy as np

        n = len(words)
        at = np.fromiter(map(self.__getitem__, words), np.int64, n)
        text = np.repeat(np.arange(len(lengths)), lengths)
        norm = self.norm_of[at]
        _, code, count = np.unique(text * len(self) + at, return_inverse=True, return_counts=True)
        own, recurs, before, after, left, right = self.table
        static = self.decoder.bias + own[at] + recurs[at] * (count[code] > 1)[:, None]
        for k in range(1, min(self.width, n - 1) + 1):
            near, far = at[:n - k], at[k:]
            one_text = text[:n - k] == text[k:]
            if k == 1:
                static[1:] += before[near] * one_text[:, None]
                static[:-1] += after[far] * one_text[:, None]
            first_left, first_right = one_text.copy(), one_text.copy()  # a bag holds each word once
            for m in range(1, k):
                first_left &= norm[:n - k] != norm[k - m:n - m]
                first_right &= norm[k:] != norm[m:n - k + m]
            static[k:] += left[near] * first_left[:, None]
            static[:n - k] += right[far] * first_right[:, None]
        return static

    def labels(self, texts: Iterator[list[str]]) -> Iterator[list[str]]:
        """The most likely labels of the tokens of each text."""
        for path, lengths in self._paths(texts):
            at = 0
            for n in lengths:
                yield [LABELS[y] for y in path[at:at + n]]
                at += n

    def runs(self, texts: Iterator[list[str]]) -> Iterator[list[tuple[str, int, int]]]:
        """``label_runs`` of the most likely labels of each text."""
        for path, lengths in self._paths(texts):
            yield from path_runs(path, lengths) if len(path) else [[]] * len(lengths)

    def _paths(self, texts: Iterator[list[str]]) -> Iterator[tuple]:
        """Labels and lengths of as many texts at a time as hold ``TOKENS_AT_ONCE``."""
        words: list[str] = []
        lengths: list[int] = []
        for tokens in texts:
            words += tokens
            lengths.append(len(tokens))
            if len(words) >= self.TOKENS_AT_ONCE:
                yield self._path(words, lengths), lengths
                words, lengths = [], []
        yield self._path(words, lengths), lengths

    def _path(self, words: list[str], lengths: list[int]):
        if len(self) > self.MOST_WORDS:
            self._start()
        return best_paths(self.decoder.given_previous(self._static(words, lengths)), lengths) if words else []


_LABELLERS: dict[str, WordWeights] = {}


def _labeller(weights, spellings, clusters, token: str) -> WordWeights:
    """The weights per word of a broadcast model, kept by each Python worker."""
    if token not in _LABELLERS:
        _LABELLERS[token] = WordWeights(Decoder(weights.value), spellings.value, clusters.value)
    return _LABELLERS[token]


def label_runs(labels: list[str]) -> list[tuple[str, int, int]]:
    """(label, first, last) for maximal runs of one non-O label."""
    runs, start = [], None
    for i, lab in enumerate(labels + ["O"]):
        if start is not None and lab != labels[start]:
            runs.append((labels[start], start, i - 1))
            start = None
        if start is None and i < len(labels) and lab != "O":
            start = i
    return runs


def decode(tokens: DataFrame, model: TaggerModel, spellings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(seq_id, pos, predicted) for labelled-corpus tokens (seq_id, pos, token).

    Features and weights are joined, so the model may be of any size, and
    long sequences are decoded in pieces.
    """
    labels = list(LABELS)
    scores = token_weights(sequence_features(tokens, spellings, lexicon), model.weights, labels)
    links, start = link_weights(model.weights, labels, START)
    return best_labels(scores, labels, Chain(links, start, normalised=True))


def _shape(word: str) -> str:
    """Word shape, the same rule as ``functions.text.word_shape``."""
    import unicodedata

    out = []
    for ch in word:
        cat = unicodedata.category(ch)
        sym = "X" if cat in ("Lu", "Lt") else "x" if cat[0] == "L" else "d" if cat[0] == "N" else ch
        if not out or out[-1] != sym:
            out.append(sym)
    return "".join(out)


def _affixes(norm: str) -> list[str]:
    k = min(6, len(norm))
    return [f"P={norm[:j]}" for j in range(1, k + 1)] + [f"S={norm[-j:]}" for j in range(1, k + 1)]


def _capitalised(word: str) -> bool:
    import unicodedata

    return bool(word) and unicodedata.category(word[0]) in ("Lu", "Lt")


def token_feature_lists(tokens: list[str], spellings: dict, clusters: dict,
                        width: int = X.CONTEXT_WIDTH) -> list[list[str]]:
    """The features of ``sequence_features`` for one sequence, in plain Python.

    The plain statement of what ``WordWeights`` adds up word by word; tests hold
    it equal to that and to the Spark version.
    """
    norms = [spellings.get(t, t) for t in tokens]
    shapes = [_shape(n) for n in norms]
    counts: dict[str, int] = {}
    for t in tokens:
        counts[t] = counts.get(t, 0) + 1
    n = len(tokens)
    out = []
    for i, (tok, norm) in enumerate(zip(tokens, norms)):
        f = [f"W={norm}", f"SH={shapes[i]}"]
        if i > 0:
            f += [f"PW={norms[i - 1]}", f"PSH={shapes[i - 1]}"]
        if i + 1 < n:
            f += [f"NW={norms[i + 1]}", f"NSH={shapes[i + 1]}"]
        f.append(f"C={clusters.get(tok, -1)}")
        if _capitalised(tok) and counts[tok] > 1:
            f.append("REC")
        f += _affixes(norm)
        f += [f"LB={w}" for w in sorted(set(norms[max(0, i - width):i]))]
        f += [f"RB={w}" for w in sorted(set(norms[i + 1:i + 1 + width]))]
        out.append(f)
    return out


def _small_map(df: DataFrame, key: str, value: str, max_rows: int) -> dict:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table too large to broadcast: more than {max_rows} rows")
    return {r[key]: r[value] for r in rows}


# Largest spelling map and word lexicon broadcast for row-local tagging.
MAX_LOOKUP_ROWS = 10_000_000


def tag_texts_with_model(texts: DataFrame, model: TaggerModel, spellings: DataFrame, lexicon: DataFrame,
                         key_col: str = "msg_id", text_col: str = "text",
                         max_features: int = MAX_MODEL_FEATURES) -> DataFrame:
    """Add ``spans`` (label, span_begin, span_end, mention) found by the model.

    Everything happens inside each row: tokens, features, Viterbi decoding
    and spans, with the weights, spelling map and lexicon broadcast (each
    size-checked). No token leaves its text, so nothing is shuffled.
    Replayed deliveries (equal ``key_col``) are decoded once per task.
    """
    from mentiontally.operators.tagging import _MEMO_LIMIT, SPANS_TYPE, row_slices
    from mentiontally.operators.tokens import TAGGER_PATTERN, token_places, token_strings

    spark = texts.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    weights = sc.broadcast(_weights_for_broadcast(model, max_features))
    spell = sc.broadcast(_small_map(X.spelling_map(spellings), "variant", "word", MAX_LOOKUP_ROWS))
    clusters = sc.broadcast(_small_map(X.word_clusters(lexicon), "word", "cluster", MAX_LOOKUP_ROWS))
    token = uuid.uuid4().hex

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        labeller = _labeller(weights, spell, clusters, token)
        span_type = pa.list_(pa.struct([
            pa.field("label", pa.string(), False), pa.field("span_begin", pa.int32(), False),
            pa.field("span_end", pa.int32(), False), pa.field("mention", pa.string(), False)]))
        memo: dict = {}
        for batch in row_slices(batches):
            keys = batch.column(batch.schema.get_field_index(key_col)).to_pylist()
            values = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            if len(memo) > _MEMO_LIMIT:
                memo.clear()
            new: dict = {}
            for key, text in zip(keys, values):
                if key not in memo:
                    new.setdefault(key, text or "")
            texts: deque = deque()

            def words():
                for text in new.values():
                    texts.append(token_strings(text, TAGGER_PATTERN))
                    yield texts[-1]

            for (key, text), runs in zip(new.items(), labeller.runs(words())):
                places = token_places(text, texts.popleft(), [i for _, first, last in runs for i in (first, last)])
                memo[key] = [(lab, begin, end, text[begin:end])
                             for (lab, _, _), (begin, _), (_, end) in zip(runs, places[::2], places[1::2])]
            out = [memo[key] for key in keys]
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [pa.array(out, type=span_type)],
                                             names=list(batch.schema.names) + ["spans"])

    schema = T.StructType(list(texts.schema.fields) + [T.StructField("spans", SPANS_TYPE, True)])
    return texts.mapInArrow(run, schema)


def spans_from_labels(labelled: DataFrame, label_col: str, extra: tuple[str, ...] = (),
                      with_mention: bool = False) -> DataFrame:
    """(seq_id, label, first, last, *extra firsts/lasts) for runs of one non-O label.

    With ``with_mention`` the rows need ``token`` and ``gap`` (the text
    before each token) and the run's exact text is added as ``mention``.

    A run starts where the label differs from the previous token's; the run
    id is the start position carried forward, computed with a join to pos - 1
    and a bucketed running maximum, never a window over a whole sequence.
    """
    from mentiontally.operators.running import exclusive_running

    parts = ("token", "gap") if with_mention else ()
    cur = labelled.select("seq_id", "pos", F.col(label_col).alias("lab"), *extra, *parts)
    prev = cur.select("seq_id", (F.col("pos") + 1).alias("pos"), F.col("lab").alias("prev"))
    marked = (cur.join(prev, ["seq_id", "pos"], "left")
              .withColumn("starts", F.col("prev").isNull() | (F.col("prev") != F.col("lab"))))
    carried = exclusive_running(marked, ["seq_id"], "pos",
                                F.when(F.col("starts"), F.col("pos")), "max", "before", 100_000)
    runs = carried.withColumn("run", F.when(F.col("starts"), F.col("pos")).otherwise(F.col("before")))
    aggs = [F.min("pos").alias("first"), F.max("pos").alias("last")]
    for c in extra:
        aggs += [F.min_by(c, "pos").alias(f"{c}_first"), F.max_by(c, "pos").alias(f"{c}_last")]
    if with_mention:
        aggs.append(F.array_sort(F.collect_list(F.struct("pos", "gap", "token"))).alias("__p"))
    out = (runs.where(F.col("lab") != "O").groupBy("seq_id", "run", F.col("lab").alias("label"))
           .agg(*aggs).drop("run"))
    if with_mention:
        text = F.concat(F.element_at("__p", 1)["token"],
                        F.array_join(F.transform(F.slice("__p", 2, 1 << 30),
                                                 lambda x: F.concat(x["gap"], x["token"])), ""))
        out = out.withColumn("mention", text).drop("__p")
    return out


def score_spans(gold: DataFrame, predicted: DataFrame) -> DataFrame:
    """Exact-span precision, recall and F1 per label.

    ``gold`` and ``predicted`` hold (seq_id, label, first, last), one row
    per span; a prediction is correct when all four match a gold span. A
    prediction with null positions (not aligned to tokens) never matches.
    """
    keys = ["seq_id", "label", "first", "last"]
    g = gold.select(*keys).withColumn("g", F.lit(1))
    p = predicted.select(*keys).withColumn("p", F.lit(1))
    both = g.join(p, keys, "full_outer")
    per = both.groupBy("label").agg(F.count("g").alias("gold"), F.count("p").alias("predicted"),
                                    F.count(F.when(F.col("g").isNotNull() & F.col("p").isNotNull(), 1))
                                    .alias("correct"))
    labels = per.sparkSession.createDataFrame([(x,) for x in LABELS[1:]], "label string")
    per = labels.join(per, "label", "left").fillna(0, ["gold", "predicted", "correct"])
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("gold") > 0, F.col("correct") / F.col("gold"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return (per.withColumn("precision", precision.cast("double"))
            .withColumn("recall", recall.cast("double"))
            .withColumn("f1", f1.cast("double"))
            .select("label", F.col("gold").cast("bigint"), F.col("predicted").cast("bigint"),
                    F.col("correct").cast("bigint"), "precision", "recall", "f1"))
