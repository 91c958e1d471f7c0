"""Score documents for toxicity with two language models of how words are built.

One interpolated Kneser-Ney model over the letters of a word is fitted on
toxic texts and one on ordinary texts. Long contexts are counted by class,
short ones over both classes, so a rare or newly inflected expression is
judged by its known stem, and a word that neither class has seen speaks for
neither. A document's score compares its length-normalised log-likelihoods.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentiontally.llm.storage import documents
from mentiontally.llm.text import CACHED_WORDS, looked_up, white_space_words
from mentiontally.session import ship_package

ORDER = 5
#: Orders up to this one count the letters of both classes together.
SHARED_ORDER = 2
DISCOUNT = 0.75
#: The share of a toxic document's words that the toxic model writes; the ordinary model writes the others.
TOXIC_SHARE = 0.05
#: Words a short text is filled up to with neutral ones when its evidence is normalised.
PRIOR_WORDS = 20
#: The most that one word may say for a toxic text, as a natural logarithm.
MOST_EVIDENCE = 25.0


def _grams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the letter n-grams that end at each letter, by order; each letter's place in its word; its word.

    A word is read between a start and an end sign. An n-gram that would
    begin before its word is 0.
    """
    text = pc.binary_join_element_wise(pa.scalar("\x02", pa.large_string()), words,
                                       pa.scalar("\x03", pa.large_string()), pa.scalar("", pa.large_string()))
    sizes = pc.utf8_length(text).to_numpy()
    letters = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, hashed = [], np.zeros(len(letters), np.uint64)
    for n in range(1, ORDER + 1):
        back = np.zeros(len(letters), np.uint64)
        back[n - 1:] = letters[: len(letters) - n + 1]
        hashed = (hashed ^ (back + np.uint64(n))) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        grams.append(np.where(place >= n - 1, hashed | np.uint64(1), np.uint64(0)))
    return grams, place, word


@dataclass
class LetterModels:
    """For each n-gram known to a class: its own share and what it passes to the next shorter one.

    ``tables[n]`` holds, for order n, sorted n-gram hashes with the
    discounted share of the last letter by class, and sorted context hashes
    with the weight of the shorter n-gram by class.
    """

    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    slope: float = 1.0
    offset: float = 0.0

    @staticmethod
    def fit(words: pa.Array, toxic: np.ndarray, ordinary: np.ndarray) -> LetterModels:
        """From distinct words with the number of texts of each class that hold them."""
        grams, place, word = _grams(words)
        tables = []
        for n in range(1, ORDER + 1):
            use = place >= n - 1
            if n > 1:  # the start sign is given, not predicted
                use &= place > 0
            keys = grams[n - 1][use]
            contexts = grams[n - 2][np.flatnonzero(use) - 1] if n > 1 else np.zeros(len(keys), np.uint64)
            counts = np.stack([toxic[word[use]], ordinary[word[use]]], 1).astype(float)
            distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
            own = np.stack([np.bincount(at, counts[:, c], len(distinct)) for c in (0, 1)], 1)
            if n <= SHARED_ORDER:
                own[:] = (own > 0).sum(1, keepdims=True) + np.log1p(own.sum(1, keepdims=True))
            above, to = np.unique(contexts[first], return_inverse=True)
            total = np.stack([np.bincount(to, own[:, c], len(above)) for c in (0, 1)], 1)
            kinds = np.stack([np.bincount(to, own[:, c] > 0, len(above)) for c in (0, 1)], 1)
            share = np.maximum(own - DISCOUNT, 0) / np.maximum(total[to], 1e-9)
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1e-9), 1.0)
            tables.append((distinct, share, above, np.minimum(rest, 1.0)))
        return LetterModels(tables)

    def word_evidence(self, words: pa.Array) -> np.ndarray:
        """Log of how much likelier each word is in a toxic document than in an ordinary one."""
        if not self.tables:
            return np.zeros(len(words))
        grams, place, word = _grams(words)
        chance = np.full((len(place), 2), 1e-4)
        for n, (keys, share, above, rest) in enumerate(self.tables, 1):
            use = np.flatnonzero((place >= n - 1) & (place > 0))
            at, found = _located(keys, _heads(keys), grams[n - 1][use])
            own = np.where(found[:, None], share[at], 0.0)
            if n > 1:
                to, seen = _located(above, _heads(above), grams[n - 2][use - 1])
                chance[use] = own + np.where(seen[:, None], rest[to], 1.0) * chance[use]
            else:
                chance[use] = own + rest[0] * chance[use]
        logs = np.log(chance)
        ratio = np.bincount(word, (logs[:, 0] - logs[:, 1]) * (place > 0), len(words))
        return np.log1p(TOXIC_SHARE * np.expm1(np.minimum(ratio, MOST_EVIDENCE)))

    def calibrated(self, evidence: np.ndarray, toxic: np.ndarray) -> LetterModels:
        """Fit the logistic curve that turns normalised evidence into a probability."""
        x, scale = evidence, max(float(np.std(evidence)), 1e-6)
        a, b = 1.0, 0.0
        for _ in range(50):  # Newton's method with a small ridge
            z = x / scale
            p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
            w = np.maximum(p * (1 - p), 1e-6)
            g = np.array([np.sum((toxic - p) * z) - 0.01 * a, np.sum(toxic - p)])
            h = np.array([[np.sum(w * z * z) + 0.01, np.sum(w * z)], [np.sum(w * z), np.sum(w) + 1e-3]])
            step = np.linalg.solve(h, g)
            a, b = a + float(np.clip(step[0], -2, 2)), b + float(np.clip(step[1], -2, 2))
        return LetterModels(self.tables, a / scale, b)


def _heads(table: np.ndarray) -> np.ndarray:
    """Where hashes begin in the sorted table, by their leading bits."""
    bits = max(int(len(table)).bit_length(), 1)
    return np.searchsorted(table, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))


def _located(table: np.ndarray, heads: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted table, and whether it is there."""
    last = len(table) - 1
    at = np.minimum(heads[keys >> np.uint64(65 - len(heads).bit_length())], last)
    behind = np.flatnonzero(table[at] < keys)
    while len(behind):
        at[behind] += 1
        behind = behind[at[behind] <= last]
        behind = behind[table[at[behind]] < keys[behind]]
    at = np.minimum(at, last)
    return at, table[at] == keys


def _coded_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, starts = white_space_words(texts)
    return words.dictionary_encode(), starts


def _distinct_pairs(codes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number with each distinct word code it holds; a word counts once a text."""
    codes = codes.indices.to_numpy() if isinstance(codes, pa.DictionaryArray) else codes
    size = int(codes.max(initial=0)) + 1
    pairs = np.sort(np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * size + codes)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], size)


def _letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "")


class Scorer:
    """Normalised evidence of whole texts, judging each distinct word once."""

    def __init__(self, models: LetterModels):
        self.models = models
        self.known, self.values = pa.array([], pa.large_string()), np.zeros(0)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        coded, starts = _coded_words(texts)
        if len(self.known) > CACHED_WORDS:
            self.known, self.values = pa.array([], pa.large_string()), np.zeros(0)
        values = self.values_of(coded.dictionary)
        text, word = _distinct_pairs(coded, starts)
        counts = np.bincount(text, minlength=len(texts))
        return np.bincount(text, values[word], len(texts)) / (counts + PRIOR_WORDS)

    def values_of(self, words: pa.Array) -> np.ndarray:
        at = looked_up(words, lambda: self.known, self._learn)
        return self.values[at]

    def _learn(self, new: pa.Array) -> None:
        letters = _letters(new).dictionary_encode()
        words = letters.dictionary
        values = np.concatenate([self.models.word_evidence(words.slice(i, 50_000)) for i in range(0, len(words), 50_000)])
        self.values = np.concatenate([self.values, values[letters.indices.to_numpy()]])
        self.known = pa.concat_arrays([self.known, new])

    def scores(self, texts: pa.Array) -> np.ndarray:
        m = self.models
        return 1 / (1 + np.exp(-np.clip(m.slope * self.evidence(texts) + m.offset, -500, 500)))


def fit_models(texts: pa.Array, toxic: np.ndarray) -> LetterModels:
    """Fit both letter models, then the curve on texts that the models did not see.

    The curve is fitted on the evidence that models of one half of the texts
    give to the other half.
    """
    half = np.arange(len(texts)) % 2

    def models(of: np.ndarray) -> LetterModels:
        coded, starts = _coded_words(texts.filter(pa.array(of)))
        letters = _letters(coded.dictionary).dictionary_encode()
        code = letters.indices.to_numpy()[coded.indices.to_numpy()]
        text, code = _distinct_pairs(code, starts)
        y = toxic[of][text]
        count = lambda w: np.bincount(code, w, len(letters.dictionary))
        return LetterModels.fit(letters.dictionary, count(y), count(1 - y))

    evidence = np.zeros(len(texts))
    for side in (0, 1):
        evidence[half == side] = Scorer(models(half != side)).evidence(texts.filter(pa.array(half == side)))
    return models(np.ones(len(texts), bool)).calibrated(evidence, toxic)


def fitted(docs: DataFrame, labels: DataFrame, max_texts: int = 4000) -> LetterModels:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id, toxic``) marks, at most ``max_texts`` distinct ones.

    Beyond that bound the texts with the smallest hashes are taken, so the
    choice doesn't depend on order or source. They are chosen by hash, so only chosen texts are
    moved, to the one task that fits the models. Rows with a null label are left out.
    """
    ship_package(docs.sparkSession)
    hashed = docs.select("doc_id", F.xxhash64("text").alias("at"))
    chosen = (hashed.join(labels.filter("toxic is not null").select("doc_id", "toxic"), "doc_id").groupBy("at")
              .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").cast("double").alias("toxic")).orderBy("at").limit(max_texts))
    texts = (docs.select("doc_id", "text", F.xxhash64("text").alias("at")).join(F.broadcast(chosen), ["doc_id", "at"])
             .select("at", "text", "toxic").dropDuplicates(["at"]))

    def fit(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).sort_by("at").combine_chunks()
            models = fit_models(table["text"].chunk(0).cast(pa.large_string()), table["toxic"].to_numpy().copy())
            yield pa.record_batch({"models": pa.array([pickle.dumps(models)], pa.binary())})

    row = texts.coalesce(1).mapInArrow(fit, "models binary").first()
    return pickle.loads(row["models"]) if row else LetterModels([], 0.0, -30.0)


def scored(docs: DataFrame, models: LetterModels, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    Only ``text`` is read; a null or empty text is scored as one without
    evidence. Columns of those two names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)
    names = [c for c in docs.columns if c not in ("score", "predicted")]

    def score(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                yield part.append_column("score", pa.array(scorer.scores(part.column("text"))))

    kept = docs.select(*names)
    schema = T.StructType([*kept.schema, T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with models that two thirds of the labelled ones taught.

    Returns ``doc_id, held_out, score, predicted``. ``held_out`` marks the
    third that is kept for measuring the models.
    """
    docs = documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    models = fitted(docs, labels)
    return scored(docs.select("doc_id", "text"), models).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
