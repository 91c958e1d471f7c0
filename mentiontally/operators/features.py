"""Token features of the tagger's training recipe, as table jobs.

Input is the labelled token table (seq_id, pos, token, label, file_name).
Features use ``norm``, the token with British spellings mapped to American
ones; keys and mentions never change.

Context features group each token with its neighbours by (seq_id, pos):
every token is sent to the positions up to five before and after it, so no
group holds more than eleven rows, however long a sequence is. Small lookup
tables (spellings, word clusters) are joined by equality and left to the
planner, which broadcasts them from their measured file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiontally.functions.text import prefixes, starts_capitalised, suffixes, word_shape

CONTEXT_WIDTH = 5


def spelling_map(spellings: DataFrame) -> DataFrame:
    """(variant, word) for variants that map to exactly one distinct word."""
    return (spellings.where(F.col("variant").isNotNull() & F.col("word").isNotNull())
            .groupBy("variant")
            .agg(F.countDistinct("word").alias("n"), F.max("word").alias("word"))
            .where(F.col("n") == 1).select("variant", "word"))


def normalize_tokens(tokens: DataFrame, spellings: DataFrame) -> DataFrame:
    """Adds ``norm``: the American word of a British variant (exact match), else the token."""
    mapping = spelling_map(spellings).withColumnRenamed("variant", "token")
    return (tokens.join(mapping, "token", "left")
            .withColumn("norm", F.coalesce("word", "token")).drop("word"))


def token_features(normalized: DataFrame) -> DataFrame:
    """Adds prefixes, suffixes (up to six code points) and the word shape of ``norm``."""
    return (normalized
            .withColumn("prefixes", prefixes("norm"))
            .withColumn("suffixes", suffixes("norm"))
            .withColumn("shape", word_shape("norm")))


def context_features(featured: DataFrame, width: int = CONTEXT_WIDTH) -> DataFrame:
    """(seq_id, pos, prev_word, next_word, prev_shape, next_shape, left_bag, right_bag).

    Neighbours never cross sequences; bags are the distinct norms within
    ``width`` positions, sorted by code point, empty at the edges.
    """
    offsets = F.array(*[F.lit(k) for k in range(-width, width + 1)])
    sent = (featured.select("seq_id", "pos", "norm", "shape", F.explode(offsets).alias("k"))
            .withColumn("target", F.col("pos") - F.col("k")))
    k = F.col("k")
    grouped = sent.groupBy("seq_id", F.col("target").alias("pos")).agg(
        F.max(F.when(k == 0, F.lit(True))).alias("present"),
        F.max(F.when(k == -1, F.col("norm"))).alias("prev_word"),
        F.max(F.when(k == 1, F.col("norm"))).alias("next_word"),
        F.max(F.when(k == -1, F.col("shape"))).alias("prev_shape"),
        F.max(F.when(k == 1, F.col("shape"))).alias("next_shape"),
        F.array_sort(F.collect_set(F.when(k < 0, F.col("norm")))).alias("left_bag"),
        F.array_sort(F.collect_set(F.when(k > 0, F.col("norm")))).alias("right_bag"))
    return (grouped.where(F.col("present"))
            .select("seq_id", F.col("pos").cast("int"), "prev_word", "next_word", "prev_shape",
                    "next_shape", "left_bag", "right_bag"))


def shape_and_real_word_features(featured: DataFrame, short: int = 3) -> DataFrame:
    """(seq_id, pos, last_real_word, next_real_word, shape_pair, shape_triple).

    Where a neighbour has at most ``short`` code points, the word beyond it
    is the real word on that side. Shape lists end at the token and are null
    where they would begin before the sequence.
    """
    offsets = F.array(*[F.lit(k) for k in range(-2, 3)])
    sent = featured.select("seq_id", "pos", "norm", "shape", F.explode(offsets).alias("k"))
    at = lambda col, k: F.max(F.when(F.col("k") == k, F.col(col)))
    grouped = sent.groupBy("seq_id", (F.col("pos") - F.col("k")).alias("pos")).agg(
        *[at("norm", k).alias(f"norm{k}") for k in (-2, -1, 1, 2)],
        *[at("shape", k).alias(f"shape{k}") for k in (-2, -1, 0)])
    beyond = lambda near, far: F.when(F.char_length(near) <= short, F.col(far))
    shapes = lambda *cols: F.when(F.col(cols[0]).isNotNull(), F.array(*cols))
    return grouped.where(F.col("shape0").isNotNull()).select(
        "seq_id", F.col("pos").cast("int"),
        beyond("norm-1", "norm-2").alias("last_real_word"), beyond("norm1", "norm2").alias("next_real_word"),
        shapes("shape-1", "shape0").alias("shape_pair"),
        shapes("shape-2", "shape-1", "shape0").alias("shape_triple"))


def recurrence_features(tokens: DataFrame) -> DataFrame:
    """Adds ``recurs``: a capitalised token that occurs at another pos of its sequence.

    Occurrences are counted per (seq_id, token) with a two-phase aggregate
    and joined back, so a frequent token is folded map-side.
    """
    counts = tokens.groupBy("seq_id", "token").agg(F.count(F.lit(1)).alias("n"))
    return (tokens.join(counts, ["seq_id", "token"])
            .withColumn("recurs", starts_capitalised("token") & (F.col("n") > 1)).drop("n"))


def word_clusters(lexicon: DataFrame) -> DataFrame:
    """(word, cluster): the smallest non-null cluster of each word."""
    return (lexicon.where(F.col("cluster").isNotNull())
            .groupBy("word").agg(F.min("cluster").alias("cluster")))


def word_cluster_features(tokens: DataFrame, lexicon: DataFrame, unknown: int = -1) -> DataFrame:
    """Adds ``cluster``: the lexicon cluster of the exact token, else ``unknown``."""
    clusters = word_clusters(lexicon).withColumnRenamed("word", "token")
    return (tokens.join(clusters, "token", "left")
            .withColumn("cluster", F.coalesce("cluster", F.lit(unknown)).cast("int")))


def label_transitions(tokens: DataFrame) -> DataFrame:
    """(prev_label, label, transitions): label pairs of adjacent tokens of a sequence."""
    prev = tokens.select("seq_id", (F.col("pos") + 1).alias("pos"), F.col("label").alias("prev_label"))
    return (tokens.select("seq_id", "pos", "label").join(prev, ["seq_id", "pos"])
            .groupBy("prev_label", "label").agg(F.count(F.lit(1)).alias("transitions")))


def split_of(file_name) -> F.Column:
    """'train' or 'test' from the file name prefix, else null."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return (F.when(f.startswith("train"), F.lit("train"))
            .when(f.startswith("test"), F.lit("test")))


def corpus_vocabulary(tokens: DataFrame) -> DataFrame:
    """(split, token, label, tokens) frequencies per split."""
    return (tokens.withColumn("split", split_of("file_name")).where(F.col("split").isNotNull())
            .groupBy("split", "token", "label").agg(F.count(F.lit(1)).alias("tokens")))


def feature_strings(featured: DataFrame, context: DataFrame) -> DataFrame:
    """(seq_id, pos, features): the recipe's feature strings of every token."""
    both = featured.join(context, ["seq_id", "pos"])
    pieces = F.concat(
        F.array(F.concat(F.lit("W="), F.col("norm")), F.concat(F.lit("SH="), F.col("shape"))),
        F.transform("prefixes", lambda p: F.concat(F.lit("P="), p)),
        F.transform("suffixes", lambda s: F.concat(F.lit("S="), s)),
        F.filter(F.array(F.concat(F.lit("PW="), F.col("prev_word")),
                         F.concat(F.lit("NW="), F.col("next_word"))), lambda x: x.isNotNull()))
    return both.select("seq_id", "pos", pieces.alias("features"))


def number_distinct(values: DataFrame, col: str, id_col: str) -> DataFrame:
    """Dense ids 0..n-1 for the distinct values of ``col``, without one-task numbering.

    Each partition numbers its own rows; a per-partition count (one row per
    partition) gives the offsets. The distinct set is checkpointed first so
    both passes see the same partitions.
    """
    distinct = values.select(col).distinct()
    located = (distinct.withColumn("__pid", F.spark_partition_id())
               .withColumn("__mono", F.monotonically_increasing_id())).checkpoint()
    sizes = located.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    from pyspark.sql import Window

    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    first = located.groupBy("__pid").agg(F.min("__mono").alias("__first"))
    return (located.join(F.broadcast(offsets.join(first, "__pid")), "__pid")
            .select(col, (F.col("__offset") + F.col("__mono") - F.col("__first")).cast("int")
                    .alias(id_col)))


def prune_features(weights: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Rows of features whose weights differ across labels by at least ``threshold``.

    Null and NaN weights are ignored and exact repeats count once; a
    feature with one remaining row has spread 0.
    """
    clean = (weights.where(F.col("weight").isNotNull() & ~F.isnan("weight"))
             .select("feature", "label", "weight").distinct())
    spread = (clean.groupBy("feature")
              .agg((F.max("weight") - F.min("weight")).alias("spread"))
              .where(F.col("spread") >= F.lit(threshold)).select("feature"))
    return clean.join(spread, "feature", "left_semi")
