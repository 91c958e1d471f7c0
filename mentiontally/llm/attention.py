"""Score texts with a small causal self-attention model over subword ids.

The model predicts the class of the next subword. It starts from how often
classes follow the previous subword, and attention over the window corrects that. Which
subword stands for its class is told by pair counts. All counts cover every pair of every training text. The attention part is trained in numpy on every partition at once, and the parameters are averaged between passes. A unigram
model over whole words, with exact counts from all training texts, is the
base to compare with.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.storage import documents, stored
from mentiontally.llm.text import default_tokenizer, white_space_words, word_tokenizer
from mentiontally.session import ship_package

WIDTH, CLASSES, SINGLES = 16, 48, 24
#: Inputs of a window, and how many of them repeat the window before.
WINDOW, OVERLAP = 32, 8
#: Each pass learns from another share of the windows, all passes together from every subword.
PASSES = 2
#: Windows computed at once, so that their arrays stay in the processor's cache.
BATCH = 128
#: Up to so many distinct pairs of subwords, every worker gets all their counts. Of more, each block of texts gets its own.
PAIRS_EVERYWHERE = 2_000_000
#: Bytes of text whose words are counted together.
PART_BYTES = 6_000_000
DISCOUNT = 0.75

_SHAPES = {"embed": (CLASSES + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
           "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
#: Inputs that each one attends to: itself and those before it.
_EARLIER = np.tri(WINDOW, dtype=np.float32)
_SCALE = np.float32(1 / np.sqrt(WIDTH))
#: How subword ids, and numbers of texts within a block, are stored.
_ID, _ROW = np.dtype("<i4"), np.dtype("<u2")


def first_parameters() -> dict[str, np.ndarray]:
    """Small random weights that hardly change the counted shares at first."""
    rng = np.random.default_rng(3)
    made = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in _SHAPES.items()}
    made["out"] *= 0.03
    made["bias"][:] = 0
    return made


def _flat(p: dict) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in _SHAPES])


def _unflat(values: np.ndarray) -> dict:
    made, at = {}, 0
    for k, shape in _SHAPES.items():
        size = int(np.prod(shape))
        made[k], at = values[at:at + size].reshape(shape).astype(np.float32), at + size
    return made


class PairCounts:
    """What counts alone say about a subword after another one.

    Holds only sums whose number the vocabulary bounds. Counts of single pairs
    are passed in where they are needed.
    """

    def __init__(self, totals: np.ndarray, class_of: np.ndarray, at: np.ndarray, counts: np.ndarray, kinds: np.ndarray):
        """``counts`` pairs, ``kinds`` of them distinct, have ``before * CLASSES + class`` ``at``; ``before`` is the
        vocabulary's size at a text's start."""
        self.vocabulary, self.class_of, self.input_of = len(totals), class_of, np.append(class_of, CLASSES)
        sums = np.bincount(class_of, totals, CLASSES)
        sizes = np.bincount(class_of, minlength=CLASSES)
        self.share = ((totals + 1) / (sums + sizes)[class_of]).astype(np.float32)
        shape = (self.vocabulary + 1, CLASSES)
        self.follows = np.bincount(at, counts, shape[0] * CLASSES).reshape(shape).astype(np.float32)
        kinds = np.bincount(at, kinds, shape[0] * CLASSES).reshape(shape)
        self.rest = ((DISCOUNT * kinds + 0.5) / (self.follows + 0.5)).astype(np.float32)
        general = 5 * (sums + 1) / (sums + 1).sum()
        self.prior = np.log((self.follows + general) / (self.follows.sum(1, keepdims=True) + 5)).astype(np.float32)

    def within_class(self, before: np.ndarray, subwords: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Natural log of the chance of each subword after another one, given its class.

        ``pairs`` holds, sorted, ``before * vocabulary + subword`` of the pairs
        among these that training texts have, and ``times`` how often.
        """
        key = before * self.vocabulary + subwords
        at = np.minimum(np.searchsorted(pairs, key), max(len(pairs) - 1, 0))
        counts = np.where(pairs[at] == key, times[at], 0) if len(pairs) else np.zeros(len(key))
        place = before, self.class_of[subwords]
        own = np.maximum(counts - DISCOUNT, 0) / (self.follows[place] + 0.5)
        return np.log(own + self.rest[place] * self.share[subwords])


def _forward(p: dict, inputs: np.ndarray, prior: np.ndarray):
    """Weights of the next class at every input of a batch of windows, their sums, and what the gradient needs."""
    shape = inputs.shape
    x = p["embed"].take(inputs, 0)
    x += p["place"]
    q, k, v = ((x.reshape(-1, WIDTH) @ p[n]).reshape(x.shape) for n in ("query", "key", "value"))
    q *= _SCALE
    a = q @ k.transpose(0, 2, 1)
    np.exp(np.minimum(a, 60, out=a), out=a)
    a *= _EARLIER
    sums = (a.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(*shape, 1)
    h = a @ v
    h /= sums
    h += x
    z = h.reshape(-1, WIDTH) @ p["out"]
    z += p["bias"]
    z += prior.reshape(-1, CLASSES)
    np.exp(np.minimum(z, 60, out=z), out=z)
    total = z @ np.ones(CLASSES, np.float32)
    return z.reshape(*shape, CLASSES), total.reshape(shape), (x, q, k, v, a, sums, h)


def log_chances(p: dict, inputs: np.ndarray, targets: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Natural log-probability of each target class."""
    z, total, _ = _forward(p, inputs, prior)
    return np.log(np.maximum(np.take_along_axis(z, targets[..., None], 2)[..., 0], 1e-30) / total)


def gradient(p: dict, inputs: np.ndarray, targets: np.ndarray, used: np.ndarray, prior: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean negative log-likelihood of ``targets`` where ``used``."""
    z, total, (x, q, k, v, a, sums, h) = _forward(p, inputs, prior)
    flat = lambda m: m.reshape(-1, m.shape[-1])
    share, rows, ones = (used / max(used.sum(), 1)).astype(np.float32), np.arange(inputs.size), np.ones(inputs.size, np.float32)
    dz = flat(z)
    dz *= (share / total).reshape(-1, 1)
    dz[rows, targets.ravel()] -= share.ravel()
    a /= sums
    g = {"out": flat(h).T @ dz, "bias": ones @ dz}
    dh = (dz @ p["out"].T).reshape(x.shape)
    h -= x
    h *= dh
    ds = dh @ v.transpose(0, 2, 1)
    ds -= (flat(h) @ np.ones(WIDTH, np.float32)).reshape(sums.shape)
    ds *= a
    # Queries, keys and values side by side, so that each product below is one of large matrices.
    d = flat(np.concatenate([ds @ k * _SCALE, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh], 2))
    names = "query", "key", "value"
    g |= zip(names, np.split(flat(x).T @ d, 3, 1))
    dx = d @ np.concatenate([p[n] for n in names], 1).T
    dx += flat(dh)
    g["place"] = dx.reshape(x.shape).sum(0)
    chosen = np.zeros((inputs.size, CLASSES + 1), np.float32)
    chosen[rows, inputs.ravel()] = 1
    g["embed"] = chosen.T @ dx
    return g


def trained(p: dict, batches, rate: float = 0.01) -> dict:
    """Adam over batches of ``inputs, targets, used, prior``."""
    p, m, s = _flat(p), 0.0, 0.0
    for step, batch in enumerate(batches, 1):
        g = _flat(gradient(_unflat(p), *batch))
        m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g * g
        p = p - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return _unflat(p)


def training_windows(sizes: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and first subword of each window that pass ``number`` learns from, for texts of these sizes.

    Windows do not overlap, and every one belongs to exactly one pass.
    """
    windows = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), windows)
    place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    own = (place + sizes[text]) % PASSES == number
    return text[own], place[own] * WINDOW


def _windows(starts: np.ndarray, first: np.ndarray, text: np.ndarray, ids: np.ndarray, counts: PairCounts):
    """Inputs, targets, which targets lie in the text, and prior, for windows that begin at ``first`` in their texts."""
    at = (starts[text] + first)[:, None] + np.arange(WINDOW)
    inside = at < starts[text + 1][:, None]
    at = np.minimum(at, max(len(ids) - 1, 0))
    before = np.where(at > starts[text][:, None], ids[at - 1], counts.vocabulary)
    inputs = counts.input_of[before]
    return inputs, counts.class_of[ids[at]], inside, counts.prior[before]


def _before(ids: np.ndarray, starts: np.ndarray, vocabulary: int) -> np.ndarray:
    """The subword before each one, ``vocabulary`` at a text's start."""
    before = np.append(vocabulary, ids[:-1]) if len(ids) else ids
    before[starts[:-1][np.diff(starts) > 0]] = vocabulary
    return before


def text_scores(p: dict, ids: np.ndarray, starts: np.ndarray, counts: PairCounts, pairs: np.ndarray,
                times: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text; every subword is scored once, in a window that holds what precedes it."""
    sizes, step = np.diff(starts), WINDOW - OVERLAP
    if not len(ids):
        return np.zeros(len(sizes))
    windows = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - WINDOW) // step), 0), 0)
    text = np.repeat(np.arange(len(sizes)), windows)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * step
    kinds = pa.array(_before(ids, starts, counts.vocabulary) * counts.vocabulary + ids).dictionary_encode()
    own = counts.within_class(*np.divmod(kinds.dictionary.to_numpy(), counts.vocabulary), pairs, times)[kinds.indices.to_numpy()]
    total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), own, len(sizes))
    for i in range(0, len(text), BATCH):
        of = text[i:i + BATCH]
        inputs, targets, inside, prior = _windows(starts, first[i:i + BATCH], of, ids, counts)
        inside[:, :OVERLAP] &= (first[i:i + BATCH] == 0)[:, None]
        logs = log_chances(p, inputs, targets, prior)
        total += np.bincount(of, (logs * inside).sum(1), len(sizes))
    return total


def subword_classes(totals: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A class for each subword: the most frequent ones alone, the others with those that follow similar subwords.

    ``after`` has a row per subword: how often it follows each of the most frequent ones, and any other.
    """
    order = np.argsort(-totals, kind="stable")
    class_of = np.full(len(totals), CLASSES - 1)
    class_of[order[:SINGLES]] = np.arange(SINGLES)
    seen = order[SINGLES:][totals[order[SINGLES:]] > 0]
    if not len(seen):
        return class_of
    x = np.sqrt((after[seen] + 0.5 * after.sum(0) / after.sum()) / (after[seen].sum(1, keepdims=True) + 0.5))
    centres = x[: CLASSES - SINGLES].copy()
    for _ in range(15):
        nearest = (x @ centres.T - 0.5 * (centres ** 2).sum(1)).argmax(1)
        for c in np.unique(nearest):
            centres[c] = np.average(x[nearest == c], axis=0, weights=totals[seen[nearest == c]])
    class_of[seen] = SINGLES + nearest
    return class_of


def _packed(flat: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Runs of numbers as binary values, which Spark stores and hands over much faster than lists of numbers."""
    ends = (starts * flat.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(flat))])


def _unpacked(values: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all values of ``_packed``, and how many each one has."""
    return np.frombuffer(b"".join(values.to_pylist()), kind), pc.binary_length(values).to_numpy() // kind.itemsize


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts of a batch, and where each text starts."""
    ids, sizes = _unpacked(batch.column("ids"), _ID)
    return ids.astype(np.int64), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _parts(batches, rows: int = 1000, size: int = 1_000_000):
    """Slices of the batches with up to ``rows`` rows and, but for longer texts, ``size`` bytes of text or subwords."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for name in {"text", "ids"} & {*batch.schema.names}:
            length = pc.binary_length(batch.column(name)).fill_null(0).to_numpy(zero_copy_only=False)
            sizes += length // (1 if name == "text" else _ID.itemsize)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            end = np.searchsorted(ends, ends[at] - sizes[at] + size, side="right")
            end = min(max(int(end), at + 1), at + rows)
            yield batch.slice(at, end - at)
            at = end


def _tokenised(docs: DataFrame, held_out: Column, tokenizer_path: str) -> DataFrame:
    """Two kinds of rows: subword ids of each text and an end sign, and for each word of a block of texts the places of its
    occurrences, as numbers of the block's texts."""
    ship_package(docs.sparkSession)

    def read(batches):
        from pyspark import TaskContext

        tokenizer, block = word_tokenizer(tokenizer_path), TaskContext.get().partitionId() << 33
        for part in _parts(batches, 10_000, PART_BYTES):
            n = part.num_rows
            ids, starts = tokenizer.encode(part.column("text"))
            ids, starts = np.insert(ids, starts[1:], tokenizer.vocabulary_size), starts + np.arange(n + 1)
            words, begins = white_space_words(pc.ascii_lower(part.column("text")))
            yield pa.record_batch({
                "block": pa.array(np.full(n, block)), "row": pa.array(np.arange(n, dtype=np.int32)), "doc_id": part.column("doc_id"),
                "held_out": part.column("held_out"), "n_words": pa.array(np.diff(begins)), "ids": _packed(ids.astype(_ID), starts), "word": pa.nulls(n, pa.string()),
                "trained": pa.nulls(n, pa.int64()), "holders": pa.nulls(n, pa.binary())})
            del ids
            coded = words.dictionary_encode()
            del words
            codes, of = coded.indices.to_numpy(), np.repeat(np.arange(n, dtype=np.int32), np.diff(begins))
            train = ~part.column("held_out").to_numpy(zero_copy_only=False)
            k = len(coded.dictionary)
            holders = (np.sort(codes.astype(np.int64) * n + of) % n).astype(_ROW)
            holders = _packed(holders, np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=k))]))
            yield pa.record_batch({
                "block": pa.array(np.full(k, block)), "row": pa.nulls(k, pa.int32()), "doc_id": pa.nulls(k, part.column("doc_id").type),
                "held_out": pa.nulls(k, pa.bool_()), "n_words": pa.nulls(k, pa.int64()), "ids": pa.nulls(k, pa.binary()),
                "word": coded.dictionary.cast(pa.string()), "trained": pa.array(np.bincount(codes, train[of], k).astype(np.int64)),
                "holders": holders})
            block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(
        read, f"block bigint, row int, doc_id {kind}, held_out boolean, n_words bigint, ids binary, word string, trained bigint,"
              " holders binary")
    return stored(rows, "attention", compression="zstd")


def _sums_by_text(batches):
    """Sums of ``log`` over the occurrences of words in each text, and their number, for rows ``block, log, holders``."""
    for batch in batches:
        rows, times = _unpacked(batch.column("holders"), _ROW)
        blocks, block = np.unique(batch.column("block").to_numpy(), return_inverse=True)
        texts, at, known = np.unique((np.repeat(block, times) << 16) + rows, return_inverse=True, return_counts=True)
        logs = np.bincount(at, np.repeat(batch.column("log").to_numpy(), times), len(texts))
        yield pa.record_batch({"block": pa.array(blocks[texts >> 16]), "row": pa.array((texts & 0xFFFF).astype(np.int32)),
                               "logs": pa.array(logs), "known": pa.array(known)})


def _pairs(texts: DataFrame, vocabulary: int) -> DataFrame:
    """``block, pair, n``: how often each block of texts has each pair of subwords; a pair may have several rows."""
    def count(batches):
        for part in _parts(batches, 10_000):
            ids, starts = _read(part)
            blocks, block = np.unique(part.column("block").to_numpy(), return_inverse=True)
            of = np.repeat(block, np.diff(starts))
            key = (of * (vocabulary + 1) + _before(ids, starts, vocabulary)) * vocabulary + ids
            keys, n = np.unique(key, return_counts=True)
            of, pair = np.divmod(keys, (vocabulary + 1) * vocabulary)
            yield pa.record_batch({"block": pa.array(blocks[of]), "pair": pa.array(pair), "n": pa.array(n)})

    return texts.select("block", "ids").mapInArrow(count, "block bigint, pair bigint, n bigint")


def _counted(pairs: DataFrame, vocabulary: int) -> PairCounts:
    """Sums over all pairs; what reaches the driver is bounded by the vocabulary."""
    before, subword = F.expr(f"pair div {vocabulary}"), F.col("pair") % vocabulary
    rows = pairs.groupBy(subword.alias("subword")).agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(rows["subword"].to_numpy(), rows["n"].to_numpy(), vocabulary)
    common = np.argsort(-totals, kind="stable")[:SINGLES].tolist()
    place = F.array_position(F.array(*map(F.lit, common)).cast("array<bigint>"), before)
    rows = (pairs.groupBy((subword * (SINGLES + 1) + F.pmod(place - 1, F.lit(SINGLES + 1))).alias("at"))
            .agg(F.sum("n").alias("n")).toArrow())
    after = np.bincount(rows["at"].to_numpy(), rows["n"].to_numpy(), vocabulary * (SINGLES + 1))
    class_of = subword_classes(totals, after.reshape(vocabulary, -1))
    classes = pairs.sparkSession.createDataFrame(pa.table({"subword": np.arange(vocabulary), "class": class_of}))
    rows = (pairs.withColumn("subword", subword).join(F.broadcast(classes), "subword")
            .groupBy((before * CLASSES + F.col("class")).alias("at")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
            .toArrow())
    return PairCounts(totals, class_of, *(rows[c].to_numpy() for c in ("at", "n", "kinds")))


def _fitted(texts: DataFrame, counts: PairCounts) -> dict:
    """Attention parameters, from every subword of the texts that are not held out."""
    training, spark, p = texts.filter("not held_out").select("ids"), texts.sparkSession, first_parameters()
    given_counts = spark.sparkContext.broadcast(counts)

    for number in range(PASSES):
        def learn(batches, number=number, start=p):
            word_tokenizer.cache_clear()  # this worker may have split texts before, and needs the memory now
            counts = given_counts.value

            def windows():
                for part in _parts(batches):
                    ids, starts = _read(part)
                    text, first = training_windows(np.diff(starts), number)
                    mixed = np.random.default_rng([number, *ids[:16].tolist()]).permutation(len(text))
                    for i in range(0, len(mixed), 64):
                        pick = mixed[i:i + 64]
                        yield _windows(starts, first[pick], text[pick], ids, counts)

            yield pa.record_batch({"p": pa.array([_flat(trained(start, windows(), 0.01 / (1 + number))).astype(float)])})

        mean = (training.mapInArrow(learn, "p array<double>").select(F.posexplode("p").alias("at", "value"))
                .groupBy("at").agg(F.avg("value").alias("value")).orderBy("at").toArrow())
        if len(mean):
            p = _unflat(mean["value"].to_numpy())
    return p


def language_scores(docs: DataFrame, held_out: Column, tokenizer_path: str | None = None) -> DataFrame:
    """Log10 probabilities of every row's whole text, learnt from the rows that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. The base counts lower-case words between white space and one end
    sign per text; the model's subwords end with such a sign too. A null text is
    empty: both its scores are those of the end sign. Rows with equal ids are scored apart.
    """
    path = tokenizer_path or default_tokenizer()
    rows = _tokenised(docs, held_out, path)
    texts = rows.filter("row is not null").select("block", "row", "doc_id", "held_out", "n_words", "ids")
    vocabulary = word_tokenizer(path).vocabulary_size + 1  # with the end sign
    pairs = stored(_pairs(texts.filter("not held_out"), vocabulary).groupBy("pair").agg(F.sum("n").alias("n")), "attention")
    counts = _counted(pairs, vocabulary)
    model = docs.sparkSession.sparkContext.broadcast((_fitted(texts, counts), counts))

    def with_scores(part, pairs, times):
        p, counts = model.value
        values = text_scores(p, *_read(part), counts, pairs, times) / np.log(10)
        return part.drop_columns(["ids"]).append_column("score", pa.array(values))

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"block bigint, row int, doc_id {kind}, held_out boolean, n_words bigint, score double"
    if pairs.count() <= PAIRS_EVERYWHERE:
        known = pairs.orderBy("pair").toArrow()
        sent = docs.sparkSession.sparkContext.broadcast((known["pair"].to_numpy(), known["n"].to_numpy()))
        scored = texts.mapInArrow(lambda batches: (with_scores(part, *sent.value) for part in _parts(batches)), fields)
    else:
        def of_block(block, known):
            known = known.sort_by("pair")
            parts = _parts(block.to_batches())
            return pa.Table.from_batches([with_scores(x, known["pair"].to_numpy(), known["n"].to_numpy()) for x in parts])

        of_blocks = _pairs(texts, vocabulary).select("block", "pair").distinct().join(pairs, "pair")
        scored = texts.groupBy("block").cogroup(of_blocks.groupBy("block")).applyInArrow(of_block, fields)

    words = rows.filter("word is not null").select("block", "word", "trained", "holders")
    counts = stored(words.groupBy("word").agg(F.sum("trained").alias("c")).filter("c > 0"), "attention", compression="zstd")
    ends = texts.filter("not held_out").count()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    known = (words.join(counts, "word").select("block", F.log10(F.col("c") + 1).alias("log"), "holders")
             .sortWithinPartitions("block").mapInArrow(_sums_by_text, "block bigint, row int, logs double, known bigint")
             .groupBy("block", "row").agg(F.sum("logs").alias("logs"), F.sum("known").alias("known")))
    n_tokens = F.col("n_words") + 1
    return scored.join(known, ["block", "row"], "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"),
        (F.coalesce("known", F.lit(0)) + int(ends > 0)).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.coalesce("logs", F.lit(0.0)) + float(np.log10(ends + 1)) - n_tokens * float(np.log10(total + distinct + 1)))
        .alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; one in seven by id is held out from learning."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    return language_scores(documents(spark, tables_dir), held_out)
