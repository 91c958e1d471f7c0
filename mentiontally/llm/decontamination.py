"""Find benchmark items inside long documents.

A short item shares little with a whole document, so both are compared at
the item's own scale: items are partitioned by size, and for each partition
documents are read in overlapping windows of twice its largest size. MinHash
values that an item and a window have in common make a candidate, and the
share of the item's word shingles that the document holds decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.storage import documents, stored
from mentiontally.llm.text import white_space_words
from mentiontally.session import ship_package

SHINGLE = 5
#: MinHash values of a set; with this many, a window that holds four fifths of an item is missed once in 20,000.
HASHES = 48
#: Bits of the filter that spares the shuffle what no item has; a full filter costs time, not results.
FILTER_BITS = 1 << 24

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text's runs start.

    Words are letters and digits in lower case. A text of fewer words has none.
    """
    words, starts = white_space_words(texts)
    coded = words.dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\p{L}\p{N}]+", "")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, plain.to_pylist()), np.uint64, len(plain))
    codes = coded.indices.to_numpy()
    full = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    starts = np.concatenate([[0], np.cumsum(full)])[starts]
    h = hashes[codes[full]]
    runs = np.zeros(max(len(h) - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE):
        runs = (runs ^ h[i:i + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(31)
    counts = np.maximum(np.diff(starts) - SHINGLE + 1, 0)
    first = np.repeat(starts[:-1] - (np.cumsum(counts) - counts), counts)
    return runs[first + np.arange(int(counts.sum()))], np.concatenate([[0], np.cumsum(counts)])


def _signatures(runs: np.ndarray, starts: np.ndarray, sizes: list[int]):
    """For each hash function and window size: its number, the size, its smallest value in each window, their texts.

    ``sizes`` are powers of two, smallest first, and half of a window's
    width; size 0 takes each text as a whole.
    """
    counts = np.diff(starts)
    levels = []
    for size in sizes:
        blocks = -(-counts // size) if size else (counts > 0).astype(int)
        text = np.repeat(np.arange(len(counts)), blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        if levels:  # from the blocks of the size before
            finer, before = levels[-1][0], levels[-1][3]
            begin = (np.cumsum(before) - before)[text] + number * (size // finer)
        else:
            begin = starts[:-1][text] + number * size
        levels.append((size, text, begin, blocks, np.append(text[1:] == text[:-1], False) if len(text) else text))
    for function, factor in enumerate(_FACTORS):
        least = runs * factor
        for size, text, begin, _, joined in levels:
            least = np.minimum.reduceat(least, begin) if len(begin) else np.zeros(0, np.uint64)
            after = np.append(least[1:], least[-1:])
            yield function, size, np.where(joined, np.minimum(least, after), least), text


def _entry(values: np.ndarray, function: int, size) -> np.ndarray:
    """Index keys of MinHash values; those of other functions or size partitions differ."""
    return (values ^ (np.uint64(function + 1) * np.asarray(size, np.uint64))) * _MIX


def _item_keys(items: DataFrame) -> DataFrame:
    """``item_id, size, kind, key``: MinHash entries (kind 0) and all distinct shingles (kind 1) of each item."""
    kind = items.schema["item_id"].dataType.simpleString()

    def keys(batches):
        for batch in batches:
            runs, starts = shingles(batch.column("text"))
            counts = np.diff(starts)
            sizes = np.array([1 << int(c - 1).bit_length() if c else 0 for c in counts.tolist()], np.int64)
            parts = [(np.repeat(np.arange(len(counts)), counts), 1, runs)]
            for k, _, values, text in _signatures(runs, starts, [0]):
                parts.append((text, 0, _entry(values, k, sizes[text])))
            for text, which, key in parts:
                yield pa.record_batch({
                    "item_id": batch.column("item_id").take(pa.array(text)), "size": pa.array(sizes[text]),
                    "kind": pa.array(np.full(len(text), which, np.int32)), "key": pa.array(key.view(np.int64))})

    return items.select("item_id", "text").mapInArrow(
        keys, f"item_id {kind}, size bigint, kind int, key bigint").distinct()


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the bit of every key."""
    at = F.pmod("key", F.lit(FILTER_BITS))
    words = (keys.select(F.shiftright(at, 5).alias("at"), F.expr(f"1L << cast(pmod(key, {FILTER_BITS}) & 31 as int)")
                         .alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits"))).toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return bitmap


def _passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(FILTER_BITS - 1)
    return (bitmap[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment`` of every item of which a document holds ``threshold`` or more.

    ``items`` has ``item_id, text``. Containment is the share of an item's
    distinct five-word shingles that occur anywhere in the document. Items
    and documents of fewer than five words, and rows with a null id, match
    nothing; rows with the same id count as one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keys = stored(_item_keys(items.filter("item_id is not null")), "decontamination")
    sizes = sorted(r["size"] for r in keys.select("size").distinct().collect())
    bitmap = spark.sparkContext.broadcast(_filter_of(keys))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def found(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                runs, starts = shingles(part.column("text"))
                hits = []
                for k, size, values, text in _signatures(runs, starts, sizes):
                    entries = _entry(values, k, size)
                    hit = _passes(bitmap.value, entries)
                    hits.append((text[hit], 0, entries[hit]))
                candidate = np.zeros(part.num_rows, bool)
                for text, _, _ in hits:
                    candidate[text] = True
                text = np.repeat(np.arange(part.num_rows), np.diff(starts))
                use = candidate[text]
                use[use] = _passes(bitmap.value, runs[use])
                hits.append((text[use], 1, runs[use]))
                if not hits:
                    continue
                text, which, key = (np.concatenate(x) for x in zip(*((t, np.full(len(t), w, np.int32), v) for t, w, v in hits)))
                yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(text)), "kind": pa.array(which),
                                       "key": pa.array(key.view(np.int64))})

    hits = stored(docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        found, f"doc_id {kind}, kind int, key bigint").distinct(), "decontamination")
    pairs = hits.join(keys, ["kind", "key"])
    candidates = pairs.filter("kind = 0").select("doc_id", "item_id").distinct()
    shared = pairs.filter("kind = 1").groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"))
    whole = keys.filter("kind = 1").groupBy("item_id").agg(F.count("*").alias("whole"))
    return (shared.join(candidates, ["doc_id", "item_id"], "left_semi").join(whole, "item_id")
            .select("doc_id", "item_id", (F.col("shared") / F.col("whole")).alias("containment"))
            .filter(F.col("containment") >= threshold))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all documents for the items of the benchmark."""
    return contained_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows with a null id stay."""
    return docs.join(contained_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")
