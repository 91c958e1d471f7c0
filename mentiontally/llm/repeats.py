"""Remove passages that stand earlier in the corpus, byte for byte.

A window of 100 bytes is keyed by the smallest hash of the 32-byte strings
in it, so equal windows have equal keys and neighbouring windows mostly share
one. Only stretches whose key occurs twice are sent to be compared. There the
windows arrive in the order of the corpus, and every one that has been seen
before marks its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.storage import documents, stored
from mentiontally.session import ship_package

WINDOW, GRAM = 100, 32
#: Bytes of text whose hashes a worker holds at once, but for longer single texts.
SLICE = 1 << 20
#: Bits of the filter of keys that occur twice; a full filter costs time, not results.
FILTER_BITS = 1 << 26

_BYTE = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


def _paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings from those of their two parts; the arrays are cut to the shorter one."""
    n = max(min(len(a), len(b)), 0)
    x = (a[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (b[:n] + np.uint64(0x7F4A7C159E3779B9))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all strings of each length that is a power of two."""
    sized = {1: _BYTE[data]}
    for n in (1, 2, 4, 8, 16, 32):
        sized[2 * n] = _paired(sized[n], sized[n][n:])
    return sized


def _sliding(of, values: np.ndarray, wanted: int) -> np.ndarray:
    """``of`` (minimum or maximum) over each ``wanted`` neighbouring values."""
    width = 1
    while width < wanted:
        step = min(width, wanted - width)
        values = of(values[: max(len(values) - step, 0)], values[step:])
        width += step
    return values


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each window of the bytes."""
    sized = _hashes(data)
    return _paired(_paired(sized[64], sized[32][64:]), sized[4][96:])


def _inside(n: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each of the first ``n`` windows, and whether the window ends in it."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    return text, np.arange(n) + WINDOW <= starts[1:][text]


def _key_places(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hash of every string that is the key of a window it lies in, once for each place."""
    grams, span = _hashes(data)[GRAM], WINDOW - GRAM + 1
    keys = _sliding(np.minimum, grams, span)
    keys = np.where(_inside(len(keys), starts)[1], keys, np.uint64(0))
    around = np.pad(keys, span - 1)
    return grams[_sliding(np.maximum, around, span)[: len(grams)] == grams] if len(keys) else grams[:0]


def _slices(batches):
    """Row ranges of each batch with about ``SLICE`` bytes: their rows, bytes, and where each text starts."""
    for batch in batches:
        column = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        ends = np.cumsum(np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1][1:]
                         - np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column)])
        cuts = np.flatnonzero(np.diff(ends // SLICE, prepend=-1, append=-1)) if len(ends) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = column.slice(a, b - a)
            data = np.frombuffer(b"".join(part.to_pylist()), np.uint8)
            yield batch.slice(a, b - a), data, np.concatenate([[0], ends[a:b] - (ends[a - 1] if a else 0)])


def _stretches(data: np.ndarray, starts: np.ndarray):
    """Runs of windows with one key: key, text, first window and number of windows. None crosses texts."""
    keys = _sliding(np.minimum, _hashes(data)[GRAM], WINDOW - GRAM + 1)
    text, inside = _inside(len(keys), starts)
    begins = np.ones(len(keys), bool)
    begins[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    at = np.flatnonzero(begins)
    counts = np.diff(at, append=len(keys))
    use = inside[at] if len(at) else np.zeros(0, bool)
    return keys[at][use], text[at][use], at[use], counts[use]


def _filter(keys: DataFrame) -> np.ndarray:
    words = (keys.select(F.shiftright(F.pmod("key", F.lit(FILTER_BITS)), 5).cast("int").alias("at"),
                         F.expr(f"1L << cast(pmod(key, {FILTER_BITS}) & 31 as int)").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits"))).toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return bitmap


def _seen_before(batches):
    """Runs of windows that stand earlier, from stretches sorted by key, document, text and start.

    Rows with the same id and text send the same stretches, which count once.
    """
    seen, open_key, last_place = np.zeros(0, np.uint64), None, None
    for whole in batches:
        for i in range(0, whole.num_rows, 8000):
            batch = whole.slice(i, 8000)
            places = list(zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "digest", "start"))))
            fresh = [now != before for now, before in zip(places, [last_place, *places])]
            last_place = places[-1]
            if not all(fresh):
                batch = batch.filter(pa.array(fresh))
            if not batch.num_rows:
                continue
            pieces = batch.column("bytes").to_pylist()
            counts = np.fromiter(map(len, pieces), np.int64, len(pieces)) - WINDOW + 1
            first = np.cumsum(counts + WINDOW - 1) - (counts + WINDOW - 1)
            row = np.repeat(np.arange(len(pieces)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = window_hashes(np.frombuffer(b"".join(pieces), np.uint8))[first[row] + place]
            distinct, earliest = np.unique(hashes, return_index=True)
            again = np.ones(len(hashes), bool)
            again[earliest] = np.isin(distinct, seen)
            keys = batch.column("key").to_numpy()
            last = distinct[keys[row[earliest]] == keys[-1]]
            seen = np.union1d(seen, last) if keys[-1] == open_key else last
            open_key = keys[-1]
            at = np.flatnonzero(again)
            begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row[at], prepend=-1) != 0))
            run = at[begins]
            start = batch.column("start").to_numpy()[row[run]] + place[run]
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(row[run])),
                                   "digest": batch.column("digest").take(pa.array(row[run])), "start": pa.array(start),
                                   "windows": pa.array(np.diff(begins, append=len(at)))})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, start, windows``: runs of window starts whose 100 bytes start earlier in the corpus.

    ``digest`` is the hash of the text, which tells rows with equal ids apart.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches):
        for _, data, starts in _slices(batches):
            keys, n = np.unique(_key_places(data, starts), return_counts=True)
            yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "n": pa.array(n)})

    named = docs.filter("doc_id is not null").select("doc_id", F.xxhash64("text").alias("digest"), "text")
    twice = named.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).filter("n > 1")
    bitmap = docs.sparkSession.sparkContext.broadcast(_filter(twice))

    def send(batches):
        for rows, data, starts in _slices(batches):
            keys, text, at, counts = _stretches(data, starts)
            bit = keys & np.uint64(FILTER_BITS - 1)
            use = (bitmap.value[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0
            keys, text, at, counts = keys[use], text[use], at[use], counts[use]
            raw = data.tobytes()
            yield pa.record_batch({
                "key": pa.array(keys.view(np.int64)), "doc_id": rows.column("doc_id").take(pa.array(text)),
                "digest": rows.column("digest").take(pa.array(text)), "start": pa.array(at - starts[text]),
                "bytes": pa.array([raw[a:a + n + WINDOW - 1] for a, n in zip(at.tolist(), counts.tolist())], pa.binary())})

    return (named.mapInArrow(send, f"key bigint, doc_id {kind}, digest bigint, start bigint, bytes binary")
            .repartition("key").sortWithinPartitions("key", "doc_id", "digest", "start")
            .mapInArrow(_seen_before, f"doc_id {kind}, digest bigint, start bigint, windows bigint"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row, ``kept`` being the bytes that stay.

    Every byte goes that lies in a string of 100 bytes which also starts
    earlier: in a document with a smaller id, or before in the same one.
    Matches don't cross documents. Shorter and null texts, and rows with a
    null id, stay whole. Different texts with one id come in the order of their
    hashes; rows that repeat both id and text are one document and get the same result.
    """
    runs = stored(repeated_windows(docs), "repeats").groupBy("doc_id", "digest").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))

    def cut(batches):
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data = (text or "").encode()
                depth = np.zeros(len(data) + 1, np.int32)
                for r in found or ():
                    depth[r["start"]] += 1
                    depth[r["start"] + r["windows"] + WINDOW - 1] -= 1
                gone = np.cumsum(depth[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | {
                n: pa.array(c, t) for n, c, t in zip(("n_bytes", "n_removed", "n_spans", "kept"), columns,
                                                     (pa.int64(), pa.int64(), pa.int64(), pa.binary()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").join(runs, ["doc_id", "digest"], "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeats in all documents: bytes and spans removed, and a digest of what stays."""
    return without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
