"""Pack tokenised documents into training sequences with little padding.

Items are best-fit packed inside each partition. Nearly full bins are done;
the others become items themselves, meet those of other partitions in fewer
groups, and are packed again, up a tree of groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.storage import documents, stored
from mentiontally.llm.text import default_tokenizer, word_tokenizer
from mentiontally.session import ship_package

_BINS = "fill int, members array<bigint>, lengths array<int>"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Token ids of each whole document, then a separator, cut at ``capacity``.

    Returns one row per piece: ``doc_id, piece, start, length, ids``, where
    ``ids`` holds little-endian unsigned 32-bit ids. A null or empty text
    gives one piece that holds the separator only. Rows with equal or null
    ids are documents of their own.
    """

    ship_package(docs.sparkSession)

    def cut(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                ids, starts = tokenizer.encode(part.column("text"))
                ends = starts[1:] + np.arange(1, len(starts))
                ids = np.insert(ids, starts[1:], separator).astype("<u4")
                sizes = np.diff(ends, prepend=0)
                pieces = -(-sizes // capacity)
                of = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[of] - start, capacity)
                offsets = np.concatenate([[0], np.cumsum(length)]) * 4
                data = pa.Array.from_buffers(pa.large_binary(), len(of), [
                    None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(of)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "ids": data.cast(pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Put items, largest first, each into the fullest bin that still has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            to = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[to].append(item)
        else:
            room, to = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(to)
        rooms |= 1 << (room - size)
    return bins


def _packed_bins(capacity: int, block: int):
    """A function that packs the bins of one partition as items, a block of rows at a time."""

    def pack(batches):
        held: list[pa.RecordBatch] = []

        def flush():
            table = pa.Table.from_batches(held)
            members, lengths = table["members"].to_pylist(), table["lengths"].to_pylist()
            bins = best_fit(table["fill"].to_numpy(), capacity)
            rows = [[m for i in b for m in members[i]] for b in bins]
            sizes = [[n for i in b for n in lengths[i]] for b in bins]
            return pa.record_batch({
                "fill": pa.array(map(sum, sizes), pa.int32()), "members": pa.array(rows, pa.list_(pa.int64())),
                "lengths": pa.array(sizes, pa.list_(pa.int32()))})

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= block:
                yield flush()
                held.clear()
        if held:
            yield flush()

    return pack


def _laid_out(batches):
    """One row per member of a bin, with its offset there."""
    for batch in batches:
        lists = batch.column("members")
        counts = np.diff(lists.offsets.to_numpy())
        lengths = batch.column("lengths").flatten().to_numpy()
        members = lists.flatten().to_numpy()
        first = np.cumsum(counts) - counts
        before = np.cumsum(lengths) - lengths
        yield pa.record_batch({
            "row_id": pa.array(members), "sequence_id": pa.array(np.repeat(members[first], counts)),
            "offset": pa.array((before - np.repeat(before[first], counts)).astype(np.int64))})


def pack(pieces: DataFrame, capacity: int = 2048, slack: int = 4, fan_in: int = 8,
         block: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Every row is placed once, in a sequence of at most ``capacity``. Other
    columns pass through, except that their names must differ from
    ``row_id``, ``sequence_id`` and ``offset``. Bins within ``slack`` of full are done. The tree ends
    in one group, or where merging groups no longer saves bins, so no task
    holds more than ``block`` bins at once.
    """
    ship_package(pieces.sparkSession)
    rows = stored(pieces.withColumn("row_id", F.monotonically_increasing_id()), "packing-pieces")
    full = rows.filter(F.col("length") >= capacity).select(
        "row_id", F.col("row_id").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    items = rows.filter(F.col("length") < capacity).select(
        F.col("length").cast("int").alias("fill"), F.array("row_id").alias("members"),
        F.array(F.col("length").cast("int")).alias("lengths"))
    placed = full
    count, groups = items.count(), None
    while count:
        least = -(-count // block)
        groups = max(least, items.rdd.getNumPartitions() if groups is None else groups // fan_in, 1)
        bins = stored(items.repartition(groups, F.col("members")[0]).mapInArrow(
            _packed_bins(capacity, block), _BINS), "packing-bins")
        open_bins = bins.filter(F.col("fill") < capacity - slack)
        left = open_bins.count()
        over = groups == 1 or (groups == least and left > 0.98 * count)
        done = bins if over else bins.filter(F.col("fill") >= capacity - slack)
        placed = placed.unionByName(done.mapInArrow(_laid_out, "row_id bigint, sequence_id bigint, offset bigint"))
        items, count = open_bins, 0 if over else left
    return rows.join(placed, "row_id").drop("row_id")


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    pieces = token_pieces(docs, tokenizer_path or default_tokenizer(), capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed_documents(documents(spark, tables_dir))
