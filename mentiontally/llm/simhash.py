"""Near-duplicate documents by SimHash fingerprints a few bits apart.

With at most three differing bits, one half of two linked fingerprints
differs by at most one bit. Each half is therefore indexed as it is and with
each single bit left out; equal entries are the candidates, and the whole
fingerprints decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.components import connected
from mentiontally.llm.storage import documents, stored
from mentiontally.session import ship_package

#: A half of a fingerprint has 32 bits; entry 32 leaves none of them out.
HALF = 32


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of one text, repeats included, as a signed 64-bit number.

    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(b" ".join(words), seed)]
    else:
        hashes = [digest(b" ".join(s), seed) for s in zip(*(words[i:] for i in range(shingle)))]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = np.array(hashes[at:at + 100_000], np.uint64)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64 bits) of every row, from its whole text."""
    ship_package(docs.sparkSession)

    def of(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(values, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, fingerprint bigint")


def _entries(classes: DataFrame, bit: int) -> DataFrame:
    """Index entries of one side: each half whole, and without each bit that is ``bit`` there."""
    entry = F.explode(F.sequence(F.lit(0), F.lit(2 * HALF + 1))).alias("entry")
    half = F.when(F.col("entry") <= HALF, F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).otherwise(
        F.shiftrightunsigned("fingerprint", HALF))
    place = F.col("entry") % (HALF + 1)
    return (classes.select("fingerprint", entry).select("fingerprint", "entry", half.alias("half"), place.alias("place"))
            .filter((F.col("place") == HALF) | F.expr(f"((half >> cast(place as int)) & 1) = {bit}"))
            .select("fingerprint", F.expr(
                "(cast(entry as bigint) << 32) | if(place = 32, half, half & ~(1L << cast(place as int)))").alias("key")))


def links(classes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints at most ``max_distance`` (up to 3) bits apart.

    An entry that leaves a bit out pairs only fingerprints that differ there,
    so equal halves meet once, as a whole. Each side has about 33 times as many rows as
    ``classes``, which Spark's estimate of its size leaves out. So the join is told to sort both sides,
    rather than to send one of them whole to the driver and every worker.
    """
    if max_distance > 3:
        raise ValueError("two segments find at most 3 differing bits")
    left = _entries(classes, 0).withColumnRenamed("fingerprint", "a")
    right = _entries(classes, 1).withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return left.hint("merge").join(right, "key").filter(near & (F.col("a") != F.col("b"))).select("a", "b").distinct()


def components(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` linked over any number of steps, to ``doc_id, fingerprint``.

    Rows with a null id take part; the id of a component that has no other is null. Every side of the joins
    grows with the documents, though its files are small. So they are sorted, not sent whole to the driver and every worker.
    """
    prints = stored(prints, "simhash")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected(links(classes, max_distance), "simhash").select(F.col("node").alias("fingerprint"), "root")
    rooted = classes.hint("merge").join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash")
    return prints.hint("merge").join(rooted.hint("merge").join(ids, "root").select("fingerprint", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) ``, component_id`` of every document."""
    return components(fingerprints(docs, shingle), max_distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest id, of equal ids the first.

    Rows with a null id stay only where their whole group has none. Rows are told apart by their
    place, so ``docs`` has to give the same order each time it is read, as a stored table does.
    """
    row = "row" + "_" * max(map(len, docs.columns))  # longer than every column, so it can't clash
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    groups = components(fingerprints(numbered.select(place.alias("doc_id"), "text")))
    first = groups.filter("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(row))
    return numbered.hint("merge").join(first, row, "left_semi").select(*docs.columns)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are linked by three or fewer differing bits."""
    return near_duplicate_groups(documents(spark, tables_dir))
