"""Hard negatives of anchor vectors, found by angular triangle filtering.

The angle between two vectors lies between the difference and the sum of their angles to any
third direction. Angles to a few reference directions are stored with each row. Times the
norms they bound the inner products of an anchor with whole ranges of rows, and only ranges that can
hold a wanted score are multiplied out, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentiontally.llm.storage import stored
from mentiontally.llm.vectors import finite_vectors, matrix, matrix_column
from mentiontally.session import ship_package

#: Most rows, and most anchors, of one comparison task, on average.
CELL = 4096
#: Rows that share one range of angles.
RANGE = 256
#: More than arc cosines lose to rounding.
SLACK = 1e-6


def angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each reference direction (a right angle for zero vectors)."""
    vectors = vectors.astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.maximum(norms, 1e-300)[:, None]
    return norms, np.arccos(np.clip(unit @ references.T, -1, 1))


def score_bounds(norms: np.ndarray, turned: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any row of each range.

    ``norms`` and ``turned`` hold the anchors' norms and angles; ``lowest`` and ``highest`` hold, a
    range a row, the extreme norms (first) and angles of its rows.
    """
    own, low, high = turned[:, None], lowest[None, :, 1:], highest[None, :, 1:]
    nearest = np.cos(np.maximum(np.maximum(low - own, own - high), 0)).min(2) + SLACK
    furthest = np.where(own + high < np.pi, own + high, np.where(own + low > np.pi, 2 * np.pi - own - low, np.pi))
    furthest = np.cos(furthest).max(2) - SLACK
    small, great = norms[:, None] * lowest[None, :, 0], norms[:, None] * highest[None, :, 0]
    return (np.where(furthest >= 0, small, great) * furthest, np.where(nearest >= 0, great, small) * nearest)


def _products(anchors: np.ndarray, rows: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; floating point is exact, and faster, while all sums stay below 2**53."""
    if largest < 2.0 ** 52:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


def _best(cell: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The ``k`` best rows of a cell for each anchor and window of scores, ties to smaller ids."""
    cell = cell.combine_chunks().sort_by([("near", "ascending"), ("turn", "ascending"), ("vec_id", "ascending")])
    asks = cell["asks"]
    anchors, rows = cell.filter(asks).combine_chunks(), cell.filter(pc.invert(asks)).combine_chunks()
    out = {"anchor_id": [], "place": [], "vec_id": [], "score": []}
    if len(anchors) and len(rows):
        a, x = (matrix(t["embedding"].chunk(0)) for t in (anchors, rows))
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        low, high = (matrix(anchors[name].chunk(0)).copy() for name in ("low", "high"))
        norms, turned = rows["norm"].to_numpy(), matrix(rows["angles"].chunk(0))
        own_norms, own_turned = anchors["norm"].to_numpy(), matrix(anchors["angles"].chunk(0))
        starts = np.arange(0, len(rows), RANGE)
        spread = np.concatenate([norms[:, None], turned], 1)
        least, most = score_bounds(own_norms, own_turned, np.minimum.reduceat(spread, starts), np.maximum.reduceat(spread, starts))
        none = np.iinfo(np.int64).min
        for number in np.argsort(-most.max(0)):
            here = slice(starts[number], starts[number] + RANGE)
            asked = np.flatnonzero(((most[:, number, None] >= low) & (least[:, number, None] <= high)).any(1))
            if not len(asked):
                continue
            scores = _products(a[asked], x[here], own_norms.max() * norms.max())
            fits = (own_labels[asked, None] == labels[here]) == same_label
            fits &= own[asked, None] != ids[here]
            for place in range(low.shape[1]):
                window = fits & (scores >= low[asked, place, None]) & (scores <= high[asked, place, None])
                found = np.where(window, scores, none)
                if found.shape[1] > k:
                    # Once k rows are found, lower scores are no longer wanted.
                    last = np.partition(found, -k, 1)[:, -k]
                    low[asked, place] = np.maximum(low[asked, place], last)
                    window &= found >= last[:, None]
                of, at = np.nonzero(window)
                out["anchor_id"].append(own[asked[of]])
                out["place"].append(np.full(len(of), place, np.int32))
                out["vec_id"].append(ids[here][at])
                out["score"].append(scores[of, at])
    out = {name: np.concatenate(parts) if parts else np.zeros(0, np.int32 if name == "place" else np.int64) for name, parts in out.items()}
    order = np.lexsort((out["vec_id"], -out["score"], out["place"], out["anchor_id"]))
    out = {name: values[order] for name, values in out.items()}
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(out["anchor_id"]) != 0) | (np.diff(out["place"]) != 0)
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return pa.table({name: values[np.arange(len(order)) - first < k] for name, values in out.items()})


def _compared(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, place, vec_id, score, rank``: the best ``k`` rows of each anchor's ``place``-th window of scores.

    Both tables have a ``bucket``; anchors meet the rows of theirs. Large buckets are cut into
    cells, so that every anchor still meets every row.
    """
    parts = lambda df, name: df.groupBy("bucket").agg(F.ceil(F.count("*") / CELL).alias(name))
    cells = parts(rows, "rows").join(parts(anchors, "columns"), "bucket")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    columns = ["vec_id", "label", "embedding", "norm", "angles", "near", F.get("angles", F.col("near")).alias("turn"), "bucket"]
    no_window = F.lit(None).cast("array<bigint>")
    placed = (rows.join(cells, "bucket").select(*columns, no_window.alias("low"), no_window.alias("high"), F.lit(False).alias("asks"),
                                                own("rows").alias("row"), every("columns").alias("column"))
              .unionByName(anchors.join(cells, "bucket").select(*columns, "low", "high", F.lit(True).alias("asks"),
                                                                every("rows").alias("row"), own("columns").alias("column"))))
    found = placed.groupBy("bucket", "row", "column").applyInArrow(
        lambda cell: _best(cell, k, same_label), "anchor_id bigint, place int, vec_id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _turned(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Add each row's ``norm``, its ``angles`` and the reference that it is ``near``."""
    def turn(batches):
        for batch in batches:
            norms, found = angles(matrix(batch.column("embedding")), references)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), matrix_column(found), pa.array(found.argmin(1).astype(np.int32))],
                                             [*batch.schema.names, "norm", "angles", "near"])

    return rows.mapInArrow(turn, "vec_id bigint, label bigint, embedding array<bigint>, norm double, angles array<double>, near int")


def _overlapping(anchors: DataFrame, rows: DataFrame, references: int) -> DataFrame:
    """Anchors once for each reference whose nearest rows may hold a score in one of their windows."""
    measures = ["norm", *[f"angles[{i}]" for i in range(references)]]
    spread = rows.groupBy("near").agg(F.array(*[F.min(F.expr(m)) for m in measures]).alias("lowest"),
                                      F.array(*[F.max(F.expr(m)) for m in measures]).alias("highest")).collect()
    lowest, highest = (np.array([r[name] for r in spread]) for name in ("lowest", "highest"))
    groups = np.array([r.near for r in spread], np.int32)

    def overlap(batches):
        for batch in batches:
            least, most = score_bounds(batch.column("norm").to_numpy(), matrix(batch.column("angles")), lowest, highest)
            low, high = matrix(batch.column("low")), matrix(batch.column("high"))
            of, group = np.nonzero(((most[:, :, None] >= low[:, None]) & (least[:, :, None] <= high[:, None])).any(2))
            yield batch.take(pa.array(of)).append_column("bucket", pa.array(groups[group]))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    return anchors.mapInArrow(overlap, f"{fields}, bucket int")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                   references: int = 16) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` (whole numbers, none null, all equally long);
    ``anchors`` has the ids of those to mine for. The score of two rows is their inner product, which must fit in 64 bits. An
    anchor's positives are its best other rows of the same label. Each gets the best rows of
    other labels that score at least ``percent`` per cent of it and no more than it. Ties go to smaller ids. Anchors without a positive
    or a fitting negative give no rows; of rows that repeat an id, the one with the smallest label and vector
    counts; null ids and labels take no part.

    Angles are measured to the vectors of ``references`` rows. Any choice gives the same result;
    close to the data they spare more work.
    """
    ship_package(vectors.sparkSession)
    unique = stored(vectors.filter("vec_id is not null and label is not null").groupBy("vec_id").agg(
        F.min(F.struct(F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<bigint>").alias("embedding")))
        .alias("v")).select("vec_id", "v.*"), "hard-negatives")
    chosen = unique.orderBy(F.xxhash64("vec_id")).limit(references).collect()
    directions = np.array([r.embedding for r in chosen] or [[1]], float)
    directions[~directions.any(1)] = 1
    rows = stored(_turned(unique, directions / np.linalg.norm(directions, axis=1, keepdims=True)), "hard-negatives")
    asking = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")

    anything = lambda bound: F.array(F.lit(bound)).cast("array<bigint>")
    limits = np.iinfo(np.int64)
    liked = stored(_compared(
        rows.withColumn("bucket", F.col("label")),
        asking.withColumns({"bucket": F.col("label"), "low": anything(int(limits.min) + 1), "high": anything(int(limits.max))}),
        positives, True).select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                                F.col("score").alias("positive_score")), "hard-negatives")

    # Nothing lies between four fifths of a negative score and that score. Such places get an empty window.
    scores = liked.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("of")).select(
        "vec_id", F.expr(f"transform(sequence(0, {positives - 1}), i -> coalesce(of[i], -1L))").alias("high"))
    least = F.expr(f"transform(high, s -> if(s < 0, {limits.max}L, (s * {percent} + 99) div 100))")
    windows = asking.join(scores.filter(F.exists("high", lambda s: s >= 0)).withColumn("low", least), "vec_id")
    found = _compared(rows.withColumn("bucket", F.col("near")), _overlapping(windows, rows, len(directions)), negatives, False)
    return found.join(liked, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, on a grid of 1/256.

    Every seventh id first moves on to the next of the ten labels, so that some vectors lie among those of
    another label.
    """
    vectors = finite_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives(vectors.select("vec_id", label.alias("label"), grid.alias("embedding")), vectors.filter("vec_id % 100 = 0"))
