"""Hard negatives for contrastive training, by angles to reference directions.

For each anchor, the rows of its own label with the highest scores are its positives, and
the rows of other labels that score a given share of a positive are that positive's hard
negatives.  A score is the inner product of two vectors whose components were multiplied
by ``SCALE`` and rounded down, so it is a whole number and ties are real ties.

1. Reference directions are taken from a bounded sample of the rows.
2. Every row is stored in a block of at most ``BLOCK_ROWS`` rows of one label that lie at
   similar angles to the directions.  A block keeps the range of its angles and norms.
3. The angle between an anchor and any row of a block lies between the difference and the
   sum of their angles to a direction (the triangle inequality on the sphere).  Its
   cosine times the norms bounds the score.  Bounds are widened by more than the rounding
   error, so a block is only passed over when none of its rows can count.
4. Blocks that remain are scored exactly.  Anchors and blocks meet in groups of bounded
   size, and each group sends on only its best rows per anchor.

Directions that fit the data save work; they never change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.session import fresh_dir

SCALE = 256
DIRECTIONS = 16
SAMPLE_ROWS = 2_048
BLOCK_ROWS = 4_096
GROUP_ROWS = 131_072
GROUP_ANCHORS = 65_536

# Longest vector that takes part: floating point adds up scores below 2^53 exactly.
MAX_NORM = 2.0 ** 17

FOUND = "anchor_no long, slot int, partner long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of numbers no longer than ``MAX_NORM``."""
    known = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropna()
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return known.filter(F.coalesce(square <= MAX_NORM ** 2, F.lit(False)))


def _whole(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Scaled whole-number vectors as rows of a matrix; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = np.arange(width) < np.diff(column.offsets)[:, None]
    out = np.zeros(filled.shape)
    out[filled] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def _angles(rows: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angle of every row to every direction, and the norms; a zero vector stands at right angles."""
    norms = np.sqrt(np.square(rows).sum(axis=1))
    cosines = (rows @ directions.T) / np.maximum(norms, 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1)), norms


def reference_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Unit vectors far from one another among the ``SAMPLE_ROWS`` rows with the smallest hashes."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    rows = _whole(sample["embedding"], width)
    norms = np.sqrt(np.square(rows).sum(axis=1))
    rows = rows[norms > 0] / norms[norms > 0, None]
    if not len(rows):
        return np.eye(1, width)
    chosen = [rows[0]]
    nearest = rows @ rows[0]
    while len(chosen) < min(DIRECTIONS, len(rows)):
        chosen.append(rows[nearest.argmin()])
        nearest = np.maximum(nearest, rows @ chosen[-1])
    return np.array(chosen)


def _blocks(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """``label, ids, embedding, low, high``: rows of one label and the ranges of their angles and norms."""
    width = directions.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles, _ = _angles(_whole(batch.column("embedding"), width), directions)
            yield batch.append_column("cell", pa.array(angles.argmin(axis=1), pa.int32())).append_column(
                "angle", pa.array(angles.min(axis=1) if len(angles) else [], pa.float64()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(labels)) + 1
            for start, end in zip([0, *edges], [*edges, len(labels)]):
                for at in range(start, end, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, end - at))
                    part = part.take(np.argsort(part.column("vec_id").to_numpy(), kind="stable"))
                    angles, norms = _angles(_whole(part.column("embedding"), width), directions)
                    known = np.column_stack([angles, norms])
                    yield pa.RecordBatch.from_pydict({
                        "label": pa.array([labels[at]], pa.int64()), "ids": [part.column("vec_id").to_pylist()],
                        "embedding": pa.ListArray.from_arrays([0, len(part)], part.column("embedding")),
                        "low": [known.min(axis=0).tolist()], "high": [known.max(axis=0).tolist()]})

    element = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"vec_id long, label long, embedding {element}, cell int, angle double")
    order = ("label", "cell", "angle", "vec_id")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "label", "embedding").mapInArrow(
        cut, f"label long, ids array<long>, embedding array<{element}>, low array<double>, high array<double>")


def score_bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with any row of a block.

    ``low`` and ``high`` are the block's ranges of angles, then of norms.
    """
    near, far = low[:-1], high[:-1]
    closest = np.maximum(np.maximum(near - angles, angles - far), 0).max(axis=1)
    reach = np.where(angles + far <= np.pi, angles + far, np.where(angles + near >= np.pi, 2 * np.pi - angles - near, np.pi))
    furthest = reach.min(axis=1)
    # An angle read off a cosine near 1 is wrong by up to the root of the rounding error.
    most, least = np.cos(np.maximum(closest - 1e-6, 0)), np.cos(np.minimum(furthest + 1e-6, np.pi))
    short, long = norms * low[-1], norms * high[-1]
    slack = 1 + 1e-6 * long
    return np.where(least < 0, least * long, least * short) - slack, np.where(most > 0, most * long, most * short) + slack


def _merge(best: np.ndarray, partners: np.ndarray, which: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Keep the highest scores (ties: smallest ids) of old and new ones for the anchors ``which``."""
    scores, ids = np.concatenate([best[which], scores], axis=-1), np.concatenate([partners[which], ids], axis=-1)
    order = np.lexsort((ids, -scores), axis=-1)[..., :best.shape[-1]]
    best[which], partners[which] = np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _best_rows(blocks: pa.Table, anchors: pa.Table, directions: np.ndarray, n: int, same_label: bool) -> pa.Table:
    """The ``n`` best rows of ``blocks`` for every anchor and score window.

    Anchors come with ``floors`` and ``ceilings``, one pair per window.
    """
    width = directions.shape[1]
    vectors = _whole(anchors["embedding"], width)
    angles, norms = _angles(vectors, directions)
    own_ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    counts = np.array([len(w) for w in anchors["floors"].to_pylist()], int)
    windows = counts.max(initial=0)
    floors, ceilings = np.full((len(vectors), windows), np.inf), np.full((len(vectors), windows), -np.inf)
    present = np.arange(windows) < counts[:, None]
    floors[present] = anchors["floors"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    ceilings[present] = anchors["ceilings"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    best = np.full((len(vectors), windows, n), -np.inf)
    partners = np.zeros(best.shape, np.int64)
    for i in range(len(blocks)):
        lowest, highest = score_bounds(angles, norms, *(np.array(blocks[side][i].as_py()) for side in ("low", "high")))
        wanted = np.maximum(floors, best[:, :, -1])
        open_to = ((highest[:, None] >= wanted) & (lowest[:, None] <= ceilings)).any(axis=1)
        which = np.flatnonzero(open_to & ((labels == blocks["label"][i].as_py()) == same_label))
        if not len(which):
            continue
        ids = blocks["ids"][i].values.to_numpy()
        scores = vectors[which] @ _whole(blocks["embedding"][i].values, width).T
        scores[own_ids[which][:, None] == ids] = np.nan  # sorts last, and is in no window
        order = np.argsort(-scores, axis=1, kind="stable")
        scores, ids = np.take_along_axis(scores, order, 1), ids[order]
        for w in range(windows):
            first = (scores > ceilings[which, w][:, None]).sum(axis=1)
            at = first[:, None] + np.arange(n)
            inside = at < scores.shape[1]
            at = np.minimum(at, scores.shape[1] - 1)
            picked = np.take_along_axis(scores, at, 1)
            picked = np.where(inside & (picked >= floors[which, w][:, None]), picked, -np.inf)
            _merge(best[:, w], partners[:, w], which, picked, np.take_along_axis(ids, at, 1))
    anchor, slot, place = np.nonzero(best > -np.inf)
    return pa.table({
        "anchor_no": anchors["anchor_no"].to_numpy()[anchor], "slot": pa.array(slot, pa.int32()),
        "partner": partners[anchor, slot, place], "score": best[anchor, slot, place].astype(np.int64)})


def _search(blocks: DataFrame, anchors: DataFrame, groups: tuple[int, int], directions: np.ndarray, n: int,
            same_label: bool) -> DataFrame:
    """``anchor_no, slot, found``: the best rows over all blocks as ``(-score, id)``, best first."""
    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = blocks.withColumn("rows", (F.col("block") % groups[0]).cast("int")).withColumn("part", every(groups[1]))
    asked = anchors.withColumn("part", (F.col("anchor_no") % groups[1]).cast("int")).withColumn("rows", every(groups[0]))
    found = rows.groupBy("rows", "part").cogroup(asked.groupBy("rows", "part")).applyInArrow(
        lambda some, for_: _best_rows(some, for_, directions, n, same_label), FOUND)
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "partner")))
    return found.groupBy("anchor_no", "slot").agg(F.slice(best, 1, n).alias("found"))


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``anchor`` is a condition that picks the
    anchors.  A negative's score lies between ``low_percent`` and ``high_percent`` of the
    positive's, both included.  Ranks count from 1 by falling score, ties by ``vec_id``.

    Rows with a null id, label or vector, with a component that is null or no finite number,
    or with a vector longer than ``MAX_NORM`` take no part.  Vectors shorter than the longest count as ending in zeros.
    Rows repeated under one ``vec_id`` count one by one, but never as partners of that id.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "hard-negatives")
    rows = usable(vectors)
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width"),
                    F.count_if(anchor).alias("anchors")).first()
    directions = reference_directions(rows, size.width or 1)
    _blocks(rows, directions).withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{folder}/blocks")
    rows.filter(anchor).withColumn("anchor_no", F.monotonically_increasing_id()).write.parquet(f"{folder}/anchors")
    blocks, anchors = spark.read.parquet(f"{folder}/blocks"), spark.read.parquet(f"{folder}/anchors")
    # Row numbers start anew, far apart, in every file; their hashes spread evenly.
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("block"), F.lit(1 << 40)))
    groups = (max(ceil(size.n / GROUP_ROWS), spark.sparkContext.defaultParallelism), ceil(size.anchors / GROUP_ANCHORS) or 1)

    anywhere = anchors.withColumns({"floors": F.array(F.lit(float("-inf"))), "ceilings": F.array(F.lit(float("inf")))})
    near = _search(blocks, anywhere, groups, directions, positives, same_label=True)
    asked = near.groupBy("anchor_no").agg(F.first("found").alias("positives"))
    asked = anchors.join(asked, "anchor_no").withColumns({
        "floors": F.transform("positives", lambda p: -_hundredths(p.getField("minus") * low_percent)),
        "ceilings": F.transform("positives", lambda p: _hundredths(-p.getField("minus") * high_percent))})
    asked.write.parquet(f"{folder}/windows")
    asked = spark.read.parquet(f"{folder}/windows")
    far = _search(blocks, asked.drop("positives"), groups, directions, negatives, same_label=False)
    positive = F.element_at("positives", F.col("slot") + 1)
    return asked.join(far, "anchor_no").select(
        F.col("vec_id").alias("anchor_id"), positive.alias("positive"), F.posexplode("found").alias("place", "negative")
    ).select(
        "anchor_id", F.col("positive.partner").alias("positive_id"), (F.col("place") + 1).alias("rank"),
        F.col("negative.partner").alias("negative_id"), (-F.col("positive.minus")).alias("positive_score"),
        (-F.col("negative.minus")).alias("negative_score"))


def _hundredths(value: Column) -> Column:
    """A whole number divided by 100 and rounded down, exactly."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("double")
