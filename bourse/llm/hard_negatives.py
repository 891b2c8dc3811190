"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are turned into integers, so that scores are exact and ties are real.
Each row stores its length and its angles to a few reference directions. For
two rows, the triangle inequality on the sphere turns these into bounds for the
angle between them, and with the lengths into bounds for their score. Only
pairs whose bounds reach the scores in question are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.scratch import stored

#: Rows and anchors that one task compares with each other at a time.
ROW_BLOCK, ANCHOR_BLOCK = 8192, 1024
#: Rows from which the reference directions are taken. They change how much is scored, not what is found.
SAMPLE, REFERENCES = 4096, 16
#: Scaled components from this size on could make scores that don't fit in 64 bits.
TOO_LARGE = 2 ** 23
#: More than angles are off by rounding, also near 0 and pi.
ANGLE_ERROR = 1e-6


def label_directions(rows: DataFrame) -> dict[int, np.ndarray]:
    """By number of components: the mean directions of the most frequent labels of a bounded sample."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("label", "vector").toPandas()
    directions = {}
    for size, same in sample.groupby(sample["vector"].str.len()):
        vectors = np.stack(same["vector"]).astype(float)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        frequent = same["label"].value_counts().index[:REFERENCES]
        means = np.array([vectors[(same["label"] == label).to_numpy()].mean(axis=0) for label in frequent])
        lengths = np.linalg.norm(means, axis=1, keepdims=True)
        directions[size] = (means / np.where(lengths > 0, lengths, 1))[lengths[:, 0] > 0]
    return directions


def with_angles(rows: DataFrame) -> DataFrame:
    """Add each vector's length and its angles to the reference directions."""
    directions = label_directions(rows)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            norms, angles = [], []
            for vector in frame["vector"]:
                norm = np.linalg.norm(vector.astype(float))
                to = directions.get(len(vector), np.zeros((0, len(vector))))
                norms.append(norm)
                angles.append(np.arccos(np.clip(to @ vector / max(norm, 1), -1, 1)))
            yield frame.assign(norm=norms, angles=angles)

    return rows.mapInPandas(run, "vec_id long, label long, vector array<long>, norm double, angles array<double>")


def score_bounds(anchor_norm: float, anchor_angles: np.ndarray, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each row can have with the anchor."""
    apart = np.abs(angles - anchor_angles).max(axis=1, initial=0) - ANGLE_ERROR
    both = angles + anchor_angles
    at_most = np.minimum(both, 2 * np.pi - both).min(axis=1, initial=np.pi) + ANGLE_ERROR
    sizes = norms * anchor_norm * (1 + ANGLE_ERROR)
    nearest, farthest = np.cos(np.clip(apart, 0, np.pi)), np.cos(np.clip(at_most, 0, np.pi))
    return np.where(farthest < 0, sizes, sizes * (1 - 2 * ANGLE_ERROR)) * farthest - 1, np.where(
        nearest < 0, sizes * (1 - 2 * ANGLE_ERROR), sizes) * nearest + 1


class Block:
    """Rows of one length, ready to be scored."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("vec_id")  # so that a stable sort by score leaves ties in order
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.norms = np.stack(rows["vector"]), rows["norm"].to_numpy()
        self.angles = np.stack(rows["angles"]).astype(float)
        self.exact = self.vectors.astype(float)  # sums of products below 2 ** 53 are exact, and much faster

    def scores(self, places: np.ndarray, vector: np.ndarray) -> np.ndarray:
        largest = np.abs(vector).max(initial=0) * np.abs(self.vectors).max(initial=0) * max(len(vector), 1)
        if largest < 2 ** 53:
            return (self.exact[places] @ vector.astype(float)).astype(np.int64)
        return self.vectors[places] @ vector


def best_positives(block: Block, anchors: pd.DataFrame, k: int) -> Iterator[tuple]:
    for a in anchors.itertuples():
        same = np.flatnonzero((block.labels == a.label) & (block.ids != a.vec_id))
        low, high = score_bounds(a.norm, a.angles, block.norms[same], block.angles[same])
        if len(same) > k:  # k rows surely reach this score
            same = same[high >= np.partition(low, -k)[-k]]
        scores = block.scores(same, a.vector)
        for n in np.argsort(-scores, kind="stable")[:k]:
            yield a.vec_id, a.vec_id, block.ids[same[n]], scores[n], scores[n]


def best_negatives(block: Block, anchors: pd.DataFrame, k: int, percent: int) -> Iterator[tuple]:
    for a in anchors.itertuples():
        low, high = score_bounds(a.norm, a.angles, block.norms, block.angles)
        lowest, highest = min(a.positive_scores), max(a.positive_scores)
        other = np.flatnonzero((block.labels != a.label) & (100 * high >= percent * lowest) & (low <= highest))
        scores = block.scores(other, a.vector)
        order = np.argsort(-scores, kind="stable")
        falling = -scores[order]
        for positive, score in zip(a.positive_ids, a.positive_scores, strict=True):
            first = np.searchsorted(falling, -score)
            for n in order[first:first + k]:
                if 100 * int(scores[n]) >= percent * int(score):
                    yield a.vec_id, positive, block.ids[other[n]], score, scores[n]


FOUND = "anchor_id long, positive_id long, vec_id long, positive_score long, score long"


def compare(index: DataFrame, anchors: DataFrame, find) -> DataFrame:
    """What ``find`` gives for each block of anchors with each block of rows."""
    blocks = [max(1, math.ceil(table.count() / size)) for table, size in ((index, ROW_BLOCK), (anchors, ANCHOR_BLOCK))]
    n_rows, n_anchors = (F.lit(n).cast("long") for n in blocks)
    number = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))
    rows = index.select("*", F.size("vector").alias("size"), F.pmod(number, n_rows).alias("block"),
                        F.explode(F.sequence(F.lit(0).cast("long"), n_anchors - 1)).alias("part"))
    asked = anchors.select("*", F.size("vector").alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), n_rows - 1)).alias("block"),
                           F.pmod(number, n_anchors).alias("part"))

    def run(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = list(find(Block(own), asking)) if len(own) and len(asking) else []
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "vec_id", "positive_score", "score"]).astype(np.int64)

    keys = ["size", "block", "part"]
    return rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(run, FOUND)


def first_of(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each group, ties to the smaller vec_id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels just below it.

    ``vectors`` has ``vec_id``, an array ``embedding`` and ``label``; further columns are ignored. A component
    ``x`` counts as ``floor(scale * x)``, and a row's score is its integer inner product with the anchor. An
    anchor's positives are the ``positives`` other rows of its label with the highest scores. A negative scores
    at least ``percent`` hundredths of the positive and no more than it. Ties go to the smaller vec_id.

    Rows take no part if their label or vector is null, or a component is null, not finite, or 32,768 or more
    in size at the usual scale. Of rows that share a vec_id one counts, that with the smallest label and vector. Only
    vectors of the same length are compared. Every anchor is compared with every row, in blocks.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < TOO_LARGE, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("anchor")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "scaled-vectors")
    index = stored(with_angles(rows.drop("anchor")), "vector-angles")
    anchors = stored(index.join(rows.where("anchor").select("vec_id"), "vec_id", "left_semi"), "anchors")

    best = first_of(compare(index, anchors, lambda block, asking: best_positives(block, asking, positives)), ["anchor_id"], positives)
    best = best.groupBy("anchor_id").agg(F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores"))
    asked = stored(anchors.join(best, anchors["vec_id"] == best["anchor_id"]).drop("anchor_id"), "anchors-with-positives")
    found = compare(index, asked, lambda block, asking: best_negatives(block, asking, negatives, percent))
    return first_of(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
