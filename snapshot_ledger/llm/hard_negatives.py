"""Hard negatives: for an anchor and a positive, other-label vectors that score almost as high.

Scores are inner products of whole-number vectors. Every vector stores its angles to a few
reference directions. By the triangle inequality, the angle between two vectors lies between
the difference and the sum of their angles to any reference; its cosine, times the norms,
bounds the score. Read the other way round, a wanted range of scores leaves a window of
angles around the anchor's. The rows of a block lie sorted by angle, so the narrowest window
is a slice of them, and only this slice is scored.

Anchors and rows are dealt into blocks of bounded size, and every pair of blocks is a task of
its own: a query set against all rows, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.llm.text_arrays import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative reaches this share, in percent, of the positive's score.
PERCENT = 80
REFERENCES = 6
ROW_BLOCK = 8192
ANCHOR_BLOCK = 16384
# Rows scored first to find out which scores a positive must reach.
SEEDS = 64
# Angles and cosines are off by far less than this.
SLACK = 1e-6
# Products of norms below this are added up exactly in double precision.
EXACT = 2.0**52

VECTOR = "vec_id long, label string, vector array<long>, norm double, angles array<double>"


def references(size: int) -> np.ndarray:
    """The reference directions for vectors of a length, the same wherever they are made."""
    directions = np.random.default_rng(size).standard_normal((REFERENCES, size))
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def measured(vectors: DataFrame) -> DataFrame:
    """Whole-number vectors with their norms and angles, without rows that take no part."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                rows = np.floor(SCALE * part["embedding"].flatten().to_numpy().reshape(len(part), size))
                norm = np.sqrt((rows * rows).sum(axis=1))
                fits = norm < 2.0**31
                part, rows, norm = part.filter(pa.array(fits)), rows[fits], norm[fits]
                cosines = rows @ references(size).T / np.maximum(norm, 1)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1))
                lists = [pa.array(list(x), pa.list_(t)) for x, t in ((rows.astype(np.int64), pa.int64()), (angles, pa.float64()))]
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["label"], lists[0], pa.array(norm), lists[1]], ["vec_id", "label", "vector", "norm", "angles"])

    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("label").cast("string").alias("label"), numbers.alias("embedding")).filter(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0))
    return stored(usable.mapInArrow(read, VECTOR).withColumn("row", F.monotonically_increasing_id()), "measured-vectors")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


class SortedRows:
    """Rows in the order of their angles to each reference."""

    def __init__(self, vectors: np.ndarray, norm: np.ndarray, angles: np.ndarray):
        self.order = np.argsort(angles, axis=0).T
        self.angles = np.take_along_axis(angles, self.order.T, axis=0).T
        self.vectors, self.norm = vectors, norm
        self.doubles = vectors.astype(np.float64)

    def slice(self, angles: np.ndarray, least: float, most: float) -> np.ndarray:
        """Rows that may lie at an angle between least and most to the vector with these angles."""
        low = np.maximum(angles - most, least - angles) - SLACK
        high = np.minimum(angles + most, 2 * math.pi - least - angles) + SLACK
        starts = [np.searchsorted(a, x) for a, x in zip(self.angles, low)]
        ends = [np.searchsorted(a, x, "right") for a, x in zip(self.angles, high)]
        narrowest = int(np.argmin(np.subtract(ends, starts)))
        return self.order[narrowest][starts[narrowest] : ends[narrowest]]

    def scores(self, rows: np.ndarray, vector: np.ndarray, norm: float) -> np.ndarray:
        if norm * self.norm.max(initial=0) < EXACT:
            return np.rint(self.doubles[rows] @ vector.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ vector

    def reaching(self, vector: np.ndarray, norm: float, angles: np.ndarray, lowest: int, highest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose score may lie in the range, and their scores."""
        most = math.acos(self.cosine(lowest, norm, self.norm.max() if lowest > 0 else self.norm.min(), -1))
        least = 0.0 if highest is None else math.acos(self.cosine(highest, norm, self.norm.min() if highest > 0 else self.norm.max(), 1))
        rows = self.slice(angles, least, most)
        return rows, self.scores(rows, vector, norm)

    @staticmethod
    def cosine(score: int, a: float, b: float, unknown: float) -> float:
        """Cosine at which norms a and b give a score; ``unknown`` if one of them is zero."""
        return min(1.0, max(-1.0, score / (a * b))) if a * b > 0 else unknown


def best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties by smaller id."""
    if len(scores) > n:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[rows[kept]], -scores[kept]))][:n]


def near_positives(anchors: pa.Table, rows: pa.Table, n: int) -> pa.Table:
    """For every anchor, its n best rows of the same label in a block."""
    found: dict[str, list] = {"row": [], "positive_id": [], "positive_score": []}
    label, ids, keys = rows["label"].to_numpy(), rows["vec_id"].to_numpy(), rows["row"].to_numpy()
    vectors, norm, angles = matrix(rows["vector"]), rows["norm"].to_numpy(), matrix(rows["angles"])
    wanted = anchors["label"].to_numpy()
    sides = [matrix(anchors["vector"]), anchors["norm"].to_numpy(), matrix(anchors["angles"]), anchors["row"].to_numpy()]
    for value in np.unique(wanted):
        mine = np.flatnonzero(label == value)
        if not len(mine):
            continue
        block = SortedRows(vectors[mine], norm[mine], angles[mine])
        for i in np.flatnonzero(wanted == value):
            vector, size, at, key = (side[i] for side in sides)
            others = keys[mine] != key
            # The rows nearest by one reference tell a score that n rows reach.
            near = np.searchsorted(block.angles[0], at[0]) + np.arange(-SEEDS // 2, SEEDS // 2)
            seeds = block.order[0][near[(near >= 0) & (near < len(mine))]]
            seeds = seeds[others[seeds]]
            known = block.scores(seeds, vector, size)
            if len(known) >= n:
                chosen, scores = block.reaching(vector, size, at, int(np.sort(known)[-n]))
            else:
                chosen = np.arange(len(mine))
                scores = block.scores(chosen, vector, size)
            chosen, scores = chosen[others[chosen]], scores[others[chosen]]
            top = best(chosen, scores, ids[mine], n)
            found["row"] += [key] * len(top)
            found["positive_id"] += ids[mine][chosen[top]].tolist()
            found["positive_score"] += scores[top].tolist()
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def near_negatives(anchors: pa.Table, rows: pa.Table, n: int, percent: int) -> pa.Table:
    """For every anchor and positive score, the n best rows of other labels in its range."""
    found: dict[str, list] = {"row": [], "positive_score": [], "negative_id": [], "negative_score": []}
    label, ids = rows["label"].to_numpy(), rows["vec_id"].to_numpy()
    block = SortedRows(matrix(rows["vector"]), rows["norm"].to_numpy(), matrix(rows["angles"]))
    columns = [anchors["label"].to_numpy(), matrix(anchors["vector"]), anchors["norm"].to_numpy(), matrix(anchors["angles"]), anchors["row"].to_numpy(), anchors["scores"].to_pylist()]
    for mine, vector, size, at, key, wanted in zip(*columns):
        lowest = -(-min(wanted) * percent // 100)
        chosen, scores = block.reaching(vector, size, at, lowest, max(wanted))
        other = label[chosen] != mine
        chosen, scores = chosen[other], scores[other]
        for positive in wanted:
            fitting = np.flatnonzero((scores <= positive) & (scores >= -(-positive * percent // 100)))
            top = fitting[best(chosen[fitting], scores[fitting], ids, n)]
            found["row"] += [key] * len(top)
            found["positive_score"] += [positive] * len(top)
            found["negative_id"] += ids[chosen[top]].tolist()
            found["negative_score"] += scores[top].tolist()
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def in_blocks(anchors: DataFrame, rows: DataFrame, compare, schema: str) -> DataFrame:
    """``compare`` for every block of anchors and every block of rows of one vector length."""
    groups = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    blocks = max(1, -(-rows.count() // ROW_BLOCK))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    left = anchors.withColumns({"size": F.size("vector"), "group": dealt(groups)}).withColumn("block", numbers(blocks))
    right = rows.withColumns({"size": F.size("vector"), "block": dealt(blocks)}).withColumn("group", numbers(groups))
    keys = ["size", "group", "block"]
    # Both sides come from one table; new names keep their columns apart.
    right = right.toDF(*right.columns)

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        # A cell without anchors or without rows has nothing to compare.
        return compare(some, others) if len(some) and len(others) else pa.schema([(f.split()[0], pa.int64()) for f in schema.split(", ")]).empty_table()

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = PERCENT) -> DataFrame:
    """Ranked hard negatives for every anchor and each of its positives.

    ``vectors`` has vec_id BIGINT, embedding (array of numbers) and label; ``is_anchor`` is a
    condition on vec_id. Components are scaled by SCALE and rounded down. An anchor's
    positives are the ``positives`` other rows of its label with the highest scores; a
    positive's negatives are the ``negatives`` best rows of other labels that score at least
    ``percent`` of, and no more than, the positive's score. Ties go to the smaller vec_id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null vec_id or label, with a null or empty vector, or with null or non-finite
    components take no part, nor do vectors too long for scores of 64 bits. Vectors of
    different lengths are never compared. Rows that repeat a vec_id are vectors of their own.
    """
    rows = measured(vectors)
    anchors = rows.filter(is_anchor)
    first = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    found = in_blocks(anchors, rows, lambda a, b: near_positives(a, b, positives), "row long, positive_id long, positive_score long")
    chosen = stored(found.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= positives), "positives")

    # No score lies between 80 % and all of a negative score.
    wanted = chosen.filter("positive_score >= 0").groupBy("row").agg(F.collect_set("positive_score").alias("scores"))
    ranked = Window.partitionBy("row", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    others = in_blocks(anchors.join(wanted, "row"), rows, lambda a, b: near_negatives(a, b, negatives, percent), "row long, positive_score long, negative_id long, negative_score long")
    mined = others.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= negatives)
    named = chosen.join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
    return named.join(mined, ["row", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
