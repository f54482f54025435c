"""Hard negatives for contrastive training: rows of other labels that look almost like a positive.

For an anchor row, the positives are the rows of its label with the largest inner products;
the hard negatives of a positive are the rows of other labels whose product lies highest
within ``BAND`` percent of the positive's, so neither easy nor likely to be mislabelled.

Both searches are exact.  Rows are read from the longest vector to the shortest, in length
buckets.  A bucket holds a sorted list of the values of each coordinate.  Once an anchor has
enough results, a row must beat the weakest of them: this bounds the angle between the two
vectors, and so the values that the row may have in each coordinate.  For the ``FOCUS``
largest coordinates of the anchor, these ranges are looked up in the sorted lists, and only
rows within all of them are compared.  A bucket whose vectors are all too short is left out.
Dense vectors without structure have small values everywhere, whose ranges rule out little.

Components are multiplied by ``scale`` and rounded down, so scores are whole numbers that do
not depend on the order of a sum.  Rows take no part if their id or label is NULL, or if
their vector is NULL, of another length than most, or holds a component that is NULL, not
finite or, once scaled, over ``LARGEST``.  A zero vector has a score of 0 with all others.
Repeated rows are rows of their own.  An anchor without positives has no results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.blocks import highest, matrix, numbered, searched, vector_length
from casework.session import staged

#: A negative's score lies between these percentages of the positive's.
BAND = (30, 90)
#: Coordinates of an anchor that are looked up.
FOCUS = 5
#: Largest component that keeps products of up to 2,000 components exact.
LARGEST = 1 << 21
#: Slack for rounding when angles are bounded.
SLACK = 1e-9

FOUND = "query bigint, positive int, vec_id bigint, score bigint"


class LengthBucket:
    """Rows of similar length, with the sorted values of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors ** 2).sum(1))
        self.longest = lengths.max()
        self.directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.values = np.take_along_axis(self.directions, self.order, 0)

    def reaching(self, anchor: np.ndarray, least: float) -> np.ndarray | slice:
        """The rows whose product with ``anchor`` may be ``least`` or more."""
        reach = np.sqrt(anchor @ anchor) * self.longest
        if least <= 0:
            return slice(None)
        if least > reach * (1 + SLACK):
            return np.zeros(0, np.int64)
        widest = np.arccos(min(1.0, least / reach))
        direction = anchor / np.sqrt(anchor @ anchor)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        angles = np.arccos(np.clip(direction[focus], -1, 1))
        low, high = np.cos(np.minimum(angles + widest, np.pi)) - SLACK, np.cos(np.maximum(angles - widest, 0)) + SLACK
        starts = [np.searchsorted(self.values[:, f], a, "left") for f, a in zip(focus, low)]
        ends = [np.searchsorted(self.values[:, f], b, "right") for f, b in zip(focus, high)]
        fewest = int(np.argmin(np.subtract(ends, starts)))
        if ends[fewest] - starts[fewest] == len(self.ids):
            return slice(None)
        rows = self.order[starts[fewest]:ends[fewest], focus[fewest]]
        inside = self.directions[np.ix_(rows, focus)]
        return rows[((inside >= low) & (inside <= high)).all(1)]


class Ranking:
    """The best few rows so far among those with a score in a range."""

    def __init__(self, count: int, least: float = -np.inf, most: float = np.inf):
        self.count, self.least, self.most = count, least, most
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def needed(self) -> float:
        """The least score that can still enter."""
        return max(self.least, self.scores[-1]) if len(self.scores) == self.count else self.least

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.needed()) & (scores <= self.most)
        scores, ids = np.r_[self.scores, scores[fit]], np.r_[self.ids, ids[fit]]
        first = highest(scores, ids, self.count)
        self.scores, self.ids = scores[first], ids[first]


def scan(block: pa.Table, pieces: Iterator[pa.Table], rankings: list[list[Ranking]], same_label: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """Fills each anchor's ``rankings`` with rows of its label, or of other labels, and returns them."""
    names, labels, anchors = block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])
    for piece in pieces:
        bucket = LengthBucket(piece["vec_id"].to_numpy(), piece["label"].to_numpy(), matrix(piece["vector"]))
        for name, label, anchor, wanted in zip(names, labels, anchors, rankings):
            rows = bucket.reaching(anchor, min(ranking.needed() for ranking in wanted))
            ids, scores = bucket.ids[rows], bucket.vectors[rows] @ anchor
            fit = (bucket.labels[rows] == label) & (ids != name) if same_label else bucket.labels[rows] != label
            for ranking in wanted:
                ranking.add(scores[fit], ids[fit])
    for number, wanted in zip(block["query"].to_pylist(), rankings):
        sizes = [len(ranking.ids) for ranking in wanted]
        yield (np.full(sum(sizes), number), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
               np.concatenate([ranking.ids for ranking in wanted]),
               np.concatenate([ranking.scores for ranking in wanted]).astype(np.int64))


def whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that can take part, components scaled to whole numbers."""
    rows = rows.select(F.col(f"`{id_col}`").cast("bigint").alias("vec_id"), F.col(f"`{label_col}`").cast("bigint").alias("label"),
                       F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    fitting = F.forall("vector", lambda x: F.coalesce(F.abs(x * scale) <= LARGEST, F.lit(False)))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fitting)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int"))))


def first_in(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """The ``count`` rows with the highest scores of each key, numbered by ``rank``."""
    best_first = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, band: tuple[int, int] = BAND, scale: int = 256,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    ``anchors`` are rows of the same columns; ``positives`` and ``negatives`` are how many of
    each are wanted.  Ties go to the smaller id.
    """
    columns = id_col, label_col, vector_col, scale
    points = staged(whole_vectors(rows, *columns), "points")
    length = F.size("vector") == vector_length(points, "vector")
    points = points.filter(length)
    by_length = points.coalesce(max(points.sparkSession.sparkContext.defaultParallelism, 1)).sortWithinPartitions(
        F.desc(F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x, F.lit(2)))))
    asked = numbered(whole_vectors(anchors, *columns).filter(length), "anchors")

    def find_positives(block: pa.Table, pieces: Iterator[pa.Table]) -> Iterator[tuple[np.ndarray, ...]]:
        return scan(block, pieces, [[Ranking(positives)] for _ in range(len(block))], same_label=True)

    def find_negatives(block: pa.Table, pieces: Iterator[pa.Table]) -> Iterator[tuple[np.ndarray, ...]]:
        rankings = [[Ranking(negatives, -(-band[0] * score // 100), band[1] * score // 100) for score in scores] for scores in block["scores"].to_pylist()]
        return scan(block, pieces, rankings, same_label=False)

    near = staged(first_in(searched(by_length, asked, find_positives, FOUND), positives, "query")
                  .select("query", F.struct("rank", "vec_id", "score").alias("positive")), "positives")
    known = near.groupBy("query").agg(F.sort_array(F.collect_list("positive")).alias("positives"))
    paired = staged(asked.join(known, "query").withColumn("scores", F.col("positives.score")), "paired")
    found = first_in(searched(by_length, paired.drop("positives"), find_negatives, FOUND), negatives, "query", "positive")
    return (found.join(paired.select("query", F.col("vec_id").alias("anchor_id"), "positives"), "query")
            .withColumn("chosen", F.col("positives")[F.col("positive")])
            .select("anchor_id", F.col("chosen.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    F.col("chosen.score").alias("positive_score"), F.col("score").alias("negative_score")))
