"""Approximate nearest neighbours by how vectors rank a set of pivots.

Vectors that lie close to each other see the same pivots near by, in nearly the same
order.  Each vector is represented by its ``PREFIX`` nearest of ``PIVOTS`` pivots, in
order, and posted in the inverted file of each of them.  A query reads the files of its own
nearest pivots, which add up to the footrule distance between its order and that of every
vector posted there (a pivot that only one of the two has counts as last).  The share
``RERANKED`` of the vectors with the smallest distance, ties included, is ranked by the
exact inner product.

Nearness is the largest inner product.  For the pivot orders, each vector gets one more
component that makes all of them equally long, and queries get a zero there, so the order
by inner product is the order by distance.

Pivots are a fixed random sample of the rows; every row is indexed.  Rows take no part if
their id is NULL or their vector is NULL, zero, of another length than most, or holds a NULL
or non-finite component.  Repeated rows are rows of their own: each can be found, and each
query row gets results of its own.  Without queries or candidates there are no results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.blocks import highest, matrix, numbered, searched, vector_length

PIVOTS = 256
PREFIX = 64
#: Share of the vectors that is compared exactly.
RERANKED = 0.3

FOUND = "query bigint, query_id bigint, vec_id bigint, score double"


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PREFIX]


def equally_long(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with a further component that makes each ``longest`` long."""
    rest = np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0)
    return np.c_[vectors, np.sqrt(rest)]


class PivotFiles:
    """Inverted files of the pivots: which vectors have a pivot in their order, and at which place."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.size, self.prefix = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.rows, self.places = np.divmod(by_pivot, self.prefix)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def nearest(self, order: np.ndarray, share: float) -> np.ndarray:
        """The ``share`` of the vectors whose orders have the smallest footrule distance to ``order``.

        A pivot at places i and j of the two orders, instead of missing in both, brings them
        closer by twice the distance of the later place from the end.
        """
        closer = np.zeros(self.size, np.int64)
        for place, pivot in enumerate(order):
            file = slice(self.starts[pivot], self.starts[pivot + 1])
            closer[self.rows[file]] += self.prefix - np.maximum(self.places[file], place)
        beyond = self.size - max(1, int(np.ceil(share * self.size)))
        return np.flatnonzero(closer >= np.partition(closer, beyond)[beyond])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the rows with an id and a finite vector that is not zero."""
    rows = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("vec_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def sampled_pivots(rows: DataFrame) -> np.ndarray:
    """Different vectors of rows picked by a hash of their id."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * PIVOTS).select("vector").toArrow()
    vectors = matrix(sample["vector"]) if len(sample) else np.zeros((0, 0))
    return vectors[np.sort(np.unique(vectors, axis=0, return_index=True)[1])[:PIVOTS]]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``count`` nearest rows found for each of ``queries``, rank 1 first.

    ``queries`` has the same two columns; rows with a query's own id are not its neighbours.
    """
    rows = usable(vectors, id_col, vector_col)
    length = F.size("vector") == vector_length(rows, "vector")
    rows, asked = rows.filter(length), numbered(usable(queries, id_col, vector_col).filter(length), "queries")
    squares = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0]
    longest = (squares or 0.0) ** 0.5
    pivots = equally_long(sampled_pivots(rows), longest)

    def search(block: pa.Table, pieces: Iterator[pa.Table]) -> Iterator[tuple[np.ndarray, ...]]:
        numbers, names = block["query"].to_numpy(), block["vec_id"].to_numpy()
        wanted = matrix(block["vector"])
        orders = pivot_orders(np.c_[wanted, np.zeros(len(wanted))], pivots)
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(wanted)
        for piece in pieces:
            ids, held = piece["vec_id"].to_numpy(), matrix(piece["vector"])
            files = PivotFiles(pivot_orders(equally_long(held, longest), pivots), len(pivots))
            for at, query in enumerate(wanted):
                near = files.nearest(orders[at], RERANKED)
                near = near[ids[near] != names[at]]
                scores = np.r_[best[at][0], np.einsum("ij,j->i", held[near], query)]
                found = np.r_[best[at][1], ids[near]]
                first = highest(scores, found, count)
                best[at] = scores[first], found[first]
        for start in range(0, len(best), 1024):
            scores, found = zip(*best[start:start + 1024])
            sizes = [len(ids) for ids in found]
            yield (np.repeat(numbers[start:start + 1024], sizes), np.repeat(names[start:start + 1024], sizes),
                   np.concatenate(found), np.concatenate(scores))

    nearest_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (searched(rows, asked, search, FOUND).withColumn("rank", F.row_number().over(nearest_first))
            .filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
