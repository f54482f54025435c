"""Every query of a set against every row of a table, a bounded block of queries at a time.

The rows are never shuffled or copied: each block of queries goes to the tasks that read
the rows, which keep the best few rows of each query.  What leaves a task is therefore
bounded by the queries of a block, and the rows may be many or very unevenly similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import staged
from casework.session import fresh_dir

#: Queries that are sent to the tasks at once, about; bounds what the driver and each task hold.
QUERIES = 16384
#: Rows that a task works on at once.
ROWS = 16384

#: Finds results for a block of queries among the rows of one task: tuples of result columns.
Search = Callable[[pa.Table, Iterator[pa.Table]], Iterator[tuple[np.ndarray, ...]]]


def pieces(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.Table]:
    """The batches joined into tables of ``rows`` rows or a little more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def highest(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def searched(rows: DataFrame, queries: DataFrame, search: Search, schema: str) -> DataFrame:
    """What ``search`` finds for all ``queries``, which carry a number of their own in ``query``."""
    spark = rows.sparkSession
    names = [field.split()[0] for field in schema.split(", ")]
    path = fresh_dir(spark, "llm/found")
    blocks = -(-queries.count() // QUERIES)
    tasks = rows.coalesce(max(spark.sparkContext.defaultParallelism, 1))
    for block in range(blocks):
        asked = queries.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()

        def work(batches: Iterator[pa.RecordBatch], asked: pa.Table = asked) -> Iterator[pa.RecordBatch]:
            for columns in search(asked, pieces(batches)):
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=names)

        if len(asked):
            tasks.mapInArrow(work, schema).write.mode("append").parquet(path)
    if not blocks:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def numbered(queries: DataFrame, label: str) -> DataFrame:
    """``queries`` written once, each row with a number of its own in ``query``."""
    return staged(queries.withColumn("query", F.monotonically_increasing_id()), label)


def vector_length(vectors: DataFrame, column: str) -> int:
    """The commonest length of the lists in ``column``; 0 without any."""
    found = vectors.groupBy(F.size(column).alias("n")).count().filter("n > 0").orderBy(F.desc("count"), "n").first()
    return found["n"] if found else 0
