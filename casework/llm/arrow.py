"""Arrow batches of bounded size from rows made one at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of a batch, about; a single larger row still makes one batch.
BATCH_BYTES = 1 << 22


def in_batches(rows: Iterable[tuple], shape: pa.Schema, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of about ``limit`` bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 16 * len(row) + sum(getattr(value, "nbytes", 0) or len(value) for value in row if hasattr(value, "__len__"))
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), shape.types)], schema=shape)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), shape.types)], schema=shape)


def mapped(rows: DataFrame, change: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``rows`` after a ``change`` that keeps their columns, which may have any names; batches have the columns in order."""
    plain = rows.toDF(*(f"c{place}" for place in range(len(rows.columns))))
    return plain.mapInArrow(change, plain.schema).toDF(*rows.columns)
