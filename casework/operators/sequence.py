"""Neighbours and ranks of rows within a key, without gathering a key into one task.

``neighbours`` adds, to every row, columns of the row before and after it in
the order of ``order_cols`` within the same ``key``.  Rows are range-partitioned
on (key, order) so a key with a large share of the rows is cut into consecutive
slices on several tasks.  Inside a slice the neighbours come from ``lag`` and
``lead``; at slice edges they come from the adjacent slice of the same key,
looked up in a table with one row per slice.  The sliced rows are checkpointed
so that the rows and the slice table come from the same partition layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.session import staged, work_dir


def neighbours(df: DataFrame, key: str, order_cols: list[str], value_cols: list[str],
               partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each ``c`` in ``value_cols``; NULL at a key's ends.

    ``order_cols`` must order the rows of a key totally.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(key)] + [F.col(c) for c in order_cols]
    sliced = (df.repartitionByRange(max(1, n), *ordering)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint())
    within = Window.partitionBy(key, "_slice").orderBy(*order_cols)
    out = sliced
    for c in value_cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(within)).withColumn(f"next_{c}", F.lead(c).over(within))
    out = (out.withColumn("_is_first", F.row_number().over(within) == 1)
           .withColumn("_is_last", F.row_number().over(within.orderBy(*[F.desc(c) for c in order_cols])) == 1))
    # One row per (key, slice): a key's first and last rows in that slice.
    order_struct = F.struct(*order_cols, *[c for c in value_cols if c not in order_cols])
    edges = (sliced.groupBy(key, "_slice")
             .agg(F.min(order_struct).alias("_lo"), F.max(order_struct).alias("_hi")))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    edges = edges.select(key, "_slice", F.lag("_hi").over(by_slice).alias("_before"),
                         F.lead("_lo").over(by_slice).alias("_after"))
    out = out.join(edges, [key, "_slice"])
    for c in value_cols:
        out = (out.withColumn(f"prev_{c}", F.when(F.col("_is_first"), F.col(f"_before.{c}"))
                              .otherwise(F.col(f"prev_{c}")))
               .withColumn(f"next_{c}", F.when(F.col("_is_last"), F.col(f"_after.{c}"))
                           .otherwise(F.col(f"next_{c}"))))
    return out.drop("_slice", "_is_first", "_is_last", "_before", "_after")


def ranked_within(df: DataFrame, key: str, order_cols: list[str], rank: str) -> DataFrame:
    """Add ``rank``, the place of each row within its ``key`` from 1, in the order of ``order_cols``.

    The rows are written once in consecutive slices; only the number of rows of each
    (key, slice) is then shuffled to a key.
    """
    ordering = [key, *order_cols]
    sliced = staged(df.repartitionByRange(*ordering).sortWithinPartitions(*ordering)
                    .withColumn("_slice", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "ranked")
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (sliced.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
              .select(key, "_slice", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return (sliced.join(shifts, [key, "_slice"]).withColumn(rank, F.col("_row") + F.col("_shift"))
            .drop("_slice", "_row", "_shift"))
