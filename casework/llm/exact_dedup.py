"""Exact duplicate removal that treats very frequent texts apart from the rest.

A text copied into a large share of all rows would send those rows to one shuffle
partition.  Mergeable Misra-Gries counters (Spark's ``approx_top_k``) name the
frequent digests in one pass; their exact winners, a bounded number of rows, are
broadcast, so copies of frequent texts are decided where they are read.  All other
digests go through an ordinary shuffle, whose groups are then small.

Everything runs on Spark's own expressions.  Texts are equal when their SHA-256
digests are; ``normalized`` may map texts before the comparison.  Of equal texts the
row with the largest id stays.  NULL text counts as empty, a NULL id as smaller than
any other, and of repeated rows (same id and text) exactly one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import staged

#: Digests decided by broadcast, at most; bounds the broadcast table.
FREQUENT = 1024
#: Misra-Gries counters kept per task; a digest above about 1/COUNTERS of all rows is always found.
COUNTERS = 16384


def same(text: Column) -> Column:
    """No normalisation: only identical texts are equal."""
    return text


def text_digest(text: str, normalized: Callable[[Column], Column] = same) -> Column:
    """SHA-256 of a text's UTF-8 bytes as lower-case hex; NULL counts as empty."""
    return F.sha2(normalized(F.coalesce(F.col(text), F.lit(""))), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """Winner and exact size of each frequent digest: at most ``FREQUENT`` rows.

    ``digests`` has ``digest`` and ``entry``, a struct whose maximum is the row that stays.
    """
    counted = digests.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top"))
    candidates = (counted.select(F.explode("top").alias("top"))
                  .filter("top.count > 1").select(F.col("top.item").alias("digest")))
    return (digests.join(F.broadcast(candidates), "digest", "left_semi")
            .groupBy("digest").agg(F.max("entry").alias("winner"), F.count("*").alias("group_size")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalized: Callable[[Column], Column] = same) -> DataFrame:
    """One row per input row: (id, keep_id, group_size, kept, text_sha256).

    ``keep_id`` is the id of the row that stays, ``group_size`` the number of rows
    with an equal text.  An empty table gives no rows.
    """
    digests = staged(
        docs.select(F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("entry"),
                    text_digest(text_col, normalized).alias("digest")), "digests")
    winners = staged(frequent_winners(digests), "winners")
    group = Window.partitionBy("digest")
    frequent = digests.join(F.broadcast(winners), "digest")
    others = (digests.join(F.broadcast(winners), "digest", "left_anti")
              .withColumn("winner", F.max("entry").over(group))
              .withColumn("group_size", F.count("*").over(group)))
    return frequent.unionByName(others).select(
        F.col("entry.id").alias(id_col), F.col("winner.id").alias("keep_id"), "group_size",
        (F.col("entry.row") == F.col("winner.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             normalized: Callable[[Column], Column] = same) -> DataFrame:
    """``docs`` with one row for each different text, all columns kept.

    Copies of frequent texts are dropped while scanning; the rows left are few per
    digest and meet in one ordinary shuffle.
    """
    columns = [F.col(f"doc.`{name}`") for name in docs.columns]
    rows = docs.select(F.struct("*").alias("doc"), text_digest(text_col, normalized).alias("digest"))
    digests = staged(rows.select("digest", F.struct(F.col(f"doc.`{id_col}`").alias("id")).alias("entry")), "digests")
    winners = F.broadcast(staged(frequent_winners(digests), "winners").select("digest", "winner"))
    newest_first = Window.partitionBy("digest").orderBy(F.col(f"doc.`{id_col}`").desc_nulls_last())
    return (rows.join(winners, "digest", "left")
            .filter(F.col("winner").isNull() | F.col("winner.id").eqNullSafe(F.col(f"doc.`{id_col}`")))
            .withColumn("place", F.row_number().over(newest_first)).filter("place = 1").select(*columns))
