"""Joins that bring facts about a group to each of its rows, however large the group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one in HOT of all rows is broadcast; so there are fewer than HOT of them.
HOT = 500


def with_group_facts(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined with ``groups``, one row per value of the string column ``key``.

    ``groups`` has the number of rows of each group in ``size``.  Rows of large groups
    find their facts in a small broadcast table; in the shuffle for the others they are
    spread by a stand-in key that matches nothing, so no task gets a whole large group.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    facts = [name for name in groups.columns if name != key]
    large = groups.filter(F.col(size) * HOT > total).select(F.col(key), F.struct(*facts).alias("large"))
    small = groups.filter(F.col(size) * HOT <= total).select(F.col(key).alias("small_key"), F.struct(*facts).alias("small"))
    spread = F.concat(F.lit("-"), F.monotonically_increasing_id())
    marked = (rows.join(F.broadcast(large), key, "left")
              .withColumn("small_key", F.when(F.col("large").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(spread)))
    found = F.coalesce("large", "small")
    return (marked.join(small, "small_key", "left")
            .select(*(F.col(f"`{name}`") for name in rows.columns), *(found[name].alias(name) for name in facts)))
