"""Sort keys for declared value lists.

Declared lists (housing statuses, staff roles, session types) sort by their
declared position rather than alphabetically; values outside the list follow
all listed ones in binary order of their text, and NULL comes last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def domain_sort_keys(c: Column | str, domain: list[str]) -> list[Column]:
    """Ascending sort keys placing ``c`` by its position in ``domain``."""
    c = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(v) for v in domain]), c)
    bucket = F.when(c.isNull(), F.lit(2)).when(pos > 0, F.lit(0)).otherwise(F.lit(1))
    return [bucket.asc(), pos.asc(), c.asc()]
