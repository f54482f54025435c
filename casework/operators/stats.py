"""Distribution summaries and audit sampling.

Quantiles come from Spark's mergeable quantile sketch (``percentile_approx``),
built per task and merged per group, so a group holding most of the rows costs
no more than any other.  With accuracy 10,000 the rank error stays far below 1%
of the group size, and every returned value is a value of the group.

The audit sample draws exactly ``ceil(n * fraction)`` rows of every group.  Each
row gets a seeded 64-bit hash; the rows with the smallest hashes are chosen.
The k-th smallest hash of a group is found by radix selection on 12-bit slices
of the hash: per (group, slice value) counts locate the slice holding the k-th
row, rows below it are taken whole, and only the rows inside that slice go to
the next level.  After two levels the undecided rows of a group are about
n / 2^24, so the last step ranks a handful of rows.

Only counts are shuffled.  They give one row per group, its boundary slice,
which is stored before the rows are joined to it: Spark then knows how small
that table is and sends it to the rows, instead of gathering all rows of a group
in one task.  The rows a level keeps (taken or still undecided, about the sampled
fraction) are checkpointed, so the whole input is read twice, by the first level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import checkpointed, staged

QUANTILE_ACCURACY = 10_000


def _quantiles(df: DataFrame, group: str, value: str, qs: list[float], names: list[str]) -> DataFrame:
    sketch = F.percentile_approx(value, qs, QUANTILE_ACCURACY)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_q"))
    return agg.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "_n")


def duration_quantiles(contacts: DataFrame) -> DataFrame:
    """Per catalogue service id: contact count, median and 90th percentile of duration."""
    q = _quantiles(contacts, "service_id", "duration_minutes", [0.5, 0.9], ["p50_minutes", "p90_minutes"])
    return q.select("service_id", F.col("_n").cast("long").alias("n_contacts"),
                    F.col("p50_minutes").cast("int"), F.col("p90_minutes").cast("int"))


def outcome_score_quantiles(outcomes: DataFrame, clients: DataFrame) -> DataFrame:
    """Per housing status (NULL as one group): assessments and score quartiles."""
    joined = outcomes.select("client_id", "outcome_score").join(
        clients.select("client_id", "housing_status"), "client_id")
    q = _quantiles(joined, "housing_status", "outcome_score", [0.25, 0.5, 0.75],
                   ["p25_score", "p50_score", "p75_score"])
    return q.select("housing_status", F.col("_n").cast("long").alias("n_assessments"),
                    F.col("p25_score").cast("int"), F.col("p50_score").cast("int"), F.col("p75_score").cast("int"))


#: Bits of the hash that one level decides; a group has at most 2^12 counts.
SLICE_BITS = 12

#: Slices of the hash that counts decide; the rest of it ranks the few rows left.
LEVELS = 2


def _slice(h: Column, level: int) -> Column:
    """The ``level``-th slice of a 64-bit hash, most significant first (0 .. 4095)."""
    return F.shiftrightunsigned(h, 64 - SLICE_BITS * (level + 1)).bitwiseAND(F.lit(2 ** SLICE_BITS - 1))


def _boundaries(counts: DataFrame, group: str) -> DataFrame:
    """Per group, the slice ``_bs`` that holds its ``_need``-th row, and how many rows of that slice are needed."""
    upto = Window.partitionBy(group).orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)
    missing = F.col("_need") - (F.col("_cum") - F.col("_c"))
    return (counts.withColumn("_cum", F.sum("_c").over(upto)).where(F.col("_cum") >= F.col("_need"))
            .groupBy(group).agg(F.min(F.struct("_s", missing.alias("_need"))).alias("_b"))
            .select(group, F.col("_b._s").alias("_bs"), F.col("_b._need").alias("_need")))


def stratified_sample(df: DataFrame, group: str, key: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Exactly ``ceil(n * fraction)`` rows of each ``group`` value, chosen by a seeded hash of ``key``.

    ``key`` must be unique.  The same seed always gives the same rows.
    """
    cols = df.columns
    undecided = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    chosen: list[DataFrame] = []
    for level in range(LEVELS):
        cur = undecided.withColumn("_s", _slice(F.col("_h"), level))
        count = F.count(F.lit(1)).alias("_c")
        if level == 0:
            size = F.sum("_c").over(Window.partitionBy(group))
            counts = cur.groupBy(group, "_s").agg(count).withColumn(
                "_need", F.ceil(size * F.lit(fraction)).cast("long"))
        else:
            counts = cur.groupBy(group, "_s").agg(count, F.max("_need").alias("_need"))
        bounds = staged(_boundaries(counts, group), "sample_bounds")
        # Rows below the boundary slice are taken, rows inside it go on: about ``fraction`` of the
        # rows together.  Keeping them once means later levels never rescan the whole input.
        kept = checkpointed(cur.drop("_need").join(bounds, group).where(F.col("_s") <= F.col("_bs")))
        chosen.append(kept.where(F.col("_s") < F.col("_bs")).select(*cols))
        undecided = kept.where(F.col("_s") == F.col("_bs")).select(*cols, "_h", "_need")
    # Undecided rows of a group agree on the first ``LEVELS`` slices, so their hashes have one sign.
    last = Window.partitionBy(group).orderBy("_h", key)
    chosen.append(undecided.withColumn("_rn", F.row_number().over(last))
                  .where(F.col("_rn") <= F.col("_need")).select(*cols))
    out = chosen[0]
    for part in chosen[1:]:
        out = out.unionByName(part)
    return out


def contact_audit_sample(contacts: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """A one-percent audit sample of contacts from every program, exact per-program counts."""
    return stratified_sample(contacts, "program_id", "client_service_id", fraction, seed)
